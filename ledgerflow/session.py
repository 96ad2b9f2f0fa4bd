"""Session settings and the shared scratch folder.

Jobs that write intermediate or output tables take their folders as
arguments. When a convenience wrapper needs a folder of its own, it makes a
fresh sub-folder under the cluster's checkpoint folder
(``spark.checkpoint.dir``), which on a cluster is shared storage every
executor can reach.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC clocks, adaptive execution, and no web UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None,
    app_name: str = "ledgerflow",
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create or reuse a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    # Python workers import this package from where the caller has it.
    package_root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    builder = builder.config("spark.executorEnv.PYTHONPATH", package_root)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def scratch_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session.

    Reads ``spark.checkpoint.dir`` or the folder set with
    ``SparkContext.setCheckpointDir``. When neither is set, a local-mode
    session (one machine) gets a fresh temporary folder; any other session
    raises, because a machine-local folder would break on a cluster.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "No checkpoint folder: set spark.checkpoint.dir or call "
                "SparkContext.setCheckpointDir with a shared path"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerflow-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder path under the shared checkpoint folder."""
    return f"{scratch_root(spark)}/{label}-{uuid.uuid4().hex}"
