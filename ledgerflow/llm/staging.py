"""Tables written between steps, and groups of sorted rows inside tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.session import new_run_dir

ROW_KEY = ["row_hash", "row_bytes"]


def written(df: DataFrame, label: str) -> DataFrame:
    """``df`` as a Parquet table in the shared checkpoint folder, so lost executors cost no earlier work."""
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sorted_groups(batches: Iterable[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """One table for each run of rows with equal integer ``keys``, in a partition sorted by them."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not len(batch):
            continue
        values = np.stack([batch[k].to_numpy(zero_copy_only=False) for k in keys])
        cuts = np.flatnonzero((values[:, 1:] != values[:, :-1]).any(0)) + 1
        cuts = [0, *cuts.tolist(), len(batch)]
        if held and not np.array_equal(values[:, 0], last):
            yield pa.Table.from_batches(held)
            held = []
        for i, j in zip(cuts[:-1], cuts[1:], strict=True):
            held.append(batch.slice(i, j - i))
            if j < len(batch):
                yield pa.Table.from_batches(held)
                held = []
        last = values[:, -1]
    if held:
        yield pa.Table.from_batches(held)


def set_aside(docs: DataFrame, *own: str) -> DataFrame:
    """``own`` columns, and the rest in one struct, so that no working column can clash with theirs."""
    rest = [F.col(f"`{c}`") for c in docs.columns if c not in own]
    return docs.select(*own, *([F.struct(*rest).alias("others")] if rest else []))


def put_back(docs: DataFrame, columns: list[str], *own: str) -> DataFrame:
    """The original ``columns`` of a table from :func:`set_aside`."""
    return docs.select(*(F.col(c) if c in own else F.col("others").getField(c).alias(c) for c in columns))


def with_row_key(docs: DataFrame) -> DataFrame:
    """Add a key that only repeated rows (equal id and text) share; it survives any reordering."""
    text = F.coalesce("text", F.lit(""))
    return docs.withColumns({"row_hash": F.xxhash64("doc_id", text), "row_bytes": F.octet_length(text)})


def first_of_each(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """The columns of both tables for each row of ``keys``, which has unique row keys; repeated rows count once."""
    order = Window.partitionBy(*ROW_KEY).orderBy("row_bytes")
    return with_row_key(docs).join(keys, ROW_KEY).withColumn("_copy", F.row_number().over(order)).where("_copy = 1").drop("_copy")
