"""Joins of row tables to small per-day tables."""

from __future__ import annotations

from pyspark.sql import DataFrame


def keep_days(rows: DataFrame, days: DataFrame, how: str = "left_semi") -> DataFrame:
    """Semi- or anti-join ``rows`` to a table of days on ``ds``.

    ``days`` should be read from a written table (one row per day). The
    planner then knows its size from the files and broadcasts it only while
    it stays under ``spark.sql.autoBroadcastJoinThreshold``; beyond that it
    shuffles both sides. No hint forces a broadcast, and no extra job is
    run to size the table.
    """
    return rows.join(days.select("ds").distinct(), on="ds", how=how)
