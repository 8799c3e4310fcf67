"""Intermediate tables in the shared work folder.

Written tables survive lost executors, cut lineage, and tell the planner their size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailyard.session import new_run_dir


def written(df: DataFrame, kind: str) -> DataFrame:
    """``df``, written to a fresh folder and read back."""
    folder = new_run_dir(df.sparkSession, kind)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def small_side(df: DataFrame, max_rows: int) -> DataFrame:
    """A written table of a few numbers a row as a join's side: broadcast if it has at most ``max_rows``."""
    return F.broadcast(df) if df.count() <= max_rows else df
