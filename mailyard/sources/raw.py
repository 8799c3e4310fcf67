"""The raw mail table: fetched messages as ``(mailbox, uid, internal_ts, content)``.

A Parquet table of that schema: few large files, column pruning, ``internal_ts``
filters pushed into the scan.  :mod:`mailyard.sources.export` reads the same
columns from message files.  The source is never changed.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailyard import schemas
from mailyard.operators.keys import clean_mailbox
from mailyard.sources.store import MailStore, archive_table


def read_raw(spark: SparkSession, root: str | MailStore) -> DataFrame:
    """The raw mail table under ``root``, with its fixed schema."""
    return archive_table(spark, root, "raw_mail", schemas.RAW_MAIL)


def mailboxes(raw: DataFrame) -> DataFrame:
    """Distinct folder names present in raw mail, quotes stripped, empty names skipped."""
    names = raw.select(clean_mailbox(F.col("mailbox")).alias("mailbox"))
    return names.filter(F.col("mailbox") != "").distinct()


def raw_scan(raw: DataFrame) -> DataFrame:
    """Every raw row, repeats kept, folder quotes removed, with its byte size."""
    return raw.select(
        clean_mailbox(F.col("mailbox")).alias("mailbox"),
        "uid",
        "internal_ts",
        "content",
        F.octet_length("content").cast("long").alias("size"),
    )


def since(raw: DataFrame, date: str = "2015-04-01") -> DataFrame:
    """Raw rows delivered on or after ``date`` 00:00 UTC (server time, not Date)."""
    return raw.filter(F.col("internal_ts") >= cutoff_instant(date))


def cutoff_instant(date: str):
    """``date`` (YYYY-MM-DD) at 00:00 UTC as a timestamp literal.

    A literal keeps the comparison pushable into the Parquet scan.
    """
    day = datetime.fromisoformat(date).replace(tzinfo=timezone.utc)
    return F.lit(day)
