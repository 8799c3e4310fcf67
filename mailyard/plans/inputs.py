"""Common inputs of the report jobs.

``root`` is the folder holding the tables, or a ``MailStore``: then every job
also sees the mail, addresses and host labels that earlier jobs stored there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailyard.functions.dates import with_sent_timestamp
from mailyard.operators.keys import MESSAGE_KEY, distinct_addresses, distinct_messages
from mailyard.session import new_run_dir
from mailyard.sources.store import MailStore, archive_table

#: Message keys (some 50 MB) that go to every task to filter a scan of whole messages.
MAX_BROADCAST_KEYS = 500_000


def store_to_update(spark: SparkSession, root: str | MailStore, store: MailStore | None, kind: str) -> MailStore:
    """Where a job writes: ``store``, else ``root`` if it is one, else a fresh store seeded with ``root``."""
    if store is not None:
        return store
    return root if isinstance(root, MailStore) else MailStore(root=new_run_dir(spark, kind), seed=root)


def stored_messages(spark: SparkSession, root: str | MailStore) -> DataFrame:
    return archive_table(spark, root, "stored_messages")


def mail_addresses(spark: SparkSession, root: str | MailStore) -> DataFrame:
    return archive_table(spark, root, "mail_addresses")


def mail_hosts(spark: SparkSession, root: str | MailStore) -> DataFrame:
    return archive_table(spark, root, "mail_hosts")


def messages(spark: SparkSession, root: str | MailStore, *columns: str) -> DataFrame:
    """One row per stored message key with the requested columns.

    ``sent_ts`` may be requested; it is derived from ``sent``.  So may
    ``body_chars``, the body's length: it is taken in the scan, so that the
    bodies themselves are not shuffled.
    """
    wanted = [c for c in columns if c != "sent_ts"]
    if "sent_ts" in columns and "sent" not in wanted:
        wanted.append("sent")
    stored = stored_messages(spark, root).withColumn("body_chars", F.length("body"))
    df = distinct_messages(stored, *wanted)
    if "sent_ts" in columns:
        df = with_sent_timestamp(df)
    return df.select("mailbox", "uid", *columns)


def wanted_keys(keys: DataFrame) -> tuple[DataFrame, bool]:
    """The distinct message keys, written once, and whether they are few enough to go to every task."""
    folder = new_run_dir(keys.sparkSession, "wanted_messages")
    keys.select(*MESSAGE_KEY).distinct().write.parquet(folder)
    written = keys.sparkSession.read.schema("mailbox string, uid long").parquet(folder)
    return written, written.count() <= MAX_BROADCAST_KEYS


def messages_of(spark: SparkSession, root: str | MailStore, rows: DataFrame, *columns: str) -> DataFrame:
    """Like :func:`messages`, for the messages that the address ``rows`` belong to.

    Their keys are found first, and up to ``MAX_BROADCAST_KEYS`` of them filter the
    scan, so that the bodies of other messages are never shuffled.
    """
    keys, small = wanted_keys(rows.select("mailbox", F.col("source_uid").alias("uid")))
    wanted = stored_messages(spark, root).join(F.broadcast(keys) if small else keys, MESSAGE_KEY, "left_semi")
    return distinct_messages(wanted, *columns)


def addresses(spark: SparkSession, root: str | MailStore, *roles: str, columns: tuple[str, ...] | None = None) -> DataFrame:
    """Distinct address rows of the given roles (all roles when none given).

    The role filter is applied before the de-duplication shuffle and is
    pushed into the Parquet scan.
    """
    df = mail_addresses(spark, root)
    if roles:
        df = df.filter(F.col("source_field").isin(*roles))
    cols = ("email_address", "name", "host_name") if columns is None else columns
    return distinct_addresses(df, *cols)
