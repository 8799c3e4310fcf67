"""Plan what to fetch from the server, from the ranges of UIDs that are stored already."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailyard import schemas
from mailyard.operators.keys import MESSAGE_KEY, clean_mailbox
from mailyard.operators.uid_ranges import fetch_ranges, outside_ranges, uid_ranges
from mailyard.plans import inputs
from mailyard.plans.ingest import CUTOFF
from mailyard.sources.raw import cutoff_instant, read_raw
from mailyard.sources.store import MailStore

#: Name of the batch that holds the ranges of the tables a store starts from.
SEED_BATCH = "0-seed"


def stored_uid_ranges(spark: SparkSession, store: MailStore) -> DataFrame:
    """``(mailbox, first_uid, last_uid)`` of all stored messages, from the store's table of ranges.

    Each batch of messages has its ranges in a batch of the same name.  Missing
    ones are written first, from the keys of those batches alone.
    """
    known = set(store.batches(spark, "stored_uid_ranges"))
    if store.seed and SEED_BATCH not in known:
        store.append(uid_ranges(inputs.stored_messages(spark, store.seed)), "stored_uid_ranges", SEED_BATCH)
    for batch in store.batches(spark, "stored_messages"):
        if batch not in known:
            keys = store.read_batch(spark, "stored_messages", batch)
            store.append(uid_ranges(keys), "stored_uid_ranges", batch)
    return store.appended(spark, "stored_uid_ranges", schemas.UID_RANGES)


def _server_messages(spark: SparkSession, root: str | MailStore, store: MailStore, date: str) -> DataFrame:
    """Each message on the server once, and whether it is wanted: delivered since ``date`` and not stored."""
    keys = read_raw(spark, root).select(
        clean_mailbox(F.col("mailbox")).alias("mailbox"), "uid", "internal_ts", (F.col("internal_ts") >= cutoff_instant(date)).alias("recent")
    )
    found = outside_ranges(keys, stored_uid_ranges(spark, store))
    return found.withColumn("wanted", F.col("recent") & ~F.col("inside")).drop("recent", "inside")


def unstored_messages(
    spark: SparkSession, root: str | MailStore, store: MailStore | None = None, date: str = CUTOFF
) -> DataFrame:
    """Messages since the cut-off that are not stored, found without reading the stored keys."""
    store = inputs.store_to_update(spark, root, store, "unstored_messages")
    return _server_messages(spark, root, store, date).filter("wanted").select(*MESSAGE_KEY, "internal_ts")


def plan_fetch(
    spark: SparkSession, root: str | MailStore, store: MailStore | None = None, date: str = CUTOFF
) -> DataFrame:
    """The fewest UID ranges per folder that cover all new mail and no other message on the server.

    A range may run over UIDs that no message has.  With a ``store``, only mail
    stored since the last plan is read; the rest is known as ranges.
    """
    store = inputs.store_to_update(spark, root, store, "plan_fetch")
    return fetch_ranges(_server_messages(spark, root, store, date))


PLAN_FETCH_SQL = """
WITH server AS (
  SELECT DISTINCT trim(mailbox, '"') AS mailbox, uid, internal_ts >= TIMESTAMPTZ '2015-04-01 00:00:00+00' AS recent
  FROM raw_mail
),
flagged AS (
  SELECT *, recent AND NOT EXISTS (
    SELECT 1 FROM stored_messages s WHERE s.mailbox = server.mailbox AND s.uid = server.uid) AS wanted
  FROM server
),
runs AS (
  SELECT *, count(*) FILTER (WHERE NOT wanted) OVER (PARTITION BY mailbox ORDER BY uid) AS run FROM flagged
)
SELECT mailbox, min(uid) AS first_uid, max(uid) AS last_uid, count(*) AS n_messages
FROM runs WHERE wanted GROUP BY mailbox, run
"""
