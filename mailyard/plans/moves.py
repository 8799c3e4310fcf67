"""Follow mail that was moved on the server, instead of storing it again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mailyard import schemas
from mailyard.functions.headers import angle_id
from mailyard.operators.keys import MESSAGE_KEY, distinct_messages
from mailyard.plans import inputs
from mailyard.session import new_run_dir
from mailyard.sources.store import MailStore, archive_table


def message_places(stored: DataFrame, listings: DataFrame) -> DataFrame:
    """``(mailbox, uid, status, new_mailbox, new_uid)`` of each stored message, by the latest folder listing.

    A message is ``kept`` if its key is still listed.  Otherwise it has ``moved`` to
    a listed key with its Message-ID that no stored message holds: messages that
    share an id take such places in order, each place once.  The rest are ``gone``.
    """
    listed = listings.select("synced_at", *MESSAGE_KEY, angle_id(F.col("message_id")).alias("id"))
    latest = listings.agg(F.max("synced_at").alias("latest"))
    keys = listed.groupBy(*MESSAGE_KEY).agg(
        F.max("synced_at").alias("last_seen"), F.max(F.when(F.col("id").isNotNull(), F.struct("synced_at", "id")))["id"].alias("id")
    )
    keys = keys.join(F.broadcast(latest)).withColumn("listed", F.col("last_seen") == F.col("latest"))
    keys = keys.select(*MESSAGE_KEY, "id", "listed")
    both = keys.join(stored.select(*MESSAGE_KEY, F.lit(True).alias("stored")), MESSAGE_KEY, "full_outer")
    is_stored, is_listed = F.coalesce("stored", F.lit(False)), F.coalesce("listed", F.lit(False))
    # Stored keys that are no longer listed and listed keys that are not stored, each numbered within their id.
    both = both.select(*MESSAGE_KEY, "id", is_stored.alias("stored"), is_listed.alias("listed"))
    adrift = both.filter((F.col("stored") != F.col("listed")) & F.col("id").isNotNull())
    turn = F.row_number().over(Window.partitionBy("id", "stored").orderBy(*MESSAGE_KEY))
    adrift = adrift.withColumn("turn", turn)
    places = adrift.filter("listed").select("id", "turn", F.col("mailbox").alias("new_mailbox"), F.col("uid").alias("new_uid"))
    moved = adrift.filter("stored").join(places, ["id", "turn"]).select(*MESSAGE_KEY, "new_mailbox", "new_uid")
    status = F.when(F.col("listed"), "kept").when(F.col("new_uid").isNotNull(), "moved").otherwise("gone")
    found = both.filter("stored").join(moved, MESSAGE_KEY, "left")
    return found.select(*MESSAGE_KEY, status.alias("status"), "new_mailbox", "new_uid")


def rekey_moved_mail(spark: SparkSession, root: str | MailStore, out: str | None = None) -> DataFrame:
    """Write the message and address tables with the keys that moved messages have now.

    They go to ``stored_messages`` and ``mail_addresses`` under ``out`` (default: a
    fresh run folder), never over the tables being read.  Messages that are gone
    stay as they are, and a run on the written tables changes nothing.  Returns what
    became of each stored message.
    """
    out = out or new_run_dir(spark, "rekey_moved_mail")
    stored = inputs.stored_messages(spark, root)
    places = message_places(distinct_messages(stored), archive_table(spark, root, "folder_listings"))
    places.write.parquet(f"{out}/message_places")
    places = spark.read.schema(places.schema).parquet(f"{out}/message_places")
    moved = places.filter("status = 'moved'").select(*MESSAGE_KEY, "new_mailbox", "new_uid")
    # Whole messages stay where they are read if the moved ones' keys fit in every task.
    moved = F.broadcast(moved) if moved.count() <= inputs.MAX_BROADCAST_KEYS else moved
    for table, uid, schema in (
        (stored, "uid", schemas.STORED_MESSAGES),
        (inputs.mail_addresses(spark, root), "source_uid", schemas.MAIL_ADDRESSES),
    ):
        rekeyed = table.join(moved.withColumnRenamed("uid", uid), ["mailbox", uid], "left").withColumns(
            {"mailbox": F.coalesce("new_mailbox", "mailbox"), uid: F.coalesce("new_uid", uid)}
        )
        name = "stored_messages" if uid == "uid" else "mail_addresses"
        rekeyed.select(*schema.fieldNames()).write.mode("errorifexists").parquet(f"{out}/{name}")
    return places


REKEY_MOVED_MAIL_SQL = r"""
WITH s AS (SELECT DISTINCT mailbox, uid FROM stored_messages),
l AS (
  SELECT DISTINCT synced_at, mailbox, uid, nullif(regexp_extract(message_id, '<([^>]*)>', 1), '') AS id FROM folder_listings
),
now AS (SELECT DISTINCT mailbox, uid FROM l WHERE synced_at = (SELECT max(synced_at) FROM l)),
ids AS (SELECT mailbox, uid, arg_max(id, synced_at) AS id FROM l WHERE id IS NOT NULL GROUP BY mailbox, uid),
adrift AS (
  SELECT id, mailbox, uid, row_number() OVER (PARTITION BY id ORDER BY mailbox, uid) AS turn
  FROM s JOIN ids USING (mailbox, uid) ANTI JOIN now USING (mailbox, uid)
),
free AS (
  SELECT id, mailbox, uid, row_number() OVER (PARTITION BY id ORDER BY mailbox, uid) AS turn
  FROM now JOIN ids USING (mailbox, uid) ANTI JOIN s USING (mailbox, uid)
)
SELECT s.mailbox, s.uid,
       CASE WHEN now.uid IS NOT NULL THEN 'kept' WHEN free.uid IS NOT NULL THEN 'moved' ELSE 'gone' END AS status,
       free.mailbox AS new_mailbox, free.uid AS new_uid
FROM s
LEFT JOIN now ON now.mailbox = s.mailbox AND now.uid = s.uid
LEFT JOIN adrift ON adrift.mailbox = s.mailbox AND adrift.uid = s.uid
LEFT JOIN free ON free.id = adrift.id AND free.turn = adrift.turn
"""
