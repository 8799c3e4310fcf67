"""Running counters over raw mail as it lands.

Each counter de-duplicates arriving messages by key with a streaming
``dropDuplicates`` (no watermark, so late mail still counts; the state store
keeps the keys seen, RocksDB-backed when configured), then hands each
micro-batch of first-seen messages to ``foreachBatch``, which appends that
batch's partial counts as folder ``epoch=<n>``, overwriting it on replay.
The current totals are the sum over epochs, a small partial aggregate.
Restarting from the checkpoint resumes both the de-duplication state and
the epoch numbering, so every message counts exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType, TimestampType

from mailyard.functions.addresses import address_matches
from mailyard.functions.dates import month_start
from mailyard.operators.keys import MESSAGE_KEY, clean_mailbox
from mailyard.operators.parse import parse_raw
from mailyard.session import new_run_dir
from mailyard.sources.store import archive_table
from mailyard.sources.tables import path_exists
from mailyard.streaming.source import raw_stream


def _messages(spark: SparkSession, raw_root: str, max_files_per_trigger: int | None) -> DataFrame:
    stream = raw_stream(spark, raw_root, max_files_per_trigger)
    return stream.withColumn("mailbox", clean_mailbox(F.col("mailbox")))


def _run(first_seen: DataFrame, per_batch, checkpoint: str) -> None:
    query = (
        first_seen.writeStream.foreachBatch(per_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _epochs(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    if not path_exists(spark, folder):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(folder).select(*schema.fieldNames())


def _write_epoch(df: DataFrame, folder: str, epoch: int) -> None:
    df.write.mode("overwrite").parquet(f"{folder}/epoch={epoch:012d}")


# -- messages per folder and delivery month -------------------------------------

MONTH_COUNTS = StructType(
    [StructField("mailbox", StringType()), StructField("month", DateType()), StructField("n_messages", LongType())]
)


def mailbox_month_counts(spark: SparkSession, out: str) -> DataFrame:
    """Current totals of a folder/month counter writing under ``out``."""
    return (
        _epochs(spark, f"{out}/counts", MONTH_COUNTS)
        .groupBy("mailbox", "month")
        .agg(F.sum("n_messages").alias("n_messages"))
    )


def stream_mailbox_month_counts(
    spark: SparkSession,
    root: str,
    out: str | None = None,
    checkpoint: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Running per-folder, per-delivery-month message counts; each key counts once."""
    out = out or new_run_dir(spark, "stream_mailbox_month_counts")
    checkpoint = checkpoint or f"{out}/_checkpoint"
    dated = _messages(spark, root, max_files_per_trigger).select(
        *MESSAGE_KEY, month_start(F.col("internal_ts")).alias("month")
    )
    first_seen = dated.dropDuplicates(MESSAGE_KEY)

    def per_batch(batch: DataFrame, epoch: int) -> None:
        counts = batch.groupBy("mailbox", "month").agg(F.count(F.lit(1)).alias("n_messages"))
        _write_epoch(counts, f"{out}/counts", epoch)

    _run(first_seen, per_batch, checkpoint)
    return mailbox_month_counts(spark, out)


# -- messages per sender host ---------------------------------------------------

HOST_COUNTS = StructType(
    [
        StructField("host_name", StringType()),
        StructField("n_messages", LongType()),
        StructField("first_seen", TimestampType()),
    ]
)


def _senders(spark: SparkSession, raw_root: str, max_files_per_trigger: int | None) -> DataFrame:
    """Each arriving message once, with its distinct From hosts.

    Messages are parsed where they are read, so that dropping repeats shuffles
    host names, not whole messages.  Messages that the parse job cannot store
    have no sender here either.
    """
    parsed = parse_raw(_messages(spark, raw_root, max_files_per_trigger))
    hosts = F.array_distinct(F.transform(address_matches(F.col("from_raw")), lambda m: m["host_name"]))
    return parsed.select(*MESSAGE_KEY, "internal_ts", hosts.alias("hosts")).dropDuplicates(MESSAGE_KEY)


def _sender_hosts(senders: DataFrame) -> DataFrame:
    """One row per message and From host."""
    return senders.select(*MESSAGE_KEY, "internal_ts", F.explode("hosts").alias("host_name"))


def sender_host_counts(spark: SparkSession, out: str) -> DataFrame:
    """Current totals of a sender-host counter writing under ``out``."""
    return (
        _epochs(spark, f"{out}/counts", HOST_COUNTS)
        .groupBy("host_name")
        .agg(F.sum("n_messages").alias("n_messages"), F.min("first_seen").alias("first_seen"))
    )


def stream_sender_host_counts(
    spark: SparkSession,
    root: str,
    out: str | None = None,
    checkpoint: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Running count of arriving messages per From host (exact case)."""
    out = out or new_run_dir(spark, "stream_sender_host_counts")
    checkpoint = checkpoint or f"{out}/_checkpoint"
    first_seen = _senders(spark, root, max_files_per_trigger)

    def per_batch(batch: DataFrame, epoch: int) -> None:
        counts = _sender_hosts(batch).groupBy("host_name").agg(
            F.count(F.lit(1)).alias("n_messages"), F.min("internal_ts").alias("first_seen")
        )
        _write_epoch(counts, f"{out}/counts", epoch)

    _run(first_seen, per_batch, checkpoint)
    return sender_host_counts(spark, out).select("host_name", "n_messages")


# -- first sighting of unregistered sender hosts -------------------------------

ALERTS = StructType([StructField("host_name", StringType()), StructField("alerted_at", TimestampType())])
ALERTS_BY_EPOCH = StructType([*ALERTS.fields, StructField("epoch", LongType())])


def stream_new_host_alerts(
    spark: SparkSession,
    root: str,
    hosts_root: str | None = None,
    out: str | None = None,
    checkpoint: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Alert once per unregistered From host the first time it arrives.

    Each epoch appends alerts for hosts of that batch missing from both the
    registry and the alerts of earlier epochs (a replayed epoch recomputes
    the same set), so a host is alerted at most once across restarts.  The
    result joins the alerts with the running totals: earliest delivery time
    and number of distinct messages with that host in From.
    """
    out = out or new_run_dir(spark, "stream_new_host_alerts")
    checkpoint = checkpoint or f"{out}/_checkpoint"
    registry = archive_table(spark, hosts_root or root, "mail_hosts").select("host_name")
    first_seen = _senders(spark, root, max_files_per_trigger)

    def per_batch(batch: DataFrame, epoch: int) -> None:
        rows = _sender_hosts(batch).join(registry, "host_name", "left_anti")
        counts = rows.groupBy("host_name").agg(
            F.count(F.lit(1)).alias("n_messages"), F.min("internal_ts").alias("first_seen")
        )
        _write_epoch(counts, f"{out}/counts", epoch)
        earlier = _epochs(spark, f"{out}/alerts", ALERTS_BY_EPOCH).filter(F.col("epoch") < epoch)
        fresh = (
            spark.read.schema(HOST_COUNTS)
            .parquet(f"{out}/counts/epoch={epoch:012d}")
            .select("host_name")
            .join(earlier.select("host_name"), "host_name", "left_anti")
            .withColumn("alerted_at", F.current_timestamp())
        )
        _write_epoch(fresh, f"{out}/alerts", epoch)

    _run(first_seen, per_batch, checkpoint)
    alerts = _epochs(spark, f"{out}/alerts", ALERTS).select("host_name")
    return alerts.join(sender_host_counts(spark, out), "host_name", "inner").select(
        "host_name", "first_seen", "n_messages"
    )
