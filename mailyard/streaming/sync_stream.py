"""The incremental sync over raw mail as it lands.

``readStream`` over the raw table feeds ``foreachBatch``, which runs the
batch sync (``mailyard.plans.ingest.sync_batch``) on each micro-batch with
a batch id derived from the epoch.  The sink is idempotent per epoch: a
replayed epoch overwrites its own batch folders and ignores them when it
looks for already-stored keys, so a restart from the checkpoint neither
loses nor duplicates rows.  No event-time watermark is used: late mail for
old months is still stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mailyard import schemas
from mailyard.plans import inputs
from mailyard.plans.ingest import CUTOFF, sync_batch
from mailyard.sources.store import MailStore
from mailyard.streaming.source import epoch_batch_id, raw_stream


def start_sync_stream(
    spark: SparkSession,
    raw_root: str,
    store: MailStore,
    checkpoint: str,
    date: str = CUTOFF,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Start the streaming sync; returns the ``StreamingQuery``."""

    def per_batch(batch: DataFrame, epoch: int) -> None:
        sync_batch(spark, batch, store, epoch_batch_id(epoch), date)

    writer = (
        raw_stream(spark, raw_root, max_files_per_trigger)
        .writeStream.foreachBatch(per_batch)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def sync_mail_stream(
    spark: SparkSession,
    root: str,
    raw_root: str | None = None,
    store: MailStore | None = None,
    checkpoint: str | None = None,
    date: str = CUTOFF,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Run the streaming sync over everything available and return the appended messages."""
    store = inputs.store_to_update(spark, root, store, "sync_mail_stream")
    checkpoint = checkpoint or f"{store.root}/_checkpoints/sync_mail_stream"
    query = start_sync_stream(spark, raw_root or root, store, checkpoint, date, max_files_per_trigger)
    query.awaitTermination()
    return store.appended(spark, "stored_messages", schemas.SYNCED_MESSAGES, prefix="stream-")
