"""Mail per sender host, kept up to date from each change alone.

The store holds what each batch adds: ``sender_counts`` has the From address rows
per host that a batch of mail brought, ``label_changes`` the latest edit per host of
a batch of label edits.  The current counts are sums, and the current labels maxima,
over the batches, so batches may come in any order and size.  A batch that is run
again writes the same rows to the same place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailyard import schemas
from mailyard.operators.hosts import latest_edits
from mailyard.operators.keys import belonging, distinct_addresses, distinct_messages, with_role
from mailyard.plans import inputs
from mailyard.plans.ingest import CUTOFF, sync_batch
from mailyard.sources.store import MailStore, archive_table, new_batch_id

#: The batch that holds the counts of the tables that the store starts from.
SEED_BATCH = "0-seed"


def _senders(addresses: DataFrame) -> DataFrame:
    """One row per From address match: ``mailbox, source_uid, pos`` and its host."""
    return distinct_addresses(with_role(addresses, "from"), "host_name").drop("source_field")


def _per_host(senders: DataFrame) -> DataFrame:
    return senders.groupBy("host_name").agg(F.count(F.lit(1)).alias("n_rows"))


def _count_seed(spark: SparkSession, store: MailStore) -> None:
    """Count the tables that the store starts from.

    From address rows whose message is not stored are set aside: they count as
    soon as it is.
    """
    senders = _senders(inputs.mail_addresses(spark, store.seed))
    messages = distinct_messages(inputs.stored_messages(spark, store.seed))
    stored = messages.withColumnRenamed("uid", "source_uid")
    store.append(senders.join(stored, ["mailbox", "source_uid"], "left_anti"), "senders_set_aside", SEED_BATCH)
    store.append(_per_host(belonging(senders, messages)), "sender_counts", SEED_BATCH)


def count_mail_batch(spark: SparkSession, store: MailStore, batch_id: str) -> None:
    """Add the mail that batch ``batch_id`` of the store brought; reads that batch alone.

    The batch may hold messages with their addresses (a sync) or addresses of
    messages stored earlier (an extraction run).  A new message whose From was
    extracted before it was stored counts with these rows.
    """
    messages = store.read_batch(spark, "stored_messages", batch_id).select("mailbox", F.col("uid").alias("source_uid"))
    aside = store.appended(spark, "senders_set_aside", schemas.SENDERS)
    due = aside.join(messages, ["mailbox", "source_uid"], "left_semi")
    new = _senders(store.read_batch(spark, "mail_addresses", batch_id))
    new = new.join(due, ["mailbox", "source_uid"], "left_anti")
    store.append(_per_host(new.unionByName(due)), "sender_counts", batch_id)


def count_new_mail(spark: SparkSession, store: MailStore) -> None:
    """Count every batch of the store that is not counted yet, be it from a sync, a stream or an extraction run."""
    counted = set(store.batches(spark, "sender_counts"))
    if store.seed and SEED_BATCH not in counted:
        _count_seed(spark, store)
    for batch in sorted({*store.batches(spark, "stored_messages"), *store.batches(spark, "mail_addresses")} - counted):
        count_mail_batch(spark, store, batch)


def apply_label_batch(spark: SparkSession, store: MailStore, edits: DataFrame, batch_id: str) -> None:
    """Apply a batch of hand label edits to the counts; of all edits of a host the latest holds."""
    store.append(latest_edits(edits, keep_time=True), "label_changes", batch_id)


def host_counts(spark: SparkSession, store: MailStore) -> DataFrame:
    """``(host_name, category, num_emails)``: each sender host with mail, from the written changes."""
    counts = store.appended(spark, "sender_counts", schemas.SENDER_COUNTS)
    counts = counts.groupBy("host_name").agg(F.sum("n_rows").alias("num_emails"))
    edits = latest_edits(store.appended(spark, "label_changes", schemas.LABEL_CHANGES))
    edited = edits.select("host_name", F.struct("category").alias("edit"))
    labelled = counts.join(store.hosts(spark), "host_name", "left").join(edited, "host_name", "left")
    category = F.when(F.col("edit").isNotNull(), F.col("edit.category")).otherwise(F.col("category"))
    return labelled.select("host_name", category.alias("category"), "num_emails")


def maintain_host_counts(
    spark: SparkSession, root: str | MailStore, store: MailStore | None = None, date: str = CUTOFF
) -> DataFrame:
    """Store new mail, imported answers included, and label edits; update each host's count from these alone.

    Two From addresses of a message on one host count twice.  Returns the hosts
    with mail and their current category.
    """
    store = inputs.store_to_update(spark, root, store, "maintain_host_counts")
    count_new_mail(spark, store)
    for table in ("raw_mail", "reply_mail"):
        sync_batch(spark, archive_table(spark, root, table), store, new_batch_id(), date)
        count_new_mail(spark, store)
    apply_label_batch(spark, store, archive_table(spark, root, "host_label_edits"), "all-edits")
    return host_counts(spark, store)

