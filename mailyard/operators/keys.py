"""Message identity and de-duplication.

A message is identified by ``(mailbox, uid)``: an IMAP UID is unique only
inside one folder.  Replayed appends leave exact copies, so every report
first reduces each table to one row per key; any copy stands for the rest.

De-duplication shuffles rows by their message key and then drops exact
copies with a hash aggregate inside each partition: one exchange, no sort,
and the partitioning by ``(mailbox, uid)`` (``(mailbox, source_uid)`` for
address rows) is the one the following join on the message key needs, so
the join reuses it instead of shuffling again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MESSAGE_KEY = ["mailbox", "uid"]
ADDRESS_KEY = ["mailbox", "source_uid", "source_field", "pos"]


def clean_mailbox(mailbox: Column) -> Column:
    """Folder name with surrounding double quotes removed."""
    return F.btrim(mailbox, F.lit('"'))


def distinct_messages(stored: DataFrame, *columns: str) -> DataFrame:
    """One row per stored message key, with the requested columns.

    Rows sharing a key are copies, so dropping exact duplicates leaves one
    row per key.
    """
    return stored.select(*MESSAGE_KEY, *columns).repartition(*MESSAGE_KEY).distinct()


def distinct_raw(raw: DataFrame) -> DataFrame:
    """One row per raw message key, folder quotes removed, all columns kept.

    Rows sharing a key are promised to be copies, so exact duplicates are
    dropped after shuffling by key.
    """
    cleaned = raw.withColumn("mailbox", clean_mailbox(F.col("mailbox")))
    return cleaned.repartition(*MESSAGE_KEY).distinct()


def distinct_addresses(addresses: DataFrame, *columns: str) -> DataFrame:
    """One row per address match ``(mailbox, source_uid, source_field, pos)``."""
    return addresses.select(*ADDRESS_KEY, *columns).repartition("mailbox", "source_uid").distinct()


def belonging(addresses: DataFrame, messages: DataFrame, *message_columns: str) -> DataFrame:
    """Address rows of stored messages, with the requested message columns.

    ``messages`` must already be one row per key (see ``distinct_messages``),
    so an inner join on the key keeps each address row at most once.  An
    inner join (rather than a semi join, which the optimizer would push below
    the address de-duplication) lets both sides keep their partitioning by
    message key, so the join adds no exchange of its own.
    """
    right = messages.select(
        F.col("mailbox"), F.col("uid").alias("source_uid"), *[F.col(c) for c in message_columns]
    )
    return addresses.join(right, ["mailbox", "source_uid"], "inner")


def with_role(addresses: DataFrame, *roles: str) -> DataFrame:
    """Address rows of the given roles ('to', 'from', 'cc')."""
    if len(roles) == 1:
        return addresses.filter(F.col("source_field") == roles[0])
    return addresses.filter(F.col("source_field").isin(*roles))
