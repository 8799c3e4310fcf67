"""Conversation threads from Message-ID and In-Reply-To."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailyard.operators.components import connected_components


def _node(kind: int, mailbox: Column, uid: Column) -> Column:
    return F.struct(F.lit(kind).alias("k"), mailbox.alias("mailbox"), uid.cast("long").alias("uid"))


def threads(msgs: DataFrame) -> DataFrame:
    """``(mailbox, uid, thread_id)`` of messages with their own id ``mid`` and the id ``irt`` they answer.

    ``msgs`` has one row per message and is read several times, so it should
    be written or checkpointed.  A Message-ID that is both some message's id and some message's
    In-Reply-To becomes a hub node linked to all of those messages, which
    connects exactly the messages the pairwise links would connect.
    """
    ids = msgs.select(F.col("mid").alias("hub")).filter(F.col("hub").isNotNull()).distinct()
    replied = msgs.select(F.col("irt").alias("hub")).filter(F.col("hub").isNotNull()).distinct()
    hubs = ids.join(replied, "hub")
    node = _node(0, F.col("mailbox"), F.col("uid"))
    hub_node = _node(1, F.col("hub"), F.lit(0))
    by_id = msgs.join(hubs, msgs["mid"] == hubs["hub"]).select(node.alias("a"), hub_node.alias("b"))
    by_reply = msgs.join(hubs, msgs["irt"] == hubs["hub"]).select(node.alias("a"), hub_node.alias("b"))
    found = connected_components(msgs.select(node.alias("node")), by_id.unionByName(by_reply))
    first = F.col("component")
    return found.select(
        F.col("node.mailbox").alias("mailbox"),
        F.col("node.uid").alias("uid"),
        F.concat(first["mailbox"], F.lit("/"), first["uid"].cast("string")).alias("thread_id"),
    )
