"""Conversations over all raw mail, the imported answers (``reply_mail``) included."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mailyard.functions.addresses import address_matches
from mailyard.functions.dates import month_start
from mailyard.functions.headers import angle_id, first_header, header_block
from mailyard.operators.keys import MESSAGE_KEY, clean_mailbox
from mailyard.operators.parse import parse_raw
from mailyard.operators.quotes import split_replies
from mailyard.operators.threads import threads
from mailyard.plans.ingest import parse_keys
from mailyard.session import ensure_checkpoint_dir
from mailyard.sources.store import MailStore, archive_table


def _linked_messages(spark: SparkSession, root: str | MailStore) -> DataFrame:
    """Each message once: delivery time, subject, distinct sender addresses, own id and the id it answers.

    Written to the checkpoint folder, since its readers use it several times
    and the parse is the costly part.
    """
    raw = archive_table(spark, root, "raw_mail").unionByName(archive_table(spark, root, "reply_mail"))
    block = header_block(F.col("content"))
    linked = raw.select(
        clean_mailbox(F.col("mailbox")).alias("mailbox"),
        "uid",
        "internal_ts",
        "content",
        angle_id(first_header(block, "Message-ID")).alias("mid"),
        angle_id(first_header(block, "In-Reply-To")).alias("irt"),
    )
    senders = F.array_distinct(
        F.transform(address_matches(F.col("from_raw")), lambda m: F.lower(m["email_address"]))
    )
    parsed = parse_raw(linked, keep=("mid", "irt")).select(
        *MESSAGE_KEY, "internal_ts", "subject", senders.alias("senders"), "mid", "irt"
    )
    ensure_checkpoint_dir(spark)
    return parsed.repartition(*MESSAGE_KEY).distinct().checkpoint()


def answered_mail(spark: SparkSession, root: str | MailStore) -> DataFrame:
    """Each imported answer beside the message that it answers.

    ``(mailbox, uid, from_raw, body, answered_body)``, one row per answer whose
    message is kept and where both can be parsed.  Of several messages with the
    Message-ID, the smallest key counts.  Ids are matched first; only the messages
    of a pair are parsed.
    """
    answers = archive_table(spark, root, "reply_mail")
    raw = archive_table(spark, root, "raw_mail").unionByName(answers).withColumn("mailbox", clean_mailbox(F.col("mailbox")))
    block = header_block(F.col("content"))
    ids = raw.select(angle_id(first_header(block, "Message-ID")).alias("id"), F.struct(*MESSAGE_KEY).alias("answered"))
    ids = ids.filter("id is not null").groupBy("id").agg(F.min("answered").alias("answered"))
    named = answers.select(
        clean_mailbox(F.col("mailbox")).alias("mailbox"), "uid", angle_id(first_header(block, "In-Reply-To")).alias("id")
    )
    pairs = named.distinct().join(ids, "id").select(*MESSAGE_KEY, "answered")
    needed = pairs.select(*MESSAGE_KEY).unionByName(pairs.select("answered.*"))
    parsed = parse_keys(raw, needed, ("from_raw", "body", "error")).filter("error is null").drop("error")
    answered = parsed.select(F.struct(*MESSAGE_KEY).alias("answered"), F.col("body").alias("answered_body"))
    return pairs.join(parsed, MESSAGE_KEY).join(answered, "answered").drop("answered")


def new_reply_texts(spark: SparkSession, root: str | MailStore) -> DataFrame:
    """Every imported answer as its writer's own text, the quoted text and the signature."""
    mail = answered_mail(spark, root)
    return split_replies(mail.select(*MESSAGE_KEY, F.col("body").alias("text"), "answered_body"))


def conversation_status(spark: SparkSession, root: str | MailStore, sent_folder: str = "Sent") -> DataFrame:
    """Each conversation's size, span, subject and senders, and whether it awaits the owner's answer.

    It does unless its last message lies in ``sent_folder``.  The subject is
    that of the first message.
    """
    msgs = _linked_messages(spark, root)
    placed = msgs.join(threads(msgs), MESSAGE_KEY)
    moment = [F.col("internal_ts"), F.col("mailbox"), F.col("uid")]
    spans = placed.groupBy("thread_id").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.min(F.struct(*moment, F.col("subject"))).alias("first"),
        F.max(F.struct(*moment)).alias("last"),
    )
    people = (
        placed.select("thread_id", F.explode("senders").alias("sender"))
        .distinct()
        .groupBy("thread_id")
        .agg(F.array_sort(F.collect_list("sender")).alias("senders"))
    )
    return spans.join(people, "thread_id", "left").select(
        "thread_id",
        "n_messages",
        F.col("first.internal_ts").alias("started_at"),
        F.col("last.internal_ts").alias("last_at"),
        F.col("first.subject").alias("subject"),
        F.coalesce("senders", F.array().cast("array<string>")).alias("senders"),
        (F.col("last.mailbox") != sent_folder).alias("awaits_answer"),
    )


def reply_latency(spark: SparkSession, root: str | MailStore) -> DataFrame:
    """Median seconds from a message to its first answer, per correspondent and month of the message.

    Messages and answers are put in one time line per Message-ID, latest first;
    the earliest answer after a message is then the running minimum over the
    rows with a later time, so ids with many answers make no pairs.
    """
    msgs = _linked_messages(spark, root)
    asked = msgs.filter(F.col("mid").isNotNull()).select(
        F.col("mid").alias("id"), "internal_ts", "senders", F.lit(None).cast("timestamp").alias("answered_at")
    )
    answers = msgs.filter(F.col("irt").isNotNull()).select(
        F.col("irt").alias("id"),
        "internal_ts",
        F.lit(None).cast("array<string>").alias("senders"),
        F.col("internal_ts").alias("answered_at"),
    )
    at = F.unix_micros("internal_ts")
    later = Window.partitionBy("id").orderBy(at.desc()).rangeBetween(Window.unboundedPreceding, -1)
    timed = asked.unionByName(answers).withColumn("first_answer", F.min("answered_at").over(later))
    answered = timed.filter(F.col("senders").isNotNull() & F.col("first_answer").isNotNull())
    seconds = (F.unix_micros("first_answer") - at) / F.lit(1e6)
    return (
        answered.select(
            F.explode("senders").alias("email_address"),
            month_start(F.col("internal_ts")).alias("month"),
            seconds.alias("seconds"),
        )
        .groupBy("email_address", "month")
        .agg(F.count(F.lit(1)).alias("n_answered"), F.median("seconds").alias("median_seconds"))
    )
