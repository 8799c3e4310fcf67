"""Reports over the stored message, address and host tables.

Every job takes ``(spark, root)`` - the folder holding the tables - plus its
parameters, and returns a lazy DataFrame.  Shared rules:

* stored messages are the distinct rows of ``stored_messages`` by
  ``(mailbox, uid)``; address rows are the distinct rows of
  ``mail_addresses``; an address row belongs to the stored message with the
  same mailbox and ``uid = source_uid``;
* hosts join the registry on exactly equal ``host_name``;
* role and category filters run before joins, the host registry (small)
  is joined before the message table (large), and the message table is
  joined on its key only with the columns the report prints, so ``body``
  is read only by the reports that show it.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mailyard.functions.dates import month_start, month_text, with_sent_timestamp, year_text
from mailyard.operators.hosts import categories_as_of
from mailyard.operators.keys import belonging
from mailyard.plans import inputs
from mailyard.sources.store import archive_table

RECRUITER = "recruiter"

# Last sort keys of the listings: they let a sort split a busy host or month over many tasks.
ROW_ORDER = ("mailbox", "source_uid", "pos")


# -- recipients and senders ---------------------------------------------------

def messages_with_recipients(spark: SparkSession, root: str) -> DataFrame:
    """Every stored message with each of its To recipients (NULLs when none).

    The 'to' filter runs before the left outer join, so messages without
    recipients keep exactly one NULL-padded row.
    """
    msgs = inputs.messages(spark, root, "sent", "subject")
    to_rows = inputs.addresses(spark, root, "to").select(
        "mailbox",
        F.col("source_uid").alias("uid"),
        F.col("name").alias("to_name"),
        F.col("email_address").alias("to_email"),
        F.col("host_name").alias("to_email_host"),
    )
    return msgs.join(to_rows, ["mailbox", "uid"], "left").select(
        "uid", "mailbox", "sent", "subject", "to_name", "to_email", "to_email_host"
    )


MESSAGES_WITH_RECIPIENTS_SQL = """
WITH m AS (SELECT DISTINCT mailbox, uid, sent, subject FROM stored_messages),
a AS (SELECT DISTINCT * FROM mail_addresses WHERE source_field = 'to')
SELECT m.uid, m.mailbox, m.sent, m.subject, a.name AS to_name,
       a.email_address AS to_email, a.host_name AS to_email_host
FROM m LEFT JOIN a ON a.mailbox = m.mailbox AND a.source_uid = m.uid
"""


def _registered_senders(
    spark: SparkSession, root: str, hosts: DataFrame, columns: tuple[str, ...] = ("email_address", "name", "host_name")
) -> DataFrame:
    senders = inputs.addresses(spark, root, "from", columns=columns)
    return senders.join(hosts.select("host_name", "category"), "host_name", "inner")


def senders_by_category(spark: SparkSession, root: str) -> DataFrame:
    """From addresses of stored mail on registered hosts, with the host's category.

    Sorted by category then host name, NULL first.
    """
    rows = _registered_senders(spark, root, inputs.mail_hosts(spark, root))
    msgs = inputs.messages(spark, root, "subject", "sent")
    joined = belonging(rows, msgs, "subject", "sent")
    return joined.select(
        "category", "host_name", "source_uid", "name", "email_address", "subject", "mailbox", "sent"
    ).orderBy(F.col("category").asc_nulls_first(), F.col("host_name").asc_nulls_first(), *ROW_ORDER)


SENDERS_BY_CATEGORY_SQL = """
WITH m AS (SELECT DISTINCT mailbox, uid, sent, subject FROM stored_messages),
a AS (SELECT DISTINCT * FROM mail_addresses WHERE source_field = 'from')
SELECT h.category, h.host_name, a.source_uid, a.name, a.email_address, m.subject, m.mailbox, m.sent
FROM a JOIN m ON a.mailbox = m.mailbox AND a.source_uid = m.uid
JOIN mail_hosts h ON h.host_name = a.host_name
ORDER BY h.category NULLS FIRST, h.host_name NULLS FIRST
"""


def uncategorized_host_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per registered sender host with a NULL category: From rows of stored mail.

    Counts address rows, so two From addresses on one host in one message
    count twice.  '??' and '' are categories and do not qualify.
    """
    hosts = inputs.mail_hosts(spark, root).filter(F.col("category").isNull())
    rows = _registered_senders(spark, root, hosts, columns=("host_name",))
    msgs = inputs.messages(spark, root)
    counted = belonging(rows, msgs).groupBy("host_name").agg(F.count(F.lit(1)).alias("num_emails"))
    return counted.select(
        "host_name", F.lit(None).cast("string").alias("category"), "num_emails"
    ).orderBy("host_name")


UNCATEGORIZED_HOST_COUNTS_SQL = """
WITH m AS (SELECT DISTINCT mailbox, uid FROM stored_messages),
a AS (SELECT DISTINCT * FROM mail_addresses WHERE source_field = 'from')
SELECT h.host_name, h.category, count(*) AS num_emails
FROM a JOIN m ON a.mailbox = m.mailbox AND a.source_uid = m.uid
JOIN mail_hosts h ON h.host_name = a.host_name
WHERE h.category IS NULL
GROUP BY h.host_name, h.category
ORDER BY h.host_name
"""


def uncategorized_messages(spark: SparkSession, root: str) -> DataFrame:
    """From rows and bodies of stored mail whose registered host has no category."""
    hosts = inputs.mail_hosts(spark, root).filter(F.col("category").isNull())
    rows = _registered_senders(spark, root, hosts)
    msgs = inputs.messages_of(spark, root, rows, "subject", "sent", "body")
    joined = belonging(rows, msgs, "subject", "sent", "body")
    return joined.select(
        "category", "host_name", "source_uid", "name", "email_address", "subject", "mailbox", "sent", "body"
    ).orderBy("host_name", *ROW_ORDER)


UNCATEGORIZED_MESSAGES_SQL = """
WITH m AS (SELECT DISTINCT mailbox, uid, sent, subject, body FROM stored_messages),
a AS (SELECT DISTINCT * FROM mail_addresses WHERE source_field = 'from')
SELECT h.category, h.host_name, a.source_uid, a.name, a.email_address, m.subject, m.mailbox, m.sent, m.body
FROM a JOIN m ON a.mailbox = m.mailbox AND a.source_uid = m.uid
JOIN mail_hosts h ON h.host_name = a.host_name
WHERE h.category IS NULL
ORDER BY h.host_name
"""


def unregistered_sender_counts(spark: SparkSession, root: str) -> DataFrame:
    """Sender hosts of stored mail missing from the registry, which category reports drop."""
    senders = inputs.addresses(spark, root, "from", columns=("host_name",))
    unregistered = senders.join(inputs.mail_hosts(spark, root).select("host_name"), "host_name", "left_anti")
    rows = belonging(unregistered, inputs.messages(spark, root))
    return rows.groupBy("host_name").agg(
        F.count(F.lit(1)).alias("num_emails"),
        F.count_distinct("mailbox", "source_uid").alias("n_messages"),
    )


UNREGISTERED_SENDER_COUNTS_SQL = """
WITH m AS (SELECT DISTINCT mailbox, uid FROM stored_messages),
a AS (SELECT DISTINCT * FROM mail_addresses WHERE source_field = 'from')
SELECT a.host_name, count(*) AS num_emails, count(DISTINCT (a.mailbox, a.source_uid)) AS n_messages
FROM a JOIN m ON a.mailbox = m.mailbox AND a.source_uid = m.uid
WHERE a.host_name NOT IN (SELECT host_name FROM mail_hosts WHERE host_name IS NOT NULL)
GROUP BY a.host_name
"""


# -- one category -------------------------------------------------------------

def _category_rows(spark: SparkSession, root: str, category: str, *message_columns: str) -> DataFrame:
    """Address rows on hosts of ``category`` with message columns.

    The category filter and the registry join shrink the rows first; the
    send time is parsed after the message join, only for rows that remain.
    """
    hosts = inputs.mail_hosts(spark, root).filter(F.col("category") == category)
    rows = inputs.addresses(spark, root, columns=("email_address", "name", "host_name"))
    rows = rows.join(hosts.select("host_name", "category"), "host_name", "inner")
    wanted = [c for c in message_columns if c != "sent_ts"]
    if "sent_ts" in message_columns and "sent" not in wanted:
        wanted.append("sent")
    # Whole bodies are shuffled for the messages of this category only.
    found = inputs.messages_of(spark, root, rows, *wanted) if "body" in wanted else inputs.messages(spark, root, *wanted)
    joined = belonging(rows, found, *wanted)
    if "sent_ts" in message_columns:
        joined = with_sent_timestamp(joined)
    return joined


def category_messages(spark: SparkSession, root: str, category: str = RECRUITER) -> DataFrame:
    """Every address row, any role, on hosts of ``category``, with year and month.

    Year and month are the UTC year / month of the parsed Date, NULL when
    unreadable (the row stays).  Sorted by year, then month, descending.
    """
    rows = _category_rows(spark, root, category, "subject", "sent", "sent_ts", "body")
    return rows.select(
        "category",
        "source_uid",
        "name",
        "email_address",
        "subject",
        "mailbox",
        "sent",
        year_text(F.col("sent_ts")).alias("year"),
        month_text(F.col("sent_ts")).alias("month"),
        "body",
    ).orderBy(F.col("year").desc(), F.col("month").desc(), *ROW_ORDER, "source_field")


def category_monthly_counts(spark: SparkSession, root: str, category: str = RECRUITER) -> DataFrame:
    """Distinct messages per address and month on hosts of ``category``.

    An address seen twice in one message, or in To and CC, counts once.
    """
    rows = _category_rows(spark, root, category, "sent_ts")
    dated = rows.select(
        "email_address",
        year_text(F.col("sent_ts")).alias("year"),
        month_text(F.col("sent_ts")).alias("month"),
        "mailbox",
        "source_uid",
    )
    return (
        dated.groupBy("email_address", "year", "month")
        .agg(F.count_distinct("mailbox", "source_uid").alias("num_emails"))
        .orderBy(F.col("year").desc(), F.col("month").desc())
    )


def contact_summary(spark: SparkSession, root: str, category: str = RECRUITER) -> DataFrame:
    """Per address on hosts of ``category``: first / last contact and counts by role."""
    rows = _category_rows(spark, root, category, "sent_ts")
    msg = F.struct("mailbox", "source_uid")

    def in_role(role: str):
        return F.count_distinct(F.when(F.col("source_field") == role, msg))

    return rows.groupBy("email_address").agg(
        F.count_distinct("mailbox", "source_uid").alias("n_messages"),
        in_role("from").alias("n_from"),
        in_role("to").alias("n_to"),
        in_role("cc").alias("n_cc"),
        F.min("sent_ts").alias("first_sent"),
        F.max("sent_ts").alias("last_sent"),
        F.array_sort(F.collect_set("mailbox")).alias("mailboxes"),
    )


def category_share(spark: SparkSession, root: str) -> DataFrame:
    """Share of stored sender rows per host category ('unregistered' when not in the registry)."""
    senders = belonging(inputs.addresses(spark, root, "from", columns=("host_name",)), inputs.messages(spark, root))
    hosts = inputs.mail_hosts(spark, root).select("host_name", "category", F.lit(True).alias("_reg"))
    labelled = senders.join(hosts, "host_name", "left").select(
        "host_name",
        F.when(F.col("_reg").isNull(), F.lit("unregistered")).otherwise(F.col("category")).alias("category"),
    )
    per_category = labelled.groupBy("category").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("host_name").alias("n_hosts")
    )
    total = F.sum("n_rows").over(Window.partitionBy())
    return per_category.select(
        "category", "n_rows", "n_hosts", (F.col("n_rows") / total).cast("double").alias("share")
    )


CATEGORY_SHARE_SQL = """
WITH m AS (SELECT DISTINCT mailbox, uid FROM stored_messages),
a AS (SELECT DISTINCT * FROM mail_addresses WHERE source_field = 'from'),
r AS (
  SELECT a.host_name,
         CASE WHEN h.host_name IS NULL THEN 'unregistered' ELSE h.category END AS category
  FROM a JOIN m ON a.mailbox = m.mailbox AND a.source_uid = m.uid
  LEFT JOIN mail_hosts h ON h.host_name = a.host_name
)
SELECT category, count(*) AS n_rows, count(DISTINCT host_name) AS n_hosts,
       count(*) / sum(count(*)) OVER () AS share
FROM r GROUP BY category
"""


# -- dates --------------------------------------------------------------------

def sent_timestamps(spark: SparkSession, root: str) -> DataFrame:
    """Each stored message's raw Date text and its UTC instant (NULL when unreadable)."""
    return inputs.messages(spark, root, "sent", "sent_ts")


def sent_year_audit(spark: SparkSession, root: str, now: datetime | None = None) -> DataFrame:
    """Raw date, parsed UTC year and the current year, per stored message.

    ``now`` is a UTC instant (a zone-less value is taken as UTC); by default
    the time of the run.
    """
    if now is not None and now.tzinfo is None:
        now = now.replace(tzinfo=timezone.utc)
    now_col = F.lit(now) if now is not None else F.current_timestamp()
    return inputs.messages(spark, root, "sent", "sent_ts").select(
        "mailbox",
        "uid",
        "sent",
        year_text(F.col("sent_ts")).alias("sent_year"),
        year_text(now_col).alias("current_year"),
    )


def unparseable_dates(spark: SparkSession, root: str) -> DataFrame:
    """Stored messages per raw Date text that cannot be read (NULL text is a group)."""
    msgs = inputs.messages(spark, root, "sent", "sent_ts")
    return msgs.filter(F.col("sent_ts").isNull()).groupBy("sent").agg(F.count(F.lit(1)).alias("n_messages"))


# -- volumes ------------------------------------------------------------------

def monthly_volume_by_mailbox(spark: SparkSession, root: str) -> DataFrame:
    """Stored messages and body characters per folder and sending month (NULL month kept)."""
    msgs = inputs.messages(spark, root, "sent_ts", "body_chars")
    return msgs.groupBy("mailbox", month_start(F.col("sent_ts")).alias("month")).agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.coalesce(F.sum("body_chars"), F.lit(0)).cast("long").alias("body_chars"),
    )


def monthly_volume_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Stored messages per sender-host category and sending month.

    'unregistered' for hosts missing from the registry, NULL for registered
    hosts without a category, 'no sender' for messages with no From row.  A
    message with senders in two categories counts in both.
    """
    msgs = inputs.messages(spark, root, "sent_ts").select(
        "mailbox", "uid", month_start(F.col("sent_ts")).alias("month")
    )
    senders = inputs.addresses(spark, root, "from", columns=("host_name",)).select(
        "mailbox", F.col("source_uid").alias("uid"), "host_name"
    )
    hosts = inputs.mail_hosts(spark, root).select("host_name", "category", F.lit(True).alias("_reg"))
    sender_cats = senders.join(hosts, "host_name", "left").select(
        "mailbox",
        "uid",
        F.when(F.col("_reg").isNull(), F.lit("unregistered")).otherwise(F.col("category")).alias("category"),
        F.lit(True).alias("_has"),
    )
    joined = msgs.join(sender_cats, ["mailbox", "uid"], "left").select(
        "mailbox",
        "uid",
        "month",
        F.when(F.col("_has").isNull(), F.lit("no sender")).otherwise(F.col("category")).alias("category"),
    )
    return joined.groupBy("category", "month").agg(F.count_distinct("mailbox", "uid").alias("n_messages"))


def recipient_fanout(spark: SparkSession, root: str) -> DataFrame:
    """Stored messages per folder and number of extracted To + CC rows (0 included)."""
    msgs = inputs.messages(spark, root)
    per_message = (
        inputs.addresses(spark, root, "to", "cc", columns=())
        .groupBy("mailbox", "source_uid")
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumnRenamed("source_uid", "uid")
    )
    counted = msgs.join(per_message, ["mailbox", "uid"], "left").select(
        "mailbox", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n_recipients")
    )
    return counted.groupBy("mailbox", "n_recipients").agg(F.count(F.lit(1)).alias("n_messages"))


RECIPIENT_FANOUT_SQL = """
WITH m AS (SELECT DISTINCT mailbox, uid FROM stored_messages),
a AS (SELECT DISTINCT * FROM mail_addresses WHERE source_field IN ('to', 'cc')),
c AS (
  SELECT m.mailbox, m.uid, count(a.source_uid) AS n_recipients
  FROM m LEFT JOIN a ON a.mailbox = m.mailbox AND a.source_uid = m.uid
  GROUP BY m.mailbox, m.uid
)
SELECT mailbox, n_recipients, count(*) AS n_messages FROM c GROUP BY mailbox, n_recipients
"""


# -- rankings -----------------------------------------------------------------

def top_sender_hosts(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The ``k`` sender hosts with the most stored messages, ties by host name.

    The count is a partial aggregate; the ranking window sees one row per
    host, not one per message.
    """
    senders = belonging(inputs.addresses(spark, root, "from", columns=("host_name",)), inputs.messages(spark, root))
    per_host = senders.groupBy("host_name").agg(F.count_distinct("mailbox", "source_uid").alias("n_messages"))
    top = per_host.orderBy(F.col("n_messages").desc(), F.col("host_name").asc()).limit(k)
    ranked = top.withColumn(
        "rank",
        F.row_number().over(Window.orderBy(F.col("n_messages").desc(), F.col("host_name").asc())).cast("int"),
    )
    hosts = inputs.mail_hosts(spark, root).select("host_name", "category")
    return ranked.join(hosts, "host_name", "left").select("rank", "host_name", "category", "n_messages")


TOP_SENDER_HOSTS_SQL = """
WITH m AS (SELECT DISTINCT mailbox, uid FROM stored_messages),
a AS (SELECT DISTINCT * FROM mail_addresses WHERE source_field = 'from'),
c AS (
  SELECT a.host_name, count(DISTINCT (a.mailbox, a.source_uid)) AS n_messages
  FROM a JOIN m ON a.mailbox = m.mailbox AND a.source_uid = m.uid GROUP BY a.host_name
),
r AS (SELECT *, CAST(row_number() OVER (ORDER BY n_messages DESC, host_name) AS INTEGER) AS rank FROM c)
SELECT r.rank, r.host_name, h.category, r.n_messages
FROM r LEFT JOIN mail_hosts h ON h.host_name = r.host_name
WHERE r.rank <= 20
"""


def top_senders_per_month(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """For each sending month (NULL month included), the ``k`` busiest sender addresses."""
    msgs = inputs.messages(spark, root, "sent_ts").select(
        "mailbox", F.col("uid").alias("source_uid"), month_start(F.col("sent_ts")).alias("month")
    )
    senders = inputs.addresses(spark, root, "from", columns=("email_address",))
    rows = senders.join(msgs, ["mailbox", "source_uid"], "inner")
    counts = rows.groupBy("month", "email_address").agg(
        F.count_distinct("mailbox", "source_uid").alias("n_messages")
    )
    return top_k_per_group(counts, "month", [F.col("n_messages").desc(), F.col("email_address").asc()], k).select(
        "month", "rank", "email_address", "n_messages"
    )


def top_k_per_group(df: DataFrame, group: str, order: list, k: int, buckets: int = 64) -> DataFrame:
    """Exact top ``k`` rows per ``group`` by ``order``, adding ``rank`` (1 = first).

    Two stages, so one huge group is never sorted whole in one task: rows are
    ranked within (group, hash bucket) and only each bucket's first ``k``
    survive; the group's overall top ``k`` is always among those survivors,
    which are ranked again per group.  ``order`` must be a total order.
    """
    bucket = F.abs(F.xxhash64(*[c for c in df.columns if c != group])) % buckets
    staged = df.withColumn("_bucket", bucket)
    local = Window.partitionBy(group, "_bucket").orderBy(*order)
    survivors = staged.withColumn("_r", F.row_number().over(local)).filter(F.col("_r") <= k).drop("_r", "_bucket")
    overall = Window.partitionBy(group).orderBy(*order)
    return survivors.withColumn("rank", F.row_number().over(overall).cast("int")).filter(F.col("rank") <= k)


# -- people -------------------------------------------------------------------

def correspondents(spark: SparkSession, root: str, sent_folder: str = "Sent") -> DataFrame:
    """Per lower-cased address: messages received from it and sent to it."""
    msgs = inputs.messages(spark, root, "sent_ts").withColumnRenamed("uid", "source_uid")
    rows = inputs.addresses(spark, root, columns=("email_address",)).join(msgs, ["mailbox", "source_uid"], "inner")
    in_sent = F.col("mailbox") == sent_folder
    received = (~in_sent) & (F.col("source_field") == "from")
    sent_to = in_sent & F.col("source_field").isin("to", "cc")
    relevant = rows.filter(received | sent_to).select(
        F.lower("email_address").alias("email_address"),
        "mailbox",
        "source_uid",
        "sent_ts",
        received.alias("is_received"),
    )
    msg = F.struct("mailbox", "source_uid")
    return relevant.groupBy("email_address").agg(
        F.count_distinct(F.when(F.col("is_received"), msg)).alias("received"),
        F.count_distinct(F.when(~F.col("is_received"), msg)).alias("sent_to"),
        F.min("sent_ts").alias("first_seen"),
    )


def category_as_of_message(spark: SparkSession, root: str) -> DataFrame:
    """Each stored From row with the category its host had when the message was sent."""
    msgs = inputs.messages(spark, root, "sent_ts").withColumnRenamed("uid", "source_uid")
    senders = inputs.addresses(spark, root, "from", columns=("host_name",))
    rows = senders.join(msgs, ["mailbox", "source_uid"], "inner").select(
        "mailbox", "source_uid", "pos", "host_name", "sent_ts"
    )
    edits = archive_table(spark, root, "host_label_edits")
    return categories_as_of(rows, edits)


# -- DuckDB SQL stating the date-dependent reports, for tests -------------------

# Distinct stored messages with the UTC send time read from the raw Date text by
# the same rules as the JVM reader: comments dropped, white space collapsed,
# optional weekday, day, month abbreviation, 2/3/4-digit year, hh:mm[:ss], zone.
DATED_MESSAGES_CTE = r"""
dm0 AS (SELECT DISTINCT mailbox, uid, to_raw, from_raw, subject, cc_raw, sent, received, body FROM stored_messages),
dm1 AS (
  SELECT *, regexp_extract(
      trim(regexp_replace(regexp_replace(regexp_replace(coalesce(sent, ''),
           '\([^()]*\)', ' ', 'g'), '\([^()]*\)', ' ', 'g'), '\s+', ' ', 'g')),
      '^(?:(?i:mon|tue|wed|thu|fri|sat|sun) ?, ?)?(\d{1,2}) ([A-Za-z]{3}) (\d{2,4}) (\d{1,2}):(\d{2})(?::(\d{2}))? ([+-]\d{4}|[A-Za-z]+)$',
      ['d', 'mon', 'y', 'hh', 'mi', 'ss', 'z']) AS p
  FROM dm0
),
dm2 AS (
  SELECT *,
    TRY_CAST(nullif(p.d, '') AS INTEGER) AS d_,
    nullif(list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], lower(p.mon)), 0) AS mo_,
    CASE WHEN p.y = '' THEN NULL
         WHEN length(p.y) = 4 THEN TRY_CAST(p.y AS INTEGER)
         WHEN length(p.y) = 3 THEN TRY_CAST(p.y AS INTEGER) + 1900
         WHEN TRY_CAST(p.y AS INTEGER) < 50 THEN TRY_CAST(p.y AS INTEGER) + 2000
         ELSE TRY_CAST(p.y AS INTEGER) + 1900 END AS y_,
    TRY_CAST(nullif(p.hh, '') AS INTEGER) AS hh_,
    TRY_CAST(nullif(p.mi, '') AS INTEGER) AS mi_,
    coalesce(TRY_CAST(nullif(p.ss, '') AS INTEGER), 0) AS ss_,
    CASE WHEN regexp_matches(p.z, '^[+-][0-9]{4}$') THEN
           CASE WHEN TRY_CAST(substr(p.z, 4, 2) AS INTEGER) < 60 THEN
             (CASE WHEN substr(p.z, 1, 1) = '-' THEN -1 ELSE 1 END)
             * (TRY_CAST(substr(p.z, 2, 2) AS INTEGER) * 3600 + TRY_CAST(substr(p.z, 4, 2) AS INTEGER) * 60) END
         ELSE CASE upper(p.z) WHEN 'UT' THEN 0 WHEN 'GMT' THEN 0 WHEN 'Z' THEN 0
              WHEN 'EST' THEN -18000 WHEN 'EDT' THEN -14400 WHEN 'CST' THEN -21600 WHEN 'CDT' THEN -18000
              WHEN 'MST' THEN -25200 WHEN 'MDT' THEN -21600 WHEN 'PST' THEN -28800 WHEN 'PDT' THEN -25200 END
    END AS off_
  FROM dm1
),
dated_messages AS (
  SELECT mailbox, uid, to_raw, from_raw, subject, cc_raw, sent, received, body,
    CASE WHEN hh_ <= 23 AND mi_ <= 59 AND ss_ <= 59 AND off_ IS NOT NULL
         THEN try(make_timestamp(y_, mo_, d_, hh_, mi_, ss_)) - to_seconds(off_) END AS sent_ts
  FROM dm2
)"""

SENT_TIMESTAMPS_SQL = "WITH " + DATED_MESSAGES_CTE + "\nSELECT mailbox, uid, sent, sent_ts FROM dated_messages"

UNPARSEABLE_DATES_SQL = (
    "WITH " + DATED_MESSAGES_CTE + "\nSELECT sent, count(*) AS n_messages FROM dated_messages "
    "WHERE sent_ts IS NULL GROUP BY sent"
)

SENT_YEAR_AUDIT_SQL = (
    "WITH " + DATED_MESSAGES_CTE + "\nSELECT mailbox, uid, sent, strftime(sent_ts, '%Y') AS sent_year, "
    "strftime(current_timestamp AT TIME ZONE 'UTC', '%Y') AS current_year FROM dated_messages"
)

MONTHLY_VOLUME_BY_MAILBOX_SQL = (
    "WITH " + DATED_MESSAGES_CTE + "\nSELECT mailbox, CAST(date_trunc('month', sent_ts) AS DATE) AS month, "
    "count(*) AS n_messages, sum(length(body)) AS body_chars FROM dated_messages GROUP BY 1, 2"
)

CATEGORY_MESSAGES_SQL = "WITH " + DATED_MESSAGES_CTE + """,
a AS (SELECT DISTINCT * FROM mail_addresses)
SELECT h.category, a.source_uid, a.name, a.email_address, m.subject, m.mailbox, m.sent,
       strftime(m.sent_ts, '%Y') AS year, strftime(m.sent_ts, '%m') AS month, m.body
FROM a JOIN dated_messages m ON a.mailbox = m.mailbox AND a.source_uid = m.uid
JOIN mail_hosts h ON h.host_name = a.host_name
WHERE h.category = 'recruiter'
ORDER BY year DESC, month DESC
"""

CATEGORY_MONTHLY_COUNTS_SQL = "WITH " + DATED_MESSAGES_CTE + """,
a AS (SELECT DISTINCT * FROM mail_addresses)
SELECT a.email_address, strftime(m.sent_ts, '%Y') AS year, strftime(m.sent_ts, '%m') AS month,
       count(DISTINCT (a.mailbox, a.source_uid)) AS num_emails
FROM a JOIN dated_messages m ON a.mailbox = m.mailbox AND a.source_uid = m.uid
JOIN mail_hosts h ON h.host_name = a.host_name
WHERE h.category = 'recruiter'
GROUP BY 1, 2, 3
ORDER BY year DESC, month DESC
"""

MONTHLY_VOLUME_BY_CATEGORY_SQL = "WITH " + DATED_MESSAGES_CTE + """,
a AS (SELECT DISTINCT mailbox, source_uid, source_field, pos, host_name FROM mail_addresses WHERE source_field = 'from'),
c AS (
  SELECT m.mailbox, m.uid, CAST(date_trunc('month', m.sent_ts) AS DATE) AS month,
         CASE WHEN a.source_uid IS NULL THEN 'no sender'
              WHEN h.host_name IS NULL THEN 'unregistered'
              ELSE h.category END AS category
  FROM dated_messages m
  LEFT JOIN a ON a.mailbox = m.mailbox AND a.source_uid = m.uid
  LEFT JOIN mail_hosts h ON h.host_name = a.host_name
)
SELECT category, month, count(DISTINCT (mailbox, uid)) AS n_messages FROM c GROUP BY 1, 2
"""

TOP_SENDERS_PER_MONTH_SQL = "WITH " + DATED_MESSAGES_CTE + """,
a AS (SELECT DISTINCT mailbox, source_uid, source_field, pos, email_address FROM mail_addresses WHERE source_field = 'from'),
c AS (
  SELECT CAST(date_trunc('month', m.sent_ts) AS DATE) AS month, a.email_address,
         count(DISTINCT (a.mailbox, a.source_uid)) AS n_messages
  FROM a JOIN dated_messages m ON a.mailbox = m.mailbox AND a.source_uid = m.uid
  GROUP BY 1, 2
),
r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY month ORDER BY n_messages DESC, email_address) AS INTEGER) AS rank
  FROM c
)
SELECT month, rank, email_address, n_messages FROM r WHERE rank <= 5
"""

CONTACT_SUMMARY_SQL = "WITH " + DATED_MESSAGES_CTE + """,
a AS (SELECT DISTINCT * FROM mail_addresses),
r AS (
  SELECT a.email_address, a.source_field, a.mailbox, a.source_uid, m.sent_ts
  FROM a JOIN dated_messages m ON a.mailbox = m.mailbox AND a.source_uid = m.uid
  JOIN mail_hosts h ON h.host_name = a.host_name
  WHERE h.category = 'recruiter'
)
SELECT email_address,
       count(DISTINCT (mailbox, source_uid)) AS n_messages,
       count(DISTINCT (mailbox, source_uid)) FILTER (WHERE source_field = 'from') AS n_from,
       count(DISTINCT (mailbox, source_uid)) FILTER (WHERE source_field = 'to') AS n_to,
       count(DISTINCT (mailbox, source_uid)) FILTER (WHERE source_field = 'cc') AS n_cc,
       min(sent_ts) AS first_sent, max(sent_ts) AS last_sent,
       list_sort(list(DISTINCT mailbox)) AS mailboxes
FROM r GROUP BY email_address
"""

CORRESPONDENTS_SQL = "WITH " + DATED_MESSAGES_CTE + """,
a AS (SELECT DISTINCT * FROM mail_addresses),
r AS (
  SELECT lower(a.email_address) AS email_address, a.mailbox, a.source_uid, m.sent_ts,
         (a.mailbox <> 'Sent' AND a.source_field = 'from') AS is_received,
         (a.mailbox = 'Sent' AND a.source_field IN ('to', 'cc')) AS is_sent
  FROM a JOIN dated_messages m ON a.mailbox = m.mailbox AND a.source_uid = m.uid
)
SELECT email_address,
       count(DISTINCT (mailbox, source_uid)) FILTER (WHERE is_received) AS received,
       count(DISTINCT (mailbox, source_uid)) FILTER (WHERE is_sent) AS sent_to,
       min(sent_ts) AS first_seen
FROM r WHERE is_received OR is_sent GROUP BY email_address
"""

CATEGORY_AS_OF_MESSAGE_SQL = "WITH " + DATED_MESSAGES_CTE + """,
a AS (SELECT DISTINCT mailbox, source_uid, source_field, pos, host_name FROM mail_addresses WHERE source_field = 'from'),
e AS (SELECT DISTINCT trim(host_name) AS host_name, category, edited_at FROM host_label_edits),
r AS (
  SELECT a.mailbox, a.source_uid, a.pos, a.host_name, m.sent_ts
  FROM a JOIN dated_messages m ON a.mailbox = m.mailbox AND a.source_uid = m.uid
),
ranked AS (
  SELECT r.*, e.category,
         row_number() OVER (PARTITION BY r.mailbox, r.source_uid, r.pos
                            ORDER BY e.edited_at DESC NULLS LAST, e.category DESC NULLS LAST) AS rn
  FROM r LEFT JOIN e ON e.host_name = r.host_name AND e.edited_at <= r.sent_ts
)
SELECT mailbox, source_uid, pos, host_name, sent_ts, category FROM ranked WHERE rn = 1
"""
