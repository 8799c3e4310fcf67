"""Ingest jobs: scan raw mail, find what is new, parse, store, extract.

The incremental sync reads raw mail with its fixed schema, applies the
delivery-date cut-off in the scan, finds new message keys with an anti join
over keys only, fetches and parses just the new messages, appends them and
their addresses as one batch of the store, and routes unparseable messages
to the reject log.  Every append is a ``batch=<id>`` folder that a replay
of the same batch overwrites, and every run excludes its own batch when it
looks for what is already stored, so re-runs and replays add nothing.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailyard import schemas
from mailyard.operators.extract import extract_addresses as extract_matches
from mailyard.operators.extract import extract_addresses_all as extract_all_matches
from mailyard.operators.extract import extraction_stats as field_stats
from mailyard.operators.fields import address_fields as unpivot_fields
from mailyard.operators.fields import pending_fields as pending
from mailyard.operators.keys import MESSAGE_KEY, clean_mailbox, distinct_addresses, distinct_messages
from mailyard.operators.parse import parse_raw, reject_rows, stored_rows
from mailyard.plans import inputs
from mailyard.session import new_run_dir
from mailyard.sources.export import list_export, read_messages
from mailyard.sources.raw import raw_scan as scan_raw
from mailyard.sources.raw import read_raw, since
from mailyard.sources.store import MailStore, archive_table, new_batch_id

CUTOFF = "2015-04-01"

PARSED_ORDER = [
    "uid", "mailbox", "to_raw", "from_raw", "subject", "cc_raw",
    "sent", "received", "body", "sent_ts", "error",
]


# -- scans and key sets -------------------------------------------------------

def raw_scan(spark: SparkSession, root: str) -> DataFrame:
    """Every raw row, repeats kept, cleaned folder name and content size."""
    return scan_raw(read_raw(spark, root))


def since_filter(spark: SparkSession, root: str, date: str = CUTOFF) -> DataFrame:
    """Raw rows delivered on or after ``date`` by the server's clock."""
    return since(read_raw(spark, root), date)


SINCE_FILTER_SQL = """
SELECT * FROM raw_mail WHERE internal_ts >= TIMESTAMPTZ '2015-04-01 00:00:00+00'
"""


def _raw_keys(raw: DataFrame, date: str | None) -> DataFrame:
    rows = since(raw, date) if date else raw
    return rows.select(
        clean_mailbox(F.col("mailbox")).alias("mailbox"), "uid", "internal_ts"
    ).dropDuplicates(MESSAGE_KEY)


def new_keys(raw: DataFrame, stored: DataFrame, date: str = CUTOFF) -> DataFrame:
    """Distinct raw keys since ``date`` with no stored row of the same key.

    Only keys travel through the anti join; message bytes are not touched.
    """
    stored_keys = stored.select(*MESSAGE_KEY)
    return _raw_keys(raw, date).join(stored_keys, MESSAGE_KEY, "left_anti")


def new_messages(spark: SparkSession, root: str, date: str = CUTOFF) -> DataFrame:
    """Raw messages since the cut-off whose key is not yet stored."""
    return new_keys(read_raw(spark, root), inputs.stored_messages(spark, root), date)


NEW_MESSAGES_SQL = """
WITH r AS (
  SELECT DISTINCT trim(mailbox, '"') AS mailbox, uid, internal_ts FROM raw_mail
  WHERE internal_ts >= TIMESTAMPTZ '2015-04-01 00:00:00+00'
)
SELECT r.mailbox, r.uid, r.internal_ts FROM r
WHERE NOT EXISTS (SELECT 1 FROM stored_messages s WHERE s.mailbox = r.mailbox AND s.uid = r.uid)
"""


def sync_stats(spark: SparkSession, root: str, date: str = CUTOFF) -> DataFrame:
    """Per folder: keys past the cut-off and how many of them are new (zeros kept)."""
    keys = _raw_keys(read_raw(spark, root), None)
    stored = inputs.stored_messages(spark, root).select(*MESSAGE_KEY).distinct().withColumn("_stored", F.lit(True))
    flagged = keys.join(stored, MESSAGE_KEY, "left")
    matched = F.col("internal_ts") >= F.lit(datetime.fromisoformat(date).replace(tzinfo=timezone.utc))
    return flagged.groupBy("mailbox").agg(
        F.count_if(matched).alias("matched"),
        F.count_if(matched & F.col("_stored").isNull()).alias("new"),
    )


SYNC_STATS_SQL = """
WITH r AS (SELECT DISTINCT trim(mailbox, '"') AS mailbox, uid, internal_ts FROM raw_mail),
s AS (SELECT DISTINCT mailbox, uid FROM stored_messages)
SELECT r.mailbox,
       count(*) FILTER (WHERE r.internal_ts >= TIMESTAMPTZ '2015-04-01 00:00:00+00') AS matched,
       count(*) FILTER (WHERE r.internal_ts >= TIMESTAMPTZ '2015-04-01 00:00:00+00' AND s.uid IS NULL) AS new
FROM r LEFT JOIN s ON s.mailbox = r.mailbox AND s.uid = r.uid
GROUP BY r.mailbox
"""


def uid_collisions(spark: SparkSession, root: str) -> DataFrame:
    """UIDs present under two or more folders, which a UID-only identity would merge."""
    keys = _raw_keys(read_raw(spark, root), None)
    per_uid = keys.groupBy("uid").agg(
        F.count(F.lit(1)).alias("n_mailboxes"), F.array_sort(F.collect_list("mailbox")).alias("mailboxes")
    )
    return per_uid.filter(F.col("n_mailboxes") >= 2)


UID_COLLISIONS_SQL = """
WITH k AS (SELECT DISTINCT trim(mailbox, '"') AS mailbox, uid FROM raw_mail)
SELECT uid, count(*) AS n_mailboxes, list_sort(list(mailbox)) AS mailboxes
FROM k GROUP BY uid HAVING count(*) >= 2
"""


def mailbox_size_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Raw storage per folder and delivery month: count and bytes, repeats excluded.

    Sizes are computed in the scan, so the de-duplication shuffles keys and
    sizes, never the message bytes.
    """
    raw = read_raw(spark, root)
    sized = raw.select(
        clean_mailbox(F.col("mailbox")).alias("mailbox"),
        "uid",
        "internal_ts",
        F.octet_length("content").cast("long").alias("size"),
    ).dropDuplicates(MESSAGE_KEY)
    month = F.trunc(F.date_from_unix_date(F.floor(F.unix_seconds("internal_ts") / 86400).cast("int")), "month")
    return sized.groupBy("mailbox", month.alias("month")).agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.sum("size").alias("total_bytes"),
        F.max("size").alias("max_bytes"),
        F.count_if(F.col("size") == 0).alias("empty"),
    )


MAILBOX_SIZE_BY_MONTH_SQL = """
WITH r AS (
  SELECT trim(mailbox, '"') AS mailbox, uid, any_value(internal_ts) AS internal_ts,
         any_value(octet_length(content)) AS size
  FROM raw_mail GROUP BY 1, 2
)
SELECT mailbox, CAST(date_trunc('month', timezone('UTC', internal_ts)) AS DATE) AS month,
       count(*) AS n_messages, sum(size) AS total_bytes, max(size) AS max_bytes,
       count(*) FILTER (WHERE size = 0) AS empty
FROM r GROUP BY 1, 2
"""


# -- parsing ------------------------------------------------------------------

def parse_messages(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct raw message parsed into stored columns, or an error.

    Messages are parsed where they are read, with no shuffle in front of the
    parse; replayed copies parse to identical rows, so the parsed rows (text
    only, attachments gone) are what gets shuffled to drop them, not the raw
    message bytes.
    """
    raw = read_raw(spark, root).withColumn("mailbox", clean_mailbox(F.col("mailbox")))
    return parse_raw(raw).select(*PARSED_ORDER).repartition(*MESSAGE_KEY).distinct()


def parse_rejects(spark: SparkSession, root: str, store: MailStore | None = None) -> DataFrame:
    """Raw messages that cannot be stored, with the reason; written to the reject table."""
    store = inputs.store_to_update(spark, root, store, "parse_rejects")
    parsed = parse_messages(spark, root)
    batch = new_batch_id()
    rejects = reject_rows(parsed).withColumn("rejected_at", F.current_timestamp())
    store.append(rejects, "rejects", batch)
    return store.read_batch(spark, "rejects", batch, schemas.REJECTS)


def delivery_lag(spark: SparkSession, root: str) -> DataFrame:
    """Lag between the Date header and the server's delivery time per raw message.

    ``late`` above one day, ``future`` when the Date is more than an hour
    after delivery.  Messages that the parse job cannot store and those without
    a readable Date are left out.
    """
    raw = read_raw(spark, root).withColumn("mailbox", clean_mailbox(F.col("mailbox")))
    dated = parse_raw(raw).filter(F.col("sent_ts").isNotNull())
    lag = F.expr("(unix_micros(internal_ts) - unix_micros(sent_ts)) div 1000000")
    rows = dated.select("mailbox", "uid", "sent_ts", "internal_ts", lag.alias("lag_seconds"))
    # Copies parse to identical rows: drop them here, on small rows, not on message bytes.
    return rows.repartition(*MESSAGE_KEY).distinct().withColumns(
        {"late": F.col("lag_seconds") > 86400, "future": F.col("lag_seconds") < -3600}
    )


# -- address fields and extraction ---------------------------------------------

def address_fields(spark: SparkSession, root: str) -> DataFrame:
    """Non-empty To / From / CC values of each stored message, one row per field."""
    return unpivot_fields(inputs.stored_messages(spark, root))


ADDRESS_FIELDS_SQL = """
WITH m AS (SELECT DISTINCT mailbox, uid, to_raw, from_raw, cc_raw FROM stored_messages),
f AS (
  SELECT mailbox, uid, 'to' AS field_name, to_raw AS field FROM m
  UNION ALL SELECT mailbox, uid, 'from', from_raw FROM m
  UNION ALL SELECT mailbox, uid, 'cc', cc_raw FROM m
)
SELECT * FROM f WHERE field IS NOT NULL AND field <> ''
"""


def pending_fields(spark: SparkSession, root: str) -> DataFrame:
    """Stored address fields with no extracted address row yet."""
    return pending(unpivot_fields(inputs.stored_messages(spark, root)), inputs.mail_addresses(spark, root))


PENDING_FIELDS_SQL = """
WITH m AS (SELECT DISTINCT mailbox, uid, to_raw, from_raw, cc_raw FROM stored_messages),
f AS (
  SELECT mailbox, uid, 'to' AS field_name, to_raw AS field FROM m
  UNION ALL SELECT mailbox, uid, 'from', from_raw FROM m
  UNION ALL SELECT mailbox, uid, 'cc', cc_raw FROM m
)
SELECT * FROM f WHERE field IS NOT NULL AND field <> ''
AND NOT EXISTS (
  SELECT 1 FROM mail_addresses a
  WHERE a.mailbox = f.mailbox AND a.source_uid = f.uid AND a.source_field = f.field_name
)
"""


def pending_backlog(spark: SparkSession, root: str) -> DataFrame:
    """Extraction backlog per folder and role: fields scanned, still pending, and their share.

    The operational view of the extraction run: which folders and roles still
    wait for address rows.  One pass over the fields and one anti join over
    keys; the counts are partial aggregates.
    """
    fields = unpivot_fields(inputs.stored_messages(spark, root))
    done = inputs.mail_addresses(spark, root).select(
        "mailbox", F.col("source_uid").alias("uid"), F.col("source_field").alias("field_name")
    ).distinct().withColumn("_done", F.lit(True))
    flagged = fields.join(done, ["mailbox", "uid", "field_name"], "left")
    counts = flagged.groupBy("mailbox", "field_name").agg(
        F.count(F.lit(1)).alias("n_fields"), F.count_if(F.col("_done").isNull()).alias("n_pending")
    )
    return counts.withColumn("pending_share", (F.col("n_pending") / F.col("n_fields")).cast("double"))


PENDING_BACKLOG_SQL = """
WITH m AS (SELECT DISTINCT mailbox, uid, to_raw, from_raw, cc_raw FROM stored_messages),
f AS (
  SELECT mailbox, uid, 'to' AS field_name, to_raw AS field FROM m
  UNION ALL SELECT mailbox, uid, 'from', from_raw FROM m
  UNION ALL SELECT mailbox, uid, 'cc', cc_raw FROM m
),
p AS (
  SELECT f.mailbox, f.field_name,
         NOT EXISTS (SELECT 1 FROM mail_addresses a WHERE a.mailbox = f.mailbox AND a.source_uid = f.uid
                     AND a.source_field = f.field_name) AS pending
  FROM f WHERE field IS NOT NULL AND field <> ''
)
SELECT mailbox, field_name, count(*) AS n_fields, count(*) FILTER (WHERE pending) AS n_pending,
       (count(*) FILTER (WHERE pending)) / count(*) AS pending_share
FROM p GROUP BY mailbox, field_name
"""


def extract_addresses(spark: SparkSession, root: str) -> DataFrame:
    """Default-grammar matches of every stored To / From / CC field."""
    return extract_matches(unpivot_fields(inputs.stored_messages(spark, root)))


def extract_addresses_all(spark: SparkSession, root: str) -> DataFrame:
    """Default-grammar matches plus the bare addresses the grammar misses."""
    return extract_all_matches(unpivot_fields(inputs.stored_messages(spark, root)))


def extraction_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per role: fields scanned and address rows an extraction over all fields produces."""
    return field_stats(unpivot_fields(inputs.stored_messages(spark, root)))


def process_pending_addresses(spark: SparkSession, root: str, store: MailStore | None = None) -> DataFrame:
    """Extract addresses of every pending field and append them as one batch.

    Also appends per-role counts (fields scanned, rows inserted) to the
    ``extraction_runs`` table.  A field with no match stays pending; a
    second run appends nothing new.  Returns the appended rows.
    """
    store = inputs.store_to_update(spark, root, store, "process_pending_addresses")
    batch = new_batch_id()
    return _extract_pending(spark, store, batch)


def _extract_pending(spark: SparkSession, store: MailStore, batch: str) -> DataFrame:
    messages = store.read(spark, "stored_messages", exclude_batch=None)
    done = store.read(spark, "mail_addresses", exclude_batch=batch)
    fields = pending(unpivot_fields(messages), done).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        store.append(extract_matches(fields), "mail_addresses", batch)
        stats = field_stats(fields).withColumn("run_at", F.current_timestamp())
        store.append(stats, "extraction_runs", batch)
    finally:
        fields.unpersist()
    return store.read_batch(spark, "mail_addresses", batch, schemas.MAIL_ADDRESSES)


# -- the sync -----------------------------------------------------------------

def parse_keys(raw: DataFrame, keys: DataFrame, columns: tuple[str, ...] = ()) -> DataFrame:
    """Parse the messages of ``raw`` whose key is in ``keys``, one row per key.

    Whole messages are never shuffled.  A bounded number of keys goes to every
    task, which then parses just those messages; with more keys most of ``raw`` is
    wanted anyway, so all of it is parsed where it is read and the parsed rows are
    matched to the keys.  ``columns`` names the parsed columns to keep (default: all).
    """
    keys, small = inputs.wanted_keys(keys)
    wanted = raw.join(F.broadcast(keys), MESSAGE_KEY, "left_semi") if small else raw
    parsed = parse_raw(wanted)
    parsed = parsed.select(*MESSAGE_KEY, *columns) if columns else parsed
    parsed = parsed if small else parsed.join(keys, MESSAGE_KEY, "left_semi")
    return parsed.repartition(*MESSAGE_KEY).distinct()


def sync_batch(
    spark: SparkSession,
    raw: DataFrame,
    store: MailStore,
    batch_id: str,
    date: str = CUTOFF,
) -> DataFrame:
    """Store the new messages of ``raw`` as batch ``batch_id`` of ``store``.

    1. keys since the cut-off, minus stored keys (keys only, anti join);
    2. fetch and de-duplicate just those rows, parse them once;
    3. append storable messages, then rejects, then the new messages'
       addresses, each as batch ``batch_id``.

    Re-running the same batch id rewrites the same rows.  A message that still
    fails for a reason already logged is not logged again.  Returns the
    appended messages, read back from the store.
    """
    stored = store.read(spark, "stored_messages", exclude_batch=batch_id)
    fresh = new_keys(raw, stored, date).select(*MESSAGE_KEY)
    candidates = since(raw, date).withColumn("mailbox", clean_mailbox(F.col("mailbox")))
    parsed = parse_keys(candidates, fresh).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return store_parsed(spark, parsed, store, batch_id)
    finally:
        parsed.unpersist()


def store_parsed(spark: SparkSession, parsed: DataFrame, store: MailStore, batch_id: str) -> DataFrame:
    """Append parsed messages, rejects and the messages' addresses as one batch; returns the appended messages.

    ``parsed`` is read several times, so it should be persisted.
    """
    store.append(stored_rows(parsed), "stored_messages", batch_id)
    logged = store.read(spark, "reject_log", exclude_batch=batch_id).select(
        *(F.col(c).alias(f"_{c}") for c in (*MESSAGE_KEY, "error"))
    )
    again = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in (*MESSAGE_KEY, "error")]
    rejects = reject_rows(parsed).join(logged, again, "left_anti").withColumn("rejected_at", F.current_timestamp())
    store.append(rejects, "reject_log", batch_id)
    appended = store.read_batch(spark, "stored_messages", batch_id, schemas.SYNCED_MESSAGES)
    store.append(extract_matches(unpivot_fields(appended.drop("sent_ts"))), "mail_addresses", batch_id)
    return appended


def sync_mail(
    spark: SparkSession,
    root: str,
    raw_root: str | None = None,
    store: MailStore | None = None,
    date: str = CUTOFF,
    batch_id: str | None = None,
) -> DataFrame:
    """Incremental batch sync of the raw mail under ``raw_root`` (default ``root``)."""
    store = inputs.store_to_update(spark, root, store, "sync_mail")
    raw = read_raw(spark, raw_root or root)
    return sync_batch(spark, raw, store, batch_id or new_batch_id(), date)


def sync_eml_export(
    spark: SparkSession,
    root: str | MailStore,
    export: str | None = None,
    store: MailStore | None = None,
    date: str = CUTOFF,
    batch_id: str | None = None,
) -> DataFrame:
    """Incremental sync from an export of one file per message (default: ``mail_export`` under ``root``).

    New messages are found in the export's listing, so only their files are
    opened.  They are stored like those of :func:`sync_mail`.  Returns one row
    per new message: its stored columns, or only its key and the ``error`` that
    keeps it out (an empty file is an empty message).  A second run stores nothing.
    """
    if export is None:
        export = f"{(root.seed or root.root) if isinstance(root, MailStore) else root}/mail_export"
    store = inputs.store_to_update(spark, root, store, "sync_eml_export")
    batch_id = batch_id or new_batch_id()
    stored = store.read(spark, "stored_messages", exclude_batch=batch_id).select(*MESSAGE_KEY)
    fresh = since(list_export(spark, export), date).join(stored, MESSAGE_KEY, "left_anti")
    parsed = parse_raw(read_messages(export, fresh)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        appended = store_parsed(spark, parsed, store, batch_id)
        store.append(reject_rows(parsed), "fetch_failures", batch_id)
    finally:
        parsed.unpersist()
    failed = store.read_batch(spark, "fetch_failures", batch_id, schemas.REJECTS)
    return appended.unionByName(failed, allowMissingColumns=True).select(*PARSED_ORDER)


def retry_rejects(spark: SparkSession, root: str, store: MailStore | None = None) -> DataFrame:
    """Retry rejected messages that are still fetchable and not stored.

    Newly storable ones are appended to the message table; ones that still
    fail are logged again with a new attempt time.  Keys rejected but gone
    from raw mail are not reported.
    """
    store = inputs.store_to_update(spark, root, store, "retry_rejects")
    batch = new_batch_id()
    log = store.read(spark, "reject_log")
    attempts = log.groupBy("mailbox", "uid").agg(F.count(F.lit(1)).alias("attempts"))
    stored = store.read(spark, "stored_messages").select(*MESSAGE_KEY)
    candidates = attempts.join(stored, MESSAGE_KEY, "left_anti")
    raw = read_raw(spark, root).withColumn("mailbox", clean_mailbox(F.col("mailbox")))
    parsed = parse_keys(raw, candidates.select(*MESSAGE_KEY)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        store.append(stored_rows(parsed), "stored_messages", batch)
        still = reject_rows(parsed).withColumn("rejected_at", F.current_timestamp())
        store.append(still, "reject_log", batch)
        outcome = parsed.select(
            *MESSAGE_KEY, F.col("error").isNull().alias("stored"), "error"
        ).join(candidates, MESSAGE_KEY, "inner")
        store.append(outcome.select("mailbox", "uid", "attempts", "stored", "error"), "retry_outcomes", batch)
    finally:
        parsed.unpersist()
    result_schema = "mailbox string, uid bigint, attempts bigint, stored boolean, error string"
    return spark.read.schema(result_schema).parquet(f"{store.root}/retry_outcomes/batch={batch}")


def reject_summary(spark: SparkSession, root: str) -> DataFrame:
    """Reject log per folder and reason: attempts, messages, later stored, last attempt."""
    log = archive_table(spark, root, "reject_log")
    stored = inputs.stored_messages(spark, root).select(*MESSAGE_KEY).distinct().withColumn("_stored", F.lit(True))
    flagged = log.join(stored, MESSAGE_KEY, "left")
    return flagged.groupBy("mailbox", "error").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_distinct("uid").alias("messages"),
        F.count_distinct(F.when(F.col("_stored"), F.col("uid"))).alias("stored_later"),
        F.max("rejected_at").alias("last_attempt"),
    )


REJECT_SUMMARY_SQL = """
WITH s AS (SELECT DISTINCT mailbox, uid FROM stored_messages)
SELECT r.mailbox, r.error, count(*) AS attempts, count(DISTINCT r.uid) AS messages,
       count(DISTINCT CASE WHEN s.uid IS NOT NULL THEN r.uid END) AS stored_later,
       max(r.rejected_at) AS last_attempt
FROM reject_log r LEFT JOIN s ON s.mailbox = r.mailbox AND s.uid = r.uid
GROUP BY r.mailbox, r.error
"""


# -- compaction ---------------------------------------------------------------

def dedupe_messages(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the message table with one row per key to a new folder and return it.

    The compacted copy goes to ``out`` (default: a fresh run folder), never
    over the table being read.  Columns come key first.
    """
    out = out or new_run_dir(spark, "dedupe_messages") + "/stored_messages"
    columns = [c for c in schemas.SYNCED_MESSAGES.fieldNames() if c != "sent_ts"]
    distinct_messages(inputs.stored_messages(spark, root), *[c for c in columns if c not in MESSAGE_KEY]).select(
        *columns
    ).write.mode("errorifexists").parquet(out)
    return spark.read.schema(schemas.STORED_MESSAGES).parquet(out).select(*columns)


DEDUPE_MESSAGES_SQL = """
SELECT DISTINCT uid, mailbox, to_raw, from_raw, subject, cc_raw, sent, received, body FROM stored_messages
"""


def dedupe_addresses(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the address table with one row per match key to a new folder and return it."""
    out = out or new_run_dir(spark, "dedupe_addresses") + "/mail_addresses"
    distinct_addresses(inputs.mail_addresses(spark, root), "email_address", "name", "host_name").select(
        *schemas.MAIL_ADDRESSES.fieldNames()
    ).write.mode("errorifexists").parquet(out)
    return spark.read.schema(schemas.MAIL_ADDRESSES).parquet(out)


DEDUPE_ADDRESSES_SQL = "SELECT DISTINCT * FROM mail_addresses"


def mailbox_catalogue(spark: SparkSession, root: str) -> DataFrame:
    """Distinct folder names from the listing, quotes stripped, with selectability."""
    listing = archive_table(spark, root, "mailbox_listing")
    pattern = r'^\(([^)]*)\)\s+(?:NIL|"(?:[^"\\]|\\.)*")\s+(.*?)\s*$'
    parsed = listing.select(
        F.regexp_extract("entry", pattern, 1).alias("flags"),
        F.regexp_extract("entry", pattern, 2).alias("name"),
    )
    named = parsed.select(
        F.regexp_replace("name", r'^"(.*)"$', "$1").alias("mailbox"),
        (~F.lower("flags").contains("\\noselect")).alias("selectable"),
    ).filter(F.col("mailbox") != "")
    return named.groupBy("mailbox").agg(F.bool_and("selectable").alias("selectable"))
