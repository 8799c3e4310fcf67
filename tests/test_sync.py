"""Incremental sync: batch and streaming, re-runs, split batches, replays, restarts."""

import pytest
from pyspark.sql import functions as F

from conftest import rows_of
from mailyard import schemas
from mailyard.plans import ingest
from mailyard.sources.store import MailStore
from mailyard.streaming import counters
from mailyard.streaming.sync_stream import start_sync_stream, sync_mail_stream

KEY = ["mailbox", "uid"]


@pytest.fixture(scope="module")
def seed(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="module")
def raw_parts(spark, seed, tmp_path_factory):
    """The seed's raw mail split into three landing folders of one file each."""
    base = tmp_path_factory.mktemp("landing")
    raw = spark.read.schema(schemas.RAW_MAIL).parquet(f"{seed}/raw_mail.parquet")
    parts = []
    for i in range(3):
        root = str(base / f"part{i}")
        raw.filter(F.col("uid") % 3 == i).coalesce(1).write.parquet(f"{root}/raw_mail")
        parts.append(root)
    return parts


@pytest.fixture(scope="module")
def once(spark, seed, tmp_path_factory):
    store = MailStore(root=str(tmp_path_factory.mktemp("once")), seed=seed)
    rows = rows_of(ingest.sync_mail(spark, seed, store=store))
    return store, rows


def test_sync_stores_new_messages_only(spark, seed, once):
    _, rows = once
    assert rows, "the seed has new mail"
    expected = rows_of(ingest.new_messages(spark, seed).select(*KEY))
    rejected = {(r["mailbox"], r["uid"]) for r in ingest.parse_rejects(spark, seed).collect()}
    names = schemas.SYNCED_MESSAGES.fieldNames()
    keys = sorted((r[names.index("mailbox")], r[names.index("uid")]) for r in rows)
    assert keys == sorted(k for k in expected if k not in rejected)


def test_second_run_appends_nothing(spark, seed, once):
    store, _ = once
    tables = ("stored_messages", "mail_addresses", "reject_log")
    before = [store.read(spark, name).count() for name in tables]
    assert ingest.sync_mail(spark, seed, store=store).count() == 0
    assert [store.read(spark, name).count() for name in tables] == before


def test_replayed_batch_is_idempotent(spark, seed, tmp_path):
    store = MailStore(root=str(tmp_path / "s"), seed=seed)
    raw = spark.read.schema(schemas.RAW_MAIL).parquet(f"{seed}/raw_mail.parquet")
    first = rows_of(ingest.sync_batch(spark, raw, store, "b1"))
    second = rows_of(ingest.sync_batch(spark, raw, store, "b1"))
    assert first == second
    assert store.read(spark, "stored_messages").count() == spark.read.parquet(
        f"{seed}/stored_messages.parquet"
    ).count() + len(first)


def test_split_batches_equal_one_batch(spark, seed, raw_parts, once, tmp_path):
    store = MailStore(root=str(tmp_path / "split"), seed=seed)
    rows = []
    for part in raw_parts:
        rows += rows_of(ingest.sync_mail(spark, seed, raw_root=part, store=store))
    assert sorted(rows, key=repr) == once[1]


def test_stream_equals_batch(spark, seed, raw_parts, once, tmp_path):
    landing = str(tmp_path / "landing")
    raw = spark.read.schema(schemas.RAW_MAIL).parquet(*[f"{p}/raw_mail" for p in raw_parts])
    raw.repartition(4).write.parquet(f"{landing}/raw_mail")
    out = sync_mail_stream(spark, seed, raw_root=landing, store=MailStore(str(tmp_path / "st"), seed),
                           max_files_per_trigger=1)
    assert rows_of(out) == once[1]


def test_stream_resumes_after_stop(spark, seed, raw_parts, once, tmp_path):
    landing = tmp_path / "landing"
    store = MailStore(str(tmp_path / "store"), seed)
    checkpoint = str(tmp_path / "ckpt")
    raw = spark.read.schema(schemas.RAW_MAIL)
    for i, part in enumerate(raw_parts):
        # A new file lands, then the stream runs to completion and stops.
        raw.parquet(f"{part}/raw_mail").write.parquet(f"{landing}/raw_mail/file{i}")
        query = start_sync_stream(spark, str(landing), store, checkpoint, max_files_per_trigger=1)
        query.awaitTermination()
    got = rows_of(store.appended(spark, "stored_messages", schemas.SYNCED_MESSAGES, prefix="stream-"))
    assert got == once[1]
    # Re-running from the checkpoint with nothing new adds nothing.
    start_sync_stream(spark, str(landing), store, checkpoint).awaitTermination()
    assert store.appended(spark, "stored_messages", prefix="stream-").count() == len(once[1])


def test_stream_keeps_late_mail(spark, seed, tmp_path):
    landing = tmp_path / "landing"
    raw = spark.read.schema(schemas.RAW_MAIL).parquet(f"{seed}/raw_mail.parquet")
    newest = raw.filter(F.col("internal_ts") >= F.lit("2019-01-01").cast("timestamp"))
    oldest = raw.filter(F.col("internal_ts") < F.lit("2019-01-01").cast("timestamp"))
    newest.write.parquet(f"{landing}/raw_mail/a")
    oldest.write.parquet(f"{landing}/raw_mail/b")
    store = MailStore(str(tmp_path / "store"), seed)
    out = sync_mail_stream(spark, seed, raw_root=str(landing), store=store, max_files_per_trigger=1)
    batch = ingest.sync_mail(spark, seed, store=MailStore(str(tmp_path / "b"), seed))
    assert rows_of(out) == rows_of(batch)


def _batch_month_counts(spark, seed):
    sized = ingest.mailbox_size_by_month(spark, seed)
    return rows_of(sized.select("mailbox", "month", "n_messages"))


def test_stream_month_counts_exact_with_replays_and_restarts(spark, seed, raw_parts, tmp_path):
    landing = tmp_path / "landing"
    out = str(tmp_path / "out")
    raw = spark.read.schema(schemas.RAW_MAIL)
    for i, part in enumerate([*raw_parts, raw_parts[0]]):  # the last file is a replay
        raw.parquet(f"{part}/raw_mail").write.parquet(f"{landing}/raw_mail/file{i}")
        counters.stream_mailbox_month_counts(spark, str(landing), out=out)
    got = rows_of(counters.mailbox_month_counts(spark, out))
    assert got == _batch_month_counts(spark, seed)


def test_retry_rejects_stores_or_logs_again(spark, sf001, tmp_path):
    store = MailStore(str(tmp_path / "store"), sf001)
    out = ingest.retry_rejects(spark, sf001, store=store).collect()
    stored = {(r["mailbox"], r["uid"]) for r in out if r["stored"]}
    failing = {(r["mailbox"], r["uid"]) for r in out if not r["stored"]}
    assert all(r["error"] is None for r in out if r["stored"])
    assert all(r["error"] in ("empty message", "unknown charset") for r in out if not r["stored"])
    appended = {(r["mailbox"], r["uid"]) for r in store.appended(spark, "stored_messages").collect()}
    logged = {(r["mailbox"], r["uid"]) for r in store.appended(spark, "reject_log").collect()}
    assert appended == stored and logged == failing
    again = ingest.retry_rejects(spark, sf001, store=store).collect()
    assert {(r["mailbox"], r["uid"]) for r in again} == failing


def test_compaction_writes_new_table(spark, sf001, tmp_path):
    out = str(tmp_path / "compacted")
    df = ingest.dedupe_messages(spark, sf001, out=out)
    raw = spark.read.parquet(f"{sf001}/stored_messages.parquet")
    assert df.count() == raw.select("mailbox", "uid").distinct().count()
    assert df.columns[:2] == ["uid", "mailbox"]
    addresses = ingest.dedupe_addresses(spark, sf001, out=str(tmp_path / "a"))
    keys = ["mailbox", "source_uid", "source_field", "pos"]
    assert addresses.count() == spark.read.parquet(f"{sf001}/mail_addresses.parquet").select(*keys).distinct().count()


@pytest.mark.parametrize("seed_value,parts", [(1, 2), (2, 3), (3, 4)])
def test_random_batch_splits_equal_one_batch(spark, seed, once, tmp_path, seed_value, parts):
    """Rows, copies included, are dealt at random into batches; the union never changes."""
    raw = spark.read.schema(schemas.RAW_MAIL).parquet(f"{seed}/raw_mail.parquet")
    dealt = raw.withColumn("_part", (F.rand(seed_value) * parts).cast("int"))
    store = MailStore(str(tmp_path / "store"), seed)
    rows = []
    for i in range(parts):
        landing = str(tmp_path / f"batch{i}")
        dealt.filter(F.col("_part") == i).drop("_part").write.parquet(f"{landing}/raw_mail")
        rows += rows_of(ingest.sync_mail(spark, seed, raw_root=landing, store=store))
    assert sorted(rows, key=repr) == once[1]


def test_delivery_lag_against_python(spark, sf001):
    """Lag per raw message computed with the standard library's header and date parsers."""
    import email.parser
    import email.utils
    from datetime import timezone

    raw = spark.read.schema(schemas.RAW_MAIL).parquet(f"{sf001}/raw_mail.parquet").collect()
    want = {}
    for r in raw:
        if not r["content"] or b"x-bogus" in r["content"]:  # empty, or text in an unknown charset
            continue
        headers = email.parser.BytesParser().parsebytes(r["content"], headersonly=True)
        date = next((v for k, v in headers.raw_items() if k.lower() == "date"), None)
        try:
            sent = email.utils.parsedate_to_datetime(date) if date else None
        except (TypeError, ValueError, IndexError):
            sent = None
        if sent is None:
            continue
        if sent.tzinfo is None:  # a "-0000" zone: the rules read it as UTC
            sent = sent.replace(tzinfo=timezone.utc)
        delivered = r["internal_ts"].replace(tzinfo=timezone.utc)
        delta = delivered - sent
        seconds = delta.days * 86400 + delta.seconds
        lag = seconds if seconds >= 0 or delta.microseconds == 0 else seconds + 1
        want[(r["mailbox"].strip('"'), r["uid"])] = lag
    got = {(r["mailbox"], r["uid"]): r["lag_seconds"] for r in ingest.delivery_lag(spark, sf001).collect()}
    assert got == want
