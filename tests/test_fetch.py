"""Fetch plans from stored UID ranges.  All messages are made up for the test."""

from __future__ import annotations

import random

import pytest
from conftest import duck, empty_tables, rows_of, same_rows, utc

from mailyard.operators import uid_ranges
from mailyard.operators.uid_ranges import outside_ranges
from mailyard.plans.fetch import PLAN_FETCH_SQL, plan_fetch, stored_uid_ranges, unstored_messages
from mailyard.plans.ingest import new_messages, sync_mail
from mailyard.sources.store import MailStore


@pytest.fixture()
def archive(spark, tmp_path, monkeypatch):
    """A folder over many small pages, with gaps, stored and old messages; and one that has nothing new."""
    monkeypatch.setattr(uid_ranges, "PAGE_BITS", 4)
    pick = random.Random(3)
    server = [("Inbox", uid) for uid in range(0, 400) if pick.random() < 0.7] + [("Done", uid) for uid in range(5)]
    raw = [(f'"{m}"' if u % 9 == 0 else m, u, utc(2014 if u % 31 == 0 else 2016, 1, 1), b"From: a <a@b.cd>\r\n\r\n") for m, u in server]
    stored = [(m, u) for m, u in server if m == "Done" or 100 < u < 180 or pick.random() < 0.4] + [("Inbox", 401), ("Gone", 7)]
    messages = [(u, "", None, None, None, None, None, m, "") for m, u in stored]
    return empty_tables(spark, str(tmp_path / "tables"), raw_mail=raw + raw[:50], stored_messages=messages + messages[:20])


def test_plan_has_the_fewest_ranges(spark, archive):
    expected = duck(archive, PLAN_FETCH_SQL)
    assert len(expected) > 30
    assert same_rows(plan_fetch(spark, archive), expected)
    assert rows_of(unstored_messages(spark, archive)) == rows_of(new_messages(spark, archive))


def test_ranges_follow_the_store_batch_by_batch(spark, archive, tmp_path):
    store = MailStore(str(tmp_path / "store"), seed=archive)
    planned = plan_fetch(spark, archive, store).count()
    before = stored_uid_ranges(spark, store).count()
    sync_mail(spark, archive, store=store)
    assert planned and plan_fetch(spark, archive, store).count() == 0
    assert stored_uid_ranges(spark, store).count() > before
    assert len(store.batches(spark, "stored_uid_ranges")) == 2
    # The stored keys themselves are not read again.
    plan = plan_fetch(spark, archive, store)._jdf.queryExecution().optimizedPlan().toString()
    assert "body" not in plan and len(plan_fetch(spark, archive, store).inputFiles()) > 0
    assert not any("stored_messages" in f for f in plan_fetch(spark, archive, store).inputFiles())


def test_overlapping_ranges_hold_a_key_once(spark):
    keys = spark.createDataFrame([("a", 5), ("a", 5), ("a", 9), ("b", 5)], "mailbox string, uid long")
    ranges = spark.createDataFrame([("a", 1, 8), ("a", 4, 5), ("b", 6, 9)], "mailbox string, first_uid long, last_uid long")
    found = {(r.mailbox, r.uid): r.inside for r in outside_ranges(keys, ranges).collect()}
    assert found == {("a", 5): True, ("a", 9): False, ("b", 5): False}
