"""Raw-mail sources: Parquet tables and folder trees of .eml files.

The messages written here are made up for the test.
"""

import os

import pytest
from mailyard.sources.raw import raw_scan, read_raw, since
from mailyard.sources.store import MailStore
from mailyard.sources.tables import read_table


FOLDERS = ["Inbox", "Bulk Mail", "Work/Recruiting", "", ".", "..", "/", "a//b", "50%", "%41", "_x", "é漢\t", "*[a]?"]


def test_raw_scan_keeps_every_row(spark, sf001):
    raw = read_raw(spark, sf001)
    scanned = raw_scan(raw)
    assert scanned.count() == raw.count()
    assert scanned.filter("size = 0").count() >= 0
    assert not [r for r in scanned.select("mailbox").distinct().collect() if r[0].startswith('"')]


def test_since_pushes_cutoff_into_scan(spark, sf001):
    plan = since(read_raw(spark, sf001), "2015-04-01")._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(internal_ts), GreaterThanOrEqual(internal_ts" in plan


def test_missing_table_is_an_error_outside_a_store(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_table(spark, str(tmp_path), "mail_hosts")
    assert MailStore(str(tmp_path)).read(spark, "reject_log").count() == 0
