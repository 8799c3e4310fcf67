"""Reports and registry jobs against DuckDB SQL and hand-traced expectations.

The small archive below is made up for the test; it holds the awkward rows:
replayed copies, a UID in two folders, two From addresses on one host in one
message, one address twice in a message, an address row whose message is
not stored, case variants of a host and dirty categories.
"""

from datetime import datetime

import pytest

from conftest import duck, empty_tables, normalize, rows_of, utc
from mailyard.plans import ingest, reports

M = [
    (7, "Me <me@home.org>", "Ann <ann@h1.com>", "s1", None, "Wed, 1 Apr 2015 10:00:00 +0000", "r1", "Inbox", "b1"),
    (7, "Me <me@home.org>", "Ann <ann@h1.com>", "s1", None, "Wed, 1 Apr 2015 10:00:00 +0000", "r1", "Inbox", "b1"),
    (7, "", "Spam <s@h2.com>", "s2", None, "not a date", "r2", "Bulk Mail", "b2"),
    (8, "", "X <x@h3.com>, Y <y@h3.com>", "s3", None, "Tue, 31 Mar 2015 23:30:00 -0700", None, "Inbox", "b3"),
    (9, "Me <me@home.org>", None, "s4", "R <r@rec.com>, R <r@rec.com>", "1 Apr 15 10:00:00 EST", None, "Inbox", "b4"),
    (10, "", "U <u@unreg.com>", "s5", None, None, None, "Bulk Mail", ""),
    (11, "", "Q <q@h2.com>", "s6", None, "Fri, 1 Jan 2016 02:00:00 +0530", None, "Inbox", "b6"),
]
A = [
    (7, "to", "me@home.org", "Me", "home.org", "Inbox", 0),
    (7, "to", "me@home.org", "Me", "home.org", "Inbox", 0),
    (7, "from", "ann@h1.com", "Ann", "h1.com", "Inbox", 0),
    (7, "from", "s@h2.com", "Spam", "h2.com", "Bulk Mail", 0),
    (8, "from", "x@h3.com", "X", "h3.com", "Inbox", 0),
    (8, "from", "y@h3.com", "Y", "h3.com", "Inbox", 1),
    (9, "to", "me@home.org", "Me", "home.org", "Inbox", 0),
    (9, "cc", "r@rec.com", "R", "rec.com", "Inbox", 0),
    (9, "cc", "R@rec.com", "R", "rec.com", "Inbox", 1),
    (9, "cc", "r@rec.com", "R", "rec.com", "Inbox", 2),
    (10, "from", "u@unreg.com", "U", "unreg.com", "Bulk Mail", 0),
    (11, "from", "q@h2.com", "Q", "h2.com", "Inbox", 0),
    (12, "from", "ghost@h1.com", None, "h1.com", "Inbox", 0),
    (9, "to", "boss@H1.COM", None, "H1.COM", "Inbox", 1),
]
H = [
    ("h1.com", None),
    ("h2.com", "??"),
    ("h3.com", None),
    ("rec.com", "recruiter"),
    ("home.org", "personal"),
    ("H1.COM", "Recruiter"),
    ("sp.com", "spam "),
]
EDITS = [
    (" h1.com ", "shopping", utc(2016, 1, 1), "sam"),
    ("h1.com", None, utc(2017, 1, 1), None),
    ("h1.com", "finance", utc(2017, 1, 1), None),
    ("h1.com", "finance", utc(2017, 1, 1), None),
    ("new.example", "lists", utc(2015, 1, 1), None),
    ("h3.com", "recruiter", utc(2015, 3, 31, 12), None),
]
REJECTS = [
    ("Inbox", 7, "database is locked", utc(2015, 4, 2)),
    ("Inbox", 7, "database is locked", utc(2015, 4, 3)),
    ("Inbox", 99, None, utc(2015, 4, 3)),
    ("Inbox", 99, None, utc(2015, 4, 3)),
]
LISTING = [
    (1, '(\\HasNoChildren) "/" "Inbox"'),
    (2, '(\\HasChildren \\Noselect) "/" "Work"'),
    (3, '(\\HasNoChildren) "/" Receipts'),
    (4, ""),
    (5, None),
    (6, '(\\HasNoChildren) "/" "Inbox"'),
    (7, '(\\HasNoChildren) "/" "Café Notes"'),
    (8, '(\\NoSelect) NIL "Top"'),
]


@pytest.fixture(scope="module")
def tiny(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("tiny"))
    return empty_tables(
        spark,
        root,
        stored_messages=M,
        mail_addresses=A,
        mail_hosts=H,
        host_label_edits=EDITS,
        reject_log=REJECTS,
        mailbox_listing=LISTING,
    )


ORACLES = [
    (reports.messages_with_recipients, reports.MESSAGES_WITH_RECIPIENTS_SQL),
    (reports.senders_by_category, reports.SENDERS_BY_CATEGORY_SQL),
    (reports.uncategorized_host_counts, reports.UNCATEGORIZED_HOST_COUNTS_SQL),
    (reports.uncategorized_messages, reports.UNCATEGORIZED_MESSAGES_SQL),
    (reports.unregistered_sender_counts, reports.UNREGISTERED_SENDER_COUNTS_SQL),
    (reports.top_sender_hosts, reports.TOP_SENDER_HOSTS_SQL),
    (reports.category_share, reports.CATEGORY_SHARE_SQL),
    (reports.recipient_fanout, reports.RECIPIENT_FANOUT_SQL),
    (ingest.address_fields, ingest.ADDRESS_FIELDS_SQL),
    (ingest.pending_fields, ingest.PENDING_FIELDS_SQL),
    (ingest.reject_summary, ingest.REJECT_SUMMARY_SQL),
    (ingest.dedupe_messages, ingest.DEDUPE_MESSAGES_SQL),
    (ingest.dedupe_addresses, ingest.DEDUPE_ADDRESSES_SQL),
    (ingest.pending_backlog, ingest.PENDING_BACKLOG_SQL),
]

DATED_ORACLES = [
    (reports.sent_timestamps, reports.SENT_TIMESTAMPS_SQL),
    (reports.unparseable_dates, reports.UNPARSEABLE_DATES_SQL),
    (reports.sent_year_audit, reports.SENT_YEAR_AUDIT_SQL),
    (reports.monthly_volume_by_mailbox, reports.MONTHLY_VOLUME_BY_MAILBOX_SQL),
    (reports.category_messages, reports.CATEGORY_MESSAGES_SQL),
    (reports.category_monthly_counts, reports.CATEGORY_MONTHLY_COUNTS_SQL),
    (reports.monthly_volume_by_category, reports.MONTHLY_VOLUME_BY_CATEGORY_SQL),
    (reports.top_senders_per_month, reports.TOP_SENDERS_PER_MONTH_SQL),
    (reports.contact_summary, reports.CONTACT_SUMMARY_SQL),
    (reports.correspondents, reports.CORRESPONDENTS_SQL),
    (reports.category_as_of_message, reports.CATEGORY_AS_OF_MESSAGE_SQL),
]

RAW_ORACLES = [
    (ingest.since_filter, ingest.SINCE_FILTER_SQL),
    (ingest.new_messages, ingest.NEW_MESSAGES_SQL),
    (ingest.sync_stats, ingest.SYNC_STATS_SQL),
    (ingest.mailbox_size_by_month, ingest.MAILBOX_SIZE_BY_MONTH_SQL),
    (ingest.uid_collisions, ingest.UID_COLLISIONS_SQL),
]


def _check(spark, root, job, sql):
    df = job(spark, root)
    want = sorted((tuple(normalize(v) for v in r) for r in duck(root, sql)), key=repr)
    got = rows_of(df)
    assert got == want, job.__name__


@pytest.mark.parametrize("job,sql", ORACLES + DATED_ORACLES, ids=[j.__name__ for j, _ in ORACLES + DATED_ORACLES])
def test_against_sql_on_odd_rows(spark, tiny, job, sql):
    _check(spark, tiny, job, sql)


ALL_ORACLES = ORACLES + DATED_ORACLES + RAW_ORACLES


@pytest.mark.parametrize("job,sql", ALL_ORACLES, ids=[j.__name__ for j, _ in ALL_ORACLES])
def test_against_sql_on_archive(spark, sf001, job, sql):
    _check(spark, sf001, job, sql)


def test_uncategorized_counts_count_rows_not_messages(spark, tiny):
    got = {r["host_name"]: r["num_emails"] for r in reports.uncategorized_host_counts(spark, tiny).collect()}
    assert got == {"h1.com": 1, "h3.com": 2}


def test_recipients_keep_messages_without_any(spark, tiny):
    rows = reports.messages_with_recipients(spark, tiny).collect()
    keys = {(r["mailbox"], r["uid"]) for r in rows}
    assert len(keys) == 6 and len(rows) == 7
    assert [r["to_email"] for r in rows if (r["mailbox"], r["uid"]) == ("Bulk Mail", 7)] == [None]


def test_sorted_reports(spark, tiny):
    rows = reports.senders_by_category(spark, tiny).collect()
    keys = [(r["category"] is not None, r["category"] or "", r["host_name"]) for r in rows]
    assert keys == sorted(keys) and rows[0]["category"] is None
    names = [r["host_name"] for r in reports.uncategorized_messages(spark, tiny).collect()]
    assert names == sorted(names)


def test_category_messages_and_monthly_counts(spark, tiny):
    rows = reports.category_messages(spark, tiny).collect()
    assert {(r["email_address"], r["year"], r["month"]) for r in rows} == {
        ("r@rec.com", "2015", "04"),
        ("R@rec.com", "2015", "04"),
    }
    assert len(rows) == 3
    counts = {(r["email_address"], r["year"], r["month"]): r["num_emails"]
              for r in reports.category_monthly_counts(spark, tiny).collect()}
    assert counts == {("r@rec.com", "2015", "04"): 1, ("R@rec.com", "2015", "04"): 1}
    assert rows_of(reports.category_messages(spark, tiny, category="Recruiter"))[0][3] == "boss@H1.COM"


def test_year_audit_and_unparseable(spark, tiny):
    audit = {(r["mailbox"], r["uid"]): (r["sent_year"], r["current_year"])
             for r in reports.sent_year_audit(spark, tiny, now=datetime(2030, 6, 1)).collect()}
    assert audit[("Inbox", 11)] == ("2015", "2030")
    assert audit[("Bulk Mail", 7)] == (None, "2030")
    bad = {r["sent"]: r["n_messages"] for r in reports.unparseable_dates(spark, tiny).collect()}
    assert bad == {"not a date": 1, None: 1}


def test_monthly_volumes(spark, tiny):
    by_box = {(r["mailbox"], str(r["month"])): (r["n_messages"], r["body_chars"])
              for r in reports.monthly_volume_by_mailbox(spark, tiny).collect()}
    assert by_box[("Inbox", "2015-04-01")] == (3, 6)
    assert by_box[("Bulk Mail", "None")] == (2, 2)
    by_cat = {(r["category"], str(r["month"])): r["n_messages"]
              for r in reports.monthly_volume_by_category(spark, tiny).collect()}
    assert by_cat[(None, "2015-04-01")] == 2
    assert by_cat[("no sender", "2015-04-01")] == 1
    assert by_cat[("unregistered", "None")] == 1
    assert by_cat[("??", "None")] == 1


def test_top_senders_per_month_and_contacts(spark, tiny):
    top = reports.top_senders_per_month(spark, tiny, k=1).collect()
    april = [r for r in top if str(r["month"]) == "2015-04-01"]
    assert [(r["rank"], r["email_address"]) for r in april] == [(1, "ann@h1.com")]
    contacts = {r["email_address"]: r for r in reports.contact_summary(spark, tiny).collect()}
    assert set(contacts) == {"r@rec.com", "R@rec.com"}
    assert contacts["r@rec.com"]["n_cc"] == 1 and contacts["r@rec.com"]["mailboxes"] == ["Inbox"]


def test_correspondents(spark, tiny):
    rows = {r["email_address"]: (r["received"], r["sent_to"]) for r in reports.correspondents(spark, tiny).collect()}
    assert rows["ann@h1.com"] == (1, 0)
    assert "me@home.org" not in rows


def test_category_as_of_message(spark, tiny):
    rows = {(r["mailbox"], r["source_uid"], r["pos"]): r["category"]
            for r in reports.category_as_of_message(spark, tiny).collect()}
    assert rows[("Inbox", 7, 0)] is None          # sent before any edit of h1.com
    assert rows[("Inbox", 8, 0)] == "recruiter"   # h3.com edited 2015-03-31 12:00, sent 04-01 06:30
    assert rows[("Bulk Mail", 7, 0)] is None      # unreadable date


def test_mailbox_catalogue(spark, tiny):
    rows = dict(rows_of(ingest.mailbox_catalogue(spark, tiny)))
    assert rows == {"Inbox": True, "Work": False, "Receipts": True, "Café Notes": True, "Top": False}


def test_uid_collisions_on_archive(spark, sf001):
    rows = ingest.uid_collisions(spark, sf001).collect()
    assert rows and all(r["n_mailboxes"] == len(r["mailboxes"]) >= 2 for r in rows)
    assert all(r["mailboxes"] == sorted(r["mailboxes"]) for r in rows)


def test_two_stage_top_k_equals_single_window(spark):
    import random

    from pyspark.sql import Window
    from pyspark.sql import functions as F

    rng = random.Random(11)
    rows = [(g if rng.random() < 0.7 else "hot", f"a{rng.randrange(400)}", rng.randrange(6)) for g in "abcde" for _ in range(300)]
    df = spark.createDataFrame(rows, "g string, who string, n int").dropDuplicates(["g", "who"])
    order = [F.col("n").desc(), F.col("who").asc()]
    want = df.withColumn("rank", F.row_number().over(Window.partitionBy("g").orderBy(*order)).cast("int")).filter(
        F.col("rank") <= 7
    )
    got = reports.top_k_per_group(df, "g", order, 7, buckets=8)
    assert rows_of(got.select("g", "who", "n", "rank")) == rows_of(want.select("g", "who", "n", "rank"))


def test_mailbox_catalogue_on_archive_listing(spark, sf001):
    got = dict(rows_of(ingest.mailbox_catalogue(spark, sf001)))
    assert got == {
        "Inbox": True, "Archive": True, "Bulk Mail": True, "Work": False, "Work/Recruiting": True,
        "Receipts": True, "Lists": False, "Lists/dev-announce": True, "Sent": True, "Deleted Items": True,
        "Drafts": True, "Café Notes": True,
    }
