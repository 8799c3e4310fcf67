"""The archive as a whole: refresh, check against the server, moves, conversations, attachments, search.

All messages here are made up for the tests.
"""

import hashlib
import math

import pytest
from pyspark.sql import functions as F

from conftest import empty_tables, rows_of, same_rows, utc
from mailyard.plans import conversations, search


def mail(sender: str, body: str = "hello", **headers: str) -> bytes:
    lines = [f"From: {sender}", "To: Me <me@home.example>", "Date: Mon, 05 Jan 2015 10:00:00 +0000"]
    lines += [f"{name.replace('_', '-')}: {value}" for name, value in headers.items()]
    return "\r\n".join([*lines, "", body]).encode()


def stored(uid: int, mailbox: str, subject: str | None, body: str, sender: str | None = None) -> tuple:
    return (uid, "Me <me@home.example>", sender, subject, None, "Mon, 05 Jan 2015 10:00:00 +0000", None, mailbox, body)


@pytest.fixture
def small(spark, tmp_path):
    """Three messages on the server, one of them stored; one more stored and since deleted."""
    day = utc(2016, 1, 1)
    raw = [
        ("Inbox", 1, day, mail("Ann <ann@a.example>", Subject="one")),
        ('"Bulk Mail"', 2, day, mail("Shop <x@shop.example>", Subject="two")),
        ('"Bulk Mail"', 2, day, mail("Shop <x@shop.example>", Subject="two")),
        ("Inbox", 3, day, b""),
    ]
    return empty_tables(
        spark,
        str(tmp_path / "mail"),
        raw_mail=raw,
        stored_messages=[
            stored(1, "Inbox", "One", "hello", "Ann <ann@a.example>"),
            stored(9, "Inbox", "old", "gone", "Bob <bob@b.example>"),
        ],
        mail_hosts=[("b.example", "personal")],
    )


@pytest.fixture
def talk(spark, tmp_path):
    """A question with two answers, an answer delivered before its question, and a lone message."""
    at = [utc(2016, 1, 1, 0, minute) for minute in range(10)]
    return at, empty_tables(
        spark,
        str(tmp_path),
        raw_mail=[
            ("Inbox", 1, at[1], mail("Ann <Ann@a.example>", Subject="q", Message_ID="<q>")),
            ("Inbox", 2, at[5], mail("Bob <bob@b.example>", Subject="late", Message_ID="<late>")),
        ],
        reply_mail=[
            ("Sent", 3, at[4], mail("Me <me@home.example>", Message_ID="<a2>", In_Reply_To="<q> (yesterday)")),
            ("Sent", 4, at[3], mail("Me <me@home.example>", Message_ID="<a1>", In_Reply_To="<q>")),
            ("Sent", 5, at[2], mail("Me <me@home.example>", In_Reply_To="<late>")),
        ],
    )


def test_latency_runs_to_the_first_later_answer(spark, talk):
    _, root = talk
    assert [tuple(r)[::2] for r in conversations.reply_latency(spark, root).collect()] == [("ann@a.example", 1)]
    assert [r["median_seconds"] for r in conversations.reply_latency(spark, root).collect()] == [120.0]


def test_conversations_and_open_answers(spark, talk):
    at, root = talk
    assert same_rows(
        conversations.conversation_status(spark, root),
        [
            ("Inbox/1", 3, at[1], at[4], "q", ["ann@a.example", "me@home.example"], False),
            ("Inbox/2", 2, at[2], at[5], None, ["bob@b.example", "me@home.example"], True),
        ],
    )


def test_index_words_are_counted_within_their_message(spark):
    texts = spark.createDataFrame([("A", 1, "b a b c b"), ("A", 2, ""), ("B", 1, "a")], "mailbox string, uid long, text string")
    counts = search._word_counts(texts, search._words(F.col("text")))
    assert rows_of(counts) == [("A", 1, "a", 1), ("A", 1, "b", 3), ("A", 1, "c", 1), ("B", 1, "a", 1)]
    assert "Aggregate" not in counts._jdf.queryExecution().toString()


def test_search_ranks_by_bm25(spark, tmp_path):
    root = empty_tables(
        spark,
        str(tmp_path),
        stored_messages=[
            stored(1, "Inbox", "Invoice", "your invoice, paid"), stored(1, "Inbox", "Invoice", "your invoice, paid"),
            stored(2, "Inbox", None, "Große INVOICE-7"), stored(3, "Inbox", "x", "nothing here"),
        ],
    )
    rows = rows_of(search.search_messages(spark, root, "große invoice Invoice"))
    mean, count = (4 + 3 + 3) / 3, 3

    def part(n, f, length):
        return math.log(1 + (count - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * length / mean))

    assert [r[:4] for r in rows] == [(1, "Inbox", 2, None), (2, "Inbox", 1, "Invoice")]
    assert [r[4] for r in rows] == pytest.approx([part(1, 1, 3) + part(2, 1, 3), part(2, 2, 4)])
    assert rows == rows_of(search.search_messages(spark, root, "INVOICE große"))
    assert search.search_messages(spark, root, "absent").count() == 0
