"""Message parsing: header lookup, body choice, charsets and rejects.

Every message here is made up for the test.
"""

import base64

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from mailyard.functions.mime import EMPTY_MESSAGE, UNKNOWN_CHARSET, parse_message
from mailyard.operators.parse import message_slices, parse_raw, reject_rows, stored_rows

CRLF = "\r\n"


def msg(headers: list[str], body: str) -> bytes:
    return (CRLF.join(headers) + CRLF + CRLF + body).encode("latin-1")


def multipart(subtype: str, parts: list[str], extra_headers: list[str] = ()) -> bytes:
    boundary = "BOUNDARY"
    head = [*extra_headers, "MIME-Version: 1.0", f'Content-Type: multipart/{subtype}; boundary="{boundary}"']
    body = "".join(f"--{boundary}{CRLF}{p}{CRLF}" for p in parts) + f"--{boundary}--{CRLF}"
    return msg(head, body)


def part(headers: list[str], body: str) -> str:
    return CRLF.join(headers) + CRLF + CRLF + body


def test_absent_headers():
    p = parse_message(msg(["Subject: hi"], "x"))
    assert p["to_raw"] == "" and p["from_raw"] is None and p["cc_raw"] is None and p["sent"] is None


def test_case_insensitive_first_occurrence_and_folding():
    p = parse_message(
        msg(
            ["Received: from relay1", "Received: from relay2", "CC: A <a@x.com>,", "\tB <b@y.com>",
             "cc: second@x.com", "Subject: =?UTF-8?B?Sm9zw6k=?="],
            "x",
        )
    )
    assert p["received"] == "from relay1"
    assert p["cc_raw"] == "A <a@x.com>,\r\n\tB <b@y.com>"
    assert p["subject"] == "=?UTF-8?B?Sm9zw6k=?="


def test_raw_8bit_header_is_kept_as_utf8():
    raw = b"Subject: Caf\xc3\xa9 \xff ok\r\nFrom: A <a@x.com>\r\n\r\nbody"
    p = parse_message(raw)
    assert p["error"] is None and p["subject"] == "Café  ok"


def test_single_part_html_is_the_body():
    p = parse_message(msg(["Content-Type: text/html; charset=utf-8"], "<p>hi</p>"))
    assert p["body"] == "<p>hi</p>"


def test_multipart_takes_first_plain_part():
    raw = multipart(
        "alternative",
        [
            part(["Content-Type: text/html"], "<p>h</p>"),
            part(["Content-Type: text/plain"], "A"),
            part(["Content-Type: text/plain"], "B"),
        ],
    )
    assert parse_message(raw)["body"] == "A"


def test_attachment_disposition_is_skipped_case_sensitively():
    raw = multipart(
        "mixed",
        [
            part(["Content-Type: text/plain", "Content-Disposition: attachment; filename=a.txt"], "att"),
            part(["Content-Type: text/plain", 'Content-Disposition: inline; filename="attachment.txt"'], "named"),
            part(["Content-Type: text/plain", "Content-Disposition: ATTACHMENT"], "upper"),
        ],
    )
    assert parse_message(raw)["body"] == "upper"


def test_html_only_multipart_is_empty():
    raw = multipart("alternative", [part(["Content-Type: text/html"], "<p>h</p>")])
    assert parse_message(raw)["body"] == ""


def test_attached_message_text_wins_and_keeps_its_last_line_break():
    inner = part(["Subject: fwd", "Content-Type: text/plain; charset=utf-8"], "inner text" + CRLF)
    raw = multipart(
        "mixed",
        [
            part(["Content-Type: text/html"], "<p>h</p>"),
            part(["Content-Type: message/rfc822", "Content-Disposition: attachment"], inner),
        ],
    )
    assert parse_message(raw)["body"] == "inner text" + CRLF


def test_transfer_encodings_and_charsets():
    b64 = base64.b64encode("café order".encode("utf-8")).decode()
    raw = msg(["Content-Type: text/plain; charset=utf-8", "Content-Transfer-Encoding: base64"], b64)
    assert parse_message(raw)["body"] == "café order"
    raw = msg(["Content-Type: text/plain; charset=iso-8859-1", "Content-Transfer-Encoding: quoted-printable"], "caf=E9")
    assert parse_message(raw)["body"] == "café"
    raw = b"Content-Type: text/plain; charset=windows-1252\r\n\r\n\x80"
    assert parse_message(raw)["body"] == "€"
    raw = b"Content-Type: text/plain\r\n\r\na\xffb"
    assert parse_message(raw)["body"] == "ab"


def test_rejects():
    assert parse_message(b"")["error"] == EMPTY_MESSAGE
    bogus = parse_message(msg(["Subject: s", "Content-Type: text/plain; charset=x-bogus"], "text"))
    assert bogus["error"] == UNKNOWN_CHARSET and bogus["subject"] is None and bogus["body"] is None


def test_header_only_reading_never_rejects_for_charset():
    raw = msg(["Date: Wed, 1 Apr 2015 10:00:00 +0000", "Content-Type: text/plain; charset=x-bogus"], "zzz")
    headers = parse_message(raw, with_body=False)
    assert headers["error"] is None and headers["sent"] == "Wed, 1 Apr 2015 10:00:00 +0000"
    assert headers["body"] is None
    assert parse_message(b"", with_body=False)["error"] == EMPTY_MESSAGE


def test_truncated_message_is_parsed_not_rejected():
    raw = multipart("mixed", [part(["Content-Type: text/plain"], "start")])[:-20]
    assert parse_message(raw)["error"] is None


@pytest.fixture(scope="module")
def raw_df(spark):
    rows = [
        ("Inbox", 1, msg(["From: A <a@x.com>", "Date: Wed, 1 Apr 2015 10:00:00 +0000"], "hello")),
        ("Inbox", 2, b""),
        ("Inbox", 3, msg(["Content-Type: text/plain; charset=x-bogus"], "zzz")),
    ]
    return spark.createDataFrame(
        [(m, u, None, c) for m, u, c in rows], "mailbox string, uid long, internal_ts timestamp, content binary"
    )


def test_parse_job_splits_stored_and_rejects(raw_df):
    parsed = parse_raw(raw_df)
    stored = stored_rows(parsed).collect()
    assert [(r["uid"], r["body"], r["from_raw"]) for r in stored] == [(1, "hello", "A <a@x.com>")]
    assert str(stored[0]["sent_ts"]) == "2015-04-01 10:00:00"
    rejects = sorted((r["uid"], r["error"]) for r in reject_rows(parsed).collect())
    assert rejects == [(2, EMPTY_MESSAGE), (3, UNKNOWN_CHARSET)]


def test_parse_matches_stored_messages(spark, sf001):
    """Raw messages parse to exactly the stored rows earlier syncs wrote for them."""
    from mailyard.plans import ingest, inputs

    parsed = ingest.parse_messages(spark, sf001).alias("p")
    stored = inputs.stored_messages(spark, sf001).dropDuplicates(["mailbox", "uid"]).alias("s")
    joined = parsed.join(stored, ["mailbox", "uid"])
    assert joined.count() > 100
    # Earlier syncs dropped the last line break of an attached message's text.
    attached = F.col("p.body") == F.concat("s.body", F.lit(CRLF))
    assert joined.filter((F.col("p.body") != F.col("s.body")) & ~attached).count() == 0
    for c in ["to_raw", "from_raw", "subject", "cc_raw", "sent", "received"]:
        assert joined.filter(~F.col(f"p.{c}").eqNullSafe(F.col(f"s.{c}"))).count() == 0, c


def test_messages_are_parsed_in_slices_of_bounded_size():
    sizes = [5, 5, 5, 30, 0, 4, None]
    batch = pa.RecordBatch.from_pydict({"content": pa.array([None if n is None else b"x" * n for n in sizes], pa.binary())})
    slices = [s.column("content").to_pylist() for s in message_slices([batch, batch.slice(0, 0)], max_bytes=10)]
    assert [[c if c is None else len(c) for c in s] for s in slices] == [[5, 5], [5], [30], [0, 4, None]]
