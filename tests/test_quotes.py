"""Replies split into new text, quotes and signature.  All mail is made up for the test."""

from __future__ import annotations

import pytest

from mailyard.operators.quotes import split_replies, split_reply

ASKED = "Hello,\r\n\r\ncan you come on Monday to see us at the office?\r\nBest\r\n-- \r\nAnn"


@pytest.mark.parametrize(
    "text, parts",
    [
        # Below, above and between the quoted lines, with and without marks.
        ("Yes.\n> Hello,\n> \n> Best\n-- \nBo", ("Yes.", "Hello,\nBest", "Bo")),
        ("Hello,\n\nBest\nYes.\nSee you.", ("Yes.\nSee you.", "Hello,\nBest", "")),
        ("Hi Ann\n>> Hello,\nI will\nBest\nThanks", ("Hi Ann\nI will\nThanks", "Hello,\nBest", "")),
        # A quoted line that a mail program wrapped anew.
        ("> can you come on Monday\n> to see us at the office?\nYes", ("Yes", "can you come on Monday\nto see us at the office?", "")),
        # A marked line that the message does not have is the writer's own.
        ("> a rule of mine\nYes", ("> a rule of mine\nYes", "", "")),
        # The quoted message's signature is not the reply's.
        ("Yes\nBest\n-- \nAnn\n-- \nBo\nPhone", ("Yes", "Best\n-- \nAnn", "Bo\nPhone")),
        ("", ("", "", "")),
        (None, ("", "", "")),
    ],
)
def test_parts_of_a_reply(text, parts):
    assert split_reply(text, ASKED) == parts


def test_split_over_a_table(spark):
    rows = [("In", 1, "a\n> b\n-- \nme", "b"), ("In", 2, "only", None), ("In", 3, None, "b")]
    replies = spark.createDataFrame(rows, "mailbox string, uid long, text string, answered_body string")
    got = {r.uid: tuple(r)[2:] for r in split_replies(replies).collect()}
    assert got == {1: ("a", "b", "me"), 2: ("only", "", ""), 3: ("", "", "")}
