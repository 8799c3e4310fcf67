"""Moved mail keeps its stored message.  All mail is made up for the test."""

from __future__ import annotations

import os
import shutil

from conftest import duck, empty_tables, same_rows, utc

from mailyard.plans.moves import REKEY_MOVED_MAIL_SQL, rekey_moved_mail


def test_moved_messages_get_their_new_keys(spark, tmp_path):
    def stored(mailbox: str, *uids: int) -> list[tuple]:
        return [(uid, "", None, f"{mailbox}{uid}", None, None, None, mailbox, "") for uid in uids]

    old, new = utc(2020, 1, 1), utc(2020, 1, 8)
    listings = [
        (old, "In", 1, "<a>"), (new, "In", 1, "<a>"),  # kept
        (old, "In", 2, " <b> "), (new, "Old", 7, "<b>"), (new, "Old", 8, "<b>"),  # moved; one place is left over
        (old, "In", 3, "<c>"), (old, "In", 4, "<c>"), (new, "Old", 3, "<c>"),  # two messages, one place
        (old, "In", 5, None), (new, "Old", 9, None),  # without an id: gone
        (old, "In", 6, "<d>"), (new, "Old", 1, "<d>"),  # its only place is stored itself
    ]
    messages = stored("In", 1, 2, 3, 4, 5, 6, 10) + stored("Old", 1)
    addresses = [(uid, "to", "x@y.zz", None, "y.zz", "In", 0) for uid in (1, 2, 4)]
    root = empty_tables(
        spark, str(tmp_path / "t"), stored_messages=messages + messages[:3], mail_addresses=addresses, folder_listings=listings + listings[:4]
    )
    out = str(tmp_path / "out")
    found = rekey_moved_mail(spark, root, out)
    assert same_rows(found, duck(root, REKEY_MOVED_MAIL_SQL))
    moved = {(r.mailbox, r.uid): (r.new_mailbox, r.new_uid) for r in found.collect() if r.status == "moved"}
    assert moved == {("In", 2): ("Old", 7), ("In", 3): ("Old", 3)}

    subjects = {(r.mailbox, r.uid): r.subject for r in spark.read.parquet(f"{out}/stored_messages").collect()}
    assert len(subjects) == len(messages) and subjects["Old", 7] == "In2" and subjects["In", 4] == "In4"
    assert {(r.mailbox, r.source_uid) for r in spark.read.parquet(f"{out}/mail_addresses").collect()} == {("In", 1), ("Old", 7), ("In", 4)}

    # On the written tables nothing is left to move.
    shutil.copytree(f"{root}/folder_listings.parquet", os.path.join(out, "folder_listings.parquet"))
    assert rekey_moved_mail(spark, out).filter("status = 'moved'").count() == 0
