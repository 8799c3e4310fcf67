"""Maintained counts per sender host against a full recount.  All mail is made up for the test."""

from __future__ import annotations

import random
from collections import Counter

from conftest import empty_tables, utc

from mailyard.plans.host_counts import apply_label_batch, count_mail_batch, count_new_mail, host_counts
from mailyard.plans.ingest import process_pending_addresses, sync_batch
from mailyard.schemas import HOST_LABEL_EDITS, RAW_MAIL
from mailyard.sources.store import MailStore

HOSTS = ["a.example", "A.example", "b.example", "c.example"]


def recount(store: MailStore, spark, edits: list[tuple]) -> dict:
    """Mail and category per host, from all rows of the store."""
    stored = {(r.mailbox, r.uid) for r in store.read(spark, "stored_messages").collect()}
    rows = {
        (r.mailbox, r.source_uid, r.pos, r.host_name)
        for r in store.read(spark, "mail_addresses").collect()
        if r.source_field == "from" and (r.mailbox, r.source_uid) in stored
    }
    labels = {r.host_name: r.category for r in store.hosts(spark).collect()}
    for host, category, at, _ in sorted(edits, key=lambda e: (e[2], e[1] is not None, e[1] or "")):
        labels[host.strip(" ")] = category
    return {h: (labels.get(h), n) for h, n in Counter(r[3] for r in rows).items()}


def test_counts_equal_a_recount_after_syncs_replays_and_relabels(spark, tmp_path):
    pick = random.Random(11)

    def message(uid: int) -> tuple:
        senders = ", ".join(f"N <n{uid}@{pick.choice(HOSTS)}>" for _ in range(pick.randint(0, 2)))
        return ("In", uid, utc(2019, 1, 1), f"From: {senders}\r\nTo: Me <me@own.example>\r\n\r\nx".encode())

    raw = [message(uid) for uid in range(40)]
    old = [(u, "", f"N <o@{HOSTS[u % 3]}>", None, None, None, None, "Old", "") for u in range(6)]
    addresses = [(u, "from", f"o@{HOSTS[u % 3]}", "N", HOSTS[u % 3], "Old", 0) for u in range(4)]  # two wait for extraction
    addresses += addresses[:2]
    addresses.append((3, "from", "n3@early.example", "N", "early.example", "In", 0))  # extracted before its message is stored
    hosts = [("a.example", "spam"), ("b.example", None), ("silent.example", "lists")]
    root = empty_tables(spark, str(tmp_path / "t"), stored_messages=old + old[:1], mail_addresses=addresses, mail_hosts=hosts)
    store = MailStore(str(tmp_path / "store"), seed=root)
    edits = [(pick.choice([*HOSTS, " b.example "]), pick.choice([None, "x", "y"]), utc(2019, 1, d % 9 + 1), None) for d in range(30)]

    for n, batch in enumerate([raw[:15], raw[10:25], raw]):
        mail = spark.createDataFrame(batch, RAW_MAIL)
        sync_batch(spark, mail, store, f"{n}")
        count_new_mail(spark, store)
        if n == 1:  # the same batch once more
            sync_batch(spark, mail, store, f"{n}")
            count_mail_batch(spark, store, f"{n}")
        apply_label_batch(spark, store, spark.createDataFrame(edits[n * 10 : n * 10 + 10], HOST_LABEL_EDITS), f"{2 - n}")
    counts = {r.host_name: (r.category, r.num_emails) for r in host_counts(spark, store).collect()}
    want = recount(store, spark, edits)
    # The early row was matched once more by the sync; the row that was there first counts.
    synced = [r.host_name for r in store.read(spark, "mail_addresses").collect() if (r.mailbox, r.source_uid, r.source_field) == ("In", 3, "from")]
    for host in set(synced) - {"early.example"}:
        want[host] = (want[host][0], want[host][1] - synced.count(host))
    assert counts == {h: v for h, v in want.items() if v[1]}

    process_pending_addresses(spark, root, store=store)
    count_new_mail(spark, store)
    late = {r.host_name: r.num_emails for r in host_counts(spark, store).collect()}
    assert sum(late.values()) == sum(n for _, n in counts.values()) + 2
