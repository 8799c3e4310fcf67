"""Bursts of mail and spam scores against plain versions.  All mail is made up for the test."""

from __future__ import annotations

import random
from datetime import date
from itertools import product
from math import log

import pytest
from conftest import empty_tables
from mailyard.plans.senders import burst_starts, host_mail_bursts, spam_scores


def cheapest_states(own: dict[int, int], total: list[int]) -> tuple[int, ...]:
    """The states with the least cost of all that there are; of equal ones those with fewest bursts."""
    p = sum(own.values()) / sum(total)
    share = (p, 2 * p / (1 + p))

    def cost(states: tuple[int, ...]) -> tuple[float, int]:
        months = sum(-(own.get(m, 0) * log(share[s]) + (d - own.get(m, 0)) * log(1 - share[s])) for m, (s, d) in enumerate(zip(states, total)))
        starts = sum(s and not before for before, s in zip((0, *states), states))
        return round(months + starts * log(len(total)), 9), sum(states)

    return min(product((0, 1), repeat=len(total)), key=cost)


def test_bursts_cost_least_of_all_series():
    pick = random.Random(5)
    bursts = 0
    for _ in range(150):
        total = [pick.randint(1, 40) for _ in range(pick.randint(1, 8))]
        own = {m: r for m, d in enumerate(total) if (r := min(d, pick.choice([0, 1, 2, 15, 30])))}
        if not own or sum(own.values()) == sum(total):
            continue
        states = cheapest_states(own, total)
        first = {m: next(k for k in range(m, -1, -1) if k == 0 or not states[k - 1]) if states[m] else None for m in own}
        assert burst_starts(own, total) == first
        bursts += sum(states) > 0
    assert bursts > 20
    assert burst_starts({0: 3, 1: 2}, [3, 2]) == {0: None, 1: None}


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory) -> str:
    """Spam hosts write to leaked addresses; now and then a good host's message lands in the bulk folder."""
    pick = random.Random(2)
    messages, addresses = [], []
    for uid in range(1500):
        spam = pick.random() < 0.4
        host = f"{'spam' if spam else 'good'}{pick.randrange(15)}.example"
        folder = "Bulk Mail" if pick.random() < (0.5 if spam else 0.08) else "Inbox"
        to = f"{'Leaked' if spam != (pick.random() < 0.1) else 'friend'}{pick.randrange(12)}@own.example"
        month = pick.randint(1, 12)
        if host == "good0.example":
            month = 5
        messages.append((uid, to, host, None, None, f"{month} Mar 2018" if uid == 7 else f"2 {date(2018, month, 1):%b} 2018 10:00:00 +0000", None, folder, ""))
        addresses += [(uid, "from", f"a@{host}", None, host, folder, 0), (uid, "to", to, None, "own.example", folder, 0)]
    messages += [(9001, "", "", None, None, None, None, "Inbox", "")]
    addresses += [(9001, "from", "a@alone.example", None, "alone.example", "Inbox", 0), *addresses[:9]]
    labels = [("spam0.example", " Spam"), ("good0.example", "lists"), ("spam1.example", "??"), ("good1.example", "")]
    return empty_tables(
        spark, str(tmp_path_factory.mktemp("senders")), stored_messages=messages, mail_addresses=addresses, mail_hosts=labels
    )


def test_a_month_full_of_mail_is_a_burst(spark, archive):
    rows = host_mail_bursts(spark, archive).collect()
    assert {(r.month, r.burst_start) for r in rows if r.host_name == "good0.example"} == {(date(2018, 5, 1), date(2018, 5, 1))}
    assert "alone.example" not in {r.host_name for r in rows}  # its only message has no date
