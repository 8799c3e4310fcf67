"""Addresses merged to persons.  All people are made up for the test."""

from __future__ import annotations

from itertools import combinations

from mailyard.operators.people import merge_people

PEOPLE = [
    # Typing errors and initials that the address settles, order, middle names, letter case, tags.
    [
        ("Ann Miller", "ann.miller@a.example"),
        ("Miller, Ann B.", "amiller@b.example"),
        ("Ann Mller", "Miller.Ann+news@c.example"),
        ("A. Miller", "ann_miller7@d.example"),
        ("ANN B MILLER", "x99@e.example"),
        # Settled by no address, one letter off a settled name.
        ("Ann Millr", "info@f.example"),
    ],
    [("Ann Milner", "ann.milner@a.example"), ("Milner, Ann", "a.milner@b.example")],
    # One letter from both names above: it stays by itself.
    [("Ann Miler", "y12@a.example")],
    [("José Núñez", "jose@a.example"), ("Núñez, José", "jn@b.example")],
    # Not full names, or none at all.
    [("Support", "support@a.example")],
    [("Support", "support@b.example")],
    [(None, "no.reply@a.example")],
    [(None, "no.reply@b.example")],
    [("old@a.example, ", "p@a.example")],
    [("old@a.example, ", "q@a.example")],
    [("", "r@a.example")],
]


def test_variants_of_a_name_are_one_person(spark):
    rows = [contact for person in PEOPLE for contact in person]
    contacts = spark.createDataFrame(rows + rows[:3] + [("Ann", "ann.miller@a.example")], "name string, email_address string")
    got = {r.email_address: r.person for r in merge_people(contacts).collect()}
    assert set(got) == {address for _, address in rows}
    found = {pair for pair in combinations(sorted(got), 2) if got[pair[0]] == got[pair[1]]}
    due = {pair for person in PEOPLE for pair in combinations(sorted(a for _, a in person), 2)}
    assert found - due == set()
    # "Miler" may be either of two people, so nobody may claim it; all other pairs are found.
    assert due - found == set()
    assert got["x99@e.example"] == min(a for _, a in PEOPLE[0])
    assert merge_people(contacts.limit(0)).count() == 0
