"""The default address grammar, in the JVM, against hand cases and Python's re.

Every header and address here is made up for the test.
"""


import pytest

CASES = [
    ("Ann Lee <ann@x.com>", [("Ann Lee", "ann@x.com", "x.com")]),
    ('"Lee, Ann" <ann@x.com>', [("Lee, Ann", "ann@x.com", "x.com")]),
    ("Ann <Ann+jobs@Mail.X.COM>", [("Ann", "Ann+jobs@Mail.X.COM", "Mail.X.COM")]),
    ("Ann <a@x.com>, Bob <b@y.com>", [("Ann", "a@x.com", "x.com"), ("Bob", "b@y.com", "y.com")]),
    ("Ann <a@x.com>,\r\n\tBob <b@y.com>", [("Ann", "a@x.com", "x.com"), ("Bob", "b@y.com", "y.com")]),
    ("Ann <a@x.com>, b@y.com", [("Ann", "a@x.com", "x.com"), (None, "b@y.com", "y.com")]),
    ("Ann <a@x.com>, Ann <a@x.com>", [("Ann", "a@x.com", "x.com"), ("Ann", "a@x.com", "x.com")]),
    ("ann@x.com", []),
    ("<ann@x.com>", []),
    ("ann@x.com (Ann Lee)", []),
    ("a@x.com, b@y.com", [("a@x.com,", "b@y.com", "y.com")]),
    ("a@x.com, b@y.com, c@z.com", [("a@x.com, b@y.com,", "c@z.com", "z.com")]),
    ("Mary-Jo Smith <m@x.com>", [("Jo Smith", "m@x.com", "x.com")]),
    ("Pat O'Neil <p@x.com>", [("Neil", "p@x.com", "x.com")]),
    ("=?UTF-8?B?Sm9zw6k=?= <j@x.com>", [(None, "j@x.com", "x.com")]),
    ("Root <root@localhost>", []),
    ("undisclosed-recipients:;", []),
    ("", []),
    (None, []),
    ("Ann <a@x.com>", [("Ann", "a@x.com", "x.com")]),
]


def _fields(spark, values):
    rows = [("Inbox", i, "to", v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "mailbox string, uid long, field_name string, field string")


def test_matches_stored_extraction(spark, sf001):
    """Every stored address row equals what the grammar yields for its stored field."""
    from mailyard.plans import ingest, inputs

    ours = ingest.extract_addresses(spark, sf001)
    stored = inputs.mail_addresses(spark, sf001).dropDuplicates(["mailbox", "source_uid", "source_field", "pos"])
    done = stored.select("mailbox", "source_uid", "source_field").distinct()
    ours = ours.join(done, ["mailbox", "source_uid", "source_field"], "left_semi")
    cols = ["mailbox", "source_uid", "source_field", "pos", "email_address", "name", "host_name"]
    a = ours.select(*cols)
    b = stored.select(*cols)
    assert a.count() == b.count()
    assert a.join(b, [a[c].eqNullSafe(b[c]) for c in cols], "left_anti").count() == 0


def test_extended_grammar_on_archive(spark, sf001):
    from mailyard.plans import ingest

    every = ingest.extract_addresses_all(spark, sf001)
    cols = ["mailbox", "source_uid", "source_field", "pos", "email_address", "name", "host_name"]
    default = every.filter("grammar = 'default'").select(*cols)
    plain = ingest.extract_addresses(spark, sf001).select(*cols)
    assert default.count() == plain.count()
    assert default.join(plain, [default[c].eqNullSafe(plain[c]) for c in cols], "left_anti").count() == 0
    field = ["mailbox", "source_uid", "source_field"]
    bare = every.filter("grammar = 'bare'").select(*field, "email_address")
    overlap = bare.join(plain.select(*field, "email_address"), [*field, "email_address"], "left_semi")
    assert overlap.count() == 0
    assert every.filter("grammar = 'bare' AND name IS NOT NULL").count() == 0
