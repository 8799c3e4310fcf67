"""The Date-header reader: RFC 5322 forms, named zones, and unreadable text."""

import calendar
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from mailyard.functions.dates import month_start, month_text, with_sent_timestamp, year_text

CASES = [
    ("Wed, 1 Apr 2015 10:00:00 +0000 (UTC)", datetime(2015, 4, 1, 10, 0, 0)),
    ("Wed,  1 Apr 2015 10:00:00 GMT", datetime(2015, 4, 1, 10, 0, 0)),
    ("01 Apr 2015 10:00 -0000", datetime(2015, 4, 1, 10, 0, 0)),
    ("1 Apr 15 10:00:00 EST", datetime(2015, 4, 1, 15, 0, 0)),
    ("Tue, 31 Mar 2015 23:30:00 -0700", datetime(2015, 4, 1, 6, 30, 0)),
    ("Fri, 1 Jan 2016 02:00:00 +0530", datetime(2015, 12, 31, 20, 30, 0)),
    ("Fri,  15 Jun 2018 00:33:50   +0000", datetime(2018, 6, 15, 0, 33, 50)),
    ("1 APR 1999 10:00:00 pdt", datetime(1999, 4, 1, 17, 0, 0)),
    ("1 Apr 49 10:00:00 Z", datetime(2049, 4, 1, 10, 0, 0)),
    ("1 Apr 50 10:00:00 UT", datetime(1950, 4, 1, 10, 0, 0)),
    ("Sun, 4 Dec 2016 12:33:34 (a comment) CDT", datetime(2016, 12, 4, 17, 33, 34)),
    ("not a date", None),
    ("Tomorrow morning", None),
    ("", None),
    (None, None),
    ("30 Feb 2015 10:00:00 +0000", None),
    ("1 Apr 2015 24:00:00 +0000", None),
    ("1 Apr 2015 10:60:00 +0000", None),
    ("1 Apr 2015 10:00:60 +0000", None),
    ("1 Apr 2015 10:00:00 +0060", None),
    ("1 Apr 2015 10:00:00 XYZ", None),
    ("1 April 2015 10:00:00 +0000", None),
    ("1 Apr 2015 10:00:00", None),
    ("<20150401@example>", None),
    ("1 Apr 2015 10:00:00 +0000 (a (b (c (d) e)) f)", datetime(2015, 4, 1, 10, 0, 0)),
    ("1 (x (y (z))) Apr 2015 10:00:00 GMT", datetime(2015, 4, 1, 10, 0, 0)),
    ("1 Apr 115 10:00:00 +0000", None),
    ("1 Apr 2015 10:00:00 +9900", None),
]


@pytest.fixture(scope="module")
def parsed(spark):
    df = spark.createDataFrame([(i, s) for i, (s, _) in enumerate(CASES)], "i int, sent string")
    out = with_sent_timestamp(df).select(
        "i",
        F.date_format("sent_ts", "yyyy-MM-dd HH:mm:ss").alias("ts"),
        year_text(F.col("sent_ts")).alias("y"),
        month_text(F.col("sent_ts")).alias("m"),
        month_start(F.col("sent_ts")).alias("first"),
    )
    return {r["i"]: r for r in out.collect()}


@pytest.mark.parametrize("idx", range(len(CASES)))
def test_date_case(parsed, idx):
    text, expected = CASES[idx]
    got = parsed[idx]["ts"]
    want = expected.strftime("%Y-%m-%d %H:%M:%S") if expected else None
    assert got == want, text


def test_year_month_and_month_start_follow_utc(parsed):
    row = parsed[4]  # 31 Mar 2015 23:30 -0700 is April in UTC
    assert (row["y"], row["m"]) == ("2015", "04")
    assert str(row["first"]) == "2015-04-01"
    row = parsed[5]  # 1 Jan 2016 02:00 +0530 is still 2015 in UTC
    assert (row["y"], row["m"]) == ("2015", "12")
    assert parsed[11]["y"] is None and parsed[11]["first"] is None


def test_independent_of_session_time_zone(spark):
    df = spark.createDataFrame([("Tue, 31 Mar 2015 23:30:00 -0700",)], "sent string")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        row = with_sent_timestamp(df).select(
            F.unix_seconds("sent_ts").alias("s"), month_start(F.col("sent_ts")).alias("m")
        ).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert row["s"] == calendar.timegm((2015, 4, 1, 6, 30, 0))
    assert str(row["m"]) == "2015-04-01"


def _expected(day, month, year_text, hh, mi, ss, zone):
    """The same rules computed directly in Python, as an independent check."""
    from datetime import timedelta, timezone

    year = int(year_text)
    if len(year_text) == 2:
        year += 2000 if year < 50 else 1900
    offsets = {"UT": 0, "GMT": 0, "Z": 0, "EST": -5, "EDT": -4, "CST": -6, "CDT": -5,
               "MST": -7, "MDT": -6, "PST": -8, "PDT": -7}
    if zone[0] in "+-":
        minutes = int(zone[1:3]) * 60 + int(zone[3:5])
        offset = timedelta(minutes=minutes if zone[0] == "+" else -minutes)
    else:
        offset = timedelta(hours=offsets[zone.upper()])
    try:
        local = datetime(year, month, day, hh, mi, ss or 0, tzinfo=timezone(offset))
    except ValueError:
        return None
    return local.astimezone(timezone.utc).replace(tzinfo=None)


def test_random_dates_against_direct_computation(spark):
    import random

    rng = random.Random(99)
    months = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]
    zones = ["+0000", "-0700", "+0530", "-1130", "+1400", "GMT", "UT", "Z", "est", "EDT", "CST", "cdt", "MST",
             "MDT", "PST", "PDT"]
    cases = []
    for _ in range(1500):
        day, month = rng.randint(1, 31), rng.randint(1, 12)
        year_text = rng.choice([str(rng.randint(1970, 2030)), f"{rng.randint(0, 99):02d}"])
        hh, mi = rng.randint(0, 23), rng.randint(0, 59)
        ss = rng.choice([None, rng.randint(0, 59)])
        zone = rng.choice(zones)
        mon = rng.choice([months[month - 1], months[month - 1].upper(), months[month - 1].lower()])
        text = f"{day} {mon} {year_text} {hh:02d}:{mi:02d}" + (f":{ss:02d}" if ss is not None else "") + f" {zone}"
        if rng.random() < 0.5:
            text = rng.choice(["Mon", "Tue", "wed", "THU", "Fri", "Sat", "Sun"]) + ", " + text
        if rng.random() < 0.3:
            text = text.replace(" ", "  ") + " (comment)"
        cases.append((text, _expected(day, month, year_text, hh, mi, ss, zone)))
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(cases)], "i int, sent string")
    got = {r["i"]: r["ts"] for r in with_sent_timestamp(df).select(
        "i", F.date_format("sent_ts", "yyyy-MM-dd HH:mm:ss").alias("ts")).collect()}
    for i, (text, want) in enumerate(cases):
        assert got[i] == (want.strftime("%Y-%m-%d %H:%M:%S") if want else None), text
