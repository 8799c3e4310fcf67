"""Reading RFC 5322 ``Date`` header text as a UTC instant, inside the JVM.

Accepted form, after parenthesised comments are removed and white-space runs
collapse to one space::

    [weekday ","] day month-abbrev year hh:mm[:ss] zone

* month: English three-letter abbreviation, any case;
* year: four digits, or two digits (below 50 -> 20xx, else 19xx);
* zone: ``+hhmm`` / ``-hhmm`` or one of the named zones below.

Anything else, out-of-range fields (hour 24, second 60, 30 February, zone
hour 24 or minutes 60) and empty or NULL text give NULL.  Everything is built from
built-in functions and runs in the JVM; no Python is involved.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Named time zones of RFC 5322 section 4.3 and their UTC offsets in hours.
NAMED_ZONES = {
    "UT": 0,
    "GMT": 0,
    "Z": 0,
    "EST": -5,
    "EDT": -4,
    "CST": -6,
    "CDT": -5,
    "MST": -7,
    "MDT": -6,
    "PST": -8,
    "PDT": -7,
}

# English month abbreviations, January first.
MONTHS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]

_DATE_PATTERN = (
    r"^(?:(?i:mon|tue|wed|thu|fri|sat|sun) ?, ?)?"
    r"(\d{1,2}) ([A-Za-z]{3}) (\d{4}|\d{2}) "
    r"(\d{1,2}):(\d{2})(?::(\d{2}))? "
    r"([+-]\d{4}|[A-Za-z]+)$"
)


def _clean(text: Column) -> Column:
    """``text`` without comments, white-space runs as one space.

    One pass removes plain comments.  Only text that still holds a closed pair,
    so a nested comment, is read piece by piece with the depth tracked.
    """
    flat = F.regexp_replace(text, r"\([^()]*\)", " ")
    nested = flat.rlike(r"\([^()]*\)")
    no_comments = F.when(nested, _without_nested_comments(text)).otherwise(flat)
    return F.trim(F.regexp_replace(no_comments, r"\s+", " "))


def _without_nested_comments(text: Column) -> Column:
    def step(state: Column, piece: Column) -> Column:
        opens, closes = piece == "(", piece == ")"
        depth = state["depth"] + F.when(opens, 1).when(closes, -1).otherwise(0)
        outside = (state["depth"] == 0) & ~opens
        kept = F.concat(state["kept"], F.when(outside, piece).otherwise(F.when(depth == 0, " ").otherwise("")))
        return F.struct(F.greatest(depth, F.lit(0)).alias("depth"), kept.alias("kept"))

    pieces = F.regexp_extract_all(text, F.lit(r"[()]|[^()]+"), F.lit(0))
    start = F.struct(F.lit(0).alias("depth"), F.lit("").alias("kept"))
    return F.aggregate(pieces, start, step, lambda state: state["kept"])


def _zone_seconds(zone: Column) -> Column:
    numeric = zone.rlike(r"^[+-]\d{4}$")
    hh = F.substring(zone, 2, 2).cast("int")
    mm = F.substring(zone, 4, 2).cast("int")
    sign = F.when(F.substring(zone, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    named = F.create_map(
        *[item for name, hours in NAMED_ZONES.items() for item in (F.lit(name), F.lit(hours * 3600))]
    )
    return (
        F.when(numeric & (hh < 24) & (mm < 60), sign * (hh * 3600 + mm * 60))
        .when(~numeric, named[F.upper(zone)])
    )


def _instant(parts: Column) -> Column:
    """UTC instant from the struct of matched date fields (all text)."""
    day = parts["day"].cast("int")
    month = F.nullif(
        F.array_position(F.array(*[F.lit(m) for m in MONTHS]), F.lower(parts["mon"])), F.lit(0)
    ).cast("int")
    year_raw = parts["year"]
    year_num = year_raw.cast("int")
    year = (
        F.when(F.length(year_raw) == 4, year_num)
        .when(year_num < 50, year_num + 2000)
        .otherwise(year_num + 1900)
    )
    hour = parts["hh"].cast("int")
    minute = parts["mi"].cast("int")
    second = F.coalesce(parts["ss"].cast("int"), F.lit(0))
    offset = parts["offset"]
    in_range = (hour <= 23) & (minute <= 59) & (second <= 59)
    local = F.try_make_timestamp(
        year, month, day, hour, minute, second.cast("decimal(8,6)"), F.lit("UTC")
    )
    instant = F.timestamp_seconds(F.unix_seconds(local) - offset)
    return F.when(in_range & offset.isNotNull(), instant).cast("timestamp")


_FIELDS = ["day", "mon", "year", "hh", "mi", "ss", "zone"]

# A readable date is rewritten to its seven fields joined by '|'; unmatched
# text comes back unchanged, which is how a failed match is recognised.
_FIELDS_AS_TEXT = "|".join(f"${i + 1}" for i in range(len(_FIELDS)))


def _let(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` as a lambda variable."""
    return F.transform(F.array(value), body)[0]


def sent_timestamp(sent: Column) -> Column:
    """The UTC instant of a raw ``Date`` header value, NULL when unreadable.

    Three regex passes clean the text, one anchored ``regexp_replace``
    matches it and lays out its fields, and every intermediate value is bound
    once to a lambda variable, so the expression stays small wherever the
    optimizer copies it (for example into a pushed-down filter).
    """

    def from_text(text: Column) -> Column:
        def from_layout(layout: Column) -> Column:
            fields = F.when(layout != text, F.split(layout, r"\|"))
            return _let(
                F.struct(*[F.nullif(fields[i], F.lit("")).alias(n) for i, n in enumerate(_FIELDS)]),
                lambda g: _let(_zone_seconds(g["zone"]), lambda offset: _instant(g.withField("offset", offset))),
            )

        return _let(F.regexp_replace(text, _DATE_PATTERN, _FIELDS_AS_TEXT), from_layout)

    return _let(_clean(sent), from_text)


def with_sent_timestamp(df: DataFrame, source: str = "sent", target: str = "sent_ts") -> DataFrame:
    """Add ``target``: the UTC instant of the raw Date text in ``source``."""
    return df.withColumn(target, sent_timestamp(F.col(source)))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def month_start(ts: Column) -> Column:
    """First day of the UTC month of an instant, as a DATE (NULL stays NULL)."""
    return F.trunc(utc_date(ts), "month")


def year_text(ts: Column) -> Column:
    """Four-digit year of an instant in UTC, as text."""
    return F.date_format(utc_date(ts), "yyyy")


def month_text(ts: Column) -> Column:
    """Two-digit month ('01'..'12') of an instant in UTC, as text."""
    return F.date_format(utc_date(ts), "MM")
