"""The address grammar applied to raw To / From / CC header values.

The default grammar finds leftmost, greedy, non-overlapping matches of

    0-2 quote marks, optional name, 0-2 quote marks, at least one white-space
    character, optional '<', local@host, optional '>', then any number of
    (comma, one white-space character, CRLF)

where a name starts with an ASCII letter or digit and continues with ASCII
letters, digits, '@', '.', ',' and spaces, and a host is a label, a dot and a
run of letters, digits, '-' and '.'.  A bare ``ann@x.com`` with nothing in
front therefore yields no match, and a name loses everything up to its last
hyphen or apostrophe; the extraction keeps that behaviour so that new rows
line up with the rows earlier runs stored.

Matching runs in the JVM (``regexp_extract_all``), never in Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as the grammar means it: the characters for which Python's
# str.isspace() is true (Java's \s alone would miss some of them).
WHITE_SPACE = (
    r"[\t\n\x0B\f\r \x1C-\x1F\x85\xA0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000]"
)

# The default address grammar in Java regex syntax.  Groups: 1 = name,
# 2 = address, 3 = host.
ADDRESS_PATTERN = (
    r"[\"']{0,2}([a-zA-Z0-9][a-zA-Z0-9@., ]*)?[\"']{0,2}"
    + WHITE_SPACE
    + r"+<?([a-zA-Z0-9_.+\-]+@([a-zA-Z0-9\-]+\.[a-zA-Z0-9\-.]+))>?(?:,"
    + WHITE_SPACE
    + r"\r\n)*"
)

# A necessary condition for any grammar match: white space, an optional '<',
# then local@label.  Checked first because it runs in linear time, while the
# grammar itself backtracks quadratically over long runs of name characters.
ANCHOR_PATTERN = WHITE_SPACE + r"<?[a-zA-Z0-9_.+\-]+@[a-zA-Z0-9\-]+\.[a-zA-Z0-9\-.]"

# Any address-looking token, with or without a name in front; used by the
# extended extraction to find the bare addresses the default grammar misses.
BARE_ADDRESS_PATTERN = r"([a-zA-Z0-9_.+\-]+@([a-zA-Z0-9\-]+\.[a-zA-Z0-9\-.]+))"


MATCH_TYPE = "array<struct<name:string,email_address:string,host_name:string>>"


def address_matches(field: Column) -> Column:
    """``array<struct<name, email_address, host_name>>`` of default-grammar matches.

    Fields that cannot match (no '@', or no address after white space) skip
    the grammar entirely, which keeps long address-free headers from
    backtracking.  An unmatched name group comes back as '' and becomes NULL.
    """
    guarded = F.when((F.instr(field, "@") > 0) & field.rlike(ANCHOR_PATTERN), field)
    pattern = F.lit(ADDRESS_PATTERN)
    names = F.regexp_extract_all(guarded, pattern, F.lit(1))
    emails = F.regexp_extract_all(guarded, pattern, F.lit(2))
    hosts = F.regexp_extract_all(guarded, pattern, F.lit(3))
    matches = F.transform(
        emails,
        lambda email, i: F.struct(
            F.nullif(names[i], F.lit("")).alias("name"),
            email.alias("email_address"),
            hosts[i].alias("host_name"),
        ),
    )
    return F.coalesce(matches, F.array().cast(MATCH_TYPE))


def bare_addresses(field: Column) -> Column:
    """``array<struct<email_address, host_name>>`` of every address token."""
    guarded = F.when(F.instr(field, "@") > 0, field)
    pattern = F.lit(BARE_ADDRESS_PATTERN)
    emails = F.regexp_extract_all(guarded, pattern, F.lit(1))
    hosts = F.regexp_extract_all(guarded, pattern, F.lit(2))
    return F.transform(
        emails,
        lambda email, i: F.struct(email.alias("email_address"), hosts[i].alias("host_name")),
    )


def host_of(address: Column) -> Column:
    """Text after the first '@', or the whole text when there is none."""
    at = F.instr(address, "@")
    return F.when(at > 0, F.substring(address, at + 1, 1 << 30)).otherwise(address)
