"""Find the addresses of one person, though the name is spelled, ordered or shortened differently.

A name is two words in any order: ``Miller, Ann B.`` and ``Ann Miller`` are the same.
The part of an address before ``@`` often spells the name in full (``miller.ann``) or
with one initial (``amiller``); it then settles typing errors and initials in the name.
Names that no address settles are linked to the one settled name at an edit distance
of one, which is found through shared spellings with one letter left out.

Distinct names are compared, not contacts, so a common name costs no more than a rare one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _name_words(name: Column) -> Column:
    """First and last name in lower case, in any order; NULL for anything but a full name."""
    words = F.regexp_extract_all(F.lower(name), F.lit(r"(\p{L}+)"), F.lit(1))
    long = F.filter(words, lambda w: F.length(w) > 1)
    words = F.when(F.size(long) > 1, long).otherwise(words)
    # "Last, First Middle" ends with the middle name, "First Middle Last" with the last.
    other = F.when(F.contains(name, F.lit(",")), F.get(words, F.lit(1))).otherwise(F.element_at(words, -1))
    return F.when(F.size(words) > 1, F.array(F.get(words, F.lit(0)), other))


def _same_word(name: Column, spelled: Column) -> Column:
    """Whether an address spells this word of a name: up to one typing error, or for an initial its whole word."""
    return (F.levenshtein(name, spelled) <= 1) & (F.length(spelled) > 2) | (F.length(name) == 1) & F.startswith(spelled, name)


def _settled(words: Column, local: Column) -> Column:
    """The name's words as the address spells them, or NULL if it does not spell this name."""
    parts = F.split(local, r"[._\-]")
    whole = F.size(parts) == 2
    # ``get`` is NULL where a list is too short.
    words, pair = ([F.get(x, F.lit(i)) for i in (0, 1)] for x in (words, parts))
    rest, first = F.substr(local, F.lit(2)), F.substring(local, 1, 1)
    cases = [
        (whole & _same_word(words[a], pair[0]) & _same_word(words[b], pair[1]), F.array(pair[0], pair[1])) for a, b in ((0, 1), (1, 0))
    ]
    cases += [
        (~whole & F.startswith(words[a], first) & (F.levenshtein(words[b], rest) <= 1) & (F.length(rest) > 2), F.array(words[a], rest))
        for a, b in ((0, 1), (1, 0))
    ]
    return F.coalesce(*(F.when(test, found) for test, found in cases))


def _spellings(name: Column) -> Column:
    """The name, and the name with each one letter left out."""
    shorter = F.transform(
        F.sequence(F.lit(1), F.length(name)), lambda i: F.concat(F.substr(name, F.lit(1), i - 1), F.substr(name, i + 1))
    )
    return F.array_distinct(F.array_append(shorter, name))


def merge_people(contacts: DataFrame) -> DataFrame:
    """``(email_address, person)``: one row per address, ``person`` the smallest address of the same person.

    ``contacts`` has ``name`` and ``email_address``, any number of rows each; of an
    address's names the longest counts.  Hosts play no part.  An address without a
    full name is a person of its own, so role addresses are not merged by their words;
    a name with an ``@`` is a swallowed address, not a name.
    """
    name = F.when(~F.contains("name", F.lit("@")), F.col("name"))
    named = contacts.withColumn("name", name).groupBy("email_address").agg(
        F.max(F.struct(F.length("name").alias("length"), "name")).alias("best")
    )
    local = F.regexp_replace(F.lower(F.substring_index("email_address", "@", 1)), r"\+.*$|[0-9]+$", "")
    words = named.select("email_address", _name_words(F.col("best.name")).alias("words"), local.alias("local"))
    read = words.withColumn("settled", _settled(F.col("words"), F.col("local")))
    name = F.array_join(F.array_sort(F.coalesce("settled", "words")), " ")
    read = read.select("email_address", name.alias("name"), F.col("settled").isNotNull().alias("settled"))

    names = read.filter("name is not null").groupBy("name").agg(
        F.min("email_address").alias("smallest"), F.bool_or("settled").alias("settled")
    )
    spelled = names.select("*", F.explode(_spellings(F.col("name"))).alias("spelling"))
    sure = spelled.filter("settled").select("spelling", F.col("name").alias("meant"))
    near = spelled.filter("not settled").join(sure, "spelling").filter(F.levenshtein("name", "meant") <= 1)
    # A name that could be two settled ones stays by itself.
    meant = near.groupBy("name").agg(F.min("meant").alias("meant"), F.max("meant").alias("other")).filter("meant = other")
    people = names.join(meant.drop("other"), "name", "left").withColumn("meant", F.coalesce("meant", "name"))
    smallest = people.groupBy("meant").agg(F.min("smallest").alias("person"))
    person = people.select("name", "meant").join(smallest, "meant").select("name", "person")
    return read.join(person, "name", "left").select("email_address", F.coalesce("person", "email_address").alias("person"))
