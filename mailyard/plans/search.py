"""Full-text search over stored mail, from a word index kept in the store."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mailyard.operators.keys import MESSAGE_KEY
from mailyard.plans import inputs
from mailyard.session import new_run_dir
from mailyard.sources.store import MailStore


def _words(text: Column) -> Column:
    """Lower-cased runs of letters and digits."""
    return F.transform(F.regexp_extract_all(text, F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0)), F.lower)


def _word_counts(texts: DataFrame, words: Column) -> DataFrame:
    """``(mailbox, uid, word, n)``: how often each word occurs in each message, counted within its row.

    Equal words stand together once sorted, so a word's count is the distance from
    its first place to the next word's, and no task holds the words of many messages.
    """
    # One step each, so that the sorted words are computed once and not for every place.
    rows = texts.select(*MESSAGE_KEY, F.sort_array(words).alias("words")).filter(F.size("words") > 0)
    first = F.filter(
        F.sequence(F.lit(0), F.size("words") - 1), lambda i: (i == 0) | (F.get("words", i) != F.get("words", i - 1))
    )
    rows = rows.select(*MESSAGE_KEY, "words", first.alias("first"))

    def count(at: Column, number: Column) -> Column:
        end = F.coalesce(F.get("first", number + 1), F.size("words"))
        return F.struct(F.get("words", at).alias("word"), (end - at).cast("long").alias("n"))

    return rows.select(*MESSAGE_KEY, F.inline(F.transform("first", count)))


def build_word_index(spark: SparkSession, root: str | MailStore, index: str) -> str:
    """Write the word index of all stored messages to the new folder ``index``.

    ``messages`` holds each message's subject and number of words, ``postings``
    how often each word occurs in it.  Postings are sorted by word over all
    files, so a search reads only the row groups with its words, and the range
    exchange splits a very common word over several files.
    """
    text = F.concat_ws(" ", "subject", "body")
    stored = inputs.stored_messages(spark, root)
    sized = stored.select(*MESSAGE_KEY, "subject", F.size(_words(text)).alias("n_words"))
    sized.repartition(*MESSAGE_KEY).distinct().write.parquet(f"{index}/messages")
    postings = _word_counts(inputs.messages(spark, root, "subject", "body"), _words(text))
    order = ["word", *MESSAGE_KEY]
    postings.repartitionByRange(*order).sortWithinPartitions(*order).write.parquet(f"{index}/postings")
    return index


def search_index(spark: SparkSession, index: str, query: str, k: int = 100) -> DataFrame:
    """The ``k`` messages of a word index that match ``query`` best (BM25, k1 = 1.2, b = 0.75).

    Ties go to the smaller mailbox, then uid.
    """
    wanted = spark.range(1).select(F.array_distinct(_words(F.lit(query)))).first()[0]
    messages = spark.read.parquet(f"{index}/messages")
    total, mean = messages.agg(F.count(F.lit(1)), F.avg("n_words")).first()
    hits = spark.read.parquet(f"{index}/postings").filter(F.col("word").isin(wanted))
    # One row per query word.
    known = hits.groupBy("word").agg(F.count(F.lit(1)).alias("n_messages"))
    rarity = F.log(1 + (total - F.col("n_messages") + 0.5) / (F.col("n_messages") + 0.5))
    length = F.lit(1.2) * (F.lit(0.25) + F.lit(0.75) * F.col("n_words") / F.lit(mean))
    scored = (
        hits.join(F.broadcast(known), "word")
        .join(messages, MESSAGE_KEY)
        .select(*MESSAGE_KEY, "subject", "word", (rarity * 2.2 * F.col("n") / (F.col("n") + length)).alias("part"))
    )
    # Added up in word order, so that equal messages get exactly equal scores.
    parts = F.array_sort(F.collect_list(F.struct("word", "part")))
    score = F.aggregate(parts, F.lit(0.0), lambda total, p: total + p["part"])
    best = [F.col("score").desc(), F.col("mailbox"), F.col("uid")]
    top = scored.groupBy(*MESSAGE_KEY, "subject").agg(score.alias("score")).orderBy(*best).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*best)).cast("int").alias("rank"), *MESSAGE_KEY, "subject", "score"
    )


def search_messages(
    spark: SparkSession,
    root: str | MailStore,
    query: str = "invoice delivery",
    k: int = 100,
    index: str | None = None,
) -> DataFrame:
    """Search stored mail for ``query``; ``index`` names an index written earlier, else one is built."""
    index = index or build_word_index(spark, root, new_run_dir(spark, "word_index"))
    return search_index(spark, index, query, k)
