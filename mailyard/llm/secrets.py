"""Find credentials in whole texts.

Method: trigram inverted index.  Each rule's regular expression gives a Boolean
query over the three-letter strings that any match must hold.  Posting lists of
those trigrams are intersected and joined as the query says, and the rule runs
only on the documents that remain.  A rule without mandatory trigrams (a bare
run of hex digits) runs on every document.

All of it is DataFrame expressions.  Posting lists are kept in blocks of a
bounded number of documents, so no list grows with the corpus.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailyard.llm.work_tables import written


@dataclass(frozen=True)
class Rule:
    """A regular expression valid in both Python and Java.

    ``value`` is the group that must have ``least`` characters (0: the match);
    a match with fewer is dropped without another try inside it.
    """

    kind: str
    pattern: str
    value: int = 0
    least: int = 1


#: The base rules, in the order in which spans that start together are listed.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        value=2,
        least=6,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
#: Further well-known credential forms.
MORE_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("github", r"gh[opsur]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abeprs]-[A-Za-z0-9-]{10,}"),
    Rule("google", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("stripe", r"[rs]k_live_[A-Za-z0-9]{16,}"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
)

#: A trigram query: alternatives, of which one must have all its trigrams.  None: no condition.
Query = list[frozenset[str]] | None


def _choices(item, limit: int = 64) -> set[str] | None:
    """All strings that one parsed element can match, if they are few."""
    op, arg = str(item[0]), item[1]
    if op == "LITERAL":
        return {chr(arg).lower()}
    if op == "IN" and all(str(o) == "LITERAL" for o, _ in arg):
        return {chr(c).lower() for _, c in arg}
    if op == "SUBPATTERN":
        return _sequence_choices(arg[-1], limit)
    if op == "BRANCH":
        parts = [_sequence_choices(p, limit) for p in arg[1]]
        return None if None in parts else set().union(*parts)
    if op == "MAX_REPEAT" and arg[1] == 1:
        inner = _sequence_choices(arg[2], limit)
        return None if inner is None else inner | ({""} if arg[0] == 0 else set())
    return None


def _sequence_choices(items, limit: int) -> set[str] | None:
    found = {""}
    for item in items:
        more = _choices(item, limit)
        if more is None or len(found) * len(more) > limit:
            return None
        found = {a + b for a, b in product(found, more)}
    return found


def trigram_query(pattern: str) -> Query:
    """The condition on a text's lower-case trigrams that every match implies."""
    runs, run = [], {""}
    for item in re._parser.parse(pattern):
        more = _choices(item)
        if more is None or len(run) * len(more) > 64:
            runs.append(run)
            run = more or {""}
        else:
            run = {a + b for a, b in product(run, more)}
    query: Query = None
    for choices in [*runs, run]:
        if min(map(len, choices)) < 3:
            continue
        grams = {frozenset(c[i : i + 3] for i in range(len(c) - 2)) for c in choices}
        needed = [g for g in grams if not any(other < g for other in grams)]
        query = needed if query is None else [a | b for a, b in product(query, needed)]
    return query and sorted(query, key=sorted)


def trigram_postings(docs: DataFrame, trigrams: list[str], docs_per_block: int = 20_000) -> DataFrame:
    """The inverted index ``(block, postings map<trigram, array<id>>)`` of ``(id, text)`` rows."""
    blocks = max(1, math.ceil(docs.count() / docs_per_block))
    lower = docs.select("id", F.lower("text").alias("lower"))
    held = F.array_compact(F.array(*(F.when(F.contains("lower", F.lit(t)), F.lit(t)) for t in trigrams)))
    pairs = lower.select("id", F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block"), F.explode(held).alias("trigram"))
    lists = pairs.groupBy("block", "trigram").agg(F.collect_set("id").alias("ids"))
    return lists.groupBy("block").agg(F.map_from_entries(F.collect_list(F.struct("trigram", "ids"))).alias("postings"))


def _matching(query: list[frozenset[str]], id_type: str) -> Column:
    """Ids that satisfy a query: posting lists intersected within and joined across alternatives."""

    def ids(trigram: str) -> Column:
        return F.coalesce(F.col("postings")[trigram], F.array().cast(f"array<{id_type}>"))

    return reduce(F.array_union, (reduce(F.array_intersect, map(ids, sorted(grams))) for grams in query))


def _spans(rule: Rule, number: int) -> Column:
    """``array<struct<start, rule, end>>`` of a rule's matches in ``text``, in code points.

    Each match is taken with the text before it, so the lengths add up to positions.
    """
    pattern = F.lit(rf"\G((?s:.*?))({rule.pattern})")
    part = {g: F.regexp_extract_all("text", pattern, F.lit(g)) for g in {1, 2, rule.value + 2}}
    sizes = F.arrays_zip(
        F.transform(part[1], F.length).alias("gap"),
        F.transform(part[2], F.length).alias("hit"),
        F.transform(part[rule.value + 2], F.length).alias("value"),
    )
    empty = F.array().cast("array<struct<start:int,rule:int,end:int>>")

    def add(done: Column, m: Column) -> Column:
        start = done["at"] + m["gap"]
        end = start + m["hit"]
        span = F.struct(start.alias("start"), F.lit(number).alias("rule"), end.alias("end"))
        spans = F.when(m["value"] >= rule.least, F.array_append(done["spans"], span)).otherwise(done["spans"])
        return F.struct(end.alias("at"), spans.alias("spans"))

    start = F.struct(F.lit(0).alias("at"), empty.alias("spans"))
    found = F.aggregate(sizes, start, add, lambda done: done["spans"])
    return F.when(F.regexp_like("text", F.lit(rule.pattern)), found).otherwise(empty)


def find_secrets(
    docs: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + MORE_RULES, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``docs`` with ``secrets array<struct<start int, rule int, end int>>``, ordered by start and rule.

    ``rule`` is the rule's position in ``rules``; positions count code points and
    ``end`` is exclusive.  Matches of one rule never overlap, those of different
    rules may.  A null or empty text has none.  Repeated rows repeat; rows with a
    null id are scanned by every rule; an empty table gives no rows.  A column
    named ``secrets`` is replaced.
    """
    queries = [trigram_query(rule.pattern) for rule in rules]
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    index = trigram_postings(texts, sorted({t for q in queries if q for grams in q for t in grams}))
    id_type = texts.schema["id"].dataType.simpleString()
    hits = F.array(
        *(F.struct(F.lit(i).alias("rule"), _matching(q, id_type).alias("ids")) for i, q in enumerate(queries) if q)
    )
    per_doc = index.select(F.inline(hits)).select("rule", F.explode("ids").alias("id"))
    candidates = per_doc.groupBy("id").agg(F.collect_set("rule").alias("rules"))
    # Written, so that the planner knows the size: few candidates are broadcast, many are joined by a shuffle.
    candidates = written(candidates, "secret_candidates")

    kept = [c for c in docs.columns if c != "secrets"]
    whole = docs.select(F.struct(*(F.col(f"`{c}`") for c in kept)).alias("row"))
    whole = whole.select("row", F.col("row")[id_col].alias("id"), F.col("row")[text_col].alias("text"))
    none = F.array().cast("array<struct<start:int,rule:int,end:int>>")
    found = [
        _spans(rule, i)
        if query is None
        else F.when(F.col("id").isNull() | F.array_contains("rules", F.lit(i)), _spans(rule, i)).otherwise(none)
        for i, (rule, query) in enumerate(zip(rules, queries, strict=True))
    ]
    spans = F.coalesce(F.array_sort(F.concat(*found)), none)
    return whole.join(candidates, "id", "left").select("row.*", spans.alias("secrets"))


def spans_text(spans: Column, kinds: list[str]) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, kinds))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["rule"]], s["start"], s["end"])), ",")


def redact_secrets(
    docs: DataFrame, mark: str = "[secret]", id_col: str = "doc_id", text_col: str = "text", **options
) -> DataFrame:
    """``docs`` with each secret in the text replaced by ``mark``; every row and column stays."""
    found = find_secrets(docs, id_col=id_col, text_col=text_col, **options)
    text = F.col(f"`{text_col}`")

    def keep(done: Column, span: Column) -> Column:
        before = F.concat(done["kept"], F.substring(text, done["at"] + 1, span["start"] - done["at"]), F.lit(mark))
        kept = F.when(span["start"] >= done["at"], before).otherwise(done["kept"])
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"), kept.alias("kept"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("kept"))
    whole = F.aggregate("secrets", start, keep, lambda d: F.concat(d["kept"], F.substring(text, d["at"] + 1, F.length(text))))
    return found.withColumn(text_col, F.when(F.size("secrets") > 0, whole).otherwise(text)).drop("secrets")
