"""What sender hosts do: months in which they write unusually much, and how spam-like they are."""

from __future__ import annotations

from collections.abc import Iterator
from math import log

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailyard.functions.dates import month_start
from mailyard.operators.host_graph import solve_scores
from mailyard.operators.hosts import DEFAULT_BULK_FOLDER, SPAM, UNDECIDED
from mailyard.operators.keys import belonging
from mailyard.plans import inputs
from mailyard.session import new_run_dir
from mailyard.sources.store import MailStore


def burst_starts(own: dict[int, int], total: list[int]) -> dict[int, int | None]:
    """For each month of ``own`` (messages by month number), the first month of its burst, or None.

    A month has two states: normal, with the host's share p of all messages, or a
    burst, with the share 2p / (1 + p).  Against the normal state a burst month with
    r of the month's d messages gains r ln 2 - d ln(1 + p), and every burst costs
    ln n for n months.  The best states are found month by month; of equal ones
    those with fewer burst months.
    """
    share = sum(own.values()) / sum(total)
    if share == 1:
        return dict.fromkeys(own)
    start_cost = log(len(total))

    def better(a: tuple, b: tuple) -> tuple:
        """The path with the higher gain (first entry), or with fewer burst months (second)."""
        if abs(a[0] - b[0]) <= 1e-9 * max(1.0, abs(a[0])):
            return min(a, b, key=lambda path: path[1])
        return max(a, b, key=lambda path: path[0])

    # A path is its gain, its number of burst months, and its bursts (first, last) as a linked list.
    normal, burst = (0.0, 0, None), (float("-inf"), 0, None)
    for month, d in enumerate(total):
        gain = own.get(month, 0) * log(2) - d * log(1 + share)
        begun = (normal[0] - start_cost + gain, normal[1] + 1, ((month, month), normal[2]))
        longer = (burst[0] + gain, burst[1] + 1, burst[2] and ((burst[2][0][0], month), burst[2][1]))
        normal, burst = better(normal, burst), better(begun, longer)
    found, bursts = dict.fromkeys(own), better(normal, burst)[2]
    while bursts:
        (first, last), bursts = bursts
        found |= dict.fromkeys(own.keys() & set(range(first, last + 1)), first)
    return found


def host_mail_bursts(spark: SparkSession, root: str | MailStore) -> DataFrame:
    """``(host_name, month, n_messages, burst_start)``: months with mail from a host, and the burst each is in.

    Months are those in which any dated message was sent, so a host's series is
    short however much it writes, and a task sees one host's counts, not its mail.
    """
    rows = belonging(inputs.addresses(spark, root, "from", columns=("host_name",)), inputs.messages(spark, root, "sent_ts"), "sent_ts")
    dated = rows.filter("sent_ts is not null").groupBy("mailbox", "source_uid", month_start(F.col("sent_ts")).alias("month"))
    # Each message counts once for each of its hosts, and once (host NULL) for all.
    hosts = dated.agg(F.collect_set("host_name").alias("hosts"))
    counted = hosts.select("month", F.explode(F.array_append("hosts", F.lit(None))).alias("host_name"))
    folder = new_run_dir(spark, "host_months")
    counted.groupBy("host_name", "month").agg(F.count(F.lit(1)).alias("n")).write.parquet(folder)
    counts = spark.read.schema("host_name string, month date, n long").parquet(folder)
    series = sorted(counts.filter("host_name is null").select("month", "n").collect())
    months, total = [r.month for r in series], [r.n for r in series]
    number = {month: i for i, month in enumerate(months)}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, when, n, starts = [], [], [], []
            for host, own in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                mine = {number[m["month"]]: m["n"] for m in own}
                for month, first in burst_starts(mine, total).items():
                    names.append(host)
                    when.append(months[month])
                    n.append(mine[month])
                    starts.append(None if first is None else months[first])
            columns = [pa.array(names, pa.string()), pa.array(when, pa.date32()), pa.array(n, pa.int64()), pa.array(starts, pa.date32())]
            yield pa.RecordBatch.from_arrays(columns, names=["host_name", "month", "n_messages", "burst_start"])

    each = counts.filter("host_name is not null").groupBy("host_name").agg(F.collect_list(F.struct("month", "n")).alias("own"))
    return each.mapInArrow(run, "host_name string, month date, n_messages long, burst_start date")


def spam_scores(spark: SparkSession, root: str | MailStore, folder: str = DEFAULT_BULK_FOLDER) -> DataFrame:
    """``(host_name, labelled, score)``: every sender host between harmless (0) and spam (1).

    Hand labels hold: spam is 1, any other category 0.  Hosts without one get their
    score from the places (a recipient in a folder) that they write to, places from
    the hosts that write there, and places in the bulk ``folder`` are 1.  A host that
    shares nothing scores 0.5.
    """
    found = inputs.addresses(spark, root, columns=("email_address", "host_name"))
    rows = belonging(found, inputs.messages(spark, root))
    sender = F.col("source_field") == "from"
    per_message = rows.groupBy("mailbox", "source_uid").agg(
        F.collect_set(F.when(sender, F.col("host_name"))).alias("hosts"),
        F.collect_set(F.when(~sender, F.lower("email_address"))).alias("recipients"),
    )
    links = per_message.select("mailbox", F.explode("hosts").alias("host"), "recipients")
    links = links.select("mailbox", "host", F.explode("recipients").alias("email_address"))
    links = links.groupBy("host", F.struct("mailbox", "email_address").alias("place")).agg(F.count(F.lit(1)).alias("weight"))

    registry = inputs.mail_hosts(spark, root)
    open_label = F.col("category").isNull() | (F.col("category") == UNDECIDED)
    fixed = F.when(~open_label, (F.lower(F.trim("category")) == SPAM).cast("double"))
    hosts = rows.filter(sender).select("host_name").distinct().join(registry, "host_name", "left")
    hosts = hosts.select(F.col("host_name").alias("host"), fixed.alias("fixed"))
    bulk = F.when(F.col("place.mailbox") == folder.strip('"'), F.lit(1.0))
    scores = solve_scores(hosts, links.withColumn("place_fixed", bulk))
    return scores.select(F.col("host").alias("host_name"), F.col("fixed").isNotNull().alias("labelled"), "score")
