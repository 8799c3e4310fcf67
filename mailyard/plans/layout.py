"""The archive as one table whose layout lets reports skip most of it.

Rows are sorted along a Hilbert curve over a grid of sender hosts and months.
Neighbours on the curve are neighbours in both, so each row group of the written
Parquet files spans few hosts and few months, and a filter on either skips the
others by their minimum and maximum.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mailyard.functions.dates import with_sent_timestamp
from mailyard.plans import inputs
from mailyard.plans.reports import SENT_TIMESTAMPS_SQL
from mailyard.session import new_run_dir
from mailyard.sources.store import MailStore

#: The grid has this many ranges of hosts and of months (a power of two).
RANGES = 16
#: Sender rows from which the ranges of hosts are read.
HOST_SAMPLE = 20_000
ROW_GROUP_BYTES = 32 << 20


def hilbert_order(side: int) -> list[int]:
    """Place on the Hilbert curve of each cell of a grid, row by row; ``side`` is a power of two."""
    if side == 1:
        return [0]
    half, quarter = side // 2, side * side // 4
    inner = hilbert_order(half)
    places = []
    for x in range(side):
        for y in range(side):
            i, j = x % half, y % half
            if x < half:
                # The curve enters and leaves on this side, so its first and last quarters lie turned.
                places.append(inner[j * half + i] if y < half else quarter + inner[i * half + j])
            elif y >= half:
                places.append(2 * quarter + inner[i * half + j])
            else:
                places.append(3 * quarter + inner[(half - 1 - j) * half + half - 1 - i])
    return places


def _range_of(value: Column, bounds: list) -> Column:
    """Number of ``bounds`` up to ``value``; NULL values go to the first range."""
    passed = [F.when(value >= F.lit(b), 1).otherwise(0) for b in bounds]
    return sum(passed, F.lit(0))


def _month(sent_ts: Column) -> Column:
    return F.trunc(sent_ts, "month")


def host_bounds(senders: DataFrame) -> list[str]:
    """Hosts at which the ranges after the first begin, with about equally many rows in each.

    Read from a sample of ``HOST_SAMPLE`` rows, chosen by hash so that every run takes the same.
    """
    known = senders.filter("host_name is not null")
    sample = known.orderBy(F.xxhash64("mailbox", "source_uid", "pos")).select("host_name").limit(HOST_SAMPLE)
    hosts = sorted(r.host_name for r in sample.collect())
    return sorted({hosts[len(hosts) * i // RANGES] for i in range(1, RANGES)}) if hosts else []


def month_bounds(stored: DataFrame) -> list:
    """Months at which the ranges after the first begin, with about equally many messages in each."""
    months = with_sent_timestamp(stored.select("sent")).select(F.unix_date(_month(F.col("sent_ts"))).alias("day"))
    shares = [i / RANGES for i in range(1, RANGES)]
    days = months.agg(F.percentile_approx("day", shares, 1000).alias("days")).first().days
    return sorted(set(days or []))


def lay_out_archive(
    spark: SparkSession, root: str | MailStore, out: str | None = None, row_group_bytes: int = ROW_GROUP_BYTES
) -> DataFrame:
    """Write every stored message with its senders to a new folder, sorted by host and month, and read it back.

    A message with several senders has a row for each, one without any a row with
    NULLs.  ``out`` must not exist yet (default: a fresh run folder).
    """
    out = out or new_run_dir(spark, "archive_layout") + "/archive"
    senders = inputs.addresses(spark, root, "from", columns=("host_name", "email_address"))
    hosts = host_bounds(inputs.mail_addresses(spark, root).filter("source_field = 'from'"))
    months = month_bounds(inputs.stored_messages(spark, root))
    rows = (
        inputs.messages(spark, root, "sent_ts", "subject", "body")
        .join(senders.drop("source_field").withColumnRenamed("source_uid", "uid"), ["mailbox", "uid"], "left")
        .withColumn("month", _month(F.col("sent_ts")))
    )
    columns = ["mailbox", "uid", "pos", "host_name", "email_address", "month", "sent_ts", "subject", "body"]
    cell = _range_of(F.col("host_name"), hosts) * RANGES + _range_of(F.unix_date("month"), months)
    place = F.lit(hilbert_order(RANGES))[cell]
    # The keys after the cell let a crowded one spread over several tasks and files.
    laid_out = rows.orderBy(place, "host_name", "month", "mailbox", "uid", "pos").select(*columns)
    laid_out.write.option("parquet.block.size", row_group_bytes).parquet(out)
    return spark.read.schema(laid_out.schema).parquet(out)


LAY_OUT_ARCHIVE_SQL = f"""
WITH sent AS ({SENT_TIMESTAMPS_SQL}),
m AS (SELECT DISTINCT mailbox, uid, subject, body FROM stored_messages),
a AS (SELECT DISTINCT * FROM mail_addresses WHERE source_field = 'from')
SELECT m.mailbox, m.uid, a.pos, a.host_name, a.email_address,
       CAST(date_trunc('month', sent.sent_ts) AS DATE) AS month, sent.sent_ts, m.subject, m.body
FROM m JOIN sent ON sent.mailbox = m.mailbox AND sent.uid = m.uid
LEFT JOIN a ON a.mailbox = m.mailbox AND a.source_uid = m.uid
"""
