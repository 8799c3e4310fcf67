"""Stored UIDs as ranges, and what a fetch still has to get.

A folder's UIDs run upwards with few gaps, so the stored ones make few ranges:
a sync that knows them need not read every stored key.  UIDs are handled in pages
of a million, so a task sorts at most a page of a folder, however large the folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PAGE_BITS = 20
_PAGE = ["mailbox", "page"]


def _page(uid: str) -> Column:
    return F.shiftright(uid, PAGE_BITS).alias("page")


def uid_ranges(keys: DataFrame) -> DataFrame:
    """``(mailbox, first_uid, last_uid)``: runs of UIDs without a gap, cut where a page ends.

    ``keys`` has ``mailbox`` and ``uid``; repeated keys don't matter.
    """
    paged = keys.select("mailbox", "uid", _page("uid")).repartition(*_PAGE).distinct()
    run = F.col("uid") - F.row_number().over(Window.partitionBy(*_PAGE).orderBy("uid"))
    runs = paged.withColumn("run", run).groupBy(*_PAGE, "run")
    return runs.agg(F.min("uid").alias("first_uid"), F.max("uid").alias("last_uid")).drop("page", "run")


def outside_ranges(keys: DataFrame, ranges: DataFrame) -> DataFrame:
    """Distinct ``keys`` with ``page`` and ``inside``: whether their UID lies in one of ``ranges``.

    Ranges may overlap but may not reach over the end of a page.  Keys and ranges
    are sorted together, so no key is compared with more than one range.
    """
    others = [c for c in keys.columns if c not in ("mailbox", "uid")]
    starts = ranges.select("mailbox", F.col("first_uid").alias("uid"), "last_uid")
    rows = keys.withColumn("last_uid", F.lit(None).cast("long")).unionByName(starts, allowMissingColumns=True)
    rows = rows.withColumn("page", _page("uid")).repartition(*_PAGE).distinct()
    so_far = Window.partitionBy(*_PAGE).orderBy("uid").rangeBetween(Window.unboundedPreceding, 0)
    inside = F.coalesce(F.max("last_uid").over(so_far) >= F.col("uid"), F.lit(False))
    return rows.withColumn("inside", inside).filter("last_uid is null").select("mailbox", "uid", *others, "page", "inside")


def fetch_ranges(server: DataFrame) -> DataFrame:
    """The fewest UID ranges that hold all wanted messages and no other message on the server.

    ``server`` has one row per message: ``mailbox, page, uid`` and ``wanted``.
    Returns ``(mailbox, first_uid, last_uid, n_messages)``.  Wanted messages belong
    to one range if equally many unwanted ones come before them; these are counted
    within pages, and then over whole pages.
    """
    unwanted = F.when(F.col("wanted"), 0).otherwise(1)
    up_to = Window.partitionBy(*_PAGE).orderBy("uid").rowsBetween(Window.unboundedPreceding, 0)
    counted = server.withColumn("n", F.sum(unwanted).over(up_to))
    runs = counted.groupBy(*_PAGE, "n").agg(
        F.min(F.when(F.col("wanted"), F.col("uid"))).alias("first_uid"),
        F.max(F.when(F.col("wanted"), F.col("uid"))).alias("last_uid"),
        F.count_if("wanted").alias("n_messages"),
    )
    pages = runs.groupBy(*_PAGE).agg(F.max("n").alias("in_page"))
    earlier = F.sum("in_page").over(Window.partitionBy("mailbox").orderBy("page")) - F.col("in_page")
    placed = runs.filter("n_messages > 0").join(pages.select(*_PAGE, earlier.alias("earlier")), _PAGE)
    return (
        placed.groupBy("mailbox", (F.col("earlier") + F.col("n")).alias("run"))
        .agg(F.min("first_uid").alias("first_uid"), F.max("last_uid").alias("last_uid"), F.sum("n_messages").alias("n_messages"))
        .drop("run")
    )
