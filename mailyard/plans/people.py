"""Who the archive's addresses belong to."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailyard.operators.people import merge_people
from mailyard.plans import inputs
from mailyard.sources.store import MailStore


def people(spark: SparkSession, root: str | MailStore) -> DataFrame:
    """Each address of the archive, in lower case, with the smallest address of the same person."""
    found = inputs.mail_addresses(spark, root)
    return merge_people(found.select("name", F.lower("email_address").alias("email_address")))
