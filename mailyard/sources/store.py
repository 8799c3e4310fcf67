"""A mail store: tables under one folder, optionally on top of a read-only seed.

``MailStore(root, seed)`` reads each table as the union of the seed copy
(an existing archive, never written) and the parts appended under ``root``.
Appending jobs write one sub-folder per batch, ``<root>/<table>/batch=<id>``,
and overwrite only that sub-folder, so replaying a batch with the same id
rewrites the same rows instead of adding copies.  Registry snapshots go to
``<root>/mail_hosts_snapshots/<id>`` and the newest one is current.
"""

from __future__ import annotations

import time
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from mailyard import schemas
from mailyard.sources.tables import path_exists, read_table, table_path

SNAPSHOTS = "mail_hosts_snapshots"

# Tables that jobs append to; a store that has none yet reads them as empty.
APPENDED = ("stored_messages", "mail_addresses", "reject_log")


def _complete(spark: SparkSession, pattern: str) -> list[str]:
    """Names of the folders matching ``pattern`` whose write was committed, in order; one listing call."""
    markers = spark._jvm.org.apache.hadoop.fs.Path(f"{pattern}/_SUCCESS")
    found = markers.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(markers)
    return sorted(status.getPath().getParent().getName() for status in found or [])


@dataclass(frozen=True)
class MailStore:
    root: str
    seed: str | None = None

    def _roots(self) -> list[str]:
        return [r for r in (self.seed, self.root) if r]

    def batches(self, spark: SparkSession, name: str) -> list[str]:
        """Committed batch ids of table ``name`` under the root, oldest first."""
        return [folder[len("batch="):] for folder in _complete(spark, f"{self.root}/{name}/batch=*")]

    def read(
        self,
        spark: SparkSession,
        name: str,
        schema: StructType | None = None,
        exclude_batch: str | None = None,
    ) -> DataFrame:
        """Table ``name``: seed rows plus every committed appended batch.

        ``exclude_batch`` leaves one batch out, so a replayed batch does not
        see (and skip) the rows its own earlier attempt wrote.
        """
        schema = schema or schemas.TABLES[name]
        paths = []
        if self.seed:
            seed_path = table_path(spark, self.seed, name)
            if seed_path:
                paths.append(seed_path)
        paths += [
            f"{self.root}/{name}/batch={b}" for b in self.batches(spark, name) if b != exclude_batch
        ]
        if not paths:
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(*paths).select(*schema.fieldNames())

    def appended(
        self, spark: SparkSession, name: str, schema: StructType | None = None, prefix: str = ""
    ) -> DataFrame:
        """Rows appended under the root (not the seed), from batches whose id starts with ``prefix``."""
        schema = schema or schemas.TABLES[name]
        paths = [f"{self.root}/{name}/batch={b}" for b in self.batches(spark, name) if b.startswith(prefix)]
        if not paths:
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(*paths).select(*schema.fieldNames())

    def read_batch(self, spark: SparkSession, name: str, batch_id: str, schema: StructType | None = None) -> DataFrame:
        """Only the rows one batch appended to table ``name``."""
        schema = schema or schemas.TABLES.get(name)
        path = f"{self.root}/{name}/batch={batch_id}"
        if not path_exists(spark, path):
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())

    def append(self, df: DataFrame, name: str, batch_id: str) -> str:
        """Write ``df`` as batch ``batch_id`` of table ``name`` (idempotent per id)."""
        path = f"{self.root}/{name}/batch={batch_id}"
        df.write.mode("overwrite").parquet(path)
        return path

    def hosts(self, spark: SparkSession) -> DataFrame:
        """The current registry: the newest snapshot, else the seed registry."""
        snapshots = _complete(spark, f"{self.root}/{SNAPSHOTS}/*")
        if snapshots:
            return spark.read.schema(schemas.MAIL_HOSTS).parquet(f"{self.root}/{SNAPSHOTS}/{snapshots[-1]}")
        if self.seed and table_path(spark, self.seed, "mail_hosts"):
            return read_table(spark, self.seed, "mail_hosts")
        return spark.createDataFrame([], schemas.MAIL_HOSTS)

    def write_hosts(self, registry: DataFrame) -> str:
        """Store ``registry`` as a new snapshot; the table being read is never overwritten."""
        snapshot_id = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        path = f"{self.root}/{SNAPSHOTS}/{snapshot_id}"
        registry.select("host_name", "category").write.mode("errorifexists").parquet(path)
        return path


def new_batch_id() -> str:
    """A unique, time-ordered id for one batch run."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def archive_table(
    spark: SparkSession, archive: str | MailStore, name: str, schema: StructType | None = None
) -> DataFrame:
    """Table ``name`` of an archive: a plain table folder, or a store with all its appended batches."""
    if not isinstance(archive, MailStore):
        return read_table(spark, archive, name, schema)
    if name == "mail_hosts":
        return archive.hosts(spark)
    if name not in APPENDED:
        return read_table(spark, archive.seed or archive.root, name, schema)
    return archive.read(spark, name, schema)
