"""Readers for the mail tables, always with their fixed schema.

A table named ``name`` under a root folder is either a single Parquet file
``<root>/<name>.parquet`` or a folder ``<root>/<name>`` of Parquet parts,
possibly split into ``batch=<id>`` sub-folders by appending jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from mailyard import schemas


def _fs_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system (local, HDFS, object store)."""
    return _fs_exists(spark, path)


def table_path(spark: SparkSession, root: str, name: str) -> str | None:
    """The location of table ``name`` under ``root``, or None when absent."""
    for candidate in (f"{root}/{name}.parquet", f"{root}/{name}"):
        if _fs_exists(spark, candidate):
            return candidate
    return None


def read_table(
    spark: SparkSession, root: str, name: str, schema: StructType | None = None
) -> DataFrame:
    """Read table ``name`` under ``root`` with its fixed schema.

    A missing table is an error, so a mistyped folder never reads as an empty
    archive.  Batch sub-folder columns are dropped.
    """
    schema = schema or schemas.TABLES[name]
    path = table_path(spark, root, name)
    if path is None:
        raise FileNotFoundError(f"no table {name} under {root}")
    df = spark.read.schema(schema).parquet(path)
    return df.select(*schema.fieldNames())

