"""Shared fixtures: one local Spark session, the test-data folder, small tables."""

from __future__ import annotations

import os
import tempfile
import time
from datetime import datetime, timezone

import duckdb
import pytest
from pyspark.sql import SparkSession

from mailyard import schemas

MAIL_TABLES = list(schemas.TABLES)

# Timestamps come back to Python as naive local times; pin the process to UTC.
os.environ["TZ"] = "UTC"
time.tzset()


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = (
        SparkSession.builder.master("local[*]")
        .appName("mailyard-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.checkpoint.dir", tempfile.mkdtemp(prefix="mailyard-test-ckpt-"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR; no default)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_dir) -> str:
    return f"{data_dir}/sf0.01"


def utc(*args) -> datetime:
    return datetime(*args, tzinfo=timezone.utc)


def write_tables(spark: SparkSession, root: str, **tables: list[tuple]) -> str:
    """Write small tables (lists of tuples in schema order) as Parquet under ``root``."""
    for name, rows in tables.items():
        spark.createDataFrame(rows, schemas.TABLES[name]).coalesce(1).write.mode("overwrite").parquet(
            f"{root}/{name}.parquet"
        )
    return root


def empty_tables(spark: SparkSession, root: str, **tables: list[tuple]) -> str:
    """Write every mail table, empty unless given, under ``root``."""
    full = {name: [] for name in MAIL_TABLES}
    full.update(tables)
    return write_tables(spark, root, **full)


def duck(root: str, sql: str) -> list[tuple]:
    """Run ``sql`` in DuckDB over the mail tables under ``root``, views named like the tables."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in MAIL_TABLES:
        path = f"{root}/{name}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}/**/*.parquet' )"
                        if os.path.isdir(path) else
                        f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def normalize(value):
    if isinstance(value, datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=timezone.utc)
        return value.astimezone(timezone.utc).isoformat()
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    return value


def rows_of(df) -> list[tuple]:
    return sorted((tuple(normalize(v) for v in r) for r in df.collect()), key=repr)


def same_rows(df, expected: list[tuple]) -> bool:
    want = sorted((tuple(normalize(v) for v in r) for r in expected), key=repr)
    return rows_of(df) == want
