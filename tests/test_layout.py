"""The archive's layout: all rows stay, and filters on a host or month skip most of the files."""

from __future__ import annotations

from pathlib import Path

import duckdb
import pyarrow.parquet as pq

from mailyard.plans import layout


def read_share(folder: str, column: str, value) -> float:
    """Share of the table's bytes in row groups whose bounds of ``column`` hold ``value``."""
    read = total = 0
    for file in Path(folder).glob("*.parquet"):
        meta = pq.ParquetFile(file).metadata
        for group in (meta.row_group(i) for i in range(meta.num_row_groups)):
            bounds = next(c.statistics for c in map(group.column, range(group.num_columns)) if c.path_in_schema == column)
            total += group.total_byte_size
            if bounds.has_min_max and bounds.min <= value <= bounds.max:
                read += group.total_byte_size
    return read / total


def test_curve_visits_neighbours():
    places = layout.hilbert_order(16)
    cells = sorted(range(256), key=places.__getitem__)
    assert sorted(places) == list(range(256))
    assert all(abs(a // 16 - b // 16) + abs(a % 16 - b % 16) == 1 for a, b in zip(cells, cells[1:], strict=False))


def test_rows_stay_and_reports_skip_files(spark, data_dir, tmp_path):
    root, out = f"{data_dir}/sf0.1", str(tmp_path / "archive")
    # As many files as a table of 10 GB has row groups.
    settings = {"spark.sql.shuffle.partitions": "300", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    laid_out = layout.lay_out_archive(spark, root, out)
    for key, value in before.items():
        spark.conf.set(key, value)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ("stored_messages", "mail_addresses"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{root}/{name}.parquet'")
    keys = "mailbox, uid, pos, host_name, email_address, month"
    want = con.execute(f"SELECT {keys}, md5(body) FROM ({layout.LAY_OUT_ARCHIVE_SQL})").fetchall()
    rows = [tuple(r) for r in laid_out.selectExpr(*keys.split(", "), "md5(body)").collect()]
    assert sorted(rows, key=repr) == sorted(want, key=repr)
    counts = {c: laid_out.groupBy(c).count().filter(f"{c} is not null").collect() for c in ("host_name", "month")}
    for column, found in counts.items():
        shares = [read_share(out, column, r[0]) for r in found if r["count"] < 0.05 * len(rows)]
        assert max(shares) <= 0.25, (column, max(shares))
