"""Helpers for comparing results as multisets of rows."""

from collections import Counter
from collections.abc import Iterable
from datetime import UTC, datetime
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from reelgate.schemas import TABLE_SCHEMAS


def collect_rows(df: DataFrame) -> list[dict]:
    """Collect rows as dictionaries, converting timestamp columns to timezone-aware UTC datetimes."""
    timestamp_cols = [name for name, dtype in df.dtypes if dtype == "timestamp"]
    rows = (row.asDict(recursive=True) for row in df.collect())
    return [
        row | {name: row[name] and row[name].astimezone(UTC) for name in timestamp_cols}
        for row in rows
    ]


def query_duckdb(data_dir: str | Path, sql: str) -> list[dict]:
    """Run a DuckDB query over the Parquet tables in ``data_dir`` and return the rows as dictionaries."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for name in TABLE_SCHEMAS:
            if (path := Path(data_dir) / f"{name}.parquet").exists():
                files = f"{path}/*.parquet" if path.is_dir() else path
                conn.execute(
                    f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
                )
        result = conn.sql(sql)
        columns = list(result.columns)
        return [dict(zip(columns, row, strict=True)) for row in result.fetchall()]


def assert_same_rows(
    actual: DataFrame | Iterable[dict], expected: DataFrame | Iterable[dict]
) -> None:
    actual_counts = _to_multiset(actual)
    expected_counts = _to_multiset(expected)
    extra = list((actual_counts - expected_counts).elements())
    missing = list((expected_counts - actual_counts).elements())
    assert (
        not extra and not missing
    ), f"{len(extra)} extra: {extra[:3]}\n{len(missing)} missing: {missing[:3]}"


def _to_multiset(rows: DataFrame | Iterable[dict]) -> Counter:
    return Counter(
        map(_to_hashable, collect_rows(rows) if isinstance(rows, DataFrame) else rows)
    )


def _to_hashable(value):
    if isinstance(value, dict):
        return tuple(sorted((key, _to_hashable(item)) for key, item in value.items()))
    if isinstance(value, list | tuple):
        return tuple(map(_to_hashable, value))
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC)
    if isinstance(value, float):
        return f"{value:.12g}"
    return value
