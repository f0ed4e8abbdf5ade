"""Helpers for building small input tables and reading them back as dicts."""

import uuid
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from reelgate.schemas import MOVIE, RATING, TABLE_SCHEMAS
from reelgate.sources.records import INPUT_TABLES

START = datetime(2024, 3, 1, tzinfo=UTC)
HOUR = timedelta(hours=1)
MICROSECOND = timedelta(microseconds=1)

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us", "UTC"),
    "timestamp_ntz": pa.timestamp("us"),
    "array<struct<key:string,value:binary>>": pa.list_(
        pa.struct({"key": pa.string(), "value": pa.binary()})
    ),
}
_offsets = count()


def make_log_record(after: timedelta | int, **columns) -> dict:
    """Build a log record with the next offset, arriving at ``START`` plus ``after`` (a timedelta or seconds)."""
    timestamp = START + (
        after if isinstance(after, timedelta) else timedelta(seconds=after)
    )
    return {
        "partition_no": 0,
        "log_offset": next(_offsets),
        "ts": timestamp,
        "arrived_at": timestamp,
        **columns,
    }


def record(side: str, key: str | None, after: timedelta | int, **columns) -> dict:
    null_columns = dict.fromkeys(["title", "rating", "movie_id", "score", "headers"])
    return make_log_record(
        after, **{"side": side, "movie_key": key, **null_columns, **columns}
    )


def movie(
    key: str | None, title: str | None, after: timedelta | int, **columns
) -> dict:
    return record(MOVIE, key, after, title=title, **columns)


def rating(
    key: str | None, score: int | None, after: timedelta | int, **columns
) -> dict:
    return record(
        RATING,
        key,
        after,
        **{"movie_id": None if score is None else key, "score": score, **columns},
    )


def make_key_history(
    key: str | None, steps: Iterable[str], gap: timedelta = timedelta(seconds=1)
) -> list[dict]:
    """Build one record per step: ``M[title]`` for a movie, ``R[score]`` for a rating, ``m``/``r`` for tombstones."""
    records = []
    for index, step in enumerate(steps):
        kind = step[0]
        value = step[1:] or str(40 + index % 23)
        if kind in "Mm":
            records.append(movie(key, value if kind == "M" else None, gap * index))
        else:
            records.append(
                rating(key, int(value) if kind == "R" else None, gap * index)
            )
    return records


def write_tables(data_dir: Path, tables: Mapping[str, list[dict]]) -> str:
    """Append one Parquet file to each table's directory."""
    for name, rows in tables.items():
        schema = pa.schema(
            {
                column: _ARROW_TYPES[dtype]
                for column, dtype in TABLE_SCHEMAS[name].items()
            }
        )
        table_dir = data_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        temp_file = table_dir / f".{uuid.uuid4().hex}.parquet"
        pq.write_table(pa.Table.from_pylist(rows, schema), temp_file)
        temp_file.rename(table_dir / temp_file.name[1:])
    return str(data_dir)


def group_by_table(records: Iterable[dict]) -> dict[str, list[dict]]:
    records = list(records)
    return {
        name: [row for row in records if row["side"] == side]
        for side, name in INPUT_TABLES.items()
    }


def land_records(data_dir: Path, records: Iterable[dict]) -> str:
    """Append movie and rating records to their input tables in ``data_dir``."""
    return write_tables(data_dir, group_by_table(records))


def read_rows(data_dir: str | Path, table: str) -> list[dict]:
    return pq.read_table(Path(data_dir) / f"{table}.parquet").to_pylist()


def read_records(data_dir: str | Path) -> list[dict]:
    null_columns = dict.fromkeys(["title", "rating", "movie_id", "score"])
    return [
        {**null_columns, **row, "side": side}
        for side, name in INPUT_TABLES.items()
        for row in read_rows(data_dir, name)
    ]


def select_columns(rows: Iterable[dict], columns: Iterable[str]) -> list[dict]:
    columns = list(columns)
    return [{name: row[name] for name in columns} for row in rows]
