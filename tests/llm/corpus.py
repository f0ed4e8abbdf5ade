"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

_SYLLABLES = "ka lo mi ne su ta ri vo é an ber do fi gu ho ja ße wen".split()
_COLUMNS = {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}

# Column names that the operators also use internally.
COLLIDING_COLUMNS = (
    "key",
    "row",
    "line",
    "node",
    "label",
    "count",
    "size",
    "block",
    "rank",
    "lot",
    "value",
    "with space.dot",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c ",
    "\n",
    "one",
    "no\u00a0break\u2003here \x1f \x00",
    "😀 \ufeff naïve 漢字",
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_prose(chance: random.Random, words: int) -> str:
    def generate_word() -> str:
        return "".join(chance.choices(_SYLLABLES, k=chance.randint(1, 4)))

    return "".join(
        generate_word() + chance.choices([" ", ", ", ". ", ".\n"], [40, 3, 3, 1])[0]
        for _ in range(words)
    ).strip()


def generate_junk_text(chance: random.Random, words: int) -> str:
    tokens = generate_prose(chance, words).split()
    return chance.choice(
        [" | ".join(tokens), "### ".join(tokens), " ".join(tokens).upper()]
    )


def documents(
    spark: SparkSession, rows: Iterable[Sequence], *extra_columns: str
) -> DataFrame:
    """Build a DataFrame from (doc_id, text[, source]) rows, with extra columns that each hold their own name."""
    table = pa.Table.from_pylist(
        [dict(zip(_COLUMNS, row)) for row in rows], pa.schema(_COLUMNS)
    )
    return with_extra_columns(spark.createDataFrame(table), *extra_columns).repartition(
        3
    )


def with_extra_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    return df.withColumns(
        {name: lit(name) for name in (*COLLIDING_COLUMNS, *extra_columns)}
    )


def labels(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    columns = {"doc_id": pa.int64(), "label": pa.int32()}
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(columns, row)) for row in rows], pa.schema(columns)
        )
    )


def assert_extra_columns_preserved(rows: Iterable) -> None:
    assert all(row[name] == name for row in rows for name in COLLIDING_COLUMNS)
