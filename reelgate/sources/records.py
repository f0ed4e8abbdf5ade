"""Combine movies and ratings into a single table of *records*.

A record has a ``side``, a key, a position, timestamps, the value columns of both sides (null for
the other side), and an ``is_tombstone`` flag that is true when the entire value is null.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit

from reelgate.functions.clock import exceeds_duration
from reelgate.schemas import HEADERS, MOVIE, RATING, TABLE_SCHEMAS

INPUT_TABLES = {MOVIE: "movie_records", RATING: "rating_records"}


def union_inputs(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Union both typed inputs, batch or streaming, into one DataFrame of records."""
    return movies.withColumns(
        {"side": lit(MOVIE), "is_tombstone": isnull("title")}
    ).unionByName(
        ratings.withColumns({"side": lit(RATING), "is_tombstone": isnull("score")}),
        allowMissingColumns=True,
    )


def split_by_side(records: DataFrame, *extra_columns: str) -> dict[str, DataFrame]:
    """Split records into the two typed input tables, keyed by table name."""
    if "headers" not in records.columns:
        records = records.withColumn("headers", lit(None).cast(HEADERS["headers"]))
    return {
        name: records.filter(col("side") == side).select(
            *TABLE_SCHEMAS[name], *extra_columns
        )
        for side, name in INPUT_TABLES.items()
    }


def is_late(max_delay: timedelta) -> Column:
    """Check whether a record arrived more than ``max_delay`` after its event time."""
    return exceeds_duration(max_delay, "ts", "arrived_at")


def last_arrival(records: DataFrame) -> Column:
    """Return the latest arrival time as a scalar subquery."""
    return records.agg(F.max("arrived_at")).scalar()
