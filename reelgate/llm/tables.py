"""Shared helpers for corpus operators: document keys, intermediate tables and prefix sums over skewed keys."""

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, lit, struct, transform, xxhash64

from reelgate.session import override_conf
from reelgate.storage import Folder, materialize, create_workspace

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_MATERIALISE_CONF = {
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(16 << 20),
    # Split skewed join partitions across tasks. Unless forced, Spark skips this if the next step uses the same key.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Once a table is written, its upstream shuffle files are never read again.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def text_or_empty(column: str = "text") -> Column:
    """Cast ``column`` to string, replacing null with the empty string."""
    return coalesce(col(column).cast("string"), lit(""))


def document_key(*extra_columns: Column) -> Column:
    """Build the key that identifies and orders documents: the id, nulls last, then a hash of the text.

    The key itself is never null. Rows share a key only if their id, text and ``extra_columns`` are equal.
    """
    doc_id = col("doc_id").cast("long")
    content_hash = xxhash64(text_or_empty(), *extra_columns)
    return struct(
        doc_id.isNull().alias("unnamed"),
        doc_id.alias("doc_id"),
        content_hash.alias("content"),
    )


def join_results(
    df: DataFrame,
    key: Column,
    results: DataFrame,
    build_columns: Callable[[Column], dict[str, Column]],
    how: str = "left",
    once: bool = False,
) -> DataFrame:
    """Join ``df`` to ``results`` on ``key`` and add the columns that ``build_columns`` derives from each result.

    Added columns overwrite existing ones with the same name; no other column of ``df`` can collide.
    If ``once`` is true, ``df`` is deduplicated by key before the join.
    """
    key_column, result_column = (f"_{uuid.uuid4().hex}" for _ in range(2))
    # Cast up front: an implicit cast in the join would cause another shuffle after deduplication.
    df = df.withColumn(key_column, key.cast(results.schema["key"].dataType))
    if once:
        df = df.dropDuplicates([key_column])
    joined = df.join(
        results.select(struct("*").alias(result_column)),
        col(key_column) == col(result_column)["key"],
        how,
    )
    return joined.withColumns(build_columns(col(result_column))).drop(
        key_column, result_column
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply ``body`` to ``value``, evaluating ``value`` once however often a lambda inside ``body`` references it."""
    return transform(array(value), body)[0]


def materialise(df: DataFrame, folder: Folder | None = None) -> DataFrame:
    """Compute ``df`` once into a table under ``spark.checkpoint.dir``, so the result survives executor loss."""
    with override_conf(df.sparkSession, _MATERIALISE_CONF):
        return materialize(df, folder)


class Scratch:
    """Context manager that stores an operator's temporary tables and deletes them on exit."""

    def __init__(self, spark: SparkSession, purpose: str):
        self.folder = create_workspace(spark, purpose)

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_) -> None:
        self.folder.remove()

    def store(self, df: DataFrame) -> DataFrame:
        return materialise(df, self.folder.new_child("table"))


def with_prefix_sum(
    df: DataFrame,
    value_column: str,
    keys: Sequence[str],
    order_by: Sequence[str],
    block: Column,
) -> DataFrame:
    """Add ``before``, the sum of ``value_column`` over the preceding rows with the same non-null ``keys``.

    ``block`` must be non-decreasing in the sort order. No task receives all rows for a key: each sorts either
    the rows of one block, or one total per block.
    """

    def sum_preceding(
        column: str, partition_columns: Sequence[str], sort_columns: Sequence[str]
    ) -> Column:
        window = (
            Window.partitionBy(*partition_columns)
            .orderBy(*sort_columns)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum(column).over(window) - col(column)

    df = df.withColumn("block", block)
    block_keys = [*keys, "block"]
    block_totals = df.groupBy(*block_keys).agg(F.sum(value_column).alias("total"))
    block_offsets = block_totals.select(
        *block_keys, sum_preceding("total", keys, ["block"]).alias("before")
    )
    return (
        df.join(block_offsets, block_keys)
        .withColumn(
            "before", col("before") + sum_preceding(value_column, block_keys, order_by)
        )
        .drop("block")
    )
