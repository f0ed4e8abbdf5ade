"""One-to-one pairing applied to non-movie feeds. Duplicate rows in these feeds count as separate records."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, struct, when

from reelgate.effects import COMPLETES
from reelgate.job import Job
from reelgate.operators.latch import pair_by_key
from reelgate.operators.sequences import Sequences
from reelgate.settings import DEFAULTS, Settings


def pair_views_with_purchases(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Pair each purchase with at most one view by the same user; keep pairs whose floored value exceeds the threshold.

    A purchase with a null value is a tombstone: it only cancels the user's waiting purchase.
    """
    events = (
        Job(spark, data_dir, settings)
        .table("events")
        .filter("user_id is not null and ts is not null")
    )
    is_purchase = col("event_type") == "purchase"
    records = events.filter(col("event_type").isin("view", "purchase")).select(
        "user_id",
        "ts",
        "event_id",
        "value",
        col("event_type").alias("side"),
        is_purchase.alias("is_purchase"),
        (is_purchase & isnull("value")).alias("is_tombstone"),
    )
    order_by = ["ts", "is_purchase", "event_id", "value"]
    paired = _build_pairs(
        records, "user_id", ("view", "purchase"), order_by, ["event_id", "value"]
    )
    return paired.filter(
        _floor_exceeds(col("purchase.value"), settings.threshold)
    ).selectExpr(
        "user_id",
        "view.event_id as view_id",
        "purchase.event_id as purchase_id",
        "purchase.value",
        "ts",
    )


def pair_orders_with_lines(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    quantity: int = 25,
) -> DataFrame:
    """Pair each order with one of its line items; keep pairs whose floored quantity exceeds ``quantity``.

    Uses the last line item shipped before the order date, falling back to the first one shipped.
    """
    job = Job(spark, data_dir, settings)
    line_cols = [
        "l_linenumber",
        "l_partkey",
        "l_suppkey",
        "l_extendedprice",
        "l_quantity",
    ]
    orders = job.table("orders").filter("o_orderdate is not null")
    lines = job.table("lineitem").filter(
        "l_shipdate is not null and l_quantity is not null"
    )
    records = orders.selectExpr(
        "o_orderkey", "o_orderdate as ts", "'head' as side", "o_orderpriority"
    ).unionByName(
        lines.selectExpr(
            "l_orderkey as o_orderkey", "l_shipdate as ts", "'line' as side", *line_cols
        ),
        allowMissingColumns=True,
    )
    paired = _build_pairs(
        records.withColumn("is_tombstone", lit(False)),
        "o_orderkey",
        ("head", "line"),
        ["ts", "side", *line_cols],
        ["o_orderpriority", "l_linenumber", "l_quantity"],
    )
    return paired.filter(_floor_exceeds(col("line.l_quantity"), quantity)).select(
        "o_orderkey",
        "head.o_orderpriority",
        "line.l_linenumber",
        "line.l_quantity",
        "ts",
    )


def _build_pairs(
    df: DataFrame,
    key: str,
    sides: tuple[str, str],
    order_by: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Return the rows that complete a pair, with each side's values in its own struct column."""
    # Two copies of a duplicate are enough: the first may complete a pair, the last waits, and the rest have no effect.
    sequences = Sequences.of(df, [key], order_by, copies_needed=2)
    paired = pair_by_key(sequences, sides, value_cols, drop_copies=False).rows.filter(
        col("effect") == COMPLETES
    )
    current = struct("side", *value_cols)
    return paired.withColumns(
        {
            side: when(col("side") == side, current).otherwise(col("met"))
            for side in sides
        }
    )


def _floor_exceeds(value: Column, threshold: int) -> Column:
    """Check that a double is finite and its floor exceeds the threshold. Spark sorts NaN after infinity."""
    return (value >= threshold + 1) & (value < float("inf"))
