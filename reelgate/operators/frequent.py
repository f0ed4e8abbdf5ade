"""The mergeable Misra-Gries summary of frequent keys (Agarwal et al., PODS 2012).

A summary has the columns ``key`` and ``rows``. With k counters it holds at most k keys, and ``rows``
(0 for an absent key) underestimates a key's true count by at most total / (k + 1).
An additional row with a null key stores the exact total.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    explode,
    isnotnull,
    isnull,
    lit,
    when,
)
from pyspark.sql.types import StructType

SUMMARY_SCHEMA = StructType().add("key", "string").add("rows", "long")


def update_summary(summary: DataFrame, keys: DataFrame, counters: int) -> DataFrame:
    """Merge a batch of non-null ``key`` values into the summary."""
    weights = keys.select(
        explode(array("key", lit(None))).alias("key"), lit(1).alias("rows")
    )
    counts = (
        weights.unionByName(summary).groupBy("key").agg(F.sum("rows").alias("rows"))
    )
    top_counts = counts.orderBy(desc("rows"), "key").limit(counters + 2)

    window = Window.partitionBy(isnull("key"))
    exceeds_capacity = count("*").over(window) > counters
    decremented = col("rows") - when(
        exceeds_capacity, F.min("rows").over(window)
    ).otherwise(0)
    return top_counts.withColumn("rows", decremented).filter("rows > 0")


def frequent_keys(summary: DataFrame, min_fraction: float) -> DataFrame:
    """Return the keys whose lower-bound count, ``rows``, is at least ``min_fraction`` of the ``total``."""
    total = summary.filter(isnull("key")).agg(F.sum("rows")).scalar()
    key_counts = summary.filter(isnotnull("key")).withColumn("total", total)
    return key_counts.filter(col("rows") >= col("total") * min_fraction)
