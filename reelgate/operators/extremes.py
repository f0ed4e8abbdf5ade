"""Selects one row per group, using partial aggregation to reduce large groups before the shuffle."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import max_by, min_by, struct


def first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the first row of each group by ``order_by``, plus any additional group aggregates."""
    return _select_per_group(min_by, df, keys, order_by, aggregates)


def last_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the last row of each group by ``order_by``, plus any additional group aggregates."""
    return _select_per_group(max_by, df, keys, order_by, aggregates)


def _select_per_group(
    select_fn: Callable[[Column, Column], Column],
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: dict[str, Column],
) -> DataFrame:
    value_cols = [name for name in df.columns if name not in keys]
    aggregated = df.groupBy(*keys).agg(
        select_fn(struct(*value_cols), struct(*order_by)).alias("_row"),
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
    )
    return aggregated.select(
        *(name if name in keys else f"_row.{name}" for name in df.columns), *aggregates
    )
