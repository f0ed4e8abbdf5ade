"""Detects keys with too many rows for one task and chooses their split points.

A *hot* key is split into slices: contiguous ranges of its sort order that separate tasks can process.
Sampling only affects where the splits fall; results are exact for any choice of split points.
"""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    element_at,
    expr,
    from_json,
    lag,
    lit,
    row_number,
    size,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructType

from reelgate.functions.search import count_leading
from reelgate.storage import cached

# Session property: keys with at most this many rows never trigger slicing.
MIN_HOT_ROWS_PROPERTY = "spark.reelgate.minHotKeyRows"
_DEFAULT_MIN_HOT_ROWS = 250_000
_MAX_TASK_ROWS = 8_000_000
# Assumed row size. Inputs smaller than this times the hot key row minimum are not worth sampling.
_BYTES_PER_ROW = 128

# Split points are embedded in the query plan, so the slice size grows to keep their count within this limit.
MAX_SPLIT_POINTS = 32_768
_SLICES_PER_SHARE = 8
_SAMPLES_PER_SLICE = 64
_SAMPLES_PER_TAIL = 2
_MIN_TAIL_ROWS = 12
_JSON_TIMESTAMP_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


@dataclass(frozen=True)
class HotKeySlicing:
    """A plan for splitting hot keys. Each slice except a key's last ends in a *tail*, a few percent of its rows.

    :param hot: whether a row's key is a candidate for splitting.
    :param part: ascending index over a key's slices and their tails, ending at 0 for the last slice; null for other keys.
    :param cuts: the number of split points, which equals the number of tails.
    :param uncut_rows: the approximate maximum row count of an unsplit key.
    :param flooded: whether duplicates of a single row would fill a tail. Duplicates cannot be split across slices.
    :param rows: the estimated total row count across all keys.
    """

    hot: Column
    part: Column
    cuts: int
    uncut_rows: int
    flooded: bool
    rows: int

    def numbered(self, rows: DataFrame) -> DataFrame:
        """Add the ``_slice`` index (0 for a key's last or only slice) and a ``_tail`` flag for rows in a slice's tail."""
        columns = {
            "_slice": expr("shiftright(_part, 1)"),
            "_tail": expr("_part % 2 != 0"),
        }
        return (
            rows.withColumn("_part", coalesce(self.part, lit(0)))
            .withColumns(columns)
            .drop("_part")
        )


def min_hot_rows(spark: SparkSession) -> int:
    return int(spark.conf.get(MIN_HOT_ROWS_PROPERTY, str(_DEFAULT_MIN_HOT_ROWS)))


def plan_hot_key_slicing(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    *,
    sized_like: DataFrame | None = None,
    max_task_rows: int = _MAX_TASK_ROWS,
) -> HotKeySlicing | None:
    """Sample the rows and return a plan for splitting hot keys, or None if there are none.

    :param sized_like: a cheaper DataFrame with roughly the same rows, sampled instead where it has the required columns.
    :param max_task_rows: the row count above which a key is hot even if the load is balanced across cores.
    """
    sizing_df = rows if sized_like is None else sized_like
    min_rows = min_hot_rows(rows.sparkSession)
    if estimate_input_bytes(sizing_df) < min_rows * _BYTES_PER_ROW:
        return None
    # Sample densely enough for the smallest slices, so one scan can both detect hot keys and choose split points.
    fraction = min(1.0, _SAMPLES_PER_SLICE * _SLICES_PER_SHARE / min_rows)
    has_order_cols = set(order) <= set(sizing_df.columns)
    columns = (
        xxhash64(*keys).alias("hash"),
        struct(*keys).alias("key"),
        struct(*order).alias("place"),
    )
    with cached(
        sizing_df.select(*columns[: 3 if has_order_cols else 1]).sample(
            fraction, seed=0
        )
    ) as sample_df:
        counts = (
            sample_df.groupBy("hash")
            .count()
            .agg(F.sum("count"), F.max("count"))
            .first()
        )
        total_rows, max_key_rows = ((count or 0) / fraction for count in counts)
        slice_size = _slice_size(
            rows.sparkSession, total_rows, max_key_rows, max_task_rows
        )
        if slice_size is None:
            return None
        sort_keys_df = (
            sample_df
            if has_order_cols
            else rows.select(*columns).sample(fraction, seed=0)
        )
        split_points = _sample_split_points(
            sort_keys_df, fraction, slice_size
        ).collect()
    if not split_points:
        return None

    bounds_by_key = defaultdict(list)
    for point in split_points:
        bounds_by_key[point.hash, point.key] += [point.tail, point.place]
    json_entries = (
        f'{{"hash":{key_hash},"key":{key},"marks":[{",".join(bounds)}]}}'
        for (key_hash, key), bounds in bounds_by_key.items()
    )
    entry_schema = StructType(sort_keys_df.schema.fields[:2]).add(
        "marks", ArrayType(sort_keys_df.schema["place"].dataType)
    )
    lookup_table = from_json(
        lit(f"[{','.join(json_entries)}]"),
        ArrayType(entry_schema),
        _JSON_TIMESTAMP_OPTIONS,
    )
    is_hot = expr(
        f"xxhash64({', '.join(keys)}) in ({', '.join(f'{key_hash}L' for key_hash, _ in bounds_by_key)})"
    )
    part_index = _part(
        lookup_table,
        len(bounds_by_key),
        max(map(len, bounds_by_key.values())),
        keys,
        order,
    )
    has_heavy_duplicates = any(point.tail == point.place for point in split_points)
    return HotKeySlicing(
        is_hot,
        when(is_hot, part_index),
        len(split_points),
        round(2 * slice_size),
        has_heavy_duplicates,
        round(total_rows),
    )


def _part(
    lookup_table: Column,
    num_entries: int,
    max_bounds: int,
    keys: Sequence[str],
    order: Sequence[str],
) -> Column:
    """Look up the row's key and return the negated count of that key's boundaries that sort after the row."""
    first_order_col = order[0]

    def is_at_or_before_row(bound: Column) -> Column:
        # Comparing full sort keys is several times slower, and only needed to break a tie.
        return when(
            bound[first_order_col] != col(first_order_col),
            bound[first_order_col] < col(first_order_col),
        ).otherwise(bound <= struct(*order))

    def get_part_index(entry: Column) -> Column:
        bounds = entry["marks"]
        return when(
            entry["key"] == struct(*keys),
            count_leading(bounds, max_bounds, is_at_or_before_row) - size(bounds),
        )

    entry_index = count_leading(
        lookup_table, num_entries, lambda entry: entry["hash"] <= xxhash64(*keys)
    )
    return transform(array(element_at(lookup_table, entry_index)), get_part_index)[0]


def _slice_size(
    spark: SparkSession, total_rows: float, max_key_rows: float, max_task_rows: int
) -> float | None:
    """Return the target rows per slice, or None if no key exceeds the hot key threshold (half the rows per core, clamped)."""
    hot_threshold = max(
        min_hot_rows(spark),
        min(total_rows / spark.sparkContext.defaultParallelism / 2, max_task_rows),
    )
    return (
        max(hot_threshold / _SLICES_PER_SHARE, 1.1 * total_rows / MAX_SPLIT_POINTS)
        if max_key_rows > hot_threshold
        else None
    )


def estimate_input_bytes(rows: DataFrame) -> int:
    """Estimate the size of the input files from plan statistics. The result is very large if the size is unknown."""
    leaves = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(
        int(str(leaves.apply(index).stats().sizeInBytes()))
        for index in range(leaves.size())
    )


def _sample_split_points(
    sort_keys_df: DataFrame, input_fraction: float, slice_size: float
) -> DataFrame:
    """Return evenly spaced split points for each large key, sorted and serialized as JSON.

    The input is downsampled to a fixed number of rows per slice, about two million rows at most in total.
    """
    fraction = min(1.0, _SAMPLES_PER_SLICE / slice_size)
    tail_samples = max(_SAMPLES_PER_TAIL, round(_MIN_TAIL_ROWS * fraction))
    spacing = max(tail_samples + 1, round(slice_size * fraction))
    key_window = Window.partitionBy("key").orderBy("place")
    ranked_df = sort_keys_df.sample(
        min(1.0, fraction / input_fraction), seed=1 << 32
    ).withColumns(
        {
            "tail": lag("place", tail_samples).over(key_window),
            "rank": row_number().over(key_window),
            "size": F.count("*").over(
                key_window.rowsBetween(
                    Window.unboundedPreceding, Window.unboundedFollowing
                )
            ),
        }
    )
    splits_df = (
        ranked_df.filter(f"size > {2 * spacing} and rank % {spacing} = 0")
        .orderBy("hash", "place")
        .limit(MAX_SPLIT_POINTS)
    )
    return splits_df.select(
        "hash",
        *(
            to_json(name, _JSON_TIMESTAMP_OPTIONS).alias(name)
            for name in ("key", "tail", "place")
        ),
    )
