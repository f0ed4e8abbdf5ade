"""Skew-tolerant running aggregates over each key's ordered rows.

A window partitioned by key sends all of a key's rows to one task. To avoid that, hot keys are split
into slices and the window runs per slice. Each slice is also reduced to one row of partial
aggregates, which are accumulated across slices and joined back. Other keys are not split, and
without hot keys the plan is a plain window.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    sequence,
    struct,
    when,
)

from reelgate.operators.slicing import HotKeySlicing, plan_hot_key_slicing
from reelgate.session import get_shuffle_partitions
from reelgate.storage import materialize

_ROWS_PER_TASK = 1_000_000


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of ``value`` over preceding or following rows that can be computed per slice and merged.

    :param over: the aggregate as a window function, applied to rows or to per-slice partial aggregates.
    :param fold: computes a slice's partial aggregate from the value and the row's sort key.
    :param merge: combines a row's result within its slice with the result from the other slices.
    """

    value: Column
    over: Callable[[str, WindowSpec], Column]
    fold: Callable[[Column, Column], Column]
    merge: Callable[[Column, Column], Column]


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def latest(value: Column) -> RunningAggregate:
    """Build an aggregate for the last non-null value in the preceding rows."""
    return RunningAggregate(
        value,
        over=lambda name, window: expr(f"lag({name}) ignore nulls").over(window),
        fold=lambda column, sort_key: max_by(
            column, when(column.isNotNull(), sort_key)
        ),
        merge=coalesce,
    )


def next_non_null(value: Column) -> RunningAggregate:
    """Build an aggregate for the first non-null value in the following rows."""
    return RunningAggregate(
        value,
        over=lambda name, window: expr(f"lead({name}) ignore nulls").over(window),
        fold=lambda column, sort_key: min_by(
            column, when(column.isNotNull(), sort_key)
        ),
        merge=coalesce,
    )


def running_max(value: Column) -> RunningAggregate:
    """Build an aggregate for the maximum value in the preceding rows."""
    return RunningAggregate(
        value,
        over=lambda name, window: F.max(name).over(_preceding_rows(window)),
        fold=lambda column, _: F.max(column),
        merge=greatest,
    )


def running_count(condition: Column) -> RunningAggregate:
    """Build an aggregate that counts the preceding rows matching the condition."""
    return RunningAggregate(
        when(condition, 1),
        over=lambda name, window: coalesce(
            F.sum(name).over(_preceding_rows(window)), lit(0)
        ),
        fold=lambda column, _: count(column),
        merge=lambda slice_count, prior_count: slice_count
        + coalesce(prior_count, lit(0)),
    )


@dataclass(frozen=True)
class Sequences:
    """Rows partitioned by ``keys`` and sorted by ``order``, so that multiple scans share one shuffle.

    Rows with a null key are retained, but their running aggregates do not cross slice boundaries.
    """

    rows: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    slicing: HotKeySlicing | None = None
    arranged: bool = False

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        *,
        copies_needed: int = 1,
        sized_like: DataFrame | None = None,
    ) -> "Sequences":
        """Build sequences from the rows, splitting any hot keys into slices.

        :param copies_needed: the maximum number of identical rows that can affect the caller's result. Duplicates
            cannot be split across slices, so heavily duplicated rows are capped at this count before the shuffle.
        :param sized_like: see ``plan_hot_key_slicing``.
        """
        slicing = plan_hot_key_slicing(rows, keys, order, sized_like=sized_like)
        if slicing and slicing.flooded:
            rows = rows.filter(~slicing.hot).unionByName(
                _limit_duplicates(rows.filter(slicing.hot), copies_needed)
            )
        return cls(
            slicing.numbered(rows) if slicing else rows,
            tuple(keys),
            tuple(order),
            slicing,
        )

    @property
    def place(self) -> Column:
        """The row's sort key: the ordering columns as one comparable struct."""
        return struct(*self.order)

    def apply(self, transform: Callable[[DataFrame], DataFrame]) -> "Sequences":
        """Filter the rows or add columns between two scans."""
        return replace(self, rows=transform(self.rows))

    def apart(self) -> "Sequences":
        """Treat each slice as an independent sequence."""
        return (
            replace(self, keys=(*self.keys, "_slice"), slicing=None)
            if self.slicing
            else self
        )

    def scan(self, **aggregates: RunningAggregate) -> "Sequences":
        """Add one column for each running aggregate."""
        group_cols = list(self.apart().keys)
        values = {name: agg.value for name, agg in aggregates.items()}
        # Repartition first: the window's own shuffle would run after the value columns are added and include them.
        df = (
            self.rows
            if self.arranged
            else self._shuffled(group_cols).sortWithinPartitions(
                *group_cols, *self.order
            )
        )
        window = Window.partitionBy(*group_cols).orderBy(*self.order)
        df = df.withColumns(values).withColumns(
            {name: agg.over(name, window) for name, agg in aggregates.items()}
        )
        if self.slicing:
            cross_slice_window = Window.partitionBy(*self.keys).orderBy("_slice")
            cross_slice_df = materialize(
                self.rows.filter(self.slicing.hot)
                .groupBy(*group_cols)
                .agg(
                    *(
                        agg.fold(agg.value, self.place).alias(name)
                        for name, agg in aggregates.items()
                    )
                )
                .select(
                    *group_cols,
                    *(
                        agg.over(name, cross_slice_window).alias(f"_outside{name}")
                        for name, agg in aggregates.items()
                    ),
                )
            )
            merged_cols = {
                name: agg.merge(col(name), col(f"_outside{name}"))
                for name, agg in aggregates.items()
            }
            df = (
                df.join(cross_slice_df, group_cols, "left")
                .withColumns(merged_cols)
                .drop(*cross_slice_df.columns[len(group_cols) :])
            )
        return replace(self, rows=df, arranged=True)

    def _shuffled(self, group_cols: Sequence[str]) -> DataFrame:
        """Repartition by ``group_cols``, using more partitions than the session default for large sliced inputs."""
        required_partitions = self.slicing.rows // _ROWS_PER_TASK if self.slicing else 0
        if required_partitions > get_shuffle_partitions(self.rows.sparkSession):
            return self.rows.repartition(required_partitions, *group_cols)
        return self.rows.repartition(*group_cols)


def _limit_duplicates(rows: DataFrame, max_copies: int) -> DataFrame:
    counts_df = rows.groupBy(*rows.columns).agg(
        least(count("*"), lit(max_copies)).alias("_copies")
    )
    return counts_df.withColumn("_copies", explode(sequence(lit(1), "_copies"))).drop(
        "_copies"
    )
