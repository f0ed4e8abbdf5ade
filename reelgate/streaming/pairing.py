"""Stateful pairing of a record stream, with waiting records kept in Spark's state store.

Micro-batches are processed as they arrive, and records are sorted within each one. The result matches
batch pairing as long as no record is read in a later micro-batch than a record that sorts after it;
``reelgate.streaming.ordering`` enforces this when the inputs do not.

**Key groups.** Each waiting record is a separate state store entry. However, each Python processor call
costs several milliseconds, so keys are hashed into groups and one call handles a whole group. That call holds
the group's rows of the micro-batch in memory, so the number of groups scales with the micro-batch size.

**Hot keys.** Keys may be split into slices. A large slice is reduced to a *digest* of at most six records
that has the same effect on the state. Only the digests are sent to the key's group, which returns the records
waiting at the start of each slice. The slices can then be paired in parallel across many tasks.

Each micro-batch requires two shuffles, plus a third only if slicing is enabled.
"""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import (
    col,
    expr,
    isnull,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelgate.effects import NULL_KEY
from reelgate.operators.slicing import min_hot_rows
from reelgate.schemas import KEY, POSITION, WAITING_SCHEMA, to_ddl
from reelgate.settings import Stores
from reelgate.storage import Folder
from reelgate.streaming.bundles import BUNDLE_ROW_DDL, KIND_RECORDS, Bundler, unbundle
from reelgate.streaming.processors import PairingProcessor
from reelgate.streaming.rooms import Timeout

# Use a digest if this many slices of the same size would make the key hot and the slice is at least twice a digest's size.
_SLICES_PER_HOT_KEY, _LEAST_HEAVY_ROWS = 250, 12


@dataclass(frozen=True)
class Layout:
    """How streaming pairing is partitioned across tasks. It never affects the result.

    :param key_groups: the number of key groups. It must stay fixed for the lifetime of a checkpoint.
    :param slice: a record's slice number, non-decreasing in pairing order within a key; null for unsliced keys.
    :param lanes: the number of salt buckets for a group's slices; by default each slice is shuffled separately.
    """

    key_groups: int
    slice: Column | None = None
    lanes: int | None = None


def pair_stream(
    records: DataFrame,
    layout: Layout,
    effects: Collection[str],
    *,
    stores: Stores = Stores(),
    clock: str = "arrived_at",
    timeout: Timeout | None = None,
    waiting: DataFrame | None = None,
    ordered: bool = False,
) -> DataFrame:
    """Pair the records and return outcomes with the given ``effects``. Rows are deduplicated within a micro-batch.

    A record that already has a non-null ``effect`` bypasses pairing and is passed through.

    :param clock: the timestamp column that orders the records.
    :param timeout: the timeout policy for waiting records. Requires a stream watermarked by an ``ArrivalClock``.
    :param waiting: the initial state of waiting records, at most one per key and side.
    :param ordered: whether the micro-batches are guaranteed to arrive in ``clock`` order.
    """
    record_fields = [
        field for field in records.schema.toNullable() if field.name != "effect"
    ]
    state_schema = StructType(
        [field for field in record_fields if field.name != "headers"]
    )
    input_schema = (
        StructType(list(record_fields)).add("effect", "string").add("at", "long")
    )
    digest_threshold = max(
        _LEAST_HEAVY_ROWS, min_hot_rows(records.sparkSession) // _SLICES_PER_HOT_KEY
    )
    bundler = Bundler(
        to_arrow_schema(input_schema),
        state_schema.names,
        frozenset(effects),
        timeout,
        digest_threshold,
    )

    def bundle_and_group(df: DataFrame, slice_col: Column | None) -> GroupedData:
        missing_columns = {
            field.name: lit(None).cast(field.dataType)
            for field in input_schema
            if field.name not in df.columns
        }
        is_pairable = f"effect is null and {KEY} is not null"
        state_group = f"pmod(xxhash64({KEY}), {layout.key_groups})"
        passthrough_group = (
            f"-1 - pmod(xxhash64(partition_no, log_offset), {layout.key_groups})"
        )
        keyed_df = df.withColumns(missing_columns).withColumns(
            {
                "at": unix_micros(clock),
                "effect": expr(
                    f"if({is_pairable}, null, coalesce(effect, '{NULL_KEY}'))"
                ),
                "key_group": expr(
                    f"if({is_pairable}, {state_group}, {passthrough_group})"
                ),
                "slice": (lit(None) if slice_col is None else slice_col).cast("long"),
                "name": xxhash64(*POSITION, clock),
            }
        )
        salt = pmod("slice", lit(layout.lanes)) if layout.lanes else col("slice")
        salted = keyed_df.where(
            isnull("effect") | col("effect").isin(*effects)
        ).withColumn("lane", salt)
        salted = salted.groupBy("key_group", "lane")
        bundles_df = salted.applyInArrow(
            lambda key, table: bundler.send(key[0].as_py(), table), BUNDLE_ROW_DDL
        )
        passthrough_key = f"-1 - pmod(xxhash64(key_group, slice), {2**62})"
        return bundles_df.withColumn(
            "to", expr(f"if(kind = '{KIND_RECORDS}', key_group, {passthrough_key})")
        ).groupBy("to")

    bundles_df = bundle_and_group(records, layout.slice).transformWithState(
        PairingProcessor(bundler, [stores.movies, stores.ratings], ordered),
        BUNDLE_ROW_DDL,
        outputMode="append",
        timeMode="eventTime" if timeout else "none",
        initialState=None if waiting is None else bundle_and_group(waiting, None),
    )
    output_schema = (
        StructType(list(record_fields)).add("effect", "string").add("met", state_schema)
    )
    if layout.slice is None:
        arrow_schema = to_arrow_schema(output_schema)
        return bundles_df.mapInArrow(
            lambda batches: unbundle(batches, arrow_schema), output_schema
        )
    return bundles_df.groupBy("key_group", "slice").applyInArrow(
        lambda table: bundler.receive(table), output_schema
    )


def read_waiting_records(checkpoint: Folder, stores: Stores = Stores()) -> DataFrame:
    """Read the waiting records from a job's last committed state without modifying it."""
    spark = checkpoint.spark
    schema = StructType.fromDDL(to_ddl(WAITING_SCHEMA))
    if not (checkpoint / "commits").names():
        return spark.createDataFrame([], schema)
    movies, ratings = (
        spark.read.format("statestore")
        .option("stateVarName", store)
        .load(checkpoint.path)
        .select("user_map_value.*")
        for store in (stores.movies, stores.ratings)
    )
    timestamp_columns = {
        name: timestamp_micros(name)
        for name in movies.columns
        if WAITING_SCHEMA.get(name) == "timestamp"
    }
    return movies.union(ratings).withColumns(timestamp_columns).to(schema)
