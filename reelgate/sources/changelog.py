"""The changelog of the two state stores that hold pending records."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, explode, isnotnull, lit, when

from reelgate.effects import CANCELS, COMPLETES, NO_EFFECT, WAIT_START_EFFECTS
from reelgate.functions.sides import side_to_name, side_from_name
from reelgate.operators.extremes import last_per_group
from reelgate.schemas import (
    ARRIVAL_ORDER,
    KEY,
    MOVIE,
    POSITION,
    VALUE_COLUMNS,
    WRITTEN_IN_COLUMN,
)
from reelgate.settings import Stores

STATE_WRITE_EFFECTS = (*WAIT_START_EFFECTS, COMPLETES, CANCELS, NO_EFFECT)


def to_changelog(outcomes: DataFrame, stores: Stores) -> DataFrame:
    """Convert a micro-batch's outcomes to state store puts and deletes, each with its source record's position."""
    is_put = col("effect").isin(*WAIT_START_EFFECTS)
    both_stores = array(lit(stores.movies), lit(stores.ratings))
    affected_stores = when(col("effect") == COMPLETES, both_stores).otherwise(
        array(side_to_name(stores))
    )
    return outcomes.filter(col("effect").isin(*STATE_WRITE_EFFECTS)).select(
        explode(affected_stores).alias("store"),
        when(is_put, "put").otherwise("delete").alias("op"),
        KEY,
        *POSITION,
        *(when(is_put, col(name)).alias(name) for name in VALUE_COLUMNS),
        "ts",
        "arrived_at",
        WRITTEN_IN_COLUMN,
    )


def materialize_changelog(changelog: DataFrame, stores: Stores) -> DataFrame:
    """Return the stores' contents after applying the changelog, with each entry's changelog row count (``writes``).

    Stores are independent, so a key can appear in both. A null value is a tombstone. The output of
    :func:`to_changelog` is applied in write order: by micro-batch, with movies first when timestamps tie.
    """
    store_changes = changelog.filter(col("store").isin(stores.movies, stores.ratings))
    order_columns = [
        name
        for name in (WRITTEN_IN_COLUMN, *ARRIVAL_ORDER)
        if name in changelog.columns
    ]
    latest_df = last_per_group(
        store_changes, ["store", KEY], order_columns, writes=count("*")
    ).withColumn("side", side_from_name(stores, "store"))
    return latest_df.filter(
        when(col("side") == MOVIE, isnotnull("title")).otherwise(isnotnull("score"))
    )
