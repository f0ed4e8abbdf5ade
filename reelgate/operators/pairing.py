"""Pairs movies with ratings and derives results from the outcomes.

*Records* are movies and ratings in one table, see ``reelgate.sources.records``. *Outcomes* are
records with the columns ``effect`` and ``met``. Batch and streaming pairing produce the same
schema, so the functions on outcomes work for both.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    format_string,
    isnotnull,
    raise_error,
    when,
)

from reelgate.effects import COMPLETES, REJECTED
from reelgate.operators.latch import pair_by_key
from reelgate.operators.sequences import Sequences
from reelgate.schemas import (
    ARRIVAL_ORDER,
    KEY,
    POSITION,
    SIDES,
    VALUE_COLUMNS,
    WAITING_SCHEMA,
)

# Output columns of a published movie.
RATED_COLUMNS = (KEY, "title", "rating", *POSITION, "ts")


def pair(
    records: DataFrame,
    remember: Sequence[str] = ("title", "score"),
    *,
    order: Sequence[str] = ARRIVAL_ORDER,
    keys: Sequence[str] = (KEY,),
    null_keys: bool = False,
    wait_limit: timedelta | None = None,
    sized_like: DataFrame | None = None,
) -> Sequences:
    """Deduplicate the records and compute the pairing outcome of each, in a single shuffle.

    :param remember: the columns of a waiting record to include in ``met``.
    :param null_keys: whether to include records with a null key. They are never paired.
    :param sized_like: a cheaper DataFrame to use for hot key detection. Its slice boundaries may fall
        after a key's last record, so ``is_last`` and ``waiting`` are dropped from the outcomes.
    """
    if not null_keys:
        records = records.filter(isnotnull(KEY))
        sized_like = None if sized_like is None else sized_like.filter(isnotnull(KEY))
    sequences = Sequences.of(records, keys, order, sized_like=sized_like)
    outcomes = pair_by_key(sequences, SIDES, remember, wait_limits={"": wait_limit})
    return (
        outcomes
        if sized_like is None
        else outcomes.apply(lambda df: df.drop("is_last", "waiting"))
    )


def pairs(outcomes: DataFrame) -> DataFrame:
    """Return the record that completed each pair, with its partner's values filled in from ``met``."""
    met_fields = outcomes.schema["met"].dataType.names
    merged_values = {
        name: coalesce(name, f"met.{name}")
        for name in VALUE_COLUMNS
        if name in met_fields
    }
    return outcomes.filter(col("effect") == COMPLETES).withColumns(merged_values)


def member_positions() -> dict[str, Column]:
    """Return partition and offset columns for a pair's movie and rating. ``met`` must include its position."""
    return {
        f"{side}_{label}": when(col("side") == side, col(name)).otherwise(
            col(f"met.{name}")
        )
        for side in SIDES
        for label, name in (("partition", "partition_no"), ("offset", "log_offset"))
    }


def is_publishable(threshold: int, suffix: str = "") -> Column:
    """Return a predicate for outcomes that complete a pair with a score above the threshold."""
    return expr(
        f"effect{suffix} = '{COMPLETES}' and coalesce(score, met{suffix}.score) > {threshold:d}"
    )


def rated_movies(
    outcomes: DataFrame, threshold: int, *extra_cols: Column | str
) -> DataFrame:
    """Return the published movies, each with the position and timestamp of the record that completed its pair.

    The threshold is applied after pairing because a low score still consumes its movie.
    """
    values = {
        "title": expr("coalesce(title, met.title)"),
        "rating": expr("coalesce(score, met.score)"),
    }
    return (
        outcomes.filter(is_publishable(threshold))
        .withColumns(values)
        .select(*RATED_COLUMNS, *extra_cols)
    )


def rejected_tombstones(outcomes: DataFrame) -> DataFrame:
    """Return the tombstones that arrived while the other side was waiting. They have no movie or rating to pair."""
    envelope_cols = [
        name
        for name in (KEY, *POSITION, "ts", "arrived_at", "headers")
        if name in outcomes.columns
    ]
    return outcomes.filter(col("effect") == REJECTED).select(*envelope_cols)


def fail_on_rejects(outcomes: DataFrame) -> DataFrame:
    """Return the outcomes with a lazy check that raises an error when a rejected tombstone is evaluated."""
    message = format_string(
        "the %s tombstone of key '%s' at partition %d, offset %d met a waiting record of the other side",
        "side",
        KEY,
        "partition_no",
        "log_offset",
    )
    effect = col("effect")
    return outcomes.withColumn(
        "effect", when(effect == REJECTED, raise_error(message)).otherwise(effect)
    )


def get_waiting_records(outcomes: DataFrame) -> DataFrame:
    """Return the records still waiting at the end of a batch.

    The batch must have been paired with the ``WAITING_SCHEMA`` columns in ``remember``.
    """
    return outcomes.filter(isnotnull("waiting")).select(
        *(f"waiting.{name}" for name in WAITING_SCHEMA)
    )
