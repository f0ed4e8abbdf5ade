"""One-to-one pairing of two sides by key, without iterating over rows.

Each key holds at most one waiting record. A live (non-tombstone) record that finds the other side
waiting completes a pair and clears the state; otherwise it waits, replacing any record of its own
side. A tombstone only cancels a waiting record of its own side.

This is a state machine, but two observations reduce it to two window passes:

1. Only the latest live record can be waiting, and only if it has not expired or been followed by a
   tombstone of its side. This record is the *candidate*.
2. A live record with no candidate, or a candidate of its own side, always waits. It is a *sync point*
   (tracked in the ``_opener`` columns) and starts a chain. Within a chain the sides alternate and
   consecutive records pair up, so those on the sync point's side wait and the others complete a pair.

A record therefore finds its candidate waiting if and only if the candidate is on the same side as
the latest sync point.

The state after a sync point does not depend on earlier records. The slices of a hot key can thus be
paired independently, each overlapping the tail of the previous slice, provided that every tail
contains a sync point. Otherwise, such as when the sides strictly alternate, ``Sequences`` propagates
the state of both passes across slices.
"""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, isnull, lit, struct, when

from reelgate.effects import (
    CANCELS,
    COMPLETES,
    NO_EFFECT,
    NULL_KEY,
    REJECTED,
    REPLACES,
    WAIT_START_EFFECTS,
    WAITS,
)
from reelgate.functions.clock import exceeds_duration
from reelgate.operators.sequences import Sequences, latest, next_non_null


def pair_by_key(
    records: Sequences,
    sides: tuple[str, str],
    state_cols: Sequence[str] = (),
    *,
    wait_limits: Mapping[str, timedelta | None] | None = None,
    drop_copies: bool = True,
) -> Sequences:
    """Pair records that have ``side`` and ``is_tombstone`` columns, adding the following columns:

    * ``met``: the record that was waiting when this one arrived, with its side and ``state_cols``;
    * ``effect``: the resulting state transition, see ``reelgate.effects``;
    * ``is_last``: whether this is the last record for its key;
    * ``waiting``: on that last record, the record still waiting at the end, with the same schema as ``met``.

    :param wait_limits: a waiting record expires once the first ordering column, a timestamp, has
        advanced by more than the limit. Multiple limits are evaluated in the same pass; each limit's
        name is the suffix of its ``met``, ``effect`` and ``waiting`` columns.
    :param drop_copies: whether to deduplicate records with the same key and ordering values.
    """
    limits = wait_limits or {"": None}
    if not (records.slicing and _all_tails_have_sync_point(records)):
        return _pair_in_two_passes(
            records, sides, state_cols, limits, drop_copies, ends_key=lit(True)
        )

    def add_slice_overlap(df: DataFrame) -> DataFrame:
        exploded = df.withColumn(
            "_ahead", expr("explode(if(_tail, array(0, 1), array(0)))")
        )
        return exploded.withColumn("_slice", col("_slice") + col("_ahead"))

    slices = records.apply(add_slice_overlap).apart()
    paired = _pair_in_two_passes(
        slices, sides, state_cols, limits, drop_copies, ends_key=col("_slice") == 0
    )
    return replace(
        records, rows=paired.rows.filter("_ahead = 0").drop("_ahead"), arranged=True
    )


def _all_tails_have_sync_point(records: Sequences) -> bool:
    """Check that every tail has a live record right after a same-side live record or an opposite-side tombstone."""
    tails = records.apply(
        lambda df: df.filter(records.slicing.hot & col("_tail"))
    ).apart()
    with_previous = tails.scan(
        before=latest(struct("side", "is_tombstone", records.place.alias("place")))
    ).rows
    sync_points = with_previous.filter(
        "not is_tombstone and (side = before.side) != before.is_tombstone"
    )
    synced_slices = (
        sync_points.filter(records.place != col("before.place"))
        .select(*tails.keys)
        .distinct()
    )
    return synced_slices.count() == records.slicing.cuts


def _pair_in_two_passes(
    records: Sequences,
    sides: tuple[str, str],
    state_cols: Sequence[str],
    limits: Mapping[str, timedelta | None],
    drop_copies: bool,
    ends_key: Column,
) -> Sequences:
    time_col = records.order[0]
    expiry_cols = (
        [time_col] if any(limit is not None for limit in limits.values()) else []
    )
    current_record = struct(*dict.fromkeys(["side", *state_cols, *expiry_cols]))
    has_key = " and ".join(f"{key} is not null" for key in records.keys)
    is_live = f"({has_key} and not is_tombstone)"
    first_side, second_side = sides

    first_pass = records.scan(
        _previous=latest(records.place),
        _live=latest(when(expr(is_live), current_record)),
        _first_stands=latest(expr(f"if(side = '{first_side}', {is_live}, null)")),
        _second_stands=latest(expr(f"if(side = '{second_side}', {is_live}, null)")),
    )
    if drop_copies:
        first_pass = first_pass.apply(
            lambda df: df.filter(~records.place.eqNullSafe(col("_previous")))
        )

    is_active = expr(f"if(_live.side = '{first_side}', _first_stands, _second_stands)")
    candidates = {
        f"_candidate{suffix}": when(
            (
                is_active
                if limit is None
                else is_active & ~exceeds_duration(limit, f"_live.{time_col}", time_col)
            ),
            col("_live.side"),
        )
        for suffix, limit in limits.items()
    }
    sync_points = {
        f"_opener{suffix}": latest(
            expr(
                f"if({is_live} and coalesce(_candidate{suffix}, side) = side, side, null)"
            )
        )
        for suffix in limits
    }
    second_pass = first_pass.apply(lambda df: df.withColumns(candidates)).scan(
        _followed=next_non_null(lit(True)), **sync_points
    )

    met = {
        f"met{suffix}": expr(f"if(_candidate{suffix} = _opener{suffix}, _live, null)")
        for suffix in limits
    }
    effects = {
        f"effect{suffix}": _classify_effect(has_key, f"met{suffix}")
        for suffix in limits
    }
    waiting = {
        f"waiting{suffix}": _final_waiting_state(
            current_record, f"effect{suffix}", f"met{suffix}"
        )
        for suffix in limits
    }
    return second_pass.apply(
        lambda df: df.withColumns({**met, "is_last": isnull("_followed") & ends_key})
        .withColumns(effects)
        .withColumns(waiting)
        .drop(
            "_previous",
            "_live",
            "_first_stands",
            "_second_stands",
            "_followed",
            *candidates,
            *sync_points,
        )
    )


def _classify_effect(has_key: str, met_col: str) -> Column:
    return expr(f"""
        case
            when not ({has_key}) then '{NULL_KEY}'
            when {met_col} is null then if(is_tombstone, '{NO_EFFECT}', '{WAITS}')
            when {met_col}.side = side then if(is_tombstone, '{CANCELS}', '{REPLACES}')
            else if(is_tombstone, '{REJECTED}', '{COMPLETES}')
        end""")


def _final_waiting_state(
    current_record: Column, effect_col: str, met_col: str
) -> Column:
    waiting = when(expr(f"{effect_col} in {WAIT_START_EFFECTS}"), current_record).when(
        expr(f"{effect_col} = '{REJECTED}'"), col(met_col)
    )
    return when(col("is_last"), waiting)
