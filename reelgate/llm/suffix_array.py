"""Builds suffix arrays over multiple sequences by distributed prefix doubling, using only DataFrame operations.

The input has one row per symbol: its position ``at``, the ``symbol`` as a long, and the ``start`` and exclusive
``end`` positions of its sequence. Positions are unique, and consecutive within a sequence.
Every sequence implicitly ends in a unique sentinel that sorts before all symbols.
"""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    expr,
    lag,
    last,
    rank,
    shiftright,
    when,
)

from reelgate.llm.tables import Scratch, with_prefix_sum


def block_bits(symbols: DataFrame) -> int:
    """Return the number of low rank bits that vary within a block, giving about sqrt(n) blocks of sqrt(n) ranks."""
    return (symbols.count().bit_length() + 1) // 2


def build_suffix_array(symbols: DataFrame, bits: int, scratch: Scratch) -> DataFrame:
    """Return each suffix's position ``at``, zero-based ``rank``, and ``lcp`` with the previous suffix by rank."""
    return _with_lcp(_rank_suffixes(symbols, bits, scratch), symbols, scratch)


def _rank_suffixes(symbols: DataFrame, bits: int, scratch: Scratch) -> DataFrame:
    """Rank suffixes by their first 1, 2, 4, ... symbols (Manber and Myers), finalising each once it has no ties.

    Tied suffixes share the lowest of their eventual ranks, so finalised ranks stay valid in later iterations.
    """
    ranked = symbols.selectExpr(
        "at", "start", "end", "0L as rank", "0L as agreed", "symbol as next"
    )
    ranked = _refine_ranks(_rank_skewed_ties(ranked, bits), 0)
    prefix_length = 1
    finalised = []
    while True:
        ranked = scratch.store(ranked)
        all_ranks = reduce(DataFrame.unionByName, finalised, ranked)
        tied = ranked.filter("ties > 1")
        if not (largest_group := tied.select("ties").orderBy(desc("ties")).first()):
            return all_ranks
        finalised.append(ranked.filter("ties = 1"))
        next_ranks = all_ranks.filter(f"at - start >= {prefix_length}").selectExpr(
            f"at - {prefix_length} as at", "rank as next"
        )
        tied = tied.join(next_ranks, "at", "left").withColumn(
            "next", coalesce("next", -1 - col("end"))
        )
        ordered = _rank_ties(tied.filter(col("ties") <= 1 << bits))
        if largest_group.ties > 1 << bits:
            ordered = ordered.unionByName(
                _rank_skewed_ties(tied.filter(col("ties") > 1 << bits), bits)
            )
        ranked = _refine_ranks(ordered, prefix_length)
        prefix_length = 2 * prefix_length


def _rank_ties(tied: DataFrame) -> DataFrame:
    """For each suffix, count those of its ``rank`` with a smaller ``next`` (``before``) or an equal one (``ties``)."""
    window = Window.partitionBy("rank").orderBy("next")
    rank_offset = rank().over(window) - 1
    return tied.withColumns(
        {"before": rank_offset, "ties": count("*").over(window) - rank_offset}
    )


def _rank_skewed_ties(tied: DataFrame, bits: int) -> DataFrame:
    """Like :func:`_rank_ties`, for rank groups too large for one task: sort only the distinct pairs, with counts."""
    pair_counts = tied.groupBy("rank", "next").agg(count("*").alias("ties"))
    pair_counts = with_prefix_sum(
        pair_counts, "ties", ["rank"], ["next"], shiftright("next", bits)
    )
    return tied.drop("ties").join(pair_counts, ["rank", "next"])


def _refine_ranks(ordered: DataFrame, prefix_length: int) -> DataFrame:
    """Compute new ranks for suffixes that share their first ``prefix_length`` symbols.

    A suffix that ends up with ``agreed`` = d satisfies d <= LCP < max(1, 2d) with its predecessor by rank.
    """
    lcp_lower_bound = f"if(before > 0, {prefix_length}, agreed) as agreed"
    return ordered.selectExpr(
        "at", "start", "end", "rank + before as rank", lcp_lower_bound, "ties"
    )


def _with_lcp(ranks: DataFrame, symbols: DataFrame, scratch: Scratch) -> DataFrame:
    """Compute each suffix's longest common prefix (LCP) length with its predecessor by rank.

    Symbols are compared only where a match begins, for O(n log n) in total (Kärkkäinen, Manzini and Puglisi).
    If suffixes at consecutive positions have predecessors at consecutive positions, the second continues the
    first one's match, one symbol shorter.
    """
    sequence_window = Window.partitionBy("end").orderBy("at")
    predecessors = ranks.selectExpr(
        "rank + 1 as rank", "at as other", "end - at as other_length"
    )
    continues_match = (lag("other").over(sequence_window) + 1 == col("other")) & (
        lag("agreed").over(sequence_window) > 1
    )
    lcp_upper_bound = expr("least(greatest(2 * agreed - 1, 0), end - at, other_length)")
    pairs = scratch.store(
        ranks.join(predecessors, "rank", "left").select(
            "at",
            "end",
            "rank",
            "other",
            "agreed",
            when(continues_match, None).otherwise(lcp_upper_bound).alias("limit"),
        )
    )
    comparisons = pairs.filter("limit > agreed").selectExpr(
        "at", "other", "explode(sequence(agreed, limit - 1)) as step"
    )
    mismatches = (
        comparisons.join(
            symbols.selectExpr("at as here", "symbol as own"), expr("here = at + step")
        )
        .join(
            symbols.selectExpr("at as there", "symbol as theirs"),
            expr("there = other + step"),
        )
        .filter("own != theirs")
        .groupBy("at")
        .agg(F.min("step").alias("mismatch"))
    )
    match_end = last(col("at") + coalesce("mismatch", "limit"), ignorenulls=True).over(
        sequence_window
    )
    return pairs.join(mismatches, "at", "left").select(
        "at", "rank", (match_end - col("at")).alias("lcp")
    )
