"""Reports for tuning the score threshold and state TTL, and for estimating state size."""

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    least,
    lit,
    octet_length,
    percentile_approx,
    struct,
    unix_date,
    when,
    xxhash64,
)

from reelgate.effects import COMPLETES, WAIT_END_EFFECTS, WAIT_START_EFFECTS
from reelgate.functions.clock import (
    exceeds_duration,
    micros,
    micros_between,
    seconds_between,
    utc_day,
)
from reelgate.job import Job
from reelgate.operators.latch import pair_by_key
from reelgate.operators.pairing import pair, pairs, is_publishable
from reelgate.operators.sequences import Sequences
from reelgate.schemas import ARRIVAL_ORDER, KEY, MOVIE, RATING, SIDES
from reelgate.settings import DEFAULTS, Settings
from reelgate.sources.records import last_arrival

# Limits the rank error to 1/10,000 of the row count.
_QUANTILE_ACCURACY = 10_000
# 2**15 registers give a standard error of about 0.6%.
_SKETCH_BITS = 15


def compare_state_ttls(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    ttl_hours: Sequence[int] = (1, 6, 24, 72, 168),
) -> DataFrame:
    """Count the pairs, expired records and waiting records for each candidate state TTL.

    All TTLs are evaluated in one pass, as of the last arrival time.
    """
    records_df = Job(spark, data_dir, settings).records
    ttls = {f"_{hours:d}": timedelta(hours=hours) for hours in ttl_hours}
    sequences = Sequences.of(records_df.filter(isnotnull(KEY)), [KEY], ARRIVAL_ORDER)
    outcomes_df = pair_by_key(
        sequences, SIDES, ["score"], wait_limits=ttls
    ).rows.withColumn("end", last_arrival(records_df))

    def count_outcomes(suffix: str, ttl: timedelta) -> Column:
        effect = col(f"effect{suffix}")
        waiting_count = count_if(
            ~exceeds_duration(ttl, f"waiting{suffix}.arrived_at", "end")
        )
        unmatched_count = count_if(effect.isin(*WAIT_START_EFFECTS)) - count_if(
            effect.isin(*WAIT_END_EFFECTS)
        )
        return struct(
            lit(ttl // timedelta(hours=1)).alias("limit_hours"),
            count_if(effect == COMPLETES).alias("pairs"),
            count_if(is_publishable(settings.threshold, suffix)).alias("published"),
            (unmatched_count - waiting_count).alias("expired"),
            waiting_count.alias("waiting"),
        )

    sweep_df = outcomes_df.agg(
        array(*(count_outcomes(suffix, ttl) for suffix, ttl in ttls.items())).alias(
            "limits"
        )
    )
    return sweep_df.select(inline("limits"))


def threshold_sweep(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    min_threshold: int = 0,
    max_threshold: int = 100,
) -> DataFrame:
    """Count the published pairs, published keys and withheld pairs for each candidate threshold."""
    pairs_df = pairs(pair(Job(spark, data_dir, settings).records, ["score"]).rows)
    # Clamp scores to bound the number of levels per key. This does not change any threshold comparison.
    clamped_score = greatest(
        lit(min_threshold), least("score", lit(max_threshold + 1))
    ).alias("level")
    key_counts_df = pairs_df.groupBy(KEY, clamped_score).agg(count("*").alias("pairs"))
    level_counts_df = (
        key_counts_df.withColumn(
            "is_best", col("level") == F.max("level").over(Window.partitionBy(KEY))
        )
        .groupBy("level")
        .agg(F.sum("pairs").alias("pairs"), count_if("is_best").alias("keys"))
    )
    all_levels_df = spark.range(
        min_threshold, max_threshold + 2, numPartitions=1
    ).select(col("id").cast("int").alias("level"))
    histogram_df = all_levels_df.join(level_counts_df, "level", "left").fillna(0)

    higher_levels_window = Window.orderBy("level").rowsBetween(
        1, Window.unboundedFollowing
    )
    sweep_df = histogram_df.select(
        col("level").alias("threshold"),
        F.sum("pairs").over(higher_levels_window).alias("published"),
        F.sum("pairs").over(Window.orderBy("level")).alias("withheld"),
        F.sum("keys").over(higher_levels_window).alias("published_keys"),
    )
    return sweep_df.filter(col("threshold") <= max_threshold)


def state_size_by_day(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report the end-of-day state size without a TTL, as waiting record counts and total title bytes."""
    records_df = Job(spark, data_dir, settings).records
    sized_df = records_df.withColumn("size", coalesce(octet_length("title"), lit(0)))
    outcomes_df = pair(sized_df, ["size"], null_keys=True).rows

    def sum_net_change(metric: Callable[[Column], Column]) -> Column:
        added = when(
            col("effect").isin(*WAIT_START_EFFECTS), metric(struct("side", "size"))
        ).otherwise(0)
        removed = when(
            col("effect").isin(*WAIT_END_EFFECTS), metric(col("met"))
        ).otherwise(0)
        return F.sum(added - removed)

    metrics = {
        "waiting_movies": lambda record: (record["side"] == MOVIE).cast("int"),
        "waiting_ratings": lambda record: (record["side"] == RATING).cast("int"),
        "title_bytes": lambda record: record["size"],
    }
    daily_changes_df = outcomes_df.groupBy(
        utc_day("arrived_at").alias("arrival_day")
    ).agg(*(sum_net_change(metric).alias(name) for name, metric in metrics.items()))
    return daily_changes_df.withColumns(
        {name: F.sum(name).over(Window.orderBy("arrival_day")) for name in metrics}
    )


def waiting_age_profile(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    bucket_hours: Sequence[int] = (0, 1, 6, 24, 72, 168),
) -> DataFrame:
    """Count the waiting records by side and age bucket, including how many have a key that was never paired.

    Ages are measured as of the last arrival time; ``bucket_hours`` gives each bucket's lower bound.
    """
    records_df = Job(spark, data_dir, settings).records
    key_state_df = (
        pair(records_df, ["arrived_at"])
        .rows.groupBy(KEY)
        .agg(
            F.max("waiting").alias("waiting"),
            bool_or(col("effect") == COMPLETES).alias("paired"),
        )
    )
    ages_df = key_state_df.filter(isnotnull("waiting")).select(
        "waiting.*",
        "paired",
        micros_between("waiting.arrived_at", last_arrival(records_df)).alias("age"),
    )
    bucket_cases = (
        when(col("age") >= micros(timedelta(hours=start)), start)
        for start in sorted(bucket_hours, reverse=True)
    )
    return ages_df.groupBy("side", coalesce(*bucket_cases).alias("from_hours")).agg(
        count("*").alias("records"),
        count_if(~col("paired")).alias("never_paired"),
        F.min("arrived_at").alias("oldest"),
    )


def approx_wait_quantiles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate the p50, p90 and p99 wait time in seconds, per day and completing side."""
    pairs_df = pairs(pair(Job(spark, data_dir, settings).records, ["arrived_at"]).rows)
    percentiles = (50, 90, 99)
    wait_seconds = seconds_between("met.arrived_at", "arrived_at")
    quantiles = percentile_approx(
        wait_seconds, [pct / 100 for pct in percentiles], _QUANTILE_ACCURACY
    )
    return pairs_df.groupBy(
        utc_day("arrived_at").alias("arrival_day"), col("side").alias("completed_by")
    ).agg(
        count("*").alias("pairs"),
        *(quantiles[index].alias(f"p{pct}") for index, pct in enumerate(percentiles)),
    )


def approx_active_keys(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate the daily, rolling 7-day and cumulative distinct key counts.

    The records are read once into one HLL sketch per day; rolling and cumulative counts use unions of those sketches.
    """
    records_df = Job(spark, data_dir, settings).records.filter(isnotnull(KEY))
    # Hash the key first, because the sketch ignores empty strings.
    daily_sketches_df = records_df.groupBy(
        utc_day("arrived_at").alias("arrival_day")
    ).agg(hll_sketch_agg(xxhash64(KEY), _SKETCH_BITS).alias("keys"))
    date_window = Window.orderBy(unix_date("arrival_day"))
    return daily_sketches_df.select(
        "arrival_day",
        hll_sketch_estimate("keys").alias("day_keys"),
        hll_sketch_estimate(
            hll_union_agg("keys").over(date_window.rangeBetween(-6, 0))
        ).alias("week_keys"),
        hll_sketch_estimate(hll_union_agg("keys").over(date_window)).alias(
            "total_keys"
        ),
    )
