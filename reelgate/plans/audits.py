"""Audit reports on the outcome of each record in the landed history.

The reports pair records in arrival order without a state TTL, and continue past rejected tombstones.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    assert_true,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    format_string,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from reelgate.effects import (
    CANCELS,
    COMPLETES,
    WAIT_END_EFFECTS,
    NULL_KEY,
    REJECTED,
    REPLACES,
    WAIT_START_EFFECTS,
)
from reelgate.functions.clock import seconds_between
from reelgate.job import Job
from reelgate.operators.extremes import first_per_group
from reelgate.operators.pairing import (
    get_waiting_records,
    member_positions,
    pair,
    pairs,
    is_publishable,
    rejected_tombstones,
)
from reelgate.operators.sequences import next_non_null
from reelgate.schemas import (
    ARRIVAL_ORDER,
    KEY,
    MOVIE,
    POSITION,
    RATING,
    VALUE_COLUMNS,
    WAITING_SCHEMA,
)
from reelgate.settings import DEFAULTS, Settings
from reelgate.storage import materialize


def pair_lineage(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List every pair, regardless of score, with both source records, to trace a result back to its inputs."""
    outcomes_df = pair(
        Job(spark, data_dir, settings).records,
        [*POSITION, *VALUE_COLUMNS, "arrived_at"],
    ).rows
    return pairs(outcomes_df).select(
        KEY,
        *(position.alias(name) for name, position in member_positions().items()),
        "title",
        col("rating").alias("old_rating"),
        "score",
        "movie_id",
        col("side").alias("completed_by"),
        "ts",
        seconds_between("met.arrived_at", "arrived_at").alias("wait_seconds"),
    )


def withheld_movies(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the pairs scoring at or below the threshold, and whether a later pair with the same key exceeded it.

    Overwrites the ``withheld`` table.
    """
    job = Job(spark, data_dir, settings)
    above_threshold = col("score") > settings.threshold
    pairs_df = (
        pair(job.records)
        .apply(pairs)
        .scan(next_pass=next_non_null(when(above_threshold, True)))
        .rows
    )
    withheld_df = pairs_df.filter(~above_threshold).withColumn(
        "passed_later", isnotnull("next_pass")
    )
    return job.save(
        withheld_df.select(KEY, "title", "score", *POSITION, "ts", "passed_later"),
        "withheld",
    )


def waiting_records(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the records still waiting for a match at the end of the history.

    Overwrites the ``waiting`` table, which can initialize a streaming job's state through ``start_from``.
    """
    job = Job(spark, data_dir, settings)
    return job.save(
        get_waiting_records(pair(job.records, WAITING_SCHEMA).rows), "waiting"
    )


def superseded_records(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the waiting records that were replaced by a newer record from the same side before being matched."""
    outcomes_df = pair(
        Job(spark, data_dir, settings).records, [*POSITION, "title", "score"]
    ).rows
    return outcomes_df.filter(col("effect") == REPLACES).selectExpr(
        KEY,
        "met.*",
        "partition_no as by_partition",
        "log_offset as by_offset",
        "arrived_at as replaced_at",
        "title <=> met.title and score <=> met.score as same_value",
    )


def tombstone_outcomes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report each tombstone's outcome and the waiting record it matched. Overwrites ``tombstones`` and ``rejects``."""
    job = Job(spark, data_dir, settings)
    outcomes_df = pair(job.records, POSITION, null_keys=True).rows.filter(
        "is_tombstone"
    )
    tombstones_df = job.save(
        outcomes_df.select(KEY, *POSITION, "ts", "arrived_at", "effect", "met"),
        "tombstones",
    )
    job.save(rejected_tombstones(tombstones_df), "rejects")
    return tombstones_df.select(
        *POSITION,
        KEY,
        when(col("effect") == CANCELS, "cancelled")
        .otherwise(col("effect"))
        .alias("outcome"),
        col("met.partition_no").alias("met_partition"),
        col("met.log_offset").alias("met_offset"),
    )


def strict_halt_points(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Preview ``strict`` mode: find each partition's first fatal tombstone and count the records it would block."""
    records_df = Job(spark, data_dir, settings).records
    rejected_df = (
        pair(records_df, [])
        .rows.filter(col("effect") == REJECTED)
        .select(*ARRIVAL_ORDER, KEY)
    )
    # Materialize the halt points so Spark knows the table is small and avoids shuffling the records for the join.
    halts_df = materialize(
        first_per_group(
            rejected_df, ["partition_no"], ARRIVAL_ORDER, fatal_count=count("*")
        )
    )

    sort_key = struct(*ARRIVAL_ORDER)
    blocked_df = (
        records_df.join(
            halts_df.select("partition_no", sort_key.alias("halt")), "partition_no"
        )
        .filter(sort_key > col("halt"))
        .groupBy("partition_no")
        .agg(count_distinct("side", "log_offset").alias("blocked"))
    )
    report_df = halts_df.join(blocked_df, "partition_no", "left").fillna({"blocked": 0})
    return report_df.select(
        "partition_no",
        "side",
        "log_offset",
        KEY,
        "arrived_at",
        "fatal_count",
        "blocked",
    )


def record_fates(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report each record's final status: published, withheld, superseded, cancelled, waiting, tombstone or null_key.

    A waiting record's status is emitted by the record that ends its wait, or otherwise by its key's last record.
    """
    outcomes_df = pair(
        Job(spark, data_dir, settings).records, [*POSITION, "score"], null_keys=True
    ).rows
    effect = col("effect")

    def build_status(
        condition: Column, prefix: str, status: Column, settled_at: Column
    ) -> Column:
        position_cols = (col(prefix + name).alias(name) for name in POSITION)
        return when(
            condition,
            struct(
                *position_cols,
                KEY,
                status.alias("fate"),
                settled_at.alias("settled_at"),
            ),
        )

    pair_status = when(is_publishable(settings.threshold), "published").otherwise(
        "withheld"
    )
    record_status = (
        when(effect == NULL_KEY, "null_key")
        .when(col("is_tombstone"), "tombstone")
        .otherwise(pair_status)
    )
    matched_status = (
        when(effect == REPLACES, "superseded")
        .when(effect == CANCELS, "cancelled")
        .otherwise(pair_status)
    )
    statuses = array(
        build_status(
            ~effect.isin(*WAIT_START_EFFECTS), "", record_status, col("arrived_at")
        ),
        build_status(
            effect.isin(*WAIT_END_EFFECTS), "met.", matched_status, col("arrived_at")
        ),
        build_status(
            isnotnull("waiting"),
            "waiting.",
            lit("waiting"),
            lit(None).cast("timestamp"),
        ),
    )
    return outcomes_df.select(inline(statuses)).filter(isnotnull("fate"))


def key_ledger(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count record outcomes per key. Evaluating the report fails if a key's counts do not reconcile."""
    outcomes_df = pair(Job(spark, data_dir, settings).records, ["score"]).rows
    ledger_df = outcomes_df.groupBy(KEY).agg(
        count_if(col("side") == MOVIE).alias("movies"),
        count_if(col("side") == RATING).alias("ratings"),
        count_if("is_tombstone").alias("tombstones"),
        count_if(col("effect") == COMPLETES).alias("pairs"),
        count_if(is_publishable(settings.threshold)).alias("published"),
        count_if(col("effect") == REPLACES).alias("superseded"),
        count_if(col("effect") == CANCELS).alias("cancelled"),
        F.max("waiting.side").alias("waiting_side"),
    )
    return validate_ledger(ledger_df)


def validate_ledger(ledger_df: DataFrame) -> DataFrame:
    outcome_total_sql = "2 * pairs + superseded + cancelled + tombstones + int(waiting_side is not null)"
    message = format_string("the records of key '%s' do not balance", KEY)
    return ledger_df.filter(
        assert_true(expr(f"movies + ratings = {outcome_total_sql}"), message).isNull()
    )
