"""Jobs that monitor pairing at runtime: counters, metrics, alerts, hot keys and consumer lag."""

import math
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    avg,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    isnotnull,
    lit,
    when,
)

from reelgate.effects import COMPLETES, NULL_KEY, PER_RECORD_EFFECTS, OVERDUE, REJECTED
from reelgate.functions.clock import (
    micros,
    seconds_between,
    add_duration,
    utc_day,
    utc_hour,
)
from reelgate.functions.sides import side_to_name
from reelgate.job import Job
from reelgate.operators.frequent import SUMMARY_SCHEMA, update_summary, frequent_keys
from reelgate.operators.pairing import pairs, is_publishable
from reelgate.plans.streams import REPORTED, gate_outputs
from reelgate.schemas import KEY, POSITION
from reelgate.settings import DEFAULTS, REPLAY, Settings
from reelgate.sources.offsets import PARTITION_COLUMNS, is_unread, get_latest_commits
from reelgate.streaming.job import StreamJob
from reelgate.streaming.metrics import read_metrics
from reelgate.streaming.rooms import Timeout


def job_counters_stream(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Upsert running counts of records, pairs and results per arrival day and side into the keyed table ``counters``."""
    job = StreamJob(spark, data_dir, settings)
    effect = col("effect")
    with job.feed() as feed:
        outcomes = job.pair_stream(feed, PER_RECORD_EFFECTS, keep=[])
        counters = outcomes.groupBy(
            utc_day("arrived_at").alias("arrival_day"), "side"
        ).agg(
            count("*").alias("records"),
            count_if(effect == NULL_KEY).alias("null_keys"),
            count_if(col("is_tombstone") & (effect != NULL_KEY)).alias("tombstones"),
            count_if(effect == REJECTED).alias("rejected"),
            count_if(effect == COMPLETES).alias("pairs"),
            count_if(is_publishable(settings.threshold)).alias("published"),
        )
        return job.upsert(feed, counters, "counters", ["arrival_day", "side"])


def hourly_verdicts_stream(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Upsert the pair count, pass rate and mean score per event-time hour into the keyed table ``hourly_verdicts``.

    Windows are never finalised: a pair updates its hour no matter how late it arrives.
    """
    job = StreamJob(spark, data_dir, settings)
    published_count = count_if(col("score") > settings.threshold)
    with job.feed() as feed:
        completed_pairs = pairs(job.pair_stream(feed, [COMPLETES], keep=["ts"]))
        hourly_stats = completed_pairs.groupBy(utc_hour("ts").alias("hour_start")).agg(
            count("*").alias("pairs"),
            published_count.alias("published"),
            (published_count / count("*")).alias("pass_rate"),
            avg("score").alias("mean_score"),
        )
        return job.upsert(feed, hourly_stats, "hourly_verdicts", ["hour_start"])


def overdue_alerts_stream(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    patience: timedelta = timedelta(hours=24),
) -> DataFrame:
    """Append one alert to the table ``alerts`` for each record that waits longer than the ``patience`` timeout.

    Arrival-time timers trigger the alert even if the key receives no further records. The record keeps waiting.
    """
    # A replay is already ordered, and flushing buffered records at its end would make every wait overdue.
    job = StreamJob(
        spark,
        data_dir,
        replace(settings, align=False) if settings.source == REPLAY else settings,
    )

    def build_alerts(overdue: DataFrame) -> DataFrame:
        due_at = add_duration("arrived_at", patience).alias("due_at")
        return overdue.filter(col("effect") == OVERDUE).select(KEY, *POSITION, due_at)

    with job.feed() as feed:
        overdue = job.pair_stream(
            feed, [OVERDUE], keep=[], timeout=Timeout(OVERDUE, micros(patience))
        )
        return job.append(feed, overdue, {"alerts": build_alerts})


def runtime_metrics(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run the main job and return its counts, throughput, latency, commit times and state size per micro-batch.

    Every streaming job writes these to the ``metrics`` directory as it runs; ``read_metrics`` can read them at any time.
    """
    job = StreamJob(spark, data_dir, settings)
    with job.feed() as feed:
        job.append(feed, job.pair_stream(feed, REPORTED), gate_outputs(settings))
    return read_metrics(job.metrics)


def approx_hot_keys_stream(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    min_support: float = 0.005,
    max_error: float = 0.0005,
) -> DataFrame:
    """Find the keys that account for at least ``min_support`` of all rows read, using fixed-size state.

    There are no false negatives, and counts are underestimated by at most ``max_error`` of all rows, in any input order.
    Duplicate rows are counted because they also add load. The state is stored in the keyed table ``key_summary``.
    """
    job = StreamJob(spark, data_dir, settings)
    summary = job.keyed_table("key_summary", SUMMARY_SCHEMA, ["key"])

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        summary.replace(
            batch_id,
            update_summary(summary.read(), batch, counters=math.ceil(1 / max_error)),
        )

    with job.feed(any_order=True) as feed:
        job.each_batch(
            feed,
            feed.rows.filter(isnotnull(KEY)).select(col(KEY).alias("key")),
            process_batch,
        )
    return frequent_keys(summary.read(), min_support - max_error).toDF(
        KEY, "est_rows", "total_rows"
    )


def consumer_lag(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report each consumer group's lag on each input partition, in records and in arrival time."""
    job = Job(spark, data_dir, settings)
    commits = get_latest_commits(job.table("committed_offsets"))

    # Split each partition into a few ranges at the committed offsets, so records are counted once for all groups.
    boundaries = commits.groupBy(*PARTITION_COLUMNS).agg(
        collect_set("next_offset").alias("marks")
    )
    offset_ranges = (
        job.records.select(
            side_to_name(settings.topics).alias("topic"),
            "partition_no",
            "log_offset",
            "arrived_at",
        )
        .distinct()
        .join(boundaries, PARTITION_COLUMNS, "left")
        .groupBy(
            *PARTITION_COLUMNS,
            array_max(
                F.filter("marks", lambda offset: offset <= col("log_offset"))
            ).alias("start")
        )
        .agg(
            count("*").alias("records"),
            F.min("arrived_at").alias("oldest"),
            F.max("arrived_at").alias("newest"),
        )
    )
    group_names = commits.agg(collect_set("group_name")).scalar()
    group_ranges = offset_ranges.withColumn("group_name", explode(group_names))
    unread = is_unread("start")
    oldest_unread = F.min(when(unread, col("oldest")))
    return (
        group_ranges.join(commits, ["group_name", *PARTITION_COLUMNS], "left")
        .groupBy("group_name", *PARTITION_COLUMNS, "next_offset")
        .agg(
            F.sum(when(unread, col("records")).otherwise(0)).alias("unread"),
            oldest_unread.alias("oldest_unread"),
            coalesce(seconds_between(oldest_unread, F.max("newest")), lit(0)).alias(
                "lag_seconds"
            ),
        )
    )
