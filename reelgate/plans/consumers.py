"""Jobs for consumers of the published movies: deduplicated results, a catalog, its history and corrections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, least, lit, struct, when

from reelgate.job import Job
from reelgate.operators.extremes import last_per_group
from reelgate.operators.pairing import member_positions, pairs, rated_movies
from reelgate.operators.sequences import latest, running_count, next_non_null
from reelgate.schemas import ARRIVAL_ORDER, EVENT_ORDER, KEY, LOG_ORDER, POSITION
from reelgate.settings import DEFAULTS, Settings
from reelgate.sinks.keyed import DELETED_COLUMN, KeyedTable
from reelgate.sources.records import is_late
from reelgate.storage import cached
from reelgate.streaming.job import StreamJob
from reelgate.streaming.ordering import first_seen

RESULT_COLUMNS = (KEY, "title", "rating", "ts")


def dedupe_published_stream(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Deduplicate the output topic, keeping the position of each result's first delivery.

    Records with the same key, title, rating and event time are duplicates, however far apart they arrive.
    Appends to the table ``results``.
    """
    job = StreamJob(spark, data_dir, settings)
    with job.feed(["published_records"], lambda df: df, order_by=None) as feed:
        published = feed.rows.select(
            *RESULT_COLUMNS, "partition_no", "log_offset", "arrived_at"
        )
        deduplicated = first_seen(
            published, RESULT_COLUMNS, LOG_ORDER, feed.layout.key_groups
        )
        return job.append(
            feed, deduplicated, {"results": lambda df: df.select(*published.columns)}
        )


def rated_catalog_upsert(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Upsert newly published movies into the keyed table ``catalog``, which holds each key's latest title and rating.

    A new catalog is initialised from the existing output topic. Each run atomically merges only the changed rows,
    so it is a no-op without new input. ``change_kind`` says whether a result updated a key of that topic
    or inserted a new one; the topic's other keys are marked ``kept``.
    """
    job = Job(spark, data_dir, settings)
    latest_published = last_per_group(
        job.table("published_records").select(*RESULT_COLUMNS, *LOG_ORDER),
        [KEY],
        LOG_ORDER,
    )
    baseline = latest_published.select(
        *RESULT_COLUMNS, lit("kept").alias("change_kind")
    )
    catalog = KeyedTable(job.output / "catalog", baseline.schema, [KEY])
    if catalog.replace(0, baseline):
        baseline = catalog.read()

    rated = last_per_group(
        rated_movies(job.pair(job.records).rows, settings.threshold, "arrived_at"),
        [KEY],
        ARRIVAL_ORDER,
    )
    new, old = (
        df.select(KEY, struct(*RESULT_COLUMNS).alias(name))
        for df, name in ((rated, "new"), (baseline, "old"))
    )
    change_kind = "case when new is null then 'kept' when old is null then 'inserted' else 'updated' end as change_kind"
    merged = (
        new.join(old, KEY, "full")
        .selectExpr("coalesce(new, old) as shown", change_kind)
        .select("shown.*", "change_kind")
    )
    with cached(merged.subtract(catalog.read())) as changes:
        if not changes.isEmpty():
            catalog.merge(catalog.version + 1, changes)
    return catalog.read()


def build_rated_history(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build an SCD Type 2 history of each key's published title and rating, with validity intervals in arrival time.

    Republishing unchanged values does not create a new version. Overwrites the table ``history``.
    """
    job = Job(spark, data_dir, settings)
    tracked_values = struct("title", "score")
    versions = (
        job.pair(job.records)
        .apply(
            lambda outcomes: pairs(outcomes).filter(col("score") > settings.threshold)
        )
        .scan(before=latest(tracked_values))
        .apply(
            lambda published: published.filter(
                ~tracked_values.eqNullSafe(col("before"))
            )
        )
        .scan(
            earlier=running_count(lit(True)), valid_to=next_non_null(col("arrived_at"))
        )
    )
    history = versions.rows.selectExpr(
        KEY,
        "earlier + 1 as version_no",
        "title",
        "score as rating",
        "arrived_at as valid_from",
        "valid_to",
    )
    return job.save(history, "history")


def find_stale_approvals(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find movies whose latest pair failed the threshold but that still appear approved, as results are never retracted."""
    job = Job(spark, data_dir, settings)
    numbered = (
        job.pair(job.records).apply(pairs).scan(pair_no=running_count(lit(True))).rows
    )
    pair_struct = struct("pair_no", "title", "score", "arrived_at")
    latest_pairs = numbered.groupBy(KEY).agg(
        F.max(when(col("score") > settings.threshold, pair_struct)).alias("approval"),
        F.max(pair_struct).alias("latest"),
    )
    return latest_pairs.filter("latest.pair_no > approval.pair_no").selectExpr(
        KEY,
        "approval.title as published_title",
        "approval.score as published_rating",
        "approval.arrived_at as published_at",
        "latest.score as latest_score",
        "latest.pair_no - approval.pair_no as failed_since",
    )


def reconcile_late_records(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Reconcile event-time output computed without late records, returning the pairs to retract and to add.

    The keyed table ``rated_pairs`` initially holds the provisional result. The ``corrections`` are written to
    their own table and merged into it to produce the final result. Each run that finds it out of date writes
    a new set of corrections, and the latest set is returned.
    """
    job = Job(spark, data_dir, settings)
    position_columns = member_positions()

    def build_published_pairs(records: DataFrame) -> DataFrame:
        outcomes = job.pair(
            records, [*POSITION, "title", "score"], order=EVENT_ORDER
        ).rows
        rated = rated_movies(
            outcomes.withColumns(position_columns),
            settings.threshold,
            *position_columns
        )
        return rated.select(*position_columns, KEY, "title", "rating")

    final = build_published_pairs(job.records)
    table = KeyedTable(job.output / "rated_pairs", final.schema, list(position_columns))
    table.replace(
        0, build_published_pairs(job.records.filter(~is_late(settings.max_delay)))
    )

    corrections = KeyedTable(
        job.output / "corrections",
        final.withColumn("change_kind", lit("")).schema,
        position_columns,
    )

    def apply_latest_corrections() -> None:
        table.merge(
            corrections.version,
            corrections.read().withColumn(
                DELETED_COLUMN, col("change_kind") == "retract"
            ),
        )

    apply_latest_corrections()
    signed = final.withColumn("sign", lit(1)).unionByName(
        table.read().withColumn("sign", lit(-1))
    )
    net_counts = (
        signed.groupBy(*final.columns)
        .agg(F.sum("sign").alias("sign"))
        .filter("sign != 0")
    )
    with cached(
        net_counts.selectExpr(
            *final.columns, "if(sign > 0, 'add', 'retract') as change_kind"
        )
    ) as changes:
        if not changes.isEmpty():
            corrections.replace(table.version + 1, changes)
    apply_latest_corrections()
    return corrections.read()


def find_order_sensitive_keys(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find the keys whose published titles and ratings differ between arrival order and event-time order.

    Each key's two results are compared as multisets. Returns their sizes and the size of their intersection.
    """
    job = Job(spark, data_dir, settings)
    by_arrival, by_ts = (
        rated_movies(
            job.pair(job.records, order=order).rows,
            settings.threshold,
            lit(order[0]).alias("ordered_by"),
        )
        for order in (ARRIVAL_ORDER, EVENT_ORDER)
    )
    result_counts = (
        by_arrival.union(by_ts)
        .groupBy(KEY, "title", "rating")
        .agg(
            count_if(col("ordered_by") == "arrived_at").alias("by_arrival"),
            count_if(col("ordered_by") == "ts").alias("by_ts"),
        )
    )
    key_counts = result_counts.groupBy(KEY).agg(
        F.sum("by_arrival").alias("by_arrival"),
        F.sum("by_ts").alias("by_ts"),
        F.sum(least("by_arrival", "by_ts")).alias("in_both"),
    )
    return key_counts.filter("in_both < greatest(by_arrival, by_ts)")
