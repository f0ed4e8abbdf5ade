"""Data quality reports on the input partitions, producers and keys."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    least,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from reelgate.functions.routing import home_partition
from reelgate.functions.text import normalise_key, last_header, decode_utf8
from reelgate.job import Job
from reelgate.operators.components import connected_components
from reelgate.operators.pairing import pair
from reelgate.operators.sequences import Sequences, running_max
from reelgate.schemas import KEY, MOVIE, POSITION, RATING
from reelgate.settings import DEFAULTS, Settings
from reelgate.sources.records import is_late
from reelgate.storage import materialize, create_workspace

PARTITION_COLUMNS = ["side", "partition_no"]


def partition_health(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report each input partition's load, duplicate rows, out-of-order records (by event time) and key skew."""
    raw_records = Job(spark, data_dir, settings).records
    records = raw_records.groupBy(*POSITION, KEY, "ts").agg(count("*").alias("rows"))
    logs = Sequences.of(
        records, PARTITION_COLUMNS, ["log_offset"], sized_like=raw_records
    ).scan(before=running_max(col("ts")))
    key_stats = logs.rows.groupBy(*PARTITION_COLUMNS, KEY).agg(
        F.sum("rows").alias("rows"),
        count("*").alias("records"),
        F.min("log_offset").alias("first_offset"),
        F.max("log_offset").alias("last_offset"),
        count_if(col("ts") < col("before")).alias("out_of_order"),
    )
    top_key = F.min(when(isnotnull(KEY), struct((-col("records")).alias("rank"), KEY)))
    return key_stats.groupBy(*PARTITION_COLUMNS).agg(
        (F.sum("rows") - F.sum("records")).alias("repeats"),
        F.sum("records").alias("records"),
        F.min("first_offset").alias("first_offset"),
        F.max("last_offset").alias("last_offset"),
        F.sum("out_of_order").alias("out_of_order"),
        count(KEY).alias("key_count"),
        top_key[KEY].alias("top_key"),
        coalesce(-top_key["rank"], lit(0)).alias("top_key_records"),
    )


def find_misrouted_keys(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find the keys with records outside their expected partition, which partition-local pairing would miss.

    ``never_meet`` marks keys whose movies and ratings have no partition in common.
    """
    records = Job(spark, data_dir, settings).records.filter(isnotnull(KEY))
    partition_counts = records.groupBy(KEY, *PARTITION_COLUMNS).agg(
        count_distinct("log_offset").alias("records")
    )
    expected_partition = home_partition(
        col(KEY).cast("binary"), settings.topics.partitions
    )

    def collect_partitions(side: str) -> Column:
        return sort_array(collect_list(when(col("side") == side, col("partition_no"))))

    key_partitions = (
        partition_counts.withColumn("home_partition", expected_partition)
        .groupBy(KEY, "home_partition")
        .agg(
            collect_partitions(MOVIE).alias("movie_partitions"),
            collect_partitions(RATING).alias("rating_partitions"),
            F.sum(
                when(col("partition_no") != col("home_partition"), col("records"))
            ).alias("stray_records"),
        )
    )
    has_both_sides = least(size("movie_partitions"), size("rating_partitions")) > 0
    is_disjoint = has_both_sides & ~arrays_overlap(
        "movie_partitions", "rating_partitions"
    )
    return key_partitions.filter("stray_records > 0").withColumn(
        "never_meet", is_disjoint
    )


def producer_quality(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count data quality issues by type for each side and producer, as named in the last ``producer`` header.

    ``prefilled`` counts movies that already have a rating, which pairing overwrites. ``id_mismatches`` counts
    ratings whose ``movie_id`` differs from their key; pairing uses the key.
    """
    records = Job(spark, data_dir, settings).records
    has_value = ~col("is_tombstone")
    id_mismatch = isnotnull(KEY) & ~col("movie_id").eqNullSafe(col(KEY))
    checks = {
        "null_keys": isnull(KEY),
        "tombstones": ~has_value,
        "late": is_late(settings.max_delay),
        "ahead": col("ts") > col("arrived_at"),
        "prefilled": has_value & isnotnull("rating"),
        "id_mismatches": has_value & (col("side") == RATING) & id_mismatch,
    }
    producer = coalesce(decode_utf8(last_header("producer")), lit("unknown"))
    flagged = (
        records.withColumns({"producer": producer, **checks})
        .select(*POSITION, "producer", *checks)
        .distinct()
    )
    counts = (count_if(name).alias(name) for name in checks)
    return flagged.groupBy("side", "producer").agg(count("*").alias("records"), *counts)


def find_near_miss_keys(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find waiting movies and ratings whose keys differ only in leading or trailing spaces or in ASCII case."""
    outcomes = pair(Job(spark, data_dir, settings).records).rows
    waiting = materialize(
        outcomes.filter(isnotnull("waiting")).select(
            KEY, "waiting.*", normalise_key(KEY).alias("folded")
        )
    )
    movies = waiting.filter(col("side") == MOVIE).select("folded", KEY, "title")
    ratings = waiting.filter(col("side") == RATING).select(
        "folded", col(KEY).alias("rating_key"), "score"
    )
    return movies.join(ratings, "folded").select(KEY, "rating_key", "title", "score")


def find_key_alias_groups(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Group the identifiers linked by ratings whose ``movie_id`` differs from their key, to plan a re-keying.

    Each group is a connected component, identified by its smallest member. Overwrites the table ``alias_groups``.
    """
    job = Job(spark, data_dir, settings)
    ratings = job.table("rating_records").filter(isnotnull("score"))
    edges = ratings.select(col(KEY).alias("a"), col("movie_id").alias("b")).filter(
        "a != '' and b != ''"
    )
    movies = job.table("movie_records").filter(isnotnull("title"))
    movie_nodes = movies.select(
        col(KEY).alias("node"), lit(True).alias("titled")
    ).distinct()

    workspace = create_workspace(spark, "components")
    try:
        members = connected_components(edges, workspace).join(
            movie_nodes, "node", "left"
        )
        groups = members.selectExpr(
            "node as member_id",
            "root as group_id",
            "size as group_size",
            "titled is not null as has_movie",
        )
        return job.save(groups, "alias_groups")
    finally:
        workspace.remove()
