"""Restart, recovery, migration and state inspection for the streaming job."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, lit, when
from pyspark.sql.types import StructType

from reelgate.effects import PER_RECORD_EFFECTS, REJECTED
from reelgate.functions.sides import side_to_name
from reelgate.job import Job
from reelgate.operators.pairing import get_waiting_records, is_publishable
from reelgate.plans.streams import REPORTED, gate_outputs
from reelgate.schemas import (
    KEY,
    MOVIE,
    OPTIONAL_FIELDS,
    POSITION,
    RATING,
    TABLE_SCHEMAS,
    VALUE_COLUMNS,
    WAITING_SCHEMA,
    to_ddl,
)
from reelgate.settings import DEFAULTS, REPLAY, Settings
from reelgate.sinks.keyed import KeyedTable, open_table
from reelgate.sinks.tables import BatchLog
from reelgate.sources.changelog import (
    STATE_WRITE_EFFECTS,
    to_changelog,
    materialize_changelog,
)
from reelgate.sources.offsets import (
    PARTITION_COLUMNS,
    is_unread,
    get_next_offsets,
    get_latest_commits,
    filter_unread_records,
)
from reelgate.storage import Folder, cached
from reelgate.streaming.job import StreamJob
from reelgate.streaming.pairing import read_waiting_records

RESTART_TIMES = (datetime(2024, 3, 11, tzinfo=UTC), datetime(2024, 3, 21, tzinfo=UTC))
CUTOVER_TIME = datetime(2024, 3, 21, tzinfo=UTC)


def rated_movies_restart(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    stops: Sequence[datetime] = RESTART_TIMES,
) -> DataFrame:
    """Replay the history in several runs, each resuming from the previous run's checkpoint and output.

    The job stops at each arrival time in ``stops``. Restarts do not affect the pairs; ``run_no``
    identifies the run that published each one.
    """
    if settings.source != REPLAY:
        raise ValueError(
            "only a replay can stop at given instants; a live job resumes whenever it is started again"
        )
    job = StreamJob(spark, data_dir, settings)
    with job.feed(pauses=stops) as feed:
        outcomes = job.pair_stream(feed, REPORTED)
        for run_no, stop_time in enumerate([*stops, None], start=1):
            rated = job.append(
                feed,
                outcomes,
                gate_outputs(settings, lit(run_no).alias("run_no")),
                until=stop_time,
            )
    return rated


def rated_movies_state_recovery(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Restore both state stores from their changelog, then pair new records against them.

    Restoring publishes nothing, even for a key present in both stores; that key's next pair clears both entries.
    ``restored`` indicates whether the matched record came from the changelog.
    """
    job = StreamJob(spark, data_dir, settings)
    state = materialize_changelog(
        job.table("store_changelog"), settings.stores
    ).withColumn("restored", lit(True))
    with job.feed() as feed:
        outcomes = job.pair_stream(
            feed, REPORTED, feed.rows.withColumn("restored", lit(False)), waiting=state
        )
        return job.append(feed, outcomes, gate_outputs(settings, "met.restored"))


def rated_movies_from_offsets(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    group: str = "rating-gate",
) -> DataFrame:
    """Resume from a consumer group's committed offsets, or from the earliest offset where none is committed.

    Alongside its results, each micro-batch appends its state store writes to the ``changelog`` table and its next
    offsets to ``positions``. A restart resumes from the checkpoint and ignores the group's offsets. If the checkpoint
    is lost, the job resumes from ``positions`` and restores the state as of those offsets.
    """
    job = StreamJob(spark, data_dir, settings)
    topics = settings.topics
    stores = settings.stores
    starting_offsets = _get_starting_offsets(job, group)
    outputs = {
        **gate_outputs(settings),
        "changelog": lambda outcomes: to_changelog(outcomes, stores),
        "positions": lambda outcomes: get_next_offsets(outcomes, topics),
    }
    with job.feed() as feed:
        records = filter_unread_records(feed.rows, starting_offsets, topics)
        outcomes = job.pair_stream(
            feed,
            PER_RECORD_EFFECTS,
            records,
            waiting=_restore_state_at_offsets(job, starting_offsets),
        )
        return job.append(feed, outcomes, outputs)


def _restore_state_at_offsets(job: StreamJob, offsets: DataFrame) -> DataFrame | None:
    """Apply the job's changelog up to ``offsets`` on top of its initial state. Return None if it has no changelog."""
    settings = job.settings
    changelog_dir = job.output / "changelog"
    if not changelog_dir.names():
        return None
    writes = BatchLog(changelog_dir).read(
        StructType.fromDDL(
            to_ddl(
                TABLE_SCHEMAS["store_changelog"] | OPTIONAL_FIELDS["store_changelog"]
            )
        )
    )
    writes = (
        writes.withColumn("topic", side_to_name(settings.topics))
        .join(offsets, PARTITION_COLUMNS)
        .filter(~is_unread())
    )
    if settings.start_from:
        initial_state = open_table(Folder(job.spark, settings.start_from)).withColumn(
            "store", side_to_name(settings.stores)
        )
        writes = writes.unionByName(initial_state, allowMissingColumns=True)
    return materialize_changelog(writes, settings.stores).select(*WAITING_SCHEMA)


def _get_starting_offsets(job: StreamJob, group: str) -> DataFrame:
    """Return the starting offsets, persisted in the checkpoint so a retried micro-batch skips the same records."""
    commits = job.table("committed_offsets").filter(col("group_name") == group)
    committed = get_latest_commits(commits).drop("group_name")
    offsets_table = KeyedTable(
        job.checkpoint / "starting-positions", committed.schema, PARTITION_COLUMNS
    )
    saved = (
        BatchLog(job.output / "positions")
        .read(committed.schema)
        .withColumnRenamed("next_offset", "saved")
    )
    by_partition = committed.unionByName(saved, allowMissingColumns=True).groupBy(
        *PARTITION_COLUMNS
    )
    offsets_table.replace(
        0,
        by_partition.agg(
            coalesce(F.max("saved"), F.max("next_offset")).alias("next_offset")
        ),
    )
    return offsets_table.read()


def rated_movies_cutover(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    cut: datetime = CUTOVER_TIME,
) -> DataFrame:
    """Backfill records that arrived before ``cut`` in one batch, then stream the rest from the resulting state.

    Both phases write to the same tables. Once the ``waiting`` table exists, a restart skips the backfill.
    """
    job = StreamJob(spark, data_dir, settings)
    history = job.records.filter(col("arrived_at") < cut).drop("headers")
    waiting_table = KeyedTable(
        job.output / "waiting", history.select(*WAITING_SCHEMA).schema, [KEY]
    )
    if waiting_table.version < 0:
        output_filter = (
            is_publishable(settings.threshold)
            | (col("effect") == REJECTED)
            | isnotnull("waiting")
        )
        with cached(
            job.pair(history, WAITING_SCHEMA).rows.filter(output_filter)
        ) as outcomes:
            for table, transform in gate_outputs(
                settings, lit("backfill").alias("phase")
            ).items():
                BatchLog(job.output / table).append("backfill", 0, transform(outcomes))
            waiting_table.replace(0, get_waiting_records(outcomes))
    with job.feed(since=cut) as feed:
        outcomes = job.pair_stream(feed, REPORTED, waiting=waiting_table.read())
        return job.append(
            feed, outcomes, gate_outputs(settings, lit("stream").alias("phase"))
        )


def waiting_records_from_state(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run the streaming job until it stops, then return the waiting records from its checkpointed state."""
    job = StreamJob(spark, data_dir, settings)
    with job.feed() as feed:
        job.append(feed, job.pair_stream(feed, REPORTED), gate_outputs(settings))
    waiting = read_waiting_records(job.checkpoint, settings.stores)
    return waiting.select(
        KEY, side_to_name(settings.stores).alias("store"), *VALUE_COLUMNS
    )


def export_state(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Export the waiting records from an existing checkpoint without running the job or changing its state.

    Overwrites the ``waiting`` table. A new checkpoint with different partitions or key groups can ``start_from`` it.
    """
    job = StreamJob(spark, data_dir, settings)
    if not job.checkpoint.exists():
        raise FileNotFoundError(f"there is no checkpoint at {job.checkpoint.path}")
    return job.save(read_waiting_records(job.checkpoint, settings.stores), "waiting")


def state_changelog_stream(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Emit every write to the two state stores as a change feed, so they can be rebuilt elsewhere.

    Appends to the ``changelog`` table in the same micro-batch that updates the state. The table holds
    full records, and each key's writes are ordered by ``written_in``, ``arrived_at``, side, partition and
    offset. Other jobs can use it as their ``store_changelog`` input.
    """
    if settings.wait_limit is not None:
        raise ValueError(
            "the change feed holds the writes of records, so it cannot show expiry"
        )
    job = StreamJob(spark, data_dir, settings)
    with job.feed() as feed:
        outputs = {
            "changelog": lambda outcomes: to_changelog(outcomes, settings.stores)
        }
        writes = job.append(feed, job.pair_stream(feed, STATE_WRITE_EFFECTS), outputs)
        return writes.select("store", "op", KEY, *POSITION, "title", "score")


def compact_changelog(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compact the state store changelog into a snapshot of the records still waiting.

    ``writes`` counts the key's records in that store's changelog, and ``in_both`` flags keys present in
    both stores. Overwrites the ``waiting`` table, which a streaming job can ``start_from``.
    """
    job = Job(spark, data_dir, settings)
    state = materialize_changelog(
        job.table("store_changelog").distinct(), settings.stores
    )
    snapshot = state.withColumn("in_both", count("*").over(Window.partitionBy(KEY)) > 1)
    return job.save(snapshot, "waiting").select(
        "store", KEY, *VALUE_COLUMNS, "ts", "writes", "in_both"
    )


def find_keys_in_both_stores(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find keys an earlier run left with both a movie and a rating waiting, and flag scores above the threshold.

    A consumer that pairs within partitions never matches misrouted records. Recovery does not publish
    them either, and the key's next pair clears both entries, so they must be reconciled before then.
    """
    state = materialize_changelog(
        Job(spark, data_dir, settings).table("store_changelog"), settings.stores
    )

    def get_side_value(side: str, col_name: str) -> Column:
        return F.max(when(col("side") == side, col(col_name)))

    state_by_key = state.groupBy(KEY).agg(
        get_side_value(MOVIE, "title").alias("title"),
        get_side_value(RATING, "score").alias("score"),
        get_side_value(MOVIE, "partition_no").alias("movie_partition"),
        get_side_value(RATING, "partition_no").alias("rating_partition"),
        F.max("arrived_at").alias("stranded_since"),
    )
    in_both_stores = state_by_key.filter(isnotnull("title") & isnotnull("score"))
    return in_both_stores.withColumn("would_pass", col("score") > settings.threshold)
