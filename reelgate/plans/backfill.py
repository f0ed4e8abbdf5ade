"""Batch jobs that publish rated movies from the landed history."""

from collections.abc import Sequence
from datetime import UTC, datetime
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, isnotnull, isnull, lit, struct, when
from pyspark.sql.types import StructType

from reelgate.effects import REJECTED
from reelgate.functions.clock import utc_day
from reelgate.functions.routing import home_partition
from reelgate.functions.sides import side_to_name
from reelgate.functions.text import last_header
from reelgate.job import Job
from reelgate.operators.extremes import first_per_group
from reelgate.operators.pairing import (
    RATED_COLUMNS,
    is_publishable,
    rated_movies,
    rejected_tombstones,
)
from reelgate.operators.sequences import Sequences, running_max, running_count
from reelgate.schemas import (
    ARRIVAL_ORDER,
    EVENT_ORDER,
    KEY,
    POSITION,
    WAITING_SCHEMA,
    to_ddl,
)
from reelgate.settings import DEFAULTS, Settings
from reelgate.sinks.keyed import DELETED_COLUMN, KeyedTable
from reelgate.sinks.tables import BatchLog
from reelgate.sinks.topics import wire_output_columns, send, to_topic_records
from reelgate.sources.wire import decode_wire
from reelgate.storage import cached

LOAD_BOUNDARIES = (datetime(2024, 3, 11, tzinfo=UTC), datetime(2024, 3, 21, tzinfo=UTC))


def rated_movies_batch(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish the full landed history in one run, producing the same pairs as the streaming job.

    Overwrites the ``rated_movies`` table, partitioned by arrival day, and the ``rejects`` table.
    """
    job = Job(spark, data_dir, settings)
    outcomes_df = job.pair(job.records).rows
    output_df = outcomes_df.filter(
        is_publishable(settings.threshold) | (col("effect") == REJECTED)
    )
    with cached(output_df.drop("is_last", "waiting", "movie_id")) as cached_df:
        job.save(rejected_tombstones(cached_df), "rejects")
        rated_df = rated_movies(
            cached_df,
            settings.threshold,
            "headers",
            utc_day("arrived_at").alias("arrival_day"),
        )
        return job.save(
            rated_df.hint("rebalance", "arrival_day"), "rated_movies", "arrival_day"
        )


def rated_movies_wire_batch(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Backfill from raw topic bytes, producing the same encoded records as the wire-format streaming job.

    Undecodable records are left to ``quarantine_wire_records``. Overwrites the ``rated_movies`` table.
    """
    job = Job(spark, data_dir, settings)
    decoded_df = decode_wire(
        job.table("wire_records"), job.table("registry_schemas"), settings.topics
    )
    outcomes_df = job.pair(
        decoded_df.filter(isnull("reason")), sized_like=decoded_df
    ).rows
    return job.save(
        outcomes_df.transform(to_topic_records(settings.threshold, settings.topics)),
        "rated_movies",
    )


def rated_movies_event_time(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish the history paired in event-time order, so that delivery delays do not affect the pairs.

    Overwrites the ``rated_movies`` table.
    """
    job = Job(spark, data_dir, settings)
    outcomes_df = job.pair(job.records, order=EVENT_ORDER).rows
    return job.save(rated_movies(outcomes_df, settings.threshold), "rated_movies")


def rated_movies_log_replay(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish the results of a consumer that replays both topics from the start, one partition at a time.

    Such a consumer reads each log in offset order and always takes the next record from the log with the
    earlier timestamp. This is equivalent to sorting by ``log_clock``, the running maximum event time of each
    log. Records in different partitions never pair, even with equal keys. Overwrites the ``rated_movies`` table.
    """
    job = Job(spark, data_dir, settings)
    logs = Sequences.of(job.records, ["side", "partition_no"], ["log_offset"]).scan(
        before=running_max(col("ts"))
    )
    log_clock_df = logs.rows.select(
        *job.records.columns, greatest("before", "ts").alias("log_clock")
    )
    outcomes = job.pair(
        log_clock_df,
        keys=["partition_no", KEY],
        order=["log_clock", "side", "log_offset"],
        sized_like=job.records,
    )
    return job.save(rated_movies(outcomes.rows, settings.threshold), "rated_movies")


def rated_movies_retry_safe(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return rated movies after deduplicating producer retries, so a retry cannot consume another record's match.

    A retry has the same side, key and last ``msg-id`` header as an earlier record, with no time limit.
    """
    job = Job(spark, data_dir, settings)
    messages_df = job.records.filter(isnotnull(KEY)).select(
        KEY,
        *ARRIVAL_ORDER,
        "ts",
        "is_tombstone",
        "title",
        "score",
        last_header("msg-id").alias("message_id"),
    )
    # Identify records without a message ID by partition and offset, so each counts as a distinct message.
    keyed_df = messages_df.withColumn(
        "alone", when(isnull("message_id"), struct("partition_no", "log_offset"))
    )
    deduplicated_df = first_per_group(
        keyed_df, ["message_id", KEY, "side", "alone"], ARRIVAL_ORDER
    )
    return rated_movies(
        job.pair(deduplicated_df, sized_like=job.records).rows, settings.threshold
    )


def rated_movies_incremental(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    cuts: Sequence[datetime] = LOAD_BOUNDARIES,
) -> DataFrame:
    """Publish in incremental loads, split at the arrival times in ``cuts``, carrying waiting records forward.

    Each load appends to ``rated_movies`` and then commits by merging into the keyed ``waiting`` table.
    Committed loads are skipped, and an interrupted load is retried from the same state. The ``carried`` column
    marks pairs whose waiting record came from an earlier load. After the scheduled loads, each run processes any
    newly landed records as one additional load. Schedulers that supply one load at a time should call ``run_load``.
    """
    job = Job(spark, data_dir, settings)
    records_df = job.records
    last_committed = _waiting_table(job).version
    if last_committed > 0:
        records_df = records_df.join(
            _read_loaded_positions(job).filter(col("load_no") <= last_committed),
            list(POSITION),
            "anti",
        )
    for load_no, (start, end) in enumerate(pairwise([None, *cuts, None]), start=1):
        run_load(
            job,
            load_no,
            records_df.filter(
                _arrived_between(None if load_no == last_committed + 1 else start, end)
            ),
        )
    if last_committed > len(cuts) and not records_df.isEmpty():
        run_load(job, last_committed + 1, records_df)
    rated_log = BatchLog(job.output / "rated_movies")
    return rated_log.read(
        job.records.select(*RATED_COLUMNS)
        .schema.add("load_no", "integer")
        .add("carried", "boolean")
    )


def run_load(job: Job, load_no: int, records_df: DataFrame) -> None:
    """Pair one load against the waiting records.

    The load's record positions are first appended to the ``loaded`` table, so a retry processes only those records.
    """
    state_table = _waiting_table(job)
    loaded_log = BatchLog(job.output / "loaded")
    load_no_col = lit(load_no).alias("load_no")
    if load_no <= state_table.version:
        return
    if loaded_log.has("load", load_no):
        records_df = records_df.join(
            _read_loaded_positions(job).filter(col("load_no") == load_no),
            list(POSITION),
            "semi",
        )
    else:
        loaded_log.append("load", load_no, records_df.select(*POSITION, load_no_col))
    threshold = job.settings.threshold
    state_df = state_table.read().withColumns(
        {"is_tombstone": lit(False), "carried": lit(True)}
    )
    new_df = records_df.select(
        *WAITING_SCHEMA, "is_tombstone", lit(False).alias("carried")
    )
    outcomes_df = job.pair(
        state_df.unionByName(new_df), [*WAITING_SCHEMA, "carried"]
    ).rows
    # Records from the state are reprocessed, and match a preceding record only if a late-landed one arrived earlier.
    is_affected = ~col("carried") | isnotnull("met")
    with cached(
        outcomes_df.filter(is_affected & (col("is_last") | is_publishable(threshold)))
    ) as changes_df:
        rated_df = rated_movies(changes_df, threshold, load_no_col, "met.carried")
        BatchLog(job.output / "rated_movies").append("load", load_no, rated_df)
        state_cols = (f"waiting.{name}" for name in WAITING_SCHEMA if name != KEY)
        state_table.merge(
            load_no,
            changes_df.filter("is_last").select(
                KEY, *state_cols, isnull("waiting").alias(DELETED_COLUMN)
            ),
        )


def _waiting_table(job: Job) -> KeyedTable:
    return KeyedTable(
        job.output / "waiting", StructType.fromDDL(to_ddl(WAITING_SCHEMA)), [KEY]
    )


def _read_loaded_positions(job: Job) -> DataFrame:
    columns = {name: WAITING_SCHEMA[name] for name in POSITION} | {"load_no": "int"}
    return BatchLog(job.output / "loaded").read(StructType.fromDDL(to_ddl(columns)))


def _arrived_between(start: datetime | None, end: datetime | None) -> Column:
    arrived_at = col("arrived_at")
    return (lit(True) if start is None else arrived_at >= start) & (
        lit(True) if end is None else arrived_at < end
    )


def publish_rated_frames(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Prepare a backfill for the output topic: encode records, route them by key and add per-key sequence numbers.

    Overwrites the ``rated_frames`` table, which also includes the headers and is partitioned by output partition.
    Reading a partition's files in name order yields each key's records in order. The records are also sent
    if ``Settings.sink_options`` or ``Settings.topic_log`` is set.
    """
    job = Job(spark, data_dir, settings)
    published = job.pair(job.records).apply(
        lambda df: df.filter(is_publishable(settings.threshold))
    )
    numbered_df = published.scan(earlier=running_count(lit(True))).rows
    rated_df = rated_movies(
        numbered_df,
        settings.threshold,
        "headers",
        "arrived_at",
        (col("earlier") + 1).alias("key_seq"),
    )
    frames_df = rated_df.withColumns(wire_output_columns(settings.topics)).select(
        *POSITION,
        "ts",
        "key_bytes",
        "value_bytes",
        home_partition(col("key_bytes"), settings.topics.partitions).alias(
            "out_partition"
        ),
        "key_seq",
        "headers",
        "arrived_at",
    )
    with cached(frames_df):
        sorted_df = frames_df.orderBy("out_partition", "key_bytes", "key_seq")
        saved_df = job.save(sorted_df, "rated_frames", "out_partition")
    if settings.topic_log:
        job.topic_log.append_missing(
            saved_df, lit(settings.topics.output), settings.topics.partitions
        )
    if settings.sends_to_topic:
        send(
            saved_df.withColumn("topic", side_to_name(settings.topics)),
            ["key_seq"],
            settings,
        )
    return saved_df.drop("headers", "arrived_at")
