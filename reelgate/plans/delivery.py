"""Jobs that write to topics: load the two input topics and deliver results to the output topic.

Both persist the records they send to a landed log, by default the table ``topic_log``. Without a broker, that
log acts as the topic. If ``Settings.sink_options`` is set, the records are also sent to the broker.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, when

from reelgate.functions.frames import (
    MOVIE_SCHEMA,
    encode_movie_frame,
    encode_rating_frame,
)
from reelgate.functions.routing import home_partition
from reelgate.functions.sides import side_to_name
from reelgate.job import Job
from reelgate.operators.sequences import Sequences, latest, running_count
from reelgate.plans.streams import REPORTED, gate_outputs
from reelgate.schemas import (
    KEY,
    LOG_ORDER,
    MOVIE,
    POSITION,
    TABLE_SCHEMAS,
    TOPIC_POSITION,
)
from reelgate.settings import DEFAULTS, Settings, Topics
from reelgate.sinks.log import SOURCE_FIELDS
from reelgate.sinks.topics import wire_output_columns, send, make_batch_sender
from reelgate.sources.wire import decode_wire
from reelgate.streaming.job import StreamJob


def load_input_topics(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Encode all landed movies and ratings and send them to two new co-partitioned topics, preserving per-key order.

    A key maps to the same one of ``Topics.new_partitions`` on both topics, regardless of its source partition. The table
    ``input_frames`` lists the records by source position, with per-key sequence numbers. A rating without a movie id cannot
    be encoded and goes to ``rejects``. A rerun appends only new records to the log, but resends all records to a broker.
    """
    job = Job(spark, data_dir, settings)
    topics = settings.topics
    missing_movie_id = isnotnull("score") & isnull("movie_id")
    rejects = job.table("rating_records").filter(missing_movie_id).distinct()
    job.save(rejects.withColumn("reason", lit("missing_movie_id")), "rejects")

    frames = job.save(
        _encode_input_records(job.records.filter(~missing_movie_id), topics),
        "input_frames",
    )
    job.topic_log.append_missing(frames, col("topic"), topics.new_partitions)
    for topic in (topics.movies, topics.ratings) if settings.sends_to_topic else ():
        send(frames.filter(col("topic") == topic), LOG_ORDER, settings, topic)
    return frames.drop("side", "arrived_at")


def _encode_input_records(records: DataFrame, topics: Topics) -> DataFrame:
    """Deduplicate, number and encode the records. Relies on duplicates being adjacent in per-key order."""
    keyed = Sequences.of(records.filter(isnotnull(KEY)), ["side", KEY], LOG_ORDER)
    deduplicated = keyed.scan(previous=latest(keyed.place)).apply(
        lambda df: df.filter(~col("previous").eqNullSafe(keyed.place))
    )
    numbered = deduplicated.scan(earlier=running_count(lit(True))).rows
    movie_frame = encode_movie_frame(
        col("title"), col("rating"), topics.movie_schema_id
    )
    rating_frame = encode_rating_frame(
        col("movie_id"), col("score"), topics.rating_schema_id
    )
    key_bytes = col(KEY).cast("binary")
    return numbered.unionByName(
        records.filter(isnull(KEY)).distinct(), allowMissingColumns=True
    ).select(
        side_to_name(topics).alias("topic"),
        *POSITION,
        "ts",
        "arrived_at",
        "headers",
        key_bytes.alias("key_bytes"),
        when(col("is_tombstone"), None)
        .when(col("side") == MOVIE, movie_frame)
        .otherwise(rating_frame)
        .alias("value_bytes"),
        home_partition(key_bytes, topics.new_partitions).alias("out_partition"),
        (col("earlier") + 1).alias("key_seq"),
    )


def deliver_output_topic(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run the main job and append its results to the existing output topic, in pairing order within each key.

    The landed log is initialised from ``published_records`` and receives each result exactly once, even across restarts.
    Returns the appended records as read back from the log. ``is_latest`` marks each key's last record, which is
    the one a last-write-wins consumer retains.
    """
    job = StreamJob(spark, data_dir, settings)
    topics = settings.topics
    job.topic_log.begin_with(
        topics.output,
        job.table("published_records").withColumns(wire_output_columns(topics)),
    )
    send_batch = make_batch_sender(
        wire_output_columns(topics), settings, job.topic_log, job.stream_id
    )
    with job.feed(headers=True) as feed:
        job.append(
            feed,
            job.pair_stream(feed, REPORTED),
            {"rejects": gate_outputs(settings)["rejects"]},
            then=send_batch,
        )

    appended = job.topic_log.read().filter(
        (col("topic") == topics.output) & isnotnull("source_side")
    )
    # Join on the position, which is unique, to avoid skew from hot keys.
    last_offsets = appended.groupBy("topic", "partition_no", "key_bytes").agg(
        F.max("log_offset").alias("log_offset")
    )
    flagged = appended.join(
        last_offsets.select(*TOPIC_POSITION, lit(True).alias("last")),
        list(TOPIC_POSITION),
        "left",
    )
    return _decode_results(flagged, topics).select(
        KEY,
        "title",
        "rating",
        *(
            col(name).alias(alias)
            for name, alias in zip(SOURCE_FIELDS, POSITION, strict=True)
        ),
        "ts",
        "headers",
        col("partition_no").alias("out_partition"),
        col("log_offset").alias("out_offset"),
        isnotnull("last").alias("is_latest"),
    )


def _decode_results(log_records: DataFrame, topics: Topics) -> DataFrame:
    registry_entry = zip(
        TABLE_SCHEMAS["registry_schemas"],
        (topics.output_schema_id, "Movie", MOVIE_SCHEMA),
        strict=True,
    )
    columns = [lit(value).alias(name) for name, value in registry_entry]
    registry = log_records.sparkSession.range(1, numPartitions=1).select(columns)
    return decode_wire(log_records, registry, replace(topics, movies=topics.output))
