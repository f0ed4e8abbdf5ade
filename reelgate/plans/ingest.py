"""Jobs that turn raw topic records into typed tables, archives and samples."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    isnull,
    length,
    lit,
    shiftrightunsigned,
    when,
    xxhash64,
)

from reelgate.functions.clock import utc_day
from reelgate.functions.frames import frame_schema_id
from reelgate.functions.sides import side_to_name
from reelgate.job import Job
from reelgate.schemas import KEY, POSITION, TABLE_SCHEMAS, TOPIC_POSITION, VALUE_COLUMNS
from reelgate.settings import DEFAULTS, Settings
from reelgate.sinks.tables import insert_missing, read_output
from reelgate.sources.json_values import decode_json
from reelgate.sources.records import union_inputs, split_by_side
from reelgate.sources.wire import decode_wire
from reelgate.storage import cached
from reelgate.streaming.job import StreamJob


def decode_wire_records(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Decode the wire-format records of both topics, under any registered schema version, into the two typed tables.

    Undecodable records are handled by ``quarantine_wire_records``. The output directory can be used as the
    ``data_dir`` of other jobs.
    """
    job = Job(spark, data_dir, settings)
    decoded = decode_wire(
        job.table("wire_records").distinct(),
        job.table("registry_schemas"),
        settings.topics,
    )
    with cached(
        decoded.filter(isnull("reason")).drop("key_bytes", "value_bytes")
    ) as valid:
        records = _write_typed_tables(job, valid, "schema_id")
    with_topic = records.withColumn("topic", side_to_name(settings.topics))
    return with_topic.select(
        *TOPIC_POSITION, "ts", KEY, "is_tombstone", "schema_id", *VALUE_COLUMNS
    )


def quarantine_wire_records(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the records that cannot be decoded, with the failure reason.

    Overwrites the table ``quarantine``, which stores the full records so they can be repaired.
    """
    job = Job(spark, data_dir, settings)
    decoded = decode_wire(
        job.table("wire_records"), job.table("registry_schemas"), settings.topics
    )
    invalid = (
        decoded.filter(isnotnull("reason"))
        .select(*TABLE_SCHEMAS["wire_records"], "reason")
        .distinct()
    )
    return job.save(invalid, "quarantine").select(
        *TOPIC_POSITION, "value_bytes", "reason"
    )


def schema_usage(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report volume and first and last arrival time per topic and schema id. Unregistered ids have a null name."""
    job = Job(spark, data_dir, settings)
    frames = job.table("wire_records").select(
        *TOPIC_POSITION,
        "arrived_at",
        frame_schema_id(col("value_bytes")).alias("schema_id"),
        length("value_bytes").alias("size"),
    )
    usage = (
        frames.filter(isnotnull("schema_id"))
        .distinct()
        .groupBy("topic", "schema_id")
        .agg(
            count("*").alias("records"),
            F.sum("size").alias("total_bytes"),
            F.min("arrived_at").alias("first_seen"),
            F.max("arrived_at").alias("last_seen"),
        )
    )
    enriched = usage.join(job.table("registry_schemas"), "schema_id", "left")
    return enriched.select(
        "topic",
        "schema_id",
        "record_name",
        "records",
        "total_bytes",
        "first_seen",
        "last_seen",
    )


def parse_json_records(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Validate the JSON values of both topics and return each record's ``status``: ok, tombstone, invalid or malformed.

    Overwrites the two typed tables with the ok and tombstone records, and ``quarantine`` with the rest and their raw text.
    """
    job = Job(spark, data_dir, settings)
    with cached(
        decode_json(job.table("json_records").distinct(), settings.topics)
    ) as decoded:
        valid = _write_typed_tables(job, decoded.filter(isnull("reason")))
        invalid = job.save(
            decoded.filter(isnotnull("reason")).select(
                *TABLE_SCHEMAS["json_records"], "reason"
            ),
            "quarantine",
        )
    status = when(col("is_tombstone"), "tombstone").otherwise("ok")
    accepted = valid.withColumns(
        {"topic": side_to_name(settings.topics), "status": status}
    )
    rejected = invalid.filter(col("reason") != "unknown_topic").withColumnRenamed(
        "reason", "status"
    )
    return accepted.unionByName(rejected, allowMissingColumns=True).select(
        *TOPIC_POSITION, KEY, "status", *VALUE_COLUMNS
    )


def archive_inputs_stream(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Merge both input streams into the table ``archive``, partitioned by arrival day, storing each record exactly once.

    A duplicate may land at any later time. To avoid keeping every position in state indefinitely,
    each micro-batch is deduplicated against the archive's day partitions.
    """
    job = StreamJob(spark, data_dir, settings)
    archive = job.output / "archive"
    with job.feed(any_order=True, headers=True) as feed:
        columns = [
            *POSITION,
            KEY,
            *VALUE_COLUMNS,
            "is_tombstone",
            "ts",
            "arrived_at",
            "headers",
        ]
        records = feed.rows.select(*columns, utc_day("arrived_at").alias("arrival_day"))
        job.each_batch(
            feed,
            records,
            lambda batch, _: insert_missing(
                batch, archive, list(POSITION), "arrival_day"
            ),
        )
    return read_output(archive, records.schema)


def sample_by_key(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    fraction: float = 0.1,
    seed: int = 0,
) -> DataFrame:
    """Sample a fraction of the keys with all their records, so that a trial run pairs them exactly as production does.

    Keys are selected deterministically by hash. The sample overwrites the two typed tables in the output directory.
    """
    job = Job(spark, data_dir, settings)
    scaled_hash = shiftrightunsigned(xxhash64(lit(seed), KEY), 11) / 2**53
    sample = _write_typed_tables(
        job, job.records.filter(isnotnull(KEY) & (scaled_hash < fraction)).distinct()
    )
    return sample.select(*POSITION, KEY, "arrived_at")


def _write_typed_tables(job: Job, records: DataFrame, *extra_columns: str) -> DataFrame:
    """Write records using the names and schemas of the two input tables, and read them back."""
    return union_inputs(
        *(
            job.save(df, f"{name}.parquet")
            for name, df in split_by_side(records, *extra_columns).items()
        )
    )
