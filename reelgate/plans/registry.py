"""Ingestion driven by the schema registry, supporting any record type and late-registered schema versions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    inline,
    isnotnull,
    isnull,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.types import StructType

from reelgate.functions.avro_records import LEAVES_TYPE, column_names, decode_record
from reelgate.functions.avro_types import record_type
from reelgate.functions.clock import from_epoch_micros
from reelgate.functions.frames import frame_body, frame_schema_id
from reelgate.job import Job
from reelgate.schemas import (
    HEADERS,
    KEY,
    MOVIE_FIELDS,
    RATING_FIELDS,
    TABLE_SCHEMAS,
    TOPIC_POSITION,
    VALUE_COLUMNS,
    to_ddl,
)
from reelgate.settings import DEFAULTS, FOLDERS, REPLAY, Settings
from reelgate.sinks.keyed import DELETED_COLUMN
from reelgate.sinks.tables import BatchLog, read_output, overwrite_table
from reelgate.sources.wire import decode_wire
from reelgate.storage import cached, materialize, create_workspace
from reelgate.streaming.job import StreamJob

_WIRE = TABLE_SCHEMAS["wire_records"]
_REGISTRY = TABLE_SCHEMAS["registry_schemas"]
_ENVELOPE_SCHEMA = {
    name: _WIRE[name] for name in (*TOPIC_POSITION, "ts", "arrived_at", *HEADERS)
}
_DECODED_SCHEMA = {
    KEY: "string",
    "is_tombstone": "boolean",
    "schema_id": "bigint",
    **MOVIE_FIELDS,
    **RATING_FIELDS,
}


def decode_any_record(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Decode and write all fields of any registered record type on any topic; a new type only needs a registry entry.

    Each schema in use gets a ``typed/schema_<id>`` table with its fields as columns; field names that collide with
    an envelope column get a trailing underscore. The returned ``fields`` table covers all schemas, with one row per
    leaf value. Undecodable records go to ``quarantine`` in full, with a reason. Tombstones have no payload and are skipped.
    """
    job = Job(spark, data_dir, settings)
    temp_dir = create_workspace(spark, "frames")
    registry = job.table("registry_schemas")
    value = col("value_bytes")
    frames = job.table("wire_records").filter(value.isNotNull()).distinct()
    frames = frames.withColumn("schema_id", frame_schema_id(value))
    entries = registry.select(
        "schema_id", "record_name", col("schema_id").alias("entry")
    )
    try:
        # Partition by registry entry so that each schema's pass scans only its own records.
        frames = overwrite_table(
            frames.join(entries, "schema_id", "left"), temp_dir / "frames", "entry"
        )
        used_schemas = registry.join(
            frames.select(col("entry").alias("schema_id")).distinct(),
            "schema_id",
            "semi",
        )
        types = {
            entry.schema_id: record_type(entry.schema_text)
            for entry in used_schemas.collect()
        }
        supported_types = {
            schema_id: avro_type for schema_id, avro_type in types.items() if avro_type
        }
        for schema_id, avro_type in supported_types.items():
            records = frames.filter(col("entry") == schema_id).withColumn(
                "read", decode_record(frame_body(value), avro_type)
            )
            records = records.withColumn(
                "value_bytes", when(~col("read.intact"), value)
            ).select("*", "read.*")
            records = materialize(
                records.drop("entry", "read"),
                temp_dir / "decoded" / f"entry={schema_id}",
            )
            typed = records.filter("intact").select(
                *_ENVELOPE_SCHEMA, "key_bytes", "value.*"
            )
            job.save(
                typed.toDF(*column_names(typed.columns)), f"typed/schema_{schema_id}"
            )

        common_schema = (
            StructType([*frames.schema])
            .add("intact", "boolean")
            .add("leaves", LEAVES_TYPE)
        )
        decoded = read_output(temp_dir / "decoded", common_schema)
        error_reason = when(isnull("schema_id"), "bad_frame").when(
            isnull("entry"), "unknown_schema"
        )
        skipped = frames.filter(
            isnull("entry")
            | col("entry").isin(list(types.keys() - supported_types.keys()))
        )
        undecodable = skipped.select(
            *_WIRE, error_reason.otherwise("wrong_schema").alias("reason")
        )
        job.save(
            undecodable.union(
                decoded.filter("not intact").select(*_WIRE, lit("bad_body"))
            ),
            "quarantine",
        )
        return job.save(
            decoded.select(
                *TOPIC_POSITION, "schema_id", "record_name", inline("leaves")
            ),
            "fields",
        )
    finally:
        temp_dir.remove()


def schema_rollout_stream(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    registrations: DataFrame | None = None,
) -> DataFrame:
    """Decode both topics during a schema rollout, reprocessing quarantined records when their schema is registered.

    The registry is read as a second, file-based stream, so an entry takes effect even if no record follows it.
    Decoded records are appended to ``records`` exactly once. The rest are stored in full in the keyed table
    ``quarantine`` and released if their schema arrives and decodes them. Returns each record's ``outcome``: direct,
    released or quarantined.

    :param registrations: for a replay, the registry entries with their registration time in ``arrived_at``.
        Entries without a timestamp (by default, all of them) are available from the start.
    """
    job = StreamJob(spark, data_dir, settings)
    tables = _RolloutTables(job)

    def union_inputs(raw: DataFrame, entries: DataFrame) -> DataFrame:
        # Only the file source can redeliver a row in a later micro-batch.
        raw = (
            raw.dropDuplicates(list(TOPIC_POSITION))
            if settings.source == FOLDERS
            else raw
        )
        return raw.unionByName(entries.select(*_REGISTRY), allowMissingColumns=True)

    replay_options = (
        _registry_replay_options(job, registrations)
        if settings.source == REPLAY
        else {}
    )
    with job.feed(
        ["wire_records", "registry_schemas"],
        union_inputs,
        order_by=None,
        headers=True,
        **replay_options,
    ) as feed:
        job.each_batch(feed, feed.rows, tables.take)
    return tables.outcomes().select(
        *TOPIC_POSITION, "ts", "outcome", "reason", KEY, "schema_id", *VALUE_COLUMNS
    )


def _registry_replay_options(job: StreamJob, registrations: DataFrame | None) -> dict:
    """Build options that start a new replay step at each schema registration."""
    if registrations is None:
        registrations = job.table("registry_schemas").withColumn(
            "arrived_at", lit(None).cast("timestamp")
        )
    timestamps = (
        registrations.select(unix_micros("arrived_at")).dropna().distinct().collect()
    )
    start_micros = (
        job.table("wire_records").agg(unix_micros(F.min("arrived_at"))).first()[0] or 0
    )
    arrival = coalesce("arrived_at", timestamp_micros(lit(start_micros)))
    # Reruns detect new rows by offset, so use the schema ID as the registry entry's offset.
    entries = registrations.select(
        *_REGISTRY, arrival.alias("arrived_at"), col("schema_id").alias("log_offset")
    )
    return {
        "given": {"registry_schemas": entries},
        "pauses": [from_epoch_micros(micros) for (micros,) in timestamps],
    }


class _RolloutTables:
    """The three output tables of a rollout. Registry entries arrive in the micro-batch, so retries are deterministic."""

    def __init__(self, job: StreamJob):
        self._job = job
        self._schemas = BatchLog(job.output / "schemas")
        self._records = BatchLog(job.output / "records")
        self._typed = StructType.fromDDL(
            to_ddl({**_ENVELOPE_SCHEMA, **_DECODED_SCHEMA, "outcome": "string"})
        )
        quarantine_schema = StructType.fromDDL(to_ddl({**_WIRE, "reason": "string"}))
        self._quarantine = job.keyed_table(
            "quarantine", quarantine_schema, list(TOPIC_POSITION)
        )

    def take(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            entries = batch.filter(isnotnull("schema_id")).select(*_REGISTRY)
            self._schemas.append(self._job.stream_id, batch_id, entries)
            registry = self._schemas.read(entries.schema).dropDuplicates(["schema_id"])

            to_decode = (
                batch.filter(isnull("schema_id"))
                .select(*_WIRE)
                .distinct()
                .withColumn("outcome", lit("direct"))
            )
            if not entries.isEmpty():
                to_decode = to_decode.unionByName(
                    self._waiting_for(entries).withColumn("outcome", lit("released"))
                )
            with cached(
                decode_wire(to_decode, registry, self._job.settings.topics)
            ) as decoded:
                is_valid = isnull("reason")
                # Append before merging: a crash in between leaves released records in quarantine for the retry.
                self._records.append(
                    self._job.stream_id,
                    batch_id,
                    decoded.filter(is_valid).select(self._typed.names),
                )
                changes = decoded.filter(~is_valid | (col("outcome") == "released"))
                self._quarantine.merge(
                    batch_id,
                    changes.select(*_WIRE, "reason", is_valid.alias(DELETED_COLUMN)),
                )

    def _waiting_for(self, entries: DataFrame) -> DataFrame:
        pending = self._quarantine.read().filter(col("reason") == "unknown_schema")
        return pending.join(
            entries, frame_schema_id(col("value_bytes")) == col("schema_id"), "semi"
        ).select(*_WIRE)

    def outcomes(self) -> DataFrame:
        quarantined = self._quarantine.read().withColumn("outcome", lit("quarantined"))
        return self._records.read(self._typed).unionByName(
            quarantined, allowMissingColumns=True
        )
