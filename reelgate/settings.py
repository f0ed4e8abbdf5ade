"""Deployment-specific job settings and TOML configuration loading."""

import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, field, fields
from datetime import timedelta
from pathlib import Path
from typing import Any

from reelgate.schemas import TABLE_SCHEMAS

REPLAY = "replay"
FOLDERS = "folders"
KAFKA = "kafka"

_TIME_UNITS = {"days", "hours", "minutes", "seconds", "milliseconds"}


@dataclass(frozen=True)
class Topics:
    """Names, partition counts and schema IDs for the two input topics and the output topic.

    The last three fields apply when input topics are repopulated from landed tables.
    """

    movies: str = "MOVIES"
    ratings: str = "RATINGS"
    output: str = "RATED_MOVIES"
    partitions: int = 12
    output_schema_id: int = 1
    new_partitions: int = 3
    movie_schema_id: int = 1
    rating_schema_id: int = 2


@dataclass(frozen=True)
class Stores:
    """Names of the two state stores that hold waiting records."""

    movies: str = "MOVIES-STORE"
    ratings: str = "RATINGS-STORE"


@dataclass(frozen=True)
class Settings:
    """Settings for a single job.

    :param inputs: input paths by table name. Unlisted tables default to ``<data_dir>/<name>.parquet``.
    :param output: root directory for the job's output tables. If unset, each run gets a new
        directory under ``spark.checkpoint.dir``.
    :param threshold: a pair is published if its score is strictly above this.
    :param strict: fail on a tombstone that arrives while the other side is waiting, instead of marking it rejected.
    :param wait_limit: TTL of a record waiting for a match. If unset, records never expire.
    :param max_delay: a record is late if it arrives more than this after its event time.
    :param sink_options: passed to Spark's Kafka sink. If these are set or the source is Kafka, jobs that
        encode their results also send them to the output topic.
    :param topic_log: directory of a file-based log that replaces the topics when there is no broker.
        The same jobs append their results to it exactly once.

    For streaming jobs:

    :param source: ``replay`` replays the landed tables in arrival order and exits. ``folders``
        watches the input paths for new files and ``kafka`` reads the topics; both run until stopped.
    :param job_name: query name used in Spark's logs and in the metrics table.
    :param checkpoint: checkpoint location for offsets and state; defaults to a directory in ``output``.
    :param start_from: a table of waiting records used as the initial state of a new checkpoint.
    :param commit_interval: micro-batch trigger interval.
    :param key_groups: number of groups that keys are bucketed into for stateful processing. Fixed on the first run.
    :param slice_length: length of the time slices a live job uses to spread a key's records across tasks.
        Slices with many records bypass the stateful operator. Zero saves a shuffle, but hot keys cannot be split.
    :param align: buffer each record until both inputs have passed its arrival time. Pairing is then
        independent of input rates, but an idle input blocks the output until a heartbeat arrives.
    :param clock_skew: how far out of arrival order a live input may be read. Timers and reordering are
        delayed by this much; records that reach reordering even later go to the ``late_records`` table.
    :param source_options: passed to Spark's file or Kafka source, e.g. to limit micro-batch size.
    """

    inputs: Mapping[str, str] = field(default_factory=dict)
    output: str | None = None
    topics: Topics = Topics()
    stores: Stores = Stores()

    threshold: int = 50
    strict: bool = False
    wait_limit: timedelta | None = None
    max_delay: timedelta = timedelta(hours=1)
    sink_options: Mapping[str, str] = field(default_factory=dict)
    topic_log: str | None = None

    source: str = REPLAY
    job_name: str | None = None
    checkpoint: str | None = None
    start_from: str | None = None
    commit_interval: timedelta = timedelta(seconds=1)
    key_groups: int | None = None
    slice_length: timedelta = timedelta(seconds=10)
    align: bool = False
    clock_skew: timedelta = timedelta(minutes=1)
    source_options: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if self.source not in (REPLAY, FOLDERS, KAFKA):
            raise ValueError(
                f"source must be {REPLAY}, {FOLDERS} or {KAFKA}, not {self.source!r}"
            )
        if self.source != REPLAY and not self.output:
            raise ValueError(
                "a live job needs an output folder, or it could not resume after a stop"
            )
        if unknown := sorted(set(self.inputs) - set(TABLE_SCHEMAS)):
            raise ValueError(f"unknown input tables: {', '.join(unknown)}")
        for name in (
            "wait_limit",
            "max_delay",
            "commit_interval",
            "slice_length",
            "clock_skew",
        ):
            if not isinstance(getattr(self, name), timedelta | None):
                raise ValueError(f"{name} must be a span, such as {{hours = 72}}")
        if self.key_groups is not None and self.key_groups < 1:
            raise ValueError("key_groups must be at least 1")

    @property
    def sends_to_topic(self) -> bool:
        return self.source == KAFKA or bool(self.sink_options)


DEFAULTS = Settings()


@dataclass(frozen=True)
class Configuration:
    """A parsed configuration file: settings, ``[spark]`` properties and job-specific ``[arguments]``."""

    settings: Settings = DEFAULTS
    spark: Mapping[str, Any] = field(default_factory=dict)
    arguments: Mapping[str, Any] = field(default_factory=dict)


def load_configuration(path: str | Path | None, **overrides: Any) -> Configuration:
    """Read a TOML file whose top-level keys are ``Settings`` fields. Durations are written as ``{hours = 72}``."""
    config = (
        tomllib.loads(Path(path).read_text(encoding="utf-8")) if path else {}
    ) | overrides
    spark_conf = config.pop("spark", {})
    arguments = config.pop("arguments", {})
    if unknown := sorted(set(config) - {setting.name for setting in fields(Settings)}):
        raise ValueError(f"unknown settings: {', '.join(unknown)}")
    sections = {
        "topics": Topics(**config.pop("topics", {})),
        "stores": Stores(**config.pop("stores", {})),
    }
    return Configuration(
        Settings(**_parse_durations(config), **sections),
        spark_conf,
        _parse_durations(arguments),
    )


def _parse_durations(config: Mapping[str, Any]) -> dict[str, Any]:
    def is_duration(value: Any) -> bool:
        return isinstance(value, dict) and bool(value) and set(value) <= _TIME_UNITS

    return {
        name: timedelta(**value) if is_duration(value) else value
        for name, value in config.items()
    }
