"""Spark session creation and configuration."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from typing import Any

from pyspark.sql import SparkSession

_SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.ui.enabled": "false",
    # A stateful processor makes one call per updated state entry, and Unix domain sockets have lower latency.
    "spark.python.unix.domain.socket.enabled": "true",
    # Capturing the Python call site of every column would dominate plan construction time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str, properties: Mapping[str, Any] | None = None
) -> SparkSession:
    """Get or create a Spark session for the CLI. The jobs also work in any other session."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**_SPARK_CONF, **(properties or {})})
        .getOrCreate()
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def override_conf(spark: SparkSession, properties: Mapping[str, str]) -> Iterator[None]:
    """Temporarily set Spark properties, restoring the previous values on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in properties}
    try:
        for name, value in properties.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
