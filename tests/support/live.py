"""Helpers for running streaming jobs on landing folders in the background and injecting failures."""

import time
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from reelgate.settings import FOLDERS, Settings
from reelgate.sinks.keyed import open_table
from reelgate.storage import Folder
from reelgate.streaming.runner import stop_gracefully


def live_settings(base_dir: Path, **overrides) -> Settings:
    low_latency = {
        "commit_interval": timedelta(milliseconds=20),
        "clock_skew": timedelta(0),
    }
    return Settings(
        **{
            "source": FOLDERS,
            "output": str(base_dir / "out"),
            **low_latency,
            **overrides,
        }
    )


@contextmanager
def running_job(
    spark: SparkSession, job: Callable, data_dir: str, settings: Settings
) -> Iterator[Callable[[], None]]:
    """Run a streaming job until the context exits, yielding a function that blocks until all input is processed."""
    with ThreadPoolExecutor(max_workers=1) as pool:
        future = pool.submit(job, spark, data_dir, settings)
        deadline = time.monotonic() + 120
        while not (queries := spark.streams.active):
            assert time.monotonic() < deadline, "the job did not start"
            if future.done():
                raise future.exception() or AssertionError("the job ended by itself")
            time.sleep(0.05)
        try:
            yield queries[0].processAllAvailable
        finally:
            stop_gracefully(queries[0])
        future.result()


def run_until_idle(
    spark: SparkSession, job: Callable, data_dir: str, settings: Settings
) -> None:
    with running_job(spark, job, data_dir, settings) as process_all_available:
        process_all_available()


def read_output_table(
    spark: SparkSession, settings: Settings, table_name: str
) -> DataFrame:
    return open_table(Folder(spark, settings.output) / table_name)


@contextmanager
def inject_failure_after(owner: type, method: str, calls: int) -> Iterator[None]:
    """Patch ``method`` to raise after completing ``calls`` calls, and assert that the block fails with that error."""
    original, results = getattr(owner, method), []

    def call_then_fail(*args, **kwargs):
        results.append(original(*args, **kwargs))
        if len(results) == calls:
            raise RuntimeError("staged crash")
        return results[-1]

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="staged crash"
    ):
        patch.setattr(owner, method, call_then_fail)
        yield


def simulate_executor_loss(spark: SparkSession) -> None:
    """Drop all shuffle output and cached blocks, as Spark does when executors are lost."""
    jsc = spark.sparkContext._jsc
    spark_env = jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in jsc.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)
