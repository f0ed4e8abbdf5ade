"""Start a streaming query with durable state, await its completion and stop it gracefully."""

import threading
import time
from concurrent.futures import ThreadPoolExecutor, wait
from datetime import timedelta

from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from reelgate.session import override_conf
from reelgate.streaming.feeds import Feed
from reelgate.streaming.metrics import ProgressLog

_REPORT_INTERVAL_SECONDS = 5
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Upload only the micro-batch's writes on commit; snapshots are taken in the background.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Each input row of a stateful operator holds a whole bundle of records, so a few rows fill an Arrow batch.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(8 * 2**20),
    # A state store scan may stop early after a few hundred entries.
    "spark.sql.execution.arrow.transformWithStateInPySpark.maxStateRecordsPerBatch": "256",
    "spark.sql.streaming.multipleWatermarkPolicy": "min",
    "spark.sql.streaming.noDataMicroBatches.enabled": "true",
}
# A query copies the session config at startup, so jobs in different threads must start one at a time.
_query_start_lock = threading.Lock()


class JobInterruptedError(RuntimeError):
    """Raised when a job over landed tables is stopped before the end of its input. It resumes on restart."""


def run_query(
    writer: DataStreamWriter,
    feed: Feed,
    commit_interval: timedelta,
    progress: ProgressLog,
) -> None:
    """Run the query until a bounded feed is exhausted or, for a live feed, until the query is stopped."""
    writer = writer.trigger(
        processingTime=f"{commit_interval // timedelta(milliseconds=1)} milliseconds"
    )
    conf = {**_STATE_STORE_CONF, "spark.sql.shuffle.partitions": str(feed.partitions)}
    with _query_start_lock, override_conf(feed.rows.sparkSession, conf):
        query = writer.start()
    with ThreadPoolExecutor(max_workers=1) as pool:
        try:
            future = pool.submit(
                query.processAllAvailable if feed.ends else query.awaitTermination
            )
            while wait([future], _REPORT_INTERVAL_SECONDS).not_done:
                progress.catch_up(query)
            future.result()
            if feed.ends and not query.isActive:
                raise JobInterruptedError(
                    f"{query.name} was stopped before the end of its input"
                )
        finally:
            query.stop()
            progress.catch_up(query)


def stop_gracefully(
    query: StreamingQuery, timeout: timedelta = timedelta(seconds=60)
) -> None:
    """Stop the query after the current micro-batch commits. On timeout, that batch is reprocessed at the next start."""

    def get_last_batch_id() -> int | None:
        progress = query.lastProgress
        return progress and progress.batchId

    deadline = time.monotonic() + timeout.total_seconds()
    committed_batch_id = get_last_batch_id()
    while (
        query.isActive
        and query.status["isTriggerActive"]
        and get_last_batch_id() == committed_batch_id
    ):
        if time.monotonic() > deadline:
            break
        time.sleep(0.05)
    query.stop()
