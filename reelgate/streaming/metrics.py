"""Persist a running query's progress reports and read them back as a DataFrame."""

import json
import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, isnull
from pyspark.sql.streaming import StreamingQuery

from reelgate.effects import COMPLETES, LATE, REJECTED
from reelgate.operators.pairing import is_publishable
from reelgate.schemas import KEY
from reelgate.storage import Folder

_log = logging.getLogger(__name__)

_PROGRESS_SCHEMA = """
    name string, runId string, batchId bigint, timestamp timestamp, numInputRows bigint,
    durationMs map<string, bigint>,
    stateOperators array<struct<
        operatorName: string, numRowsTotal: bigint, numRowsUpdated: bigint,
        commitTimeMs: bigint, memoryUsedBytes: bigint>>,
    observedMetrics struct<
        input: struct<rows: bigint, null_keys: bigint, tombstones: bigint, id_mismatches: bigint>,
        output: struct<pairs: bigint, published: bigint, rejected: bigint, late: bigint>>"""


def observe_input_counts(records: DataFrame) -> DataFrame:
    """Add input row counts, including duplicates, to the progress reports."""
    return records.observe(
        "input",
        count("*").alias("rows"),
        count_if(isnull(KEY)).alias("null_keys"),
        count_if("is_tombstone").alias("tombstones"),
        count_if(col("movie_id") != col(KEY)).alias("id_mismatches"),
    )


def observe_output_counts(outcomes: DataFrame, threshold: int) -> DataFrame:
    return outcomes.observe(
        "output",
        count_if(col("effect") == COMPLETES).alias("pairs"),
        count_if(is_publishable(threshold)).alias("published"),
        count_if(col("effect") == REJECTED).alias("rejected"),
        count_if(col("effect") == LATE).alias("late"),
    )


class ProgressLog:
    """Writes the progress reports of one query run to a folder and logs their observed metrics."""

    def __init__(self, store: Folder):
        self._store = store
        self._last_batch = -1

    def catch_up(self, query: StreamingQuery) -> None:
        """Save the progress reports produced since the last call. Spark retains only the latest 100."""
        # The Python wrappers would make a separate Py4J call for each of a report's several hundred fields.
        recent_reports = (
            json.loads(report.json()) for report in query._jsq.recentProgress()
        )
        new_reports = [
            report
            for report in recent_reports
            if report["batchId"] > self._last_batch
            and "addBatch" in report["durationMs"]
        ]
        if not new_reports:
            return
        self._last_batch = new_reports[-1]["batchId"]
        self._store.write_text(
            f"{query.runId}-{self._last_batch}.json",
            "\n".join(map(json.dumps, new_reports)),
        )
        for report in new_reports:
            _log.info(
                "%s committed batch %d: %s",
                report["name"],
                report["batchId"],
                report.get("observedMetrics", {}),
            )


def read_metrics(store: Folder) -> DataFrame:
    """Return one row per committed micro-batch with its counts, throughput, latency, commit times and state size.

    ``waiting_records`` counts the pairing operator's state entries, including pending deadlines if a timeout is set.
    """
    pairing_operator = "get(filter(stateOperators, each -> each.operatorName like 'transformWithState%'), 0)"

    def sum_state_metric(metric: str) -> str:
        return f"aggregate(stateOperators.{metric}, 0L, (total, part) -> total + part)"

    return (
        store.spark.read.schema(_PROGRESS_SCHEMA)
        .json(store.create().path)
        .selectExpr(
            "name as job_name",
            "runId as run_id",
            "batchId as batch_id",
            "timestamp as started_at",
            "coalesce(observedMetrics.input.rows, numInputRows) as input_rows",
            *(
                f"observedMetrics.input.{name}"
                for name in ("null_keys", "tombstones", "id_mismatches")
            ),
            "observedMetrics.output.*",
            "try_divide(input_rows * 1000d, durationMs.triggerExecution) as rows_per_second",
            "durationMs.triggerExecution as latency_ms",
            "durationMs.addBatch as processing_ms",
            "coalesce(durationMs.walCommit, 0) + durationMs.commitOffsets as offset_commit_ms",
            f"{sum_state_metric('commitTimeMs')} as state_commit_ms",
            f"{sum_state_metric('numRowsTotal')} as state_entries",
            f"{sum_state_metric('numRowsUpdated')} as state_entries_updated",
            f"{sum_state_metric('memoryUsedBytes')} as state_memory_bytes",
            f"{pairing_operator}.numRowsTotal as waiting_records",
        )
    )
