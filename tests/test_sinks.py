"""Tests that batch appends keep the directory count low without losing or duplicating rows."""

import pytest

from reelgate.sinks.tables import BatchLog
from reelgate.storage import Folder
from tests.support.live import inject_failure_after


def read_ids(spark, table_dir) -> list[int]:
    return sorted(row.id for row in spark.read.parquet(str(table_dir)).collect())


def test_skips_empty_batches_and_compacts_old_batches(spark, tmp_path):
    log = BatchLog(Folder(spark, tmp_path), batches_per_span=3)
    for batch_id in (0, 1, 2, 2, 3, 4, 1):
        log.append(
            "writer", batch_id, spark.range(batch_id, batch_id + (batch_id != 4))
        )
    assert read_ids(spark, tmp_path) == [0, 1, 2, 3]
    assert sorted(path.name for path in tmp_path.rglob("batch*")) == [
        "batch=-1",
        "batch=3",
    ]


@pytest.mark.parametrize("renames", [1, 2, 3])
def test_crash_during_compaction_does_not_lose_or_duplicate_rows(
    spark, tmp_path, renames
):
    log = BatchLog(Folder(spark, tmp_path), batches_per_span=1)
    log.append("writer", 0, spark.range(1))
    with inject_failure_after(Folder, "move_to", calls=renames):
        log.append("writer", 1, spark.range(1, 2))
    BatchLog(Folder(spark, tmp_path), batches_per_span=1).append(
        "writer", 1, spark.range(1, 2)
    )
    assert read_ids(spark, tmp_path) == [0, 1]
