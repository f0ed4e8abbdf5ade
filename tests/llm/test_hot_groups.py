"""Test that a skewed group with a third of all rows is spread across tasks, even when no table can be broadcast."""

import pytest
from pyspark.sql.functions import col, md5, when

from reelgate.llm.warc_writer import write_archives
from reelgate.session import override_conf

NUM_ROWS = 6000


@pytest.fixture(autouse=True)
def as_if_large(spark):
    conf = {
        "spark.sql.shuffle.partitions": "12",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with override_conf(spark, conf):
        yield


def test_archive_writer_spreads_duplicate_pages_across_tasks(spark, tmp_path):
    id_string = col("id").cast("string")
    html = when(col("id") % 3 == 0, "<p>Not found</p>").otherwise(id_string)
    pages_df = spark.range(NUM_ROWS, numPartitions=8).withColumns(
        {"page_id": col("id"), "url": md5(id_string), "html": html}
    )
    record_counts = [
        row.records for row in write_archives(pages_df, str(tmp_path)).collect()
    ]
    assert sum(record_counts) == 3 * NUM_ROWS
    assert max(record_counts) < sum(record_counts) / 8
