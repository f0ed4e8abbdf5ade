"""Consumer offsets: the next offset to read for each topic and partition."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, max_by

from reelgate.functions.sides import side_to_name
from reelgate.settings import Topics

PARTITION_COLUMNS = ["topic", "partition_no"]


def get_latest_commits(commits: DataFrame) -> DataFrame:
    """Return each consumer group's latest commit per partition, even if it rewound or deleted (null) the offset."""
    return commits.groupBy("group_name", *PARTITION_COLUMNS).agg(
        max_by("next_offset", "commit_id").alias("next_offset")
    )


def get_next_offsets(records: DataFrame, topics: Topics) -> DataFrame:
    """Return the next offset for each partition after consuming ``records``."""
    by_partition = records.groupBy(side_to_name(topics).alias("topic"), "partition_no")
    return by_partition.agg((F.max("log_offset") + 1).alias("next_offset"))


def is_unread(offset_column: str = "log_offset") -> Column:
    """Check whether the offset is at or after ``next_offset``. If that is null, reading starts at the earliest offset."""
    return isnull("next_offset") | (col(offset_column) >= col("next_offset"))


def filter_unread_records(
    records: DataFrame, next_offsets: DataFrame, topics: Topics
) -> DataFrame:
    """Return the records, batch or streaming, that a consumer at ``next_offsets`` has not read yet."""
    joined_df = records.withColumn("topic", side_to_name(topics)).join(
        next_offsets, PARTITION_COLUMNS, "left"
    )
    return joined_df.filter(is_unread()).select(*records.columns)
