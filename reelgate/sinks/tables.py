"""Plain Parquet sinks: tables that are overwritten on each run, and append-only tables."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, concat, lit
from pyspark.sql.types import StructType

from reelgate.storage import Folder, OwnFolder, table_writer


def read_output(folder: Folder, schema: StructType) -> DataFrame:
    """Read a job's output table, returning an empty DataFrame if nothing has been written yet."""
    return (
        folder.spark.read.schema(schema)
        .parquet(folder.create().path)
        .select(*schema.names)
    )


def overwrite_table(df: DataFrame, folder: Folder, *partition_by: str) -> DataFrame:
    """Overwrite the whole table with ``df`` and return the result read back from storage."""
    writer = (
        table_writer(df).mode("overwrite").option("partitionOverwriteMode", "static")
    )
    writer.partitionBy(*partition_by).save(folder.path)
    return read_output(folder, df.schema)


def insert_missing(
    df: DataFrame, folder: Folder, key_columns: list[str], date_column: str
) -> None:
    """Deduplicate ``df`` and idempotently append its new rows to a table partitioned by ``date_column``.

    Rows with the same key must have the same date. The last key column is an offset scoped to the other key columns.
    Only the dates and offset ranges present in ``df`` are scanned, and files are sorted to support this pruning.
    """
    new_df, (*group_columns, offset_column) = (
        df.dropDuplicates(key_columns),
        key_columns,
    )
    if existing_partitions := set(folder.names()):
        date_partitions = collect_set(
            concat(lit(f"{date_column}="), date_column)
        ).alias("days")
        offset_ranges = (
            df.groupBy(group_columns)
            .agg(
                F.min(offset_column).alias("least"),
                F.max(offset_column).alias("most"),
                date_partitions,
            )
            .collect()
        )
        paths = {
            (folder / name).path
            for row in offset_ranges
            for name in row.days
            if name in existing_partitions
        }
        range_filters = [
            reduce(
                and_,
                (col(name) == row[name] for name in group_columns),
                col(offset_column).between(row.least, row.most),
            )
            for row in offset_ranges
        ]
        existing_keys = folder.spark.read.schema(df.select(key_columns).schema).parquet(
            *paths
        )
        new_df = new_df.join(
            existing_keys.filter(_any_of(range_filters)), key_columns, "left_anti"
        )
    sorted_df = new_df.hint("rebalance", date_column).sortWithinPartitions(
        date_column, *key_columns
    )
    table_writer(sorted_df).mode("append").partitionBy(date_column).save(folder.path)


def _any_of(conditions: list[Column]) -> Column:
    """Combine conditions with OR in a balanced tree, which stays shallow even for thousands of conditions."""
    if len(conditions) < 2:
        return conditions[0] if conditions else lit(False)
    return _any_of(conditions[::2]) | _any_of(conditions[1::2])


class BatchLog:
    """An append-only Parquet table that commits each numbered batch exactly once.

    A batch is committed atomically by renaming a folder. Empty batches are skipped, unless the batch is the first
    and is needed to record the schema. Consecutive batches are grouped into a *span*. Once a run has written an
    entire span, it compacts the span's folders into one with a few large files.
    A reader that lists the table during the swap may have to retry, but never sees duplicates.
    """

    _MERGED = "batch=-1"

    def __init__(self, folder: Folder, batches_per_span: int = 256):
        self._folder = folder
        self._batches_per_span = batches_per_span
        self._drafts = folder / "_drafts"
        self._ready = folder / "_merged"
        self._own_span: Folder | None = None
        self._finish_swaps()
        self._has_schema = bool(folder.names())

    def has(self, writer_id: str, batch_id: int) -> bool:
        return bool(
            {f"batch={batch_id}", self._MERGED}
            & set(self._span(writer_id, batch_id).names())
        )

    def append(self, writer_id: str, batch_id: int, df: DataFrame) -> None:
        """Append a batch unless already committed. Always evaluates ``df``, since streaming state depends on that."""
        span = self._span(writer_id, batch_id)
        staging_folder = self._drafts.new_child("batch")
        if self._own_span and self._own_span.name < span.name:
            self._compact(self._own_span, df.schema)
            self._own_span = None
        table_writer(df).save(staging_folder.path)
        if (
            self.has(writer_id, batch_id)
            or self._has_schema
            and _is_output_empty(staging_folder, df.schema)
        ):
            staging_folder.remove()
            return
        if not span.exists():
            self._own_span = span.create()
        staging_folder.move_to(span / f"batch={batch_id}")
        self._has_schema = True

    def read(self, schema: StructType) -> DataFrame:
        return read_output(self._folder, schema)

    def _span(self, writer_id: str, batch_id: int) -> Folder:
        return (
            self._folder / f"span={writer_id}-{batch_id // self._batches_per_span:08d}"
        )

    def _compact(self, span: Folder, schema: StructType) -> None:
        compacted_folder = self._drafts.new_child("merged")
        replaced_folder = self._drafts.new_child("replaced")
        table_writer(read_output(span, schema).hint("rebalance")).save(
            (compacted_folder / self._MERGED).path
        )
        compacted_folder.move_to(self._ready.create() / span.name)
        span.move_to(replaced_folder)
        self._finish_swaps()
        replaced_folder.remove()

    def _finish_swaps(self) -> None:
        for name in self._ready.names():
            if not (self._folder / name).exists():
                (self._ready / name).move_to(self._folder / name)


def _is_output_empty(folder: OwnFolder, schema: StructType) -> bool:
    """Check whether a write produced no rows. Only the first task writes a file when empty, so two files imply data."""
    return len(folder.names()) < 2 and read_output(folder, schema).isEmpty()
