"""Batch and streaming readers for landed Parquet tables with fixed schemas."""

from collections.abc import Iterator, Mapping

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from reelgate.arrow_files import resolve_filesystem
from reelgate.schemas import Schema, to_ddl
from reelgate.storage import Folder


class SchemaMismatchError(ValueError):
    """Raised when a required input column is missing or has the wrong type.

    Spark would read a missing column as null, which here would turn every record into a tombstone.
    """


def read_table(
    spark: SparkSession,
    path: str,
    schema: Schema,
    optional_columns: Schema | None = None,
) -> DataFrame:
    """Read and validate a table, selecting the ``schema`` columns and any ``optional_columns`` that are present."""
    df = spark.read.parquet(path)
    schema = schema | {
        name: data_type
        for name, data_type in (optional_columns or {}).items()
        if name in df.columns
    }
    _validate_schema(df, path, schema)
    return df.select(*schema)


def validate_landed_files(folder: Folder, schema: Schema) -> None:
    """Validate the schema of the files in a landing folder and its subfolders, if any exist yet."""
    try:
        _validate_schema(
            folder.spark.read.parquet(folder.path, recursiveFileLookup=True),
            folder.path,
            schema,
        )
    except AnalysisException as exc:
        if exc.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise


def _validate_schema(df: DataFrame, path: str, schema: Schema) -> None:
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{name} is {actual_types.get(name, 'missing')}, expected {expected_type}"
        for name, expected_type in schema.items()
        if actual_types.get(name) != expected_type
    ]
    if mismatches:
        raise SchemaMismatchError(f"{path}: {'; '.join(mismatches)}")


def stream_table(
    folder: Folder, schema: Schema, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Stream a folder's files recursively, starting from the earliest unless resuming from a checkpoint."""
    path = folder.path
    if folder.is_file():
        # The file source requires a directory or a glob, so match a single file with a glob.
        path = f"{path.removesuffix(folder.name)}{{{folder.name}}}"
    # With the default maxFileAge, Spark skips files that land a week or more after they were written.
    options = {"recursiveFileLookup": "true", "maxFileAge": "36500d", **(options or {})}
    return (
        folder.spark.readStream.schema(to_ddl(schema)).options(**options).parquet(path)
    )


def read_landed_snapshot(
    folder: Folder, schema: Schema, options: Mapping[str, str]
) -> DataFrame:
    """Read the rows currently visible to :func:`stream_table` as a batch DataFrame."""
    options = {"recursiveFileLookup": "true", **options}
    return (
        folder.spark.read.schema(to_ddl(schema)).options(**options).parquet(folder.path)
    )


def read_refreshing_table(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Return a small table that a task lists and reloads on every evaluation. Spark's reader lists files only once."""
    (filesystem, source_path), columns = resolve_filesystem(path), list(schema)

    def read_batches(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from pq.read_table(
            source_path, filesystem=filesystem, columns=columns
        ).to_batches()

    return spark.range(1, numPartitions=1).mapInArrow(
        read_batches, read_table(spark, path, schema).schema
    )
