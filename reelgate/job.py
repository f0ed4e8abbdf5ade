"""Shared job context: input tables, output folder and settings."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from reelgate.operators.pairing import fail_on_rejects, pair
from reelgate.operators.sequences import Sequences
from reelgate.schemas import OPTIONAL_FIELDS, TABLE_SCHEMAS
from reelgate.settings import Settings
from reelgate.sinks.log import LandedLog
from reelgate.sinks.tables import overwrite_table
from reelgate.sources.records import INPUT_TABLES, union_inputs
from reelgate.sources.tables import read_table
from reelgate.storage import Folder, create_workspace


class Job:
    """Context for a single job run over the tables in ``data_dir``."""

    def __init__(self, spark: SparkSession, data_dir: str, settings: Settings):
        self.spark = spark
        self.data_dir = data_dir
        self.settings = settings

    def path(self, table: str) -> str:
        return self.settings.inputs.get(table) or f"{self.data_dir}/{table}.parquet"

    def table(self, name: str) -> DataFrame:
        """Read an input table and validate it against its expected schema."""
        return read_table(
            self.spark,
            self.path(name),
            TABLE_SCHEMAS[name],
            OPTIONAL_FIELDS.get(name, {}),
        )

    @cached_property
    def records(self) -> DataFrame:
        """All landed movie and rating records, including duplicates."""
        return union_inputs(*map(self.table, INPUT_TABLES.values()))

    @cached_property
    def output(self) -> Folder:
        return (
            Folder(self.spark, self.settings.output)
            if self.settings.output
            else create_workspace(self.spark, "output")
        )

    @cached_property
    def topic_log(self) -> LandedLog:
        configured_path = self.settings.topic_log
        return LandedLog(
            Folder(self.spark, configured_path)
            if configured_path
            else self.output / "topic_log"
        )

    def save(self, df: DataFrame, table: str, *partition_by: str) -> DataFrame:
        """Overwrite an output table and return a DataFrame that reads it back."""
        return overwrite_table(df, self.output / table, *partition_by)

    def pair(
        self,
        records: DataFrame,
        remember: Sequence[str] = ("title", "score"),
        **options,
    ) -> Sequences:
        """Pair records for publishing, applying the configured wait limit and strict mode."""
        outcomes = pair(
            records, remember, wait_limit=self.settings.wait_limit, **options
        )
        return outcomes.apply(fail_on_rejects) if self.settings.strict else outcomes
