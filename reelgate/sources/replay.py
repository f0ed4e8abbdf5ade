"""Replays landed tables as streams in arrival order.

The rows of a landed table are unordered, while Spark's file source reads whole files. The rows are
therefore copied once, unchanged, and partitioned by arrival time into *steps*. After each micro-batch,
the next step is moved into the job's source directories. Rows that land later are appended as new steps.
"""

import json
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import from_json, lit, unix_micros

from reelgate.functions.search import count_leading
from reelgate.schemas import TOPIC_POSITION
from reelgate.storage import Folder, OwnFolder, table_writer

_QUANTILE_PROBABILITIES = np.linspace(0, 1, 241)


@dataclass(frozen=True)
class Timeline:
    """Distribution of row arrival times across a set of tables. Timestamps are epoch microseconds."""

    rows: int
    end: int
    quantiles: Sequence[int]

    @classmethod
    def of(cls, tables: Sequence[DataFrame]) -> "Timeline":
        arrivals_df = reduce(
            DataFrame.union,
            (df.select(unix_micros("arrived_at").alias("at")) for df in tables),
        )
        probabilities_sql = ", ".join(
            f"{probability}d" for probability in _QUANTILE_PROBABILITIES
        )
        row_count, max_arrival, quantiles = arrivals_df.selectExpr(
            "count(*)",
            "max(at)",
            f"percentile_approx(at, array({probabilities_sql}), {4 * len(_QUANTILE_PROBABILITIES)}) as quantiles",
        ).first()
        return cls(
            row_count, max_arrival or 0, quantiles or [0] * len(_QUANTILE_PROBABILITIES)
        )

    @property
    def span(self) -> int:
        return self.end - self.quantiles[0]

    @property
    def most_at_once(self) -> int:
        """Estimated maximum number of rows sharing an arrival timestamp; 0 if they are a negligible fraction.

        These rows cannot be split across steps.
        """
        max_duplicates = np.unique(self.quantiles, return_counts=True)[1].max() - 1
        return int(self.rows * _QUANTILE_PROBABILITIES[max_duplicates])

    def cuts(self, num_steps: int) -> list[int]:
        """Return the boundary timestamps that split the rows into ``num_steps`` steps of roughly equal size."""
        return (
            np.interp(
                np.arange(1, num_steps) / num_steps,
                _QUANTILE_PROBABILITIES,
                self.quantiles,
            )
            .astype(np.int64)
            .tolist()
        )


class Replay:
    """Stages copies of table rows and releases them step by step. An interrupted replay resumes where it stopped."""

    def __init__(self, root_dir: Folder):
        self._home, self._own = root_dir, []
        self._manifests = root_dir / "copies"
        self._copies = [
            json.loads(self._manifests.read_text(name))
            for name in self._manifests.names()
        ]

    @property
    def is_new(self) -> bool:
        return not self._copies

    @property
    def end(self) -> int:
        """The latest arrival timestamp added to the replay."""
        return max((manifest["end"] for manifest in self._copies), default=0)

    def unseen(self, table_name: str, df: DataFrame) -> DataFrame:
        """Return the rows whose topic positions have not been recorded by any previous copy."""
        position_dirs = (
            self._home / manifest["name"] / "positions" / table_name
            for manifest in self._copies
        )
        paths = [folder.path for folder in position_dirs if folder.exists()]
        positions_df = _select_positions(df)
        if not paths:
            return df
        seen_df = self._home.spark.read.schema(positions_df.schema).parquet(*paths)
        return df.join(
            seen_df,
            [df[column].eqNullSafe(seen_df[column]) for column in seen_df.columns],
            "anti",
        )

    def add(
        self,
        tables: Mapping[str, DataFrame],
        boundaries: Sequence[int],
        max_arrival: int,
        remember: bool,
    ) -> None:
        """Stage rows as new steps after all existing ones.

        :param boundaries: start timestamps of the second and subsequent steps.
        :param remember: whether to save the rows' topic positions so that a later run can identify new rows.
        """
        copy_dir = self._home.new_child("copy")
        table_writer(_assign_replay_steps(tables, boundaries)).partitionBy(
            "step", "input"
        ).save((copy_dir / "held").path)
        for name, df in tables.items() if remember else ():
            table_writer(_select_positions(df)).save(
                (copy_dir / "positions" / name).path
            )
        self._copies.append(
            {"name": copy_dir.name, "cuts": boundaries, "end": max_arrival}
        )
        self._manifests.write_text(
            f"{len(self._copies):06d}.json", json.dumps(self._copies[-1])
        )
        self._own += [
            OwnFolder(copy_dir.spark, (self.landing(name) / copy_dir.name).path)
            for name in tables
        ]

    def landing(self, table_name: str) -> Folder:
        """Return the landing directory for the table's released steps, creating it if needed."""
        return (self._home / table_name).create()

    def _held_steps(self) -> Iterator[tuple[dict, int, Folder]]:
        for manifest in self._copies:
            staging_dir = self._home / manifest["name"] / "held"
            steps = sorted(
                int(name.removeprefix("step=")) for name in staging_dir.names()
            )
            yield from (
                (manifest, step, staging_dir / f"step={step}") for step in steps
            )

    def release(self, until: int | None = None) -> bool:
        """Release the next step of all tables unless it starts at or after ``until``. Return whether any steps remain.

        Call this between micro-batches or from the sink, when Spark is not listing the directories. The
        next micro-batch then sees the complete step, even on storage without atomic renames.
        """
        pending_steps = list(self._held_steps())
        for manifest, step, step_dir in pending_steps[:1]:
            if until is None or step == 0 or manifest["cuts"][step - 1] < until:
                for name in step_dir.names():
                    target_dir = (
                        self.landing(name.removeprefix("input=")) / manifest["name"]
                    ).create()
                    (step_dir / name).move_to(target_dir / f"step-{step}")
                step_dir.move_to(self._home / manifest["name"] / f"released-{step}")
                pending_steps.pop(0)
        return bool(pending_steps)

    def discard(self) -> None:
        """Delete the rows copied by this run to free storage once all have been read."""
        if not any(self._held_steps()):
            for folder in self._own:
                folder.remove()


def _select_positions(df: DataFrame) -> DataFrame:
    return df.select(*(column for column in TOPIC_POSITION if column in df.columns))


def _assign_replay_steps(
    tables: Mapping[str, DataFrame], boundaries: Sequence[int]
) -> DataFrame:
    boundaries_col = from_json(lit(json.dumps(boundaries)), "array<long>")
    step_col = count_leading(
        boundaries_col,
        len(boundaries) + 1,
        lambda boundary: boundary <= unix_micros("arrived_at"),
    )
    tagged_dfs = (
        df.withColumns({"step": step_col, "input": lit(name)})
        for name, df in tables.items()
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged_dfs
    )
