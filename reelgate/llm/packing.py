"""Bin-packs document pieces into training sequences, aiming for the fewest sequences without splitting any piece."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    count,
    count_if,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from reelgate.llm.batches import counts_to_offsets
from reelgate.llm.bin_completion import pack_bins
from reelgate.llm.tables import materialise
from reelgate.session import get_shuffle_partitions


def pack_pieces(
    pieces: DataFrame,
    capacity: int = 2048,
    group_pieces: int = 65_536,
    steps: int = 400_000,
    steps_per_piece: int = 100,
) -> DataFrame:
    """Assign each row a ``sequence_id`` and a contiguous ``offset``, based on its ``length`` (1 to ``capacity``).

    Rows are hash-partitioned into groups of about ``group_pieces``, so each has the corpus's length distribution.
    Each group is packed by bin completion on lengths alone, with a search budget of ``steps_per_piece`` per piece and
    at least ``steps``; the result is never worse than best-fit decreasing. Duplicate rows are each packed. Other
    columns are preserved unless they share a result column's name. A null or out-of-range length raises ValueError.
    """
    rows = materialise(
        pieces.select(
            struct("*").alias("piece"), monotonically_increasing_id().alias("row")
        )
    )
    lengths = rows.select("row", col("piece.length").cast("long").alias("length"))
    n_pieces, n_valid = lengths.agg(
        count("*"), count_if(col("length").between(1, capacity))
    ).first()
    if n_valid < n_pieces:
        raise ValueError(
            f"{n_pieces - n_valid} pieces have no length from 1 to {capacity}"
        )
    n_groups = max(1, -(-n_pieces // group_pieces))

    def pack_group(key: tuple[pa.Scalar], group: pa.Table) -> pa.Table:
        group = group.sort_by([("length", "ascending"), ("row", "ascending")])
        bins = pack_bins(
            group["length"].to_pylist(),
            capacity,
            max(steps, steps_per_piece * len(group)),
        )
        sizes = np.concatenate(bins)
        pieces_per_bin = np.array([len(items) for items in bins])
        bin_ids = np.repeat(np.arange(len(bins)), pieces_per_bin)
        group_offsets = counts_to_offsets(sizes)[:-1]
        offsets = (
            group_offsets - group_offsets[counts_to_offsets(pieces_per_bin)[bin_ids]]
        )
        size_order = np.argsort(sizes, kind="stable")
        sequence_ids = bin_ids * n_groups + key[0].as_py()
        return pa.table(
            {
                "row": group["row"],
                "sequence_id": sequence_ids[size_order],
                "offset": offsets[size_order],
            }
        )

    assignments = (
        lengths.withColumn("group", pmod(xxhash64("row"), lit(n_groups)))
        .repartition(get_shuffle_partitions(pieces.sparkSession), "group")
        .groupBy("group")
        .applyInArrow(pack_group, "row long, sequence_id long, offset long")
    )
    input_fields = col("piece").dropFields("sequence_id", "offset")
    return (
        rows.join(assignments, "row")
        .withColumn("piece", input_fields)
        .select("piece.*", "sequence_id", "offset")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with concatenated ``ids`` and ordered piece ``doc_ids`` and ``offsets``."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .select(
            "sequence_id",
            ids.alias("ids"),
            expr("pieces.doc_id as doc_ids"),
            expr("pieces.offset as offsets"),
        )
    )
