"""Maximum inner product search: prunes most vectors using binary quantisation, then scores the rest exactly.

The index and the queries are both partitioned into bounded blocks, and each task processes one block of each.
Neither side is broadcast, and duplicate vectors do not cause skew.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    col,
    desc,
    exists,
    explode,
    forall,
    inline,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from reelgate.llm.bit_codes import BinaryCodes, Quantiser
from reelgate.llm.tables import materialise

_RESULT_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "vec_id": pa.list_(pa.int64()),
        "score": pa.list_(pa.float64()),
    }
)


@dataclass(frozen=True)
class BitIndex:
    """Index of valid vectors. ``rows`` has ``vec_id``, ``embedding``, ``signs``, ``scale`` and ``deviation``."""

    rows: DataFrame
    quantiser: Quantiser


def filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Return the ``vec_id`` and ``embedding`` of the rows that are valid for search; other columns are ignored.

    Drops rows with a null id, and vectors that are null, empty, all zeros, or contain a null or non-finite
    component. Rows are deduplicated by id, keeping the lexicographically greatest vector.
    """
    rows = vectors.select(col("vec_id").cast("long").alias("vec_id"), "embedding")
    is_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    rows = rows.filter(
        col("vec_id").isNotNull()
        & is_finite
        & exists("embedding", lambda value: value != 0)
    )
    return rows.groupBy("vec_id").agg(F.max("embedding").alias("embedding"))


def build_index(
    vectors: DataFrame, bits: int = 256, sample_rows: int = 1024, seed: int = 0
) -> BitIndex:
    """Quantise all valid vectors, centred on the median of ``sample_rows`` of them. Short vectors are zero-padded."""
    valid_vectors = materialise(filter_valid_vectors(vectors))
    dim = valid_vectors.agg(F.max(size("embedding"))).first()[0] or 1
    sample = _to_padded_matrix(
        valid_vectors.orderBy(xxhash64("vec_id"))
        .limit(sample_rows)
        .toArrow()["embedding"],
        dim,
    )
    quantiser = Quantiser.around(
        np.median(sample, axis=0) if len(sample) else np.zeros(dim), bits, seed
    )

    @arrow_udf("signs binary, scale double, deviation double")
    def encode_embeddings(embeddings: pa.Array) -> pa.Array:
        codes = quantiser.encode(_to_padded_matrix(embeddings, dim))
        return pa.record_batch(
            codes._asdict() | {"signs": [row.tobytes() for row in codes.signs]}
        ).to_struct_array()

    encoded = valid_vectors.withColumn("code", encode_embeddings("embedding")).select(
        "vec_id", "embedding", "code.*"
    )
    return BitIndex(materialise(encoded), quantiser)


def search(
    index: BitIndex,
    queries: DataFrame,
    k: int = 20,
    confidence: float = 3.0,
    block_values: int = 1 << 19,
) -> DataFrame:
    """Find up to ``k`` nearest neighbours for each valid query, excluding the vector with the query's own id.

    Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and the exact inner product as ``score``. Ties go to the
    smaller id. A true neighbour is missed only if its estimate is over ``confidence`` standard deviations too low.
    Each block holds about ``block_values`` vector components.
    """
    quantiser = index.quantiser
    dim = len(index.quantiser.centre)
    queries = materialise(filter_valid_vectors(queries))
    n_query_blocks, n_index_blocks = (
        max(1, -(-df.count() * dim // block_values)) for df in (queries, index.rows)
    )

    def assign_block(n_blocks: int) -> Column:
        return pmod(F.hash("vec_id"), lit(n_blocks))

    def explode_blocks(n_blocks: int) -> Column:
        return explode(sequence(lit(0), lit(n_blocks - 1)))

    def search_block(query_block: pa.Table, index_block: pa.Table) -> pa.Table:
        return _search_block(quantiser, query_block, index_block, k, confidence)

    block_keys = ("query_block", "index_block")
    query_rows = queries.withColumns(
        {
            "query_block": assign_block(n_query_blocks),
            "index_block": explode_blocks(n_index_blocks),
        }
    )
    index_rows = index.rows.withColumns(
        {
            "query_block": explode_blocks(n_query_blocks),
            "index_block": assign_block(n_index_blocks),
        }
    )
    block_pairs = query_rows.groupBy(*block_keys).cogroup(
        index_rows.groupBy(*block_keys)
    )
    block_results = block_pairs.applyInArrow(
        search_block, "query_id long, vec_id array<long>, score array<double>"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return (
        block_results.select("query_id", inline(arrays_zip("vec_id", "score")))
        .select("query_id", rank.alias("rank"), "vec_id", "score")
        .filter(col("rank") <= k)
    )


def _to_padded_matrix(embeddings: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Convert vectors to a zero-padded float64 matrix. Truncating to ``dim`` is safe: the index is zero beyond it."""
    truncated = pc.list_slice(embeddings, 0, dim)
    matrix = np.zeros((len(embeddings), dim))
    matrix[np.arange(dim) < pc.list_value_length(truncated).to_numpy()[:, None]] = (
        pc.list_flatten(truncated).to_numpy()
    )
    return matrix


def _search_block(
    quantiser: Quantiser,
    query_block: pa.Table,
    index_block: pa.Table,
    k: int,
    confidence: float,
) -> pa.Table:
    """Rescore the top estimates exactly, then every vector whose upper bound reaches the k-th best of those scores."""
    if not (len(query_block) and len(index_block)):
        return _RESULT_SCHEMA.empty_table()
    queries, vectors = (
        _to_padded_matrix(block["embedding"], len(quantiser.centre))
        for block in (query_block, index_block)
    )
    ids = index_block["vec_id"].to_numpy()
    signs = np.frombuffer(b"".join(index_block["signs"].to_pylist()), np.uint8).reshape(
        len(ids), -1
    )
    codes = BinaryCodes(
        signs, index_block["scale"].to_numpy(), index_block["deviation"].to_numpy()
    )
    estimates = quantiser.estimates(codes, queries, confidence)

    neighbour_ids, scores = [], []
    for query_id, query, (estimate, margin) in zip(
        query_block["vec_id"].to_numpy(), queries, estimates
    ):
        candidates = np.flatnonzero(ids != query_id)
        if len(candidates) > 2 * k:
            shortlist = candidates[
                np.argpartition(estimate[candidates], -2 * k)[-2 * k :]
            ]
            is_candidate = estimate + margin >= np.sort(vectors[shortlist] @ query)[-k]
            is_candidate[shortlist] = True
            candidates = candidates[is_candidate[candidates]]
        # Unlike a matrix product, this rounds every row the same way, so duplicate vectors get identical scores.
        exact_scores = (vectors[candidates] * query).sum(axis=1)
        top_k = np.lexsort((ids[candidates], -exact_scores))[:k]
        neighbour_ids.append(ids[candidates[top_k]])
        scores.append(exact_scores[top_k])
    return pa.table(
        {"query_id": query_block["vec_id"], "vec_id": neighbour_ids, "score": scores},
        _RESULT_SCHEMA,
    )
