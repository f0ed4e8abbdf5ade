"""Groups near-duplicates using MinHash LSH candidates, BayesLSH pruning and exact Jaccard verification.

LSH buckets are never exploded into one row per pair, and their size is not capped.

1. Documents with identical shingle sets are collapsed into one *node*.
2. Each node is compared with its *hub*, the most central node that shares a bucket with it, and takes the hub's
   *label* if they match. This resolves most of a large group in linear time.
3. Buckets that still contain multiple labels are split into bounded *tiles*, in which every pair with different
   labels goes through BayesLSH pruning.
4. The remaining pairs are verified in *cells* of two bounded blocks of texts, so a text is shuffled once per block
   of candidates rather than once per candidate.
5. The duplicate groups are the connected components of the verified edges.
"""

from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    collect_list,
    explode,
    expr,
    first,
    flatten,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)

from reelgate.llm.minhash import SLOT_DTYPE, MinHash
from reelgate.llm.near_links import verify_cells, screen_tiles, sketch, verify_pairs
from reelgate.llm.tables import (
    Scratch,
    join_results,
    document_key,
    materialise,
    text_or_empty,
)
from reelgate.operators.components import connected_components
from reelgate.session import get_shuffle_partitions

# When sizing a block of texts, this many shingles count as one additional row.
_SHINGLES_PER_ROW = 1000


def mark_near_duplicates(
    documents: DataFrame, minhash: MinHash = MinHash(), tile_rows: int = 1024
) -> DataFrame:
    """Return every input row with ``n_shingles``, its group's smallest id as ``component_id``, and a ``kept`` flag.

    Existing columns with those names are replaced and all others are preserved. Null or blank texts never match.
    The ``kept`` document in each group has the smallest ``doc_id``, nulls last, with ties broken by the smallest
    text hash. Rows with the same id and text are treated as one document and all get the same result.
    ``tile_rows`` limits the work per task and does not affect the result.
    """

    def build_result_columns(group: Column) -> dict[str, Column]:
        first_key = group["first"]
        return {
            "n_shingles": group["n_shingles"],
            "component_id": first_key["doc_id"],
            "kept": first_key == group["key"],
        }

    return join_results(
        documents,
        document_key(),
        _find_duplicate_groups(documents, minhash, tile_rows),
        build_result_columns,
    )


def drop_near_duplicates(
    documents: DataFrame, minhash: MinHash = MinHash(), tile_rows: int = 1024
) -> DataFrame:
    """Return exactly one row per :func:`mark_near_duplicates` group, even if its kept document has duplicate rows."""
    representatives = _find_duplicate_groups(documents, minhash, tile_rows).filter(
        "first = key"
    )
    return join_results(
        documents, document_key(), representatives, lambda _: {}, "inner", once=True
    )


def _find_duplicate_groups(
    documents: DataFrame, minhash: MinHash, tile_rows: int
) -> DataFrame:
    """Return each document's ``key``, its ``n_shingles`` and the smallest key in its group as ``first``."""

    @arrow_udf("n_shingles long, fingerprint binary, signature binary")
    def compute_sketches(texts: pa.Array) -> pa.Array:
        return sketch(minhash, texts)

    texts = documents.select(document_key().alias("key"), text_or_empty().alias("text"))
    with Scratch(documents.sparkSession, "near-dedup") as scratch:
        sketches = scratch.store(
            texts.select("key", compute_sketches("text").alias("sketch")).select(
                "key", "sketch.*"
            )
        )
        nodes = scratch.store(
            sketches.filter("n_shingles > 0")
            .groupBy("fingerprint")
            .agg(
                F.min("key").alias("key"),
                *(first(name).alias(name) for name in ("n_shingles", "signature")),
            )
            .sortWithinPartitions("fingerprint")
            .withColumn("node", monotonically_increasing_id())
        )
        roots = connected_components(
            _build_similarity_edges(nodes, texts, minhash, tile_rows, scratch),
            scratch.folder / "components",
        )
        components = nodes.join(roots, "node", "left").selectExpr(
            "fingerprint", "key", "coalesce(root, node) as root"
        )
        components = scratch.store(components)
        first_keys = components.join(
            scratch.store(components.groupBy("root").agg(F.min("key").alias("first"))),
            "root",
        )
        groups = sketches.join(
            first_keys.select("fingerprint", "first"), "fingerprint", "left"
        )
        return materialise(
            groups.selectExpr(
                "key", "n_shingles", "coalesce(first, key) as first"
            ).distinct()
        )


def _build_similarity_edges(
    nodes: DataFrame,
    texts: DataFrame,
    minhash: MinHash,
    tile_rows: int,
    scratch: Scratch,
) -> DataFrame:
    """Return edges ``(a, b)`` with the same connected components as the full similarity graph."""
    n_partitions = get_shuffle_partitions(nodes.sparkSession)
    bucket_members = scratch.store(_find_shared_buckets(nodes, minhash, scratch))
    candidates = (
        nodes.drop("fingerprint")
        .join(_assign_hubs(bucket_members, scratch), "node")
        .join(texts, "key")
    )
    candidates = scratch.store(candidates.drop("key").dropDuplicates(["node"]))
    labelled_nodes = scratch.store(_label_by_hub(candidates, minhash))
    node_blocks = scratch.store(_assign_blocks(labelled_nodes, tile_rows, scratch))

    screened_candidates = (
        _assign_tiles(
            scratch.store(bucket_members.drop("centrality").join(node_blocks, "node")),
            tile_rows,
            scratch,
        )
        .join(candidates.select("node", "signature"), "node")
        .repartition(n_partitions, "tile")
        .sortWithinPartitions("tile", "side")
        .mapInArrow(
            partial(screen_tiles, minhash),
            "node long, block long, other long, partners array<long>",
        )
    )
    verified_edges = (
        _assign_cells(screened_candidates)
        .join(candidates.select("node", "text"), "node")
        .join(node_blocks.select("node", "label"), "node")
        .repartition(n_partitions, "cell")
        .sortWithinPartitions("cell")
        .mapInArrow(partial(verify_cells, minhash), "a long, b long")
    )
    return node_blocks.selectExpr("node as a", "label as b").union(
        scratch.store(verified_edges)
    )


def _find_shared_buckets(
    nodes: DataFrame, minhash: MinHash, scratch: Scratch
) -> DataFrame:
    """Return one row per ``node`` and shared LSH ``bucket``. A node's ``centrality`` sums those buckets' sizes."""
    band_bytes = minhash.rows * SLOT_DTYPE.itemsize
    bands = nodes.select(
        "node", "signature", explode(lit(list(range(minhash.bands)))).alias("band")
    )
    bucket = xxhash64(
        "band", substring("signature", col("band") * band_bytes + 1, band_bytes)
    )
    bucket_members = bands.select("node", "band", bucket.alias("bucket"))
    shared = bucket_members.join(
        scratch.store(bucket_members.groupBy("bucket").count().filter("count > 1")),
        "bucket",
    )
    return shared.withColumn(
        "centrality", F.sum("count").over(Window.partitionBy("node"))
    ).drop("count")


def _assign_hubs(bucket_members: DataFrame, scratch: Scratch) -> DataFrame:
    centres = scratch.store(
        bucket_members.groupBy("bucket").agg(
            F.max(struct("centrality", "node")).alias("centre")
        )
    )
    return (
        bucket_members.join(centres, "bucket")
        .groupBy("node")
        .agg(F.max("centre")["node"].alias("hub"))
    )


def _label_by_hub(candidates: DataFrame, minhash: MinHash) -> DataFrame:
    @arrow_udf("boolean")
    def matches_hub(
        signature: pa.Array, hub_signature: pa.Array, text: pa.Array, hub_text: pa.Array
    ) -> pa.Array:
        return verify_pairs(minhash, [signature, hub_signature], [text, hub_text])

    hubs = candidates.selectExpr(
        "node as hub", "signature as hub_signature", "text as hub_text"
    )
    label = when(
        matches_hub("signature", "hub_signature", "text", "hub_text"), col("hub")
    ).otherwise(col("node"))
    spokes = (
        candidates.filter("node != hub")
        .join(hubs, "hub")
        .select("node", "hub", "n_shingles", label.alias("label"))
    )
    return spokes.union(
        candidates.filter("node = hub").select("node", "hub", "n_shingles", "node")
    )


def _assign_blocks(
    labelled_nodes: DataFrame, tile_rows: int, scratch: Scratch
) -> DataFrame:
    """Partition nodes into bounded blocks of likely matches, grouped by hub and by whether they matched it."""
    hub_groups = labelled_nodes.withColumn("circle", expr("xxhash64(hub, label = hub)"))
    weight = F.sum(1 + col("n_shingles") / _SHINGLES_PER_ROW)
    block_counts = scratch.store(
        hub_groups.groupBy("circle").agg(ceil(weight / tile_rows).alias("parts"))
    )
    block = expr("xxhash64(circle, pmod(xxhash64(node), parts))")
    return hub_groups.join(block_counts, "circle").select(
        "node", "label", block.alias("block")
    )


def _assign_tiles(
    bucket_members: DataFrame, tile_rows: int, scratch: Scratch
) -> DataFrame:
    """Split each bucket with multiple labels into parts, and assign a ``tile`` to each pair of parts to compare.

    Members with the most common label get separate parts, numbered last, which need no comparison with each other.
    """
    unresolved_buckets = scratch.store(
        bucket_members.groupBy("bucket", "label")
        .count()
        .groupBy("bucket")
        .agg(
            F.max(struct("count", "label")).alias("most"), F.sum("count").alias("total")
        )
        .filter("most.count < total")
        .selectExpr(
            "bucket",
            "most.label as commonest",
            f"ceil(most.count / {tile_rows}) as common_parts",
            f"ceil((total - most.count) / {tile_rows}) as mixed_parts",
        )
    )
    has_common_label = col("label") == col("commonest")
    node_hash = xxhash64("node")
    mixed_parts = col("mixed_parts")
    common_parts = col("common_parts")
    part = when(
        has_common_label, mixed_parts + pmod(node_hash, common_parts)
    ).otherwise(pmod(node_hash, mixed_parts))
    parts_to_compare = when(has_common_label, mixed_parts).otherwise(
        mixed_parts + common_parts
    )
    return (
        bucket_members.join(unresolved_buckets, "bucket")
        .withColumns(
            {"part": part, "met": explode(sequence(lit(0), parts_to_compare - 1))}
        )
        .selectExpr(
            "xxhash64(bucket, least(part, met), greatest(part, met)) as tile",
            "case when part < met then 0 when part > met then 1 else 2 end as side",
            "band",
            "node",
            "label",
            "block",
        )
    )


def _assign_cells(screened_candidates: DataFrame) -> DataFrame:
    """Assign both nodes of each pair to the ``cell`` for their two blocks, with the ``partners`` each must verify."""
    cell = expr("xxhash64(least(block, other), greatest(block, other)) as cell")
    return screened_candidates.groupBy(cell, "node").agg(
        flatten(collect_list("partners")).alias("partners")
    )
