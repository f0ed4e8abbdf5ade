"""Executor-side steps of near-duplicate detection, each operating on a bounded set of rows."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_128_digest

from reelgate.llm.batches import (
    group_sums,
    counts_to_offsets,
    ranges,
    slice_by_weight,
    iter_text_chunks,
    rebatch_by_key,
)
from reelgate.llm.minhash import MinHash

Batches = Iterable[pa.RecordBatch]

_PAIR_BATCH_SIZE = 1 << 16
_BATCH_BYTES = 2 << 20
_PARTNER_BATCH_SIZE = 64

_ENDPOINT_COLUMNS = ["node", "block", "other"]


def sketch(minhash: MinHash, texts: pa.Array) -> pa.Array:
    """Return the size, 128-bit fingerprint and MinHash signature of each text's shingle set."""
    sizes, fingerprints, signatures = [], [], []
    for shingle_sets in map(minhash.shingle_sets, iter_text_chunks(texts)):
        sizes += map(len, shingle_sets)
        fingerprints += map(xxh3_128_digest, shingle_sets)
        signatures += map(np.ndarray.tobytes, minhash.signatures(shingle_sets))
    return pa.StructArray.from_arrays(
        [sizes, fingerprints, signatures], ["n_shingles", "fingerprint", "signature"]
    )


def verify_pairs(
    minhash: MinHash, signatures: list[pa.Array], texts: list[pa.Array]
) -> pa.Array:
    """Return whether each row's two texts are near-duplicates. Only pairs that pass signature pruning are shingled."""
    rows = np.arange(len(texts[0]))
    candidates = minhash.surviving(
        minhash.unpacked(pa.concat_arrays(signatures)), rows, rows + len(rows)
    )
    is_match = np.zeros(len(rows), bool)
    for chunk in slice_by_weight(
        pc.binary_length(texts[0]).to_numpy()[candidates], _BATCH_BYTES
    ):
        shingle_sets = (
            minhash.shingle_sets(side.take(candidates[chunk])) for side in texts
        )
        is_match[candidates[chunk]] = [
            minhash.linked(left, [right])[0] for left, right in zip(*shingle_sets)
        ]
    return pa.array(is_match)


def screen_tiles(minhash: MinHash, batches: Batches) -> Iterator[pa.RecordBatch]:
    """Prune each tile's pairs by signature, and yield each remaining ``node`` with its partner's block as ``other``.

    In each pair, the node with the smaller id lists the larger in its ``partners``.
    """
    for batch, tile_sizes in rebatch_by_key(batches, "tile"):
        nodes = batch["node"].to_numpy()
        blocks = batch["block"].to_numpy()
        partner_endpoints = []
        for left, right in _iter_candidate_pairs(minhash, batch, tile_sizes):
            left, right = np.where(
                nodes[left] < nodes[right], [left, right], [right, left]
            )
            pairs = pa.table(
                [nodes[left], blocks[left], blocks[right], nodes[right]],
                [*_ENDPOINT_COLUMNS, "partner"],
            )
            adjacency_lists = pairs.group_by(
                _ENDPOINT_COLUMNS, use_threads=False
            ).aggregate([("partner", "list")])
            yield from adjacency_lists.rename_columns(
                {"partner_list": "partners"}
            ).to_batches()
            partner_endpoints.append(
                _deduplicate_endpoints(
                    pa.table(
                        [nodes[right], blocks[right], blocks[left]], _ENDPOINT_COLUMNS
                    )
                )
            )
        endpoints = _deduplicate_endpoints(pa.concat_tables(partner_endpoints))
        empty_partners = pa.ListArray.from_arrays(
            np.zeros(len(endpoints) + 1, np.int32), nodes[:0]
        )
        yield from endpoints.append_column("partners", empty_partners).to_batches()


def _deduplicate_endpoints(endpoints: pa.Table) -> pa.Table:
    return endpoints.group_by(_ENDPOINT_COLUMNS, use_threads=False).aggregate([])


def _iter_candidate_pairs(
    minhash: MinHash, batch: pa.RecordBatch, tile_sizes: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the row indices of the pairs that pass BayesLSH pruning, in bounded chunks.

    Rows must be sorted by tile and ``side``. Side 0 is compared with side 1, and side 2 with itself. Nodes with the
    same ``label`` are already connected. A pair that shares several buckets is emitted only for its first ``band``.
    """
    labels, bands, sides = (
        batch[name].to_numpy() for name in ("label", "band", "side")
    )
    signatures = minhash.unpacked(batch["signature"])
    indices = np.arange(len(batch))
    tile_ends = np.repeat(np.cumsum(tile_sizes), tile_sizes)
    counts = np.choose(
        sides,
        [
            np.repeat(group_sums(sides == 1, tile_sizes), tile_sizes),
            0,
            tile_ends - indices - 1,
        ],
    )
    for chunk in slice_by_weight(counts, _PAIR_BATCH_SIZE):
        pairs = np.stack(
            [
                np.repeat(indices[chunk], counts[chunk]),
                ranges((tile_ends - counts)[chunk], counts[chunk]),
            ]
        )
        pairs = pairs[:, labels[pairs[0]] != labels[pairs[1]]]
        pairs = pairs[:, minhash.surviving(signatures, *pairs)]
        yield pairs[:, minhash.first_shared_band(signatures, *pairs) == bands[pairs[0]]]


def verify_cells(minhash: MinHash, batches: Batches) -> Iterator[pa.RecordBatch]:
    """Verify ``partners`` by exact Jaccard similarity. Rows must be sorted by ``cell``, which holds both endpoints."""
    for batch, cell_sizes in rebatch_by_key(batches, "cell"):
        offsets = counts_to_offsets(cell_sizes)
        for cells in slice_by_weight(
            group_sums(pc.binary_length(batch["text"]).to_numpy(), cell_sizes),
            _BATCH_BYTES,
        ):
            edges = _iter_spanning_edges(
                minhash, batch[offsets[cells.start] : offsets[cells.stop]]
            )
            a, b = np.array(list(edges), np.int64).reshape(-1, 2).T
            yield pa.record_batch({"a": a, "b": b})


def _iter_spanning_edges(
    minhash: MinHash, batch: pa.RecordBatch
) -> Iterator[tuple[int, int]]:
    """Yield spanning forest edges between the labels of matching nodes, skipping pairs that are already connected."""
    nodes = batch["node"].to_numpy()
    labels = batch["label"].to_numpy().copy()
    shingle_sets = minhash.shingle_sets(batch["text"])
    node_order = np.argsort(nodes)
    for row, partners in enumerate(batch["partners"].to_numpy(zero_copy_only=False)):
        pending = node_order[np.searchsorted(nodes, partners, sorter=node_order)]
        while len(pending := pending[labels[pending] != labels[row]]):
            chunk, pending = (
                pending[:_PARTNER_BATCH_SIZE],
                pending[_PARTNER_BATCH_SIZE:],
            )
            for label in set(
                labels[
                    chunk[
                        minhash.linked(
                            shingle_sets[row], [shingle_sets[i] for i in chunk]
                        )
                    ]
                ]
            ):
                yield labels[row], label
                labels[labels == label] = labels[row]
