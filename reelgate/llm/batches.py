"""Helpers for processing Arrow batches within a task: size-bounded chunking and word tokenisation."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices whose total weight exceeds ``limit`` by at most the weight of their last element."""
    if len(weights):
        boundaries = (
            np.flatnonzero(np.diff(counts_to_offsets(weights)[:-1] // limit)) + 1
        )
        yield from (
            slice(start, stop)
            for start, stop in pairwise([0, *boundaries.tolist(), len(weights)])
        )


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert group sizes to start offsets, followed by the end offset of the last group."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges of length ``counts[i]`` that start at ``starts[i]``."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def group_sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sum each consecutive group of ``values``. Empty groups sum to 0."""
    sums = np.zeros(len(counts), np.float64 if values.dtype.kind == "f" else np.int64)
    non_empty = counts > 0
    sums[non_empty] = np.add.reduceat(
        values, counts_to_offsets(counts)[:-1][non_empty], dtype=sums.dtype
    )
    return sums


def array_from_offsets(
    data_type: pa.DataType, data: np.ndarray, byte_offsets: np.ndarray
) -> pa.Array:
    """Wrap the bytes of ``data`` in an Arrow string or binary array without copying them."""
    buffers = [None, pa.py_buffer(byte_offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(data_type, len(byte_offsets) - 1, buffers)


def iter_text_chunks(texts: pa.Array, max_bytes: int = 2 << 20) -> Iterator[pa.Array]:
    """Yield whole texts in chunks of about ``max_bytes`` to keep per-word arrays small. Nulls become empty strings."""
    texts = texts.fill_null("")
    return (
        texts[chunk]
        for chunk in slice_by_weight(pc.binary_length(texts).to_numpy(), max_bytes)
    )


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch input sorted by ``key`` so that no group spans batches. Yield each batch with its group sizes."""
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        keys = rows[key].to_numpy()
        group_ends = np.flatnonzero(keys[1:] != keys[:-1]) + 1
        if len(group_ends):
            yield rows[: group_ends[-1]], np.diff(group_ends, prepend=0)
            rows = rows[group_ends[-1] :]
        pending = [rows]
    for rows in pending:
        yield rows, np.array([len(rows)])


class TokenisedTexts:
    """A batch of texts, split on ASCII whitespace and dictionary-encoded.

    ``codes`` holds each word's index in ``vocabulary``, flattened across texts, and ``counts`` the words per text.
    This lets word-level values be computed once per vocabulary entry.
    """

    def __init__(self, texts: pa.Array):
        word_lists = pc.ascii_split_whitespace(texts)
        encoded = word_lists.flatten().dictionary_encode()
        codes = encoded.indices.to_numpy()
        non_empty = (pc.binary_length(encoded.dictionary).to_numpy() > 0)[codes]
        self.vocabulary = encoded.dictionary
        self.codes = codes[non_empty].astype(np.intp)
        self.counts = group_sums(non_empty, pc.list_value_length(word_lists).to_numpy())

    def total(self, vocab_values: np.ndarray) -> np.ndarray:
        """Sum ``vocab_values``, which has one value per vocabulary entry, over the words of each text."""
        return group_sums(vocab_values[self.codes], self.counts)

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the 64-bit hashes of all ``width``-word shingles, flattened across texts, and the count per text.

        A text shorter than ``width`` produces a single shingle of all its words. A text with no words produces none.
        """
        words = self.vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
        starts = counts_to_offsets(self.counts + width - 1)
        padded = np.zeros(starts[-1] + width, np.uint64)
        padded[ranges(starts[:-1], self.counts)] = word_hashes[self.codes]
        shingle_hashes = np.zeros(starts[-1], np.uint64)
        for offset in range(width):
            shingle_hashes += padded[offset : offset + len(shingle_hashes)]
            shingle_hashes *= _GOLDEN_RATIO
            shingle_hashes ^= shingle_hashes >> np.uint64(29)
        counts = np.maximum(self.counts - width + 1, self.counts > 0)
        return shingle_hashes[ranges(starts[:-1], counts)], counts


def sort_within_groups(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return a copy of ``values`` with each consecutive group sorted."""
    values = values.copy()
    for start, stop in pairwise(counts_to_offsets(counts).tolist()):
        values[start:stop].sort()
    return values


def equals_previous(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return a mask of the values that equal the previous value in their group."""
    is_repeat = np.zeros(len(values) + 1, bool)
    is_repeat[1 : len(values)] = values[1:] == values[:-1]
    is_repeat[counts_to_offsets(counts)] = False
    return is_repeat[:-1]
