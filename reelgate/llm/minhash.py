"""MinHash signatures of word shingles, with Bayesian pruning and exact Jaccard verification of candidate pairs."""

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelgate.llm.batches import (
    TokenisedTexts,
    equals_previous,
    group_sums,
    counts_to_offsets,
    sort_within_groups,
    slice_by_weight,
    iter_text_chunks,
)

# Signatures store only the low bits of each minimum hash. Collisions can only increase the estimated similarity.
SLOT_DTYPE = np.dtype("<u2")

_CACHED_SHINGLES = 1 << 16


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH parameters and operations for near-duplicate detection.

    Two texts match if the Jaccard similarity of their sets of ``width``-word shingles is at least ``threshold``.
    They become a candidate pair if their signatures agree in all ``rows`` slots of any of the ``bands``; the defaults
    miss 2 in a million pairs at exactly the threshold. Candidates are then compared ``batch`` slots per round, and
    pruned once the posterior probability of a match is below ``miss_probability``, split evenly across the rounds.
    """

    threshold: float = 0.75
    width: int = 5
    bands: int = 48
    rows: int = 5
    batch: int = 48
    miss_probability: float = 1e-5
    seed: int = 0

    def __post_init__(self):
        if not (0 < self.threshold < 1 and 0 < self.miss_probability < 1):
            raise ValueError("threshold and miss_probability must lie between 0 and 1")
        if min(self.width, self.bands, self.rows, self.batch) < 1:
            raise ValueError("width, bands, rows and batch must be at least 1")

    @property
    def slots(self) -> int:
        return self.bands * self.rows

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the distinct shingles of each ASCII-lowercased text as sorted 64-bit hashes."""
        shingle_sets = []
        for chunk in iter_text_chunks(texts):
            shingles, counts = TokenisedTexts(pc.ascii_lower(chunk)).shingles(
                self.width
            )
            shingles = sort_within_groups(shingles, counts)
            is_first = ~equals_previous(shingles, counts)
            shingle_sets += np.split(
                shingles[is_first], np.cumsum(group_sums(is_first, counts))[:-1]
            )
        return shingle_sets

    def signatures(self, shingle_sets: Sequence[np.ndarray]) -> np.ndarray:
        """Return one row per set with its minimum hash under each of ``slots`` permutations, or zeros if empty."""
        multipliers = (
            np.random.default_rng(self.seed).integers(
                1 << 32, size=self.slots, dtype=np.uint32
            )
            | 1
        )
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        non_empty_rows = np.flatnonzero(sizes)
        min_hashes = np.zeros((len(shingle_sets), self.slots), SLOT_DTYPE)
        for chunk in slice_by_weight(sizes[non_empty_rows], _CACHED_SHINGLES):
            rows = non_empty_rows[chunk]
            hashes, offsets = (
                np.concatenate([shingle_sets[row] for row in rows]).astype(np.uint32),
                counts_to_offsets(sizes[rows])[:-1],
            )
            min_hashes[rows] = np.array(
                [
                    np.minimum.reduceat(hashes * multiplier, offsets)
                    for multiplier in multipliers
                ]
            ).T
        return min_hashes

    def unpacked(self, signatures: pa.Array) -> np.ndarray:
        return np.frombuffer(b"".join(signatures.to_pylist()), SLOT_DTYPE).reshape(
            -1, self.slots
        )

    def first_shared_band(
        self, signatures: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Return the index of the first matching LSH band for each candidate pair of rows."""
        bands = signatures.view(f"S{self.rows * SLOT_DTYPE.itemsize}")
        return (bands[left] == bands[right]).argmax(axis=1)

    @cached_property
    def looks(self) -> list[tuple[slice, int]]:
        """The slots of each pruning round and the cumulative matches needed to pass it (BayesLSH, Satuluri 2012).

        Under a uniform prior, m matches in n slots give a Beta(m + 1, n - m + 1) posterior for the similarity.
        Its mass above the threshold t equals the probability that Binomial(n + 1, t) is at most m.
        """
        starts = range(0, self.slots, self.batch)
        rounds = []
        for start in starts:
            trials = min(start + self.batch, self.slots) + 1
            matches = np.arange(trials + 1)
            log_binom = np.concatenate(
                [[0], np.cumsum(np.log((trials - matches[:-1]) / matches[1:]))]
            )
            pmf = np.exp(
                log_binom
                + matches * np.log(self.threshold)
                + (trials - matches) * np.log1p(-self.threshold)
            )
            min_matches = np.searchsorted(
                np.cumsum(pmf), self.miss_probability / len(starts)
            )
            rounds.append((slice(start, trials - 1), min(int(min_matches), trials - 1)))
        return rounds

    def surviving(
        self, signatures: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Return the indices of the row pairs that pass every round of BayesLSH pruning."""
        remaining = np.arange(len(left))
        matches = np.zeros(len(left), np.int64)
        for slots, min_matches in self.looks:
            batch = signatures[:, slots]
            matches = matches + np.count_nonzero(
                batch[left[remaining]] == batch[right[remaining]], axis=1
            )
            remaining = remaining[matches >= min_matches]
            matches = matches[matches >= min_matches]
        return remaining

    @cached_property
    def _exact_threshold(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10**6)

    def linked(
        self, shingles: np.ndarray, other_sets: Sequence[np.ndarray]
    ) -> np.ndarray:
        """Return whether a non-empty shingle set meets the exact Jaccard threshold with each of ``other_sets``."""
        sizes = np.array([len(other) for other in other_sets])
        other_shingles = np.concatenate(other_sets)
        overlap = group_sums(
            shingles.take(np.searchsorted(shingles, other_shingles), mode="clip")
            == other_shingles,
            sizes,
        )
        threshold = self._exact_threshold
        return (
            overlap * threshold.denominator
            >= (len(shingles) + sizes - overlap) * threshold.numerator
        )
