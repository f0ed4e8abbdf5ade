"""Brute-force reference implementations of the corpus operators."""

import re
from collections import Counter, defaultdict
from functools import cache
from itertools import combinations

import numpy as np
import pytest
from tokenizers import Tokenizer

from reelgate.llm.tokens import resolve_tokenizer_path
from tests.llm.corpus import split_words

PII_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
BYTE_LEVEL_TOKENIZER = "byte_bpe_50k.json"


def remove_repeated_text(texts: list[str], min_chars: int = 1) -> list[str]:
    seen, results = set(), []
    for lines in (text.split("\n") for text in texts):
        removed = set()
        for start in range(len(lines)):
            for stop in range(start + 1, len(lines) + 1):
                run = "\n".join(lines[start:stop])
                if run in seen and len(run) + 1 >= min_chars and split_words(run):
                    removed.update(range(start, stop))
                seen.add(run)
        results.append(
            "\n".join(line for i, line in enumerate(lines) if i not in removed)
        )
    return results


def is_valid(pii_type: str, match: str) -> bool:
    digits = [int(digit) for digit in reversed(re.findall("[0-9]", match))]
    if pii_type == "ip":
        return all(int(octet) <= 255 for octet in match.split("."))
    if pii_type == "card":
        luhn = sum(digits[::2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[1::2]
        )
        return 16 <= len(digits) <= 19 and luhn % 10 == 0
    return pii_type == "email" or 8 <= len(digits) <= 15


def find_base_pii_spans(text: str | None) -> list[tuple[str, int, int]]:
    matches = (
        (pii_type, match)
        for pii_type, pattern in PII_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
    )
    return [
        (pii_type, *match.span())
        for pii_type, match in matches
        if is_valid(pii_type, match[0])
    ]


def compute_text_stats(text: str | None) -> tuple[int, ...]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(5)
    }
    num_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def compute_recall(result: list, vectors: dict[int, np.ndarray], k: int) -> float:
    """Validate the scores and ranking, then return recall@k against the exact nearest neighbours."""
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()), float)
    hits = []
    for query_id in {row.query_id for row in result}:
        retrieved = sorted(
            (row for row in result if row.query_id == query_id),
            key=lambda row: row["rank"],
        )
        scores = dict(
            zip(ids, (matrix * np.array(vectors[query_id], float)).sum(axis=1))
        )
        assert [row["rank"] for row in retrieved] == list(range(1, k + 1))
        assert [row.score for row in retrieved] == pytest.approx(
            [scores[row.vec_id] for row in retrieved], rel=1e-12
        )
        assert retrieved == sorted(retrieved, key=lambda row: (-row.score, row.vec_id))
        exact_top_k = sorted(
            scores.keys() - {query_id}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )[:k]
        hits += [row.vec_id in exact_top_k for row in retrieved]
    return np.mean(hits)


def get_shingles(text: str | None) -> set[tuple]:
    words = [word.encode().lower() for word in split_words(text)]
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, 1))
        if words
    }


def cluster_near_duplicates(texts: list[str | None]) -> list[tuple[int, int]]:
    """Return each text's shingle count and the index of the first text in its near-duplicate cluster."""
    shingle_sets, cluster_ids = list(map(get_shingles, texts)), list(range(len(texts)))
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        if (
            cluster_ids[i] != cluster_ids[j]
            and left
            and 4 * min(len(left), len(right)) >= 3 * max(len(left), len(right))
        ):
            overlap = len(left & right)
            if 100 * overlap >= 75 * (len(left) + len(right) - overlap):
                min_id, max_id = sorted((cluster_ids[i], cluster_ids[j]))
                cluster_ids = [
                    min_id if cluster_id == max_id else cluster_id
                    for cluster_id in cluster_ids
                ]
    return list(zip(map(len, shingle_sets), cluster_ids))


def compute_source_targets(
    sizes: dict, budget: float = 1.5, max_epochs: int = 2
) -> dict:
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights, targets = {name: (3, 1, 2)[i % 3] for i, name in enumerate(names)}, {}
    while True:
        remaining_budget = budget * sum(sizes.values()) - sum(targets.values())
        allocations = {
            name: remaining_budget * weight / sum(weights.values())
            for name, weight in weights.items()
        }
        capped = {
            name: max_epochs * sizes[name]
            for name in allocations
            if allocations[name] > max_epochs * sizes[name]
        }
        if not capped:
            return targets | allocations
        targets, weights = targets | capped, {
            name: weights[name] for name in weights.keys() - capped.keys()
        }


def assert_near_targets(usage: list) -> None:
    by_source = defaultdict(list)
    for row in usage:
        by_source[row.source].append(row)
    sizes = {
        source: sum(row["size"] for row in rows) for source, rows in by_source.items()
    }
    for source, target in compute_source_targets(sizes).items():
        rows = by_source[source]
        assert all(
            (row.source_size, row.target) == (sizes[source], pytest.approx(target))
            for row in rows
        )
        assert (
            abs(sum(row.taken for row in rows) - target)
            <= max(row["size"] for row in rows) / 2 + 1e-6
        )
        epoch_counts = {row.taken / row["size"] for row in rows if row["size"]}
        assert epoch_counts <= {0, 1} or epoch_counts <= {1, 2}


@cache
def load_tokenizer(name: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    tokenizer.encode_special_tokens = True
    return tokenizer


def encode_text(text: str | None, name: str = BYTE_LEVEL_TOKENIZER) -> list[int]:
    return load_tokenizer(name).encode(text or "", add_special_tokens=False).ids


def chunk_tokens(text: str | None, capacity: int) -> list[tuple[int, int, bytes]]:
    token_ids = np.array([*encode_text(text), 0], "<u4")
    ends = sorted(range(len(token_ids), 0, -capacity))
    return [
        (i, start, token_ids[start:end].tobytes())
        for i, (start, end) in enumerate(zip([0, *ends], ends))
    ]


def min_bin_count(sizes: list[int], capacity: int) -> int:
    best = [(1, 0)]
    for mask in range(1, 1 << len(sizes)):
        states = (
            (*best[mask ^ 1 << item], size)
            for item, size in enumerate(sizes)
            if mask >> item & 1
        )
        candidates = (
            (bins, used + size) if used + size <= capacity else (bins + 1, size)
            for bins, used, size in states
        )
        best.append(min(candidates))
    return best[-1][0]
