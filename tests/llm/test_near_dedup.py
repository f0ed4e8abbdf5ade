"""Test near-duplicate clustering against a brute-force pairwise comparison."""

import random
from collections import Counter

import numpy as np

from reelgate.llm.minhash import MinHash
from reelgate.llm.near_dedup import drop_near_duplicates, mark_near_duplicates
from reelgate.session import override_conf
from tests.llm.brute_force import cluster_near_duplicates
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    documents,
    generate_prose,
)


def mutate_text(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = str(rng.random())
    return " ".join(words)


def test_sequential_test_keeps_pairs_at_threshold_and_prunes_dissimilar_pairs():
    minhash = MinHash()
    rng = np.random.default_rng(0)
    pairs = np.arange(2000)

    def count_retained_pairs(overlap: int) -> int:
        unions = rng.integers(1 << 63, size=(len(pairs), 200), dtype=np.uint64)
        set_size = (200 + overlap) // 2
        signatures = minhash.signatures([*unions[:, :set_size], *unions[:, -set_size:]])
        return len(minhash.surviving(signatures, pairs, pairs + len(pairs)))

    assert (count_retained_pairs(150), count_retained_pairs(80)) == (len(pairs), 0)


def test_clusters_match_brute_force_connected_components(spark):
    rng = random.Random(7)
    base = generate_prose(rng, 150)
    passage = generate_prose(rng, 90)
    words = [f"w{i}" for i in range(20)]
    chain = [generate_prose(rng, 100)]
    for _ in range(15):
        chain.append(mutate_text(rng, chain[-1], 2))
    variants = [mutate_text(rng, base, rng.randint(1, 6)) for _ in range(80)]
    texts = [
        *chain,
        *variants,
        *(mutate_text(rng, text, 2) for text in variants[:30]),
        *[variants[0]] * 20,
    ]
    texts += [f"{passage} {generate_prose(rng, rng.randint(5, 50))}" for _ in range(60)]
    texts += [" ".join(words), " ".join(words[:16]), " ".join(words[5:])]
    texts += ["Few  WORDS é", "few words é", "few words É"]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *(generate_prose(rng, 60) for _ in range(20)),
    ]
    rng.shuffle(texts)
    with override_conf(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "37"}):
        marked_df = mark_near_duplicates(
            documents(spark, enumerate(texts), "kept"), tile_rows=8
        )
    result = marked_df.orderBy("doc_id").collect()
    assert [
        (row.n_shingles, row.component_id) for row in result
    ] == cluster_near_duplicates(texts)
    assert all(row.kept == (row.doc_id == row.component_id) for row in result)
    assert_extra_columns_preserved(result)


def test_deduplication_handles_repeated_rows_null_ids_and_long_documents(spark):
    rng = random.Random(8)
    long_text = generate_prose(rng, 100_000)
    rows = [
        (1, "a b"),
        (1, "a b"),
        (None, "a b"),
        (None, "c"),
        (2, "d"),
        (2, "e"),
        (3, None),
        (4, None),
        (6, long_text),
    ]
    result = drop_near_duplicates(
        documents(spark, [*rows, (7, mutate_text(rng, long_text, 500))])
    )
    assert Counter(map(tuple, result.select("doc_id", "text").collect())) == Counter(
        [rows[0], *rows[3:]]
    )
