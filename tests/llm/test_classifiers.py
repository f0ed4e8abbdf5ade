"""Test the three learned filters on held-out texts. The toxic and low-quality examples are synthetic."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelgate.llm import quality_classifier, toxicity
from reelgate.llm.additive_model import BoostingConfig, fit_additive_model
from reelgate.llm.decision_list import learn_rules
from reelgate.llm.quality_rules import apply_quality_rules, learn_quality_rules
from reelgate.llm.text_statistics import COUNT_COLUMNS, compute_text_statistics
from reelgate.llm.training import sample_labelled_texts
from tests.llm.brute_force import compute_text_stats
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    documents,
    generate_junk_text,
    labels,
    generate_prose,
)

TRAINING_SIZE = 300
FRAGMENTS = ["a ", "a ", "b ", "é#", "\n", "\r", "\u00a0", "😀|"]
LONG_TEXT = generate_prose(random.Random(0), 200_000)
EDGE_CASE_ROWS = [
    *((None, text) for text in EDGE_CASE_TEXTS),
    (-1, LONG_TEXT),
    (-1, LONG_TEXT),
]


def inject_words(rng: random.Random, text: str, vocabulary: list[str]) -> str:
    words = text.split(" ")
    for word in rng.choices(vocabulary, k=3):
        words.insert(rng.randint(0, len(words)), word)
    return " ".join(words)


def assert_valid_scores(result: list, input_rows: list) -> None:
    assert len(result) == len(input_rows) and all(0 <= row.score <= 1 for row in result)
    assert len({row.score for row in result if not row.text}) == 1
    assert len({row.score for row in result if row.doc_id == -1}) == 1
    assert_extra_columns_preserved(result)


@pytest.fixture(scope="module")
def graded(spark):
    rng = random.Random(4)
    quality_labels = [int(i % 5 > 0) for i in range(2 * TRAINING_SIZE)]
    rows = [
        (
            i,
            (generate_prose if label else generate_junk_text)(
                rng, rng.randint(20, 300)
            ),
        )
        for i, label in enumerate(quality_labels)
    ]
    return (
        rows + EDGE_CASE_ROWS,
        labels(
            spark, [*enumerate(quality_labels[:TRAINING_SIZE]), (None, 0), (400, None)]
        ),
        quality_labels,
    )


@settings(deadline=None, max_examples=200)
@given(st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=60), min_size=1))
def test_text_statistics_match_brute_force(fragment_lists):
    texts = ["".join(fragments) for fragments in fragment_lists]
    stats = compute_text_statistics(pa.array(texts))
    assert list(zip(*(stats[name] for name in COUNT_COLUMNS))) == list(
        map(compute_text_stats, texts)
    )


def test_sampling_respects_limits_and_resolves_conflicting_labels(spark):
    rows = [
        *((i, f"text {i:03d}") for i in range(50)),
        (50, "twin"),
        (51, "twin"),
        (52, "twin"),
    ]
    labels_df = labels(
        spark,
        [*((i, 1) for i in range(51)), (51, 0), (52, 0), (52, 0), (52, 7), (52, None)],
    )
    sample = sample_labelled_texts(
        documents(spark, rows * 2), labels_df, rows_per_label=10, bytes_per_label=50
    ).collect()
    assert Counter(row.label for row in sample) == {1: 6, 0: 1}


def test_pairwise_terms_learn_feature_interactions():
    rng = np.random.default_rng(0)
    train, test = ({name: rng.random(3000) for name in "abcd"} for _ in range(2))
    y_train, y_test = (
        ((split["b"] > 0.5) != (split["d"] > 0.5)).astype(int)
        for split in (train, test)
    )
    baseline, pairwise = (
        fit_additive_model(train, y_train, BoostingConfig(cycles=20, pairs=pairs))
        for pairs in (0, 1)
    )
    assert list(pairwise.terms[-1].edges) == ["b", "d"]
    assert ((baseline.probability(test) > 0.5) == y_test).mean() < 0.6
    assert ((pairwise.probability(test) > 0.5) == y_test).mean() > 0.95


def test_rules_recover_conjunctions_from_noisy_labels():
    rng = np.random.default_rng(1)
    train, test = ({name: rng.random(4000) for name in "abcd"} for _ in range(2))
    y_train, y_test = (
        (split["a"] > 0.7) & (split["b"] <= 0.4) | (split["c"] > 0.9)
        for split in (train, test)
    )
    rules = learn_rules(train, y_train != (rng.random(4000) < 0.02))
    assert len(rules) <= 5
    assert (
        np.any([rule.covers(test) for rule in rules], axis=0) == y_test
    ).mean() > 0.98
    assert (
        learn_rules(train, np.ones(4000, bool))
        == learn_rules(train, np.zeros(4000, bool))
        == []
    )


def test_quality_model_on_held_out_and_edge_case_texts(spark, graded):
    rows, labels_df, quality_labels = graded
    corpus_df = documents(spark, rows, "score")
    result = quality_classifier.score_quality(
        corpus_df, quality_classifier.train_quality_model(corpus_df, labels_df)
    ).collect()
    assert_valid_scores(result, rows)
    assert (
        np.mean(
            [
                (row.score >= 0.7) == quality_labels[row.doc_id]
                for row in result
                if (row.doc_id or 0) >= TRAINING_SIZE
            ]
        )
        > 0.98
    )


def test_quality_rules_on_held_out_and_edge_case_texts(spark, graded):
    rows, labels_df, quality_labels = graded
    boundary_text = (
        "a b c d e "
        + " ".join(f"w{chr(200 + i)}" for i in range(40)).lower()
        + " a b c d e"
    )
    corpus_df = documents(spark, [*rows, (-2, boundary_text)], "statistics", "kept")
    result = apply_quality_rules(
        corpus_df, learn_quality_rules(corpus_df, labels_df)
    ).collect()
    assert len(result) == len(rows) + 1
    assert_extra_columns_preserved(result)
    for row in result:
        num_words, *_, num_repeated = counts = compute_text_stats(row.text)
        assert tuple(row.statistics[name] for name in COUNT_COLUMNS) == counts
        assert row.base_failed == (
            num_words < 10 or 100 * num_repeated > 20 * num_words
        )
        assert row.kept == (row.rejected_by is None) and not (
            row.kept and row.base_failed
        )
    assert (
        np.mean(
            [
                row.kept == quality_labels[row.doc_id]
                for row in result
                if (row.doc_id or 0) >= TRAINING_SIZE
            ]
        )
        > 0.98
    )


def test_toxicity_model_generalises_to_unseen_misspellings(spark):
    rng = random.Random(5)
    insults = ["nincompoop", "blockhead", "dimwit"]
    misspelled = ["nincomp00p", "BLOCKHEADD!", "dimwitt", "blokhead"]
    texts = [generate_prose(rng, rng.randint(5, 600)) for _ in range(2 * TRAINING_SIZE)]
    toxicity_labels = [int(i % 6 == 0) for i in range(len(texts))]
    for i in range(0, len(texts), 6):
        texts[i] = inject_words(
            rng, texts[i], insults if i < 1.5 * TRAINING_SIZE else misspelled
        )
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    corpus_df = documents(spark, rows, "score")
    config = toxicity.TrainingConfig(updates=2000)
    model = toxicity.train_toxicity_model(
        corpus_df, labels(spark, enumerate(toxicity_labels[:TRAINING_SIZE])), config
    )
    result = toxicity.score_toxicity(corpus_df, model).collect()
    assert_valid_scores(result, rows)
    assert {row.doc_id for row in result if row.score >= 0.5} == set(
        range(0, len(texts), 6)
    )


def test_toxicity_model_detects_obfuscated_insults_in_short_and_long_texts(spark):
    rng = random.Random(7)
    texts = [generate_prose(rng, rng.randint(5, 300)) for _ in range(TRAINING_SIZE)]
    texts[::6] = [inject_words(rng, text, ["goose", "stooge"]) for text in texts[::6]]
    toxicity_labels = (np.arange(TRAINING_SIZE) % 6 == 0).astype(int)
    model = toxicity.fit_toxicity_model(
        pa.array(texts), toxicity_labels, toxicity.TrainingConfig(updates=2000)
    )
    obfuscated = "g00se $t00ge G0053!"
    rows = enumerate(
        [
            LONG_TEXT,
            "10 345 $7",
            obfuscated,
            f"{obfuscated} {LONG_TEXT}",
            f"{LONG_TEXT} {obfuscated}",
        ]
    )
    result = (
        toxicity.score_toxicity(documents(spark, rows), model)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.score >= 0.5 for row in result] == [False, False, True, True, True]


def test_filters_use_permissive_defaults_without_labels(spark):
    corpus_df = documents(spark, [(1, generate_prose(random.Random(6), 50))])
    empty_labels_df = labels(spark, [])
    quality_df = quality_classifier.score_quality(
        corpus_df, quality_classifier.train_quality_model(corpus_df, empty_labels_df)
    )
    assert quality_df.first().score == pytest.approx(
        quality_classifier.DEFAULT_QUALITY_SCORE
    )
    toxicity_df = toxicity.score_toxicity(
        corpus_df, toxicity.train_toxicity_model(corpus_df, empty_labels_df)
    )
    assert toxicity_df.first().score == pytest.approx(toxicity.DEFAULT_TOXICITY_SCORE)
    assert (
        apply_quality_rules(corpus_df, learn_quality_rules(corpus_df, empty_labels_df))
        .first()
        .kept
    )
