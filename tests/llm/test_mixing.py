"""Test source targets against iterative budget reallocation, and sampling against the exact distribution."""

import random
from collections import Counter
from math import comb

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit

from reelgate.llm.hypergeometric import hypergeometric, multivariate_hypergeometric
from reelgate.llm.mixing import MixConfig, mix_sources
from tests.llm.brute_force import assert_near_targets
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    documents,
    split_words,
)


def long(value):
    return lit(value).cast("array<long>" if isinstance(value, list) else "long")


def test_samples_follow_multivariate_hypergeometric_distribution(spark):
    sample = multivariate_hypergeometric(
        long([5, 0, 3, 2]), long(10), long(4), col("id")
    )
    counts = Counter(
        tuple(row[0]) for row in spark.range(20_000).select(sample).collect()
    )
    for (a, empty_group_draws, b, c), count in counts.items():
        assert (empty_group_draws, a + b + c) == (0, 4)
        assert count / 20_000 == pytest.approx(
            comb(5, a) * comb(3, b) * comb(2, c) / comb(10, 4), abs=0.01
        )


def test_large_population_samples_have_expected_mean_and_stddev(spark):
    sample = hypergeometric(
        long(4 * 10**12), long(10**12), long(4800), col("id")
    ).alias("drawn")
    mean, stddev = (
        spark.range(1000).select(sample).agg(avg("drawn"), F.stddev("drawn")).first()
    )
    assert (mean, stddev) == (pytest.approx(1200, abs=4), pytest.approx(30, abs=3))


def test_mix_approximates_source_targets_and_is_deterministic(spark):
    rng = random.Random(9)
    sources = rng.choices(
        ["hot", "Zed", "é", "😀", "\uffff", "", None], [20, 1, 4, 9, 2, 1, 3], k=600
    )
    rows = [
        (i, "word " * rng.randint(1, 90), source) for i, source in enumerate(sources)
    ]
    rows += [(None, text, "hot") for text in EDGE_CASE_TEXTS[2:]] + [
        (-1, None, "empty"),
        (0, "word " * 20_000, "hot"),
    ]
    config = MixConfig(
        (3, 1, 2), budget=1.5, max_epochs=2, block_words=100, shard_blocks=20
    )
    mix = mix_sources(documents(spark, rows + rows[:50], "shard"), config)
    usage = mix.usage().collect()
    mixed = mix.rows().collect()
    expected_sizes = Counter(
        (doc_id, len(split_words(text))) for doc_id, text, _ in rows
    )
    assert Counter((row.doc_id, row["size"]) for row in usage) == expected_sizes
    assert_near_targets(usage)
    expected_shards = Counter(
        (row.doc_id, shard) for row in usage for shard in row.shards
    )
    assert Counter((row.doc_id, row.shard) for row in mixed) == expected_shards
    assert_extra_columns_preserved(mixed)
    rerun_usage = (
        mix_sources(documents(spark, reversed(rows)).coalesce(1), config)
        .usage()
        .collect()
    )
    assert sorted(rerun_usage, key=str) == sorted(usage, key=str)


def test_shards_are_balanced_disjoint_and_shuffled(spark):
    rows = [(i, "word", "abc"[i % 3]) for i in range(1500)]
    config = MixConfig({"a": 2, "b": 1}, budget=0.5, block_words=1, shard_blocks=110)
    mixed = mix_sources(documents(spark, rows), config).rows().collect()
    assert Counter(row.source for row in mixed) == {"a": 500, "b": 250}
    assert len({row.doc_id for row in mixed}) == 750
    for shard in range(7):
        shard_rows = [row for row in mixed if row.shard == shard]
        assert (
            len(shard_rows) in (107, 108)
            and 50 < sum(row.source == "a" for row in shard_rows) < 92
        )
        assert shard_rows == sorted(shard_rows, key=lambda row: row.shuffle_key)
