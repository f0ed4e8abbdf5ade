"""Test suffix array construction and line deduplication against brute-force implementations."""

import random
from collections import Counter
from os.path import commonprefix

from reelgate.llm.line_dedup import remove_repeated_lines
from reelgate.llm.suffix_array import build_suffix_array
from reelgate.llm.tables import Scratch
from tests.llm.brute_force import remove_repeated_text
from tests.llm.corpus import EDGE_CASE_TEXTS, assert_extra_columns_preserved, documents


def test_suffix_array_ranks_and_lcp_match_naive_sort(spark):
    rng = random.Random(1)
    shared = rng.choices(range(5), k=13)
    sequences = [
        [7] * 14,
        [1, 2] * 6,
        shared,
        shared,
        [9, *shared[:11], 8, 3],
        [4],
        [2**40, -5],
    ]
    sequences += [rng.choices(range(2), k=rng.randint(1, 12)) for _ in range(20)]
    rows, suffixes = [], {}
    for i, symbols in enumerate(sequences):
        start = 100 * i
        rows += [
            (start + offset, start, start + len(symbols), symbol)
            for offset, symbol in enumerate(symbols)
        ]
        suffixes |= {start + offset: symbols[offset:] for offset in range(len(symbols))}
    with Scratch(spark, "test") as scratch:
        symbols = scratch.store(
            spark.createDataFrame(rows, "at long, start long, end long, symbol long")
        )
        result = build_suffix_array(symbols, 4, scratch).orderBy("rank").collect()
    sorted_suffixes = sorted(suffixes.values())
    assert [row["rank"] for row in result] == list(range(len(rows)))
    assert [suffixes[row.at] for row in result] == sorted_suffixes
    assert [row.lcp for row in result] == [
        len(commonprefix(pair)) for pair in zip([[], *sorted_suffixes], sorted_suffixes)
    ]


def test_line_deduplication_matches_brute_force(spark):
    rng = random.Random(2)
    lines = [
        "",
        "}",
        "end",
        "médium line",
        "another one",
        "a line that is long enough to go on its own",
    ]
    texts = [
        "\n".join(
            rng.choice([*lines, f"only {rng.random()}"])
            for _ in range(rng.randint(1, 14))
        )
        for _ in range(60)
    ]
    texts += [
        texts[3],
        texts[3],
        "tick\n" * 7,
        *EDGE_CASE_TEXTS[1:],
        *EDGE_CASE_TEXTS[1:],
    ]
    result = (
        remove_repeated_lines(documents(spark, enumerate(texts), "removed_runs"), 20)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in result] == remove_repeated_text(texts, 20)
    assert_extra_columns_preserved(result)
    for row, text in zip(result, texts, strict=True):
        boundaries = [boundary for run in row.removed_runs for boundary in run]
        removed = {i for run in row.removed_runs for i in range(*run)}
        assert boundaries == sorted(set(boundaries)) and row.n_removed_lines == len(
            removed
        )
        assert row.text == "\n".join(
            line for i, line in enumerate(text.split("\n")) if i not in removed
        )


def test_removes_short_duplicate_lines_but_keeps_blank_only_runs(spark):
    rng = random.Random(3)
    texts = [f"head {i}\n\nbody {i}\nAll rights reserved.\nfoot {i}" for i in range(3)]
    for _ in range(60):
        lines = (
            rng.choice(["", "", " ", "a", "b", "Home", f"only {rng.random()}"])
            for _ in range(8)
        )
        texts.append("\n".join(lines))
    result = [
        row.text
        for row in remove_repeated_lines(documents(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    ]
    assert result[:3] == [
        texts[0],
        "head 1\n\nbody 1\nfoot 1",
        "head 2\n\nbody 2\nfoot 2",
    ]
    assert result == remove_repeated_text(texts)


def test_handles_nulls_duplicate_ids_and_very_long_texts(spark):
    line = "a line that is long enough to go on its own"
    long_line = "x" * 1_000_000
    long_text = "\n".join(f"line {i}" for i in range(30_000))
    rows = [
        (None, line),
        (1, line),
        (1, line),
        (2, None),
        (3, long_text),
        (4, f"own\n{long_text}"),
    ]
    rows += [(5, long_line), (5, f"{long_line}\n")]
    result = (
        remove_repeated_lines(documents(spark, rows)).select("doc_id", "text").collect()
    )
    actual = Counter((doc_id, text and text.strip()) for doc_id, text in result)
    assert actual == Counter(
        [
            (None, ""),
            (1, line),
            (1, line),
            (2, None),
            (3, long_text),
            (4, "own"),
            (5, long_line),
            (5, ""),
        ]
    )
