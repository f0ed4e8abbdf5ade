"""Language-agnostic, document-level statistics for distinguishing prose from low-quality text."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col

from reelgate.llm.batches import (
    TokenisedTexts,
    equals_previous,
    group_sums,
    counts_to_offsets,
    sort_within_groups,
    iter_text_chunks,
)

REPEAT_WIDTH = 5

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
RATIO_COLUMNS = (
    "chars_per_word",
    "words_per_line",
    "symbols_per_word",
    "marks_per_word",
    "digit_share",
    "capital_share",
    "letterless_share",
    "short_word_share",
    "sentence_end_share",
    "distinct_word_share",
    "echo_share",
    "repeat_share",
    "dup_line_share",
)
FEATURES = ("n_words", *RATIO_COLUMNS)


def statistics(text: Column) -> Column:
    """Return a struct of a text's ``COUNT_COLUMNS`` and ``RATIO_COLUMNS``; see :func:`compute_text_statistics`."""

    @arrow_udf(
        ", ".join(
            [
                *(f"{name} long" for name in COUNT_COLUMNS),
                *(f"{name} double" for name in RATIO_COLUMNS),
            ]
        )
    )
    def text_statistics(texts: pa.Array) -> pa.Array:
        return pa.concat_batches(
            [
                pa.record_batch(compute_text_statistics(chunk))
                for chunk in iter_text_chunks(texts)
            ]
        ).to_struct_array()

    return text_statistics(text)


def collect_labelled_features(
    sample: DataFrame,
) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Collect the ``FEATURES`` and labels of a bounded sample, computed on the executors and sorted by ``lot``."""
    with_statistics = sample.select(
        "lot", "label", statistics(col("text")).alias("measured")
    )
    table = (
        with_statistics.select("lot", "label", "measured.*").toArrow().sort_by("lot")
    )
    return {name: table[name].to_numpy().astype(float) for name in FEATURES}, table[
        "label"
    ].to_numpy()


def compute_text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute statistics for each text. Words are split on ASCII whitespace; a ratio with a zero denominator is 0.

    ``word_chars``: code points in words. ``n_symbols``: characters among ``#*$%&|<>``.
    ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    ``n_repeat_words``: words in a 5-gram that occurs at least twice in the text, including its first occurrence.
    ``marks_per_word`` counts all punctuation and symbols, ``short_word_share`` counts words of up to three
    characters, and ``echo_share`` counts words equal to the previous word.
    """
    words = TokenisedTexts(texts)

    def count_matches(pattern: str) -> np.ndarray:
        return words.total(
            pc.count_substring_regex(words.vocabulary, pattern).to_numpy()
        )

    def count_matching_words(pattern: str) -> np.ndarray:
        return words.total(
            pc.match_substring_regex(words.vocabulary, pattern).to_numpy(
                zero_copy_only=False
            )
        )

    word_lengths = pc.utf8_length(words.vocabulary).to_numpy()
    n_words, word_chars, n_symbols = (
        words.counts,
        words.total(word_lengths),
        count_matches("[#*$%&|<>]"),
    )
    n_lines, n_dup_lines = _count_lines(texts)
    n_repeat_words = _count_words_in_repeats(words)
    word_divisor, char_divisor, line_divisor = (
        np.maximum(count, 1) for count in (n_words, word_chars, n_lines)
    )
    return {
        "n_words": n_words,
        "word_chars": word_chars,
        "n_symbols": n_symbols,
        "n_dup_lines": n_dup_lines,
        "n_repeat_words": n_repeat_words,
        "chars_per_word": word_chars / word_divisor,
        "words_per_line": n_words / line_divisor,
        "symbols_per_word": n_symbols / word_divisor,
        "marks_per_word": count_matches(r"[\pP\pS]") / word_divisor,
        "digit_share": count_matches(r"\pN") / char_divisor,
        "capital_share": count_matches(r"\p{Lu}") / char_divisor,
        "letterless_share": (n_words - count_matching_words(r"\pL")) / word_divisor,
        "short_word_share": words.total(word_lengths <= 3) / word_divisor,
        "sentence_end_share": count_matching_words(r"[.?!。？！]$") / word_divisor,
        "distinct_word_share": (n_words - _count_duplicates(words.codes, n_words))
        / word_divisor,
        "echo_share": group_sums(equals_previous(words.codes, n_words), n_words)
        / word_divisor,
        "repeat_share": n_repeat_words / word_divisor,
        "dup_line_share": n_dup_lines / line_divisor,
    }


def _count_duplicates(values: np.ndarray, group_sizes: np.ndarray) -> np.ndarray:
    """Count the duplicate values in each group, excluding first occurrences."""
    return group_sums(
        equals_previous(sort_within_groups(values, group_sizes), group_sizes),
        group_sizes,
    )


def _count_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Count each text's non-blank lines, and how many of those duplicate an earlier line."""
    lines_by_text = pc.split_pattern(texts, "\n")
    lines = lines_by_text.flatten()
    is_non_blank = pc.binary_length(pc.ascii_trim_whitespace(lines)).to_numpy() > 0
    line_counts = group_sums(
        is_non_blank, pc.list_value_length(lines_by_text).to_numpy()
    )
    return line_counts, _count_duplicates(
        lines.dictionary_encode().indices.to_numpy()[is_non_blank], line_counts
    )


def _count_words_in_repeats(words: TokenisedTexts) -> np.ndarray:
    shingles, shingle_counts = words.shingles(REPEAT_WIDTH)
    offsets = counts_to_offsets(shingle_counts)
    n_repeat_words = np.zeros_like(shingle_counts)
    for text_index in np.flatnonzero(_count_duplicates(shingles, shingle_counts)):
        text_shingles = shingles[offsets[text_index] : offsets[text_index + 1]]
        _, inverse, frequencies = np.unique(
            text_shingles, return_inverse=True, return_counts=True
        )
        repeat_starts = np.flatnonzero(frequencies[inverse] > 1)
        n_repeat_words[text_index] = (
            np.minimum(np.diff(repeat_starts), REPEAT_WIDTH).sum() + REPEAT_WIDTH
        )
    return n_repeat_words
