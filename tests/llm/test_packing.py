"""Test token IDs against the reference tokenizer, and bin completion against exhaustive search."""

import random
from collections import Counter
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from reelgate.llm.bin_completion import best_fit_decreasing, lower_bound, pack_bins
from reelgate.llm.encoder import Encoder
from reelgate.llm.packing import assemble_sequences, pack_pieces
from reelgate.llm.tokens import tokenise_and_chunk, resolve_tokenizer_path
from tests.llm.brute_force import (
    BYTE_LEVEL_TOKENIZER,
    min_bin_count,
    encode_text,
    chunk_tokens,
    load_tokenizer,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    documents,
    generate_prose,
    with_extra_columns,
)

FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x00\x7f\x85\xa0\xad\u2003\u3000.,'s1²é漢😀",
    " ",
    "'ll",
    " the",
    "ing",
    "<|endoftext|>",
]


@cache
def encoder(name: str) -> Encoder:
    return Encoder(Path(resolve_tokenizer_path(name)).read_text("utf-8"))


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join) | st.text(),
        min_size=1,
        max_size=4,
    ),
    st.sampled_from(
        [
            BYTE_LEVEL_TOKENIZER,
            BYTE_LEVEL_TOKENIZER,
            BYTE_LEVEL_TOKENIZER,
            "word_bpe_49k.json",
        ]
    ),
)
@example(["\n\n", ".", "end\n\n", "", "next"], BYTE_LEVEL_TOKENIZER)
def test_token_ids_match_reference_tokenizer(texts, name):
    ids, counts = encoder(name).encode(pa.array(texts))
    assert [part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])] == [
        encode_text(text, name) for text in texts
    ]


def test_full_vocabulary_encoding_matches_reference_tokenizer():
    decoded_tokens = load_tokenizer(BYTE_LEVEL_TOKENIZER).decode_batch(
        [[token_id] for token_id in range(50_256)]
    )
    text = "\n".join(decoded_tokens) + "".join(
        random.Random(0).sample(decoded_tokens, 20_000)
    )
    assert encoder(BYTE_LEVEL_TOKENIZER).encode(pa.array([text]))[
        0
    ].tolist() == encode_text(text)


def test_bin_completion_is_optimal_on_small_inputs():
    rng, num_improved = random.Random(10), 0
    for _ in range(400):
        sizes = [
            rng.randint(*rng.choice([(1, 40), (8, 20), (8, 20)]))
            for _ in range(rng.randint(1, 11))
        ]
        bins = pack_bins(sizes, 40, steps=10**6)
        assert (
            sorted(size for items in bins for size in items) == sorted(sizes)
            and max(map(sum, bins)) <= 40
        )
        assert lower_bound(sizes, 40) <= len(bins) == min_bin_count(sizes, 40)
        num_improved += len(bins) < len(best_fit_decreasing(sizes, 40))
    assert num_improved > 3


def test_bin_completion_beats_best_fit_or_falls_back_when_out_of_steps():
    sizes = [51, 27, 26] * 600 + [23] * 1200
    assert [len(pack_bins(sizes, 100, steps)) for steps in (10, 10**5)] == [1100, 900]


def test_interrupted_search_keeps_completed_bins():
    sizes = [51, 27, 26] * 600 + [23] * 1200
    packings = [pack_bins(sizes, 100, steps) for steps in range(0, 6000, 250)]
    for bins in packings:
        assert (
            sorted(size for items in bins for size in items) == sorted(sizes)
            and max(map(sum, bins)) <= 100
        )
    assert max(map(len, packings)) == 1100 and any(
        900 < len(bins) < 1100 for bins in packings
    )


def test_step_budget_scales_with_group_size(spark):
    chunks_df = spark.createDataFrame(
        pa.table({"length": [51, 27, 26] * 600 + [23] * 1200})
    )
    assert (
        len(
            {
                row.sequence_id
                for row in pack_pieces(chunks_df, capacity=100, steps=10).collect()
            }
        )
        == 900
    )


def test_documents_round_trip_through_packed_sequences(spark):
    rng = random.Random(11)
    rows = [(i, generate_prose(rng, rng.randint(1, 60))) for i in range(200)]
    rows += [
        rows[0],
        (0, "other"),
        (-1, generate_prose(rng, 30_000)),
        *((None, text) for text in EDGE_CASE_TEXTS),
    ]
    rows += [(-2, " a" * num_words) for num_words in (62, 63, 64, 127, 128)]
    chunks_df = tokenise_and_chunk(
        documents(spark, rows),
        resolve_tokenizer_path(BYTE_LEVEL_TOKENIZER),
        capacity=64,
    )
    packed_df = pack_pieces(
        with_extra_columns(chunks_df, "offset", "group"), capacity=64, group_pieces=1000
    )
    packed_rows = packed_df.collect()
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    actual = Counter(
        (
            row.doc_id,
            row.piece,
            row.start,
            sequences[row.sequence_id][4 * row.offset :][: 4 * row.length],
        )
        for row in packed_rows
    )
    assert actual == Counter(
        (doc_id, *chunk) for doc_id, text in rows for chunk in chunk_tokens(text, 64)
    )
    lengths = [len(ids) // 4 for ids in sequences.values()]
    assert max(lengths) == 64 and sum(lengths) == sum(
        row.length for row in packed_rows
    ) > 0.99 * 64 * len(lengths)
    assert_extra_columns_preserved(packed_rows)


def test_rejects_chunks_with_invalid_lengths(spark):
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(
            spark.createDataFrame([(0,), (5,), (11,), (None,)], "length long"),
            capacity=10,
        )
