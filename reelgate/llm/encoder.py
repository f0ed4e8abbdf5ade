"""Encode batches of texts to token ids with a ``tokenizers`` vocabulary, without adding special tokens.

The general path encodes whole texts with any vocabulary. Plain byte-level BPE uses a path several times faster.
Its tokens never cross word boundaries, so each distinct word in a batch is encoded once. Its ids are also
its merge ranks, so ``tiktoken`` can encode the Latin-script words.
"""

import json
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from reelgate.llm.batches import array_from_offsets, group_sums, counts_to_offsets

TOKEN_DTYPE = np.dtype("<u4")

_WORDS_PER_CALL = 256
_LATIN_WORD_PATTERN = r"^( ?[!-~¡-ɏ]+|[\t-\r ]+)$"
# The part of the byte-level split pattern that applies within a Latin-script word. It skips the NUL word separator.
_PRETOKENIZER_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}\x00]+|\s+"
)

# Byte-level BPE maps these bytes to their own code points, and the rest, in order, to code points from 256 upwards.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

# Lookup tables indexed by a character's UTF-8 leading byte. Ambiguous bytes are false in both whitespace tables.
_IS_NON_WHITESPACE = np.array(
    [byte > 0x20 and byte not in (0xC2, 0xE1, 0xE2, 0xE3) for byte in range(256)]
)
_IS_WHITESPACE = np.array([bytes([byte]).isspace() for byte in range(256)])
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])


class Encoder:
    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._merger = None
        if ranks := _byte_level_ranks(json.loads(definition)):
            self._merger = tiktoken.Encoding(
                "words",
                pat_str=_PRETOKENIZER_PATTERN,
                mergeable_ranks=ranks,
                special_tokens={},
            )
            self._token_bytes = np.zeros(max(ranks.values()) + 1, np.int32)
            self._token_bytes[list(ranks.values())] = list(map(len, ranks))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and the token count per text. ``texts`` must not contain nulls."""
        if self._merger is None:
            ids = [
                self._tokenizer.encode(text, add_special_tokens=False).ids
                for text in texts.to_pylist()
            ]
            return np.fromiter(chain.from_iterable(ids), TOKEN_DTYPE), np.array(
                [len(text_ids) for text_ids in ids]
            )
        words, words_per_text = _split_at_token_boundaries(texts)
        words = words.dictionary_encode()
        distinct = words.dictionary
        is_latin = pc.match_substring_regex(distinct, _LATIN_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        latin = self._latin_words(distinct.filter(is_latin))
        non_latin = self._any_words(distinct.filter(~is_latin))
        ids, counts = (np.concatenate(parts) for parts in zip(latin, non_latin))
        indices = (
            np.where(
                is_latin, np.cumsum(is_latin), is_latin.sum() + np.cumsum(~is_latin)
            )
            - 1
        ).astype(np.int32)
        word_tokens = (
            pa.LargeListArray.from_arrays(counts_to_offsets(counts), ids)
            .take(indices)
            .take(words.indices)
        )
        return word_tokens.flatten().to_numpy(), group_sums(
            pc.list_value_length(word_tokens).to_numpy(), words_per_text
        )

    def _latin_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        joined = pc.binary_join(pa.ListArray.from_arrays([0, len(words)], words), "\0")[
            0
        ].as_py()
        ids = self._merger.encode_to_numpy(joined, disallowed_special=())
        offsets = np.searchsorted(
            counts_to_offsets(self._token_bytes[ids]),
            counts_to_offsets(pc.binary_length(words).to_numpy()),
        )
        return ids, np.diff(offsets)

    def _any_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids = [np.zeros(0, TOKEN_DTYPE)]
        counts = [np.zeros(0, np.int64)]
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = words[start : start + _WORDS_PER_CALL].to_pylist()
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoding.ids, TOKEN_DTYPE))
            counts.append(np.bincount(encoding.word_ids, minlength=len(batch)))
        return np.concatenate(ids), np.concatenate(counts)


def _byte_level_ranks(definition: dict) -> dict[bytes, int] | None:
    """Map token bytes to ids. Return None unless the vocabulary is plain byte-level BPE with ids in merge order."""
    model = definition["model"]
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    unsupported = [
        definition.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
    ]
    unsupported += map(
        model.get,
        ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"),
    )
    unsupported += (
        not token["special"] for token in definition.get("added_tokens", [])
    )
    if (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel") or any(
        unsupported
    ):
        return None
    char_to_byte = {chr(byte): byte for byte in _PRINTABLE_BYTES}
    char_to_byte |= {
        chr(256 + i): byte
        for i, byte in enumerate(sorted({*range(256)} - {*char_to_byte.values()}))
    }
    vocabulary = model["vocab"]
    merged_tokens = ["".join(merge).replace(" ", "") for merge in model["merges"]]
    if char_to_byte.keys() - vocabulary.keys() or any(
        vocabulary[a] >= vocabulary[b] for a, b in pairwise(merged_tokens)
    ):
        return None
    return {
        bytes(map(char_to_byte.get, token)): vocabulary[token]
        for token in (*char_to_byte, *merged_tokens)
    }


def _split_at_token_boundaries(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts at guaranteed token boundaries. Return the segments and the segment count per text.

    Boundaries fall before the last whitespace character preceding a word, also after it unless it is a space,
    and before a full stop or comma that follows a letter.
    """
    encoded = texts.cast(pa.large_binary()).to_pylist()
    data = np.frombuffer(b"".join(encoded), np.uint8)
    offsets = counts_to_offsets([len(text) for text in encoded])
    whitespace = np.flatnonzero(data[:-1] <= ord(" "))
    whitespace = whitespace[
        _IS_WHITESPACE[data[whitespace]] & _IS_NON_WHITESPACE[data[whitespace + 1]]
    ]
    # Ignore trailing whitespace: it does not precede a word, even if the next text starts with one.
    whitespace = whitespace[~np.isin(whitespace + 1, offsets, kind="table")]
    punct = np.flatnonzero((data == ord(".")) | (data == ord(",")))
    is_boundary = np.zeros(len(data) + 1, bool)
    for indices in (
        offsets,
        whitespace,
        whitespace[data[whitespace] != ord(" ")] + 1,
        punct[_IS_LETTER[data[punct - 1]]],
    ):
        is_boundary[indices] = True
    boundaries = np.flatnonzero(is_boundary)
    return array_from_offsets(pa.string(), data, boundaries), np.diff(
        np.searchsorted(boundaries, offsets)
    )
