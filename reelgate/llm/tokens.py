"""Tokenises documents and splits those that exceed the sequence length into chunks."""

import os
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from reelgate.llm.batches import (
    array_from_offsets,
    counts_to_offsets,
    ranges,
    iter_text_chunks,
)
from reelgate.llm.encoder import TOKEN_DTYPE, Encoder
from reelgate.llm.tables import text_or_empty

# Large enough for most words to repeat within a slice, but still fits in a small worker's memory.
_SLICE_BYTES = 4 << 20


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder`` (default: the ``TOKENIZER_DIR`` environment variable)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def tokenise_and_chunk(
    documents: DataFrame,
    tokenizer_path: str,
    capacity: int = 2048,
    eos_token_id: int = 0,
) -> DataFrame:
    """Tokenise each row's full ``text``, append ``eos_token_id``, and split only documents longer than ``capacity``.

    Returns ``doc_id``, the zero-based chunk index ``piece``, the chunk's ``start`` token offset in the document, its
    ``length``, and its ``ids`` as little-endian 32-bit integers. All chunks but the first are full. A null or empty
    text yields only the EOS token, special-token strings are encoded as ordinary text, and other columns are ignored.
    Every row produces its own chunks, even with a null or duplicate id, since a mix repeats documents on purpose.
    The ``tokenizers`` file is read on the driver and broadcast.
    """
    tokenizer_broadcast = documents.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer_path).read_text("utf-8")}
    )

    def tokenise_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Cache the encoder in the broadcast value, which each worker reuses across tasks.
        if "encoder" not in tokenizer_broadcast.value:
            tokenizer_broadcast.value["encoder"] = Encoder(
                tokenizer_broadcast.value["definition"]
            )
        for batch in batches:
            row_offset = 0
            for texts in iter_text_chunks(batch["text"], _SLICE_BYTES):
                token_ids, token_counts = tokenizer_broadcast.value["encoder"].encode(
                    texts
                )
                token_ids = np.insert(token_ids, np.cumsum(token_counts), eos_token_id)
                yield _build_chunk_batch(
                    batch["doc_id"][row_offset : row_offset + len(texts)],
                    token_ids,
                    token_counts + 1,
                    capacity,
                )
                row_offset += len(texts)

    texts = documents.select(
        col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )
    return texts.mapInArrow(
        tokenise_partition,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def _build_chunk_batch(
    doc_ids: pa.Array, token_ids: np.ndarray, token_counts: np.ndarray, capacity: int
) -> pa.RecordBatch:
    chunk_counts = -(-token_counts // capacity)
    doc_index = np.repeat(np.arange(len(token_counts)), chunk_counts)
    chunk_index = ranges(np.zeros_like(chunk_counts), chunk_counts)
    end = (token_counts - (chunk_counts - 1) * capacity)[
        doc_index
    ] + chunk_index * capacity
    length = np.minimum(end, capacity)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_index),
            "piece": chunk_index.astype(np.int32),
            "start": end - length,
            "length": length,
            "ids": array_from_offsets(
                pa.binary(), token_ids, counts_to_offsets(length) * TOKEN_DTYPE.itemsize
            ),
        }
    )
