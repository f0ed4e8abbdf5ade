"""Test the queries and the pipeline against brute-force references on the smallest dataset."""

import base64
import hashlib
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

import corpus_pipeline
from reelgate.llm import queries
from reelgate.llm.tables import materialise
from tests.llm.brute_force import (
    PII_PATTERNS,
    assert_near_targets,
    find_base_pii_spans,
    cluster_near_duplicates,
    chunk_tokens,
    compute_text_stats,
    compute_recall,
    remove_repeated_text,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, with_extra_columns, split_words
from tests.support.live import simulate_executor_loss
from tests.support.tables import read_rows


@pytest.fixture(scope="module")
def folder(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="module")
def texts(folder) -> dict[int, str]:
    return {row["doc_id"]: row["text"] for row in read_rows(folder, "documents")}


@pytest.fixture(scope="module")
def empty_folder(folder, tmp_path_factory) -> str:
    empty_dir = tmp_path_factory.mktemp("empty")
    for name in (
        "documents.parquet",
        "labels.parquet",
        "pages.parquet",
        "embeddings.parquet",
    ):
        pq.write_table(pq.read_table(Path(folder) / name).slice(0, 0), empty_dir / name)
    return str(empty_dir)


def test_personal_data(spark, folder, texts):
    result = queries.personal_data(spark, folder).collect()
    assert sorted(row.doc_id for row in result) == sorted(texts)
    for row in result:
        spans = find_base_pii_spans(texts[row.doc_id])
        serialised = ",".join(":".join(map(str, span)) for span in spans)
        assert row.base_sha256 == hashlib.sha256(
            serialised.encode()
        ).hexdigest() and row.spans.startswith(serialised)
        assert all(row[f"n_{kind}"] == serialised.count(kind) for kind in PII_PATTERNS)


def test_archived_pages(spark, folder, tmp_path):
    pages = read_rows(folder, "pages")
    pages += [
        pages[0] | {"page_id": -1},
        pages[0] | {"page_id": 10**12},
        {"page_id": -2},
        {"page_id": -3, "html": ""},
    ]
    pq.write_table(pa.Table.from_pylist(pages), tmp_path / "pages.parquet")
    payloads = {page["page_id"]: (page.get("html") or "").encode() for page in pages}
    expected = []
    for page_id, payload in sorted(payloads.items()):
        original_id = max(
            other_id for other_id in payloads if payloads[other_id] == payload
        )
        type_and_ref = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        expected.append(
            (
                page_id,
                len(payload),
                base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                *type_and_ref,
            )
        )
    assert (
        sorted(map(tuple, queries.archived_pages(spark, str(tmp_path)).collect()))
        == expected
    )


@pytest.mark.parametrize(
    ("query", "label", "folds", "fold", "threshold"),
    [
        (queries.toxicity_scores, "toxic", 5, 0, 0.5),
        (queries.quality_scores, "quality", 4, 2, 0.7),
    ],
)
def test_classifier_accuracy_on_held_out_labels(
    spark, data_root, query, label, folds, fold, threshold
):
    folder = str(data_root / "sf0.01")
    result = {row.doc_id: row for row in query(spark, folder).collect()}
    for doc_id, row in result.items():
        assert row.held_out == (zlib.crc32(str(doc_id).encode()) % folds == fold)
        assert row.predicted == (row.score >= threshold)
    held_out = [
        row for row in read_rows(folder, "labels") if result[row["doc_id"]].held_out
    ]
    assert (
        np.mean([result[row["doc_id"]].predicted == row[label] for row in held_out])
        > 0.95
    )


def test_nearest_neighbours(spark, folder):
    vectors = {
        row["vec_id"]: row["embedding"] for row in read_rows(folder, "embeddings")
    }
    result = queries.nearest_neighbours(spark, folder).collect()
    assert {row.query_id for row in result} == {
        vec_id for vec_id in vectors if vec_id % 20 == 0
    }
    assert compute_recall(result, vectors, 20) > 0.99


def test_quality_verdicts(spark, folder, texts):
    actual = {
        row.doc_id: row[1:6]
        for row in queries.quality_verdicts(spark, folder).collect()
    }
    assert actual == {
        doc_id: compute_text_stats(text) for doc_id, text in texts.items()
    }


def test_source_mix(spark, folder, texts):
    usage = queries.source_mix(spark, folder).collect()
    assert {row.doc_id: row["size"] for row in usage} == {
        doc_id: len(split_words(text)) for doc_id, text in texts.items()
    }
    assert_near_targets(usage)


def test_packed_sequences(spark, folder, texts):
    result = queries.packed_sequences(spark, folder).select(
        "doc_id", "piece", "start", "ids_crc32"
    )
    chunks = (
        (doc_id, *chunk)
        for doc_id, text in texts.items()
        for chunk in chunk_tokens(text, 2048)
    )
    assert sorted(map(tuple, result.collect())) == sorted(
        (*chunk_key, zlib.crc32(ids)) for *chunk_key, ids in chunks
    )


def test_pipeline_stages_tolerate_executor_loss_after_every_write(
    spark, folder, monkeypatch
):
    original_save = DataFrameWriter.save

    def save_with_executor_loss(writer, path):
        original_save(writer, path)
        simulate_executor_loss(spark)

    monkeypatch.setattr(DataFrameWriter, "save", save_with_executor_loss)
    rows = read_rows(folder, "documents")
    whitespace_variants = [
        row | {"doc_id": row["doc_id"] + 10**6, "text": row["text"].replace(" ", "  ")}
        for row in rows[:20]
    ]
    edge_cases = [
        {"doc_id": -1 - i, "text": text} for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    docs_df = spark.createDataFrame(
        pa.Table.from_pylist([*rows, *whitespace_variants, *edge_cases])
    )
    docs_df = with_extra_columns(
        docs_df, "score", "n_removed_lines", "kept", "shard", "others"
    )
    input_dtypes, stage_outputs = docs_df.dtypes, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = materialise(stage(spark, docs_df, folder))
        stage_outputs.append(docs_df.orderBy("doc_id").collect())
    filtered, cleaned, deduplicated, mixed, packed = stage_outputs

    retained_ids = {row.doc_id for row in filtered}
    assert (
        np.mean(
            [
                (row["doc_id"] in retained_ids) == row["quality"]
                for row in read_rows(folder, "labels")
            ]
        )
        > 0.9
    )
    reference_cleaned = zip(
        filtered, remove_repeated_text([row.text or "" for row in filtered])
    )
    expected = [
        text
        for row, text in reference_cleaned
        if split_words(text) or text == (row.text or "")
    ]
    assert [row.text or "" for row in cleaned] == expected
    assert all(row.n_chars == len(row.text) for row in cleaned if row.text)
    representative_indices = sorted(
        {index for _, index in cluster_near_duplicates([row.text for row in cleaned])}
    )
    assert (
        deduplicated == [cleaned[index] for index in representative_indices] != cleaned
    )
    assert set(mixed) <= set(deduplicated) and set(Counter(mixed).values()) == {1, 2}
    expected_chunks = Counter(
        (row.doc_id, *chunk) for row in mixed for chunk in chunk_tokens(row.text, 2048)
    )
    assert (
        Counter((row.doc_id, row.piece, row.start, row.ids) for row in packed)
        == expected_chunks
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.personal_data,
        queries.archived_pages,
        queries.toxicity_scores,
        queries.nearest_neighbours,
        queries.quality_verdicts,
        corpus_pipeline.run,
    ],
)
def test_empty_tables_give_empty_results(spark, empty_folder, query):
    assert query(spark, empty_folder).collect() == []
