"""Pipeline that turns raw documents into packed training sequences.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the input tables.
Every stage except the last preserves its input columns. Nulls, empty texts and duplicate rows are handled as
documented by each stage's operator, and an empty input produces an empty result.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length

from reelgate.llm.line_dedup import remove_repeated_lines
from reelgate.llm.mixing import mix_sources
from reelgate.llm.near_dedup import drop_near_duplicates
from reelgate.llm.packing import assemble_sequences, pack_pieces
from reelgate.llm.quality_classifier import score_quality, train_quality_model
from reelgate.llm.queries import (
    MIN_QUALITY,
    MIX_CONFIG,
    VOCABULARY,
    in_quality_holdout,
    read_labels,
    read_table,
)
from reelgate.llm.tables import WORD_PATTERN, materialise
from reelgate.llm.tokens import tokenise_and_chunk, resolve_tokenizer_path
from reelgate.session import build_session


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the quality classifier on the labelled documents and drop any document scoring below ``MIN_QUALITY``."""
    model = train_quality_model(
        docs, read_labels(spark, sf_dir, "quality").filter(~in_quality_holdout())
    )
    return _restore_columns(
        docs,
        score_quality(_alias_passthrough_columns(docs), model).filter(
            col("score") >= MIN_QUALITY
        ),
    )


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first occurrence of each repeated run of lines, and drop documents left with no words as a result."""
    cleaned_df = remove_repeated_lines(_alias_passthrough_columns(docs))
    filtered_df = _restore_columns(
        docs,
        cleaned_df.filter(
            (col("n_removed_lines") == 0) | col("text").rlike(WORD_PATTERN)
        ),
    )
    return (
        filtered_df.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else filtered_df
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document from each group of near-duplicates."""
    return drop_near_duplicates(docs)


def resample_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share. A document sampled twice produces two rows."""
    return _restore_columns(
        docs, mix_sources(_alias_passthrough_columns(docs), MIX_CONFIG).rows()
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise each row and return its chunks with their token ids and positions in the training sequences."""
    chunks_df = tokenise_and_chunk(docs, resolve_tokenizer_path(VOCABULARY))
    return pack_pieces(chunks_df.withColumn("ids_crc32", crc32("ids")))


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("line_dedup", deduplicate_lines),
    ("near_dedup", deduplicate_documents),
    ("source_mix", resample_by_source),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materialising each result under ``spark.checkpoint.dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir))
    return docs


def _alias_passthrough_columns(docs: DataFrame) -> DataFrame:
    """Alias passthrough columns by position so that an operator's output columns cannot overwrite them."""
    operator_columns = ("doc_id", "text", "source")
    return docs.toDF(
        *(
            name if name in operator_columns else f"_{index}"
            for index, name in enumerate(docs.columns)
        )
    )


def _restore_columns(docs: DataFrame, aliased_df: DataFrame) -> DataFrame:
    """Select the columns of ``docs`` from ``aliased_df`` and restore their original names."""
    return aliased_df.select(_alias_passthrough_columns(docs).columns).toDF(
        *docs.columns
    )


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turns raw documents into packed training sequences."
    )
    parser.add_argument(
        "data_dir", help="the folder of documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the sequences")
    args = parser.parse_args()
    assemble_sequences(
        run(build_session("corpus pipeline"), args.data_dir)
    ).write.parquet(args.output)


if __name__ == "__main__":
    main()
