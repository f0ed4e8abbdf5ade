"""Queries that run each corpus operator with its production parameters on the full tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    crc32,
    get,
    regexp_extract,
    sha2,
    size,
    transform,
)

from reelgate.llm.line_dedup import remove_repeated_lines
from reelgate.llm.mixing import MixConfig, mix_sources
from reelgate.llm.near_dedup import mark_near_duplicates
from reelgate.llm.neighbours import build_index, search
from reelgate.llm.packing import pack_pieces
from reelgate.llm.pii import TERM_KIND, sanitise
from reelgate.llm.pii_patterns import DETECTORS
from reelgate.llm.quality_classifier import score_quality, train_quality_model
from reelgate.llm.quality_rules import apply_quality_rules, learn_quality_rules
from reelgate.llm.tables import materialise
from reelgate.llm.text_statistics import COUNT_COLUMNS
from reelgate.llm.tokens import tokenise_and_chunk, resolve_tokenizer_path
from reelgate.llm.toxicity import score_toxicity, train_toxicity_model
from reelgate.llm.warc_reader import assemble_captures, read_records
from reelgate.llm.warc_writer import PAGE_ID_FIELD, write_archives
from reelgate.storage import create_workspace

MIN_TOXICITY = 0.5
MIN_QUALITY = 0.7
MIX_CONFIG = MixConfig(weights=(3, 1, 2), budget=1.5, max_epochs=2)
VOCABULARY = "byte_bpe_50k.json"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_labels(spark: SparkSession, data_dir: str, column: str) -> DataFrame:
    """Read ``doc_id`` and ``column``, aliased to ``label``, from the ``labels`` table."""
    return read_table(spark, data_dir, "labels").select(
        "doc_id", col(column).alias("label")
    )


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether a document belongs to the given holdout fold. False for a null ``doc_id``."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def in_quality_holdout() -> Column:
    return in_fold(2, 4)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate runs of lines, keeping the first occurrence, and return each document's text and removed runs."""
    cleaned = remove_repeated_lines(read_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "text", "n_removed_lines", "removed_runs")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII counts by kind, a digest of the PII offsets, all masked spans and sanitised text."""

    def filter_spans(kind: str) -> Column:
        return F.filter("spans", lambda span: span["kind"] == kind)

    def format_spans(*kinds: str) -> Column:
        spans = concat(*map(filter_spans, kinds))
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return sanitise(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in DETECTORS
        ),
        sha2(format_spans(*DETECTORS), 256).alias("base_sha256"),
        format_spans(*DETECTORS, TERM_KIND).alias("spans"),
        "sanitised_text",
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files, read them back, and return each page's capture with revisits resolved."""
    archives = write_archives(
        read_table(spark, data_dir, "pages"), create_workspace(spark, "archives").path
    )
    page_id = regexp_extract(
        get("metadata.payload", 0).cast("string"), rf"{PAGE_ID_FIELD}: (-?\d+)", 1
    )
    captures = materialise(
        assemble_captures(read_records(archives, payloads=False)).select(
            page_id.try_cast("long").alias("page_id"),
            "response.payload_bytes",
            "response.payload_digest",
            "response.record_type",
            coalesce("response.refers_to", "capture_id").alias("stored_in"),
        )
    )
    responses = captures.filter("record_type = 'response'")
    revisits = captures.filter("record_type = 'revisit'").select(
        "page_id", "record_type", "stored_in"
    )
    revisits = revisits.join(
        responses.drop("record_type").withColumnRenamed("page_id", "refers_to"),
        "stored_in",
    )
    return responses.unionByName(revisits, allowMissingColumns=True).drop("stored_in")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being toxic, with a 20% holdout excluded from training."""
    documents = read_table(spark, data_dir, "documents")
    is_holdout = in_fold(0, 5)
    model = train_toxicity_model(
        documents, read_labels(spark, data_dir, "toxic").filter(~is_holdout)
    )
    return _select_predictions(
        score_toxicity(documents, model), is_holdout, MIN_TOXICITY
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 20th embedding, find the top 20 neighbours by inner product among all embeddings."""
    vectors = read_table(spark, data_dir, "embeddings")
    return search(build_index(vectors), vectors.filter("vec_id % 20 = 0"), k=20)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether it is kept as the cluster's representative."""
    marked = mark_near_duplicates(read_table(spark, data_dir, "documents"))
    return marked.select("doc_id", "n_shingles", "component_id", "kept")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, with a 25% holdout excluded from training."""
    documents = read_table(spark, data_dir, "documents")
    is_holdout = in_quality_holdout()
    model = train_quality_model(
        documents, read_labels(spark, data_dir, "quality").filter(~is_holdout)
    )
    return _select_predictions(score_quality(documents, model), is_holdout, MIN_QUALITY)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic counts, whether it passes the base and learned rules, and any rejecting rule."""
    documents = read_table(spark, data_dir, "documents")
    evaluated = apply_quality_rules(
        documents,
        learn_quality_rules(documents, read_labels(spark, data_dir, "quality")),
    )
    return evaluated.select(
        "doc_id",
        *(f"statistics.{name}" for name in COUNT_COLUMNS),
        "base_failed",
        "kept",
        "rejected_by",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words the training mix uses from each document and which shards they are assigned to."""
    return mix_sources(read_table(spark, data_dir, "documents"), MIX_CONFIG).usage()


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the packed 2048-token sequences, with a checksum of its token ids."""
    chunks = tokenise_and_chunk(
        read_table(spark, data_dir, "documents"), resolve_tokenizer_path(VOCABULARY)
    )
    return pack_pieces(chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def _select_predictions(
    scored: DataFrame, is_holdout: Column, threshold: float
) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int")
    return scored.select(
        "doc_id", is_holdout.alias("held_out"), "score", predicted.alias("predicted")
    )
