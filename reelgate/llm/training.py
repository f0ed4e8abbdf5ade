"""Bounded, deterministic sampling of labelled texts for classifier training."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, octet_length, xxhash64

from reelgate.llm.tables import text_or_empty


def sample_labelled_texts(
    documents: DataFrame,
    labels: DataFrame,
    rows_per_label: int,
    bytes_per_label: float = float("inf"),
) -> DataFrame:
    """Sample distinct, untruncated ``text`` values with their ``label`` and a pseudo-random sort key, ``lot``.

    ``labels`` has ``doc_id`` and ``label``; rows with a null id or a label other than 0 or 1 are ignored.
    Texts with multiple labels are resolved by majority vote, with ties going to 1. For each label, the first
    ``rows_per_label`` texts by ``lot`` (the text hash) are considered, and each is kept if it fits in the
    remaining ``bytes_per_label`` budget.
    """
    texts = documents.select(
        col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )
    texts = texts.withColumn("lot", xxhash64("text"))
    valid_labels = labels.selectExpr(
        "bigint(doc_id) as doc_id", "int(label) as label"
    ).filter("label in (0, 1)")
    labelled = (
        texts.select("doc_id", "lot", octet_length("text").alias("bytes"))
        .join(valid_labels.groupBy("doc_id").agg(avg("label").alias("label")), "doc_id")
        .groupBy("lot")
        .agg(
            F.round(avg("label")).cast("int").alias("label"),
            F.max("bytes").alias("bytes"),
        )
    )
    negatives, positives = (
        labelled.filter(col("label") == label).orderBy("lot").limit(rows_per_label)
        for label in (0, 1)
    )
    remaining_bytes = [bytes_per_label, bytes_per_label]
    selected_rows = []
    for text_hash, label, size in sorted(negatives.union(positives).collect()):
        if size <= remaining_bytes[label]:
            remaining_bytes[label] -= size
            selected_rows.append({"lot": text_hash, "label": label})
    sample_keys = pa.Table.from_pylist(
        selected_rows, pa.schema({"lot": pa.int64(), "label": pa.int32()})
    )
    sample = texts.join(
        broadcast(documents.sparkSession.createDataFrame(sample_keys)), "lot"
    )
    return sample.select("lot", "text", "label").dropDuplicates(["lot"])
