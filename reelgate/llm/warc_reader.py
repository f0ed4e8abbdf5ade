"""Reads WARC files and assembles their records into one nested row per capture.

A capture's records can appear in any order and span multiple files. They are linked only by
``WARC-Concurrent-To``, and the direction of that reference varies between crawlers.
"""

from collections.abc import Iterable, Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    sort_array,
    split,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from reelgate.llm.tables import Scratch, materialise
from reelgate.llm.warc_format import payload_digest, read_file

# Maps output column names to WARC header fields.
_FIELDS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "date": "warc-date",
    "target_uri": "warc-target-uri",
    "concurrent_to": "warc-concurrent-to",
    "refers_to": "warc-refers-to",
    "stated_digest": "warc-payload-digest",
}
_RECORD_SCHEMA = pa.schema(
    {"path": pa.string(), "record_no": pa.int64()}
    | dict.fromkeys([*_FIELDS, "http_head", "payload_digest"], pa.string())
    | {"payload_bytes": pa.int64(), "payload": pa.binary()}
)
_RESPONSE_TYPES = ("response", "revisit", "resource")
_AUXILIARY_TYPES = ("request", "metadata")
_BATCH_BYTES, _BATCH_ROWS = 8 << 20, 4096


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the ``path`` of every ``.warc`` and ``.warc.gz`` file in a folder."""
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    return reader.load(folder).select("path")


def read_records(archives: DataFrame, payloads: bool = True) -> DataFrame:
    """Read and materialise all records of the files in the ``path`` column, streaming each file in one task.

    ``payload_bytes`` and ``payload_digest`` are computed from the raw bytes after ``http_head``. If ``payloads``
    is false, response payloads are measured but dropped. Corrupt data becomes a row with ``record_type``
    ``damaged`` and the reason as its payload. A missing record id is generated from the path and record number.
    """

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, batch_bytes = [], 0
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            for record_no, (fields, block) in enumerate(read_file(path)):
                rows.append(_row(path, record_no, fields, block, payloads))
                batch_bytes += len(block)
                if batch_bytes >= _BATCH_BYTES or len(rows) == _BATCH_ROWS:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                    rows, batch_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)

    paths = archives.select("path")
    return materialise(
        paths.repartitionByRange(max(1, paths.count()), "path").mapInArrow(
            read_partition, from_arrow_schema(_RECORD_SCHEMA)
        )
    )


def _row(
    path: str, record_no: int, fields: dict[str, str], block: bytes, payloads: bool
) -> dict:
    row = {column: fields.get(name) for column, name in _FIELDS.items()}
    if fields.get("content-type", "").startswith("application/http"):
        http_head, _, block = block.partition(
            b"\r\n\r\n" if block[: block.find(b"\n")].endswith(b"\r") else b"\n\n"
        )
        row["http_head"] = http_head.decode("latin-1")
    is_response = row["record_type"] in _RESPONSE_TYPES
    return row | {
        "path": path,
        "record_no": record_no,
        "record_id": row["record_id"] or f"<{path}#{record_no}>",
        "payload_digest": payload_digest(block) if is_response else None,
        "payload_bytes": len(block),
        "payload": block if payloads or not is_response else None,
    }


def assemble_captures(records: DataFrame, records_per_row: int = 1000) -> DataFrame:
    """Group records into one row per capture, with ``capture_id``, ``response``, ``requests`` and ``metadata``.

    ``response`` holds a response, revisit or resource record. Each request or metadata record is assigned to the
    nearest response, following links in either direction to any depth, with ties broken by the smallest id. A record
    with no reachable response becomes a capture with a null ``response``. Records are deduplicated by id, keeping
    the first in file order, and other record types are dropped. A capture with more than ``records_per_row``
    request and metadata records is split across multiple rows, numbered by ``part``.
    """
    record = struct(*_RECORD_SCHEMA.names)
    deduplicated = records.where(
        col("record_type").isin(*_RESPONSE_TYPES, *_AUXILIARY_TYPES)
    ).groupBy("record_id")
    deduplicated = materialise(deduplicated.agg(F.min(record).alias("record")))
    is_response = col("record.record_type").isin(*_RESPONSE_TYPES)
    response_records = deduplicated.where(is_response)
    auxiliary_records = deduplicated.where(~is_response)

    capture_ids = _resolve_capture_ids(deduplicated, response_records)
    oversized = (
        capture_ids.groupBy("capture_id")
        .agg(ceil(count("*") / records_per_row).alias("parts"))
        .where("parts > 1")
    )

    def collect_records(record_type: str) -> Column:
        return sort_array(
            collect_list(when(col("record.record_type") == record_type, col("record")))
        )

    nested = (
        auxiliary_records.join(capture_ids, "record_id", "left")
        .withColumn("capture_id", coalesce("capture_id", "record_id"))
        .join(materialise(oversized), "capture_id", "left")
        .groupBy(
            "capture_id",
            expr("int(pmod(hash(record_id), coalesce(parts, 1)))").alias("part"),
        )
        .agg(
            collect_records("request").alias("requests"),
            collect_records("metadata").alias("metadata"),
        )
    )
    responses = response_records.selectExpr(
        "record_id as capture_id", "0 as part", "record as response"
    )
    captures = responses.join(nested, ["capture_id", "part"], "full")
    return captures.withColumns(
        {name: coalesce(name, array()) for name in ("requests", "metadata")}
    )


def _resolve_capture_ids(records: DataFrame, responses: DataFrame) -> DataFrame:
    """Map each ``record_id`` that can reach a response to the nearest one, using breadth-first search."""
    references = records.select(
        "record_id", explode(split("record.concurrent_to", " ")).alias("other")
    )
    edges = references.selectExpr(
        "stack(2, record_id, other, other, record_id) as (record_id, other)"
    )
    edges = edges.where("record_id != '' and other != ''").join(
        responses, "record_id", "anti"
    )
    frontier = responses.selectExpr("record_id", "record_id as capture_id")
    levels = []
    with Scratch(records.sparkSession, "captures") as scratch:
        while not levels or not (edges.isEmpty() or frontier.isEmpty()):
            neighbours = edges.join(
                frontier.withColumnRenamed("record_id", "other"), "other"
            )
            frontier = scratch.store(
                neighbours.groupBy("record_id").agg(
                    F.min("capture_id").alias("capture_id")
                )
            )
            edges = scratch.store(edges.join(frontier, "record_id", "anti"))
            levels.append(frontier)
        return materialise(reduce(DataFrame.unionByName, levels))
