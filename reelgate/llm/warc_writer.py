"""Writes pages as WARC captures, deduplicating payloads with revisit records."""

import hashlib
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain
from string import punctuation
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, sha2, struct, unhex, when

from reelgate.llm.tables import Scratch, materialise, text_or_empty
from reelgate.llm.warc_format import format_record, payload_digest, write_file
from reelgate.storage import Folder

PAGE_ID_FIELD = "page-id"

_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write ``pages`` (``page_id``, ``url``, ``html``) to a new or empty shared folder, one ``.warc.gz`` per task.

    Each page produces a request, a response with the HTML in UTF-8, and a metadata record with its id. Identical
    payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id (nulls sort lowest),
    then the largest URL, gets the response, and the others get a revisit record that refers to it. Null HTML is
    treated as empty and a null URL as ``about:blank``. Rows are deduplicated on the three columns, and any other
    columns are ignored.

    Returns each file's ``path`` and number of ``records``. A retried task overwrites its own file.
    """
    target = Folder(pages.sparkSession, folder)
    if target.names():
        raise FileExistsError(f"{folder} is not empty")
    folder = target.create().path
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            record
            for batch in batches
            for row in batch.to_pylist()
            for record in _format_capture_records(date, **row)
        )
        if first := next(records, None):
            path = f"{folder}/part-{TaskContext.get().partitionId():06d}.warc.gz"
            yield pa.record_batch(
                {"path": [path], "records": [write_file(path, chain([first], records))]}
            )

    page = struct(
        col("page_id").cast("long").alias("page_id"),
        col("url").cast("string").alias("url"),
    )
    df = pages.select(
        page.alias("page"), text_or_empty("html").cast("binary").alias("payload")
    )
    with Scratch(pages.sparkSession, "warc") as scratch:
        return materialise(
            _with_originals(df, min_revisit_bytes, scratch).mapInArrow(
                write_partition, "path string, records long"
            )
        )


def _with_originals(
    df: DataFrame, min_revisit_bytes: int, scratch: Scratch
) -> DataFrame:
    """Add an ``original`` column holding the page that each revisit refers to.

    Payloads are compared by SHA-256 because SHA-1 is vulnerable to collision attacks.
    """
    df = df.withColumn("content", unhex(sha2("payload", 256)))
    originals = df.groupBy("content").agg(
        F.max("page").alias("original"), count("*").alias("copies")
    )
    originals = scratch.store(originals.filter("copies > 1").drop("copies"))
    is_revisit = (col("page") != col("original")) & (
        length("payload") >= min_revisit_bytes
    )
    duplicates = df.join(originals, "content").dropDuplicates(["content", "page"])
    duplicates = duplicates.select(
        "page", "payload", when(is_revisit, col("original")).alias("original")
    )
    return duplicates.unionByName(
        df.join(originals, "content", "anti").drop("content"), allowMissingColumns=True
    )


def _target_uri(page: dict) -> str:
    return quote(page["url"] or "about:blank", safe=punctuation)


def _record_id(role: str, page: dict, digest: str) -> str:
    """Build a deterministic record id, so that a revisit can reference a response written by another task."""
    id_hash = hashlib.sha1(repr((role, page["page_id"], page["url"], digest)).encode())
    return f"<{uuid.UUID(bytes=id_hash.digest()[:16], version=5).urn}>"


def _format_capture_records(
    date: str, page: dict, payload: bytes, original: dict | None
) -> Iterator[bytes]:
    digest = payload_digest(payload)
    uri = _target_uri(page)
    response_id = _record_id("answer", page, digest)

    def build_record(
        record_type: str,
        record_id: str,
        content_type: str,
        block: bytes,
        extra_fields: dict[str, str],
    ) -> bytes:
        fields = {
            "WARC-Type": record_type,
            "WARC-Record-ID": record_id,
            "WARC-Date": date,
            "WARC-Target-URI": uri,
        }
        return format_record(
            fields | extra_fields | {"Content-Type": content_type}, block
        )

    def build_auxiliary_record(
        record_type: str, content_type: str, block: str
    ) -> bytes:
        link = {"WARC-Concurrent-To": response_id}
        return build_record(
            record_type,
            _record_id(record_type, page, digest),
            content_type,
            block.encode(),
            link,
        )

    host, _, resource = uri.partition("://")[2].partition("#")[0].partition("/")
    yield build_auxiliary_record(
        "request",
        "application/http; msgtype=request",
        f"GET /{resource} HTTP/1.1\r\nHost: {host}\r\n\r\n",
    )

    http_head = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    fields = {"WARC-Payload-Digest": f"sha1:{digest}"}
    if original is None:
        yield build_record(
            "response",
            response_id,
            "application/http; msgtype=response",
            http_head + payload,
            fields,
        )
    else:
        fields["WARC-Profile"] = _IDENTICAL_PAYLOAD_PROFILE
        fields["WARC-Refers-To"] = _record_id("answer", original, digest)
        fields["WARC-Refers-To-Target-URI"] = _target_uri(original)
        fields["WARC-Refers-To-Date"] = date
        yield build_record(
            "revisit",
            response_id,
            "application/http; msgtype=response",
            http_head,
            fields,
        )

    page_id = page["page_id"]
    yield build_auxiliary_record(
        "metadata",
        "application/warc-fields",
        "" if page_id is None else f"{PAGE_ID_FIELD}: {page_id}\r\n",
    )
