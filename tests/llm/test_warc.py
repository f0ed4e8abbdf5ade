"""Test WARC round trips and the grouping of records into captures."""

import gzip
import zlib
from pathlib import Path

import pytest

from reelgate.llm.warc_format import format_record, read_file, write_file
from reelgate.llm.warc_reader import assemble_captures, list_archives, read_records
from reelgate.llm.warc_writer import write_archives
from tests.llm.corpus import with_extra_columns

PAGE_SCHEMA = "page_id long, url string, html string"


def record(kind: str, name: str, *concurrent_ids: str) -> bytes:
    links = "".join(
        f"\r\nWARC-Concurrent-To: <{record_id}>" for record_id in concurrent_ids
    )
    return format_record(
        {"WARC-Type": kind, "WARC-Record-ID": f"<{name}>{links}"}, name.encode()
    )


def test_pages_round_trip_and_payloads_are_deduplicated(spark, tmp_path):
    edge_case_html = "é😀\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\x00"
    pages = [
        (1, "http://a.example/x?y", "same"),
        (3, "http://b.example", "same"),
        (None, "http://c.example", "same"),
    ]
    pages += [
        (4, None, None),
        (5, "http://a.example/\r\né", ""),
        (6, "", edge_case_html),
        (6, "other", "x" * 3_000_000),
    ]
    output_dir = str(tmp_path / "with space")
    manifest = write_archives(
        with_extra_columns(
            spark.createDataFrame(pages + pages[:2], PAGE_SCHEMA), "page"
        ),
        output_dir,
        1,
    ).collect()
    assert sum(row.records for row in manifest) == 3 * len(pages)
    first_member = zlib.decompressobj(31).decompress(
        Path(manifest[0].path).read_bytes()
    )
    assert (
        first_member.startswith(b"WARC/1.1\r\nWARC-Type: request\r\n")
        and first_member.count(b"WARC/1.1") == 1
    )

    captures = assemble_captures(
        read_records(list_archives(spark, output_dir))
    ).collect()
    payloads = {row.capture_id: row.response.payload for row in captures}
    actual = []
    for row in captures:
        [request], [metadata] = row.requests, row.metadata
        assert (
            request.http_head.startswith("GET /")
            and request.target_uri == row.response.target_uri
        )
        page_id = int(metadata.payload.split()[1]) if metadata.payload else None
        actual.append(
            (
                page_id,
                row.response.record_type,
                payloads[row.response.refers_to or row.capture_id].decode(),
            )
        )
    expected = [
        (page_id, "revisit" if page_id in (1, None) else "response", html or "")
        for page_id, _, html in pages
    ]
    assert sorted(actual, key=str) == sorted(expected, key=str)

    with pytest.raises(FileExistsError):
        write_archives(spark.createDataFrame(pages, PAGE_SCHEMA), output_dir)


def test_links_join_records_in_either_direction_and_across_files(spark, tmp_path):
    metadata_ids = [f"note{i:02d}" for i in range(30)]
    plain_records = [
        record("request", "q1"),
        record("metadata", "m2", "q2"),
        record("metadata", "lost", "absent"),
    ]
    plain_records += [
        record("response", "r3"),
        record("warcinfo", "info"),
        *(record("metadata", name, "r4") for name in metadata_ids),
    ]
    gzip_records = [
        record("response", "r1", "q1", "m1"),
        record("metadata", "m1"),
        record("request", "q2", "r2"),
    ]
    gzip_records += [
        record("revisit", "r2"),
        record("response", "r3"),
        record("response", "r4"),
    ]
    (tmp_path / "plain.warc").write_bytes(b"".join(plain_records))
    write_file(f"file://{tmp_path}/packed.warc.gz", gzip_records)

    captures = assemble_captures(
        read_records(list_archives(spark, str(tmp_path))), records_per_row=10
    ).collect()
    members = {}
    for row in captures:
        payloads = [
            member.payload.decode()
            for member in (row.response, *row.requests, *row.metadata)
            if member
        ]
        members[row.capture_id] = sorted(members.get(row.capture_id, []) + payloads)
        assert len(payloads) < 20
    assert members == {
        "<r1>": ["m1", "q1", "r1"],
        "<r2>": ["m2", "q2", "r2"],
        "<r3>": ["r3"],
        "<r4>": [*metadata_ids, "r4"],
        "<lost>": ["lost"],
    }


def test_links_resolve_transitively_to_nearest_response(spark, tmp_path):
    chain = [record("metadata", f"m{i}", f"m{i - 1}") for i in range(1, 7)]
    chain += [
        record("response", "r1"),
        record("request", "m0", "r1"),
        record("response", "r2", "m6"),
    ]
    cycle = [record("metadata", "a", "b"), record("metadata", "b", "a")]
    (tmp_path / "plain.warc").write_bytes(b"".join(chain + cycle))
    captures = assemble_captures(
        read_records(list_archives(spark, str(tmp_path)))
    ).collect()
    members = {
        row.capture_id: sorted(member.payload for member in row.requests + row.metadata)
        for row in captures
    }
    assert members == {
        "<r1>": [b"m0", b"m1", b"m2", b"m3"],
        "<r2>": [b"m4", b"m5", b"m6"],
        "<a>": [b"a"],
        "<b>": [b"b"],
    }


# These files are deliberately corrupted.
@pytest.mark.parametrize(
    ("content", "kinds"),
    [
        (b"", []),
        (
            record("request", "a") + b"noise\nmore\n" + record("response", "b"),
            ["request", "damaged", "response"],
        ),
        (
            record("request", "a")
            + b"WARC/1.0\r\nContent-Length: 999999999999999\r\n\r\nx",
            ["request", "damaged"],
        ),
        (
            gzip.compress(record("request", "a"))
            + gzip.compress(record("response", "b"))[:30],
            ["request", "damaged"],
        ),
    ],
    ids=["empty", "noise", "wrong length", "cut short"],
)
def test_reports_corruption_and_reads_valid_records(tmp_path, content, kinds):
    (tmp_path / "file.warc").write_bytes(content)
    assert [
        fields["warc-type"] for fields, _ in read_file(str(tmp_path / "file.warc"))
    ] == kinds
