"""Tests for decoding any registered record type and for late schema registration. Corrupt bodies are synthetic."""

import json
import struct
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, when

from reelgate.functions.avro_records import decode_bodies
from reelgate.functions.avro_types import record_type
from reelgate.plans.registry import decode_any_record, schema_rollout_stream
from reelgate.schemas import KEY, TOPIC_POSITION, VALUE_COLUMNS
from reelgate.settings import Settings
from reelgate.sinks.tables import BatchLog
from tests.support.brute_force import position
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.formats import (
    decode_wire_table,
    encode_frame,
    make_registry_entry,
    text,
    encode_varint,
)
from tests.support.live import (
    inject_failure_after,
    live_settings,
    read_output_table,
    running_job,
)
from tests.support.tables import (
    HOUR,
    START,
    make_log_record,
    select_columns,
    write_tables,
)

POINT = {"type": "record", "name": "Point", "fields": [{"name": "x", "type": "float"}]}
SCREENING = make_registry_entry(
    9,
    "Screening",
    ts={"type": "long", "logicalType": "timestamp-millis"},
    hall={"type": "enum", "name": "Hall", "symbols": ["SMALL", "LARGE"]},
    seats={"type": "array", "items": POINT},
    notes={
        "type": "map",
        "values": {"type": "array", "items": ["null", "boolean", "string"]},
    },
    code={"type": "fixed", "name": "Code", "size": 2},
    price=["null", "double"],
)
SCREENING_BODY = b"".join(
    [encode_varint(-5), encode_varint(1)]
    + [
        encode_varint(1),
        struct.pack("<f", 0.5),
        encode_varint(-1),
        encode_varint(4),
        struct.pack("<f", 2),
        encode_varint(0),
    ]
    + [
        encode_varint(3),
        text("a/~"),
        encode_varint(2),
        encode_varint(0),
        encode_varint(0),
        encode_varint(0),
    ]
    + [text("b"), encode_varint(1), encode_varint(1), b"\x01", encode_varint(0)]
    + [
        text("a/~"),
        encode_varint(1),
        encode_varint(2),
        text(b"\xff!"),
        encode_varint(0),
        encode_varint(0),
    ]
    + [b"\xab\x01", encode_varint(0)]
)
SCREENING_LEAVES = {
    "/ts": ("long", -5),
    "/hall": ("enum", "LARGE"),
    "/seats/0/x": ("float", 0.5),
    "/seats/1/x": ("float", 2.0),
    "/notes/b/0": ("boolean", True),
    "/notes/a~1~0/0": ("string", "�!"),
    "/code": ("fixed", "ab01"),
    "/price": ("null",),
}


def read(entry: dict, *bodies: bytes) -> list[dict]:
    decoded = decode_bodies(
        pa.array(bodies, pa.binary()), record_type(entry["schema_text"])
    )
    decoded.validate(full=True)
    return decoded.to_pylist()


def index_by_path(leaves: list[dict]) -> dict[str, tuple]:
    columns = (
        "value_type",
        "long_value",
        "double_value",
        "boolean_value",
        "text_value",
    )
    values_by_path = {
        leaf["field_path"]: tuple(
            leaf[name] for name in columns if leaf[name] is not None
        )
        for leaf in leaves
    }
    assert len(values_by_path) == len(leaves)
    return values_by_path


def test_body_truncated_at_any_offset_is_corrupt_and_has_no_leaves():
    *truncated, complete = read(
        SCREENING, *(SCREENING_BODY[:size] for size in range(len(SCREENING_BODY) + 1))
    )
    assert not any(record["intact"] or record["leaves"] for record in truncated)
    assert index_by_path(complete["leaves"]) == SCREENING_LEAVES


@settings(deadline=None, max_examples=100)
@given(
    st.lists(
        st.tuples(st.integers(0, len(SCREENING_BODY)), st.binary(max_size=12)),
        max_size=6,
    )
)
def test_corrupt_records_do_not_affect_valid_record_in_same_batch(mutations):
    corrupt_bodies = [
        SCREENING_BODY[:offset] + noise + SCREENING_BODY[offset + 1 :]
        for offset, noise in mutations
    ]
    assert (
        read(SCREENING, *corrupt_bodies, SCREENING_BODY, *corrupt_bodies)[
            len(corrupt_bodies)
        ]
        == read(SCREENING, SCREENING_BODY)[0]
    )


def test_decodes_recursive_record_to_arbitrary_depth():
    recursive_entry = make_registry_entry(
        1, "Link", number="int", next=["null", "Link"]
    )
    body = b"".join(
        encode_varint(number) + encode_varint(number < 1199) for number in range(1200)
    )
    [decoded] = read(recursive_entry, body)
    assert decoded["value"] == {"number": 0, "next": body[2:]}
    assert index_by_path(decoded["leaves"])["/next" * 1199 + "/number"] == ("int", 1199)


def test_null_array_with_oversized_item_count_is_corrupt():
    null_array_entry = make_registry_entry(
        1, "Nulls", items={"type": "array", "items": "null"}
    )
    decoded = read(
        null_array_entry,
        *(
            encode_varint(count) + encode_varint(0) * 2
            for count in (2, 2**60, -(2**63))
        ),
    )
    assert [(record["intact"], len(record["leaves"])) for record in decoded] == [
        (True, 2),
        (False, 0),
        (False, 0),
    ]


@pytest.mark.parametrize(
    "kind",
    [
        "Missing",
        "Own",
        ["int", "int"],
        ["null", ["int"]],
        {"type": "fixed", "name": "F"},
    ],
)
def test_record_type_is_none_for_invalid_schemas(kind):
    assert record_type(make_registry_entry(1, "Own", field=kind)["schema_text"]) is None
    assert record_type(json.dumps(kind)) is None


def test_same_name_in_different_namespaces_resolves_to_distinct_types():
    short_id, long_id = (
        {"type": "fixed", "name": "Id", "namespace": namespace, "size": len(namespace)}
        for namespace in ("a", "bb")
    )
    [decoded] = read(
        make_registry_entry(1, "Pair", x=short_id, y=long_id, z="a.Id"), b"1223"
    )
    assert decoded["value"] == {"x": b"1", "y": b"22", "z": b"3"}


def test_new_record_type_requires_only_a_registry_entry(spark, tmp_path):
    values = [
        encode_frame(9, SCREENING_BODY),
        encode_frame(9, SCREENING_BODY[:-1]),
        encode_frame(8),
        encode_frame(7),
        encode_frame(6),
        b"{}",
        None,
    ]
    records = [
        make_log_record(0, topic="SCREENINGS", value_bytes=value) for value in values
    ]
    registry = [
        SCREENING,
        {"schema_id": 8, "record_name": "Text", "schema_text": '"string"'},
        make_registry_entry(6, "Ping"),
    ]
    job_settings = Settings(output=str(tmp_path / "out"))
    data_dir = write_tables(
        tmp_path, {"wire_records": records * 2, "registry_schemas": registry}
    )
    assert (
        index_by_path(collect_rows(decode_any_record(spark, data_dir, job_settings)))
        == SCREENING_LEAVES
    )

    [typed_row] = collect_rows(read_output_table(spark, job_settings, "typed/schema_9"))
    assert (
        typed_row["ts"],
        typed_row["ts_"],
        typed_row["hall"],
        typed_row["seats"],
    ) == (START, -5, "LARGE", [{"x": 0.5}, {"x": 2}])
    assert typed_row["notes"] == {
        "b": [{"member0": True, "member1": None}],
        "a/~": [{"member0": None, "member1": "�!"}],
    }
    assert read_output_table(spark, job_settings, "typed/schema_6").count() == 1
    values_by_reason = {
        row.reason: row.value_bytes
        for row in read_output_table(spark, job_settings, "quarantine").collect()
    }
    assert values_by_reason == {
        "bad_body": values[1],
        "wrong_schema": encode_frame(8),
        "unknown_schema": encode_frame(7),
        "bad_frame": b"{}",
    }


def test_leaf_values_match_decoded_movies_and_ratings(spark, awkward_dir):
    leaves = collect_rows(decode_any_record(spark, awkward_dir))
    leaf_values = {
        (position(leaf), leaf["field_path"]): (leaf["text_value"], leaf["long_value"])
        for leaf in leaves
    }
    assert len(leaf_values) == len(leaves)
    for record in decode_wire_table(awkward_dir):
        for column, path in zip(
            VALUE_COLUMNS, ("/title", "/rating", "/movieId", "/score"), strict=True
        ):
            assert (
                record[column] is None
                or record[column] in leaf_values[position(record), path]
            )


def test_empty_input_returns_no_rows(spark, tmp_path):
    data_dir = write_tables(tmp_path, {"wire_records": [], "registry_schemas": []})
    assert (
        decode_any_record(spark, data_dir).isEmpty()
        and schema_rollout_stream(spark, data_dir).isEmpty()
    )


def test_late_schema_registration_releases_records_exactly_once_after_crash(
    spark, awkward_dir, tmp_path
):
    job_settings = Settings(output=str(tmp_path))
    registered_at = START + 360 * HOUR
    registry_df = spark.read.parquet(f"{awkward_dir}/registry_schemas.parquet")
    registrations_df = registry_df.withColumn(
        "arrived_at", when(col("schema_id") != 1, lit(registered_at))
    )
    # The fourth append writes the released records before they are removed from quarantine.
    with inject_failure_after(BatchLog, "append", 4):
        schema_rollout_stream(spark, awkward_dir, job_settings, registrations_df)
    result_df = schema_rollout_stream(
        spark, awkward_dir, job_settings, registrations_df
    )

    expected = decode_wire_table(awkward_dir)
    for record in expected:
        arrived_before_schema = (
            record["schema_id"] not in (None, 1)
            and record["arrived_at"] < registered_at
        )
        record["outcome"] = (
            "quarantined"
            if record["reason"]
            else "released" if arrived_before_schema else "direct"
        )
        record[KEY] = None if record["reason"] else record[KEY]
    assert len(Counter(record["outcome"] for record in expected)) == 3
    assert_same_rows(
        result_df,
        select_columns(
            expected,
            [
                *TOPIC_POSITION,
                "ts",
                "outcome",
                "reason",
                KEY,
                "schema_id",
                *VALUE_COLUMNS,
            ],
        ),
    )


def test_running_job_releases_quarantined_records_without_new_records(
    spark, tmp_path, few_partitions
):
    job_settings = live_settings(tmp_path)
    record = make_log_record(
        0, topic="MOVIES", key_bytes=b"k", value_bytes=encode_frame(300, text("T"))
    )
    data_dir = write_tables(
        tmp_path, {"wire_records": [record], "registry_schemas": []}
    )
    with running_job(spark, schema_rollout_stream, data_dir, job_settings) as catch_up:
        catch_up()
        assert [
            row.reason
            for row in read_output_table(spark, job_settings, "quarantine").collect()
        ] == ["unknown_schema"]
        write_tables(
            tmp_path,
            {"registry_schemas": [make_registry_entry(300, "Movie", title="string")]},
        )
        catch_up()
        assert read_output_table(spark, job_settings, "quarantine").isEmpty()
        write_tables(tmp_path, {"wire_records": [record]})
        catch_up()
    [typed_row] = read_output_table(spark, job_settings, "records").collect()
    assert (typed_row.outcome, typed_row.title) == ("released", "T")
