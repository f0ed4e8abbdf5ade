"""Record-at-a-time reference implementations of the Avro and JSON value formats."""

import io
import json
import struct

from reelgate.schemas import MOVIE, RATING
from tests.support.brute_force import distinct
from tests.support.tables import read_rows

_SIDE_BY_TOPIC = {"MOVIES": MOVIE, "RATINGS": RATING}
_NULL_VALUES = dict.fromkeys(["title", "rating", "movie_id", "score"])


def encode_varint(value: int) -> bytes:
    remaining = 2 * value if value >= 0 else -2 * value - 1
    encoded = bytearray()
    while remaining >= 128:
        remaining, low_bits = divmod(remaining, 128)
        encoded.append(128 + low_bits)
    return bytes([*encoded, remaining])


def text(value: str | bytes) -> bytes:
    data = value.encode() if isinstance(value, str) else value
    return encode_varint(len(data)) + data


def encode_frame(schema_id: int, *parts: bytes) -> bytes:
    return struct.pack(">bi", 0, schema_id) + b"".join(parts)


def encode_movie_frame(title: str, rating: int | None) -> bytes:
    return encode_frame(
        1,
        text(title),
        (
            encode_varint(0)
            if rating is None
            else encode_varint(1) + encode_varint(rating)
        ),
    )


def make_registry_entry(schema_id: int, name: str, **fields) -> dict:
    schema = {
        "type": "record",
        "name": name,
        "fields": [
            {"name": field_name, "type": avro_type}
            for field_name, avro_type in fields.items()
        ],
    }
    return {
        "schema_id": schema_id,
        "record_name": name,
        "schema_text": json.dumps(schema),
    }


def murmur2(data: bytes) -> int:
    multiplier, modulus = 0x5BD1E995, 2**32
    state = 0x9747B28C ^ len(data)
    aligned_length = len(data) - len(data) % 4
    for (word,) in struct.iter_unpack("<I", data[:aligned_length]):
        word = word * multiplier % modulus
        state = (
            state * multiplier % modulus ^ (word ^ word >> 24) * multiplier % modulus
        )
    if data[aligned_length:]:
        state = (
            (state ^ int.from_bytes(data[aligned_length:], "little"))
            * multiplier
            % modulus
        )
    state = (state ^ state >> 13) * multiplier % modulus
    return state ^ state >> 15


def home_partition(key: str) -> int:
    return murmur2(key.encode()) % 2**31 % 12


def decode_wire_table(data_dir: str) -> list[dict]:
    """Return each distinct ``wire_records`` row with its decoded values or failure reason. Schemas must be flat."""
    registry = {
        row["schema_id"]: row for row in read_rows(data_dir, "registry_schemas")
    }
    records = []
    for row in distinct(read_rows(data_dir, "wire_records")):
        key = (
            None
            if row["key_bytes"] is None
            else row["key_bytes"].decode(errors="replace")
        )
        metadata = {
            "side": _SIDE_BY_TOPIC.get(row["topic"]),
            "movie_key": key,
            "is_tombstone": row["value_bytes"] is None,
        }
        decoded = _decode_frame(metadata["side"], row["value_bytes"], registry)
        records.append(
            {
                **row,
                **metadata,
                **_NULL_VALUES,
                "schema_id": None,
                "reason": None,
                **decoded,
            }
        )
    return records


def _decode_frame(side: str | None, value: bytes | None, registry: dict) -> dict:
    if side is None:
        return {"reason": "unknown_topic"}
    if value is None:
        return {}
    if len(value) < 5 or value[0] != 0:
        return {"reason": "bad_frame"}
    entry = registry.get(struct.unpack(">i", value[1:5])[0])
    if entry is None:
        return {"reason": "unknown_schema"}
    try:
        types = {
            field["name"]: field["type"]
            for field in json.loads(entry["schema_text"])["fields"]
        }
    except ValueError:
        types = {}
    if side == MOVIE:
        is_optional_int = types.get("rating", "int") in (
            "int",
            ["null", "int"],
            ["int", "null"],
        )
        is_compatible = (
            entry["record_name"] == "Movie"
            and types.get("title") == "string"
            and is_optional_int
        )
    else:
        is_compatible = (
            entry["record_name"],
            types.get("movieId"),
            types.get("score"),
        ) == ("Rating", "string", "int")
    if not is_compatible:
        return {"reason": "wrong_schema"}
    body = io.BytesIO(value[5:])
    try:
        return {
            "schema_id": entry["schema_id"],
            **_extract_values(
                side, {name: _read_avro_value(body, types[name]) for name in types}
            ),
        }
    except ValueError:
        return {"reason": "bad_body"}


def _read_avro_value(body: io.BytesIO, avro_type: str | list):
    def read_bytes(size: int) -> bytes:
        if not 0 <= size <= len(body.getvalue()) - body.tell():
            raise ValueError("the body ends early")
        return body.read(size)

    def read_varint(min_value: int, max_value: int) -> int:
        varint_bytes = [read_bytes(1)[0]]
        while varint_bytes[-1] >= 128:
            varint_bytes.append(read_bytes(1)[0])
        value_bits, sign_bit = divmod(
            sum(byte % 128 * 128**i for i, byte in enumerate(varint_bytes)), 2
        )
        value = -value_bits - 1 if sign_bit else value_bits
        if not min_value <= value <= max_value:
            raise ValueError("the number is out of range")
        return value

    if isinstance(avro_type, list):
        return _read_avro_value(body, avro_type[read_varint(0, len(avro_type) - 1)])
    if avro_type == "string":
        return read_bytes(read_varint(0, 2**63 - 1)).decode(errors="replace")
    if avro_type in ("int", "long"):
        bound = 2**31 if avro_type == "int" else 2**63
        return read_varint(-bound, bound - 1)
    return read_bytes({"null": 0, "boolean": 1, "double": 8}[avro_type]) or None


def _extract_values(side: str, fields: dict) -> dict:
    if side == MOVIE:
        return {"title": fields.get("title"), "rating": fields.get("rating")}
    return {"movie_id": fields.get("movieId"), "score": fields.get("score")}


def decode_json_table(data_dir: str) -> list[dict]:
    """Return each distinct MOVIES or RATINGS row in ``json_records`` with its parse status and values."""
    return [
        {
            **row,
            "side": _SIDE_BY_TOPIC[row["topic"]],
            **_NULL_VALUES,
            **_parse_json_value(_SIDE_BY_TOPIC[row["topic"]], row["value_json"]),
        }
        for row in distinct(read_rows(data_dir, "json_records"))
        if row["topic"] in _SIDE_BY_TOPIC
    ]


def _parse_json_value(side: str, value: str | None) -> dict:
    if value is None:
        return {"status": "tombstone"}
    try:
        parsed = json.loads(value, parse_constant=int)
    except ValueError:
        return {"status": "malformed"}
    values = _extract_values(side, parsed if isinstance(parsed, dict) else {})
    str_field, int_field = values.values()
    is_int_field_valid = (
        type(int_field) is int and -(2**31) <= int_field < 2**31
    ) or (side == MOVIE and int_field is None)
    return (
        {"status": "ok", **values}
        if isinstance(str_field, str) and is_int_field_valid
        else {"status": "invalid"}
    )
