"""A small synthetic dataset covering the edge cases that the schemas allow.

One hot key holds a third of the rows. Offsets are not in arrival order, timestamps tie or differ by one
microsecond, rows are duplicated, and many values are deliberately corrupted.
"""

import json
import struct
from datetime import datetime, timedelta
from random import Random

from reelgate.schemas import MOVIE
from tests.support.formats import encode_frame, make_registry_entry, text, encode_varint
from tests.support.tables import (
    HOUR,
    MICROSECOND,
    START,
    group_by_table,
    movie,
    rating,
    make_key_history,
)

_KEYS = [
    None,
    "",
    " ",
    "k1 ",
    "K1",
    " K2",
    "é",
    "É",
    "e\u0301",
    "\uffff",
    "𝒳",
    "x" * 300,
]
_KEYS += [f"k{i}" for i in range(70)] + [f"K{i}" for i in range(3, 20)]
_TITLES = [
    "",
    "null",
    "A",
    "A",
    "a",
    'say "hi"\n\\',
    "Überfahrt 🎬",
    "\x00",
    "long " * 4000,
]
_SCORES = [-(2**31), -1, 0, 12, 50, 50, 51, 51, 65, 80, 80, 100, 101, 2**31 - 1]
_DELAYS = [timedelta(0)] * 6 + [
    HOUR,
    HOUR + MICROSECOND,
    HOUR / 2,
    -HOUR / 3,
    30 * HOUR,
    -2000 * HOUR,
]

HOT_KEYS = {
    "random": make_key_history("random", Random(1).choices("MMRRRmr", k=900)),
    "one side only": make_key_history("one side", "R" * 900 + "M"),
    "strictly alternating": make_key_history("alternating", "R" + "RM" * 450),
    "tombstones only": make_key_history("tombstones", "M" + "r" * 900 + "R"),
    "one instant": make_key_history(
        "instant", Random(2).choices("MRr", k=900), gap=timedelta(0)
    ),
    "copies of one record": [
        *make_key_history("copies", "MRMRM"),
        *[rating("copies", 77, 2)] * 900,
    ],
    "null key": make_key_history(None, Random(3).choices("MRm", k=900)),
}

REGISTRY = [
    make_registry_entry(1, "Movie", title="string", rating=["null", "int"]),
    make_registry_entry(2, "Rating", movieId="string", score="int"),
    make_registry_entry(
        3,
        "Movie",
        length="long",
        rating=["int", "null"],
        note=["null", "string"],
        title="string",
    ),
    make_registry_entry(
        -4, "Rating", weight="double", score="int", checked="boolean", movieId="string"
    ),
    make_registry_entry(5, "Movie", title="string"),
    make_registry_entry(6, "Movie", title=["null", "string"]),
    make_registry_entry(7, "Rating", movieId="string", score="long"),
    make_registry_entry(8, "Ping", sent="long"),
    {"schema_id": 9, "record_name": "Movie", "schema_text": "{not a schema"},
]

# Synthetic payloads, deliberately corrupted for the tests.
_MALFORMED_FRAMES = [
    b"",
    b"\x00\x00\x00\x01",
    b"\x01" + encode_frame(1, text("x"), encode_varint(0))[1:],
    b'{"title": "plain"}',
    *(
        encode_frame(schema_id, text("x"), encode_varint(60))
        for schema_id in (-1, 1, 2, 6, 7, 8, 9, 2**31 - 1)
    ),
    *(
        encode_frame(schema_id, body)
        for schema_id in (1, 2)
        for body in (b"", b"\x80", encode_varint(-2), encode_varint(9) + b"cut")
    ),
    *(
        encode_frame(
            schema_id,
            text(b"\xff\xed\xa0\x80\xe2"),
            encode_varint(1),
            encode_varint(70),
            b"more",
        )
        for schema_id in (1, 2)
    ),
    encode_frame(1, text("x"), encode_varint(-1)),
    encode_frame(1, text("x"), encode_varint(1), encode_varint(2**31)),
    encode_frame(2, text("x"), encode_varint(-(2**31) - 1)),
    encode_frame(2, encode_varint(2**62), b"x"),
    encode_frame(
        3, encode_varint(2**63), encode_varint(1), encode_varint(0), text("x")
    ),
    encode_frame(-4, b"short"),
]

# Synthetic JSON payloads that are deliberately malformed or unusual.
_MALFORMED_JSON = [
    *(
        "",
        " ",
        "null",
        "7",
        '"text"',
        "[]",
        "{}",
        "1,2",
        "1]",
        '1,"x":2',
        "\ufeff{}",
        "{",
        '{"title":"cut',
    ),
    *(
        '{"title":"T","movieId":"m",' + suffix
        for suffix in (
            '"score":60} {}',
            '"score":60}x',
            '"score":60,}',
            "'score':60}",
            '"score":060}',
            '"score":NaN}',
            '"score":60.0,"rating":6e1}',
            '"score":"60","rating":"60"}',
            '"score":true,"rating":[1]}',
            '"score":null,"rating":null}',
            '"score":2147483648,"rating":-2147483649}',
            '"SCORE":60,"Title":1}',
            '"score":60,"x":"a\tb"}',
            '"score":60,"x":"\\q"}',
            '"sc\\u006fre":60,"x":{"a":1,"a":2,"title":5}} \n',
            '"score":60} // note',
            '"score":60,"x":' + "[" * 1100 + "9" * 1100 + "]" * 1100 + "}",
        )
    ),
    '[{"title":"T","movieId":"m","score":60}]',
    '{"title":1984,"movieId":1984,"score":60}',
    '{"title":{"a":"b"},"movieId":null,"score":60}',
]


def make_edge_case_tables() -> dict[str, list[dict]]:
    rng = Random(11)
    tables = {
        **group_by_table(_random_records(rng, 1500)),
        "wire_records": [
            _to_wire_record(rng, record) for record in _random_records(rng, 900)
        ],
        "json_records": [
            _to_json_record(rng, record) for record in _random_records(rng, 900)
        ],
        "store_changelog": [
            _to_changelog_record(rng, record)
            for record in _random_records(rng, 300)
            if record["movie_key"] is not None
        ],
        "published_records": [
            _to_published_record(rng, record)
            for record in _random_records(rng, 120)
            if record["movie_key"]
        ],
        "events": [_random_event(rng, i) for i in range(600)],
        "lineitem": [_random_line_item(rng) for _ in range(400)],
    }
    for topic in ("MOVIES", "RATINGS"):
        tables["wire_records"] += _make_malformed_records(
            rng, topic, "value_bytes", _MALFORMED_FRAMES, key_bytes=b"k1"
        )
        tables["json_records"] += _make_malformed_records(
            rng, topic, "value_json", _MALFORMED_JSON
        )
    for rows in tables.values():
        rows += rng.choices(rows, k=len(rows) // 10)
        rng.shuffle(rows)
    return tables | {
        "registry_schemas": REGISTRY,
        "committed_offsets": [
            _commit(rng, commit_id) for commit_id in rng.sample(range(1000), 24)
        ],
        "orders": [_random_order(rng, order_key) for order_key in range(5, 70)],
    }


def _random_records(rng: Random, num_records: int) -> list[dict]:
    records = []
    for offset in rng.sample(range(2**40), num_records):
        key = "hot" if rng.random() < 1 / 3 else rng.choice(_KEYS)
        elapsed = 3 * HOUR * rng.randrange(240) + MICROSECOND * rng.choice(
            [0, 0, 0, 1, 999, 500_000]
        )
        columns = {
            "partition_no": rng.choice([0, 0, 0, 1, 2, 11]),
            "log_offset": offset,
            "ts": (
                START + elapsed - rng.choice(_DELAYS)
                if rng.random() < 0.98
                else START.replace(year=1969)
            ),
            "headers": _random_headers(rng),
        }
        has_value = rng.random() < 0.88
        if rng.random() < 0.4:
            title = rng.choice(_TITLES) if has_value else None
            records.append(
                movie(
                    key,
                    title,
                    elapsed,
                    rating=rng.choice([None, None, 3, 99]),
                    **columns,
                )
            )
        else:
            movie_id = key if rng.random() < 0.92 else rng.choice(_KEYS)
            records.append(
                rating(
                    key,
                    rng.choice(_SCORES) if has_value else None,
                    elapsed,
                    movie_id=movie_id,
                    **columns,
                )
            )
    return records


def _random_headers(rng: Random) -> list[dict] | None:
    names = ["producer", "Producer", "msg-id", "msg-id", None]
    values = [None, b"", b"a", b"b", b"\xff\xfe", b"\xff"]
    headers = [
        {"key": rng.choice(names), "value": rng.choice(values)}
        for _ in range(rng.randrange(4))
    ]
    return None if rng.random() < 0.1 else headers


def _random_topic(rng: Random, record: dict) -> str:
    return (
        "OTHER"
        if rng.random() < 0.02
        else "MOVIES" if record["side"] == MOVIE else "RATINGS"
    )


def _to_wire_record(rng: Random, record: dict) -> dict:
    title = record["title"]
    score = record["score"]
    key = record["movie_key"]
    movie_id_bytes = text(record["movie_id"] or "")
    if title is not None:
        values = [
            encode_frame(1, text(title), encode_varint(0)),
            encode_frame(1, text(title), encode_varint(1), encode_varint(-7)),
            encode_frame(
                3,
                encode_varint(-(2**63)),
                encode_varint(0),
                encode_varint(2**31 - 1),
                encode_varint(1),
                text("note"),
                text(title),
            ),
            encode_frame(5, text(title)),
        ]
    elif score is not None:
        values = [
            encode_frame(2, movie_id_bytes, encode_varint(score)),
            encode_frame(
                -4,
                struct.pack("<d", 0.5),
                encode_varint(score),
                b"\x01",
                movie_id_bytes,
            ),
        ]
    else:
        values = [None]
    key_bytes = {None: None, "\uffff": b"\xff", "𝒳": b"\xfe"}.get(
        key, key and key.encode() or b""
    )
    return {
        **record,
        "topic": _random_topic(rng, record),
        "key_bytes": key_bytes,
        "value_bytes": rng.choice(values),
    }


def _to_json_record(rng: Random, record: dict) -> dict:
    fields = {
        "more": {"score": 1, "title": None},
        "score": record["score"],
        "movieId": record["movie_id"] or "",
    }
    fields |= {"title": record["title"], "rating": record["rating"]}
    value = json.dumps(
        fields, ensure_ascii=rng.random() < 0.5, indent=rng.choice([None, 1])
    )
    is_tombstone = record["title"] is None and record["score"] is None
    return {
        **record,
        "topic": _random_topic(rng, record),
        "value_json": None if is_tombstone else value,
    }


def _make_malformed_records(
    rng: Random, topic: str, column: str, values: list, **overrides
) -> list[dict]:
    records = _random_records(rng, len(values))
    return [
        {**record, **overrides, "topic": topic, column: value}
        for record, value in zip(records, values, strict=True)
    ]


def _to_changelog_record(rng: Random, record: dict) -> dict:
    store = "MOVIES-STORE" if record["side"] == MOVIE else "RATINGS-STORE"
    return {
        **record,
        "store": rng.choice([store] * 8 + ["MOVIES-STORE", "OTHER-STORE"]),
    }


def _to_published_record(rng: Random, record: dict) -> dict:
    values = {
        "title": rng.choice("Aa"),
        "rating": rng.choice([60, 70]),
        "ts": START + HOUR * rng.randrange(2),
    }
    return record | values


def _commit(rng: Random, commit_id: int) -> dict:
    return {
        "commit_id": commit_id,
        "group_name": rng.choice(["rating-gate", "rating-gate", "archive", "audit"]),
        "topic": rng.choice(["MOVIES", "RATINGS", "RATINGS", "OTHER"]),
        "partition_no": rng.choice([0, 1, 2, 5]),
        "next_offset": rng.choice([None, 2**41, *rng.sample(range(2**39), 4)]),
    }


def _random_date(rng: Random) -> datetime | None:
    return rng.choice(
        [None, *(datetime(2024, 3, 10, 2, 30) + timedelta(days) for days in range(20))]
    )


def _random_event(rng: Random, index: int) -> dict:
    return {
        "event_id": index // 2,
        "ts": _random_date(rng),
        "user_id": rng.choice([None, 1, 1, 1, 2, 3, 4]),
        "event_type": rng.choice(
            ["view", "view", "purchase", "purchase", "View", None]
        ),
        "value": rng.choice(
            [None, float("nan"), float("inf"), -1.0, 50.99, 51.0, 77.5, 1e300]
        ),
    }


def _random_order(rng: Random, order_key: int) -> dict:
    return {
        "o_orderkey": order_key,
        "o_orderdate": _random_date(rng),
        "o_orderpriority": rng.choice([None, "HIGH", "LOW"]),
    }


def _random_line_item(rng: Random) -> dict:
    return {
        "l_orderkey": rng.choice([7, rng.randrange(60), rng.randrange(60)]),
        **{
            name: rng.choice([None, 1, 2])
            for name in ("l_linenumber", "l_partkey", "l_suppkey")
        },
        "l_extendedprice": rng.choice([None, float("nan"), 9.5]),
        "l_quantity": rng.choice(
            [None, float("nan"), float("inf"), 3.0, 25.9, 26.0, 40.0, 41.0]
        ),
        "l_shipdate": _random_date(rng),
    }
