"""Fixed schemas of the landed tables, and constants shared by all jobs."""

Schema = dict[str, str]

# The two sides of a pair. "movie" sorts before "rating", which breaks timestamp ties.
MOVIE = "movie"
RATING = "rating"
SIDES = (MOVIE, RATING)

KEY = "movie_key"
POSITION = ("side", "partition_no", "log_offset")
TOPIC_POSITION = ("topic", "partition_no", "log_offset")
ARRIVAL_ORDER = ("arrived_at", *POSITION)
EVENT_ORDER = ("ts", *POSITION)
LOG_ORDER = ("arrived_at", "partition_no", "log_offset")

# Identifies the micro-batch that wrote a row. Values sort in write order, even across checkpoints.
WRITTEN_IN_COLUMN = "written_in"

LOG_FIELDS: Schema = {
    "partition_no": "int",
    "log_offset": "bigint",
    "ts": "timestamp",
    "arrived_at": "timestamp",
}
HEADERS: Schema = {"headers": "array<struct<key:string,value:binary>>"}
MOVIE_FIELDS: Schema = {"title": "string", "rating": "int"}
RATING_FIELDS: Schema = {"movie_id": "string", "score": "int"}
VALUE_COLUMNS = (*MOVIE_FIELDS, *RATING_FIELDS)

# Fields kept in state while a record waits for a match.
WAITING_SCHEMA: Schema = {
    KEY: "string",
    "side": "string",
    "partition_no": "int",
    "log_offset": "bigint",
    **MOVIE_FIELDS,
    **RATING_FIELDS,
    "ts": "timestamp",
    "arrived_at": "timestamp",
}

TABLE_SCHEMAS: dict[str, Schema] = {
    "movie_records": {KEY: "string", **MOVIE_FIELDS, **LOG_FIELDS, **HEADERS},
    "rating_records": {KEY: "string", **RATING_FIELDS, **LOG_FIELDS, **HEADERS},
    "published_records": {KEY: "string", **MOVIE_FIELDS, **LOG_FIELDS, **HEADERS},
    "wire_records": {
        "topic": "string",
        "key_bytes": "binary",
        "value_bytes": "binary",
        **LOG_FIELDS,
        **HEADERS,
    },
    "json_records": {
        "topic": "string",
        KEY: "string",
        "value_json": "string",
        **LOG_FIELDS,
    },
    "store_changelog": {
        "store": "string",
        KEY: "string",
        **MOVIE_FIELDS,
        **RATING_FIELDS,
        **LOG_FIELDS,
    },
    "registry_schemas": {
        "schema_id": "bigint",
        "record_name": "string",
        "schema_text": "string",
    },
    "committed_offsets": {
        "commit_id": "bigint",
        "group_name": "string",
        "topic": "string",
        "partition_no": "int",
        "next_offset": "bigint",
    },
    "events": {
        "event_id": "bigint",
        "ts": "timestamp_ntz",
        "user_id": "bigint",
        "event_type": "string",
        "value": "double",
    },
    "orders": {
        "o_orderkey": "bigint",
        "o_orderdate": "timestamp_ntz",
        "o_orderpriority": "string",
    },
    "lineitem": {
        "l_orderkey": "bigint",
        "l_partkey": "bigint",
        "l_suppkey": "bigint",
        "l_linenumber": "int",
        "l_quantity": "double",
        "l_extendedprice": "double",
        "l_shipdate": "timestamp_ntz",
    },
}

# Additional columns that are read when present in a table.
OPTIONAL_FIELDS: dict[str, Schema] = {
    "store_changelog": {"side": "string", WRITTEN_IN_COLUMN: "string"}
}


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark's readers."""
    return ", ".join(f"{name} {data_type}" for name, data_type in schema.items())
