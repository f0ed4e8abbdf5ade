"""Decode wire-format topic records using the schema registry."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, substr, when

from reelgate.functions.avro import decode_body_fields, parse_schema_layout
from reelgate.functions.frames import frame_body, frame_schema_id
from reelgate.functions.sides import side_from_name
from reelgate.functions.text import decode_utf8
from reelgate.schemas import KEY, MOVIE, RATING
from reelgate.settings import Topics


def decode_wire(raw_df: DataFrame, registry: DataFrame, topics: Topics) -> DataFrame:
    """Add the decoded record columns, the frame's ``schema_id``, and a ``reason`` for records that fail to decode.

    Bad records never raise an error and no rows are dropped. The first matching reason is reported:

    * ``unknown_topic``: the record is not from either input topic;
    * ``bad_frame``: the value does not start with a zero magic byte and a schema ID;
    * ``unknown_schema``: the schema ID is not in the registry;
    * ``wrong_schema``: the registered schema does not match the topic's record type;
    * ``bad_body``: the payload cannot be decoded with that schema.

    The join has no hint: Spark broadcasts the registry automatically as long as it is small enough.
    """
    layouts = registry.select(
        "schema_id",
        "record_name",
        parse_schema_layout(col("record_name"), col("schema_text")).alias("_layout"),
    )
    side = col("side")
    value = col("value_bytes")
    body = frame_body(col("value_bytes"))
    schema_matches_topic = col("record_name") == when(side == MOVIE, "Movie").when(
        side == RATING, "Rating"
    )
    reason = (
        when(side.isNull(), "unknown_topic")
        .when(value.isNull(), None)
        .when(isnull("schema_id"), "bad_frame")
        .when(isnull("record_name"), "unknown_schema")
        .when(isnull("_layout"), "wrong_schema")
        .when(~col("_body.intact"), "bad_body")
    )
    text = decode_utf8(substr(body, "_body.text_start", "_body.text_size"))
    is_valid_movie, is_valid_rating = (
        isnull("reason") & value.isNotNull() & (side == side_name)
        for side_name in (MOVIE, RATING)
    )
    return (
        raw_df.withColumns(
            {
                "side": side_from_name(topics, "topic"),
                "schema_id": frame_schema_id(value),
            }
        )
        .join(layouts, "schema_id", "left")
        .withColumn("_layout", when(schema_matches_topic, col("_layout")))
        .withColumn("_body", decode_body_fields(body, col("_layout")))
        .withColumn("reason", reason)
        .withColumns(
            {
                KEY: decode_utf8(col("key_bytes")),
                "is_tombstone": value.isNull(),
                "title": when(is_valid_movie, text),
                "rating": when(is_valid_movie, col("_body.number")),
                "movie_id": when(is_valid_rating, text),
                "score": when(is_valid_rating, col("_body.number")),
            }
        )
        .drop("record_name", "_layout", "_body")
    )
