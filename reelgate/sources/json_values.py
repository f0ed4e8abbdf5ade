"""Decode JSON record values and validate them against the movie and rating schemas."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, when

from reelgate.functions.sides import side_from_name
from reelgate.functions.strict_json import (
    as_int,
    as_string,
    is_absent_or_null,
    is_well_formed,
    parse_object,
)
from reelgate.schemas import MOVIE, RATING, VALUE_COLUMNS
from reelgate.settings import Topics


def decode_json(raw_df: DataFrame, topics: Topics) -> DataFrame:
    """Add the decoded record columns, and a ``reason`` for records that fail to decode. No rows are dropped.

    * ``unknown_topic``: the record is not from either input topic;
    * ``malformed``: the text is not exactly one standard JSON value;
    * ``invalid``: the value is not an object with a string ``title`` and an optional integer ``rating``
      (movies), or with a string ``movieId`` and an integer ``score`` (ratings).

    Field names are case-sensitive, extra fields are ignored and types are never coerced.
    """
    side = col("side")
    json_text = col("value_json")
    fields = col("_parsed.fields")
    value_columns = {
        "title": when(side == MOVIE, as_string(fields["title"])),
        "rating": when(side == MOVIE, as_int(fields["rating"])),
        "movie_id": when(side == RATING, as_string(fields["movieId"])),
        "score": when(side == RATING, as_int(fields["score"])),
    }
    is_valid_movie = isnotnull("title") & (
        isnotnull("rating") | is_absent_or_null(fields["rating"])
    )
    is_valid_rating = isnotnull("movie_id") & isnotnull("score")
    reason = (
        when(side.isNull(), "unknown_topic")
        .when(json_text.isNull(), None)
        .when(~is_well_formed(json_text, col("_parsed")), "malformed")
        .when(~is_valid_movie & ~is_valid_rating, "invalid")
    )
    return (
        raw_df.withColumns(
            {
                "side": side_from_name(topics, "topic"),
                "is_tombstone": json_text.isNull(),
            }
        )
        .withColumn(
            "_parsed", parse_object(json_text, ["title", "rating", "movieId", "score"])
        )
        .withColumns(value_columns)
        .withColumn("reason", reason)
        .withColumns(
            {name: when(isnull("reason"), col(name)) for name in VALUE_COLUMNS}
        )
        .drop("_parsed")
    )
