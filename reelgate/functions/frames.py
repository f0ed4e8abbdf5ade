"""Wire format of Kafka message values: a zero magic byte, a four-byte schema id and an Avro body."""

import json

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    concat_ws,
    conv,
    length,
    lit,
    lpad,
    shiftleft,
    shiftright,
    substr,
    substring,
    unhex,
    when,
)

_MAGIC = b"\x00"
_PREFIX_BYTES = 5

MOVIE_SCHEMA = json.dumps(
    {
        "type": "record",
        "name": "Movie",
        "fields": [
            {"name": "title", "type": "string"},
            {"name": "rating", "type": ["null", "int"]},
        ],
    }
)
# Encoded union branch indices for the nullable rating field.
_RATING_ABSENT, _RATING_PRESENT = b"\x00", b"\x02"


def frame_schema_id(value: Column) -> Column:
    """Extract the signed schema id, or null if the value is not a valid frame."""
    is_frame = (length(value) >= _PREFIX_BYTES) & (
        substring(value, 1, 1) == lit(_MAGIC)
    )
    unsigned_id = conv(F.hex(substring(value, 2, 4)), 16, 10).cast("long")
    return when(is_frame, shiftright(shiftleft(unsigned_id, 32), 32))


def frame_body(value: Column) -> Column:
    return substr(value, lit(_PREFIX_BYTES + 1))


def encode_movie_frame(title: Column, rating: Column, schema_id: int) -> Column:
    """Encode a movie as a frame using ``MOVIE_SCHEMA``: a string title followed by a nullable int rating."""
    encoded_rating = concat(lit(_RATING_PRESENT), _encode_avro_int(rating))
    return _encode_frame(
        schema_id,
        _encode_avro_string(title),
        when(rating.isNull(), lit(_RATING_ABSENT)).otherwise(encoded_rating),
    )


def encode_rating_frame(movie_id: Column, score: Column, schema_id: int) -> Column:
    """Encode a rating as a frame: a string movie id followed by an int score."""
    return _encode_frame(
        schema_id, _encode_avro_string(movie_id), _encode_avro_int(score)
    )


def _encode_frame(schema_id: int, *fields: Column) -> Column:
    return concat(lit(_MAGIC + schema_id.to_bytes(4, "big", signed=True)), *fields)


def _encode_avro_string(text: Column) -> Column:
    data = text.cast("binary")
    return concat(_encode_avro_int(length(data)), data)


def _encode_avro_int(value: Column) -> Column:
    """Encode a 32-bit integer as a zigzag varint: seven bits per byte, least significant group first."""
    long_value = value.cast("long")
    zigzag = shiftleft(long_value, 1).bitwiseXOR(shiftright(long_value, 63))

    def encode_byte(remaining: Column) -> Column:
        return lpad(
            F.hex(when(remaining < 128, remaining).otherwise(remaining % 128 + 128)),
            2,
            "0",
        )

    shifted = (shiftright(zigzag, bits) for bits in (7, 14, 21, 28))
    return unhex(
        concat_ws(
            "",
            encode_byte(zigzag),
            *(when(remaining > 0, encode_byte(remaining)) for remaining in shifted)
        )
    )
