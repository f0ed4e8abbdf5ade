"""String helpers for record keys and headers."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, make_valid_utf8, translate, trim, try_element_at


def decode_utf8(data: Column) -> Column:
    """Decode bytes as UTF-8, replacing each malformed sequence with U+FFFD."""
    return make_valid_utf8(data.cast("string"))


def normalise_key(key: Column | str) -> Column:
    """Trim surrounding spaces and lowercase ASCII letters. Non-ASCII letters are left unchanged."""
    return translate(trim(key), string.ascii_uppercase, string.ascii_lowercase)


def last_header(name: str) -> Column:
    """Return the value of the record's last header with the given name, or null if there is none."""
    matching_headers = F.filter("headers", lambda header: header["key"] == name)
    return try_element_at(matching_headers, lit(-1))["value"]
