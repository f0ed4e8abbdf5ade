"""Strict JSON parsing, without Spark's default leniency and type coercion."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_repeat,
    call_function,
    concat,
    from_json,
    is_variant_null,
    lit,
    octet_length,
    regexp_replace,
    schema_of_variant,
    when,
    xxhash64,
)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
    **dict.fromkeys(("maxStringLen", "maxNumLen", "maxNestingDepth"), str(2**31 - 1)),
}

_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_COLON_BEFORE_CONTAINER = rf'\G((?:[^":]++|{_STRING_PATTERN}|:(?!\s*+[\[{{]))*+):'
_CHARACTER_PATTERN = r'(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u\p{XDigit}{4})'
_LONG_NAME_OR_STRING = rf'("{_CHARACTER_PATTERN}{{64}}+){_CHARACTER_PATTERN}++("\s*+:)|({_STRING_PATTERN}?)'
# Well below the field name length limit of Spark's JSON parser, which is not configurable.
_SAFE_BYTES = 10_000


def parse_object(text: Column, field_names: Sequence[str]) -> Column:
    """Parse the text once. If it is a JSON object, ``fields`` holds the requested fields as variants.

    Array and object fields are returned as ``false``.

    Spark ignores anything after the first value, so the text is wrapped in a document that must be
    parsed through to a trailing checksum (``seal``). The text is embedded twice, in an array and as
    a field value, because only a single JSON value is valid in both positions.
    """
    separator = when(text.rlike(r"^\s*\{"), '],"fields":').otherwise('],"other":')
    checksum = xxhash64(text).cast("string")
    repeated_text = call_function(
        "array_join", array_repeat(_sanitise_json(text), 2), separator
    )
    document = concat(
        lit('{"alone":['), repeated_text, lit(',"seal":'), checksum, lit("}")
    )
    fields_ddl = ", ".join(f"{name} variant" for name in field_names)
    return from_json(
        document,
        f"fields struct<{fields_ddl}>, seal bigint, fault string",
        _STRICT_JSON_OPTIONS,
    )


def _sanitise_json(text: Column) -> Column:
    """Rewrite the text to avoid Spark's parser limits without changing whether it is valid JSON.

    Spark builds variants recursively and rejects duplicate keys in them, so each array or object field value is moved
    to an extra field with an empty name. Very long field names are truncated.
    """
    rewritten = when(
        text.rlike(r":\s*+[\[{]"),
        regexp_replace(text, _COLON_BEFORE_CONTAINER, '$1:false,"":'),
    )
    rewritten = rewritten.otherwise(text)
    is_long = octet_length(text) > _SAFE_BYTES
    return when(
        is_long, regexp_replace(rewritten, _LONG_NAME_OR_STRING, "$1$2$3")
    ).otherwise(rewritten)


def is_well_formed(text: Column, parsed: Column) -> Column:
    """Check whether the text passed to ``parse_object`` is exactly one JSON value."""
    return parsed["fault"].isNull() & parsed["seal"].eqNullSafe(xxhash64(text))


def as_string(field: Column) -> Column:
    """Return the field if it is a JSON string, otherwise null."""
    return when(schema_of_variant(field) == "STRING", field.try_cast("string"))


def as_int(field: Column) -> Column:
    """Return the field if it is a 32-bit integer written without a fraction or exponent, otherwise null."""
    return when(schema_of_variant(field) == "BIGINT", field.try_cast("int"))


def is_absent_or_null(field: Column) -> Column:
    return field.isNull() | is_variant_null(field)
