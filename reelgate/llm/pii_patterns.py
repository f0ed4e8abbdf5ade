"""Regex-based PII detectors and helpers for locating their matches in text."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    coalesce,
    col,
    concat,
    exists,
    forall,
    isnotnull,
    length,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    reverse,
    split,
    struct,
    transform,
    when,
    zip_with,
)


@dataclass(frozen=True)
class Detector:
    """Detects one entity type: the leftmost, non-overlapping matches of a Java regex ``pattern`` that pass ``valid``.

    Matches with the same ``canonical`` form refer to the same entity. Every match must contain the substring ``cue``.
    """

    pattern: str
    valid: Callable[[Column], Column] = isnotnull
    canonical: Callable[[Column], Column] = lower
    cue: str = ""

    def matches(self, text: Column) -> Column:
        """Return all matches without validating them, or null if the text does not contain ``cue``."""
        return when(
            text.contains(self.cue), regexp_extract_all(text, lit(self.pattern), 0)
        )


def _extract_digits(match: Column) -> Column:
    return regexp_replace(match, "[^0-9]", "")


def _is_ipv4_address(match: Column) -> Column:
    return forall(
        split(match, r"\."),
        lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False)),
    )


def _is_card_number(match: Column) -> Column:
    def apply_luhn_weight(digit: Column, index: Column) -> Column:
        value = digit.cast("int") * (1 + index % 2)
        return when(value > 9, value - 9).otherwise(value)

    weighted_digits = transform(
        regexp_extract_all(reverse(match), lit("[0-9]"), 0), apply_luhn_weight
    )
    passes_luhn = (
        aggregate(weighted_digits, lit(0), lambda total, value: total + value) % 10 == 0
    )
    return when(length(_extract_digits(match)).between(16, 19), passes_luhn).otherwise(
        False
    )


def _is_phone_number(match: Column) -> Column:
    return length(_extract_digits(match)).between(8, 15)


# The lookbehinds and possessive quantifiers do not change what matches. They prevent quadratic
# run time on very long words and stack overflows on very long numbers.
DETECTORS = {
    "email": Detector(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        cue="@",
    ),
    "ip": Detector(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _is_ipv4_address),
    "card": Detector(r"[0-9](?:[\x20-]?[0-9])++", _is_card_number, _extract_digits),
    "phone": Detector(
        r"\+[0-9][\x20().0-9-]+[0-9]", _is_phone_number, _extract_digits, cue="+"
    ),
}


def contains_pii(text: Column, detectors: Mapping[str, Detector]) -> Column:
    """Return whether any detector finds a valid match in the text."""
    match_flags = [
        exists(detector.matches(text), detector.valid)
        for detector in detectors.values()
    ]
    return array_contains(array(*match_flags), True).eqNullSafe(True)


def find_pii_spans(texts: DataFrame, detectors: Mapping[str, Detector]) -> DataFrame:
    """Return one row per valid match: ``key``, ``kind``, ``start`` and ``end`` in code points, and ``value``.

    ``key`` must be unique in ``texts``. End offsets are the running sum of the lengths of the matches and of the
    gaps before them.
    """

    def build_match_structs(kind: str, detector: Detector) -> Column:
        def to_match_struct(match: Column, gap: Column) -> Column:
            return struct(
                lit(kind).alias("kind"),
                length(gap).alias("gap"),
                length(match).alias("length"),
                when(detector.valid(match), detector.canonical(match)).alias("value"),
            )

        text = col("text")
        return coalesce(
            zip_with(
                detector.matches(text), split(text, detector.pattern), to_match_struct
            ),
            array(),
        )

    matches = concat(
        *(build_match_structs(kind, detector) for kind, detector in detectors.items())
    )
    end = F.sum(col("gap") + col("length")).over(
        Window.partitionBy("key", "kind").orderBy("number")
    )
    return (
        texts.select("key", posexplode(matches).alias("number", "match"))
        .select("key", "number", "match.*")
        .withColumn("end", end.cast("int"))
        .filter("value is not null")
        .selectExpr("key", "kind", "end - length as start", "end", "value")
    )
