"""Information-theoretic sanitisation (after Sánchez and Batet, 2016). No Python runs on the executors.

Masking an address is of little use if another word in the same text identifies it. With p as a fraction of all
documents, an entity c has information content IC(c) = -log p(c), of which a term t discloses
PMI(c; t) = log p(c, t) / p(c) p(t). A term that discloses too large a fraction is generalised, or redacted if its
generalised form still discloses too much.
"""

from codecs import BOM_UTF32_BE
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_join,
    array_max,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    decode,
    encode,
    explode,
    first,
    format_string,
    greatest,
    isnull,
    lead,
    least,
    length,
    lit,
    log,
    row_number,
    sha2,
    shiftright,
    sort_array,
    struct,
    substring,
    transform,
    unhex,
    upper,
    when,
    xxhash64,
    zip_with,
)

from reelgate.llm.pii_patterns import DETECTORS, Detector, contains_pii, find_pii_spans
from reelgate.llm.tables import Scratch, join_results, let, materialise, text_or_empty

TERM_KIND = "term"
_TERM_DETECTOR = Detector(r"[\p{L}\p{M}\p{N}]+")
_REDACTION_PLACEHOLDER = "[REMOVED]"


def generalise_to_prefix(term: Column) -> Column:
    """Generalise a term to its two-character prefix plus a wildcard, as is common for names and postcodes."""
    return concat(substring(term, 1, 2), lit("*"))


@dataclass(frozen=True)
class DisclosurePolicy:
    """Defines when a term reveals an entity and how the term is replaced.

    ``share``: a term is masked if it discloses at least this fraction of the entity's information content.
    ``generalise``: maps a term to its generalised form, which must not itself be a term.
    """

    share: float = 0.9
    generalise: Callable[[Column], Column] = generalise_to_prefix


def sanitise(
    documents: DataFrame,
    detectors: Mapping[str, Detector] = DETECTORS,
    policy: DisclosurePolicy = DisclosurePolicy(),
) -> DataFrame:
    """Mask the entities that ``detectors`` find in ``text``, and every term in that text that reveals them.

    Returns every input row with ``spans`` (``start``, exclusive ``end`` in code points, ``kind``, ``replacement``;
    ordered by start; spans of different kinds may overlap) and ``sanitised_text``. Existing columns with those names
    are overwritten and all others are preserved. A text without entities is unchanged, and a null text stays null
    with no spans. The result depends only on the text: duplicate texts and rows each count as a document in the
    probabilities. A term co-occurs with an entity if one text contains both, at any distance. One co-occurrence is
    enough: counts cannot distinguish a name seen once from a word that appears by chance, so both are masked.
    """
    key = unhex(sha2(text_or_empty(), 256))
    text = col("text")
    corpus = documents.select(text_or_empty().alias("text"))
    with Scratch(documents.sparkSession, "sanitise") as scratch:
        pii_texts = corpus.filter(contains_pii(text, detectors)).groupBy(
            key.alias("key")
        )
        pii_texts = scratch.store(
            pii_texts.agg(first(text).alias("text"), count("*").alias("copies"))
        )
        mentions = scratch.store(find_pii_spans(pii_texts, detectors))
        revealing_terms = scratch.store(
            _find_revealing_terms(corpus, pii_texts, mentions, policy, scratch)
        )

        term_spans = find_pii_spans(
            pii_texts.join(revealing_terms, "key", "semi"), {TERM_KIND: _TERM_DETECTOR}
        ).join(revealing_terms, ["key", "value"])
        spans_to_mask = mentions.withColumn(
            "replacement", format_string("[%s]", upper("kind"))
        ).unionByName(term_spans)
        spans = materialise(_group_spans_by_text(spans_to_mask))
    # Most texts contain no PII, and scanning them again is cheaper than shuffling them all.
    has_pii = contains_pii(text_or_empty(), detectors)
    null_result = lit(None).cast(spans.schema)
    sanitised = join_results(
        documents.filter(has_pii), key, spans, _build_sanitised_columns
    )
    return sanitised.union(
        documents.filter(~has_pii).withColumns(_build_sanitised_columns(null_result))
    )


def _group_spans_by_text(spans: DataFrame) -> DataFrame:
    """Collect each text's ``spans`` in order, setting ``covered`` to the maximum end offset of the preceding spans.

    Fully covered terms are dropped. A term that partly overlaps a mention is redacted, since its generalised form
    could leak part of the mention.
    """
    is_term = col("kind") == TERM_KIND
    start = col("start")
    end = col("end")
    window = Window.partitionBy("key").orderBy(start, is_term, end.desc(), "kind")
    covered_end = coalesce(
        F.max(end).over(window.rowsBetween(Window.unboundedPreceding, -1)), lit(0)
    )
    overlaps = (start < covered_end) | (lead(start).over(window) < end)
    replacement = when(is_term & overlaps, _REDACTION_PLACEHOLDER).otherwise(
        col("replacement")
    )
    span = struct("number", "covered", "start", "end", "kind", "replacement")
    return (
        spans.withColumns(
            {
                "covered": covered_end,
                "number": row_number().over(window),
                "replacement": replacement,
            }
        )
        .filter(~is_term | (end > col("covered")))
        .groupBy("key")
        .agg(sort_array(collect_list(span)).alias("spans"))
    )


def _extract_uncovered_text(text: Column, spans: Column) -> Column:
    """Return the uncovered text before each span and after the last. UTF-32 allows slicing without a scan."""

    def extract_gaps(utf32_bytes: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            segment = substring(
                utf32_bytes, 4 * start + 1, 4 * greatest(end - start, lit(0))
            )
            return decode(concat(lit(BOM_UTF32_BE), segment), "UTF-32")

        trailing_text = slice_text(
            array_max(spans["end"]), shiftright(length(utf32_bytes), 2)
        )
        return array_append(
            transform(spans, lambda span: slice_text(span["covered"], span["start"])),
            trailing_text,
        )

    return let(encode(text, "UTF-32"), extract_gaps)


def _explode_term_forms(policy: DisclosurePolicy) -> Column:
    """Explode a text into one row per distinct ``form``: its terms and their generalised forms."""

    def append_generalised_forms(terms: Column) -> Column:
        return concat(terms, array_distinct(transform(terms, policy.generalise)))

    terms = array_distinct(
        transform(_TERM_DETECTOR.matches(col("text")), _TERM_DETECTOR.canonical)
    )
    return explode(let(terms, append_generalised_forms)).alias("form")


def _compute_entity_frequencies(
    pii_texts: DataFrame, mentions: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return one row per text ``key`` and ``entity``, with the entity's document frequency as ``with_entity``.

    Entities that occur in exactly the same texts are revealed by the same terms, so only one of them is kept.
    """
    text_entities = mentions.select(
        "key", concat_ws(":", "kind", "value").alias("entity")
    ).distinct()
    text_entities = scratch.store(
        text_entities.join(pii_texts.select("key", "copies"), "key")
    )
    digest_columns = ["high", "low"]
    digest = (
        F.sum(xxhash64(lit(name), "key").cast("decimal(38,0)")).alias(name)
        for name in digest_columns
    )
    counts = text_entities.groupBy("entity").agg(
        F.sum("copies").alias("with_entity"), *digest
    )
    representatives = counts.groupBy("with_entity", *digest_columns).agg(
        F.min("entity").alias("entity")
    )
    return text_entities.join(
        scratch.store(representatives.drop(*digest_columns)), "entity"
    )


def _find_revealing_terms(
    corpus: DataFrame,
    pii_texts: DataFrame,
    mentions: DataFrame,
    policy: DisclosurePolicy,
    scratch: Scratch,
) -> DataFrame:
    """For each text ``key``, find the forms (``value``) that reveal one of its entities, and their ``replacement``."""
    information_content = log(lit(corpus.count()) / col("with_entity"))

    def reveals_entity(joint_count_column: str) -> Column:
        pmi = information_content + log(
            least(col(joint_count_column) / col("with_form"), lit(1.0))
        )
        return (information_content > 0) & (pmi >= policy.share * information_content)

    entities = scratch.store(_compute_entity_frequencies(pii_texts, mentions, scratch))
    frequencies = (
        corpus.select(_explode_term_forms(policy))
        .groupBy("form")
        .agg(count("*").alias("with_form"))
    )
    forms = pii_texts.select("key", _explode_term_forms(policy)).join(
        scratch.store(frequencies), "form"
    )
    # Prune pairs whose form is too common to reveal the entity even if it occurs in all of the entity's documents.
    candidate_pairs = scratch.store(
        forms.join(entities, "key").filter(reveals_entity("with_entity"))
    )

    cooccurrences = candidate_pairs.groupBy(
        "entity", "form", "with_entity", "with_form"
    ).agg(F.sum("copies").alias("with_both"))
    revealing_pairs = scratch.store(
        cooccurrences.filter(reveals_entity("with_both")).select("entity", "form")
    )
    revealing_forms = scratch.store(
        candidate_pairs.join(revealing_pairs, ["entity", "form"])
        .selectExpr("key", "form as value")
        .distinct()
    )

    replacement = coalesce(
        when(isnull("still_risky"), col("broader")), lit(_REDACTION_PLACEHOLDER)
    )
    return (
        revealing_forms.withColumn("broader", policy.generalise(col("value")))
        .join(
            revealing_forms.selectExpr(
                "key", "value as broader", "true as still_risky"
            ),
            ["key", "broader"],
            "left",
        )
        .select("key", "value", replacement.alias("replacement"))
    )


def _build_sanitised_columns(found: Column) -> dict[str, Column]:
    spans = found["spans"]

    def append_replacement(gap: Column, span: Column) -> Column:
        return concat_ws(
            "", gap, when(span["end"] > span["covered"], span["replacement"])
        )

    def to_output_span(span: Column) -> Column:
        return struct(
            *(
                span[name].alias(name)
                for name in ("start", "end", "kind", "replacement")
            )
        )

    masked_text = array_join(
        zip_with(
            _extract_uncovered_text(text_or_empty(), spans), spans, append_replacement
        ),
        "",
    )
    return {
        "spans": coalesce(transform(spans, to_output_span), array()),
        "sanitised_text": when(spans.isNotNull(), masked_text).otherwise(col("text")),
    }
