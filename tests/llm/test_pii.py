"""Test PII span detection against reference regexes. All addresses and numbers are synthetic."""

import random
import re
from collections import Counter
from itertools import product
from math import log

from reelgate.llm.pii import sanitise
from tests.llm.brute_force import find_base_pii_spans
from tests.llm.corpus import EDGE_CASE_TEXTS, assert_extra_columns_preserved, documents


def test_detected_spans_match_reference_regexes(spark):
    rng = random.Random(3)
    parts = [
        "a@b.co",
        "_",
        "@",
        "10.0.0.255",
        "1.2.3.256",
        "4111 1111-1111 1111",
        "+1 (555) 010-9999",
        "000",
        "7",
    ]
    parts += [".", " ", " ", "-", "+", "😀", "\ufeff", "é", "\n", "x"]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 25))) for _ in range(400)]
    texts += [
        *EDGE_CASE_TEXTS,
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "0000000000001.2.3.4",
        "99999999999999999999.1.1.1",
    ]
    rows = [*enumerate(texts), (None, texts[0]), (0, texts[0])]
    result = sanitise(documents(spark, rows, "spans")).collect()
    assert len(result) == len(rows)
    assert_extra_columns_preserved(result)
    for row in result:
        base_spans = [
            (span.kind, span.start, span.end)
            for span in row.spans
            if span.kind != "term"
        ]
        assert sorted(base_spans) == sorted(find_base_pii_spans(row.text))
        redacted_offsets = {
            offset for span in row.spans for offset in range(span.start, span.end)
        }
        if len(base_spans) == len(row.spans):
            retained_text = row.text and "".join(
                char
                for offset, char in enumerate(row.text)
                if offset not in redacted_offsets
            )
            assert (
                row.sanitised_text and re.sub(r"\[[A-Z]+\]", "", row.sanitised_text)
            ) == retained_text


def test_identifying_terms_are_generalised_or_removed(spark):
    filler = "and so on " * 6
    pii_texts = [
        f"Zyxwood {filler}the Marlowe of Zyxwood: M@x.example page{i}" for i in range(4)
    ]
    duplicate_texts = ["the Quill q@x.example"] * 5 + ["a Quill q@x.example"]
    clean_texts = [f"the man of the market {filler}page{i}" for i in range(100)]
    result = sanitise(
        documents(spark, enumerate([*pii_texts, *duplicate_texts, *clean_texts]))
    ).orderBy("doc_id")
    assert [row.sanitised_text for row in result.collect()] == [
        *(f"[REMOVED] {filler}the ma* of [REMOVED]: [EMAIL] page{i}" for i in range(4)),
        *["the [REMOVED] [EMAIL]"] * 5,
        "[REMOVED] [REMOVED] [EMAIL]",
        *clean_texts,
    ]


def test_redacts_name_cooccurring_with_single_document_entity(spark):
    # The names and addresses are synthetic.
    texts = [
        "ask Quill q@x.example",
        *["ask Marlowe m@x.example"] * 4,
        *["ask the market"] * 50,
    ]
    result = sanitise(documents(spark, enumerate(texts))).orderBy("doc_id")
    expected = ["ask [REMOVED] [EMAIL]", *["ask ma* [EMAIL]"] * 4, *texts[5:]]
    assert [row.sanitised_text for row in result.collect()] == expected


def test_redacts_name_regardless_of_distance_from_entity(spark):
    # The names, addresses and numbers are synthetic.
    filler = "and so on " * 6
    phone = "+1 555 010 9999"
    cases = {
        f"Zyxwood {filler}z@x.example p{i}": f"[REMOVED] {filler}[EMAIL] p{i}"
        for i in range(3)
    }
    cases |= {
        f"Roe, {phone}, j@x.example p{i}": f"[REMOVED], [PHONE], [EMAIL] p{i}"
        for i in range(3)
    }
    cases |= {f"{filler}41 {phone} p{i}": f"{filler}41 [PHONE] p{i}" for i in range(50)}
    cases |= {"4111111111111111th": "[CARD][REMOVED]"}
    # The phone number appears in every document, so it carries no information that a name could disclose.
    result = sanitise(
        documents(spark, enumerate(f"{text}, {phone}" for text in cases))
    ).orderBy("doc_id")
    assert [row.sanitised_text for row in result.collect()] == [
        f"{text}, [PHONE]" for text in cases.values()
    ]


def test_redacted_terms_match_brute_force_cooccurrence_counts(spark):
    rng = random.Random(4)
    words = ["".join(letters) for letters in product("abcdef", repeat=3)]
    emails = [f"{word}@x.example" for word in words[::9]]
    texts = [
        " ".join(rng.sample(words, 12) + rng.sample(emails, rng.randint(0, 3)))
        for _ in range(40)
    ]
    texts += texts[:5] * 2
    entities = [
        {text[start:end] for _, start, end in find_base_pii_spans(text)}
        for text in texts
    ]
    forms = [
        {form for term in re.findall(r"\w+", text) for form in (term, f"{term[:2]}*")}
        for text in texts
    ]
    counts = Counter(
        key
        for doc_entities, doc_forms in zip(entities, forms)
        for key in (*doc_entities, *doc_forms, *product(doc_entities, doc_forms))
    )

    def discloses_entity(form: str, entity: str) -> bool:
        information_content = log(len(texts) / counts[entity])
        return (
            information_content + log(counts[entity, form] / counts[form])
            >= 0.9 * information_content
        )

    expected = []
    for doc_id, (text, doc_entities) in enumerate(zip(texts, entities)):
        for term_index, term in enumerate(text.split()[:12]):
            if any(discloses_entity(term, entity) for entity in doc_entities):
                should_remove = any(
                    discloses_entity(f"{term[:2]}*", entity) for entity in doc_entities
                )
                expected.append(
                    (
                        doc_id,
                        4 * term_index,
                        "[REMOVED]" if should_remove else f"{term[:2]}*",
                    )
                )
    spans_df = (
        sanitise(documents(spark, enumerate(texts)))
        .selectExpr("doc_id", "inline(spans)")
        .filter("kind = 'term'")
    )
    assert (
        sorted(map(tuple, spans_df.select("doc_id", "start", "replacement").collect()))
        == expected
        != []
    )


def test_handles_very_long_words_numbers_and_lists(spark):
    many_emails = " ".join(f"u{i}@x.example" for i in range(20_000))
    texts = [
        "a" * 500_000 + " @",
        "1" * 500_000,
        "1 " * 200_000,
        "a@" + "b." * 100_000 + "c",
        many_emails,
    ]
    result = sanitise(documents(spark, enumerate(texts))).orderBy("doc_id")
    assert [row.sanitised_text for row in result.collect()] == [
        *texts[:3],
        "[EMAIL]",
        " ".join(["[EMAIL]"] * 20_000),
    ]
