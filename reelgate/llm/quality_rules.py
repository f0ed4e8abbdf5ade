"""Filters texts with an ordered list of interpretable rules: two fixed rules, then those learned from labels."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from reelgate.llm.decision_list import Condition, Rule, first_matching_rule, learn_rules
from reelgate.llm.tables import text_or_empty
from reelgate.llm.text_statistics import collect_labelled_features, statistics
from reelgate.llm.training import sample_labelled_texts

# Reject texts that are too short to train on or are more than 20% repetition.
BASE_RULES = (
    Rule((Condition("n_words", above=False, threshold=9),)),
    Rule((Condition("repeat_share", above=True, threshold=0.2),)),
)


def learn_quality_rules(
    documents: DataFrame,
    labels: DataFrame,
    base_rules: Sequence[Rule] = BASE_RULES,
    rows_per_label: int = 10_000,
) -> list[Rule]:
    """Learn rules to reject the low-quality texts (``label`` 0) that pass ``base_rules``.

    Uses at most ``rows_per_label`` texts per class; see :func:`sample_labelled_texts` for label edge cases.
    Returns no rules unless both classes have examples.
    """
    features, targets = collect_labelled_features(
        sample_labelled_texts(documents, labels, rows_per_label)
    )
    return learn_rules(features, targets == 0, after=base_rules)


def apply_quality_rules(
    documents: DataFrame, rules: Sequence[Rule], base_rules: Sequence[Rule] = BASE_RULES
) -> DataFrame:
    """Evaluate each row's full ``text`` against ``base_rules`` and then ``rules``, without a shuffle.

    Returns every input row with its ``statistics``, ``base_failed``, ``rejected_by`` (a description of the first
    matching rule) and ``kept``. Existing columns with those names are overwritten and all others are preserved.
    The result depends only on the text, so duplicate rows get the same result. Null and empty texts have no words
    and fail the first base rule.
    """
    with_statistics = documents.withColumn("statistics", statistics(text_or_empty()))
    features = with_statistics["statistics"]
    rejected_by = first_matching_rule([*base_rules, *rules], features)
    return with_statistics.withColumns(
        {
            "base_failed": first_matching_rule(base_rules, features).isNotNull(),
            "rejected_by": rejected_by,
            "kept": rejected_by.isNull(),
        }
    )
