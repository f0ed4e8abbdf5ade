"""Scores text quality with an additive model over text statistics, whose tables can be inspected and plotted."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from reelgate.llm.additive_model import (
    AdditiveModel,
    BoostingConfig,
    fit_additive_model,
)
from reelgate.llm.batches import iter_text_chunks
from reelgate.llm.tables import text_or_empty
from reelgate.llm.text_statistics import (
    collect_labelled_features,
    compute_text_statistics,
)
from reelgate.llm.training import sample_labelled_texts

DEFAULT_QUALITY_SCORE = 0.9


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    rows_per_label: int = 10_000,
    boosting: BoostingConfig = BoostingConfig(),
) -> AdditiveModel:
    """Fit on at most ``rows_per_label`` texts per class (``label`` 1 is good); see :func:`sample_labelled_texts`.

    With no labels there is no evidence of low quality, so every text scores ``DEFAULT_QUALITY_SCORE``.
    """
    features, targets = collect_labelled_features(
        sample_labelled_texts(documents, labels, rows_per_label)
    )
    return fit_additive_model(features, targets, boosting, DEFAULT_QUALITY_SCORE)


def score_quality(
    documents: DataFrame, model: AdditiveModel, column: str = "score"
) -> DataFrame:
    """Set ``column`` to the probability that each row's full ``text`` is high quality, without a shuffle.

    The score depends only on the text, so duplicate rows get the same score. Null text is scored as empty text.
    """

    @arrow_udf("double")
    def predict_quality(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [
                    model.probability(compute_text_statistics(chunk))
                    for chunk in iter_text_chunks(texts)
                ]
            )
        )

    return documents.withColumn(column, predict_quality(text_or_empty()))
