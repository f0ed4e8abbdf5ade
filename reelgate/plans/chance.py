"""Predict which waiting records will be paired soon, to distinguish active state from stale state."""

from datetime import UTC, datetime, timedelta
from itertools import product

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    avg,
    coalesce,
    col,
    concat,
    count,
    expr,
    greatest,
    least,
    lit,
    size,
    struct,
    when,
)

from reelgate.effects import COMPLETES, WAIT_END_EFFECTS, REPLACES, WAIT_START_EFFECTS
from reelgate.functions.clock import exceeds_duration, add_duration
from reelgate.functions.text import normalise_key
from reelgate.job import Job
from reelgate.operators.pairing import pair
from reelgate.operators.sequences import latest, running_count, next_non_null
from reelgate.schemas import KEY, MOVIE, POSITION, RATING
from reelgate.settings import DEFAULTS, Settings
from reelgate.sources.records import is_late, last_arrival
from reelgate.storage import cached

TRAIN_BEFORE = datetime(2024, 3, 20, tzinfo=UTC)

# Keys range from one record to billions and their traffic is bursty, so counts and time gaps (in
# seconds) are each normalised to [0, 1] at several scales.
_COUNT_SCALES = (1, 30, 1_000)
_GAP_SCALES = (60, 3_600, 86_400)
_RIDGE_REG_PARAM = 0.003


def predict_pairing_probability(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    train_before: datetime = TRAIN_BEFORE,
    horizon: timedelta = timedelta(hours=24),
) -> DataFrame:
    """Predict, for each record that starts waiting, the probability of being paired within ``horizon``.

    The model is trained on records that arrived before ``train_before``. It scores records that arrive at
    least one horizon after that cutoff, when all training labels are known. It uses ridge regression, which
    minimises the squared error directly and needs a single pass over the data.

    Overwrites ``model`` and the tables ``chances`` and ``model_error``. The latter compares the model's mean
    squared error with a baseline that predicts each side's training mean.
    """
    job = Job(spark, data_dir, settings)
    model_path = (job.output / "model").path
    with cached(build_labeled_examples(job.records, horizon, settings)) as examples:
        training = examples.filter(col("arrived_at") < train_before)
        _fit_model(training, len(_feature_columns(settings))).write().overwrite().save(
            model_path
        )

        holdout = _with_feature_vector(
            examples.filter(col("arrived_at") >= train_before + horizon)
        )
        predictions = LinearRegressionModel.load(model_path).transform(holdout)
        probability = greatest(lit(0.0), least("prediction", lit(1.0))).alias("chance")
        scored = job.save(
            predictions.select(*POSITION, probability, "arrived_at", "label"), "chances"
        )

        evaluation_set = scored.filter(
            add_duration("arrived_at", horizon) <= last_arrival(job.records)
        )
        job.save(_compute_error_metrics(evaluation_set, training), "model_error")
    return scored.select(*POSITION, "chance")


def build_labeled_examples(
    records: DataFrame, horizon: timedelta, settings: Settings
) -> DataFrame:
    """Return each record that starts waiting, with key history features (``inputs``) and a paired-in-time ``label``."""
    effect = col("effect")
    arrived_at = col("arrived_at")
    history = pair(records, []).scan(
        movies=running_count(col("side") == MOVIE),
        ratings=running_count(col("side") == RATING),
        pairs=running_count(effect == COMPLETES),
        replaced=running_count(effect == REPLACES),
        last_movie=latest(when(col("side") == MOVIE, arrived_at)),
        last_rating=latest(when(col("side") == RATING, arrived_at)),
        ending=next_non_null(
            when(effect.isin(*WAIT_END_EFFECTS), struct(effect, arrived_at))
        ),
    )
    paired_in_time = (col("ending.effect") == COMPLETES) & ~exceeds_duration(
        horizon, arrived_at, "ending.arrived_at"
    )
    return history.rows.filter(effect.isin(*WAIT_START_EFFECTS)).select(
        *POSITION,
        arrived_at,
        array(*_feature_columns(settings)).alias("inputs"),
        _to_double_or_zero(paired_in_time).alias("label"),
    )


def _feature_columns(settings: Settings) -> list[Column]:
    counts = ("movies", "ratings", "pairs", "replaced")
    gaps = [
        f"unix_seconds(arrived_at) - unix_seconds({column})"
        for column in ("last_movie", "last_rating")
    ]
    measures = [*product(counts, _COUNT_SCALES), *product(gaps, _GAP_SCALES)]
    flags = [
        "true",
        "movies + ratings = 0",
        f"effect = '{REPLACES}'",
        f"{KEY} != movie_id",
    ]
    return [
        *(
            _to_double_or_zero(expr(f"{scale} / ({scale} + {measure})"))
            for measure, scale in measures
        ),
        *(_to_double_or_zero(expr(flag)) for flag in flags),
        _to_double_or_zero(col(KEY) != normalise_key(KEY)),
        _to_double_or_zero(is_late(settings.max_delay)),
    ]


def _to_double_or_zero(value: Column) -> Column:
    return coalesce(value.cast("double"), lit(0.0))


def _with_feature_vector(examples: DataFrame) -> DataFrame:
    """Add the ``features`` vector. Movies and ratings use separate halves, so each side gets its own weights."""
    zeros = array_repeat(lit(0.0), size("inputs"))
    padded = when(col("side") == MOVIE, concat("inputs", zeros)).otherwise(
        concat(zeros, "inputs")
    )
    return examples.withColumn("features", array_to_vector(padded))


def _fit_model(training: DataFrame, num_features: int) -> LinearRegressionModel:
    # Add one all-zero example per label, as in Laplace smoothing, so the fit is defined with little training data.
    prior = training.sparkSession.range(2, numPartitions=1).select(
        lit(MOVIE).alias("side"),
        array_repeat(lit(0.0), num_features).alias("inputs"),
        _to_double_or_zero(col("id")).alias("label"),
    )
    examples = _with_feature_vector(training.select(*prior.columns).union(prior))
    return LinearRegression(solver="normal", regParam=_RIDGE_REG_PARAM).fit(examples)


def _compute_error_metrics(scored: DataFrame, training: DataFrame) -> DataFrame:
    label_means = training.groupBy("side").agg(avg("label").alias("mean"))
    loss_totals = scored.groupBy("side", "label").agg(
        count("*").alias("cases"),
        F.sum((col("chance") - col("label")) ** 2).alias("loss"),
    )
    return loss_totals.join(label_means, "side", "left").selectExpr(
        "coalesce(sum(cases), 0) as cases",
        "sum(loss) / sum(cases) as model_error",
        "sum(cases * pow(coalesce(mean, 0.5) - label, 2)) / sum(cases) as baseline_error",
    )
