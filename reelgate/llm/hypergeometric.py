"""Column expressions for sampling without replacement. They are deterministic per seed, so task retries are safe."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    ceil,
    floor,
    greatest,
    least,
    lit,
    log,
    sequence,
    shiftrightunsigned,
    size,
    sqrt,
    struct,
    when,
    xxhash64,
)

from reelgate.llm.tables import let

# Outcomes beyond this many standard deviations plus steps from the mean are too rare to sample with 53-bit precision.
_DEVIATIONS, _STEPS = 10, 30


def hypergeometric(
    population: Column, successes: Column, draws: Column, seed: Column
) -> Column:
    """Sample the success count in ``draws`` draws from ``population`` items, of which ``successes`` are successes.

    Uses the Gumbel-max trick: iterate over outcomes using the ratio of successive probabilities, and select the one
    with the highest log-probability plus Gumbel noise. This avoids both factorials and normalisation.
    """
    success_rate = successes / greatest(population, lit(1))
    mean = draws * success_rate
    half_width = _DEVIATIONS * sqrt(mean * (1 - success_rate)) + _STEPS
    low = greatest(lit(0), draws - (population - successes), floor(mean - half_width))
    high = least(draws, successes, ceil(mean + half_width))

    def make_state(log_weight: Column, score: Column, outcome: Column) -> Column:
        return struct(
            log_weight.alias("log_weight"),
            score.alias("score"),
            outcome.alias("outcome"),
        )

    def update(acc: Column, outcome: Column) -> Column:
        uniform = (shiftrightunsigned(xxhash64(seed, outcome), 12) + 0.5) / float(
            1 << 52
        )
        score = acc["log_weight"] - log(-log(uniform))
        ratio = (
            (successes - outcome)
            / (outcome + 1)
            * (draws - outcome)
            / (population - successes - draws + outcome + 1)
        )
        best_outcome = when(score > acc["score"], outcome).otherwise(acc["outcome"])
        return make_state(
            acc["log_weight"] + log(ratio), greatest(score, acc["score"]), best_outcome
        )

    return aggregate(
        sequence(low, high), make_state(lit(0.0), lit(float("-inf")), low), update
    )["outcome"]


def multivariate_hypergeometric(
    counts: Column, population: Column, draws: Column, seed: Column
) -> Column:
    """Sample how many of ``draws`` fall in each category. The category ``counts`` must sum to ``population``."""

    def make_state(population: Column, draws: Column, drawn: Column) -> Column:
        return struct(
            population.alias("population"), draws.alias("draws"), drawn.alias("drawn")
        )

    def update(acc: Column, count: Column) -> Column:
        return let(
            hypergeometric(
                acc["population"],
                count,
                acc["draws"],
                xxhash64(seed, size(acc["drawn"])),
            ),
            lambda n: make_state(
                acc["population"] - count,
                acc["draws"] - n,
                array_append(acc["drawn"], n),
            ),
        )

    return aggregate(
        counts, make_state(population, draws, array().cast("array<long>")), update
    )["drawn"]
