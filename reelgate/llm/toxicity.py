"""Scores toxicity with a linear softmax classifier over a bag of subword embeddings (based on Joulin et al., 2016).

Each text is represented by its words' character n-grams, hashed into buckets. The bucket embeddings are averaged
and passed to the softmax layer, and both are trained jointly. An unseen obfuscated spelling still shares most
n-grams, and therefore most embeddings, with the original word.

The average is weighted by each n-gram's association with toxic texts. An unweighted average would let
a thousand harmless words dilute two insults.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from reelgate.llm.batches import (
    TokenisedTexts,
    group_sums,
    counts_to_offsets,
    ranges,
    iter_text_chunks,
)
from reelgate.llm.tables import text_or_empty
from reelgate.llm.training import sample_labelled_texts

DEFAULT_TOXICITY_SCORE = 0.1

_PUNCTUATION = ".,;:!?\"'()[]{}<>*#%&|«»“”‘’¿¡…"
# Maps leetspeak characters used to evade filters back to the letters they replace.
_LEETSPEAK_TABLE = bytes.maketrans(b"013457@$", b"oieastas")
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MIN_WEIGHT = 1e-4
_PADDING_WEIGHT = 10
_SHARPNESS = 6

Bag = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Subwords:
    """Extracts character n-grams of the given ``lengths`` from ``<word>`` and hashes them to ``bits`` bits."""

    lengths: tuple[int, ...] = (4, 5, 6)
    bits: int = 20

    def of(self, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash buckets of all n-grams, flattened in word order, and the n-gram count per word.

        Words are lowercased and stripped of surrounding punctuation. Leetspeak such as 0 and $ is mapped to letters.
        """
        trimmed = pc.utf8_trim(pc.utf8_lower(vocabulary), _PUNCTUATION)
        sizes = pc.utf8_length(trimmed).to_numpy() + 2
        joined = f"<{'><'.join(trimmed.to_numpy(zero_copy_only=False))}>" + " " * max(
            self.lengths
        )
        normalised = joined.encode().translate(_LEETSPEAK_TABLE).decode()
        code_points = np.frombuffer(normalised.encode("utf-32-le"), np.uint32)
        chars_left = np.repeat(np.cumsum(sizes), sizes) - np.arange(sizes.sum())
        rolling_hash = np.zeros(len(chars_left), np.uint64)
        buckets = []
        for length in range(1, max(self.lengths) + 1):
            rolling_hash ^= rolling_hash >> np.uint64(29)
            rolling_hash += code_points[length - 1 : length - 1 + len(chars_left)]
            rolling_hash *= _MULTIPLIER
            if length in self.lengths:
                buckets.append(
                    (rolling_hash >> np.uint64(64 - self.bits)).astype(np.int32)
                )
        lengths = np.unique(self.lengths)
        return np.stack(buckets, axis=1)[chars_left[:, None] >= lengths], np.maximum(
            sizes[:, None] - lengths + 1, 0
        ).sum(1)

    def bags(self, texts: pa.Array) -> Iterator[Bag]:
        """Yield the distinct buckets of each text and their frequencies."""
        for chunk in iter_text_chunks(texts):
            tokens = TokenisedTexts(chunk)
            buckets, counts = self.of(tokens.vocabulary)
            offsets = counts_to_offsets(counts)
            for start, end in pairwise(counts_to_offsets(tokens.counts)):
                codes = tokens.codes[start:end]
                distinct, frequencies = np.unique(
                    buckets[ranges(offsets[codes], counts[codes])], return_counts=True
                )
                yield distinct, frequencies.astype(np.float32)


@dataclass(frozen=True)
class TrainingConfig:
    """Sample size limits (see :func:`sample_labelled_texts`) and stochastic gradient descent hyperparameters."""

    rows_per_label: int = 3000
    bytes_per_label: int = 10 << 20
    dimensions: int = 8
    updates: int = 12_000
    rate: float = 0.05
    seed: int = 0


@dataclass(frozen=True)
class ToxicityModel:
    """Trained parameters of the toxicity classifier.

    ``embeddings`` and ``weights`` have one row per bucket; ``softmax`` and ``bias`` have one column per label.
    Each bag is padded with about one word's worth of zero vectors, so a text with little evidence scores near the bias.
    """

    subwords: Subwords
    weights: np.ndarray
    embeddings: np.ndarray
    softmax: np.ndarray
    bias: np.ndarray


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    subwords: Subwords = Subwords(),
) -> ToxicityModel:
    """Train on a bounded sample of toxic (``label`` 1) and clean texts.

    If there are no labelled texts, the model scores every text as ``DEFAULT_TOXICITY_SCORE``.
    """
    sample = sample_labelled_texts(
        documents, labels, config.rows_per_label, config.bytes_per_label
    )
    sample = sample.toArrow().sort_by("lot")
    return fit_toxicity_model(
        sample["text"].combine_chunks(), sample["label"].to_numpy(), config, subwords
    )


def fit_toxicity_model(
    texts: pa.Array,
    labels: np.ndarray,
    config: TrainingConfig = TrainingConfig(),
    subwords: Subwords = Subwords(),
) -> ToxicityModel:
    """Fit the embeddings and softmax layer jointly with SGD, using one text per update."""
    bags = list(subwords.bags(texts))
    weights = _salience(bags, labels, 1 << subwords.bits)
    for buckets, bag_weights in bags:
        bag_weights *= weights[buckets]
        bag_weights /= _PADDING_WEIGHT + bag_weights.sum()
    # Each embedding contributes little to the average, so scale its learning rate to train as fast as the softmax.
    lr_scale = 1 / max(
        sum(bag_weights @ bag_weights for _, bag_weights in bags) / max(len(bags), 1),
        _MIN_WEIGHT,
    )

    rng = np.random.default_rng(config.seed)
    embeddings = np.zeros((len(weights), config.dimensions), np.float32)
    softmax = rng.standard_normal((config.dimensions, 2), np.float32)
    toxic_prior = (labels.sum() + DEFAULT_TOXICITY_SCORE) / (len(labels) + 1)
    bias = np.log([1 - toxic_prior, toxic_prior])
    targets = np.eye(2)[labels]
    for step, row in enumerate(
        np.resize(rng.permutation(len(bags)), config.updates if bags else 0)
    ):
        buckets, bag_weights = bags[row]
        vectors = embeddings.take(buckets, axis=0)
        average = bag_weights @ vectors
        logits = average @ softmax + bias
        error = np.exp(logits - np.logaddexp(*logits)) - targets[row]
        error = (error * config.rate * (1 - step / config.updates)).astype(np.float32)
        embeddings[buckets] = vectors - np.outer(
            bag_weights, lr_scale * softmax @ error
        )
        softmax -= np.outer(average, error)
        bias -= error
    return ToxicityModel(subwords, weights, embeddings, softmax, bias)


def _salience(bags: list[Bag], labels: np.ndarray, num_buckets: int) -> np.ndarray:
    """Return bucket weights: near 1 if far more frequent in toxic texts and significant by a G-test, else near 0."""
    doc_freq = np.zeros((2, num_buckets), np.int32)
    term_freq = np.zeros((2, num_buckets), np.float32)
    for (buckets, frequencies), label in zip(bags, labels):
        doc_freq[label, buckets] += 1
        term_freq[label, buckets] += frequencies
    seen = np.flatnonzero(doc_freq.any(axis=0))
    label_counts = np.bincount(labels, minlength=2)[:, None]
    g_statistic = np.zeros(len(seen))
    for observed in (doc_freq[:, seen], label_counts - doc_freq[:, seen]):
        expected = observed.sum(axis=0) * label_counts / max(len(labels), 1)
        g_statistic += 2 * (
            observed * np.log(np.maximum(observed, 1) / np.maximum(expected, 1e-9))
        ).sum(axis=0)
    significance = np.minimum(g_statistic / (2 * np.log(len(seen) + 2)), 1)
    clean_rate, toxic_rate = term_freq[:, seen] / np.maximum(
        term_freq.sum(axis=1, keepdims=True), 1
    )
    weights = np.full(num_buckets, _MIN_WEIGHT, np.float32)
    weights[seen] += (
        significance
        * np.maximum(toxic_rate - clean_rate, 0)
        / (toxic_rate + clean_rate)
    ) ** _SHARPNESS
    return weights


def score_toxicity(
    documents: DataFrame,
    model: ToxicityModel,
    output_col: str = "score",
    max_passage_words: int = 5000,
) -> DataFrame:
    """Set ``output_col`` to the probability that each row's full ``text`` is toxic, without a shuffle.

    Texts longer than ``max_passage_words`` are split into equal passages and get the maximum passage score,
    so length does not dilute toxic content. The score depends only on the text, so duplicate rows score the same.
    Null or empty texts are scored from the bias alone.
    The softmax layer is linear, so executors need only two values per bucket: 8 MB by default, for any corpus size.
    """
    weighted_logits = model.weights * (
        model.embeddings @ (model.softmax[:, 1] - model.softmax[:, 0])
    )
    lookups = documents.sparkSession.sparkContext.broadcast(
        (weighted_logits, model.weights)
    )
    subwords = model.subwords
    bias = model.bias[1] - model.bias[0]

    def predict_proba(texts: pa.Array) -> np.ndarray:
        tokens = TokenisedTexts(texts)
        buckets, counts = subwords.of(tokens.vocabulary)
        passage_counts, sizes = _split_passages(tokens.counts, max_passage_words)
        logit_sums, weight_sums = (
            group_sums(group_sums(table[buckets], counts)[tokens.codes], sizes)
            for table in lookups.value
        )
        max_logits = np.maximum.reduceat(
            logit_sums / (_PADDING_WEIGHT + weight_sums),
            counts_to_offsets(passage_counts)[:-1],
        )
        return 0.5 + 0.5 * np.tanh((max_logits + bias) / 2)

    @arrow_udf("double")
    def toxicity_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate([predict_proba(chunk) for chunk in iter_text_chunks(texts)])
        )

    return documents.withColumn(output_col, toxicity_udf(text_or_empty()))


def _split_passages(
    word_counts: np.ndarray, max_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the number of passages per text (at least one) and the word count of each passage."""
    passage_counts = np.maximum(-(-word_counts // max_words), 1)
    return passage_counts, ranges(word_counts, passage_counts) // np.repeat(
        passage_counts, passage_counts
    )
