"""A document quality classifier trained with weak supervision instead of manual labels.

Overlapping heuristic labelling functions vote on every document. A label model estimates their
accuracies from their agreement, and its posterior labels train a linear scorer on hashed features.
Predictions use only the scorer, so they also cover documents where the heuristics abstain or
disagree.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.label_model import (
    ABSTAIN,
    BAD,
    GOOD,
    LabelModel,
    fit_label_model,
    sigmoid,
)
from tallyhouse.llm.quality_signals import (
    SIGNAL_NAMES,
    count_signals,
    compute_hashed_features,
    extract_word_features,
)
from tallyhouse.llm.texts import iter_decoded_texts
from tallyhouse.scratch import write_and_reload

# Features are normalized by word count. Smoothing the denominator keeps the scores of very short
# texts close to the bias.
SMOOTHING_WORDS = 10
STEPS = 200
LEARNING_RATE = 4.0
MOMENTUM = 0.95
PENALTY = 1e-5


class LabellingFunction(NamedTuple):
    """A heuristic that votes on the ratio of two counts from ``SIGNAL_NAMES``.

    Votes good or bad at or beyond the corresponding threshold and abstains in between. Never votes
    bad on texts with fewer than ``min_words`` words, where the ratio is mostly noise.
    """

    count: str
    per: str
    good: float
    bad: float
    min_words: int = 8

    def vote(self, counts: Column) -> Column:
        ratio = F.try_divide(counts[self.count], counts[self.per])
        scaled_ratio = (ratio - self.bad) / (self.good - self.bad)
        is_bad = (scaled_ratio <= 0) & (counts["words"] >= self.min_words)
        return F.when(scaled_ratio >= 1, GOOD).when(is_bad, BAD).otherwise(ABSTAIN)


# These heuristics assume a language with space-delimited words.
LABELLING_FUNCTIONS = {
    "stop words": LabellingFunction(
        "stop_words", "words", good=0.15, bad=0.05, min_words=20
    ),
    "alphabetic words": LabellingFunction("alphabetic", "words", good=0.9, bad=0.7),
    "letters": LabellingFunction("letters", "characters", good=0.9, bad=0.7),
    "symbols": LabellingFunction(
        "with_symbol", "words", good=0.05, bad=0.2, min_words=4
    ),
    "capitals": LabellingFunction("shouted", "alphabetic", good=0.1, bad=0.5),
    "runs of signs": LabellingFunction(
        "with_run", "words", good=0.03, bad=0.25, min_words=4
    ),
    "sentences": LabellingFunction(
        "sentence_ends", "words", good=0.02, bad=0.003, min_words=100
    ),
    "word length": LabellingFunction("characters", "words", good=10, bad=20),
    "stutter": LabellingFunction("stutters", "words", good=0.05, bad=0.3),
    "echo": LabellingFunction("echoes", "words", good=0.15, bad=0.3, min_words=16),
    "repeated phrases": LabellingFunction(
        "repeated_triples", "words", good=0.2, bad=0.5
    ),
}


class QualityModel(NamedTuple):
    """A fitted label model and scorer. Accuracies in ``labels`` follow labelling function order."""

    labels: LabelModel
    weights: np.ndarray
    bias: float


def fit_quality_model(
    docs: DataFrame,
    labelling_functions: Mapping[str, LabellingFunction] = LABELLING_FUNCTIONS,
    max_training_rows: int = 6000,
    feature_bits: int = 13,
) -> QualityModel:
    """Fit the label model on the votes of all distinct texts, and the scorer on a sample of them.

    The stratified sample has at most ``max_training_rows`` full texts, up to half per weak label,
    selected by hash and reweighted to match the corpus. Only its sparse features are collected to
    the driver, at most ``2 ** feature_bits`` per text. Duplicate texts count once, and texts
    without words are excluded. If the corpus has no words, the model keeps every text that has any.
    """
    signals_df = docs.select(
        F.xxhash64("text").alias("digest"), _compute_signals(F.col("text")).alias("n")
    )
    votes = F.array(*(lf.vote(F.col("n")) for lf in labelling_functions.values()))
    votes_df = write_and_reload(
        signals_df.select(
            "digest", F.when(F.col("n.words") > 0, votes).alias("votes")
        ).distinct()
    ).dropna(subset="votes")
    # One row per vote pattern, so at most 3 ** len(labelling_functions) rows are collected.
    patterns = votes_df.groupBy("votes").count().toArrow()
    pattern_votes = _lists_to_matrix(patterns["votes"], len(labelling_functions))
    pattern_counts = patterns["count"].to_numpy()
    order = np.lexsort(pattern_votes.T)
    label_model = fit_label_model(pattern_votes[order], pattern_counts[order])

    sample = _sample_training_rows(
        docs, votes_df, label_model, max_training_rows, feature_bits
    )
    targets = label_model.posterior(
        _lists_to_matrix(sample["votes"], len(labelling_functions))
    )
    class_counts = np.bincount(
        label_model.posterior(pattern_votes) >= 0.5, pattern_counts, minlength=2
    )
    stratum = (targets >= 0.5).astype(int)
    sample_weights = (
        class_counts[stratum]
        / np.bincount(stratum)[stratum]
        / max(pattern_counts.sum(), 1)
    )
    return QualityModel(
        label_model,
        *_fit_scorer(sample, targets, sample_weights, label_model, feature_bits),
    )


def score_quality(
    docs: DataFrame, model: QualityModel | None = None, threshold: float = 0.5
) -> DataFrame:
    """Add ``quality_score``, the probability that the full ``text`` is good, and a ``keep`` flag.

    If ``model`` is omitted, one is fitted on ``docs``. Scoring requires no shuffle and preserves
    duplicate rows. Existing columns with the same names are replaced. A text that is null or has no
    words scores 0. The ``threshold`` is inclusive. Empty input returns an empty DataFrame.
    """
    _, weights, bias = model or fit_quality_model(docs)
    feature_bits = len(weights).bit_length() - 1

    @F.arrow_udf("double")
    def score_udf(texts: pa.Array) -> pa.Array:
        weight_sums, n_words = np.zeros((2, len(texts)))
        for words in extract_word_features(iter_decoded_texts(texts)):
            np.add.at(
                weight_sums,
                words.row,
                weights[compute_hashed_features(words, feature_bits)].sum(axis=0),
            )
            np.add.at(n_words, words.row, 1.0)
        return pa.array(
            sigmoid(weight_sums / (n_words + SMOOTHING_WORDS) + bias) * (n_words > 0)
        )

    scored = docs.withColumn("quality_score", score_udf(F.col("text").cast("string")))
    return scored.withColumn("keep", F.col("quality_score") >= threshold)


def _compute_signals(text: Column) -> Column:
    @F.arrow_udf(", ".join(f"{name} long" for name in SIGNAL_NAMES))
    def signals_udf(texts: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(
            list(count_signals(iter_decoded_texts(texts), len(texts))), SIGNAL_NAMES
        )

    return signals_udf(text.cast("string"))


def _lists_to_matrix(lists: pa.ChunkedArray, width: int) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy().reshape(-1, width)


def _sample_training_rows(
    docs: DataFrame,
    votes_df: DataFrame,
    label_model: LabelModel,
    max_rows: int,
    feature_bits: int,
) -> pa.Table:
    """Collect the votes and features of the texts with the lowest digests for each weak label."""
    prior, good_log_odds, bad_log_odds = label_model.log_odds()
    log_odds = F.lit(float(prior))
    for i, (good, bad) in enumerate(zip(good_log_odds.tolist(), bad_log_odds.tolist())):
        vote = F.col("votes")[i]
        log_odds += F.when(vote == GOOD, good).when(vote == BAD, bad).otherwise(0.0)
    good, bad = (
        votes_df.filter(condition).orderBy("digest").limit(max_rows // 2)
        for condition in (log_odds >= 0, log_odds < 0)
    )

    @F.arrow_udf("buckets array<int>, values array<float>")
    def features_udf(texts: pa.Array) -> pa.Array:
        rows = []
        for text in iter_decoded_texts(texts):
            counts = np.zeros(1 << feature_bits)
            n_words = SMOOTHING_WORDS
            for words in extract_word_features([text]):
                counts += np.bincount(
                    compute_hashed_features(words, feature_bits).ravel(),
                    minlength=1 << feature_bits,
                )
                n_words += len(words.row)
            rows.append(
                {
                    "buckets": np.flatnonzero(counts),
                    "values": counts[counts > 0] / n_words,
                }
            )
        field_types = {
            "buckets": pa.list_(pa.int32()),
            "values": pa.list_(pa.float32()),
        }
        return pa.array(rows, pa.struct(field_types))

    return (
        docs.select(F.xxhash64("text").alias("digest"), F.col("text").cast("string"))
        .join(F.broadcast(good.union(bad)), "digest")
        .dropDuplicates(["digest"])
        .select("digest", "votes", features_udf("text").alias("features"))
        .select("digest", "votes", "features.*")
        .toArrow()
        .sort_by("digest")
    )


def _fit_scorer(
    sample: pa.Table,
    targets: np.ndarray,
    sample_weights: np.ndarray,
    label_model: LabelModel,
    feature_bits: int,
) -> tuple[np.ndarray, float]:
    """Fit a logistic regression on soft labels using gradient descent with Nesterov momentum."""
    row_indices = pc.list_parent_indices(sample["buckets"]).to_numpy()
    buckets = pc.list_flatten(sample["buckets"]).to_numpy().astype(np.intp)
    values = pc.list_flatten(sample["values"]).to_numpy()
    weights, velocity = np.zeros((2, 1 << feature_bits))
    bias = float(label_model.log_odds()[0])
    for _ in range(STEPS):
        lookahead = weights + MOMENTUM * velocity
        scores = sigmoid(
            np.bincount(row_indices, values * lookahead[buckets], len(targets)) + bias
        )
        errors = sample_weights * (scores - targets)
        gradient = (
            np.bincount(buckets, values * errors[row_indices], len(weights))
            + PENALTY * lookahead
        )
        velocity = MOMENTUM * velocity - LEARNING_RATE * gradient
        weights = weights + velocity
    return weights, bias
