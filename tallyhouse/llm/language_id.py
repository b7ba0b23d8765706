"""Language identification using averaged subword embeddings and a softmax (Joulin et al., 2017).

A softmax only ranks the trained languages; it cannot detect text in an unknown one. Rejection
therefore uses a second signal, *novelty*: the fraction of a text's subwords that are uncommon in
both of its top two languages. A text that quotes another trained language is therefore not novel.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import islice, pairwise, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm import texts as T
from tallyhouse.llm.label_model import sigmoid
from tallyhouse.scratch import write_and_reload

UNDETERMINED = "und"
MAX_SUBWORD_LENGTH = 4
# Each training text is split in full into examples of these lengths. Short examples give more
# training signal than full texts, which are too easy to classify, and help calibrate confidence.
EXAMPLE_LENGTHS = (8, 24, 80, 320)
CALIBRATION_INTERVAL = 5
BATCH_SIZE = 32
MIN_STEPS = 750
LEARNING_RATE = 2.0
# Skip the embedding update for examples whose error is within this threshold.
NEGLIGIBLE_ERROR = 0.01
# A language's common subwords are its most frequent ones, covering this fraction of occurrences.
COMMON_BUCKET_COVERAGE = 0.99
# A subword this many times more frequent in another language is treated as quoted from it.
QUOTED_RATIO = 20
# Prior odds that a text is in one of the trained languages.
KNOWN_ODDS = 49.0


class LanguageModel(NamedTuple):
    """Weights and calibration parameters of a language classifier.

    ``usual`` is a mask of each language's common buckets. The last bucket is padding (no subword).

    Logits are scaled by ``sharpness * n_subwords ** growth``: averaging discards the text length,
    so calibration reintroduces it. Novelty above ``novelty_limit`` is evidence of an unknown
    language, weighted by ``novelty_weight * sqrt(n_subwords)``.
    """

    languages: list[str]
    embeddings: np.ndarray
    output: np.ndarray
    usual: np.ndarray
    sharpness: float = 1.0
    growth: float = 0.0
    novelty_limit: float = 0.5
    novelty_weight: float = 1.0

    @property
    def bucket_bits(self) -> int:
        return (len(self.embeddings) - 1).bit_length() - 1

    def chances(self, logits: np.ndarray, n_subwords: np.ndarray) -> np.ndarray:
        """Return each language's probability, given that the text is in a trained language."""
        return _softmax(
            logits
            * self.sharpness
            * _cap_subword_counts(n_subwords)[:, None] ** self.growth
        )

    def known_log_odds(self, novelty: np.ndarray, n_subwords: np.ndarray) -> np.ndarray:
        evidence = (self.novelty_limit - novelty) * np.sqrt(
            _cap_subword_counts(n_subwords)
        )
        return np.log(KNOWN_ODDS) + self.novelty_weight * evidence


def fit_language_model(
    docs: DataFrame,
    max_training_rows: int = 4000,
    max_training_bytes: int = 64 << 20,
    bucket_bits: int = 17,
    dimensions: int = 16,
    seed: int = 0,
) -> LanguageModel:
    """Fit a model on the deduplicated rows that have a ``lang`` and a ``text`` containing a letter.

    The sample holds at most ``max_training_rows`` full texts and ``max_training_bytes`` in total.
    It is selected by hash and balanced across languages where enough rows are available.
    """
    sample = _sample_training_texts(docs, max_training_rows, max_training_bytes)
    return train(sample, bucket_bits, dimensions, np.random.default_rng(seed))


def identify_language(
    docs: DataFrame, model: LanguageModel | None = None, min_probability: float = 0.5
) -> DataFrame:
    """Add ``lang_pred``, its calibrated probability ``score``, and an ``accepted`` flag.

    Prediction reads only ``text``, without truncation. ``lang_pred`` is the most likely trained
    language, with ties broken alphabetically. The score accounts for the text being in an unknown
    language, and is accepted if it is at least ``min_probability``. Texts that are null or contain
    no letters get ``und`` with score 0, as do all texts if the model has no languages.

    If ``model`` is omitted, one is fitted on ``docs``. Prediction needs no shuffle: duplicate rows
    are preserved and empty input gives empty output. Existing output columns are overwritten.
    """
    model = model or fit_language_model(docs)
    # With few classes, QR decomposition shrinks the embeddings without changing the logits.
    basis, output = np.linalg.qr(model.output)
    compact_model = model._replace(embeddings=model.embeddings @ basis, output=output)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(compact_model))

    @F.arrow_udf("lang string, score double")
    def predict_udf(texts: pa.Array) -> pa.Array:
        languages, scores = predict(LanguageModel(*broadcast_model.value), texts)
        return pa.StructArray.from_arrays(
            [pa.array(languages, pa.string()), scores], ["lang", "score"]
        )

    prediction = predict_udf(F.col("text").cast("string"))
    return docs.withColumns(
        {
            "lang_pred": prediction["lang"],
            "score": prediction["score"],
            "accepted": prediction["score"] >= min_probability,
        }
    )


def predict(model: LanguageModel, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the predicted language and score for each text."""
    if not model.languages:
        return np.full(len(texts), UNDETERMINED), np.zeros(len(texts))
    means, n_subwords, has_letter = _embed(
        model, T.iter_decoded_texts(texts), len(texts)
    )
    logits = means @ model.output
    probabilities = model.chances(logits, n_subwords)
    best_labels = logits.argmax(axis=1)
    novelty = _count_uncommon_subwords(
        model, T.iter_decoded_texts(texts), logits
    ) / np.maximum(n_subwords, 1)
    scores = probabilities.max(axis=1) * sigmoid(
        model.known_log_odds(novelty, n_subwords)
    )
    languages = np.array([*model.languages, UNDETERMINED], object)
    return languages[np.where(has_letter, best_labels, -1)], scores * has_letter


def train(
    sample: Sequence[tuple[str, str]],
    bucket_bits: int,
    dimensions: int,
    rng: np.random.Generator,
) -> LanguageModel:
    """Train on (language, text) pairs, holding out a fifth of each language for calibration."""
    languages = sorted({lang for lang, _ in sample})
    counts = np.zeros((len(languages), 1 << bucket_bits))
    training, calibration = [], []
    for label, language in enumerate(languages):
        texts = [text for lang, text in sample if lang == language]
        holdout = slice(CALIBRATION_INTERVAL - 1, None, CALIBRATION_INTERVAL)
        calibration += [
            (label, example)
            for text in texts[holdout]
            for example in split_into_examples(text, rng)
        ]
        del texts[holdout]
        training += [
            (label, example)
            for text in texts
            for example in split_into_examples(text, rng)
        ]
        counts[label] = _count_buckets(texts, bucket_bits)

    common_mask = np.pad(
        _find_common_buckets(counts), [(0, 0), (0, 1)], constant_values=True
    )
    embeddings = np.zeros((common_mask.shape[1], dimensions), np.float32)
    output = rng.normal(0, dimensions**-0.5, (dimensions, len(languages))).astype(
        np.float32
    )
    model = LanguageModel(languages, embeddings, output, common_mask)
    if training:
        _run_sgd(model, training, rng)
    return _calibrate(model, calibration) if calibration else model


def split_into_examples(text: str, rng: np.random.Generator) -> list[str]:
    """Split a text into consecutive examples of random length that cover all of it."""
    ends = np.cumsum(rng.choice(EXAMPLE_LENGTHS, len(text) // min(EXAMPLE_LENGTHS)))
    return [
        text[start:end]
        for start, end in pairwise([0, *ends[ends < len(text)], len(text)])
    ]


def _sample_training_texts(
    docs: DataFrame, max_rows: int, max_bytes: int
) -> list[tuple[str, str]]:
    """Sample texts by language, estimating ranks from hashes to avoid a per-language sort."""
    labelled_df = docs.select(
        F.col("lang").cast("string"), F.col("text").cast("string")
    ).dropna()
    labelled_df = labelled_df.withColumn("digest", F.xxhash64("text"))
    valid_df = labelled_df.filter(F.col("text").rlike(r"\p{L}"))
    distinct_df = write_and_reload(
        valid_df.select(
            "lang", "digest", F.octet_length("text").alias("size")
        ).distinct()
    )
    # The sample cannot hold more languages than rows, which bounds the broadcast size.
    counts_df = (
        distinct_df.groupBy("lang")
        .count()
        .orderBy(F.desc("count"), "lang")
        .limit(max_rows)
    )
    approx_rank = (F.col("digest") / F.lit(2.0**64) + 0.5) * F.col("count")
    candidates_df = (
        distinct_df.join(F.broadcast(counts_df), "lang")
        .orderBy(approx_rank, "lang")
        .limit(max_rows)
    )
    sampled_keys = []
    for lang, digest, size, _ in candidates_df.collect():
        if size <= max_bytes:
            sampled_keys.append({"lang": lang, "digest": digest})
            max_bytes -= size
    if not sampled_keys:
        return []
    keys_df = F.broadcast(
        docs.sparkSession.createDataFrame(pa.Table.from_pylist(sampled_keys))
    )
    rows = labelled_df.join(keys_df, ["lang", "digest"]).distinct().collect()
    return [(lang, text) for lang, _, text in sorted(rows)]


def _hash_subwords(chunk: T.CharacterChunk, bits: int) -> Iterator[np.ndarray]:
    """For each subword length from 2 up, yield the hash bucket of the subword at each position.

    A subword never spans words, but may include the word boundary on either side. Positions where
    no subword starts map to the padding bucket, whose embedding is zero.
    """
    in_word = (chunk.kinds & (T.LETTER | T.MARK)) != 0
    n = len(in_word)
    codes = np.pad(chunk.codes * in_word, (0, MAX_SUBWORD_LENGTH))
    in_word = codes != 0
    hashes = codes[:n] * np.uint32(0x85EBCA6B) + np.uint32(1)
    valid = in_word[:n] | in_word[1 : n + 1]
    for offset in range(1, MAX_SUBWORD_LENGTH):
        hashes = ((hashes ^ (hashes >> 15)) + codes[offset : n + offset]) * np.uint32(
            0x9E3779B1
        )
        yield np.where(valid, hashes >> (32 - bits), np.intp(1 << bits))
        valid = valid & in_word[offset : n + offset]


def _embed(
    model: LanguageModel, texts: Iterable[str], n_texts: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's mean embedding, its subword count, and whether it contains a letter."""
    sums = np.zeros((n_texts, model.embeddings.shape[1]))
    counts = np.zeros(n_texts)
    char_flags = np.zeros(n_texts, np.uint8)
    for chunk in T.iter_character_chunks(texts):
        starts = T.get_start_offsets(chunk.lengths)
        np.bitwise_or.at(
            char_flags, chunk.rows, np.bitwise_or.reduceat(chunk.kinds, starts)
        )
        vectors, position_counts = 0, np.uint8(0)
        for buckets in _hash_subwords(chunk, model.bucket_bits):
            vectors += model.embeddings.take(buckets, axis=0)
            position_counts += buckets != 1 << model.bucket_bits
        np.add.at(sums, chunk.rows, np.add.reduceat(vectors, starts))
        np.add.at(
            counts, chunk.rows, np.add.reduceat(position_counts, starts, dtype=np.int32)
        )
    return sums / np.maximum(counts, 1)[:, None], counts, (char_flags & T.LETTER) != 0


def _count_uncommon_subwords(
    model: LanguageModel, texts: Iterable[str], logits: np.ndarray
) -> np.ndarray:
    """Count each text's subwords that are uncommon in both of its top two languages by logit."""
    counts = np.zeros(len(logits))
    uncommon_mask = ~model.usual
    top_labels = np.argsort(-logits, axis=1)[:, :2]
    is_masked = np.isinf(np.take_along_axis(logits, top_labels, axis=1))
    offsets = (
        np.where(is_masked, top_labels[:, :1], top_labels).T * uncommon_mask.shape[1]
    )
    for chunk in T.iter_character_chunks(texts):
        language_offsets = np.repeat(offsets[:, chunk.rows], chunk.lengths, axis=1)
        starts = T.get_start_offsets(chunk.lengths)
        for buckets in _hash_subwords(chunk, model.bucket_bits):
            is_uncommon = uncommon_mask.take(language_offsets + buckets).all(axis=0)
            np.add.at(
                counts, chunk.rows, np.add.reduceat(is_uncommon, starts, dtype=np.int32)
            )
    return counts


def _count_buckets(texts: list[str], bits: int) -> np.ndarray:
    counts = np.zeros(1 << bits, np.int64)
    for chunk in T.iter_character_chunks(texts):
        for buckets in _hash_subwords(chunk, bits):
            counts += np.bincount(buckets, minlength=len(counts))[: len(counts)]
    return counts


def _find_common_buckets(counts: np.ndarray) -> np.ndarray:
    """Return a mask of common buckets. Both ``counts`` and the mask have one row per language."""
    freqs = counts / counts.sum(axis=1, keepdims=True)
    sorted_freqs = -np.sort(-freqs, axis=1)
    n_common = (np.cumsum(sorted_freqs, axis=1) < COMMON_BUCKET_COVERAGE).sum(
        axis=1, keepdims=True
    )
    is_frequent = freqs >= np.take_along_axis(sorted_freqs, n_common, axis=1)
    return is_frequent & (freqs * QUOTED_RATIO > freqs.max(axis=0, initial=0))


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _cap_subword_counts(n_subwords: np.ndarray) -> np.ndarray:
    """Cap subword counts so that confidence is not extrapolated beyond the calibrated lengths."""
    return np.minimum(n_subwords, max(EXAMPLE_LENGTHS) * (MAX_SUBWORD_LENGTH - 1))


def _iter_subword_bags(
    examples: list[tuple[int, str]], bits: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the label and subword buckets of each example that has at least one subword."""
    for chunk in T.iter_character_chunks(text for _, text in examples):
        buckets = np.stack(list(_hash_subwords(chunk, bits)), axis=1)
        for row, row_buckets in zip(
            chunk.rows, np.split(buckets, np.cumsum(chunk.lengths)[:-1])
        ):
            if len(bag := row_buckets[row_buckets < 1 << bits]):
                yield examples[row][0], bag


def _run_sgd(model: LanguageModel, examples: list, rng: np.random.Generator) -> None:
    """Minimise cross-entropy in place by SGD, with a learning rate that decays linearly to zero.

    Runs for one epoch, repeating examples if needed to reach ``MIN_STEPS``.
    """
    embeddings = model.embeddings
    output = model.output
    dimensions = len(model.output)
    order = rng.permutation(max(len(examples), MIN_STEPS * BATCH_SIZE)) % len(examples)
    shuffled = _iter_subword_bags([examples[i] for i in order], model.bucket_bits)
    n_seen = 0
    while batch := list(islice(shuffled, BATCH_SIZE)):
        labels, bags = zip(*batch)
        buckets = np.concatenate(bags)
        bag_sizes = T.get_lengths(bags)
        pooling_matrix = np.repeat(
            np.diag(1 / bag_sizes).astype(np.float32), bag_sizes, axis=0
        )
        means = pooling_matrix.T @ embeddings.take(buckets, axis=0)
        errors = _softmax(means @ output)
        errors[np.arange(len(batch)), labels] -= 1
        update_mask = np.repeat(errors.min(axis=1) < -NEGLIGIBLE_ERROR, bag_sizes)
        errors *= LEARNING_RATE * (1 - n_seen / len(order))
        embedding_updates = pooling_matrix[update_mask] @ (errors @ output.T)
        output -= means.T @ errors / BATCH_SIZE
        flat_indices = (
            buckets[update_mask, None] * dimensions + np.arange(dimensions)
        ).ravel()
        np.subtract.at(embeddings.ravel(), flat_indices, embedding_updates.ravel())
        n_seen += len(batch)


def _calibrate(model: LanguageModel, examples: list) -> LanguageModel:
    """Grid-search the calibration parameters that minimise cross-entropy on held-out examples.

    Temperature scaling uses label smoothing worth one pseudo-example, so that perfect held-out
    accuracy does not cause overconfidence. To calibrate rejection, each example also simulates an
    unknown language: its true language is masked and its novelty is measured against the others.
    """
    labels = np.array([label for label, _ in examples])
    texts = [text for _, text in examples]
    means, n_subwords, _ = _embed(model, texts, len(texts))
    logits = means @ model.output
    one_hot = np.eye(len(model.languages), dtype=bool)[labels]
    targets = (one_hot * len(texts) + 1 / one_hot.shape[1]) / (len(texts) + 1)

    def language_loss(candidate: LanguageModel) -> float:
        return -(targets * np.log(candidate.chances(logits, n_subwords) + 1e-300)).sum()

    def rejection_loss(candidate: LanguageModel) -> float:
        false_reject_loss = np.logaddexp(
            0, -candidate.known_log_odds(known_novelty, n_subwords)
        )
        false_accept_loss = np.logaddexp(
            0, candidate.known_log_odds(unknown_novelty, n_subwords)
        )
        return (KNOWN_ODDS * false_reject_loss + false_accept_loss).sum()

    grid = product(np.geomspace(0.02, 5, 25).tolist(), np.linspace(0, 0.6, 7).tolist())
    model = min(
        (model._replace(sharpness=s, growth=g) for s, g in grid), key=language_loss
    )
    if len(model.languages) == 1:
        return model
    known_novelty, unknown_novelty = (
        _count_uncommon_subwords(model, texts, scenario_logits)
        / np.maximum(n_subwords, 1)
        for scenario_logits in (logits, np.where(one_hot, -np.inf, logits))
    )
    grid = product(
        np.linspace(0.05, 0.8, 16).tolist(), np.geomspace(0.25, 8, 9).tolist()
    )
    candidates = (
        model._replace(novelty_limit=limit, novelty_weight=w) for limit, w in grid
    )
    return min(candidates, key=rejection_loss)
