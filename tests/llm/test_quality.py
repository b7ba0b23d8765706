import math
import random

import numpy as np
import pyarrow.parquet as pq
import pytest

from tallyhouse.llm.label_model import BAD, GOOD, fit_label_model
from tallyhouse.llm.quality import SMOOTHING_WORDS, fit_quality_model, score_quality
from tallyhouse.llm.quality_signals import (
    SIGNAL_NAMES,
    count_signals,
    compute_hashed_features,
    extract_word_features,
)
from tallyhouse.llm.queries import quality_scores
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    prose,
    with_conflicting_columns,
)


def junk(seed: int) -> str:
    """Generate synthetic, deliberately corrupted text."""
    words = prose(seed, 80).split()
    return [
        " ".join(f"{word}@@@" for word in words),
        " ".join([f"{word.upper()}??" for word in words[:15]] * 5),
        " ".join(word for word in words[:6] for _ in range(12)),
        " ~ ".join(word for word in words if len(word) > 4),
    ][seed % 4]


def test_label_model_recovers_true_accuracies():
    rng = np.random.default_rng(0)
    accuracy_on_good = np.array([0.95, 0.9, 0.99, 0.7, 0.85])
    accuracy_on_bad = np.array([0.9, 0.6, 0.4, 0.7, 0.8])
    is_good = rng.random((200_000, 1)) < 0.7
    is_correct = rng.random((200_000, 5)) < np.where(
        is_good, accuracy_on_good, accuracy_on_bad
    )
    votes = np.where(is_correct == is_good, GOOD, BAD) * (
        rng.random((200_000, 5)) < 0.8
    )
    model = fit_label_model(*np.unique(votes, axis=0, return_counts=True))
    assert model.share_good == pytest.approx(0.7, abs=0.01)
    assert model.accuracy_on_good == pytest.approx(accuracy_on_good, abs=0.01)
    assert model.accuracy_on_bad == pytest.approx(accuracy_on_bad, abs=0.015)
    model_preds = model.posterior(votes) >= 0.5
    majority_preds = votes.sum(axis=1) >= 0
    assert (model_preds == is_good[:, 0]).mean() > (
        majority_preds == is_good[:, 0]
    ).mean()


def test_signal_counts_match_hand_computed_values():
    counts = count_signals(
        ["the end", "", "The cat cat SAT!! 42 | the cat cat.", " "], 4
    )
    assert not counts[:, [1, 3]].any()
    assert dict(zip(SIGNAL_NAMES, counts[:, 2])) == {
        "words": 9,
        "stop_words": 2,
        "alphabetic": 7,
        "shouted": 1,
        "with_symbol": 1,
        "with_run": 1,
        "sentence_ends": 2,
        "stutters": 2,
        "echoes": 2,
        "repeated_triples": 1,
        "characters": 27,
        "letters": 21,
    }


def test_predictions_agree_with_unseen_labels(spark, data_dir):
    keep_by_id = dict(
        quality_scores(spark, str(data_dir / "sf0.01"))
        .select("doc_id", "keep")
        .collect()
    )
    labels = pq.read_table(data_dir / "sf0.01/labels.parquet").to_pylist()
    assert (
        np.mean([keep_by_id[row["doc_id"]] for row in labels if row["quality"]])
        >= 0.995
    )
    assert (
        np.mean([keep_by_id[row["doc_id"]] for row in labels if not row["quality"]])
        <= 0.05
    )


def test_handles_edge_case_rows_and_heavily_duplicated_low_quality_text(spark):
    rows = [
        *((1, prose(seed, 30 + seed)) for seed in range(200)),
        (1, prose(0, 40_000)),
        (None, prose(999)),
        *((0, junk(seed)) for seed in range(24)),
        *[(0, junk(3))] * 200,
        (0, prose(1) + junk(0) * 300),
        *((2, text) for text in EDGE_CASE_TEXTS),
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, rows), "keep", "quality_score", "digest", "votes", "n"
    )
    scored = score_quality(docs).collect()
    assert len(scored) == len(rows)
    assert {row.keep for row in scored if row.doc_id in (1, None)} == {True}
    assert {row.keep for row in scored if row.doc_id == 0} == {False}
    assert {row.quality_score for row in scored if not (row.text or "").strip()} == {
        0.0
    }
    assert all(0 <= row.quality_score <= 1 for row in scored)
    models = [
        fit_quality_model(df, max_training_rows=60) for df in (docs, docs.coalesce(1))
    ]
    assert np.array_equal(models[0].weights, models[1].weights)


def test_keeps_all_rows_of_clean_corpus(spark):
    docs = make_documents_df(
        spark, [(seed, prose(seed, 1 + seed)) for seed in range(300)]
    )
    assert score_quality(docs).filter("NOT keep").count() == 0


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_corpus_without_words(spark, rows):
    scored = score_quality(make_documents_df(spark, rows)).collect()
    assert [row.keep for row in scored] == [False] * len(rows)


def test_repetition_signals_match_reference_counts_over_full_text():
    rng = random.Random(0)
    vocabulary = [f"{letter}x" for letter in "abcdefghijklmnopqrstuvw"]
    block = " ".join(rng.choices(vocabulary, k=25_000))
    texts = [
        "ax ax",
        block[:9000],
        " ".join([block] * 6),
        block.replace(" ", "\n") * 2,
        "ax",
    ]
    counts = dict(zip(SIGNAL_NAMES, count_signals(texts, len(texts))))
    for text_index, words in enumerate(map(str.split, texts)):
        trigrams = list(zip(words, words[1:], words[2:]))
        assert counts["repeated_triples"][text_index] == len(trigrams) - len(
            set(trigrams)
        )
        repeats_in_window = (
            word in words[max(i - 4, 0) : i] for i, word in enumerate(words)
        )
        assert counts["echoes"][text_index] == sum(repeats_in_window)


def test_scores_match_reference_and_repeated_blocks_of_any_length_are_dropped(
    spark, data_dir
):
    texts = [*(prose(seed, 30 + seed) for seed in range(100)), *map(junk, range(12))]
    corpus_df, labels_df = (
        spark.read.parquet(f"{data_dir}/sf0.01/{name}.parquet")
        for name in ("documents", "labels")
    )
    good_rows = (
        corpus_df.join(labels_df.filter("quality = 1"), "doc_id")
        .orderBy("doc_id")
        .collect()
    )
    clean_text = " ".join(row.text for row in good_rows)[:70_000]
    texts += [clean_text, clean_text[:3000] * 10, clean_text * 10]
    docs = make_documents_df(spark, enumerate(texts))
    model = fit_quality_model(corpus_df)

    def reference_score(text: str) -> float:
        buckets = np.hstack(
            [
                compute_hashed_features(words, 13)
                for words in extract_word_features([text])
            ]
        )
        total = sum(model.weights[bucket] for bucket in buckets.flat)
        return 1 / (
            1 + math.exp(-total / (buckets.shape[1] + SMOOTHING_WORDS) - model.bias)
        )

    scored = sorted(score_quality(docs, model).collect())
    assert [row.quality_score for row in scored] == pytest.approx(
        list(map(reference_score, texts)), abs=1e-4
    )
    assert [row.keep for row in scored[-3:]] == [True, False, False]
    at_threshold_df = score_quality(
        docs.filter("doc_id = 100"), model, scored[100].quality_score
    )
    assert at_threshold_df.first().keep
