import re
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm.language_id import (
    EXAMPLE_LENGTHS,
    _sample_training_texts,
    split_into_examples,
    fit_language_model,
    identify_language,
    predict,
    train,
)
from tallyhouse.llm.queries import document_languages
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_document_table,
    make_documents_df,
    prose,
    with_conflicting_columns,
    write_table,
)


@pytest.fixture(scope="module")
def generated(data_dir):
    table = pq.read_table(data_dir / "sf0.01/documents.parquet")
    return [(row["doc_id"], row["text"], row["lang"]) for row in table.to_pylist()]


def test_classifies_held_out_texts_without_label_leakage(spark, generated, tmp_path):
    held_out_ids = {
        doc_id for doc_id, *_ in generated if zlib.crc32(str(doc_id).encode()) % 4 == 2
    }
    rows = [
        (doc_id, text, "xx" if doc_id in held_out_ids else lang)
        for doc_id, text, lang in generated
    ]
    write_table(tmp_path, "documents", make_document_table(rows))
    predictions = {
        row.doc_id: row for row in document_languages(spark, str(tmp_path)).collect()
    }
    assert {
        doc_id for doc_id, row in predictions.items() if row.held_out
    } == held_out_ids
    assert (
        np.mean(
            [
                predictions[i].lang_pred == lang
                for i, _, lang in generated
                if i in held_out_ids
            ]
        )
        >= 0.99
    )
    assert np.mean([row.accepted for row in predictions.values()]) >= 0.99


def test_short_text_scores_are_calibrated(spark, generated):
    model = fit_language_model(make_documents_df(spark, generated[:600]))
    offsets = range(0, 600, 30)
    snippets = [
        (0, text[offset : offset + 7], lang)
        for _, text, lang in generated[600:]
        for offset in offsets
    ]
    predictions = (
        identify_language(make_documents_df(spark, snippets), model)
        .where("score > 0")
        .toPandas()
    )
    for _, score_bin in predictions.groupby(predictions.score > 0.8):
        assert (score_bin.lang == score_bin.lang_pred).mean() == pytest.approx(
            score_bin.score.mean(), abs=0.1
        )


def test_handles_edge_case_rows_unknown_scripts_and_rare_language(spark):
    training_rows = [
        *((seed, prose(seed), "en") for seed in range(300)),
        *[(7, prose(7), "en")] * 200,
        *((seed, prose(seed, lang="de"), "de") for seed in range(12)),
        *((None, text, "en") for text in EDGE_CASE_TEXTS[:3]),
        (1, "12 34", "digits"),
        (2, prose(2), None),
    ]
    model = fit_language_model(
        make_documents_df(spark, training_rows), max_training_rows=60
    )
    assert model.languages == ["de", "en"]
    refit_model = fit_language_model(
        make_documents_df(spark, training_rows[::-1]).coalesce(1), max_training_rows=60
    )
    assert np.array_equal(model.embeddings, refit_model.embeddings)

    unknown_script_text = "Это совсем другой язык, которого модель никогда не видела, и она должна сомневаться."
    texts = [
        prose(900),
        prose(1, 2000) + prose(2, 30_000, "de"),
        unknown_script_text,
        None,
        "",
        "12 #́",
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, enumerate(texts)), "score", "lang_pred", "accepted"
    )
    predictions = (
        identify_language(docs, model)
        .select("lang_pred", "score", "accepted")
        .collect()
    )
    assert [(lang, accepted) for lang, _, accepted in predictions[:2]] == [
        ("en", True),
        ("de", True),
    ]
    assert predictions[2][0] in model.languages and not predictions[2][2]
    assert predictions[3:] == [("und", 0.0, False)] * 3


@pytest.mark.parametrize(
    ("lang", "expected"), [(None, ("und", False)), ("en", ("en", True))]
)
def test_single_row_with_or_without_label(spark, lang, expected):
    (row,) = identify_language(
        make_documents_df(spark, [(1, prose(1), lang)])
    ).collect()
    assert (row.lang_pred, row.accepted) == expected


def test_empty_input_returns_no_predictions(spark):
    assert identify_language(make_documents_df(spark, [])).collect() == []


@pytest.mark.parametrize("left_out", ["de", "en", "es", "fr"])
def test_rejects_unseen_language(generated, left_out):
    sample = [(lang, text) for _, text, lang in generated[:500] if lang != left_out]
    model = train(sample, 17, 16, np.random.default_rng(0))
    _, texts, languages = zip(*generated[500:])
    accepted = predict(model, pa.array(texts))[1] >= 0.5
    is_known = np.array(languages) != left_out
    assert accepted[is_known].mean() >= 0.99 and accepted[~is_known].mean() <= 0.05


def test_duplicates_do_not_skew_training_sample(spark):
    rows = [
        (i, prose(i, 40, lang), lang)
        for i, lang in enumerate(["de"] * 13 + ["en"] * 300)
    ]
    duplicates_df = make_documents_df(spark, rows[:1]).withColumn(
        "doc_id", F.expr("explode(sequence(1, 200000))")
    )
    sample = _sample_training_texts(
        make_documents_df(spark, rows).union(duplicates_df), 60, 1 << 20
    )
    assert len(set(sample)) == 60
    assert {text for lang, text in sample if lang == "de"} == {
        text for _, text, _ in rows[:13]
    }
    capped_sample = _sample_training_texts(make_documents_df(spark, rows), 60, 2000)
    assert (
        set(capped_sample) < set(sample)
        and 0 < sum(len(text.encode()) for _, text in capped_sample) <= 2000
    )


@pytest.mark.parametrize("n_words", [1, 50, 20_000])
def test_examples_cover_the_whole_text(n_words):
    examples = split_into_examples(text := prose(0, n_words), np.random.default_rng(0))
    assert "".join(examples) == text and max(map(len, examples)) <= max(EXAMPLE_LENGTHS)


def test_predictions_match_mean_embedding_reference_and_break_ties_by_name():
    def hash_to_bucket(subword: str) -> int:
        first, *rest = map(ord, subword)
        hash_value = (first * 0x85EBCA6B + 1) % 2**32
        for code_point in rest:
            hash_value = (
                ((hash_value ^ hash_value >> 15) + code_point) * 0x9E3779B1 % 2**32
            )
        return hash_value >> 20

    sample = [
        (lang, prose(seed, lang=lang)) for seed in range(10) for lang in ("de", "en")
    ]
    model = train(sample, 12, 4, np.random.default_rng(0))
    texts = [
        prose(seed, 1 + seed % 7, lang)
        for seed in range(50, 70)
        for lang in ("de", "en")
    ]
    for text, lang, score in zip(texts, *predict(model, pa.array(texts))):
        words = [f"\0{word}\0" for word in re.findall(r"\w+", text.lower())]
        ngram_spans = (
            (word, n, end)
            for word in words
            for n in (2, 3, 4)
            for end in range(len(word) + 1)
        )
        buckets = [
            hash_to_bucket(word[end - n : end])
            for word, n, end in ngram_spans
            if end >= n
        ]
        n_subwords = np.array([len(buckets)])
        (probabilities,) = model.chances(
            model.embeddings[buckets].mean(axis=0)[None] @ model.output, n_subwords
        )
        novelty = 1 - model.usual[:, buckets].any(axis=0).mean()
        (known_probability,) = 1 / (
            1 + np.exp(-model.known_log_odds(novelty, n_subwords))
        )
        assert lang == model.languages[probabilities.argmax()]
        assert score == pytest.approx(probabilities.max() * known_probability, abs=1e-4)
    uniform_model = model._replace(output=np.zeros_like(model.output))
    assert set(predict(uniform_model, pa.array(texts))[0]) == {"de"}


def test_accepts_text_quoting_another_known_language(generated):
    sample = [(lang, text) for _, text, lang in generated[:500]]
    model = train(sample, 17, 16, np.random.default_rng(0))
    texts = [text for _, text, _ in generated[500:]]
    mixed_texts = [
        f"{text} {other[: len(text) // 2]}" for text, other in zip(texts, texts[1:])
    ]
    _, scores = predict(model, pa.array(mixed_texts))
    assert (scores >= 0.5).mean() >= 0.99
