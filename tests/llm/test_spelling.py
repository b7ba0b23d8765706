"""Test spelling groups against a brute-force pairwise comparison. All test data is synthetic."""

import random
from collections import Counter
from itertools import combinations
from os.path import commonprefix

import pytest

from tallyhouse.llm import queries, spelling
from tallyhouse.llm.definitions import SPELLING_GROUPS_SQL, WORD_OCCURRENCES_SQL
from tallyhouse.llm.spelling import (
    group_spellings,
    find_one_edit_pairs,
    extract_word_occurrences,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_document_table,
    make_documents_df,
    prose,
    with_conflicting_columns,
    write_table,
)
from tests.support import assert_same_rows


def make_words_df(spark, words):
    return spark.createDataFrame([(word,) for word in words], "word string").coalesce(2)


def is_one_edit_apart(a: str, b: str) -> bool:
    prefix_len = len(commonprefix([a, b]))
    return a != b and any(
        a[prefix_len + i :] == b[prefix_len + j :] for i, j in ((1, 1), (1, 0), (0, 1))
    )


def brute_force_corrections(counts: dict[str, int], min_ratio: float) -> list[tuple]:
    neighbors = {
        word: [other for other in counts if is_one_edit_apart(word, other)]
        for word in counts
    }
    top_neighbors = {
        word: min(neighbors[word], key=lambda w: (-counts[w], w))
        for word in counts
        if neighbors[word]
    }
    corrections = {
        word: top
        for word, top in top_neighbors.items()
        if counts[top] >= min_ratio * counts[word]
    }

    def find_root(word: str) -> str:
        return find_root(corrections[word]) if word in corrections else word

    return [
        (
            word,
            corrections.get(word),
            find_root(word),
            n,
            len(neighbors[word]),
            counts.get(corrections.get(word)),
        )
        for word, n in counts.items()
    ]


def test_groups_match_brute_force_on_dense_vocabulary(spark):
    rng = random.Random(3)
    spellings = [
        "".join(rng.choices("aabé\U0001f600", k=rng.randint(1, 8))) for _ in range(900)
    ]
    counts = {word: rng.choice([1, 1, 2, 3, 9, 27]) for word in spellings}
    occurrences_df = make_words_df(spark, [*Counter(counts).elements(), None, ""])
    result_df = group_spellings(
        with_conflicting_columns(occurrences_df, "n", "form", "node"), 1, 1, min_ratio=3
    )
    expected = brute_force_corrections(counts, 3)
    assert any(form not in (None, root) for _, form, root, *_ in expected)
    assert_same_rows(result_df, expected)


def test_corrections_respect_tie_breaks_and_thresholds(spark):
    counts = {
        "necessary": 200,
        "necessery": 200,
        "necesary": 20,
        "necesry": 2,
        "necessory": 21,
    }
    counts |= {"necessiry": 2, "necessaryy": 1, "necesy": 50}
    assert_same_rows(
        group_spellings(make_words_df(spark, Counter(counts).elements())),
        [
            ("necessary", None, "necessary", 200, 4, None),
            ("necessery", None, "necessery", 200, 3, None),
            ("necessory", None, "necessory", 21, 3, None),
            ("necessiry", "necessary", "necessary", 2, 3, 200),
            ("necesary", "necessary", "necessary", 20, 2, 200),
            ("necesry", "necesary", "necessary", 2, 1, 20),
        ],
    )


def test_very_long_words_need_few_iterations(spark, monkeypatch):
    stem = "ab" * 20_000
    long_words = [
        stem,
        stem[1:],
        f"{stem}c",
        f"{stem[:-1]}x",
        f"{stem[:20_000]}y{stem[20_001:]}",
    ]
    calls, original_advance = [], spelling._advance
    monkeypatch.setattr(
        spelling, "_advance", lambda *args: calls.append(1) or original_advance(*args)
    )
    expected = [
        pair for pair in combinations(sorted(long_words), 2) if is_one_edit_apart(*pair)
    ]
    assert len(expected) == 4
    assert_same_rows(find_one_edit_pairs(make_words_df(spark, long_words)), expected)
    assert len(calls) <= 4


def test_extracts_maximal_letter_runs_and_lowercases_only_ascii(spark):
    rows = [
        (1, "ÉCOLE-Straße, x2y ǆab"),
        (None, "ab"),
        (None, "ab"),
        (2, None),
        (3, ""),
    ]
    result_df = extract_word_occurrences(
        with_conflicting_columns(make_documents_df(spark, rows), "word", "run"),
        min_length=2,
    )
    assert_same_rows(
        result_df, [(1, "École"), (1, "straße"), (1, "ab"), (None, "ab"), (None, "ab")]
    )


def test_empty_input_returns_no_rows(spark):
    result_df = group_spellings(extract_word_occurrences(make_documents_df(spark, [])))
    assert (
        result_df.columns == ["word", "form", "root", "n", "n_near", "form_n"]
        and result_df.isEmpty()
    )


def test_rejects_min_ratio_that_allows_cycles(spark):
    with pytest.raises(ValueError, match="min_ratio"):
        group_spellings(make_words_df(spark, []), min_ratio=1)


def test_query_matches_reference_sql(spark, tmp_path):
    texts = [
        *(prose(seed, 4000, lang) for seed in range(6) for lang in ("en", "de")),
        *EDGE_CASE_TEXTS,
    ]
    database = write_table(tmp_path, "documents", make_document_table(enumerate(texts)))
    database.execute(f"CREATE VIEW occurrences AS {WORD_OCCURRENCES_SQL}")
    expected = database.sql(SPELLING_GROUPS_SQL).fetchall()
    assert any(form for _, form, *_ in expected)
    assert_same_rows(queries.spelling_variants(spark, str(tmp_path)), expected)
