import base64
import os
from collections import Counter, defaultdict
from itertools import combinations
from pathlib import Path

import pytest
import tiktoken
from hypothesis import given
from hypothesis import strategies as st

from tallyhouse.llm.packing import (
    find_optimal_boundaries,
    pack_into_batches,
    build_padded_batches,
)
from tallyhouse.llm.queries import packed_sequences
from tallyhouse.llm.tokens import DEFAULT_FILE, SPLIT_PATTERN
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_document_table,
    make_documents_df,
    prose,
    with_conflicting_columns,
    write_table,
)

SETTINGS = {"max_length": 64, "n_buckets": 4, "token_budget": 300}
TEXTS = [
    *EDGE_CASE_TEXTS,
    "two  spaces,\n\n a break and it's <|endoftext|>   ",
    " led by a space \xa0\xa0 no-break \u2003 em \u3000\u3000x \x85 “quoted” ©",
    prose(0, 15_000),
    prose(1, 30_000).replace(" ", "\n"),
    "語の。" * 50_000,
    *(prose(seed, seed) for seed in range(1, 60)),
]
ROWS = [*enumerate(TEXTS), (None, "no id"), *[(500, "a row that is repeated")] * 600]


def total_padding(histogram, boundaries):
    return sum(
        n * (min(b for b in boundaries if b >= k) - k) for k, n in histogram.items()
    )


@given(
    st.dictionaries(st.integers(1, 40), st.integers(1, 99), min_size=1, max_size=9),
    st.integers(1, 5),
)
def test_boundaries_minimize_padding(histogram, n_buckets):
    *shorter, longest = sorted(histogram)
    candidates = combinations(shorter, min(n_buckets - 1, len(shorter)))
    boundaries = find_optimal_boundaries(histogram, n_buckets)
    assert len(boundaries) <= n_buckets
    assert total_padding(histogram, boundaries) == min(
        total_padding(histogram, [*c, longest]) for c in candidates
    )


@pytest.fixture(scope="module")
def packed(spark):
    docs = with_conflicting_columns(
        make_documents_df(spark, ROWS), "packed", "copy", "bucket", "n_tokens", "row_id"
    )
    return pack_into_batches(docs, **SETTINGS).checkpoint()


@pytest.fixture(scope="module")
def plain():
    lines = Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        "t", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def test_query_round_trips_text_that_crashes_reference_tokenizer(
    spark, plain, tmp_path
):
    text = f"{prose(1)}{' ' * 1_100_000}end"
    with pytest.raises(BaseException, match="(?i)overflow|backtrack"):
        plain.encode_ordinary(text)
    write_table(tmp_path, "documents", make_document_table([(1, text)]))
    rows = packed_sequences(spark, str(tmp_path)).orderBy("token_start").collect()
    assert plain.decode([token for row in rows for token in row.token_ids][:-1]) == text


def test_concatenated_sequences_match_reference_tokens(packed, plain):
    tokens_by_doc = defaultdict(list)
    for row in sorted(packed.collect(), key=lambda row: row.token_start):
        assert (row.token_start, row.n_tokens) == (
            len(tokens_by_doc[row.doc_id, row.copy]),
            len(row[-1]),
        )
        tokens_by_doc[row.doc_id, row.copy] += row.token_ids
    assert Counter(
        (doc_id, *ids) for (doc_id, _), ids in tokens_by_doc.items()
    ) == Counter(
        (doc_id, *plain.encode_ordinary(text or ""), plain.n_vocab)
        for doc_id, text in ROWS
    )


def test_batches_fill_token_budget_with_optimal_padding(packed):
    rows = packed.collect()
    boundaries = find_optimal_boundaries(Counter(row.n_tokens for row in rows), 4)
    batches = defaultdict(list)
    for row in rows:
        assert row.padded_length == boundaries[row.bucket]
        assert row.padded_length == min(b for b in boundaries if b >= row.n_tokens)
        batches[row.batch_id, row.padded_length].append(row.slot)
    assert sorted(batch_id for batch_id, _ in batches) == list(range(len(batches)))
    for (batch_id, length), slots in batches.items():
        assert sorted(slots) == list(range(len(slots))) and len(slots) * length <= 300
        assert len(slots) == 300 // length or (batch_id + 1, length) not in batches


def test_padded_batches_are_rectangular(packed):
    batches = build_padded_batches(packed, pad_id=-1).collect()
    assert sum(len(batch.input_ids) for batch in batches) == packed.count()
    for batch in batches:
        assert {len(ids) for ids in batch.input_ids} == {batch.padded_length}
        assert [len(ids) - ids.count(-1) for ids in batch.input_ids] == batch.lengths


def test_packing_is_independent_of_input_order(spark, packed):
    repacked_df = pack_into_batches(
        make_documents_df(spark, ROWS[::-1]).repartition(3), **SETTINGS
    )
    assert sorted(repacked_df.collect()) == sorted(packed.collect())


def test_empty_input_returns_no_batches(spark):
    assert pack_into_batches(make_documents_df(spark, [])).collect() == []


def test_rejects_max_length_above_token_budget(spark):
    with pytest.raises(ValueError):
        pack_into_batches(make_documents_df(spark, []), max_length=100, token_budget=99)
