import math
from collections import Counter
from itertools import accumulate, pairwise

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tallyhouse.llm.mixing import (
    ADDED_COLUMNS,
    mix_sources,
    poisson_quantile,
    compute_repetition_rates,
)
from tallyhouse.llm.queries import mixed_corpus
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_document_table,
    make_documents_df,
    with_conflicting_columns,
    write_table,
)
from tests.support import assert_same_rows


@pytest.mark.parametrize("mean", [0, 0.01, 1, 7.5, 60])
def test_poisson_quantile_inverts_cdf(mean):
    draws = np.random.default_rng(0).random(2000)
    pmf = (math.exp(-mean) * mean**k / math.factorial(k) for k in range(140))
    expected = np.searchsorted(list(accumulate(pmf)), draws, "right")
    assert np.array_equal(poisson_quantile(draws, np.full(2000, float(mean))), expected)


def test_large_mean_does_not_underflow():
    counts = poisson_quantile((np.arange(10_000) + 0.5) / 10_000, np.full(10_000, 1e6))
    assert (counts.mean(), counts.var()) == pytest.approx((1e6, 1e6), rel=0.01)


def test_repetition_rates_match_hand_computed_values(spark):
    docs = make_documents_df(
        spark, [(1, "x" * 15, None, "big"), (2, "xx", None, None), (3, None)]
    )
    assert_same_rows(
        compute_repetition_rates(docs),
        [("big", 16.0, 2 / 3, 20 / 16 * 2 / 3), (None, 4.0, 1 / 3, 5 / 3)],
    )
    with pytest.raises(ValueError):
        compute_repetition_rates(docs, {"big": -1})


def test_sources_match_target_weights_and_are_interleaved(spark):
    sources = ["hot"] * 6000 + ["small"] * 1000 + [None] * 2000 + ["unwanted"] * 1000
    rows = [(doc_id, "text", "en", source) for doc_id, source in enumerate(sources)]
    docs = make_documents_df(spark, rows)
    rates_df = compute_repetition_rates(
        docs, {"hot": 2, "small": 5, None: 3, "absent": 9}, epochs=2
    )
    mixed_rows = mix_sources(docs, rates_df).collect()
    assert Counter(row.source for row in mixed_rows) == pytest.approx(
        {"hot": 4000, "small": 10_000, None: 6000}, rel=0.04
    )
    counts = Counter(row.doc_id for row in mixed_rows)
    expected_keys = {
        (doc_id, copy) for doc_id in counts for copy in range(counts[doc_id])
    }
    assert {(row.doc_id, row.copy) for row in mixed_rows} == expected_keys
    assert np.var([counts[doc_id] for doc_id in range(7000, 9000)]) == pytest.approx(
        3, rel=0.15
    )
    same_source_rate = np.mean([a.source == b.source for a, b in pairwise(mixed_rows)])
    assert same_source_rate == pytest.approx(0.2**2 + 0.5**2 + 0.3**2, abs=0.02)
    assert sorted(mix_sources(docs.repartition(3), rates_df).collect()) == sorted(
        mixed_rows
    )
    assert (
        Counter(row.doc_id for row in mix_sources(docs, rates_df, seed=1).collect())
        != counts
    )


def test_handles_edge_case_rows_at_high_repetition_rate(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        *[(50, "twice")] * 2,
        (51, "x" * 50_000),
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, rows), "copy", "shuffle_key", "row", "draw", "size"
    )
    mixed_df = mix_sources(
        docs, compute_repetition_rates(docs, epochs=600, size=F.lit(1))
    )
    assert mixed_df.columns == [
        *make_documents_df(spark, []).columns,
        "row",
        "draw",
        "size",
        *ADDED_COLUMNS,
    ]
    copy_counts_df = mixed_df.groupBy("doc_id", "text", "n_copies").agg(
        F.count("*"), F.count_distinct("copy")
    )
    actual = {
        (i, text): (total / n, unique / n)
        for i, text, n, total, unique in copy_counts_df.collect()
    }
    assert actual == {row: (count, 1) for row, count in Counter(rows).items()}


def test_empty_input_returns_empty_mix(spark):
    assert mix_sources(make_documents_df(spark, [])).collect() == []


def test_query_matches_reference_replication(spark, tmp_path):
    rows = [(i, "x" * (i % 50), None, "abbbbbbbcc"[i % 10]) for i in range(400)]
    write_table(tmp_path, "documents", make_document_table(rows))
    sizes = {
        s: sum(len(text) + 1 for _, text, _, source in rows if source == s)
        for s in "abc"
    }
    rate_scale = sum(sizes.values()) / sum(map(math.sqrt, sizes.values()))
    expected = []
    for doc_id, text, _, source in rows:
        row_hash = 42
        for field in (bytes(4), doc_id.to_bytes(8, "little"), text.encode()):
            row_hash = xxhash.xxh64_intdigest(field, row_hash)
        rate = rate_scale / math.sqrt(sizes[source])
        pmf = (math.exp(-rate) * rate**k / math.factorial(k) for k in range(30))
        n_copies = sum(cdf <= (row_hash >> 11) / 2**53 for cdf in accumulate(pmf))
        expected += [(doc_id, text, copy) for copy in range(n_copies)]
    assert_same_rows(
        mixed_corpus(spark, str(tmp_path)).select("doc_id", "text", "copy"), expected
    )
