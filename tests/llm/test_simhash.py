import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tallyhouse.llm.gray_index import build_tree, gray_rank, search, find_spanning_edges
from tallyhouse.llm.queries import simhash_duplicates
from tallyhouse.llm.simhash import drop_near_duplicates, fingerprint, group_by_simhash
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    reference_connected_components,
    make_document_table,
    make_documents_df,
    prose,
    with_conflicting_columns,
    write_table,
)
from tests.support import assert_same_rows


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def generate_fingerprint_chains(n_chains, n_steps):
    """Generate distinct fingerprints from random walks that flip one to five bits per step."""
    rng = np.random.default_rng(0)
    codes = {0, 2**64 - 1, 2**63}
    for code in rng.integers(2**64, size=n_chains, dtype=np.uint64).tolist():
        for _ in range(n_steps):
            code ^= sum(
                1 << int(bit)
                for bit in rng.choice(64, rng.integers(1, 6), replace=False)
            )
            codes.add(code)
    return np.array(list(codes), np.uint64)


def find_near_pairs(codes, max_distance):
    return np.argwhere(np.bitwise_count(codes[:, None] ^ codes) <= max_distance)


def test_adjacent_codes_in_gray_order_differ_by_one_bit():
    codes = np.arange(256, dtype=np.uint64)
    sorted_codes = codes[np.argsort(gray_rank(codes))]
    assert set(np.bitwise_count(sorted_codes[1:] ^ sorted_codes[:-1])) == {1}


def test_tree_paths_cover_each_bit_once_and_search_is_exact(monkeypatch):
    monkeypatch.setattr("tallyhouse.llm.gray_index.PROBES_AT_ONCE", 500)
    codes = generate_fingerprint_chains(100, 10)
    tree = build_tree(codes)
    paths = [(0, 0, 0)]
    for node, mask, pattern in paths:
        assert not mask & int(tree.mask[node])
        mask, pattern = mask | int(tree.mask[node]), pattern | int(tree.pattern[node])
        if tree.child[node]:
            paths += [(tree.child[node] + side, mask, pattern) for side in (0, 1)]
        else:
            assert (mask, pattern) == (2**64 - 1, codes[tree.first[node]])
    actual = sorted(pair for hits in search(tree, codes, 3) for pair in zip(*hits))
    near_prefix_pairs = set(map(tuple, find_near_pairs(codes >> 32, 1)))
    assert actual == [
        (a, b) for a, b in find_near_pairs(codes, 3) if (a, b) in near_prefix_pairs
    ]


@pytest.mark.parametrize(("max_distance", "shard_size"), [(3, 12), (4, 500)])
def test_sharding_preserves_connected_components(spark, max_distance, shard_size):
    codes = generate_fingerprint_chains(200, 10)
    nodes = codes.view(np.int64)
    edges_df = find_spanning_edges(
        spark.createDataFrame(pa.table({"x": nodes})), max_distance, shard_size
    )
    expected = reference_connected_components(
        nodes.tolist(), nodes[find_near_pairs(codes, max_distance)].tolist()
    )
    assert 200 < len(set(expected.values())) < 1500
    assert (
        reference_connected_components(nodes.tolist(), edges_df.collect()) == expected
    )


def test_single_shingle_fingerprint_matches_spark_xxhash64(spark):
    hashes_match = fingerprint(F.lit(" Two\tWÖRDS ")) == F.xxhash64(F.lit("two wÖrds"))
    assert spark.range(1).select(hashes_match).first()[0]


def test_groups_match_brute_force(spark):
    words = prose(0, 900).split()
    overlapping_texts = [
        " ".join(words[start : start + 600]) for start in range(0, 240, 4)
    ]
    texts = [
        *overlapping_texts,
        *EDGE_CASE_TEXTS,
        "a b",
        "A  b c d",
        *[prose(1)] * 60,
        prose(2, 25_000),
    ]
    rows = list(zip(np.random.default_rng(0).permutation(len(texts)).tolist(), texts))
    codes = {doc_id: reference_fingerprint(text) for doc_id, text in rows}
    edges = [
        (a, b) for a in codes for b in codes if (codes[a] ^ codes[b]).bit_count() <= 3
    ]
    component_ids = reference_connected_components(codes, edges)
    assert any(
        (codes[doc_id] ^ codes[component_ids[doc_id]]).bit_count() > 3
        for doc_id in codes
    )
    docs = with_conflicting_columns(
        make_documents_df(spark, rows), "fingerprint", "node", "root", "component_id"
    )
    assert_same_rows(
        group_by_simhash(docs, shard_size=16).drop("group_key"),
        [
            (i, f"{codes[i]:016x}", component_ids[i], i == component_ids[i])
            for i in codes
        ],
    )


def test_deduplication_keeps_exactly_one_row_per_group(spark):
    a, b, c, d, e = (prose(seed) for seed in range(5))
    rows = [
        (2, a),
        (1, a.upper()),
        *[(3, b)] * 3,
        (None, c),
        (None, c),
        (None, a),
        (2, d),
        (4, d),
    ]
    rows += [(5, None), (6, ""), (7, e)]
    docs = with_conflicting_columns(
        make_documents_df(spark, rows), "kept", "row", "fingerprint", "_doc_id"
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected = [(1, a.upper()), (3, b), (None, c), (2, d), (5, None), (7, e)]
    assert_same_rows(deduplicated_df.select("doc_id", "text"), expected)


def test_empty_input_returns_no_groups(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).collect() == []


def test_query_groups_duplicates_and_blank_texts(spark, tmp_path):
    texts = [prose(1), prose(2), prose(1).upper(), None, " "]
    component_ids = [0, 1, 0, 3, 3]
    write_table(tmp_path, "documents", make_document_table(enumerate(texts)))
    result_df = simhash_duplicates(spark, str(tmp_path)).select(
        "doc_id", "fingerprint", "component_id"
    )
    assert_same_rows(
        result_df,
        zip(
            range(5), (f"{reference_fingerprint(t):016x}" for t in texts), component_ids
        ),
    )
