"""Tests for the token store: parity with direct tokenization and exact round trips."""

import os
import random
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tallyhouse.llm import perfect_hash, queries, word_cache
from tallyhouse.llm.token_store import INDEX_ENTRY_DTYPE, TokenStore, write_token_store
from tallyhouse.llm.tokenizer_files import DEFAULT_FILE, TokenizerFile
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_document_table,
    make_documents_df,
    prose,
    with_conflicting_columns,
    write_table,
)
from tests.support import assert_same_rows

EOS_TOKEN_ID = 2
# Fragments whose combinations cover every case that could shift a token boundary.
TEXT_FRAGMENTS = [
    *"aZé9.,'/ \n\t\x1c\x85\xa0\N{EM SPACE}\N{IDEOGRAPHIC SPACE}。語\U0001f600"
]
TEXT_FRAGMENTS += ["  ", "'s", "<|endoftext|>"]


def tokenizer_path(name: str = DEFAULT_FILE) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], name))


@pytest.fixture(scope="module")
def plain():
    tokenizer = Tokenizer.from_file(tokenizer_path())
    return lambda text: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        EOS_TOKEN_ID,
    ]


@pytest.fixture(scope="module")
def tokenizer(spark):
    return TokenizerFile(spark)


def unpack_token_ids(ids: bytes | None) -> list[int] | None:
    return ids and np.frombuffer(ids, "<u4").tolist()


@pytest.mark.parametrize("n_keys", [1, 2, 3, 7, 100, 50_000])
def test_hash_is_minimal_perfect_and_independent_of_key_order(n_keys):
    rng = np.random.default_rng(n_keys)
    addresses, fingerprints = rng.integers(2**64, size=(2, n_keys), dtype=np.uint64)
    pilots = perfect_hash.find_pilots(addresses, fingerprints)
    key_pilots = pilots[perfect_hash.compute_buckets(addresses, n_keys)]
    slots = perfect_hash.compute_slots(addresses, fingerprints, key_pilots, n_keys)
    assert sorted(slots) == list(range(n_keys))
    assert (
        perfect_hash.find_pilots(addresses[::-1], fingerprints[::-1]) == pilots
    ).all()


@pytest.mark.parametrize(
    ("name", "as_text"),
    [(DEFAULT_FILE, False), (DEFAULT_FILE, True), ("word_bpe_49k.json", False)],
)
def test_token_ids_match_reference_regardless_of_chunk_boundaries(
    spark, monkeypatch, name, as_text
):
    small_limits = {"PASSAGE_LENGTH": 7, "CHUNK_LENGTH": 900, "MAX_CACHE_BYTES": 9000}
    for setting, value in small_limits.items():
        monkeypatch.setattr(word_cache, setting, value)
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(40))) for _ in range(3000)
    ] + EDGE_CASE_TEXTS
    reference = Tokenizer.from_file(tokenizer_path(name))
    reference.encode_special_tokens = as_text
    encode = TokenizerFile(spark, tokenizer_path(name), as_text).encoder("<u4")
    for text, ids in zip(texts, encode(pa.array(texts), EOS_TOKEN_ID), strict=True):
        assert unpack_token_ids(ids) == [
            *reference.encode(text or "", add_special_tokens=False).ids,
            EOS_TOKEN_ID,
        ]


def test_shards_store_tokens_in_key_order_and_lookups_find_every_key(
    spark, tokenizer, plain, tmp_path
):
    texts = [
        *(prose(seed, seed) for seed in range(90)),
        *EDGE_CASE_TEXTS,
        prose(1, 30_000, "de"),
    ]
    texts_by_key = {(i * 7919 % 101 - 50) * 2**56: text for i, text in enumerate(texts)}
    docs = with_conflicting_columns(
        make_documents_df(spark, texts_by_key.items()),
        "key",
        "shard",
        "occurrence",
        "digest",
    )
    store_dir = tmp_path / "token store"
    write_token_store(docs, tokenizer, EOS_TOKEN_ID, str(store_dir), keys_per_part=3)

    store = TokenStore.open(f"file:{store_dir}")
    shard_bytes = b"".join(
        path.read_bytes() for path in sorted(store_dir.glob("shards/*"))
    )
    expected_ids = [
        token for key in sorted(texts_by_key) for token in plain(texts_by_key[key])
    ]
    assert np.frombuffer(shard_bytes, store.id_type).tolist() == expected_ids
    assert sum(map(bool, store.shard_tokens)) > 1 and sum(store.part_keys) == len(texts)
    index_size = sum(path.stat().st_size for path in store_dir.glob("index/*"))
    assert index_size <= len(texts) * (INDEX_ENTRY_DTYPE.itemsize + 4)

    missing_keys = [*range(1, 200), None]
    assert all(
        store.get(key).tolist() == plain(text) for key, text in texts_by_key.items()
    )
    assert all(store.get(key) is None for key in missing_keys)
    lookup_keys = [*list(texts_by_key)[::2], *list(texts_by_key)[:9], *missing_keys]
    fetched = store.fetch(
        spark.createDataFrame(zip(lookup_keys), "doc_id long")
    ).collect()
    assert sorted((row.doc_id for row in fetched), key=repr) == sorted(
        lookup_keys, key=repr
    )
    for row in fetched:
        if row.doc_id in texts_by_key:
            ids_at_offset = expected_ids[row.start : row.start + row.n_tokens]
            assert (
                unpack_token_ids(row.ids)
                == ids_at_offset
                == plain(texts_by_key[row.doc_id])
            )
        else:
            assert (row.start, row.n_tokens, row.ids) == (None, None, None)


def test_span_reads_across_document_and_shard_boundaries(spark, tokenizer, plain):
    texts = [prose(seed, seed % 5) for seed in range(20)]
    store = write_token_store(
        make_documents_df(spark, enumerate(texts)), tokenizer, EOS_TOKEN_ID
    )
    expected_ids = [token for text in texts for token in plain(text)]
    assert sum(map(bool, store.shard_tokens)) > 1
    for start in range(len(expected_ids) + 2):
        for length in (0, 1, 9, len(expected_ids)):
            assert (
                store.span(start, length).tolist()
                == expected_ids[start : start + length]
            )
    with pytest.raises(ValueError):
        store.span(-1, 1)


def test_reports_missing_and_truncated_files(spark, tokenizer, tmp_path):
    docs = make_documents_df(spark, enumerate(map(prose, range(20))))
    store_dir = tmp_path / "store"
    store = write_token_store(docs, tokenizer, EOS_TOKEN_ID, str(store_dir))
    assert store.damaged_files(spark).isEmpty()

    # Simulate corruption by truncating a shard and deleting an index file.
    truncated_file = "shards/000000.bin"
    missing_file = "index/000000.bin"
    expected = [(truncated_file, (store_dir / truncated_file).stat().st_size, 2)]
    expected.append((missing_file, (store_dir / missing_file).stat().st_size, None))
    os.truncate(store_dir / truncated_file, 2)
    (store_dir / missing_file).unlink()
    assert_same_rows(store.damaged_files(spark), expected)


def test_stores_duplicate_and_null_string_keys(spark, tokenizer, plain):
    rows = [("hot", "copy")] * 400 + [
        ("hot", "other"),
        (None, "a"),
        (None, None),
        ("", "b"),
    ]
    docs = spark.createDataFrame(rows, "url string, text string")
    eos_token_id = 70_000
    store = write_token_store(docs, tokenizer, eos_token_id, key="url")
    fetched = store.fetch(store.keys(spark)).collect()
    assert_same_rows(
        [(row.url, unpack_token_ids(row.ids)) for row in fetched],
        [(url, [*plain(text)[:-1], eos_token_id]) for url, text in rows],
    )
    assert sorted(row.occurrence for row in fetched if row.url == "hot") == list(
        range(401)
    )
    assert max(store.shard_tokens) < sum(store.shard_tokens) * 0.6
    assert store.get(None, 1) is not None and store.get("hot", 401) is None


def test_empty_input_creates_empty_store_that_cannot_be_overwritten(spark, tokenizer):
    store = write_token_store(make_documents_df(spark, []), tokenizer, EOS_TOKEN_ID)
    assert store.keys(spark).isEmpty() and store.get(1) is None
    assert store.damaged_files(spark).isEmpty() and not len(store.span(0, 5))
    assert_same_rows(
        store.fetch(make_documents_df(spark, [(1, "")])), [(1, 0, None, None, None)]
    )
    with pytest.raises(FileExistsError):
        write_token_store(
            make_documents_df(spark, [(1, "")]), tokenizer, EOS_TOKEN_ID, store.uri
        )


def test_stored_tokens_query_matches_reference_encoding(spark, plain, tmp_path):
    texts = [*EDGE_CASE_TEXTS, *map(prose, range(20)), "one\nword\n" * 20_000]
    write_table(
        tmp_path, "documents", make_document_table(list(enumerate(texts))[::-1])
    )
    expected, start = [], 0
    for doc_id, ids in enumerate(map(plain, texts)):
        expected.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4"))))
        start += len(ids)
    assert_same_rows(queries.stored_tokens(spark, str(tmp_path)), expected)
