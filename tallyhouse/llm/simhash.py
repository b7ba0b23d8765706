"""Near-duplicate document detection using SimHash (Charikar, 2002)."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tallyhouse.llm import texts as T
from tallyhouse.llm.gray_index import find_spanning_edges
from tallyhouse.lookups import build_key_filter, without_keys
from tallyhouse.operators.graphs import connected_components
from tallyhouse.scratch import write_and_reload
from tallyhouse.skew import skew_join

HASH_SEED = 42


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute a 64-bit SimHash, setting each bit that is set in over half the XXH64 shingle hashes.

    A text with fewer than ``shingle_words`` words is treated as a single shingle. A text that is
    null or has no words hashes to 0.
    """

    @F.arrow_udf("long")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        bits = np.zeros((len(texts), 64), bool)
        for row, text in enumerate(T.iter_utf8_bytes(texts)):
            bit_counts, n_shingles = np.zeros(64, np.int64), 0
            for hashes in _iter_shingle_hashes(text, shingle_words):
                # Each chunk has fewer than 2 ** 16 words, so the uint16 sum cannot overflow.
                bit_counts += (
                    np.unpackbits(hashes.view(np.uint8))
                    .reshape(-1, 64)
                    .sum(0, np.uint16)
                )
                n_shingles += len(hashes)
            bits[row] = 2 * bit_counts > n_shingles
        return pa.array(np.packbits(bits).view(np.int64))

    return simhash_udf(text.cast("string"))


def _iter_shingle_hashes(text: bytes, shingle_words: int) -> Iterator[np.ndarray]:
    overlap, n_words = [], 0
    for chunk in T.iter_word_lists(text):
        words, n_words = overlap + chunk, n_words + len(chunk)
        shingles = map(
            b" ".join, zip(*(words[offset:] for offset in range(shingle_words)))
        )
        yield np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64)
        overlap = words[max(len(words) - shingle_words + 1, 0) :]
    if 0 < n_words < shingle_words:
        yield np.array([xxh64_intdigest(b" ".join(overlap), HASH_SEED)], np.uint64)


def group_by_simhash(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    shard_size: int = 1 << 15,
) -> DataFrame:
    """Group near-duplicates, returning ``doc_id``, hex ``fingerprint``, ``component_id``, ``kept``.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``.
    ``component_id`` is the smallest ``doc_id`` in the connected component, and that document is
    marked ``kept``. Fingerprints are deduplicated before indexing. ``shard_size`` bounds per-task
    memory and does not affect the result.

    Each input row produces one output row, and other columns are ignored. Null and empty texts form
    a regular group. A null ``doc_id`` sorts last, so it becomes the ``component_id`` only if the
    group has no other id. Empty input returns an empty DataFrame.
    """
    if shingle_words < 1 or max_distance < 0 or shard_size < 1:
        raise ValueError(
            "Shingles and shards cannot be empty, nor the distance negative."
        )
    fingerprints = write_and_reload(
        docs.select("doc_id", fingerprint(F.col("text"), shingle_words).alias("node"))
    )
    nodes = write_and_reload(
        fingerprints.groupBy("node").agg(F.min("doc_id").alias("first_id"))
    )
    roots = connected_components(
        find_spanning_edges(nodes.select("node"), max_distance, shard_size)
    )

    def with_root(df: DataFrame) -> DataFrame:
        joined = skew_join(df, roots, ["node"], "left")
        return joined.withColumn("root", F.coalesce("root", "node"))

    component_ids = (
        with_root(nodes).groupBy("root").agg(F.min("first_id").alias("component_id"))
    )
    return skew_join(with_root(fingerprints), component_ids, ["root"]).select(
        "doc_id",
        _to_hex(F.col("node")).alias("fingerprint"),
        "component_id",
        F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"),
        F.col("root").alias("group_key"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one row per ``group_by_simhash`` group, choosing the smallest ``doc_id``.

    Rows are filtered by id, which avoids shuffling the texts when few rows are dropped. Rows that
    share an id are disambiguated by fingerprint.
    """
    groups = write_and_reload(group_by_simhash(docs, shingle_words, max_distance))
    id_stats = groups.groupBy("doc_id").agg(
        F.count("*").alias("n_rows"), F.max("kept").alias("kept")
    )
    excluded_ids = write_and_reload(id_stats.filter("n_rows > 1 OR NOT kept"))
    unambiguous_docs = without_keys(docs, excluded_ids, ["doc_id"])
    ambiguous_ids = excluded_ids.filter("kept")
    if ambiguous_ids.isEmpty():
        return unambiguous_docs

    filter_ambiguous = build_key_filter(ambiguous_ids, ["doc_id"])
    keys_to_keep = filter_ambiguous(groups.filter("kept")).groupBy(
        "group_key", "doc_id"
    )
    keys_to_keep = keys_to_keep.agg(F.min("fingerprint").alias("fingerprint"))
    ambiguous_docs = filter_ambiguous(docs).select(
        "doc_id",
        _to_hex(fingerprint(F.col("text"), shingle_words)).alias("fingerprint"),
        F.struct("*").alias("row"),
    )
    deduplicated = ambiguous_docs.groupBy("doc_id", "fingerprint").agg(
        F.min_by("row", F.to_json("row")).alias("row")
    )
    resolved_docs = build_key_filter(keys_to_keep, ["doc_id", "fingerprint"])(
        deduplicated
    )
    return unambiguous_docs.union(resolved_docs.select("row.*"))


def _to_hex(bits: Column) -> Column:
    return F.lower(F.lpad(F.hex(bits), 16, "0"))
