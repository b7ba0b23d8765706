"""Hamming-distance similarity join over 64-bit fingerprints (based on Tang et al., 2015).

Fingerprints that are adjacent in Gray rank order share many bits. The index is a tree over that
order. Each node stores the bits common to all its fingerprints as a mask and a pattern, and a
search prunes a subtree as soon as the accumulated Hamming distance exceeds the threshold.

The sorted fingerprints are split into shards. Tree levels above the shards are DataFrames,
traversed with joins to find candidate shard pairs. Levels within a shard are NumPy arrays.

For any two fingerprints, one 32-bit half contains at most half of the differing bits. The index is
therefore built twice, once with each half as the high bits, and a search allows only half the
threshold in the high bits. No matches are lost, and each shard is compared with dozens of other
shards instead of thousands.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.forest import UnionFind
from tallyhouse.scratch import materialize

HALF_BITS = 32
FAN_OUT_BITS = 4
PROBES_AT_ONCE = 1 << 16


class FingerprintTree(NamedTuple):
    """Array-backed tree. A node's ``mask`` excludes shared bits already covered by an ancestor."""

    mask: np.ndarray
    pattern: np.ndarray
    child: np.ndarray  # index of the first of two adjacent children, or 0 for a leaf
    first: np.ndarray  # input index of the node's first fingerprint


def gray_rank(codes: np.ndarray) -> np.ndarray:
    for shift in (1, 2, 4, 8, 16, 32):
        codes = codes ^ (codes >> shift)
    return codes


def build_tree(codes: np.ndarray) -> FingerprintTree:
    """Index distinct unsigned fingerprints, splitting nodes on the highest differing rank bit."""
    order = np.argsort(gray_rank(codes))
    codes = codes[order]
    ranks = gray_rank(codes)
    adjacent_diffs = codes ^ np.roll(codes, -1)
    low = np.array([0])
    high = np.array([len(codes) - 1])
    ancestor_mask = np.zeros(1, np.uint64)
    levels, n_nodes = [], 0
    while len(low):
        is_internal = low < high
        varying_bits = np.bitwise_or.reduceat(
            adjacent_diffs, np.column_stack([low, high]).ravel()
        )[::2]
        shared_bits = ~(varying_bits * is_internal)
        mask = shared_bits & ~ancestor_mask
        n_nodes += len(low)
        child = (n_nodes + 2 * np.cumsum(is_internal) - 2) * is_internal
        levels.append((mask, codes[low] & mask, child, order[low]))
        low = low[is_internal]
        high = high[is_internal]
        ancestor_mask = np.repeat(shared_bits[is_internal], 2)
        suffix_mask = ranks[low] ^ ranks[high]
        for shift in (1, 2, 4, 8, 16, 32):
            suffix_mask |= suffix_mask >> shift
        split_idx = np.searchsorted(ranks, ranks[high] & ~(suffix_mask >> 1))
        low = np.column_stack([low, split_idx]).ravel()
        high = np.column_stack([split_idx - 1, high]).ravel()
    return FingerprintTree(*map(np.concatenate, zip(*levels)))


def search(
    tree: FingerprintTree, queries: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield query indices and the indices of their matching fingerprints, in bounded batches."""
    n_queries = len(queries)
    stack = [
        (
            np.arange(n_queries),
            np.zeros(n_queries, np.intp),
            np.zeros(n_queries, np.uint64),
        )
    ]
    while stack:
        probes = stack.pop()
        if len(probes[0]) > PROBES_AT_ONCE:
            stack.append(tuple(column[PROBES_AT_ONCE:] for column in probes))
        query_idx, node_idx, diff_bits = (column[:PROBES_AT_ONCE] for column in probes)
        diff_bits = (
            diff_bits
            | (queries[query_idx] & tree.mask[node_idx]) ^ tree.pattern[node_idx]
        )
        in_range = np.bitwise_count(diff_bits) <= max_distance
        in_range &= np.bitwise_count(diff_bits >> HALF_BITS) <= max_distance // 2
        child = tree.child[node_idx]
        if (is_match := in_range & (child == 0)).any():
            yield query_idx[is_match], tree.first[node_idx[is_match]]
        if len(to_expand := np.flatnonzero(in_range & (child > 0))):
            children = np.concatenate([child[to_expand], child[to_expand] + 1])
            stack.append(
                (
                    np.tile(query_idx[to_expand], 2),
                    children,
                    np.tile(diff_bits[to_expand], 2),
                )
            )


def find_spanning_edges(
    fingerprints_df: DataFrame, max_distance: int, shard_size: int
) -> DataFrame:
    """Return edges with the same connected components as all pairs within ``max_distance``.

    The input must be a single column of distinct fingerprints.
    """
    shards_df, n_bits = _build_shards(fingerprints_df, shard_size)
    pairs_df = _find_candidate_shard_pairs(
        shards_df.drop("codes"), n_bits, max_distance
    )
    for side in ("left", "right"):
        codes_df = shards_df.select(
            F.col("shard").alias(side), F.col("codes").alias(f"{side}_codes")
        )
        pairs_df = pairs_df.join(codes_df, side)

    def generate_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rotation, *buffers in zip(*batch.columns):
                left, right = (
                    np.frombuffer(buffer.as_py(), np.uint64) for buffer in buffers
                )
                codes, inverse = np.unique(
                    np.concatenate([left, right]), return_inverse=True
                )
                union_find = UnionFind(len(codes))
                for query_idx, match_idx in search(
                    build_tree(right), left, max_distance
                ):
                    union_find.link(inverse[query_idx], inverse[len(left) + match_idx])
                nodes = (
                    codes << HALF_BITS | codes >> HALF_BITS
                    if rotation.as_py()
                    else codes
                ).view(np.int64)
                roots = union_find.smallest(nodes)
                yield pa.record_batch({"node": nodes, "root": roots}).filter(
                    nodes != roots
                )

    pairs_df = pairs_df.select("turn", "left_codes", "right_codes")
    return pairs_df.mapInArrow(generate_edges, "node long, root long")


def _build_shards(fingerprints_df: DataFrame, shard_size: int) -> tuple[DataFrame, int]:
    """Split the original and rotated fingerprints into shards, numbered in Gray rank order.

    Returns the shards and the bit width of their IDs.
    """
    code = fingerprints_df[0]
    rotated = F.shiftleft(code, HALF_BITS).bitwiseOR(
        F.shiftrightunsigned(code, HALF_BITS)
    )
    ranked_df = fingerprints_df.select(
        F.posexplode(F.array(code, rotated)).alias("turn", "code")
    )
    ranked_df = ranked_df.withColumn("rank", F.col("code"))
    for shift in (1, 2, 4, 8, 16, 32):
        ranked_df = ranked_df.withColumn(
            "rank", F.expr(f"rank ^ shiftrightunsigned(rank, {shift})")
        )

    def shard_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard_idx, (rotation, codes) in enumerate(
            _iter_shard_codes(batches, shard_size)
        ):
            row = {
                "turn": rotation,
                "number": shard_idx,
                "ones": np.bitwise_and.reduce(codes),
                "zeros": ~np.bitwise_or.reduce(codes),
                "codes": codes.tobytes(),
            }
            yield pa.RecordBatch.from_pylist([row])

    shards_df = materialize(
        ranked_df.repartitionByRange("turn", "rank")
        .sortWithinPartitions("turn", "rank")
        .mapInArrow(
            shard_partition,
            "turn long, number long, ones long, zeros long, codes binary",
        )
        .withColumn("part", F.spark_partition_id().cast("long"))
    )
    max_partition_id, max_shard_idx = (
        x or 0 for x in shards_df.agg(F.max("part"), F.max("number")).first()
    )
    stride = max_shard_idx + 1
    numbered_df = shards_df.withColumn(
        "shard", F.col("part") * stride + F.col("number")
    )
    return numbered_df, (max_partition_id * stride + max_shard_idx).bit_length()


def _iter_shard_codes(
    batches: Iterator[pa.RecordBatch], shard_size: int
) -> Iterator[tuple[int, np.ndarray]]:
    chunks = (
        (int(rotation), batch["code"].to_numpy()[batch["turn"].to_numpy() == rotation])
        for batch in batches
        for rotation in np.unique(batch["turn"])
    )
    for rotation, group in groupby(chunks, key=lambda chunk: chunk[0]):
        buffer = np.empty(0, np.int64)
        for _, codes in group:
            buffer = np.concatenate([buffer, codes])
            while len(buffer) > shard_size:
                yield rotation, buffer[:shard_size]
                buffer = buffer[shard_size:]
        yield rotation, buffer


def _find_candidate_shard_pairs(
    shards_df: DataFrame, n_bits: int, max_distance: int
) -> DataFrame:
    """Traverse the index top-down, expanding only the node pairs that may contain a match."""
    pairs_df = shards_df.sparkSession.range(2).selectExpr(
        "id AS turn", "0L AS left", "0L AS right"
    )
    diff_bits = F.expr("left_ones & right_zeros | left_zeros & right_ones")
    for shift in reversed(range(0, max(n_bits, 1), FAN_OUT_BITS)):
        nodes_df = shards_df.groupBy(
            "turn", F.shiftright("shard", shift).alias("node")
        ).agg(F.bit_and("ones").alias("ones"), F.bit_and("zeros").alias("zeros"))
        for side in ("left", "right"):
            children_df = nodes_df.withColumn(side, F.shiftright("node", FAN_OUT_BITS))
            renames = {"node": side, "ones": f"{side}_ones", "zeros": f"{side}_zeros"}
            pairs_df = (
                pairs_df.join(children_df, ["turn", side])
                .drop(side)
                .withColumnsRenamed(renames)
            )
        pairs_df = pairs_df.filter(
            (F.col("left") <= F.col("right"))
            & (F.bit_count(diff_bits) <= max_distance)
            & (
                F.bit_count(F.shiftrightunsigned(diff_bits, HALF_BITS))
                <= max_distance // 2
            )
        ).select("turn", "left", "right")
    return pairs_df
