"""Distributed byte-level context-tree weighting (Willems, Shtarkov and Tjalkens, 1995).

Each byte is decomposed into eight binary decisions. A decision is identified by the preceding bits
of the byte and has its own tree, whose nodes are contexts of 0 to ``depth`` preceding bytes. A
node's weighted probability is the average of its Krichevsky-Trofimov (KT) estimate and the product
of its children's weighted probabilities. The model depends only on the counts of n-grams (a byte
plus its context), so it is independent of the order of the texts.

An n-gram is packed into an integer with the oldest byte least significant and the predicted byte
most significant. A node key holds the decision in the high bits and the context in the low bits, so
dropping the lowest byte gives the parent's key.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.scratch import write_and_reload
from tallyhouse.skew import repartition_evenly

# Nodes down to this depth form a decision's top tree, which has at most 256 ** 2 boundary nodes.
# Below it, the trees split into subtrees of at most 256 ** (depth - 2) n-grams.
TOP_TREE_DEPTH = 2
MAX_DEPTH = 6
GRAMS_PER_SHARD = 50_000

_SUM_COLUMNS = ["zeros", "ones", "children"]


class Nodes(NamedTuple):
    """Node statistics. Rows with the same key are partial aggregates of one node."""

    key: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    children: (
        np.ndarray | None
    )  # sum of the children's log weighted probabilities; None for leaves


class Mixture(NamedTuple):
    """Mixture terms for each row's path: P(bit) = chances[bit] + rest * P(bit | deeper nodes)."""

    chances: np.ndarray
    rest: np.ndarray


def kt_log_probability(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Return the natural log of the KT probability of a sequence with the given bit counts."""
    gamma_args, inverse = np.unique(
        [zeros + 0.5, ones + 0.5, zeros + ones + 1.0], return_inverse=True
    )
    log_gammas = np.fromiter(map(math.lgamma, gamma_args), float)[
        inverse.reshape(3, -1)
    ]
    return log_gammas[0] + log_gammas[1] - log_gammas[2] - 2 * math.lgamma(0.5)


def weight_levels(nodes: Nodes, n_levels: int) -> tuple[Mixture, Nodes]:
    """Weight ``n_levels`` levels bottom-up from ``nodes``; return the mixture and the parent level.

    A node's mixture weight is the share of its weighted probability that comes from its own KT
    estimate. The resulting prediction equals the ratio of the root's weighted probabilities with
    and without the predicted bit.
    """
    node_idx = np.arange(len(nodes.key))
    bit_probs = np.zeros((2, len(node_idx)))
    residual_weight = np.ones(len(node_idx))
    for _ in range(n_levels):
        keys, inverse = np.unique(nodes.key, return_inverse=True)
        zeros = np.bincount(inverse, nodes.zeros)
        ones = np.bincount(inverse, nodes.ones)
        log_kt = kt_log_probability(zeros, ones)
        log_weighted, weight = log_kt, np.ones(len(keys))
        if nodes.children is not None:
            log_children = np.bincount(inverse, nodes.children)
            log_weighted = np.logaddexp(log_kt, log_children) - math.log(2)
            weight = np.exp(-np.logaddexp(0, log_children - log_kt))
        estimates = (np.stack([zeros, ones]) + 0.5) / (zeros + ones + 1)
        node_idx = inverse[node_idx]
        bit_probs = (weight * estimates)[:, node_idx] + (
            1 - weight[node_idx]
        ) * bit_probs
        residual_weight *= 1 - weight[node_idx]
        nodes = Nodes(keys >> 8, zeros, ones, log_weighted)
    return Mixture(bit_probs, residual_weight), nodes


def compute_ngram_probabilities(ngrams_df: DataFrame, depth: int) -> DataFrame:
    """Compute ``log10_p``, the log probability of each n-gram's last byte given its context.

    The input has columns ``unit``, ``n_train`` and ``n_all``. N-grams unseen in training are scored
    like any others. Subtrees are weighted in two parallel passes: the first aggregates the boundary
    nodes of the top trees, and the second mixes subtree and top-tree predictions. Each top tree is
    weighted in a single task, and each boundary node is sent only to the subtrees below it (at most
    256). Nothing is collected or broadcast.
    """
    n_shards = ngrams_df.count() // GRAMS_PER_SHARD + 1
    subtree_key = F.shiftright("unit", 8 * (depth - TOP_TREE_DEPTH - 1)) % 256 ** (
        TOP_TREE_DEPTH + 1
    )
    sharded_df = ngrams_df.withColumn(
        "shard", F.pmod(F.xxhash64(subtree_key), F.lit(n_shards))
    )
    by_shard = repartition_evenly(sharded_df, "shard").groupBy("shard")

    def iter_decisions(shard: pa.Table):
        ngram = shard["unit"].to_numpy()
        count = shard["n_train"].to_numpy()
        byte = 256 + (ngram >> 8 * depth)
        context = ngram % 256**depth
        for shift in range(8):
            bit = (byte >> shift) & 1
            decision = byte >> (shift + 1)
            leaves = Nodes(
                decision << 8 * depth | context, count * (1 - bit), count * bit, None
            )
            boundary_keys = leaves.key >> 8 * (depth - TOP_TREE_DEPTH)
            yield bit, boundary_keys, *weight_levels(leaves, depth - TOP_TREE_DEPTH)

    def aggregate_boundary_nodes(shard: pa.Table) -> pa.Table:
        partials = pa.concat_tables(
            pa.table(nodes._asdict()) for *_, nodes in iter_decisions(shard)
        )
        sums = partials.group_by("key", use_threads=False).aggregate(
            [(n, "sum") for n in _SUM_COLUMNS]
        )
        sums = sums.rename_columns({f"{name}_sum": name for name in _SUM_COLUMNS})
        return sums.append_column("shard", pa.repeat(shard["shard"][0], len(sums)))

    def score_shard(shard: pa.Table, top_mixtures: pa.Table) -> pa.Table:
        top_mixtures = top_mixtures.sort_by("key")
        keys = top_mixtures["key"].to_numpy()
        residual_weight = top_mixtures["rest"].to_numpy()
        bit_probs = np.stack(
            [top_mixtures["zero"].to_numpy(), top_mixtures["one"].to_numpy()]
        )
        rows, log10_p = np.arange(len(shard)), 0.0
        for bit, boundary_keys, subtree_mix, _ in iter_decisions(shard):
            idx = np.searchsorted(keys, boundary_keys)
            log10_p += np.log10(
                bit_probs[bit, idx]
                + residual_weight[idx] * subtree_mix.chances[bit, rows]
            )
        return shard.select(["unit", "n_all"]).append_column(
            "log10_p", pa.array(log10_p)
        )

    sums_ddl = ", ".join(f"{name} double" for name in _SUM_COLUMNS)
    partials_df = write_and_reload(
        by_shard.applyInArrow(
            aggregate_boundary_nodes, f"key long, {sums_ddl}, shard long"
        )
    )
    top_mixtures_df = repartition_evenly(
        partials_df.select("shard", "key").join(_weight_top_levels(partials_df), "key"),
        "shard",
    )
    cogrouped = by_shard.cogroup(top_mixtures_df.groupBy("shard"))
    return cogrouped.applyInArrow(score_shard, "unit long, n_all long, log10_p double")


def _weight_top_levels(partials_df: DataFrame) -> DataFrame:
    """Compute the ``Mixture`` from the root to each boundary ``key``, given partial aggregates."""

    def weight_top_tree(boundary: pa.Table) -> pa.Table:
        boundary = boundary.sort_by("key")
        nodes = Nodes(*(boundary[name].to_numpy() for name in Nodes._fields))
        ((p_zero, p_one), residual_weight), _ = weight_levels(nodes, TOP_TREE_DEPTH + 1)
        return pa.table(
            {"key": nodes.key, "zero": p_zero, "one": p_one, "rest": residual_weight}
        )

    boundary_df = partials_df.groupBy("key").agg(
        *(F.sum(name).alias(name) for name in _SUM_COLUMNS)
    )
    by_decision = boundary_df.withColumn(
        "decision", F.shiftright("key", 8 * TOP_TREE_DEPTH)
    ).groupBy("decision")
    return by_decision.applyInArrow(
        weight_top_tree, "key long, zero double, one double, rest double"
    )
