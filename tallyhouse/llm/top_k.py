"""Exact nearest-neighbour search, pruned by segment statistics (after Hwang, Han and Ahn, 2012).

Split two vectors into the same segments, each with n components, mean m and standard deviation d:

    |q - x|^2  >=  sum of n * ((m_q - m_x)^2 + (d_q - d_x)^2),

and finer segments give a tighter bound. The statistics preserve a vector's norm, so they also give
an upper bound on the inner product: q . x <= sum of n * (m_q m_x + d_q d_x).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tallyhouse.llm.blocks import (
    BlockStore,
    block_name,
    build_block_pairs,
    iter_block_pairs,
)
from tallyhouse.llm.vectors import as_matrix, is_finite
from tallyhouse.skew import repartition_evenly

METRICS = ("inner_product", "euclidean")
FINEST_SEGMENT, REFINEMENT = 2, 4
# Relative to the squared norms, and well above the double-precision rounding error of a bound.
ROUNDING_TOLERANCE = 1e-9
# Limits the number of query-candidate bounds that a task holds in memory at once.
MAX_PAIRS_PER_STRIP = 1 << 19
INT64_INFO = np.iinfo(np.int64)


def compute_segment_statistics(vectors: np.ndarray) -> list[np.ndarray]:
    """Return segment means and standard deviations, scaled by sqrt(length), from coarse to fine."""
    vectors, n_dims = vectors.astype(np.float64), vectors.shape[1]
    levels, segment_length = [], FINEST_SEGMENT
    while segment_length < n_dims or not levels:
        starts = np.arange(0, n_dims, segment_length)
        sizes = np.diff(starts, append=n_dims)
        means = np.add.reduceat(vectors, starts, axis=1) / sizes
        sum_squares = np.add.reduceat(
            (vectors - np.repeat(means, sizes, axis=1)) ** 2, starts, axis=1
        )
        levels.append(np.hstack([means * np.sqrt(sizes), np.sqrt(sum_squares)]))
        segment_length *= REFINEMENT
    return levels[::-1]


class VectorBlock(NamedTuple):
    ids: np.ndarray
    vectors: np.ndarray
    levels: list[np.ndarray]
    squares: np.ndarray  # squared L2 norm of each vector

    @classmethod
    def of(cls, table: pa.Table) -> VectorBlock:
        vectors = as_matrix(table["embedding"])
        levels = compute_segment_statistics(vectors)
        return cls(
            table["vec_id"].to_numpy(), vectors, levels, (levels[0] ** 2).sum(axis=1)
        )


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    metric: str = "inner_product",
    query_block: int = 4096,
    candidate_block: int = 16_384,
) -> DataFrame:
    """Return each query's top ``k`` candidates as ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. The score is the inner
    product or the negative squared distance. Ranks start at 1, ties go to the smaller id, and a
    query never matches its own id. Integer vectors give exact scores, clamped to the long range.

    Both inputs are written once, in blocks of roughly the given sizes, and tasks read block pairs
    from storage, so neither input is broadcast, collected or replicated through a shuffle.

    Rows are dropped if the id is null, or if the vector is null, empty or has a null or non-finite
    component. Only vectors of the same dimension are compared. Rows are deduplicated by id, keeping
    the lexicographically greatest vector. A query without candidates produces no rows.
    """
    if metric not in METRICS or min(k, query_block, candidate_block) < 1:
        raise ValueError(
            f"The metric must be one of {METRICS}, and k and the blocks positive."
        )
    element_types = [
        df.schema["embedding"].dataType.elementType for df in (queries, candidates)
    ]
    numeric_type = (
        "long"
        if all(isinstance(dtype, IntegralType) for dtype in element_types)
        else "double"
    )

    def write_blocks(df: DataFrame, block_size: int) -> tuple[BlockStore, DataFrame]:
        block_index = F.pmod(
            F.xxhash64("vec_id"), F.lit(math.ceil(df.count() / block_size) or 1)
        )
        blocked_df = (
            df.filter(F.col("vec_id").isNotNull() & is_finite(F.col("embedding")))
            .groupBy(F.col("vec_id").cast("long").alias("vec_id"))
            .agg(
                F.max(F.col("embedding").cast(f"array<{numeric_type}>")).alias(
                    "embedding"
                )
            )
            .withColumn("block", block_name(F.size("embedding"), block_index))
        )
        store = BlockStore.write(repartition_evenly(blocked_df, "block"))
        return store, df.sparkSession.read.schema(blocked_df.schema).parquet(store.uri)

    query_store, query_df = write_blocks(queries, query_block)
    candidate_store, candidate_df = write_blocks(candidates, candidate_block)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        load_block = lru_cache(2)(
            lambda store, name: VectorBlock.of(
                store.read(name, ["vec_id", "embedding"])
            )
        )
        for left, right in iter_block_pairs(batches):
            candidate_vectors = load_block(candidate_store, left)
            query_vectors = load_block(query_store, right)
            columns = map(
                np.concatenate,
                zip(*_search_block(query_vectors, candidate_vectors, k, metric)),
            )
            yield pa.record_batch(list(columns), ["query_id", "vec_id", "score"])

    block_pairs = build_block_pairs(candidate_df, query_df)
    matches = block_pairs.mapInArrow(
        search, f"query_id long, vec_id long, score {numeric_type}"
    )
    # Spark also applies the rank limit within each task, before the shuffle.
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


class _TopKCandidates:
    """The running top-k for one query. ``bar`` is the minimum score a new candidate must reach."""

    def __init__(
        self,
        queries: VectorBlock,
        row: int,
        candidates: VectorBlock,
        k: int,
        euclidean: bool,
    ):
        self._asked = queries
        self._row = row
        self._offered = candidates
        self._k, self._euclidean = k, euclidean
        self.ids = np.empty(0, np.int64)
        self.scores = np.empty(0, candidates.vectors.dtype)
        self.bar = -math.inf

    def score(self, indices: np.ndarray) -> None:
        query, (ids, vectors, _, squared_norms) = (
            self._asked.vectors[self._row],
            self._offered,
        )
        squared_norm_sums = squared_norms[indices] + self._asked.squares[self._row]
        new_scores = _exact_scores(
            query, vectors[indices], squared_norm_sums, self._euclidean
        )
        ids = np.append(self.ids, ids[indices])
        scores = np.append(self.scores, new_scores)
        order = np.lexsort((~ids, scores))[::-1][: self._k]
        self.ids, self.scores = ids[order], scores[order]
        if len(order) == self._k and self.scores[-1] != INT64_INFO.min:
            self.bar = float(self.scores[-1])

    def score_while_hopeful(self, indices: np.ndarray, bounds: np.ndarray) -> None:
        """Score the highest bounds first, in growing batches, to raise the threshold early."""
        batch_size = self._k
        while len(indices):
            batch_size *= REFINEMENT
            order = np.argpartition(-bounds, min(batch_size, len(indices) - 1))
            self.score(indices[order[:batch_size]])
            remaining = order[batch_size:][~(bounds[order[batch_size:]] < self.bar)]
            indices = indices[remaining]
            bounds = bounds[remaining]


def _search_block(
    queries: VectorBlock, candidates: VectorBlock, k: int, metric: str
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each query's top-k in a block, bounding query strips with one matrix product per level.

    The candidates with the best coarse bounds set the initial pruning threshold. Finer levels only
    evaluate candidates that are still active for at least one query in the strip.
    """
    euclidean = metric == "euclidean"
    strip_size = math.ceil(MAX_PAIRS_PER_STRIP / len(candidates.ids))
    for rows in np.split(
        np.arange(len(queries.ids)), range(strip_size, len(queries.ids), strip_size)
    ):
        results = [
            _TopKCandidates(queries, row, candidates, k, euclidean) for row in rows
        ]
        indices = np.arange(len(candidates.ids))
        active = queries.ids[rows, None] != candidates.ids
        for level, (query_stats, candidate_stats) in enumerate(
            zip(queries.levels, candidates.levels)
        ):
            if not (any_active := active.any(axis=0)).all():
                indices = indices[any_active]
                active = active[:, any_active]
            squared_norm_sums = (
                queries.squares[rows, None] + candidates.squares[indices]
            )
            bounds = (1 + euclidean) * query_stats[rows] @ candidate_stats[indices].T
            bounds += (ROUNDING_TOLERANCE - euclidean) * squared_norm_sums
            for result, query_active, query_bounds in zip(results, active, bounds):
                if level == 0 and len(indices) > k:
                    seeds = np.argpartition(-query_bounds, k)[: k + 1]
                    result.score(indices[seeds[query_active[seeds]]])
                    query_active[seeds] = False
                query_active &= ~(query_bounds < result.bar)
        for query_id, result, query_active, query_bounds in zip(
            queries.ids[rows], results, active, bounds
        ):
            result.score_while_hopeful(
                indices[query_active], query_bounds[query_active]
            )
            yield np.full(len(result.ids), query_id), result.ids, result.scores


def _exact_scores(
    query: np.ndarray,
    vectors: np.ndarray,
    squared_norm_sums: np.ndarray,
    euclidean: bool,
) -> np.ndarray:
    """Compute exact scores, using arbitrary-precision Python integers if int64 might overflow."""
    may_overflow = (
        vectors.dtype == np.int64 and squared_norm_sums.max(initial=0) >= 2.0**61
    )
    if may_overflow:
        query = query.astype(object)
        vectors = vectors.astype(object)
    scores = (-((vectors - query) ** 2) if euclidean else vectors * query).sum(axis=1)
    return (
        np.clip(scores, INT64_INFO.min, INT64_INFO.max).astype(np.int64)
        if may_overflow
        else scores
    )
