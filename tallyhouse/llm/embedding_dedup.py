"""Near-duplicate detection by cosine similarity, using an int8 prefilter with no false negatives.

A unit vector u is represented as s * q + e, where q is int8 and the norm of e is known. Then

    | u . v - s_u s_v (q_u . q_v) |  <=  |e_u| + |e_v| + |e_u| |e_v|

by the Cauchy-Schwarz inequality. Tiles of q are multiplied, and only pairs whose error interval
straddles the threshold are recomputed in double precision.

Each vector is quantised and stored once. Comparing two tiles reads their int8 codes, and loads the
full-precision vectors only if a pair needs to be recomputed.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from functools import cache, lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.blocks import (
    BlockStore,
    block_name,
    build_block_pairs,
    iter_block_pairs,
)
from tallyhouse.llm.forest import UnionFind
from tallyhouse.llm.texts import binary_array_from_offsets
from tallyhouse.llm.vectors import as_matrix, is_finite
from tallyhouse.operators.graphs import connected_components
from tallyhouse.scratch import write_and_reload
from tallyhouse.skew import skew_join, repartition_evenly

INT8_MAX = 127
# Vector components per tile and dot products per row strip. Bounds task memory at any dimension.
TILE_VALUES, STRIP_PRODUCTS = 1 << 22, 1 << 20
# Tiles with fewer vectors are not worth the overhead of a separate task.
MIN_TILE_SIZE = 1024
# Well above the float32 rounding error of the last three operations that compute a bound.
ROUNDING_TOLERANCE = 1e-5


class Tile(NamedTuple):
    codes: np.ndarray
    scale: np.ndarray
    error: np.ndarray


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale each vector by a power of two (exact) so its squares do not overflow or underflow."""
    _, exponents = np.frexp(np.abs(vectors).max(axis=-1, keepdims=True))
    return np.ldexp(vectors.astype(np.float64), -exponents)


def quantise(vectors: np.ndarray) -> Tile:
    """L2-normalise finite, non-zero vectors and quantise them to int8."""
    vectors = _rescale_vectors(vectors)
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    scale = np.abs(unit_vectors).max(axis=1) / INT8_MAX
    codes = np.rint(unit_vectors / scale[:, None]).astype(np.int8)
    error = np.linalg.norm(unit_vectors - codes * scale[:, None], axis=1)
    return Tile(codes, scale, error)


def iter_cosine_upper_bounds(
    left: Tile, right: Tile
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the row offset and cosine upper bounds against ``right`` for each strip of ``left``."""
    # BLAS has no integer matmul, but floats are exact as long as the sums fit in the mantissa.
    dtype = np.float32 if left.codes.shape[1] * INT8_MAX**2 < 2**24 else np.float64
    right_codes_t = right.codes.T.astype(dtype)
    right_scale = right.scale.astype(dtype)
    right_error_factor = (1 + right.error).astype(dtype)
    rows_per_strip = math.ceil(STRIP_PRODUCTS / max(len(right_scale), 1))
    for start in range(0, len(left.codes), rows_per_strip):
        rows = slice(start, start + rows_per_strip)
        bounds = left.codes[rows].astype(dtype) @ right_codes_t
        bounds *= np.outer(left.scale[rows].astype(dtype), right_scale)
        bounds += np.outer((1 + left.error[rows]).astype(dtype), right_error_factor)
        bounds -= 1 - ROUNDING_TOLERANCE
        yield start, bounds


def cosine_error_bound(left_error: np.ndarray, right_error: np.ndarray) -> np.ndarray:
    """Return the maximum gap between a cosine similarity and its upper bound."""
    return 2 * (
        left_error + right_error + left_error * right_error + ROUNDING_TOLERANCE
    )


def group_similar_embeddings(
    vectors_df: DataFrame,
    threshold: float = 0.9,
    tile_size: int = 32_768,
    within: Sequence[str] = (),
) -> DataFrame:
    """Group near-duplicate embeddings into connected components.

    Returns one row per ``vec_id`` with its neighbor count (``n_links``), the smallest id in its
    component (``component_id``), and whether it has that id (``kept``).

    Two ``embedding`` values are linked if their cosine similarity is at least ``threshold``. Exact
    duplicates are compared only once. Each pair of tiles, of up to ``tile_size`` vectors each, is
    one unit of work and emits a count and at most one edge per vector instead of all matching
    pairs. The cost is quadratic in the number of distinct vectors; ``within`` names blocking
    columns, such as a cluster id, that must match for two vectors to be linked.

    Null, empty and zero vectors, and those with a null or non-finite component, are never linked,
    nor are vectors of different dimensions. For duplicate ids the greatest vector is used, and rows
    with a null id are dropped. Other columns are ignored. Empty input produces empty output.
    """
    if not threshold <= 1 or tile_size < 1:
        raise ValueError("The threshold is a cosine, and tiles cannot be empty.")
    vector = F.col("embedding")
    is_valid = is_finite(vector) & F.exists(vector, lambda x: x != 0)
    scope = F.to_json(F.struct(F.size(vector).alias("_width"), *within)).alias("scope")
    hashed_df = write_and_reload(
        vectors_df.dropna(subset="vec_id")
        .groupBy(F.col("vec_id").cast("long").alias("vec_id"))
        .agg(F.max(F.when(is_valid, F.struct(vector, scope))).alias("best"))
        .select("vec_id", "best.*")
        .withColumn(
            "digest", F.struct(F.xxhash64("scope", vector), F.xxhash64(vector, "scope"))
        )
    )
    distinct_df = write_and_reload(
        hashed_df.dropna()
        .groupBy("digest", "scope")
        .agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
    )
    assignments_df = _assign_tiles(distinct_df, tile_size)
    members = assignments_df.join(
        hashed_df.selectExpr("vec_id AS node", "embedding"), "node"
    )
    tile_schema = f"{members.schema.toDDL()}, codes binary, scale double, error double"
    tile_store = BlockStore.write(
        repartition_evenly(members, "block")
        .groupBy("block")
        .applyInArrow(_add_quantised_columns, tile_schema)
    )

    def compare_tile_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        load_codes = lru_cache(2)(
            lambda tile: tile_store.read(tile, ["node", "copies", *Tile._fields])
        )
        for left, right in iter_block_pairs(batches):
            load_vectors = cache(
                lambda tile: as_matrix(tile_store.read(tile, ["embedding"])[0])
            )
            yield from _compare_tiles(
                left, right, load_codes, load_vectors, threshold
            ).to_batches()

    pairs_df = build_block_pairs(
        assignments_df, assignments_df, F.col("left") <= F.col("right")
    )
    edges_df = write_and_reload(
        pairs_df.mapInArrow(compare_tile_pairs, "node long, root long, n_links long")
    )
    link_counts_df = edges_df.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    components_df = connected_components(edges_df.select("node", "root"))
    enriched_df = distinct_df.join(link_counts_df, "node", "left").join(
        components_df, "node", "left"
    )
    linked_df = enriched_df.filter("copies > 1 OR n_links > 0")
    component_id = F.coalesce("root", "node", "vec_id")
    return skew_join(
        hashed_df.select("vec_id", "digest"), linked_df, ["digest"], "left"
    ).select(
        "vec_id",
        (F.zeroifnull("n_links") + F.zeroifnull(F.col("copies") - 1)).alias("n_links"),
        component_id.alias("component_id"),
        (component_id == F.col("vec_id")).alias("kept"),
    )


def _assign_tiles(distinct_df: DataFrame, tile_size: int) -> DataFrame:
    """Assign vectors to tiles by hash to avoid skew. Returns ``node``, ``copies`` and ``block``.

    Uses as few tiles as memory allows, but enough for the tile pairs to keep all cores busy.
    """
    n_vectors = F.count("*")
    dim = F.get_json_object("scope", "$._width").cast("long")
    tiles_for_parallelism = (
        math.isqrt(2 * distinct_df.sparkSession.sparkContext.defaultParallelism) + 1
    )
    n_tiles = F.greatest(
        n_vectors / tile_size,
        n_vectors * dim / TILE_VALUES,
        F.least(n_vectors / MIN_TILE_SIZE, F.lit(tiles_for_parallelism)),
    )
    tile_counts_df = distinct_df.groupBy("scope").agg(F.ceil(n_tiles).alias("n_tiles"))
    block = block_name(F.col("scope"), F.pmod(F.xxhash64("node"), "n_tiles")).alias(
        "block"
    )
    return skew_join(distinct_df, tile_counts_df, ["scope"]).select(
        "node", "copies", block
    )


def _add_quantised_columns(members: pa.Table) -> pa.Table:
    codes, scale, error = quantise(as_matrix(members["embedding"]))
    packed_codes = binary_array_from_offsets(
        codes, np.arange(len(codes) + 1) * codes.shape[1]
    ).cast(pa.binary())
    col_names = [*members.column_names, *Tile._fields]
    return pa.table([*members.columns, packed_codes, scale, error], col_names)


def _table_to_tile(table: pa.Table) -> Tile:
    codes = np.frombuffer(b"".join(table["codes"].to_pylist()), np.int8).reshape(
        len(table), -1
    )
    return Tile(codes, table["scale"].to_numpy(), table["error"].to_numpy())


def _compare_tiles(
    left_name: str,
    right_name: str,
    load_codes: Callable,
    load_vectors: Callable,
    threshold: float,
) -> pa.Table:
    """Compare two tiles and return the local component root and link count of each linked node.

    ``load_codes`` and ``load_vectors`` take a tile name and return its quantised rows and its
    full-precision vectors, respectively.
    """
    left = _table_to_tile(load_codes(left_name))
    right = _table_to_tile(load_codes(right_name))
    combined = pa.concat_tables(
        load_codes(tile) for tile in dict.fromkeys([left_name, right_name])
    )
    nodes = combined["node"].to_numpy()
    copies = combined["copies"].to_numpy()
    n_links = np.zeros(len(nodes), np.int64)
    union_find = UnionFind(len(nodes))
    for start, bounds in iter_cosine_upper_bounds(left, right):
        candidates = (
            np.triu(bounds >= threshold, start + 1)
            if left_name == right_name
            else bounds >= threshold
        )
        for row in np.flatnonzero(candidates.any(axis=1)):
            left_idx = start + row
            right_idx = np.flatnonzero(candidates[row])
            cosines = bounds[row, right_idx] - cosine_error_bound(
                left.error[left_idx], right.error[right_idx]
            )
            if (needs_exact := cosines < threshold).any():
                cosines[needs_exact] = _exact_cosines(
                    load_vectors(left_name)[left_idx],
                    load_vectors(right_name)[right_idx[needs_exact]],
                )
            neighbors = right_idx[cosines >= threshold] + len(nodes) - len(right.codes)
            n_links[left_idx] += copies[neighbors].sum()
            n_links[neighbors] += copies[left_idx]
            union_find.link(np.full(len(neighbors), left_idx), neighbors)
    edges = pa.table(
        {"node": nodes, "root": union_find.smallest(nodes), "n_links": n_links}
    )
    return edges.filter(n_links > 0)


def _exact_cosines(query: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    query = _rescale_vectors(query)
    candidates = _rescale_vectors(candidates)
    return (candidates * query).sum(axis=1) / np.sqrt(
        (candidates * candidates).sum(axis=1) * (query * query).sum()
    )
