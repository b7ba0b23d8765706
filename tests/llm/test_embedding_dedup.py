import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm.definitions import EMBEDDING_DUPLICATES_SQL
from tallyhouse.llm.embedding_dedup import (
    group_similar_embeddings,
    quantise,
    cosine_error_bound,
    iter_cosine_upper_bounds,
)
from tallyhouse.llm.queries import embedding_duplicates
from tests.llm.corpus import (
    make_embedding_table,
    embeddings,
    with_conflicting_columns,
    write_table,
)
from tests.support import assert_same_rows


def make_near_duplicate_rows():
    rng = np.random.default_rng(0)
    # Pairwise cosine similarities in this cluster fall just above and below the threshold.
    cluster = rng.normal(size=12) + rng.normal(size=(90, 12)) * 0.3
    chain = [
        [math.cos(angle), math.sin(angle), *[0] * 10] for angle in np.arange(0, 3, 0.44)
    ]
    vectors = [*cluster.tolist(), *chain, *rng.normal(size=(80, 12)).tolist()]
    vectors += [vectors[0]] * 70 + [[4 * x for x in vectors[1]], [1, 2], [2, 4.1]]
    for invalid_vector in (
        None,
        [],
        [0] * 12,
        [None] + [1] * 11,
        [math.nan] * 12,
        [math.inf] + [1] * 11,
    ):
        vectors += [invalid_vector, invalid_vector]
    return list(zip((rng.permutation(len(vectors)) * 2**33 - 5).tolist(), vectors))


@pytest.mark.parametrize("width", [1, 3, 64, 1500])
def test_cosine_upper_bounds_are_valid_and_tight(width):
    vectors = np.random.default_rng(width).standard_t(3, size=(200, width))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    tile = quantise(vectors)
    slack = (
        np.vstack([bounds for _, bounds in iter_cosine_upper_bounds(tile, tile)])
        - unit_vectors @ unit_vectors.T
    )
    assert tile.codes.dtype == np.int8 and slack.min() >= 0 and np.median(slack) < 0.1
    assert (slack <= cosine_error_bound(tile.error[:, None], tile.error)).all()


def test_groups_match_reference_sql_regardless_of_tile_size(spark, tmp_path):
    connection = write_table(
        tmp_path, "embeddings", make_embedding_table(make_near_duplicate_rows())
    )
    expected = connection.sql(EMBEDDING_DUPLICATES_SQL).fetchall()
    assert len({n_links for _, n_links, *_ in expected}) > 20
    assert_same_rows(embedding_duplicates(spark, str(tmp_path)), expected)
    vectors = embeddings(spark, make_near_duplicate_rows())
    vectors = with_conflicting_columns(vectors, "scope", "node", "tile", "kept", "best")
    assert_same_rows(group_similar_embeddings(vectors, tile_size=40), expected)


def test_link_counts_are_exact_with_one_large_cluster(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(3000, 64))
    vectors[::3] = vectors[0] + rng.normal(size=(1000, 64)) * rng.uniform(
        0, 0.35, (1000, 1)
    )
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    n_links = (unit_vectors @ unit_vectors.T >= 0.9).sum(axis=1) - 1
    actual = group_similar_embeddings(
        embeddings(spark, enumerate(vectors.tolist()), pa.float64())
    )
    assert_same_rows(
        actual.select("vec_id", "n_links"), list(enumerate(n_links.tolist()))
    )


def test_similarity_threshold_uses_double_precision(spark):
    def make_unit_vector(cosine, sign):
        return [cosine, sign * math.sqrt(1 - cosine**2)]

    rows = [
        (1, [1e300, 0.0]),
        (2, make_unit_vector(0.9 + 1e-12, 1)),
        (3, make_unit_vector(0.9 - 1e-12, -1)),
    ]
    actual = group_similar_embeddings(embeddings(spark, rows, pa.float64()))
    assert_same_rows(actual, [(1, 1, 1, True), (2, 1, 1, False), (3, 0, 3, True)])


def test_handles_duplicate_rows_null_ids_and_null_grouping_keys(spark):
    rows = [
        (1, [1, 0]),
        (1, [1, 0]),
        (1, None),
        (2, [1, 0]),
        (3, [1, 0.1]),
        (None, [1, 0]),
    ]
    vectors = embeddings(spark, rows).withColumn(
        "cluster", F.nullif(F.col("vec_id") % 2, F.lit(1))
    )
    actual = group_similar_embeddings(vectors, within=["cluster"])
    assert_same_rows(actual, [(1, 1, 1, True), (2, 0, 2, True), (3, 1, 1, False)])


def test_empty_input_returns_no_groups(spark):
    assert group_similar_embeddings(embeddings(spark, [])).collect() == []
