"""Tests that tag groups are exact regardless of the number of tags per response."""

import random

import pytest
from pyspark.sql import functions as F

from tallyhouse import read_tables
from tallyhouse.operators.overlaps import overlapping_tag_groups
from tests.support import assert_matches_sql_definition, assert_same_rows, write_source


def write_tagged_source(directory, tag_sets: list) -> str:
    tables = {
        "filters": [(tag, 1, "Tag") for tag in set().union(*tag_sets)],
        "responses": [(i, 1, None, None, None, None) for i in range(len(tag_sets))],
        "filterships": [
            (i, "Response", tag) for i, tags in enumerate(tag_sets) for tag in tags
        ],
    }
    return write_source(directory, tables)


@pytest.mark.parametrize("hashes_collide", [False, True])
def test_overlaps_across_small_and_large_tag_sets(
    spark, tmp_path, monkeypatch, hashes_collide
):
    if hashes_collide:
        monkeypatch.setattr(F, "xxhash64", lambda *_: F.lit(0))
    rng = random.Random(4)
    tag_sets = [set() for _ in range(300)]
    for tag in range(300):
        candidate_ids = range(tag // 6 * 6, tag // 6 * 6 + 6)
        for response_id in rng.sample(candidate_ids, rng.randint(1, 4)) + rng.sample(
            range(3), tag % 2
        ):
            tag_sets[response_id].add(tag)
    source = write_tagged_source(tmp_path, tag_sets)
    result = overlapping_tag_groups(read_tables(spark, source))
    assert_matches_sql_definition(result, "overlapping_tag_groups", source)


def test_handles_response_with_too_many_tags_to_enumerate_pairs(spark, tmp_path):
    source = write_tagged_source(tmp_path, [range(100_000), {0, 1}, {0, 1}, {2}, {2}])
    expected = [(0, 1, 3, 0, 2), (1, 1, 3, 0, 2), (2, 1, 3, 2, 1)]
    expected += [(tag, 1, 1, 3, 99_997) for tag in range(3, 100_000)]
    assert_same_rows(overlapping_tag_groups(read_tables(spark, source)), expected)
