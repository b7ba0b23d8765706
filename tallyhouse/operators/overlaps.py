"""Detect near-duplicate tags, which cover mostly the same responses and are redundant in reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.keys import ORG
from tallyhouse.operators.cooccurrence import build_cooccurrence_terms
from tallyhouse.operators.graphs import connected_components
from tallyhouse.operators.ratings import tag_set_participation
from tallyhouse.scratch import write_and_reload
from tallyhouse.skew import skew_join, sum_before, with_running_aggregates
from tallyhouse.sources.tables import SurveyTables


def overlapping_tag_groups(tables: SurveyTables, min_jaccard: float = 0.5) -> DataFrame:
    """Group tags into connected components, linking pairs with Jaccard similarity >= ``min_jaccard``.

    Responses with the same tag set are aggregated together. Tags covering identical responses are
    linked to the one with the lowest id, which represents them all. Hashing and prefix filtering
    only generate candidates: every edge is verified with an exact count of shared responses.
    """
    memberships = write_and_reload(
        tag_set_participation(tables)
        .withColumns(
            {"set_id": F.monotonically_increasing_id(), "width": F.size("tags")}
        )
        .selectExpr(
            ORG,
            "set_id",
            "width",
            "n_responses AS weight",
            "explode(tags) AS filter_id",
        )
    )
    tags = write_and_reload(
        memberships.groupBy("filter_id", ORG).agg(
            F.sum("weight").alias("n_responses"),
            F.bit_xor(F.xxhash64("set_id")).alias("coverage"),
        )
    )
    fingerprint_key = [ORG, "n_responses", "coverage"]
    canonical_ids = tags.groupBy(fingerprint_key).agg(F.min("filter_id").alias("first"))
    hash_matches = skew_join(tags, canonical_ids, fingerprint_key).selectExpr(
        "first", "filter_id AS second"
    )
    duplicate_pairs = write_and_reload(
        _verify_candidate_pairs(
            hash_matches.filter("first != second"), memberships, tags, 1.0
        )
    )
    deduplicated_tags = tags.join(
        duplicate_pairs.selectExpr("second AS filter_id"), "filter_id", "left_anti"
    )
    candidates = _generate_candidate_pairs(memberships, deduplicated_tags, min_jaccard)
    edges = duplicate_pairs.union(
        _verify_candidate_pairs(candidates, memberships, tags, min_jaccard)
    )

    components = connected_components(edges).toDF("filter_id", "group_id")
    members = tags.join(components, "filter_id", "left").select(
        "filter_id",
        ORG,
        "n_responses",
        F.coalesce("group_id", "filter_id").alias("group_id"),
    )
    return skew_join(
        members, components.groupBy("group_id").count(), ["group_id"], "left"
    ).select(*members.columns, (F.coalesce("count", F.lit(0)) + 1).alias("group_size"))


def _generate_candidate_pairs(
    memberships: DataFrame, tags: DataFrame, min_jaccard: float
) -> DataFrame:
    """Generate candidate pairs by prefix filtering, ordering each tag's sets by ascending size.

    All responses shared by two tags lie in or after their first common set. From that set on, each
    tag must still have ``min_jaccard`` of its responses, so most are pruned before the large sets.
    """
    with_totals = skew_join(
        memberships, tags.select("filter_id", "n_responses"), ["filter_id"]
    )
    preceding_weight = sum_before(F.col("weight"))
    prefix_sets = (
        with_running_aggregates(
            with_totals, ["filter_id"], ["width", "set_id"], passed=preceding_weight
        )
        .filter(
            F.col("n_responses") - F.col("passed") >= min_jaccard * F.col("n_responses")
        )
        .groupBy("set_id")
        .agg(F.sort_array(F.collect_list("filter_id")).alias("tags"))
    )
    return build_cooccurrence_terms(
        prefix_sets.select("tags").distinct(), "tags"
    ).distinct()


def _verify_candidate_pairs(
    pairs: DataFrame, memberships: DataFrame, tags: DataFrame, min_jaccard: float
) -> DataFrame:
    """Return the pairs whose exact Jaccard similarity is at least ``min_jaccard``."""
    for side in ("first", "second"):
        pairs = pairs.join(
            tags.selectExpr(f"filter_id AS {side}", f"n_responses AS n_{side}"), side
        )
    union_size = F.col("n_first") + F.col("n_second") - F.col("n_both")
    has_similar_size = F.least("n_first", "n_second") >= min_jaccard * F.greatest(
        "n_first", "n_second"
    )
    second_memberships = memberships.selectExpr(
        "filter_id AS second", "set_id", "weight"
    )
    return (
        skew_join(pairs.filter(has_similar_size), second_memberships, ["second"])
        .join(
            memberships.selectExpr("filter_id AS first", "set_id"), ["first", "set_id"]
        )
        .groupBy("first", "second", "n_first", "n_second")
        .agg(F.sum("weight").alias("n_both"))
        .filter(F.col("n_both") >= min_jaccard * union_size)
        .select("first", "second")
    )
