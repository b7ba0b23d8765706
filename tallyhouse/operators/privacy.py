"""Statistical disclosure control: cell suppression that protects the answers of small groups."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.measures import participation_rate, score, total, totals
from tallyhouse.functions.questions import answer_in_range, is_numeric, is_scale
from tallyhouse.keys import CELL_KEY, SEGMENT_KEY, SURVEY_KEY
from tallyhouse.lookups import build_key_filter
from tallyhouse.operators.extracts import (
    normalize_responses,
    drop_null_rows,
    segment_dimension,
)
from tallyhouse.operators.ratings import (
    PARTICIPATION_COLUMNS,
    count_participation,
    sum_ratings,
    with_tags,
)
from tallyhouse.operators.report import (
    enrich_cells,
    join_response_links,
    reportable_surveys,
)
from tallyhouse.scratch import IterationState, materialize
from tallyhouse.skew import skew_join
from tallyhouse.sources.tables import SurveyTables

# Minimum number of people required to publish a metric.
MIN_GROUP_SIZE = 5

_MEASURES = [*PARTICIPATION_COLUMNS, "n_people", "answer_sum"]

# Each group has two sizes: respondents ("people") for means and invitees ("responses") for rates.
_SIZE_METRICS = ["people", "responses"]
_WITHOUT_TAG_EXPR = "crowd_{0} - with_{0}"

# A pool is either a segment whose total is published or the remainder of the survey's population.
_POOL_KEY = [*SURVEY_KEY, "is_own_pool", "pool_id"]
_TAG_KEY = [*_POOL_KEY, "filter_id"]

# An equivalence class ("crowd") contains the members of a pool with the same accepted tags.
_EQUIVALENCE_CLASS_KEY = [*_POOL_KEY, "crowd"]


def small_cell_suppression(
    tables: SurveyTables, min_group: int = MIN_GROUP_SIZE
) -> DataFrame:
    """Return every cell, suppressing metrics based on fewer than ``min_group`` submissions."""
    cells = (
        join_response_links(tables)
        .groupBy(CELL_KEY)
        .agg(*count_participation(), *sum_ratings())
    )
    is_suppressed = F.col("n_submitted") < min_group
    return enrich_cells(cells, tables).select(
        *CELL_KEY,
        "n_responses",
        is_suppressed.alias("suppressed"),
        F.when(~is_suppressed, participation_rate()).alias("participation_rate"),
        F.when(is_scale() & (F.col("n_answers") >= min_group), score()).alias("score"),
    )


def complementary_suppression(
    tables: SurveyTables, min_group: int = MIN_GROUP_SIZE
) -> DataFrame:
    """Return each survey's cells and totals, suppressed so that no small group can be inferred.

    Suppressing only small cells allows differencing attacks once totals are published: subtracting
    the other cells from a total recovers the small one, as can subtracting a tag from its superset.
    This function guarantees that anyone who contributes to a published metric contributes to
    exactly the same metrics as at least ``min_group - 1`` others. No arithmetic on the metrics can
    then distinguish those people, even for a reader who knows everyone's segment and tags.

    The output has one row per survey, segment, tag and cell (the ``level``). Its ``status`` is
    ``published``, ``small``, or ``complementary`` if it is suppressed to protect other rows.
    Respondents are those who submitted an in-range answer, or any submission for a non-numeric
    question. The guarantee holds among respondents for the mean and all invitees for the rate.
    """
    profiles = materialize(_aggregate_profiles(tables))
    pools = _select_publishable_pools(profiles, min_group)
    profiles = materialize(
        skew_join(profiles, pools, [*SURVEY_KEY, "segment_id"], "left")
        .fillna({"is_own_pool": False, "pool_id": 0})
        .withColumn("profile_id", F.monotonically_increasing_id())
    )
    publishable_tags = _select_publishable_tags(profiles, min_group).withColumn(
        "is_safe", F.lit(True)
    )

    # A null filter_id marks the total over all responses, tagged or not.
    is_total = F.col("filter_id").isNull()
    tags_with_total = F.array_append("tags", F.lit(None).cast("bigint"))
    subtotals = materialize(
        profiles.withColumn("filter_id", F.explode(tags_with_total))
        .groupBy(*_POOL_KEY, "segment_id", "filter_id")
        .agg(
            *totals(*PARTICIPATION_COLUMNS, "n_people"),
            F.sum("answer_sum").alias("answer_sum"),
        )
        .join(publishable_tags, [*_POOL_KEY, "filter_id"], "left")
        .withColumn("is_safe", is_total | F.col("is_safe").isNotNull())
    )
    # Each segment belongs to one pool, so only the cross-segment totals need further aggregation.
    segment_totals = drop_null_rows(subtotals, "segment_id").selectExpr(
        *CELL_KEY,
        *_MEASURES,
        "is_safe AND is_own_pool AS is_safe",
        "true AS by_segment",
    )
    cross_segment_totals = subtotals.groupBy(*SURVEY_KEY, "filter_id").agg(
        *[F.sum(name).alias(name) for name in _MEASURES],
        F.bool_and("is_safe").alias("is_safe"),
        F.lit(False).alias("by_segment"),
    )
    all_totals = segment_totals.unionByName(
        cross_segment_totals, allowMissingColumns=True
    )
    level = (
        F.when(F.col("by_segment"), F.when(is_total, "segment").otherwise("cell"))
        .when(is_total, "survey")
        .otherwise("tag")
    )
    status = (
        F.when(F.col("n_people") < min_group, "small")
        .when(F.col("is_safe"), "published")
        .otherwise("complementary")
    )
    is_published = status == "published"
    return all_totals.select(
        *CELL_KEY,
        level.alias("level"),
        "n_responses",
        status.alias("status"),
        F.when(is_published, participation_rate()).alias("participation_rate"),
        F.when(is_published, F.try_divide("answer_sum", "n_people")).alias(
            "mean_answer"
        ),
    )


def _sum_group_sizes(name: str, of: str = "n") -> list[Column]:
    """Sum both size columns with the prefix ``of``, aliasing them with the prefix ``name``."""
    return [
        total(f"{of}_{metric}").alias(f"{name}_{metric}") for metric in _SIZE_METRICS
    ]


def _is_small_group(size: str, min_group: int) -> Column:
    """Check whether either group size is positive but below ``min_group``.

    ``size`` is a SQL expression template in which ``{0}`` is replaced by each size metric.
    """
    few_respondents, few_invitees = (
        F.expr(size.format(metric)).between(1, min_group - 1)
        for metric in _SIZE_METRICS
    )
    return few_respondents | few_invitees


def _aggregate_profiles(tables: SurveyTables) -> DataFrame:
    """Aggregate by survey, segment and tag set, treating unlabeled segments and tags as absent."""
    labeled_tables = tables.replacing(
        filters=drop_null_rows(tables["filters"], "label")
    )
    segments = drop_null_rows(segment_dimension(tables), "segment_label")
    is_respondent = (F.col("submitted") == 1) & (~is_numeric() | answer_in_range())
    return (
        with_tags(normalize_responses(tables["responses"]), labeled_tables)
        .join(reportable_surveys(tables), SURVEY_KEY)
        .join(segments, SEGMENT_KEY, "left")
        .withColumn(
            "segment_id",
            F.when(F.col("segment_label").isNotNull(), F.col("segment_id")),
        )
        .groupBy(*SURVEY_KEY, "segment_id", "tags")
        .agg(
            *count_participation(),
            F.count_if(is_respondent).alias("n_people"),
            F.sum(F.when(is_respondent & is_numeric(), F.col("answer"))).alias(
                "answer_sum"
            ),
        )
    )


def _select_publishable_pools(profiles: DataFrame, min_group: int) -> DataFrame:
    """Return the segments whose totals can be published.

    Subtracting them from the survey total reveals the remainder. If that remainder is a small
    group, the smallest eligible segment is also suppressed and merged into it.
    """
    segments = materialize(
        profiles.groupBy(*SURVEY_KEY, "segment_id").agg(*_sum_group_sizes("n"))
    )
    is_eligible = F.col("segment_id").isNotNull() & (F.col("n_people") >= min_group)
    complementary_segments = (
        segments.groupBy(SURVEY_KEY)
        .agg(
            *[
                total(F.when(~is_eligible, F.col(f"n_{metric}"))).alias(
                    f"rest_{metric}"
                )
                for metric in _SIZE_METRICS
            ],
            F.min(F.when(is_eligible, F.struct("n_people", "segment_id"))).alias(
                "smallest"
            ),
        )
        .filter(_is_small_group("rest_{0}", min_group))
        .select(*SURVEY_KEY, "smallest.segment_id")
    )
    publishable = segments.filter(is_eligible).join(
        complementary_segments, [*SURVEY_KEY, "segment_id"], "left_anti"
    )
    return publishable.selectExpr(
        *SURVEY_KEY, "segment_id", "true AS is_own_pool", "segment_id AS pool_id"
    )


def _select_publishable_tags(profiles: DataFrame, min_group: int) -> DataFrame:
    """Greedily select the tags of each pool that are safe to publish together, largest first.

    Each iteration rejects tags that would split a small group off an equivalence class, and accepts
    as many of the others as cannot conflict. Classes only shrink, so a rejection is final. The
    iteration count grows with the longest chain of overlapping tags, not with the number of tags.
    """
    active_profiles = profiles.withColumn("crowd", F.array().cast("array<bigint>"))
    accepted_dfs = []
    state = IterationState(profiles.sparkSession)
    while True:
        decisions = materialize(
            _judge_tags(active_profiles, min_group, in_rank_order=bool(accepted_dfs))
        )
        accepted_dfs.append(decisions.filter("accepted").select(_TAG_KEY))
        pending = decisions.filter(~F.col("accepted"))
        if pending.isEmpty():
            return reduce(DataFrame.union, accepted_dfs)
        remaining = build_key_filter(
            materialize(pending.select(_POOL_KEY).distinct()), _POOL_KEY
        )(active_profiles)
        remaining = remaining.withColumn("filter_id", F.explode_outer("tags"))
        newly_accepted = F.sort_array(
            F.collect_list(F.when(F.col("accepted"), F.col("filter_id")))
        )
        pending_ranks = F.sort_array(
            F.collect_list(F.when(~F.col("accepted"), F.col("rank"))), False
        )
        active_profiles = state.advance(
            skew_join(remaining, decisions, _TAG_KEY, "left")
            .groupBy(*_EQUIVALENCE_CLASS_KEY, "profile_id", "n_people", "n_responses")
            .agg(newly_accepted.alias("more"), pending_ranks.filter_id.alias("tags"))
            .withColumn("crowd", F.concat("crowd", "more"))
            .drop("more")
        )


def _judge_tags(people: DataFrame, min_group: int, in_rank_order: bool) -> DataFrame:
    """Return the pending tags that expose no small group yet, with ``rank`` and ``accepted``.

    A tag is accepted if it splits no equivalence class, is the pool's largest splitting tag, or is
    the top-ranked tag of everyone who has it. Tags of the last two kinds are disjoint, so together
    they can only expose class members who have none of them. In that case the smallest tag is
    deferred to a later iteration.
    """
    class_sizes = people.groupBy(_EQUIVALENCE_CLASS_KEY).agg(*_sum_group_sizes("crowd"))
    tag_sizes = (
        people.select("*", F.posexplode("tags").alias("place", "filter_id"))
        .groupBy(*_EQUIVALENCE_CLASS_KEY, "filter_id")
        .agg(*_sum_group_sizes("with"), F.max("place").alias("place"))
    )
    if not in_rank_order:
        # Each pool is still a single class, so a tag has one row and can be rejected early.
        tag_sizes = tag_sizes.filter(~_is_small_group("with_{0}", min_group))
    class_splits = materialize(
        skew_join(tag_sizes, class_sizes, _EQUIVALENCE_CLASS_KEY)
    )
    exposes_small_group = _is_small_group("with_{0}", min_group) | _is_small_group(
        _WITHOUT_TAG_EXPR, min_group
    )
    # Each window partition holds only one row per tag of the pool that meets the minimum size.
    max_rank = F.max(F.when(F.col("splits"), F.col("rank"))).over(
        Window.partitionBy(_POOL_KEY)
    )
    candidate_tags = (
        class_splits.groupBy(_TAG_KEY)
        .agg(
            F.bool_or(exposes_small_group).alias("exposes"),
            F.bool_or(F.col("with_responses") < F.col("crowd_responses")).alias(
                "splits"
            ),
            ((F.max("place") == 0) & in_rank_order).alias("leads"),
            F.struct(F.sum("with_people").alias("size"), "filter_id").alias("rank"),
        )
        .filter(~F.col("exposes"))
        .withColumn(
            "chosen", F.col("splits") & (F.col("leads") | (F.col("rank") == max_rank))
        )
    )
    deferred_tags = (
        skew_join(class_splits, candidate_tags.filter("chosen"), _TAG_KEY)
        .groupBy(class_sizes.columns)
        .agg(
            *_sum_group_sizes("with", of="with"),
            F.min("rank").filter_id.alias("filter_id"),
        )
        .filter(_is_small_group(_WITHOUT_TAG_EXPR, min_group))
        .select(*_TAG_KEY, F.lit(True).alias("waits"))
        .distinct()
    )
    is_accepted = ~F.col("splits") | (F.col("chosen") & F.isnull("waits"))
    return candidate_tags.join(deferred_tags, _TAG_KEY, "left").select(
        *_TAG_KEY, "rank", is_accepted.alias("accepted")
    )
