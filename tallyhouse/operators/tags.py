"""Tag analyses: score differences, co-occurrence and frequent itemsets."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.measures import (
    participation_rate,
    sample_variance,
    score,
    totals,
)
from tallyhouse.keys import FILTER_KEY, ORG, SURVEY_KEY
from tallyhouse.operators.cooccurrence import build_cooccurrence_terms
from tallyhouse.operators.extracts import counted_links, filter_dimension
from tallyhouse.operators.ratings import (
    PARTICIPATION_COLUMNS,
    RATING_COLUMNS,
    rated_responses,
    scale_surveys,
    sum_ratings,
    tag_set_participation,
    tag_set_ratings,
    aggregate_valid_answers,
)
from tallyhouse.scratch import materialize
from tallyhouse.skew import skew_join, repartition_evenly
from tallyhouse.sources.tables import SurveyTables


def tag_score_gap(tables: SurveyTables) -> DataFrame:
    """Run Welch's t-test on each tag's valid answers against the tenant's other valid answers.

    The complement's moments are the tenant totals minus the tag totals, so its rows never have to
    be enumerated.
    """
    tag_totals = (
        rated_responses(tables)
        .join(counted_links(tables), "response_id")
        .groupBy(*SURVEY_KEY, "filter_id")
        .agg(*sum_ratings())
        .join(scale_surveys(tables), SURVEY_KEY)
        .groupBy(FILTER_KEY)
        .agg(*totals(*RATING_COLUMNS))
        .join(filter_dimension(tables), FILTER_KEY)
    )
    tenant_totals = (
        aggregate_valid_answers(tables)
        .groupBy(ORG)
        .agg(*[F.sum(c).alias(f"all_{c}") for c in RATING_COLUMNS])
    )
    tag_moments = [F.col(name) for name in RATING_COLUMNS]
    other_moments = [F.col(f"all_{name}") - F.col(name) for name in RATING_COLUMNS]
    n_tagged = tag_moments[0]
    n_other = other_moments[0]
    other_sum = other_moments[1]
    other_score = F.try_divide(other_sum, n_other)
    variance = sample_variance(*tag_moments) / n_tagged + F.try_divide(
        sample_variance(*other_moments), n_other
    )
    return skew_join(tag_totals, tenant_totals, [ORG]).select(
        "filter_id",
        ORG,
        n_tagged.alias("n_tagged"),
        score().alias("tagged_score"),
        n_other.alias("n_other"),
        other_score.alias("other_score"),
        F.try_divide(score() - other_score, F.sqrt(variance)).alias("t_value"),
    )


def tag_pair_scores(tables: SurveyTables) -> DataFrame:
    """Compute the participation rate and score for each pair of co-occurring tags."""
    return (
        build_cooccurrence_terms(tag_set_ratings(tables).drop("rating_squares"), "tags")
        .groupBy(
            F.col("first").alias("filter_a"), F.col("second").alias("filter_b"), ORG
        )
        .agg(*totals(*PARTICIPATION_COLUMNS, "n_answers", "rating_sum"))
        .select(
            "filter_a",
            "filter_b",
            ORG,
            "n_responses",
            participation_rate(),
            "n_answers",
            score(),
        )
    )


def frequent_tag_sets(
    tables: SurveyTables,
    max_size: int = 4,
    min_responses: int = 5,
    min_support: float = 0.05,
) -> DataFrame:
    """Mine each tenant's frequent itemsets of two to ``max_size`` tags, Apriori-style.

    Infrequent tags are pruned first, which bounds the largest remaining set by the tenant's mean
    tag count divided by ``min_support``. After that, only frequent itemsets are extended.
    Candidates are repartitioned at each level, so no single task has to expand a large tag set.
    """
    tag_sets = materialize(
        tag_set_participation(tables).withColumn(
            "set_id", F.monotonically_increasing_id()
        )
    )
    tenant_totals = tag_sets.groupBy(ORG).agg(F.sum("n_responses").alias("n_tagged"))
    itemset_key = [ORG, "filter_ids"]

    def find_frequent_itemsets(candidates: DataFrame) -> DataFrame:
        counts = candidates.groupBy(itemset_key).agg(*totals(*PARTICIPATION_COLUMNS))
        return (
            skew_join(
                counts.filter(F.col("n_responses") >= min_responses),
                tenant_totals,
                [ORG],
            )
            .withColumn("support", F.col("n_responses") / F.col("n_tagged"))
            .filter(F.col("support") >= min_support)
            .select(*itemset_key, "n_responses", "support", participation_rate())
        )

    def extend_itemsets(candidates: DataFrame) -> DataFrame:
        return candidates.select("*", F.posexplode("rest")).select(
            ORG,
            F.array_append("filter_ids", F.col("col")).alias("filter_ids"),
            F.slice("rest", F.col("pos") + 2, F.size("rest")).alias("rest"),
            *PARTICIPATION_COLUMNS,
        )

    singletons = tag_sets.select(
        ORG, "set_id", F.explode("tags").alias("tag"), *PARTICIPATION_COLUMNS
    )
    singletons = singletons.withColumn("filter_ids", F.array("tag"))
    pruned = materialize(
        skew_join(
            singletons, find_frequent_itemsets(singletons), itemset_key, "left_semi"
        )
        .groupBy(ORG, "set_id", *PARTICIPATION_COLUMNS)
        .agg(F.sort_array(F.collect_list("tag")).alias("rest"))
        .filter(F.size("rest") > 1)
    )
    candidates = extend_itemsets(
        pruned.withColumn("filter_ids", F.array().cast("array<bigint>"))
    )
    levels = []
    for _ in range(2, max_size + 1):
        if levels:
            levels[-1] = materialize(levels[-1])
            candidates = skew_join(candidates, levels[-1], itemset_key, "left_semi")
        candidates = extend_itemsets(
            repartition_evenly(candidates, *itemset_key, "rest")
        )
        levels.append(find_frequent_itemsets(candidates))
    return reduce(DataFrame.union, levels)
