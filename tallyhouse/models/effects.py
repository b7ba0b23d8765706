"""Additive models that decompose scores into segment, survey, tag and question effects."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.measures import clamp, deterministic_sum, score, totals
from tallyhouse.functions.questions import SCALE_ANSWERS
from tallyhouse.keys import ORG, SEGMENT_KEY, SURVEY_KEY
from tallyhouse.models.ridge import fit_effects, make_term
from tallyhouse.operators.extracts import segment_dimension
from tallyhouse.operators.ratings import (
    RATING_COLUMNS,
    rated_responses,
    scale_surveys,
    segment_ratings,
    sum_ratings,
    aggregate_valid_answers,
    with_tags,
)
from tallyhouse.scratch import materialize
from tallyhouse.skew import skew_join
from tallyhouse.sources.tables import SurveyTables

# Number of answers at which a (segment, question) score gets half of the maximum weight.
HALF_WEIGHT_ANSWERS = 5

# Weight of the prior that shrinks the effects on pair scores toward 0.
EFFECT_PRIOR_WEIGHT = 0.5


def adjusted_segment_scores(tables: SurveyTables, penalty: float = 5.0) -> DataFrame:
    """Return each segment's score, adjusted for which surveys it answered.

    An answer is modelled as the tenant mean plus a survey effect and a segment effect.
    """
    ratings = materialize(
        aggregate_valid_answers(tables, "segment_id")
        .join(segment_dimension(tables), SEGMENT_KEY)
        .select(*SURVEY_KEY, "segment_id", *RATING_COLUMNS)
    )
    tenant_means = (
        ratings.groupBy(ORG)
        .agg(*totals(*RATING_COLUMNS))
        .select(ORG, score().alias("mean"))
    )
    terms = F.array(
        make_term("survey", F.col("survey_id")),
        make_term("segment", F.col("segment_id")),
    )
    centred_sum = F.col("rating_sum") - F.col("n_answers") * F.col("mean")
    groups = skew_join(ratings, tenant_means, [ORG]).withColumns(
        dict(terms=terms, value_sum=centred_sum)
    )
    effects = (
        fit_effects(groups, {"survey": penalty, "segment": penalty})
        .filter(F.col("kind") == "segment")
        .selectExpr(ORG, "id AS segment_id", "effect")
    )
    segments = (
        ratings.groupBy(SEGMENT_KEY)
        .agg(*totals(*RATING_COLUMNS))
        .join(effects, SEGMENT_KEY)
    )
    return skew_join(segments, tenant_means, [ORG]).select(
        "segment_id",
        ORG,
        "n_answers",
        score().alias("raw_score"),
        (F.col("mean") + F.col("effect")).alias("adjusted_score"),
    )


def tag_score_drivers(tables: SurveyTables, penalty: float = 10.0) -> DataFrame:
    """Estimate each tag's effect on its tenant's base score, controlling for the other tags."""
    tag_terms = F.transform("tags", lambda tag: make_term("tag", tag))
    groups = (
        with_tags(
            rated_responses(tables).join(scale_surveys(tables), SURVEY_KEY), tables
        )
        .groupBy(ORG, "tags")
        .agg(*sum_ratings())
        .withColumn("terms", F.array_append(tag_terms, make_term("base", F.lit(0))))
        .withColumnRenamed("rating_sum", "value_sum")
    )
    effects = materialize(fit_effects(groups, {"base": 0.0, "tag": penalty}))
    base_scores = effects.filter(F.col("kind") == "base").selectExpr(
        ORG, "effect AS base_score"
    )
    return skew_join(
        effects.filter(F.col("kind") == "tag"), base_scores, [ORG]
    ).selectExpr(
        "id AS filter_id",
        ORG,
        "n_answers",
        "base_score",
        "base_score + effect AS score_with_tag",
    )


def segment_score_prediction(tables: SurveyTables, n_folds: int = 5) -> DataFrame:
    """Predict one fold of the (segment, question) scores from the other folds."""
    held_out = F.pmod("segment_id", F.lit(n_folds)) == F.pmod(
        "question_id", F.lit(n_folds)
    )
    predictions = predict_pair_scores(segment_ratings(tables, "question_id"), held_out)
    return predictions.selectExpr(
        "segment_id", "question_id", ORG, "score AS actual_score", "predicted_score"
    )


def predict_pair_scores(
    pairs: DataFrame, held_out: Column, n_iterations: int = 2
) -> DataFrame:
    """Return the ``held_out`` pairs with a ``predicted_score`` fitted only on the other pairs.

    A score is the global mean plus tenant, segment and question effects, fitted alternately on each
    other's residuals (backfitting). Anything without training data has zero effect, so a new
    segment falls back to its tenant's prediction.
    """
    confidence = F.col("n_answers") / (F.col("n_answers") + HALF_WEIGHT_ANSWERS)
    weight = F.when(~held_out, confidence).alias("weight")
    pairs = materialize(pairs.select(*SEGMENT_KEY, "question_id", score(), weight))

    def sum_weighted(
        df: DataFrame, group_columns: list[str], weighted_value: Column
    ) -> DataFrame:
        return df.groupBy(group_columns).agg(
            deterministic_sum(weighted_value).alias("weighted"),
            deterministic_sum(F.col("weight")).alias("weight"),
        )

    weighted_sum, weight = sum_weighted(
        pairs, [], F.col("weight") * F.col("score")
    ).first()
    min_score = float(SCALE_ANSWERS[0])
    max_score = float(SCALE_ANSWERS[-1])
    global_mean = weighted_sum / weight if weight else (min_score + max_score) / 2

    def weighted_residual(other_effect: str) -> Column:
        return F.col("weight") * (F.col("score") - global_mean - F.col(other_effect))

    def shrink_toward(prior: Column | float) -> Column:
        smoothed_sum = F.col("weighted") + EFFECT_PRIOR_WEIGHT * prior
        return smoothed_sum / (F.col("weight") + EFFECT_PRIOR_WEIGHT)

    with_question_effect = pairs.withColumn("question_effect", F.lit(0.0))
    for _ in range(n_iterations):
        segments = sum_weighted(
            with_question_effect, SEGMENT_KEY, weighted_residual("question_effect")
        )
        tenants = sum_weighted(segments, [ORG], F.col("weighted")).select(
            ORG, shrink_toward(0.0).alias("tenant")
        )
        effect = shrink_toward(F.col("tenant")).alias("segment_effect")
        segments = materialize(
            skew_join(segments, tenants, [ORG]).select(*SEGMENT_KEY, effect)
        )
        with_segment_effect = skew_join(pairs, segments, SEGMENT_KEY)
        questions = sum_weighted(
            with_segment_effect, ["question_id"], weighted_residual("segment_effect")
        )
        questions = questions.select(
            "question_id", shrink_toward(0.0).alias("question_effect")
        )
        with_question_effect = skew_join(pairs, questions, ["question_id"])
    prediction = clamp(
        global_mean + F.col("segment_effect") + F.col("question_effect"),
        min_score,
        max_score,
    )
    held_out_pairs = skew_join(
        with_question_effect.filter(held_out), segments, SEGMENT_KEY
    )
    return held_out_pairs.withColumn("predicted_score", prediction)
