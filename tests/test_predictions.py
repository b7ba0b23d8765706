"""Test that models outperform a naive baseline on held-out data without data leakage."""

import random
import random
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tallyhouse import read_tables
from tallyhouse.functions.questions import SCALE
from tallyhouse.models import churn, clusters, effects, turnout
from tallyhouse.plans import estimates
from tests.samples import SUBMITTED_AT
from tests.support import assert_same_rows, select, write_source

LATEST_SURVEYS_SQL = """
    SELECT organization_id, survey_id, count(*) OVER (PARTITION BY organization_id) - 1,
           avg(submitted)
    FROM dated GROUP BY organization_id, survey_id, created_at
    QUALIFY row_number()
        OVER (PARTITION BY organization_id ORDER BY created_at DESC, survey_id DESC) = 1
"""


@pytest.fixture(scope="module")
def source(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="module")
def tables(spark, source):
    return read_tables(spark, source)


def roc_auc(labels: list[int], scores: list[float]) -> float:
    ranks = pd.Series(scores).rank()
    n_positives = sum(labels)
    u_statistic = (
        ranks[np.array(labels) == 1].sum() - n_positives * (n_positives + 1) / 2
    )
    return u_statistic / n_positives / (len(labels) - n_positives)


def update_responses_and_shuffle(tables, condition, **values):
    """Return the tables with matching responses updated and all responses shuffled."""
    columns = {
        name: F.when(condition, value).otherwise(F.col(name))
        for name, value in values.items()
    }
    return tables.replacing(
        responses=tables["responses"].withColumns(columns).repartition(3)
    )


def mask_latest_outcomes(tables, source):
    is_latest = F.col("survey_id").isin(
        [row[1] for row in select(source, LATEST_SURVEYS_SQL)]
    )
    return update_responses_and_shuffle(
        tables, is_latest, submitted_at=None, question_response_integer=None
    )


def test_participation_forecast(tables, source):
    rows = turnout.participation_forecast(tables).collect()
    assert_same_rows([row[:4] for row in rows], select(source, LATEST_SURVEYS_SQL))

    rates = dict(
        select(source, "SELECT survey_id, avg(submitted) FROM dated GROUP BY ALL")
    )
    baseline_rate = np.mean(
        [
            rates[survey_id]
            for survey_id in rates.keys() - {row.survey_id for row in rows}
        ]
    )
    baseline_error = sum(abs(row.actual_rate - baseline_rate) for row in rows)
    assert (
        sum(abs(row.actual_rate - row.forecast_rate) for row in rows)
        < 0.7 * baseline_error
    )

    masked_df = turnout.participation_forecast(mask_latest_outcomes(tables, source))
    assert_same_rows(
        masked_df.select("survey_id", "forecast_rate"), [row[1::3] for row in rows]
    )


def test_submission_propensity(tables, source):
    rows = turnout.submission_propensity(tables).collect()
    holdout_sql = f"""SELECT response_id, organization_id, survey_id, submitted
                   FROM dated SEMI JOIN ({LATEST_SURVEYS_SQL}) USING (survey_id)"""
    assert_same_rows([row[:4] for row in rows], select(source, holdout_sql))
    assert (
        roc_auc([row.submitted for row in rows], [row.probability for row in rows])
        > 0.7
    )

    masked_df = turnout.submission_propensity(mask_latest_outcomes(tables, source))
    assert_same_rows(
        masked_df.select("response_id", "probability"), [row[::4] for row in rows]
    )


def test_churn_risk(tables, source):
    rows = churn.tenant_churn_risk(tables).collect()
    [(cutoff,)] = select(source, "SELECT max(created_at) - INTERVAL 140 DAY FROM asked")
    labels_sql = f"""
        SELECT organization_id, (max(created_at) <= t + INTERVAL 84 DAY)::INT
        FROM asked, (SELECT TIMESTAMP '{cutoff}' AS t) GROUP BY organization_id, t
        HAVING bool_or(created_at > t - INTERVAL 56 DAY AND created_at <= t)"""
    assert_same_rows([row[:2] for row in rows], select(source, labels_sql))
    assert roc_auc([row.lapsed for row in rows], [row.risk for row in rows]) > 0.75

    is_after_cutoff = F.col("submitted_at") > F.lit(str(cutoff)).cast("timestamp_ntz")
    masked_df = churn.tenant_churn_risk(
        update_responses_and_shuffle(tables, is_after_cutoff, submitted_at=None)
    )
    assert_same_rows(masked_df, rows)


def test_churn_features_match_reference_across_large_date_gaps(spark):
    # Offsets are days before the latest survey. Tenant 2's history ends about 8,000 years earlier.
    rng = random.Random(2)
    survey_days = [(1, rng.randrange(900)) for _ in range(25)] + [(1, 0), (2, 0)]
    survey_days += [(2, 2_912_000 + rng.randrange(400)) for _ in range(12)]
    activity = [(tenant, day, None, 1, 2) for tenant, day in survey_days]
    activity += [
        (org, day, day - rng.choice([-5, 0, 2, 30, 300]), 0, 7)
        for org, day in survey_days
    ]
    schema = "organization_id long, sent long, answered long, n_surveys long, n_responses long"
    features_df = churn._build_cutoff_features(spark.createDataFrame(activity, schema))

    def compute_expected_features(tenant: int, cutoff: int) -> tuple:
        rows = [
            (sent - cutoff, *rest) for org, sent, *rest in activity if org == tenant
        ]
        matured_counts = [(answered, n) for age, answered, _, n in rows if age >= 3]
        return (
            *(
                tenant,
                cutoff,
                min(age for age, *_ in rows if age >= 0),
                max(r[0] for r in rows),
            ),
            sum(n_surveys for age, _, n_surveys, _ in rows if age >= 0),
            sum(n for _, n in matured_counts),
            sum(
                n
                for answered, n in matured_counts
                if answered is not None and answered >= cutoff
            ),
            int(not any(-140 <= age < -84 for age, *_ in rows)),
        )

    active_cutoffs = {
        (tenant, day // 28 * 28 - offset)
        for tenant, day in survey_days
        for offset in (0, 28)
    }
    expected = [
        compute_expected_features(*key)
        for key in active_cutoffs
        if key[1] == 140 or key[1] >= 280
    ]
    value_columns = [
        "silence",
        "tenure",
        "n_surveys",
        "invited_ever",
        "submitted_ever",
        "lapsed",
    ]
    assert_same_rows(
        features_df.select("organization_id", "cutoff", *value_columns), expected
    )


def test_segment_score_prediction(tables, source):
    rows = effects.segment_score_prediction(tables).collect()
    pairs = select(
        source,
        """SELECT segment_id, question_id, organization_id, avg(answer)
           FROM valid JOIN units USING (organization_id, segment_id) GROUP BY ALL""",
    )
    assert_same_rows(
        [row[:4] for row in rows],
        [pair for pair in pairs if pair[0] % 5 == pair[1] % 5],
    )
    baseline_score = np.mean([pair[3] for pair in pairs if pair[0] % 5 != pair[1] % 5])
    actual, predicted = np.array([row[3:] for row in rows]).T
    assert np.linalg.norm(actual - predicted) < 0.75 * np.linalg.norm(
        actual - baseline_score
    )

    holdout_ids = select(
        source, "SELECT response_id FROM valid WHERE segment_id % 5 = question_id % 5"
    )
    is_holdout = F.expr(
        f"id IN ({', '.join(str(response_id) for response_id, in holdout_ids)})"
    )
    masked_df = effects.segment_score_prediction(
        update_responses_and_shuffle(tables, is_holdout, question_response_integer=1)
    )
    assert_same_rows(
        masked_df.drop("actual_score"),
        [(*row[:3], row.predicted_score) for row in rows],
    )


def test_segment_clusters(tables, source):
    rows = sorted(clusters.segment_profile_clusters(tables).collect())
    segments = select(
        source,
        """SELECT segment_id, list(answer) FROM valid JOIN units USING (organization_id, segment_id)
           GROUP BY ALL HAVING count(*) >= 20""",
    )
    ids, answers = zip(*sorted(segments))
    assert [(row.segment_id, row.n_answers) for row in rows] == list(
        zip(ids, map(len, answers))
    )

    profiles = np.array(
        [np.bincount(scores, minlength=11)[1:] / len(scores) for scores in answers]
    )
    assignments = np.array([row.cluster for row in rows])
    centroids = np.array(
        [profiles[assignments == cluster].mean(axis=0) for cluster in range(5)]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(rows)), assignments]
    assert [row.distance for row in rows] == pytest.approx(assigned_distances)
    assert (distances.argmin(axis=1) == assignments).all()
    assert (assigned_distances**2).sum() < 0.5 * (
        (profiles - profiles.mean(axis=0)) ** 2
    ).sum()
    assert_same_rows(
        clusters.segment_profile_clusters(
            update_responses_and_shuffle(tables, F.lit(False))
        ),
        rows,
    )


def test_flags_only_injected_anomalies(spark, tmp_path):
    rng = random.Random(2)
    default_params = {"size": 120, "rate": 0.7, "answers": range(5, 11), "minutes": 200}
    injected_cases = {
        3: ("participation", {"rate": 0.2}),
        8: ("score", {"answers": range(1, 5)}),
        13: ("delay", {"minutes": 1}),
        21: ("faults", {"answers": [*range(5, 11), None, None, 0, 99]}),
        # Three invitations are too small a sample to flag, even with no submissions.
        25: ("", {"size": 3, "rate": 0.0}),
    }
    surveys, responses = [], []
    for survey_id in range(30):
        params = default_params | injected_cases.get(survey_id, ("", {}))[1]
        sent_at = SUBMITTED_AT + timedelta(weeks=survey_id)
        surveys.append((survey_id, 1, 1, sent_at))
        for _ in range(params["size"]):
            submitted_at = sent_at + timedelta(
                minutes=rng.expovariate(1 / params["minutes"])
            )
            outcome = (
                (rng.choice(params["answers"]), submitted_at)
                if rng.random() < params["rate"]
                else (None, None)
            )
            responses.append((len(responses), 1, survey_id, None, *outcome))
    tables = {
        "questions": [(1, "How is it?", SCALE)],
        "survey_templates": [(1, 1)],
        "surveys": [*surveys, (30, 2, None, None)],
        "responses": [*responses, (-1, 2, 30, None, 99, SUBMITTED_AT)],
    }
    result = estimates.unusual_survey_detection(
        spark, write_source(tmp_path, tables)
    ).collect()
    expected = {
        survey_id: injected_cases.get(survey_id, ("",))[0] for survey_id in range(31)
    }
    assert {row.survey_id: row.reasons for row in result} == expected
    assert all(row.unusual == bool(row.reasons) for row in result)


PREDICTION_RANGES = {
    "participation_forecast": (0, 1),
    "submission_propensity": (0, 1),
    "tenant_churn_risk": (0, 1),
    "segment_score_prediction": (1, 10),
    "segment_profile_clusters": (0, 2),
}


@pytest.fixture(scope="module")
def thin_data_runs(side_by_side, spark, messy_dir, tmp_path_factory):
    no_history_tables = {
        "questions": [(5, "How is it?", SCALE)],
        "survey_templates": [(1, 5)],
        "surveys": [
            (1, 1, 1, SUBMITTED_AT),
            (2, 2, 1, SUBMITTED_AT + timedelta(days=140)),
        ],
        "segments": [(10, 1, "Unit")],
        "responses": [(i, 1, 1, 10, 7, SUBMITTED_AT) for i in range(20)],
    }
    source_dirs = {
        "messy": messy_dir,
        "no history": write_source(tmp_path_factory.mktemp("lone"), no_history_tables),
        "empty": write_source(tmp_path_factory.mktemp("empty"), {}),
    }

    def run_model(data: str, name: str) -> list:
        return getattr(estimates, name)(spark, source_dirs[data]).collect()

    return side_by_side(test_models_cope_with_thin_and_dirty_data, run_model)


@pytest.mark.parametrize(
    ("data", "name"),
    [
        (data, name)
        for data in ("messy", "no history", "empty")
        for name in PREDICTION_RANGES
    ],
)
def test_models_cope_with_thin_and_dirty_data(thin_data_runs, data, name):
    rows = thin_data_runs[data, name].result()
    low, high = PREDICTION_RANGES[name]
    assert bool(rows) == (data != "empty")
    assert all(low <= row[-1] <= high for row in rows)
