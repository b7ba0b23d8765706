"""Tests for report invariants that hold for any input tables."""

from datetime import timedelta

from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st

from tallyhouse import read_tables
from tallyhouse.functions.questions import BOOLEAN, SCALE
from tallyhouse.operators import distributions, report
from tallyhouse.plans import reports
from tests.samples import SUBMITTED_AT, generate_dirty_tables
from tests.support import (
    assert_matches_sql_definition,
    assert_same_rows,
    select,
    write_source,
)

# Odd ids belong to tenant 1 and even ids to tenant 2. Both use the same labels.
DIMENSIONS = {
    "questions": [(1, "Rate it", SCALE), (2, "Again?", BOOLEAN)],
    "survey_templates": [(1, 1), (2, 2)],
    "surveys": [(i, 2 - i % 2, 1 + i // 4, SUBMITTED_AT) for i in range(1, 5)],
    "segments": [(i, 2 - i % 2, "Unit") for i in range(1, 5)],
    "filters": [(i, 2 - i % 2, "Tag") for i in range(1, 5)],
}


@st.composite
def invitation(draw):
    tenant = draw(st.sampled_from([1, 2]))
    foreign_keys = st.sampled_from([tenant, tenant + 2] * 3 + [3 - tenant, None])
    fields = (tenant, draw(foreign_keys), draw(foreign_keys))
    outcome = (
        draw(st.none() | st.integers(-2, 11)),
        draw(st.sampled_from([None, SUBMITTED_AT])),
    )
    return (*fields, *outcome), draw(st.lists(foreign_keys, min_size=1, max_size=3))


@settings(
    max_examples=4,
    deadline=None,
    derandomize=True,
    phases=[Phase.generate],
    suppress_health_check=[HealthCheck.too_slow],
)
@given(invitations=st.lists(invitation(), min_size=8, max_size=25))
def test_report_matches_sql_on_arbitrary_responses(
    spark, tmp_path_factory, invitations
):
    facts = {
        "responses": [(i, *fields) for i, (fields, _) in enumerate(invitations)],
        "filterships": [
            (i, "Response", t) for i, (_, tags) in enumerate(invitations) for t in tags
        ],
    }
    source = write_source(tmp_path_factory.mktemp("drawn"), DIMENSIONS | facts)
    assert_matches_sql_definition(
        reports.segment_report(spark, source), "segment_report", source
    )


def test_tenant_report_is_independent_of_other_tenants_and_row_order(
    spark, messy_dir, tmp_path
):
    all_rows = reports.segment_report(spark, messy_dir).collect()
    reversed_dir = write_source(
        tmp_path, {name: rows[::-1] for name, rows in generate_dirty_tables().items()}
    )
    tenant_df = report.segment_report(
        read_tables(spark, reversed_dir).for_organizations([5])
    )
    assert_same_rows(
        tenant_df, [row for row in all_rows if row.organization_id == 5], tolerance=0
    )


def test_as_of_report_cutoff_is_inclusive(spark, worked_dir):
    at_submission_df = reports.segment_report_as_of(spark, worked_dir, SUBMITTED_AT)
    assert_matches_sql_definition(at_submission_df, "segment_report", worked_dir)
    before_submission_df = reports.segment_report_as_of(
        spark, worked_dir, SUBMITTED_AT - timedelta(microseconds=1)
    )
    assert {row.org_participation_rate for row in before_submission_df.collect()} == {
        0.0
    }


def test_answer_distribution_accepts_arbitrary_answer_values(spark, messy_dir):
    result = distributions.answer_distribution(
        read_tables(spark, messy_dir), [99, -1, 99]
    )
    expected_sql = """
        SELECT survey_id, coalesce(listed::VARCHAR, 'nan'),
               avg((answer IS NOT DISTINCT FROM listed)::INT)
        FROM surveyed, unnest([99, -1, NULL]) v(listed) GROUP BY survey_id, listed"""
    assert_same_rows(
        result.select("survey_id", "bucket", "share"), select(messy_dir, expected_sql)
    )
