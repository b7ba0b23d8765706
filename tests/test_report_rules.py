"""Tests for each of the report's business rules, using the worked example."""

import math

import pytest

from tallyhouse.plans import reports

REMOTE, MANAGER = 1, 2
ENG, SALES, OTHER_ENG = 1, 2, 3


def index_by_cell(df) -> dict:
    return {(row.survey_id, row.filter_id, row.segment_id): row for row in df.collect()}


@pytest.fixture(scope="module")
def cells(spark, worked_dir):
    return index_by_cell(reports.cell_metrics(spark, worked_dir))


@pytest.fixture(scope="module")
def report(spark, worked_dir):
    return index_by_cell(reports.segment_report(spark, worked_dir))


@pytest.fixture(scope="module")
def shares(spark, worked_dir):
    return {
        row.survey_id: row for row in reports.scale_pct(spark, worked_dir).collect()
    }


def test_response_requires_question_and_same_tenant_segment(cells):
    assert {segment for survey, _, segment in cells if survey in (101, 103)} == {
        ENG,
        SALES,
    }
    assert 106 not in {survey for survey, _, _ in cells}


def test_response_is_counted_once_per_tag(cells):
    assert cells[101, REMOTE, ENG].n_responses == 3
    assert cells[101, MANAGER, ENG].n_responses == 1
    assert 108 not in {survey for survey, _, _ in cells}


def test_duplicate_link_inflates_sums_but_not_response_count(cells):
    cell = cells[102, REMOTE, OTHER_ENG]
    assert (cell.n_responses, cell.answer_sum, cell.participation_rate) == (1, 8, 2.0)


def test_organization_rate_includes_responses_without_a_cell(report):
    assert report[101, REMOTE, ENG].org_participation_rate == 6 / 8


def test_blank_submission_scores_zero(cells):
    assert cells[101, REMOTE, SALES].cell_score == 0.0


def test_draft_without_any_submission_scores_infinity(cells, report):
    assert (
        cells[101, MANAGER, SALES].cell_score
        == report[101, MANAGER, SALES].avg_score
        == math.inf
    )


def test_cell_with_null_score_reports_mean_of_other_cells(cells, report):
    assert cells[102, MANAGER, ENG].cell_score is None
    assert report[102, MANAGER, ENG].avg_score == 8.0


def test_avg_score_is_unweighted_mean_by_tenant_and_label(report):
    assert (
        report[101, REMOTE, ENG].avg_score
        == report[102, REMOTE, OTHER_ENG].avg_score
        == 5.5
    )
    assert report[201, 9, 9].avg_score == 2.0


def test_non_scale_questions_are_reported_without_a_score(cells, report):
    keys = [(103, REMOTE, ENG), (104, MANAGER, SALES), (105, MANAGER, SALES)]
    assert [cells[key].type_label for key in keys] == ["Yes/No", "Text", None]
    assert {report[key].avg_score for key in keys} == {None}


def test_shares_include_drafts_and_keep_out_of_range_answers_in_denominator(shares):
    assert shares[101].share_5 == 1 / 8
    assert sum(shares[101][3:]) == 7 / 8


def test_distributions_have_one_row_per_survey_with_responses(shares):
    assert set(shares) == {101, 102, 108, 201}
    assert shares[102].survey_day == shares[108].survey_day
