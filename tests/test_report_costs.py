"""Tests that the report pipeline uses all tasks and minimizes shuffles of cell data."""

import pytest

from tallyhouse import read_tables, skew
from tallyhouse.operators.distributions import ALL_ANSWERS, count_answers
from tallyhouse.plans import report_files
from tallyhouse.scratch import materialize
from tests.costs import NO_BROADCASTS
from tests.support import assert_same_rows


@pytest.fixture
def plan_of(capsys, configure):
    configure(NO_BROADCASTS)
    return lambda df: df.explain() or capsys.readouterr().out


def test_cell_aggregation_reuses_survey_partitioning_unless_skewed(
    spark, messy_dir, plan_of, monkeypatch
):
    tables = read_tables(spark, messy_dir)
    counts_df = materialize(count_answers(tables["responses"], ALL_ANSWERS))
    balanced_df = report_files.build_report_totals(tables, counts_df).cells
    monkeypatch.setattr(skew, "HOT_SLOT_ROWS", 0)
    skewed_df = report_files.build_report_totals(tables, counts_df).cells
    assert (
        plan_of(balanced_df).count("Exchange")
        == plan_of(skewed_df).count("Exchange") - 2
    )
    assert "REPARTITION" not in plan_of(skewed_df)
    assert_same_rows(balanced_df, skewed_df)
