"""Tests that compare models that have a unique solution with a dense NumPy reference solver."""

from itertools import groupby
from unittest.mock import patch

import numpy as np
import pytest

from tallyhouse import read_tables
from tallyhouse.models import effects
from tallyhouse.models import ridge as solver
from tests.samples import WORKED_EXAMPLE
from tests.support import assert_same_rows, select, write_source


def fit_ridge(term_sets: list[set], values: list[float], penalty: float) -> dict:
    """Fit a ridge regression and return coefficients by term. ``base`` is not penalized."""
    terms = list(set().union(*term_sets))
    design = np.array(
        [[term in row for term in terms] for row in term_sets], dtype=float
    )
    penalties = np.diag([0 if term == "base" else penalty for term in terms])
    return dict(
        zip(terms, np.linalg.solve(design.T @ design + penalties, design.T @ values))
    )


def group_by_tenant(rows: list[tuple]):
    return (
        (tenant_id, list(group))
        for tenant_id, group in groupby(sorted(rows), lambda row: row[0])
    )


def exact_adjusted_scores(source: str):
    query = """SELECT organization_id, survey_id, segment_id, answer
               FROM valid JOIN units USING (organization_id, segment_id)"""
    for tenant_id, rows in group_by_tenant(select(source, query)):
        mean = np.mean([row[3] for row in rows])
        terms = [{("survey", row[1]), ("segment", row[2])} for row in rows]
        coefficients = fit_ridge(terms, [row[3] - mean for row in rows], 5)
        for segment_id in {row[2] for row in rows}:
            answers = [row[3] for row in rows if row[2] == segment_id]
            yield segment_id, tenant_id, len(answers), np.mean(
                answers
            ), mean + coefficients["segment", segment_id]


def exact_tag_effects(source: str):
    query = """SELECT organization_id, coalesce(tag_ids, []), answer FROM valid LEFT JOIN (
                   SELECT response_id, list(filter_id) AS tag_ids FROM carried GROUP BY ALL
               ) USING (response_id)"""
    for tenant_id, rows in group_by_tenant(select(source, query)):
        coefficients = fit_ridge(
            [{"base", *row[1]} for row in rows], [row[2] for row in rows], 10
        )
        intercept = coefficients.pop("base")
        for tag_id, effect in coefficients.items():
            yield tag_id, tenant_id, sum(
                tag_id in row[1] for row in rows
            ), intercept, intercept + effect


def test_adjusted_segment_scores(spark, messy_dir):
    result = effects.adjusted_segment_scores(read_tables(spark, messy_dir))
    assert_same_rows(result, exact_adjusted_scores(messy_dir), tolerance=1e-5)


def test_initially_converged_tenant_keeps_its_fit_while_others_iterate(spark, tmp_path):
    # Tenant 2 has a single answer, so its mean is already an exact fit.
    responses = [
        row for row in WORKED_EXAMPLE["responses"] if row[0] in (1, 2, 9, 18, 19)
    ]
    source = write_source(tmp_path, WORKED_EXAMPLE | {"responses": responses})
    result = effects.adjusted_segment_scores(read_tables(spark, source))
    assert_same_rows(result, exact_adjusted_scores(source), tolerance=1e-5)


def test_tag_effects_converge_within_three_passes_with_small_slices(
    spark, messy_dir, monkeypatch
):
    monkeypatch.setattr(solver, "SLICE_GROUPS", 3)
    with patch.object(solver, "_with_image", wraps=solver._with_image) as pass_spy:
        result = effects.tag_score_drivers(read_tables(spark, messy_dir))
    assert_same_rows(result, exact_tag_effects(messy_dir), tolerance=1e-5)
    assert pass_spy.call_count <= 3


def test_fit_is_unchanged_when_tenant_terms_exceed_block_size(
    spark, messy_dir, monkeypatch
):
    monkeypatch.setattr(solver, "BLOCK_TERMS", 8)
    with patch.object(solver, "_with_image", wraps=solver._with_image) as pass_spy:
        result = effects.adjusted_segment_scores(read_tables(spark, messy_dir))
    assert_same_rows(result, exact_adjusted_scores(messy_dir), tolerance=1e-5)
    assert pass_spy.call_count > 3


@pytest.mark.parametrize(
    ("fit", "exact"),
    [
        (effects.adjusted_segment_scores, exact_adjusted_scores),
        (effects.tag_score_drivers, exact_tag_effects),
    ],
)
def test_models_match_reference_on_generated_data(spark, data_dir, fit, exact):
    source = str(data_dir / "sf0.01")
    assert_same_rows(fit(read_tables(spark, source)), exact(source), tolerance=1e-5)


def test_empty_input_returns_no_effects(spark, tmp_path):
    assert effects.tag_score_drivers(
        read_tables(spark, write_source(tmp_path, {}))
    ).isEmpty()


def test_converged_tenants_are_excluded_from_later_iterations(spark, monkeypatch):
    monkeypatch.setattr(solver, "BLOCK_TERMS", 2)
    rows = [(tenant_id, 1, 3.0, [("tag", 0)]) for tenant_id in range(1, 50)]
    rows += [(0, 1, float(i * i), [("tag", i), ("tag", i + 1)]) for i in range(4)]
    columns = (
        "n_answers long, value_sum double, terms array<struct<kind: string, id: long>>"
    )
    row_counts, original_step = [], solver._step

    def step_spy(state, inverses):
        row_counts.append((state.count(), inverses.count()))
        return original_step(state, inverses)

    monkeypatch.setattr(solver, "_step", step_spy)
    groups_df = spark.createDataFrame(rows, f"organization_id long, {columns}")
    effects_df = solver.fit_effects(groups_df, {"tag": 2.0}).select(
        "organization_id", "id", "effect"
    )
    reference_effects = fit_ridge(
        [{i, i + 1} for i in range(4)], [i * i for i in range(4)], 2
    )
    expected = [(0, *effect) for effect in reference_effects.items()] + [
        (t, 0, 1.0) for t in range(1, 50)
    ]
    assert_same_rows(effects_df, expected, tolerance=1e-5)
    assert (row_counts[0], row_counts[-1]) == ((54, 54), (5, 5))


def test_slice_count_depends_on_block_size_not_table_size(spark):
    term_sizes = [
        (1, "tag", 1, 30),
        (1, "tag", 2, 30),
        (2, "tag", 3, 3 * solver.SLICE_GROUPS),
    ]
    terms_df = spark.createDataFrame(
        term_sizes, ["organization_id", "kind", "id", "n_groups"]
    )
    assert_same_rows(
        solver._assign_blocks(terms_df).select("id", "n_slices"),
        [(1, 1), (2, 1), (3, 3)],
    )
