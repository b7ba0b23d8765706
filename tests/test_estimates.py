"""Tests that compare sketch and sampling estimates with exact results."""

import math
from collections import Counter

import pytest

from tallyhouse import read_tables
from tallyhouse.operators import sampling
from tallyhouse.plans import analyses
from tests.support import assert_same_rows, select


@pytest.fixture(params=["messy", "generated"])
def source(request, messy_dir, data_dir) -> str:
    return messy_dir if request.param == "messy" else str(data_dir / "sf0.01")


def close(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= max(2, 0.05 * exact)


def test_approx_tag_reach_is_within_tolerance(spark, source):
    exact = select(
        source,
        """SELECT filter_label, count(*), count(DISTINCT response_id) FROM links
           WHERE response_id IS NOT NULL AND filter_label IS NOT NULL GROUP BY ALL""",
    )
    result = analyses.approx_tag_reach(spark, source).collect()
    for actual, expected in zip(sorted(result), sorted(exact), strict=True):
        assert actual[:2] == expected[:2] and close(actual[2], expected[2])


def test_approx_latency_quantiles_are_within_rank_error(spark, source):
    exact = select(
        source,
        """SELECT date_trunc('month', created_at)::DATE,
                  list((epoch_us(submitted_at) - epoch_us(created_at)) // 1000000)
           FROM dated WHERE submitted_at >= created_at GROUP BY ALL""",
    )
    result = analyses.approx_latency_quantiles(spark, source).collect()
    for (month, n, *quantiles), (expected_month, delays) in zip(
        sorted(result), sorted(exact), strict=True
    ):
        assert (month, n) == (expected_month, len(delays))
        for q, value in zip((0.5, 0.9, 0.99), quantiles):
            assert value in delays
            assert sum(delay < value for delay in delays) <= (q + 0.005) * n + 1
            assert sum(delay <= value for delay in delays) >= (q - 0.005) * n - 1


def test_samples_ten_percent_of_each_stratum_regardless_of_partitioning(spark, source):
    tables = read_tables(spark, source)
    sample = sampling.stratified_response_sample(tables).collect()
    population = select(
        source,
        "SELECT response_id, organization_id, segment_id, submitted FROM invited",
    )
    stratum_sizes = Counter(row[1:3] for row in population)

    assert {row[:4] for row in sample} <= set(population)
    assert len({row.response_id for row in sample}) == len(sample)
    assert Counter(row[1:3] for row in sample) == {
        key: math.ceil(n / 10) for key, n in stratum_sizes.items()
    }
    assert all(
        row.weight == stratum_sizes[row[1:3]] / math.ceil(stratum_sizes[row[1:3]] / 10)
        for row in sample
    )
    error = sum(row.weight * row.submitted for row in sample) - sum(
        row[3] for row in population
    )
    assert abs(error) / len(population) <= 3 / math.sqrt(len(sample))

    repartitioned = tables.replacing(responses=tables["responses"].repartition(3))
    assert_same_rows(
        sampling.stratified_response_sample(repartitioned, slice_rows=4), sample
    )


def test_bootstrap_interval_matches_normal_approximation_and_is_deterministic(
    spark, source
):
    exact = select(
        source,
        """SELECT segment_id, organization_id, count(*), avg(answer), stddev_pop(answer),
                  min(answer), max(answer)
           FROM valid JOIN units USING (organization_id, segment_id) GROUP BY ALL""",
    )
    result = analyses.bootstrap_score_interval(spark, source).collect()
    assert_same_rows([row[:4] for row in result], [row[:4] for row in exact])
    for actual, (_, _, n, mean, stddev, min_answer, max_answer) in zip(
        sorted(result), sorted(exact)
    ):
        assert min_answer <= actual.score_low <= actual.score_high <= max_answer
        if n >= 50:
            std_error = stddev / math.sqrt(n)
            assert actual.score_low == pytest.approx(
                mean - 1.96 * std_error, abs=0.75 * std_error
            )
            assert actual.score_high == pytest.approx(
                mean + 1.96 * std_error, abs=0.75 * std_error
            )
    assert_same_rows(
        analyses.bootstrap_score_interval(spark, source), result, tolerance=0
    )
