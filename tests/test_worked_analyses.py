"""Test the analyses against hand-calculated results on synthetic data."""

from datetime import date, timedelta
from math import sqrt
from typing import NamedTuple

import pytest

from tallyhouse import catalog
from tallyhouse.functions.questions import SCALE
from tests.samples import at
from tests.support import assert_same_rows, write_source

TICK = timedelta(microseconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
TUESDAY = "2024-01-02 17:00"


class Response(NamedTuple):
    answer: int | None = 5
    wait: timedelta | None = HOUR
    segment: int | None = 10
    tags: tuple = ()


UNSUBMITTED = Response(None, None)


def make_survey(
    *responses: Response | int, sent: str = TUESDAY, tenant: int = 1
) -> tuple:
    return (
        tenant,
        at(sent),
        [r if isinstance(r, Response) else Response(r) for r in responses],
    )


def make_survey_with_participation(n_submitted: int, n_invited: int) -> tuple:
    return make_survey(*[5] * n_submitted, *[UNSUBMITTED] * (n_invited - n_submitted))


def build_tables(surveys: list[tuple]) -> dict[str, list]:
    """Build the source table rows for the given surveys.

    Survey IDs start at 1 and every survey uses question 1. Segments and tags belong to tenant 1.
    """
    indexed_surveys = list(enumerate(surveys, start=1))
    response_rows = [
        (n, tenant, sent, r)
        for n, (tenant, sent, responses) in indexed_surveys
        for r in responses
    ]
    return {
        "questions": [(1, "How is it?", SCALE)],
        "survey_templates": [(1, 1)],
        "surveys": [(n, tenant, 1, sent) for n, (tenant, sent, _) in indexed_surveys],
        "segments": [(segment, 1, "Unit") for segment in (10, 20, 30, 40, 50)],
        "filters": [(tag, 1, "Tag") for tag in (1, 2, 3)],
        "responses": [
            (
                i,
                tenant,
                n,
                r.segment,
                r.answer,
                None if r.wait is None else sent + r.wait,
            )
            for i, (n, tenant, sent, r) in enumerate(response_rows)
        ],
        "filterships": [
            (i, "Response", t)
            for i, (*_, r) in enumerate(response_rows)
            for t in r.tags
        ],
    }


# Tenants 2 and 3 tie at a score of 6, although tenant 3 has twice as many answers.
# Tenant 5 is below the minimum sample size.
PEER_SURVEYS = [
    make_survey(*[answer] * count, tenant=tenant)
    for tenant, answer, count in [
        (1, 2, 5),
        (2, 6, 5),
        (3, 6, 10),
        (4, 9, 5),
        (5, 10, 4),
    ]
]
TAGGED_SURVEYS = [
    make_survey(
        Response(8, tags=(1, 2, 2)),
        Response(10, tags=(1,)),
        4,
        6,
        UNSUBMITTED._replace(tags=(1, 2, 3)),
    )
]

CASES = {
    # 2 January is 90 days before 1 April, so it is in the rolling window for 1 April but not 2 April.
    "rolling_segment_scores": (
        [
            make_survey(2, 4),
            make_survey(9, sent="2024-04-01 23:59"),
            make_survey(7, sent="2024-04-02 00:00"),
        ],
        [
            (10, date(2024, 1, 2), 1, 3.0, 2, 3.0),
            (10, date(2024, 4, 1), 1, 9.0, 3, 5.0),
            (10, date(2024, 4, 2), 1, 7.0, 2, 8.0),
        ],
    ),
    "monthly_engagement_trend": (
        [
            make_survey(4, UNSUBMITTED),
            make_survey(8, 11, sent="2024-03-31 23:59"),
            make_survey(2, sent="2024-04-01"),
        ],
        [
            (1, date(2024, 1, 1), 1, 2, 0.5, 4.0, None),
            (1, date(2024, 2, 1), 0, 0, None, None, 4.0),
            (1, date(2024, 3, 1), 1, 2, 1.0, 8.0, None),
            (1, date(2024, 4, 1), 1, 1, 1.0, 2.0, 8.0),
        ],
    ),
    "question_score_change": (
        [
            make_survey(4),
            make_survey(7),
            make_survey(UNSUBMITTED, sent="2024-01-03"),
            make_survey(5, 6, sent="2024-01-04"),
        ],
        [
            (1, 1, 1, 1, 4.0, None, None, None),
            (2, 1, 1, 1, 7.0, 1, 0, 3.0),
            (4, 1, 1, 2, 5.5, 2, 2, -1.5),
        ],
    ),
    # The rates 1/2 and 2/4 are equal, which ends the first streak after only two declines.
    "participation_decline_streaks": (
        [
            make_survey_with_participation(*rate)
            for rate in [(1, 1), (3, 4), (1, 2), (2, 4), (1, 3), (1, 4), (0, 1)]
        ],
        [(1, 4, 7, 3, 0.5, 0.0, True)],
    ),
    # A run's cutoff is inclusive: a submission one microsecond later belongs to the next run.
    "weekly_participation_backfill": (
        [
            make_survey(
                *(
                    Response(wait=delay)
                    for delay in (-DAY, 0 * DAY, TICK, 14 * DAY + TICK)
                ),
                UNSUBMITTED,
            )
        ],
        [
            (1, 1, date(2024, 1, 2), 5, 2, 2, 0.4),
            (1, 1, date(2024, 1, 9), 5, 1, 3, 0.6),
            (1, 1, date(2024, 1, 23), 5, 1, 4, 0.8),
        ],
    ),
    "response_latency": (
        [
            make_survey(
                *(
                    Response(wait=delay)
                    for delay in (-TICK, TICK, HOUR, 7 * DAY + TICK, 8 * DAY)
                )
            )
        ],
        [(1, 1, 5, 1, 1, 3600, 691_200, 691_200)],
    ),
    "submission_curve": (
        [
            make_survey(
                Response(wait=-HOUR),
                Response(wait=DAY),
                Response(wait=DAY + TICK),
                Response(wait=15 * DAY),
            )
        ],
        [(1, 1, 4, 2, 0.5), *((1, days, 4, 3, 0.75) for days in range(2, 15))],
    ),
    "question_benchmark": (PEER_SURVEYS, [(1, 4, 25, 5.75, 5.0, 6.0, 6.75)]),
    "org_benchmark_rank": (
        PEER_SURVEYS,
        [
            (1, 1, 5, 2.0, 3, 7.0, 0.0),
            (2, 1, 5, 6.0, 3, 17 / 3, 0.5),
            (3, 1, 10, 6.0, 3, 17 / 3, 0.5),
            (4, 1, 5, 9.0, 3, 14 / 3, 1.0),
        ],
    ),
    # Segments 20 and 30 tie, and the lower ID ranks first in both the top and bottom rankings.
    # Segment 50 is below the minimum sample size.
    "segment_ranking": (
        [
            make_survey(
                *[Response(answer, segment=segment)] * (4 if segment == 50 else 5)
            )
            for segment, answer in {10: 3, 20: 6, 30: 6, 40: 9, 50: 10}.items()
        ],
        [
            (1, date(2024, 1, 1), side, rank, segment, "Unit", 5, score)
            for side, first in {"top": (40, 9.0), "bottom": (10, 3.0)}.items()
            for rank, (segment, score) in enumerate(
                [first, (20, 6.0), (30, 6.0)], start=1
            )
        ],
    ),
    "survey_score_summary": (
        [make_survey(9, 9, 6, 6, 7, 5, 0, Response(10, wait=None)), make_survey(10)],
        [
            (1, 1, 6, 7.0, 6.5, 6, sqrt(14 / 5), -1 / 6),
            (2, 1, 1, 10.0, 10.0, 10, None, 1.0),
        ],
    ),
    "tag_score_gap": (
        TAGGED_SURVEYS,
        [(1, 1, 2, 9.0, 2, 5.0, 4 / sqrt(2)), (2, 1, 1, 8.0, 3, 20 / 3, None)],
    ),
    "tag_pair_scores": (
        TAGGED_SURVEYS,
        [
            (1, 2, 1, 2, 0.5, 1, 8.0),
            (1, 3, 1, 1, 0.0, 0, None),
            (2, 3, 1, 1, 0.0, 0, None),
        ],
    ),
    "participation_cube": (
        [make_survey(Response(segment=None, tags=(1, 1, 2)), UNSUBMITTED)],
        [
            (1, "all", None, None, None, 2, 1, 0.5),
            (1, "survey", 1, None, None, 2, 1, 0.5),
            (1, "segment", None, 10, None, 1, 0, 0.0),
            (1, "survey+segment", 1, 10, None, 1, 0, 0.0),
            *((1, "filter", None, None, tag, 1, 1, 1.0) for tag in (1, 2)),
            *((1, "survey+filter", 1, None, tag, 1, 1, 1.0) for tag in (1, 2)),
        ],
    ),
    "segment_participation_gaps": (
        [
            make_survey(*[5] * 4, *[UNSUBMITTED._replace(segment=20)] * 4),
            make_survey(5),
        ],
        [
            (1, 1, 10, "Unit", 4, 1.0, 0.5, 2.0, "above"),
            (1, 1, 20, "Unit", 4, 0.0, 0.5, -2.0, "below"),
            (1, 2, 10, "Unit", 1, 1.0, 1.0, None, "within"),
        ],
    ),
}


@pytest.fixture(scope="module")
def results(side_by_side, spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("analyses")

    def run_analysis(name: str) -> list:
        source = write_source(root / name, build_tables(CASES[name][0]))
        return catalog.QUERIES[name](spark, source).collect()

    return side_by_side(
        test_analysis_gives_the_figures_worked_out_by_hand, run_analysis
    )


@pytest.mark.parametrize("name", CASES)
def test_analysis_gives_the_figures_worked_out_by_hand(results, name):
    assert_same_rows(results[(name,)].result(), CASES[name][1])
