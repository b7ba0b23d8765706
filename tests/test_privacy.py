"""Tests that published metrics do not allow inference about small groups."""

from collections import Counter
from unittest.mock import patch

import pytest

from tallyhouse.functions.questions import SCALE
from tallyhouse.operators import privacy
from tallyhouse.plans import analyses
from tests.samples import SUBMITTED_AT
from tests.support import select, write_source

PARTICIPANTS_SQL = """
    SELECT survey_id, if(segment_label IS NULL, NULL, segment_id), coalesce(tag_ids, []), submitted,
           submitted = 1 AND coalesce(bucket NOT IN ('nan', 'other'), true), try_cast(bucket AS INT)
    FROM surveyed
    LEFT JOIN units USING (organization_id, segment_id)
    LEFT JOIN (SELECT response_id, bucket FROM bucketed) USING (response_id)
    LEFT JOIN (
        SELECT response_id, list(filter_id) AS tag_ids FROM carried
        WHERE filter_label IS NOT NULL GROUP BY ALL
    ) USING (response_id)
    WHERE created_at IS NOT NULL AND prompt IS NOT NULL AND question_type IS NOT NULL
"""


@pytest.mark.parametrize("scale", ["messy", "sf0.01"])
def test_published_metrics_satisfy_k_anonymity(spark, messy_dir, data_dir, scale):
    source = messy_dir if scale == "messy" else str(data_dir / scale)
    rows = analyses.complementary_suppression(spark, source).collect()
    rows_by_key = {(row.survey_id, row.filter_id, row.segment_id): row for row in rows}

    members_by_key = {}
    respondent_counts = Counter()
    invitee_counts = Counter()
    for survey_id, segment_id, tags, submitted, is_respondent, answer in select(
        source, PARTICIPANTS_SQL
    ):
        keys = {
            (survey_id, tag, segment_key)
            for tag in (*tags, None)
            for segment_key in (segment_id, None)
        }
        for key in keys:
            members_by_key.setdefault(key, []).append(
                (submitted, is_respondent, answer)
            )
        equivalence_class = frozenset(
            key for key in keys if rows_by_key[key].status == "published"
        )
        respondent_counts[equivalence_class] += is_respondent
        invitee_counts[equivalence_class] += 1
    for class_sizes in (respondent_counts, invitee_counts):
        assert all(
            n == 0 or n >= 5
            for published_keys, n in class_sizes.items()
            if published_keys
        )

    assert len(rows) == len(members_by_key)
    assert {row.level for row in rows if row.status == "published"} == {
        "survey",
        "segment",
        "tag",
        "cell",
    }
    for key, members in members_by_key.items():
        row, answers = rows_by_key[key], [
            answer for _, is_respondent, answer in members if is_respondent
        ]
        assert row.n_responses == len(members)
        assert (row.status == "small") == (len(answers) < 5)
        rate, mean = None, None
        if row.status == "published":
            rate = sum(submitted for submitted, *_ in members) / len(members)
            mean = None if None in answers else sum(answers) / len(answers)
        assert (row.participation_rate, row.mean_answer) == (rate, mean)


def write_single_survey_source(
    directory, groups: list[tuple], replies: list[tuple] = ()
) -> str:
    """Write a source with one survey from ``(segment, tags, size)`` groups.

    Participants submit an answer of 7 by default. ``replies`` overrides the
    ``(answer, submitted_at)`` values of the first participants.
    """
    participants = [
        (segment, tags) for segment, tags, size in groups for _ in range(size)
    ]
    replies = [*replies, *[(7, SUBMITTED_AT)] * len(participants)]
    tables = {
        "questions": [(1, "How is it?", SCALE)],
        "survey_templates": [(1, 1)],
        "surveys": [(1, 1, 1, SUBMITTED_AT)],
        "segments": {(segment, 1, "Unit") for segment, _ in participants},
        "filters": {(tag, 1, "Tag") for _, tags in participants for tag in tags},
        "responses": [
            (i, 1, 1, segment, *replies[i])
            for i, (segment, _) in enumerate(participants)
        ],
        "filterships": [
            (i, "Response", tag)
            for i, (_, tags) in enumerate(participants)
            for tag in tags
        ],
    }
    return write_source(directory, tables)


def test_rates_do_not_disclose_individual_submission_status(spark, tmp_path):
    # Differencing the survey's rate (7/8) with segment 10's (6/7) or tag 1's (6/6) would
    # disclose whether an individual submitted.
    groups = [(10, [2], 1), (20, [], 1), (10, [1], 6)]
    source = write_single_survey_source(
        tmp_path, groups, replies=[(None, None), (None, SUBMITTED_AT)]
    )
    rows = analyses.complementary_suppression(spark, source).collect()
    published = [
        (row.level, row.participation_rate) for row in rows if row.status == "published"
    ]
    assert published == [("survey", 7 / 8)]


def test_many_disjoint_tags_converge_in_few_iterations(spark, tmp_path):
    # Publishing all 300 site tags would expose the two untagged participants by differencing.
    groups = [(10, [site], 5 if site == 123 else 6) for site in range(300)] + [
        (10, [], 2)
    ]
    with patch.object(privacy, "_judge_tags", wraps=privacy._judge_tags) as spy:
        rows = analyses.complementary_suppression(
            spark, write_single_survey_source(tmp_path, groups)
        ).collect()
    assert {row.filter_id for row in rows if row.status != "published"} == {123}
    assert spy.call_count <= 3


def test_plan_size_estimates_stay_bounded_across_iterations(spark, tmp_path, capsys):
    nested_groups = [(10, list(range(depth)), 5) for depth in range(6)]
    with patch.object(privacy, "_judge_tags", wraps=privacy._judge_tags) as spy:
        rows = analyses.complementary_suppression(
            spark, write_single_survey_source(tmp_path, nested_groups)
        ).collect()
    assert {row.status for row in rows} == {"published"}
    spy.call_args.args[0].explain("cost")
    assert "E+" not in capsys.readouterr().out


def test_suppresses_only_metrics_that_expose_small_groups(spark, tmp_path):
    staff, remote, on_site, nights = 1, 2, 3, 4
    groups = [
        (10, [staff, remote], 8),
        (10, [staff, on_site], 6),
        # Subtracting remote from staff would expose the two on-site participants.
        (20, [staff, remote], 9),
        (20, [staff, on_site], 2),
        # The survey total would expose segment 40, so the next smallest segment is also suppressed.
        (30, [staff, nights], 6),
        (40, [staff, nights], 1),
    ]
    result = analyses.complementary_suppression(
        spark, write_single_survey_source(tmp_path, groups)
    )
    published = {
        (row.segment_id, row.filter_id)
        for row in result.collect()
        if row.status == "published"
    }
    assert published == {
        *[(None, tag) for tag in (None, staff, nights)],
        *[(10, tag) for tag in (None, staff, remote, on_site)],
        *[(20, tag) for tag in (None, staff)],
    }
