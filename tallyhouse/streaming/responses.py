"""Streaming jobs that incrementally maintain tables from new responses and tags.

Simple aggregates use Spark's state store. Jobs that need row-level state keep it in stored
tables instead, where each micro-batch is pre-aggregated first and a hot key can be split.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.measures import participation_rate, totals
from tallyhouse.functions.questions import answer_bucket, is_numeric, type_label
from tallyhouse.functions.wallclock import time_bucket_start
from tallyhouse.keys import ORG, SURVEY_KEY
from tallyhouse.operators import report
from tallyhouse.operators.distributions import (
    ALL_ANSWERS,
    buckets,
    count_answers,
    add_survey_details,
)
from tallyhouse.operators.extracts import (
    normalize_responses,
    drop_null_rows,
    get_response_links,
)
from tallyhouse.operators.ratings import PARTICIPATION_COLUMNS, count_participation
from tallyhouse.plans.incremental import CELL_TOTALS, merge_totals
from tallyhouse.scratch import materialize
from tallyhouse.sinks.store import Table, open_store
from tallyhouse.sources.files import read_tables, stream_table
from tallyhouse.sources.schemas import bigint_columns
from tallyhouse.streaming.runner import Pace, run_append_stream, run_update_stream

# Session gap: submissions at most this far apart belong to the same burst.
BURST_GAP_MINUTES = 30

# Minimum number of submissions before a segment's results may be shown.
QUORUM = 5

_SURVEY_SEGMENT_KEY = [*SURVEY_KEY, "segment_id"]
_HOUR_FIELDS = {ORG: "bigint", "hour_start": "timestamp_ntz"}

PARTICIPATION_TABLE = Table(
    "survey_participation",
    {
        **bigint_columns(*SURVEY_KEY, *PARTICIPATION_COLUMNS),
        "participation_rate": "double",
        "last_submitted_at": "timestamp_ntz",
    },
    key=SURVEY_KEY,
)
ANSWER_COUNTS = Table(
    "answer_counts",
    {
        "survey_id": "bigint",
        "bucket": "string",
        ORG: "bigint",
        "type_label": "string",
        "n_answers": "bigint",
    },
    key=["survey_id", "bucket"],
)
SURVEY_HOURLY_TOTALS = Table(
    "survey_hours",
    {**_HOUR_FIELDS, **bigint_columns("survey_id", "n_submitted", "n_blank")},
    key=[*_HOUR_FIELDS, "survey_id"],
    sorted_by="hour_start",
)
HOURLY_SUBMISSIONS = Table(
    "hourly_submissions",
    {**_HOUR_FIELDS, **bigint_columns("n_submitted", "n_blank", "n_surveys")},
    [*_HOUR_FIELDS],
)
BURSTS = Table(
    "submission_bursts",
    {
        **bigint_columns(*SURVEY_KEY),
        "burst_start": "timestamp_ntz",
        "burst_end": "timestamp_ntz",
        "n_submitted": "bigint",
    },
    key=[*SURVEY_KEY, "burst_start"],
    sorted_by="survey_id",
)
EARLIEST_SUBMISSIONS = Table(
    "earliest_submissions",
    {
        **bigint_columns(*_SURVEY_SEGMENT_KEY),
        "earliest": "array<struct<submitted_at: timestamp_ntz, response_id: bigint>>",
    },
    key=_SURVEY_SEGMENT_KEY,
    sorted_by="survey_id",
)
ALERTS = Table(
    "quorum_alerts",
    {
        **bigint_columns(*_SURVEY_SEGMENT_KEY),
        "first_at": "timestamp_ntz",
        "quorum_at": "timestamp_ntz",
        "quorum_response_id": "bigint",
    },
    key=_SURVEY_SEGMENT_KEY,
)
SEEN_RESPONSES = Table(
    "seen_responses",
    {
        **bigint_columns("response_id", *_SURVEY_SEGMENT_KEY),
        "answer": "int",
        "submitted": "int",
    },
    sorted_by="response_id",
)
SEEN_LINKS = Table(
    "seen_links",
    {**bigint_columns("response_id", "filter_id", "n_copies"), "is_first": "int"},
    sorted_by="response_id",
)


def _read_response_stream(
    spark: SparkSession, source_dir: str, pace: Pace, *required: str
) -> DataFrame:
    responses = stream_table(spark, source_dir, "responses", pace.files_per_batch)
    return drop_null_rows(normalize_responses(responses), *required)


def stream_survey_participation(
    spark: SparkSession,
    source_dir: str,
    state_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Incrementally update the participation metrics for each survey."""
    store = open_store(spark, state_dir)
    participation = (
        _read_response_stream(spark, source_dir, pace, "survey_id")
        .groupBy(SURVEY_KEY)
        .agg(*count_participation(), F.max("submitted_at").alias("last_submitted_at"))
        .select("*", participation_rate())
    )
    run_update_stream(
        participation,
        store,
        lambda updates: store.merge(PARTICIPATION_TABLE, updates),
        pace,
    )
    return store.read(PARTICIPATION_TABLE)


def stream_answer_distribution(
    spark: SparkSession,
    source_dir: str,
    state_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Incrementally update the answer counts for yes/no and 1-to-10 surveys.

    The state holds one row of counts per survey. The type is looked up only for updated surveys.
    """
    store = open_store(spark, state_dir)
    tables = read_tables(spark, source_dir)
    bucket_counts = [F.col(f"n_{bucket}") for bucket in buckets(ALL_ANSWERS)]
    # An out-of-range sentinel represents all answers that are invalid for every question type.
    answers = F.array(
        [F.lit(answer) for answer in (*ALL_ANSWERS, None, max(ALL_ANSWERS) + 1)]
    )
    counts = F.array(*bucket_counts, F.col("n_responses") - sum(bucket_counts))

    def process_batch(updates: DataFrame) -> None:
        answer_counts = (
            add_survey_details(updates, tables.for_surveys_of(updates))
            .filter(is_numeric())
            .select(
                "*",
                F.inline(
                    F.arrays_zip(answers.alias("answer"), counts.alias("n_answers"))
                ),
            )
            .filter(F.col("n_answers") > 0)
            .groupBy(*SURVEY_KEY, type_label(), answer_bucket())
            .agg(*totals("n_answers"))
        )
        store.merge(ANSWER_COUNTS, answer_counts)

    responses = stream_table(spark, source_dir, "responses", pace.files_per_batch)
    run_update_stream(count_answers(responses, ALL_ANSWERS), store, process_batch, pace)
    return store.read(ANSWER_COUNTS)


def stream_hourly_submissions(
    spark: SparkSession,
    source_dir: str,
    state_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Incrementally update hourly submission counts per tenant, including late-arriving rows.

    Totals are stored per survey and hour so that the distinct survey count is exact.
    """
    store = open_store(spark, state_dir)
    survey_hourly_totals = (
        _read_response_stream(spark, source_dir, pace, "submitted_at")
        .groupBy(*SURVEY_KEY, time_bucket_start("submitted_at", 60).alias("hour_start"))
        .agg(
            F.count("*").alias("n_submitted"),
            F.count_if(F.isnull("answer")).alias("n_blank"),
        )
    )

    def process_batch(updates: DataFrame) -> None:
        store.merge(SURVEY_HOURLY_TOTALS, updates)
        by_hour = store.lookup(
            SURVEY_HOURLY_TOTALS, updates, HOURLY_SUBMISSIONS.key
        ).groupBy(*HOURLY_SUBMISSIONS.key)
        n_surveys = F.count("survey_id").alias("n_surveys")
        store.merge(
            HOURLY_SUBMISSIONS,
            by_hour.agg(*totals("n_submitted", "n_blank"), n_surveys),
        )

    run_update_stream(survey_hourly_totals, store, process_batch, pace)
    return store.read(HOURLY_SUBMISSIONS)


def stream_submission_bursts(
    spark: SparkSession,
    source_dir: str,
    state_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Incrementally sessionize each survey's submissions into bursts.

    Submissions in the same gap-sized time bucket always share a burst, so each micro-batch is
    pre-aggregated to one interval per bucket. The number of intervals per survey is therefore
    bounded by its time span rather than its row count.
    """
    store = open_store(spark, state_dir)
    survey_window = Window.partitionBy(SURVEY_KEY).orderBy("burst_start", "is_new")
    max_previous_end = F.max("burst_end").over(
        survey_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    max_gap = F.lit(timedelta(minutes=BURST_GAP_MINUTES))
    is_burst_start = F.coalesce(
        F.col("burst_start") - max_previous_end > max_gap, F.lit(True)
    )
    burst_window = Window.partitionBy(*SURVEY_KEY, "burst")

    def process_batch(batch: DataFrame) -> None:
        new_intervals = materialize(
            batch.groupBy(
                *SURVEY_KEY, time_bucket_start("submitted_at", BURST_GAP_MINUTES)
            )
            .agg(
                F.min("submitted_at").alias("burst_start"),
                F.max("submitted_at").alias("burst_end"),
                F.count("*").alias("n_submitted"),
            )
            .select(*BURSTS.columns)
        )
        stored_bursts = store.lookup(BURSTS, new_intervals, SURVEY_KEY).withColumn(
            "is_new", F.lit(False)
        )
        # A burst's first interval holds its totals. Later stored bursts merged into it are deleted.
        changes = (
            stored_bursts.union(new_intervals.withColumn("is_new", F.lit(True)))
            .withColumn("opens", is_burst_start)
            .withColumn("burst", F.count_if("opens").over(survey_window))
            .withColumns(
                {
                    "burst_end": F.max("burst_end").over(burst_window),
                    "n_submitted": F.sum("n_submitted").over(burst_window),
                    "grew": F.bool_or("is_new").over(burst_window),
                }
            )
            .filter("grew AND (opens OR NOT is_new)")
        )
        store.merge(BURSTS, changes, remove=~F.col("opens"))

    submissions = _read_response_stream(
        spark, source_dir, pace, "survey_id", "submitted_at"
    )
    run_append_stream(
        submissions.select(*SURVEY_KEY, "submitted_at"), store, process_batch, pace
    )
    return store.read(BURSTS)


def stream_quorum_alerts(
    spark: SparkSession,
    source_dir: str,
    state_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Record an alert when a segment has enough submissions in a survey to show its results.

    Only each group's earliest ``QUORUM`` submissions are stored; later ones cannot affect the alert.
    """
    store = open_store(spark, state_dir)
    order_columns = ["submitted_at", "response_id"]
    submission_rank = F.row_number().over(
        Window.partitionBy(_SURVEY_SEGMENT_KEY).orderBy(*order_columns)
    )

    def process_batch(batch: DataFrame) -> None:
        batch_earliest = materialize(
            batch.withColumn("place", submission_rank)
            .filter(F.col("place") <= QUORUM)
            .groupBy(_SURVEY_SEGMENT_KEY)
            .agg(F.collect_list(F.struct(order_columns)).alias("earliest"))
        )
        candidates = F.sort_array(F.flatten(F.collect_list("earliest")))
        merged_earliest = materialize(
            batch_earliest.union(store.lookup(EARLIEST_SUBMISSIONS, batch_earliest))
            .groupBy(_SURVEY_SEGMENT_KEY)
            .agg(F.slice(candidates, 1, QUORUM).alias("earliest"))
        )
        store.merge(EARLIEST_SUBMISSIONS, merged_earliest)
        first_submission = F.col("earliest")[0]
        quorum_submission = F.col("earliest")[QUORUM - 1]
        alerts = merged_earliest.filter(F.size("earliest") == QUORUM).select(
            *_SURVEY_SEGMENT_KEY,
            first_submission.submitted_at.alias("first_at"),
            quorum_submission.submitted_at.alias("quorum_at"),
            quorum_submission.response_id.alias("quorum_response_id"),
        )
        store.merge(ALERTS, alerts)

    submissions = _read_response_stream(
        spark, source_dir, pace, *_SURVEY_SEGMENT_KEY, "submitted_at"
    )
    run_append_stream(
        submissions.select(*_SURVEY_SEGMENT_KEY, *order_columns),
        store,
        process_batch,
        pace,
    )
    return store.read(ALERTS)


def stream_cell_totals(
    spark: SparkSession,
    source_dir: str,
    state_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Incrementally update the segment report's cell totals from the response and tag streams.

    A link is counted in the first micro-batch where both it and its response are available: new
    links are joined to all responses, and new responses are joined to previously stored links.
    """
    store = open_store(spark, state_dir)
    tables = read_tables(spark, source_dir)
    link_key = ["response_id", "filter_id"]

    def process_batch(batch: DataFrame) -> None:
        is_link = F.col("filter_id").isNotNull()
        grouped_links = batch.filter(is_link).groupBy(link_key)
        link_counts = materialize(grouped_links.agg(F.count("*").alias("n_copies")))
        # Run the lookup before appending this batch's responses, which are already available.
        stored_responses = store.lookup(SEEN_RESPONSES, link_counts, ["response_id"])
        new_responses = store.append(SEEN_RESPONSES, batch.filter(~is_link))
        pending_links = store.lookup(SEEN_LINKS, new_responses, ["response_id"])

        duplicate_links = store.lookup(SEEN_LINKS, link_counts, link_key).filter(
            F.col("is_first") == 1
        )
        flagged_links = link_counts.join(
            duplicate_links.selectExpr(*link_key, "0 AS is_first"), link_key, "left"
        )
        new_links = store.append(SEEN_LINKS, flagged_links.fillna({"is_first": 1}))
        candidate_responses = stored_responses.union(new_responses)

        matched_links = new_links.join(candidate_responses, "response_id").unionByName(
            pending_links.join(new_responses, "response_id")
        )
        deltas = materialize(
            report.aggregate_cells(matched_links, responses=F.col("is_first"))
        )
        reportable_deltas = report.filter_reportable_cells(
            deltas, tables.for_surveys_of(deltas)
        )
        merge_totals(store, CELL_TOTALS, reportable_deltas)

    responses = _read_response_stream(
        spark, source_dir, pace, *_SURVEY_SEGMENT_KEY
    ).select(*SEEN_RESPONSES.columns)
    links = drop_null_rows(
        get_response_links(
            stream_table(spark, source_dir, "filterships", pace.files_per_batch)
        ),
        *link_key,
    )
    run_append_stream(
        responses.unionByName(links, allowMissingColumns=True),
        store,
        process_batch,
        pace,
    )
    return store.read(CELL_TOTALS)
