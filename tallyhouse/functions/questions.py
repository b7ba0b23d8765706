"""Question types and their allowed answers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Question types as stored by the survey application, and their display labels in reports.
SCALE = "Question::ScaleQuestion"
BOOLEAN = "Question::BooleanQuestion"
TEXT = "Question::TextQuestion"
TYPE_LABELS = {SCALE: "Scale", BOOLEAN: "Yes/No", TEXT: "Text"}

# Allowed answers per numeric type, and the bucket names for missing and all other answers.
SCALE_ANSWERS = range(1, 11)
BOOLEAN_ANSWERS = range(0, 2)
ALLOWED_ANSWERS = {SCALE: SCALE_ANSWERS, BOOLEAN: BOOLEAN_ANSWERS}
NO_ANSWER_BUCKET = "nan"
OTHER_ANSWER_BUCKET = "other"


def is_scale() -> Column:
    return F.col("question_type") == SCALE


def is_numeric() -> Column:
    return F.col("question_type").isin(*ALLOWED_ANSWERS)


def type_label() -> Column:
    """Return the display label for ``question_type``, or null unless it exactly matches a type."""
    label_map = F.create_map(
        [F.lit(text) for pair in TYPE_LABELS.items() for text in pair]
    )
    return F.try_element_at(label_map, "question_type").alias("type_label")


def answer_in_range() -> Column:
    """Check whether ``answer`` is in the allowed range for ``question_type``.

    Returns null if the answer is null or the question type is not numeric.
    """
    range_checks = [
        F.when(
            F.col("question_type") == qtype,
            F.col("answer").between(allowed[0], allowed[-1]),
        )
        for qtype, allowed in ALLOWED_ANSWERS.items()
    ]
    return F.coalesce(*range_checks)


def answer_bucket() -> Column:
    """Return ``answer`` as a string if it is allowed, otherwise the no-answer or other bucket."""
    return (
        F.when(F.col("answer").isNull(), NO_ANSWER_BUCKET)
        .when(answer_in_range(), F.col("answer").cast("string"))
        .otherwise(OTHER_ANSWER_BUCKET)
        .alias("bucket")
    )


def valid_rating() -> Column:
    """Return ``answer`` if it was submitted and is within the scale range, otherwise null.

    The result only counts as a *valid answer* if its survey asks a scale question, which is not
    checked here.
    """
    in_range = F.col("answer").between(SCALE_ANSWERS[0], SCALE_ANSWERS[-1])
    return F.when((F.col("submitted") == 1) & in_range, F.col("answer"))
