"""Column expressions for sums, rates and scores."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return F.coalesce(F.sum(value), F.lit(0))


def totals(*col_names: str) -> list[Column]:
    """Roll up the given partial-sum columns, preserving their names."""
    return [total(name).alias(name) for name in col_names]


def fill_nulls_with_zero(*col_names: str) -> dict[str, Column]:
    """Build a ``withColumns`` mapping that replaces nulls with 0, e.g. after an outer join."""
    return {name: F.coalesce(name, F.lit(0)) for name in col_names}


def exact_sum(value: Column) -> Column:
    """Sum finite doubles as decimals, so partial sums can be combined without rounding error."""
    return total(value.cast("decimal(38, 18)"))


def deterministic_sum(value: Column) -> Column:
    """Sum finite doubles with a bit-identical result regardless of row order."""
    return exact_sum(value).cast("double")


def participation_rate() -> Column:
    """Return ``n_submitted / n_responses``, or null if there are no responses."""
    return F.try_divide("n_submitted", "n_responses").alias("participation_rate")


def score() -> Column:
    """Return the mean valid answer, ``rating_sum / n_answers``, or null if there are no answers."""
    return F.try_divide("rating_sum", "n_answers").alias("score")


def float_divide(dividend: Column, divisor: Column) -> Column:
    """Divide by a count, returning null for 0/0 and signed infinity for any other x/0."""
    return F.when(divisor != 0, dividend / divisor).when(
        dividend != 0, dividend * math.inf
    )


def sample_variance(count: Column, value_sum: Column, square_sum: Column) -> Column:
    """Compute the sample variance of integers from exact moments, or null if ``count`` < 2.

    The numerator uses decimal arithmetic, so identical values give exactly 0 at any count.
    """
    n, s, sum_sq = (
        moment.cast("decimal(19, 0)") for moment in (count, value_sum, square_sum)
    )
    return F.when(count > 1, (n * sum_sq - s * s).cast("double") / count / (count - 1))


def snap_to_zero(value: Column, tolerance: float = 1e-9) -> Column:
    """Replace values within ``tolerance`` of zero with 0 to suppress floating-point error."""
    return F.when(F.abs(value) <= tolerance, 0.0).otherwise(value)


def clamp(value: Column, low: float, high: float) -> Column:
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))
