"""Helpers for vector columns."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(vector: Column) -> Column:
    """Return whether the vector is non-empty and all of its elements are finite. Never null."""
    all_finite = F.forall(vector, lambda x: F.abs(x.cast("double")) < math.inf)
    return F.coalesce(all_finite & (F.size(vector) > 0), F.lit(False))


def as_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length vectors to a matrix with one row per vector."""
    return pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1)
