"""Ridge regression on indicator terms, one model per tenant.

MLlib fits one model at a time and cannot leave per-tenant intercepts unpenalized in a joint model.
This module solves the normal equations by conjugate gradient, directly on the sparse design matrix.
All tenants iterate together through joins and aggregations. Each drops out once it has converged,
so the extra iterations needed by a few large tenants add no cost for the others.

Every iteration scans the design matrix, so a block Jacobi preconditioner is used to reduce their
number. Only these bounded diagonal blocks of the normal matrix are ever formed. A tenant whose
terms fit in one block effectively converges in one iteration, regardless of its answer count.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.keys import ORG
from tallyhouse.lookups import build_key_filter
from tallyhouse.scratch import IterationState, materialize, write_and_reload
from tallyhouse.skew import skew_join

# Convergence threshold on the gradient norm. Each effect is accurate to roughly the same tolerance.
TOLERANCE = 1e-5
MAX_STEPS = 5_000
# Approximate limits on the terms per block and the groups a task multiplies at a time.
BLOCK_TERMS, SLICE_GROUPS = 256, 4096
MIN_BLOCK_TERMS = 16
# Relative increase of a block's diagonal that keeps it invertible. It does not alter the solution.
DAMPING = 1e-12

_TERM = [ORG, "kind", "id"]
_BLOCK = [ORG, "block"]
_SLOT = [*_BLOCK, "slot"]


def make_term(kind: str, term_id: Column) -> Column:
    return F.struct(F.lit(kind).alias("kind"), term_id.cast("bigint").alias("id"))


def fit_effects(groups: DataFrame, penalties: Mapping[str, float]) -> DataFrame:
    """Fit the model and return ``effect`` and ``n_answers`` per tenant, ``kind`` and ``id``.

    Each row of ``groups`` aggregates ``n_answers`` observations that sum to ``value_sum``. Each
    observation is modelled as the sum of the effects of the row's ``terms``. The fit minimizes the
    squared error plus an L2 penalty on each effect, weighted by the penalty for its kind.
    """
    design_store, solver_store, inverse_store = (
        IterationState(groups.sparkSession) for _ in range(3)
    )
    design = design_store.advance(
        groups.withColumn("group", F.monotonically_increasing_id()).select(
            ORG,
            "group",
            "n_answers",
            F.col("value_sum").cast("double"),
            F.inline("terms"),
        )
    )
    penalty_map = F.create_map(
        [F.lit(item) for pair in penalties.items() for item in pair]
    )
    terms = write_and_reload(
        _assign_blocks(
            design.groupBy(_TERM)
            .agg(
                F.sum("n_answers").alias("n_answers"),
                F.sum("value_sum").alias("residual"),
                F.count("*").alias("n_groups"),
            )
            .withColumn("penalty", penalty_map[F.col("kind")].cast("double"))
        )
    )
    inverses = inverse_store.advance(_invert_blocks(design, terms))
    initial_values = {"effect": F.lit(0.0), "active": F.lit(True)}
    initial_state = _apply_preconditioner(
        terms.drop("n_slices"), inverses, direction="residual"
    )
    state = solver_store.advance(initial_state.withColumns(initial_values))
    n_design_terms = terms.count()
    output_cols = [*_TERM, "n_answers", "effect"]
    converged_dfs = []
    for _ in range(MAX_STEPS):
        updated = _step(_with_image(state.filter("active"), design), inverses)
        state = solver_store.advance(updated.unionByName(state.filter("NOT active")))
        n_active = state.filter("active").count()
        if not n_active:
            return reduce(DataFrame.union, converged_dfs, state.select(output_cols))
        if 2 * n_active <= n_design_terms:
            converged_dfs.append(
                write_and_reload(state.filter("NOT active").select(output_cols))
            )
            state = state.filter("active")
            n_design_terms = n_active
            filter_active = build_key_filter(state.select(ORG).distinct(), [ORG])
            design = design_store.advance(filter_active(design))
            inverses = inverse_store.advance(filter_active(inverses))
    raise ArithmeticError("The fit did not converge")


def _with_image(state: DataFrame, design: DataFrame) -> DataFrame:
    """Add ``image``, the product of the normal matrix and the search ``direction``."""
    products = (
        skew_join(design, state.select(*_TERM, "direction"), _TERM)
        .groupBy(ORG, "group")
        .agg(
            F.expr("sum(n_answers * direction) AS product"),
            F.collect_list(F.struct("kind", "id")).alias("terms"),
        )
        .select(ORG, "product", F.inline("terms"))
    )
    passthrough_aggs = [
        F.max(name).alias(name) for name in state.columns if name not in _TERM
    ]
    return (
        state.unionByName(products, allowMissingColumns=True)
        .groupBy(_TERM)
        .agg(
            *passthrough_aggs,
            F.expr("sum(product) + max(penalty * direction) AS image"),
        )
    )


def _step(state: DataFrame, inverses: DataFrame) -> DataFrame:
    """Run one preconditioned conjugate gradient iteration for each unconverged tenant."""
    precond_cols = {"pull": "residual", "push": "image"}
    preconditioned = materialize(
        _apply_preconditioner(state.drop("active"), inverses, **precond_cols)
    )
    residual, direction, image, precond_residual, precond_image = map(
        F.col, ["residual", "direction", "image", *precond_cols]
    )
    # Expand the next rho (r^T M^-1 r) algebraically so one aggregation yields both alpha and beta.
    is_active = F.sum(residual * residual) > TOLERANCE**2
    rho = F.sum(residual * precond_residual)
    alpha = F.zeroifnull(F.when(is_active, F.try_divide(rho, F.sum(direction * image))))
    rho_decrease = 2 * alpha * F.sum(residual * precond_image) - alpha**2 * F.sum(
        image * precond_image
    )
    beta = F.zeroifnull(F.try_divide(rho - rho_decrease, rho))
    scalars = preconditioned.groupBy(ORG).agg(alpha.alias("step"), beta.alias("keep"))
    updates = {
        "effect": F.col("effect") + F.col("step") * direction,
        "residual": residual - F.col("step") * image,
        "direction": precond_residual
        - F.col("step") * precond_image
        + F.col("keep") * direction,
    }
    updated = skew_join(preconditioned, scalars, [ORG]).withColumns(updates)
    active_flags = updated.groupBy(ORG).agg(is_active.alias("active"))
    return skew_join(updated, active_flags, [ORG]).select(state.drop("image").columns)


def _assign_blocks(terms: DataFrame) -> DataFrame:
    """Hash-partition each tenant's terms into blocks of up to roughly ``BLOCK_TERMS``.

    ``slot`` is a term's index within its block. The more blocks a tenant has, the less of its
    matrix they cover, yet every iteration must read all their inverses. The block size therefore
    shrinks as the block count grows, down to ``MIN_BLOCK_TERMS``.
    """
    min_blocks, max_blocks = (
        F.ceil(F.count("*") / size) for size in (BLOCK_TERMS, MIN_BLOCK_TERMS)
    )
    n_blocks = F.greatest(
        min_blocks, F.least(F.ceil(min_blocks * min_blocks / 2), max_blocks)
    )
    block_counts = terms.groupBy(ORG).agg(n_blocks.alias("n_blocks"))
    n_block_entries = F.sum("n_groups").over(Window.partitionBy(_BLOCK))
    return (
        skew_join(terms, block_counts, [ORG])
        .withColumn("block", F.pmod(F.xxhash64("kind", "id"), F.col("n_blocks")))
        .withColumn(
            "slot", F.row_number().over(Window.partitionBy(_BLOCK).orderBy(_TERM)) - 1
        )
        .withColumn("n_slices", F.ceil(n_block_entries / SLICE_GROUPS))
        .drop("n_blocks", "n_groups")
    )


def _invert_blocks(design: DataFrame, terms: DataFrame) -> DataFrame:
    """Invert each diagonal block of the normal matrix, returning one ``inverse`` row per slot."""

    def repeat_block_key(table: pa.Table, n_rows: int) -> dict[str, pa.Array]:
        return {name: pa.repeat(table[name][0], n_rows) for name in _BLOCK}

    def compute_gram_entries(table: pa.Table) -> pa.Table:
        groups, row_idx = np.unique(table["group"].to_numpy(), return_inverse=True)
        slots, col_idx = np.unique(table["slot"].to_numpy(), return_inverse=True)
        weighted = np.zeros((len(groups), len(slots)))
        weighted[row_idx, col_idx] = np.sqrt(table["n_answers"].to_numpy())
        gram = weighted.T @ weighted
        left, right = np.nonzero(gram)
        entries = {
            "slot": slots[left],
            "other": slots[right],
            "weight": gram[left, right],
        }
        return pa.table(repeat_block_key(table, len(left)) | entries)

    def invert_block(entries: pa.Table) -> pa.Table:
        row_idx, col_idx, weight = (
            entries[name].to_numpy() for name in ("slot", "other", "weight")
        )
        slots = np.arange(row_idx.max() + 1, dtype=np.int32)
        matrix = np.zeros((len(slots), len(slots)))
        matrix[row_idx, col_idx] = weight * (1 + DAMPING * (row_idx == col_idx))
        inverse_rows = {"slot": slots, "inverse": list(np.linalg.inv(matrix))}
        return pa.table(repeat_block_key(entries, len(slots)) | inverse_rows)

    key_schema = f"{ORG} bigint, block bigint, slot int"
    return (
        skew_join(design, terms.select(*_TERM, "block", "slot", "n_slices"), _TERM)
        .selectExpr(
            *_SLOT, "`group`", "n_answers", "pmod(xxhash64(`group`), n_slices) AS slice"
        )
        .groupBy(*_BLOCK, "slice")
        .applyInArrow(compute_gram_entries, f"{key_schema}, other int, weight double")
        .union(terms.select(*_SLOT, "slot", "penalty"))
        .groupBy(*_SLOT, "other")
        .agg(F.sum("weight").alias("weight"))
        .groupBy(_BLOCK)
        .applyInArrow(invert_block, f"{key_schema}, inverse array<double>")
    )


def _apply_preconditioner(
    df: DataFrame, inverses: DataFrame, **columns: str
) -> DataFrame:
    """Multiply columns by the preconditioner, shuffling the inverses only once.

    ``columns`` maps each output column name to its input column.
    """
    sorted_rows = F.sort_array(F.collect_list(F.struct("slot", "inverse")))
    matrices = inverses.groupBy(_BLOCK).agg(sorted_rows["inverse"].alias("inverse"))
    unbounded_frame = (Window.unboundedPreceding, Window.unboundedFollowing)
    block_window = (
        Window.partitionBy(_BLOCK).orderBy("slot").rowsBetween(*unbounded_frame)
    )

    def precondition(name: str) -> Column:
        products = F.zip_with(
            "inverse", F.collect_list(name).over(block_window), lambda a, b: a * b
        )
        return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)

    return (
        df.join(matrices, _BLOCK)
        .withColumn("inverse", F.col("inverse")[F.col("slot")])
        .withColumns(
            {
                output_col: precondition(input_col)
                for output_col, input_col in columns.items()
            }
        )
        .drop("inverse")
    )
