"""Alternating least squares (ALS): solve one side's factors with the other side fixed.

An id's normal equations are sums over its cells. A single step is a join and an aggregation; full
training first partitions the cells into blocks, so that each step shuffles only factor vectors.
``pyspark.ml`` is not used because it keeps all ratings of an id in one task, duplicates included,
initializes based on the block count, and supports neither warm starts nor per-iteration metrics.
"""

from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, expr, isnull

from shelfwise.functions.vectors import seeded_vector
from shelfwise.operators.factor_blocks import FactorBlocks, MetricFn, SolveFn, in_blocks
from shelfwise.operators.factor_model import AlsSettings, FactorModel
from shelfwise.operators.matrix import (
    CELL_KEYS,
    ITEMS,
    USERS,
    Axis,
    explode_axes,
    union_axes,
)
from shelfwise.storage.scratch import IterationCheckpointer, materialize

_ITERATIONS_PER_PLAN = 2


def refit(
    cells: DataFrame, fixed_vectors: DataFrame, axis: Axis, settings: AlsSettings
) -> DataFrame:
    """Solve for the ``vector`` of each id on an axis, given the other axis' ``fixed_vectors``.

    Cells whose id on the other axis has no vector are ignored.
    """
    fixed_vectors = fixed_vectors.select(axis.across, "vector")
    n_factors = settings.n_factors
    upper_terms = (f"weight * v{i} * v{j}" for i, j in zip(*np.triu_indices(n_factors)))
    sums = _sum_terms(*upper_terms, *(f"target * v{i}" for i in range(n_factors)), "n")
    solve = _build_solver(
        settings,
        _compute_gram_matrix(fixed_vectors, n_factors) if settings.implicit else 0.0,
    )
    joined = (
        _with_weights(cells, settings)
        .join(fixed_vectors, axis.across)
        .selectExpr("*", *_factor_expressions(n_factors))
    )
    return joined.groupBy(axis.id).agg(_solve_normal_equations(sums, solve, n_factors))


def initialize_vectors(
    cells: DataFrame, axis: Axis, settings: AlsSettings
) -> DataFrame:
    """Return a seeded random ``vector`` for each id on an axis."""
    vector = seeded_vector(axis.id, settings.n_factors, settings.seed)
    return cells.select(axis.id).distinct().withColumn("vector", vector)


def train_als(cells: DataFrame, settings: AlsSettings) -> FactorModel:
    """Train a model by alternately solving for the book and user factors.

    Intermediate vectors that are read only once are checkpointed just to truncate the query plan,
    and are deleted soon after.
    """
    checkpointer = IterationCheckpointer()
    with in_blocks(_with_weights(cells, settings), settings.n_factors) as (
        users,
        items,
    ):
        initial_vectors = users.seeded(settings.seed)
        final_vectors = {}
        messages, solve = users.send(initial_vectors), _build_opposite_axis_solver(
            users, initial_vectors, settings
        )
        for iteration in range(1, settings.iterations + 1):
            is_last = iteration == settings.iterations
            checkpoint_due = iteration % _ITERATIONS_PER_PLAN == 0
            for side in (items, users):
                # An implicit-feedback step reads the other side's vectors twice.
                if is_last or settings.implicit or (checkpoint_due and side is users):
                    factors = checkpointer.advance(side.refit(messages, solve))
                    messages, solve = side.send(factors), _build_opposite_axis_solver(
                        side, factors, settings
                    )
                    if is_last:
                        final_vectors[side.axis] = materialize(side.vectors(factors))
                else:
                    messages = side.refit_and_send(messages, solve)
    return FactorModel(final_vectors[USERS], final_vectors[ITEMS], settings)


def trace_training_metrics(
    cells: DataFrame, is_train: Column, settings: AlsSettings, metric_fn: MetricFn
) -> Iterator[DataFrame]:
    """Fit the training cells, yielding partial metric ``sums`` over all cells per iteration.

    Every id needs a training cell. ``metric_fn`` receives ``is_train``, ``count``, ``total`` and
    ``squares`` for a batch of cells, followed by their user vectors and their book vectors.
    """
    metric_cols = (
        is_train.alias("is_train"),
        col("n").alias("count"),
        "total",
        "squares",
    )
    masked_cols = {
        name: expr(f"if(is_train, {name}, 0)") for name in ("n", "weight", "target")
    }
    weighted = _with_weights(cells, settings, *metric_cols).withColumns(masked_cols)
    checkpointer = IterationCheckpointer()
    with in_blocks(weighted, settings.n_factors) as (users, items):
        factors = users.seeded(settings.seed)
        for _ in range(settings.iterations):
            messages, solve = users.send(factors), _build_opposite_axis_solver(
                users, factors, settings
            )
            if settings.implicit:
                factors = checkpointer.advance(items.refit(messages, solve))
                messages, solve = items.send(factors), _build_opposite_axis_solver(
                    items, factors, settings
                )
            else:
                messages = items.refit_and_send(messages, solve)
            checkpoint = checkpointer.advance(
                users.refit_and_sum(messages, solve, metric_fn)
            )
            factors = checkpoint.where(isnull("sums")).drop("sums")
            yield materialize(checkpoint.select("sums").dropna())


def refit_changed(
    load_model: Callable[[DataFrame], FactorModel],
    cells: Mapping[Axis, DataFrame],
    changed_cells: DataFrame,
    sweeps: int = 2,
) -> DataFrame:
    """Warm-start from a saved model and refit only the users and books in ``changed_cells``.

    ``cells`` holds all current ratings of these users and of these books. ``load_model`` returns
    the subset of the model covering each ``id`` in a table. Returns ``axis``, ``id`` and the new
    ``vector``, which is null for ids with no remaining ratings. New books are randomly initialized.
    """
    cells_by_axis = {axis: materialize(cells[axis]) for axis in (USERS, ITEMS)}
    model = load_model(
        explode_axes(cells_by_axis[USERS].unionByName(cells_by_axis[ITEMS])).distinct()
    )
    settings = model.settings
    if settings.implicit or sweeps < 1:
        raise ValueError("refitting takes an explicit model and at least one sweep")
    new_item_cells = cells_by_axis[ITEMS].join(model.items, "item_id", "left_anti")
    initial = {
        USERS: model.vectors(USERS),
        ITEMS: model.vectors(ITEMS).unionByName(
            initialize_vectors(new_item_cells, ITEMS, settings)
        ),
    }
    current, updated = dict(initial), {}
    for axis, fixed_axis in [(USERS, ITEMS), (ITEMS, USERS)] * sweeps:
        updated[axis] = materialize(
            refit(cells_by_axis[axis], current[fixed_axis], axis, settings)
        )
        current[axis] = (
            initial[axis].join(updated[axis], axis.id, "left_anti").union(updated[axis])
        )
    changed_ids = explode_axes(changed_cells).distinct()
    return changed_ids.join(
        union_axes(updated[USERS], updated[ITEMS]), ["axis", "id"], "left"
    )


def _with_weights(
    cells: DataFrame, settings: AlsSettings, *extra_cols: Column | str
) -> DataFrame:
    """Select each cell's ``n`` and its ``weight`` and ``target`` in the normal equations."""
    weight, target = "n", "total"
    if settings.implicit:
        weight = f"{settings.confidence}d * n"
        target = f"{1 + settings.confidence}d * n"
    terms = f"coalesce({weight}, 0) AS weight", f"coalesce({target}, 0d) AS target"
    return cells.select(*CELL_KEYS, "n", *map(expr, terms), *extra_cols)


def _factor_expressions(n_factors: int) -> list[str]:
    # Values are never null; coalesce marks them non-nullable so codegen skips per-term null checks.
    return [f"coalesce(double(vector[{i}]), 0d) AS v{i}" for i in range(n_factors)]


def _compute_gram_matrix(fixed_vectors: DataFrame, n_factors: int) -> list[float]:
    """Compute the Gram matrix term for unobserved cells (Hu, Koren and Volinsky, ICDM 2008)."""
    sums = _sum_terms(*(f"v{i} * v{j}" for i, j in zip(*np.triu_indices(n_factors))))
    return [
        value or 0.0
        for value in fixed_vectors.selectExpr(*_factor_expressions(n_factors))
        .agg(sums)
        .first()[0]
    ]


def _build_opposite_axis_solver(
    side: FactorBlocks, factors: DataFrame, settings: AlsSettings
) -> SolveFn:
    """Build the solver for the opposite axis from the packed vectors of ``side``."""
    if not settings.implicit:
        return _build_solver(settings)
    return _build_solver(
        settings,
        _compute_gram_matrix(side.unnamed_vectors(factors), settings.n_factors),
    )


def _build_solver(
    settings: AlsSettings, gram_matrix: float | list[float] = 0.0
) -> SolveFn:
    """Build a batch solver for rows holding an upper triangle, a right-hand side and a count."""
    n_factors = settings.n_factors
    penalty = settings.penalty
    row_idx, col_idx = np.triu_indices(n_factors)

    def solve(equations: np.ndarray) -> np.ndarray:
        upper_triangles, rhs, n = np.split(equations, [len(row_idx), -1], axis=1)
        lhs = np.empty((len(equations), n_factors, n_factors))
        lhs[:, row_idx, col_idx] = lhs[:, col_idx, row_idx] = (
            upper_triangles + gram_matrix
        )
        lhs += penalty * np.maximum(n, 1)[:, :, None] * np.eye(n_factors)
        return np.linalg.solve(lhs, rhs[:, :, None])[:, :, 0].astype(np.float32)

    return solve


def _solve_normal_equations(sums: Column, solve: SolveFn, n_factors: int) -> Column:
    """Return the ``vector`` that solves an array of aggregated normal equations."""

    @arrow_udf("array<float>")
    def solve_batch(equations: pa.Array) -> pa.Array:
        vectors = solve(
            equations.flatten()
            .to_numpy()
            .reshape(-1, (n_factors + 1) * (n_factors + 2) // 2)
        )
        return pa.ListArray.from_arrays(
            np.arange(0, vectors.size + 1, n_factors), vectors.ravel()
        )

    return solve_batch(sums).alias("vector")


def _sum_terms(*terms: str) -> Column:
    """Sum each term and return the results as one array column."""
    sums = ", ".join(f"sum({term})" for term in terms)
    return expr(f"array({sums})")
