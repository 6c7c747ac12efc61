"""Two-way fixed effects by least squares: value = item effect + period effect.

Given the item effects, each period effect is a mean. That leaves one equation per item, solved with
matrix-free conjugate gradient: each iteration is one pass over the sparse cells, and the driver
holds only vectors with one entry per item. Well-connected data converges in about twenty
iterations; a simple chain of items and periods needs one iteration per link.
"""

import json
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    expr,
    from_json,
    inline,
    lit,
    struct,
)

from starload.operators.components import group_by_shared_values
from starload.operators.joins import lookup_join
from starload.operators.ordering import number_rows
from starload.scratch import materialise

# The solver stops once every item's mean residual is within this tolerance.
_TOLERANCE = 1e-12


def fit_period_effects(cells: DataFrame, base: int) -> DataFrame:
    """Fit the `effect` of each `period` connected by shared items to `base`, whose effect is 0.

    `cells` has one row per observed (`item`, `period`) pair, with the observation count in `rows`
    and the sum of their values in `total`.
    """
    items = _connected_items(cells, base)
    periods = materialise(
        lookup_join(cells, items, ["item"], "inner")
        .groupBy("period")
        .agg(
            F.sum("rows").alias("period_rows"),
            (F.sum("total") / F.sum("rows")).alias("mean_value"),
            collect_list(struct("position", "rows", "total")).alias("cells"),
        )
    )
    counts, rhs = _sum_per_item(periods, col("rows"), expr("total - rows * mean_value"))

    def matvec(effects: np.ndarray) -> np.ndarray:
        with_mean = periods.withColumn("mean_effect", _mean_effect(effects))
        item_effect = _array_literal(effects)[col("position")]
        return _sum_per_item(
            with_mean, col("rows") * (item_effect - col("mean_effect"))
        )[0]

    level = col("mean_value") - _mean_effect(
        _solve_conjugate_gradient(matvec, rhs, counts)
    )
    (base_level,) = periods.filter(col("period") == base).select(level).first() or (
        0.0,
    )
    return periods.select("period", (level - base_level).alias("effect"))


def _connected_items(cells: DataFrame, base: int) -> DataFrame:
    """Return each `item` in the base period's connected component, with a zero-based `position`."""
    groups = materialise(group_by_shared_values(cells, "item", "period"))
    base_item = groups.join(cells.filter(col("period") == base), "item", "semi").first()
    connected = groups.filter(col("group_id") == lit(base_item and base_item.group_id))
    numbered = number_rows(connected.select("item"), ["item"], "position", start=0)
    return numbered.withColumn("position", col("position").cast("int"))


def _array_literal(values: np.ndarray) -> Column:
    # Serialise to JSON so the whole array reaches the JVM in a single call.
    return from_json(lit(json.dumps(values.tolist())), "array<double>")


def _mean_effect(effects: np.ndarray) -> Column:
    """Return a period's mean item effect, weighted by row count."""
    vector = _array_literal(effects)
    total = aggregate(
        "cells", lit(0.0), lambda acc, c: acc + c.rows * vector[c.position]
    )
    return total / col("period_rows")


def _sum_per_item(periods: DataFrame, *terms: Column) -> list[np.ndarray]:
    """Sum each term over each item's cells, returning one array per term in `position` order."""
    sums = (
        periods.select("*", inline("cells")).groupBy("position").agg(*map(F.sum, terms))
    )
    return [
        column.to_numpy() for column in sums.toArrow().sort_by("position").columns[1:]
    ]


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Solve `matvec(x) = rhs`, using `weights` as a diagonal preconditioner.

    Effects are identified only up to a constant, so the highest-weight item's effect is fixed at 0.
    """
    scale = 1 / weights
    scale[np.argsort(weights)[-1:]] = 0
    solution, residual = np.zeros(len(rhs)), rhs
    direction = scale * residual
    while np.abs(scale * residual).max(initial=0) > _TOLERANCE:
        rho = residual @ (scale * residual)
        product = matvec(direction)
        step = rho / (direction @ product)
        solution = solution + step * direction
        residual = residual - step * product
        direction = scale * residual + residual @ (scale * residual) / rho * direction
    return solution
