"""Weighted PageRank on the item co-occurrence graph.

With weights W and weighted degrees D, the scores are proportional to D y, where
(D - damping W) y = 1, and to 1 for isolated items. The system is symmetric, so the conjugate
gradient method solves it in far fewer passes than power iteration. Its inverse has no negative
entries, so if every residual is below e, every score's relative error is bounded by e.
"""

import logging
import math

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr, lit

from orderflow.operators.baskets import Baskets, PairCountMatrix, weighted_degrees
from orderflow.session import is_broadcastable
from orderflow.sources.scratch import materialize, release

MAX_STEPS = 500

log = logging.getLogger(__name__)


def page_rank(
    baskets: Baskets, damping: float = 0.85, tolerance: float = 1e-4
) -> DataFrame:
    """Compute each item's `score` within the relative `tolerance`. Edge weights are basket co-occurrence counts."""
    if not 0 <= damping < 1:
        raise ValueError(f"The damping must be at least 0 and below 1, not {damping}")
    items = materialize(weighted_degrees(baskets), "degrees")
    visits = _solve(items.filter("degree > 0"), baskets, damping, tolerance).selectExpr(
        "item", "degree * y AS visits"
    )
    visits = visits.unionByName(
        items.filter("degree = 0").selectExpr("item", "1D AS visits")
    )
    return visits.select(
        "item", (col("visits") / visits.agg(F.sum("visits")).scalar()).alias("score")
    )


def _solve(
    items: DataFrame, baskets: Baskets, damping: float, tolerance: float
) -> DataFrame:
    """Solve the linear system and add the solution to `items` as column `y`.

    The initial guess is the constant that makes the residuals sum to 0, which every iteration preserves.
    Each iteration yields a weighted RMS residual at no extra cost. This is a lower bound on the maximum
    residual, so the maximum is computed only once the RMS is within the tolerance.
    """
    mean_degree, weight = items.agg(avg("degree"), F.sum(1 / col("degree"))).first()
    if mean_degree is None:
        return items.withColumn("y", lit(0.0))
    residual = 1 - col("degree") / mean_degree
    initial = {
        "y": lit(1 / (1 - damping) / mean_degree),
        "residual": residual,
        "direction": residual / col("degree"),
    }
    matrix = PairCountMatrix(baskets, small_vectors=is_broadcastable(items))
    state = items.withColumns(initial)
    checkpoints = []
    norm = 0.0
    for step in range(1, MAX_STEPS + 1):
        if (
            math.sqrt(norm / weight) <= tolerance
            and state.agg(F.max(F.abs("residual"))).first()[0] <= tolerance
        ):
            release(matrix.members)
            return state
        state, checkpoint, norm = _conjugate_gradient_step(state, matrix, damping)
        log.info(
            "PageRank has a typical residual of %.1e after %d steps",
            math.sqrt(norm / weight),
            step,
        )
        release(*checkpoints)
        checkpoints = [checkpoint]
    raise RuntimeError(f"PageRank is not within {tolerance} after {MAX_STEPS} steps")


def _conjugate_gradient_step(
    state: DataFrame, matrix: PairCountMatrix, damping: float
) -> tuple[DataFrame, DataFrame, float]:
    """Run one conjugate gradient iteration, preconditioned by the degrees.

    Returns the next state, its backing table, and its sum of residual^2 / degree.
    Inner products are collected as observed metrics during the write.
    """
    inner_products = Observation()
    checkpoint = materialize(
        state.join(matrix.times(state.selectExpr("item", "direction AS value")), "item")
        .withColumn("image", expr("degree * direction") - damping * col("total"))
        .observe(
            inner_products,
            expr("sum(residual * residual / degree) AS norm"),
            expr("sum(direction * image) AS curvature"),
            expr("sum(image * image / degree) AS image_norm"),
        ),
        "page-rank",
    )
    alpha = inner_products.get["norm"] / inner_products.get["curvature"]
    beta = (
        alpha * inner_products.get["image_norm"] / inner_products.get["curvature"] - 1
    )
    residual = col("residual") - alpha * col("image")
    updates = {
        "y": col("y") + alpha * col("direction"),
        "residual": residual,
        "direction": residual / col("degree") + beta * col("direction"),
    }
    return (
        checkpoint.withColumns(updates).select(state.columns),
        checkpoint,
        max(beta, 0.0) * inner_products.get["norm"],
    )
