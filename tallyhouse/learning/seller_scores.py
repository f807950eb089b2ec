"""Attribution of order review scores to individual sellers, accounting for multi-seller orders."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bool_or, col, count, count_if, lit, sqrt

from tallyhouse.functions.stats import safe_divide
from tallyhouse.operators.joins import lookup_join
from tallyhouse.sources.scratch import (
    checkpoint,
    new_scratch_path,
    materialize_to_parquet,
)


def attribute_scores(
    order_sellers: DataFrame,
    outcomes: DataFrame,
    prior_orders: float = 10.0,
    tolerance: float = 1e-7,
) -> DataFrame:
    """Return each seller's ``reviewed_orders`` and an ``adjusted_score`` accurate to within ``tolerance``.

    An order's score is modelled as the mean of its sellers' scores and fitted by ridge regression. The penalty shrinks
    each seller toward the global mean with the weight of ``prior_orders`` single-seller orders. Sellers with no shared
    orders have a closed-form solution, so only multi-seller orders go through the iterative solver.
    """
    order_shares = order_sellers.groupBy("order_id").agg((1 / count("*")).alias("part"))
    reviewed = outcomes.filter(col("review_score").isNotNull()).join(
        order_shares, "order_id"
    )
    edges = lookup_join(order_sellers, reviewed, "order_id", "inner")
    edges = checkpoint(edges.select("order_id", "seller_id", "part", "review_score"))

    share = col("part")
    sellers = checkpoint(
        edges.groupBy("seller_id").agg(
            count("*").alias("reviewed_orders"),
            F.sum(share).alias("weight"),
            F.sum(share * col("review_score")).alias("points"),
            (prior_orders + count_if(share == 1)).alias("own_pull"),
            (prior_orders + F.sum(share * share)).alias("diagonal"),
            bool_or(share < 1).alias("shares"),
        )
    )
    global_mean = (
        sellers.agg(safe_divide(F.sum("points"), F.sum("weight"))).first()[0] or 0.0
    )
    sellers = sellers.withColumn(
        "residual", col("points") - global_mean * col("weight")
    )
    independent_sellers = sellers.filter(~col("shares")).withColumn(
        "offset", col("residual") / col("diagonal")
    )
    coupled_sellers = _solve_conjugate_gradient(
        sellers.filter("shares"),
        checkpoint(edges.filter(share < 1)),
        tolerance * prior_orders,
    )
    output_cols = [
        "seller_id",
        "reviewed_orders",
        (global_mean + col("offset")).alias("adjusted_score"),
    ]
    return independent_sellers.select(*output_cols).unionByName(
        coupled_sellers.select(*output_cols)
    )


def _solve_conjugate_gradient(
    sellers: DataFrame, edges: DataFrame, max_residual: float, max_steps: int = 1000
) -> DataFrame:
    """Solve for each seller's ``offset`` from the mean using conjugate gradients with a Jacobi preconditioner.

    Uses the Chronopoulos and Gear (1989) recurrences, which need one aggregation per iteration instead of two.
    """
    scaled = col("residual") / col("diagonal")
    state = sellers.withColumns(
        dict.fromkeys(("offset", "direction", "direction_image"), lit(0.0))
    )
    prev_gamma, prev_alpha = math.inf, 1.0
    scratch_dir = new_scratch_path(sellers.sparkSession, "seller_scores")
    for iteration in range(max_steps):
        state = materialize_to_parquet(
            _apply_normal_matrix(state.withColumn("scaled", scaled), edges),
            f"{scratch_dir}/{iteration}",
        )
        gamma, delta, residual_norm = state.agg(
            F.sum(scaled * col("residual")),
            F.sum(scaled * col("image")),
            sqrt(F.sum(col("residual") ** 2)),
        ).first()
        if residual_norm is None or residual_norm <= max_residual:
            return state
        beta = gamma / prev_gamma
        alpha = gamma / (delta - beta * gamma / prev_alpha)
        state = state.withColumns(
            {
                "direction": scaled + beta * col("direction"),
                "direction_image": col("image") + beta * col("direction_image"),
            }
        ).withColumns(
            {
                "offset": col("offset") + alpha * col("direction"),
                "residual": col("residual") - alpha * col("direction_image"),
            }
        )
        prev_gamma, prev_alpha = gamma, alpha
    raise RuntimeError(f"Seller scores did not converge within {max_steps} steps.")


def _apply_normal_matrix(state: DataFrame, edges: DataFrame) -> DataFrame:
    """Multiply ``scaled`` by the normal matrix, aggregating by order and then by seller to avoid a pairwise join."""
    fitted = (
        lookup_join(edges, state.select("seller_id", "scaled"), "seller_id", "inner")
        .groupBy("order_id")
        .agg(avg("scaled").alias("fitted"))
    )
    shared_contributions = (
        lookup_join(edges, fitted, "order_id", "inner")
        .groupBy("seller_id")
        .agg(F.sum(col("part") * col("fitted")).alias("shared_pull"))
    )
    matvec = col("own_pull") * col("scaled") + col("shared_pull")
    return (
        state.join(shared_contributions, "seller_id")
        .withColumn("image", matvec)
        .drop("shared_pull")
    )
