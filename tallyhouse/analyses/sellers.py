"""Seller analyses: order distribution, revenue vs. quality, and the effect of multi-seller orders on seller metrics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, count_if, desc, lit, when

from tallyhouse.functions.stats import correlation, safe_divide
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ordering import assign_ntiles
from tallyhouse.operators.summaries import (
    threshold_coverage,
    summarise_integer_distribution,
)


def seller_order_distribution(scorecards: DataFrame) -> DataFrame:
    """Summarise delivered orders per seller, with the share of single-order sellers and the count of unreviewed ones."""
    count_conditions = {
        "single_order": col("delivered_order_count") == 1,
        "unreviewed_sellers": col("reviewed_order_count") == 0,
    }
    return summarise_integer_distribution(
        scorecards, "delivered_order_count", count_conditions
    ).select(
        col("rows").alias("sellers"),
        col("median").alias("median_orders"),
        col("mean").alias("mean_orders"),
        safe_divide("single_order", "rows").alias("single_order_share"),
        "unreviewed_sellers",
    )


def seller_threshold_coverage(
    seller_sales: DataFrame, thresholds: Sequence[int] = (1, 5, 10, 20, 50)
) -> DataFrame:
    """Report the sellers and revenue retained at each minimum order threshold."""
    totals = seller_sales.groupBy("seller_id").agg(
        count("*").alias("orders"), F.sum("revenue").alias("revenue")
    )
    coverage = threshold_coverage(totals, "orders", "revenue", thresholds)
    return coverage.toDF("min_orders", "sellers_kept", "seller_share", "revenue_share")


def seller_revenue_quartiles(scorecards: DataFrame) -> DataFrame:
    """Compute unweighted mean quality metrics by revenue quartile (1 = top) for sellers meeting the order threshold."""
    eligible_sellers = scorecards.filter("meets_min_order_threshold")
    return (
        assign_ntiles(
            eligible_sellers, [desc("total_revenue"), "seller_id"], 4, "quartile"
        )
        .groupBy("quartile")
        .agg(
            count("*").alias("sellers"),
            F.min("total_revenue").alias("min_revenue"),
            F.max("total_revenue").alias("max_revenue"),
            avg("on_time_rate").alias("mean_on_time_rate"),
            avg("avg_review_score").alias("mean_review_score"),
            avg("avg_days_early").alias("mean_days_early"),
        )
    )


def seller_revenue_quality_corr(scorecards: DataFrame) -> DataFrame:
    """Correlate revenue with on-time rate and with review score for sellers meeting the minimum order threshold."""
    return scorecards.filter("meets_min_order_threshold").agg(
        count("*").alias("sellers"),
        count("avg_review_score").alias("scored_sellers"),
        correlation("total_revenue", "on_time_rate").alias("revenue_on_time_corr"),
        correlation("total_revenue", "avg_review_score").alias("revenue_score_corr"),
    )


def seller_shared_order_impact(
    order_sellers: DataFrame, outcomes: DataFrame
) -> DataFrame:
    """Compare each seller's on-time rate and review score on single-seller and multi-seller orders."""
    shared_flags = order_sellers.groupBy("order_id").agg(
        (count("*") > 1).alias("is_shared")
    )
    segments = {"sole": ~col("is_shared"), "shared": col("is_shared")}
    measures = {
        "on_time_rate": col("on_time_flag"),
        "review_score": col("review_score"),
    }
    return (
        lookup_join(
            order_sellers, outcomes.join(shared_flags, "order_id"), "order_id", "inner"
        )
        .groupBy("seller_id")
        .agg(
            *(
                count_if(in_segment).alias(f"{segment}_orders")
                for segment, in_segment in segments.items()
            ),
            *(
                avg(when(in_segment, value)).alias(f"{segment}_{measure}")
                for measure, value in measures.items()
                for segment, in_segment in segments.items()
            ),
        )
    )


def shared_order_seller_groups(order_sellers: DataFrame) -> DataFrame:
    """Assign each seller to a connected component of the shared-order graph, identified by its smallest seller id.

    Each order's sellers are linked to one anchor seller, which yields the same components as linking every pair.
    """
    anchors = order_sellers.groupBy("order_id").agg(
        F.min("seller_id").alias("anchor"), count("*").alias("sellers")
    )
    edges = lookup_join(
        order_sellers, anchors.filter(col("sellers") > 1), "order_id", "inner"
    )
    components = connected_components(edges, "seller_id", "anchor").withColumnRenamed(
        "node", "seller_id"
    )
    return (
        order_sellers.select("seller_id")
        .distinct()
        .join(components, "seller_id", "left")
        .select(
            "seller_id",
            coalesce("component", "seller_id").alias("group_id"),
            coalesce("component_size", lit(1)).alias("group_size"),
        )
    )
