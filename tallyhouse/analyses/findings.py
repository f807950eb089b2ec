"""Summary table of the key metrics for all six business questions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tallyhouse.analyses.customers import repeat_rates
from tallyhouse.analyses.sellers import seller_revenue_quality_corr
from tallyhouse.functions.stats import correlation, safe_divide
from tallyhouse.operators.joins import union_all
from tallyhouse.operators.summaries import summarise_integer_distribution
from tallyhouse.plans.models import Models
from tallyhouse.quality.declarations import REVIEW_SCORES


def _unpivot_metrics(question: int, df: DataFrame, **metrics: Column) -> DataFrame:
    metric_cols = (value.cast("double").alias(name) for name, value in metrics.items())
    wide_metrics = df.select(
        lit(question).cast("bigint").alias("question"), *metric_cols
    )
    return wide_metrics.unpivot("question", list(metrics), "metric", "value")


def findings_report(models: Models) -> DataFrame:
    """Return one ``value`` per ``question`` and ``metric``, all from the same raw load. Undefined metrics are null."""
    gap_stats = summarise_integer_distribution(
        models.time_between_orders,
        "days_between_orders",
        {"same_day": col("days_between_orders") == 0},
    )
    reviewed_first_orders = models.first_order_retention.filter(
        col("first_order_review_score").isin(*REVIEW_SCORES)
    )
    rank_shift = F.abs(col("revenue_rank") - col("order_count_rank"))
    return union_all(
        [
            _unpivot_metrics(
                1,
                repeat_rates(models.customer_repeat_rate),
                repeat_rate=col("repeat_rate"),
            ),
            _unpivot_metrics(
                2,
                gap_stats,
                median_gap_days=col("median"),
                mean_gap_days=col("mean"),
                same_day_share=safe_divide("same_day", "rows"),
            ),
            _unpivot_metrics(
                3,
                repeat_rates(reviewed_first_orders, "first_order_review_score"),
                reorder_rate_spread=F.max("repeat_rate") - F.min("repeat_rate"),
            ),
            _unpivot_metrics(
                4,
                models.category_revenue_and_volume,
                largest_rank_shift=F.max(rank_shift),
            ),
            _unpivot_metrics(
                5,
                seller_revenue_quality_corr(models.seller_scorecards),
                revenue_on_time_corr=col("revenue_on_time_corr"),
                revenue_score_corr=col("revenue_score_corr"),
            ),
            _unpivot_metrics(
                6,
                models.delivery_time_review_score,
                delivery_score_corr=correlation("delivery_time_days", "review_score"),
            ),
        ]
    )
