"""Jobs that read raw tables as file streams, process all available data, and return the updated table.

When rerun with the same ``target``, a job resumes from its checkpoint and reads only new files. ``files_per_batch``
limits the size of each micro-batch, not the total number of files read.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.models import Models
from tallyhouse.plans.staging import stage
from tallyhouse.session import configure
from tallyhouse.sources.raw import stream_raw
from tallyhouse.sources.scratch import new_scratch_path
from tallyhouse.streaming.buyers import OrderSessions, RepeatBuyers
from tallyhouse.streaming.deliveries import DeliveryStates
from tallyhouse.streaming.revenue import DailyCategoryRevenue
from tallyhouse.streaming.reviews import (
    LatestReviews,
    ReviewMatches,
    union_orders_and_reviews,
)
from tallyhouse.streaming.runner import STATE_BUCKETS
from tallyhouse.streaming.statuses import StatusHistory

FILES_PER_BATCH = 10_000


def _read_staged_stream(
    spark: SparkSession, data_dir: str, table: str, files_per_batch: int
) -> DataFrame:
    return stage(stream_raw(configure(spark), data_dir, table, files_per_batch), table)


def stream_landing_deliveries(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Track each delivery until all nine of its files have landed."""
    states = DeliveryStates(spark, target or new_scratch_path(spark, "delivery_states"))
    return states.catch_up(
        _read_staged_stream(spark, data_dir, "landing_files", files_per_batch)
    )


def stream_latest_review(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain the latest review for each order."""
    latest_reviews = LatestReviews(
        spark, target or new_scratch_path(spark, "latest_reviews")
    )
    return latest_reviews.catch_up(
        _read_staged_stream(spark, data_dir, "order_reviews", files_per_batch)
    )


def stream_order_review_matches(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    buckets: int = STATE_BUCKETS,
) -> DataFrame:
    """Left join orders to the reviews answered within 60 days of purchase."""
    streams = (
        _read_staged_stream(spark, data_dir, table, files_per_batch)
        for table in ("orders", "order_reviews")
    )
    matches = ReviewMatches(
        spark, target or new_scratch_path(spark, "review_matches"), buckets=buckets
    )
    return matches.catch_up(union_orders_and_reviews(*streams))


def stream_customer_repeat_rate(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    buckets: int = STATE_BUCKETS,
) -> DataFrame:
    """Maintain each buyer's first order, order count and days between their first and second orders."""
    customers = Models.open(spark, data_dir).staged("customers")
    buyers = RepeatBuyers(
        spark, target or new_scratch_path(spark, "repeat_buyers"), customers, buckets
    )
    return buyers.catch_up(
        _read_staged_stream(spark, data_dir, "orders", files_per_batch)
    )


def stream_same_day_order_bursts(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    buckets: int = STATE_BUCKETS,
) -> DataFrame:
    """Maintain each buyer's order sessions, using a 24-hour inactivity gap."""
    customers = Models.open(spark, data_dir).staged("customers")
    sessions = OrderSessions(
        spark, target or new_scratch_path(spark, "order_bursts"), customers, buckets
    )
    return sessions.catch_up(
        _read_staged_stream(spark, data_dir, "orders", files_per_batch)
    )


def stream_daily_category_revenue(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    buckets: int = STATE_BUCKETS,
) -> DataFrame:
    """Maintain delivered revenue per day and category from deduplicated order lines."""
    models = Models.open(spark, data_dir)
    root = target or new_scratch_path(spark, "daily_category_revenue")
    revenue = DailyCategoryRevenue(
        spark, root, models.delivered_orders, models.catalogue, buckets
    )
    return revenue.catch_up(
        _read_staged_stream(spark, data_dir, "order_items", files_per_batch)
    )


def stream_order_status_history(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    buckets: int = STATE_BUCKETS,
) -> DataFrame:
    """Maintain the SCD Type 2 status history of each order."""
    history = StatusHistory(
        spark, target or new_scratch_path(spark, "status_history"), buckets
    )
    return history.catch_up(
        _read_staged_stream(spark, data_dir, "order_updates", files_per_batch)
    )
