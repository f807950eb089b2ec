"""Jobs that build the warehouse's relations from a data folder.

Staging models and marts are also published as session views, replacing those from any earlier load. Jobs that
write their output take a ``target`` folder, which defaults to a new folder under ``spark.checkpoint.dir``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from tallyhouse.operators.joins import prepend_literals, union_all
from tallyhouse.plans import facts, marts, places, preview
from tallyhouse.plans.builds import build_marts
from tallyhouse.plans.incremental import CategoryRevenueTable, OrdersTable
from tallyhouse.plans.models import MART_NAMES, MART_SOURCES, Models
from tallyhouse.plans.staging import staging_name
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.quality.profiles import profile_columns, profile_table
from tallyhouse.schemas import SOURCE_TABLES
from tallyhouse.session import run_concurrently
from tallyhouse.sources.raw import raw_name, read_raw
from tallyhouse.sources.scratch import new_scratch_path, materialize_to_parquet
from tallyhouse.sources.tables import Table


def _publish_staging_model(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    models = Models.open(spark, data_dir)
    models.publish([table], marts=())
    return models.staged(table)


def _publish_mart(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    models = Models.open(spark, data_dir)
    run_concurrently(spark, MART_SOURCES[name], models.staged)
    models.publish(tables=(), marts=[name])
    return models.mart(name)


def stage_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage typed customer records, with one row per order rather than per unique customer."""
    return _publish_staging_model(spark, data_dir, "customers")


def stage_geolocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage typed geolocation points, including duplicates."""
    return _publish_staging_model(spark, data_dir, "geolocation")


def stage_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage typed order lines with a surrogate key derived from the order ID and line number."""
    return _publish_staging_model(spark, data_dir, "order_items")


def stage_order_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage typed payments with a surrogate key, keeping split payments as separate rows."""
    return _publish_staging_model(spark, data_dir, "order_payments")


def stage_order_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage typed reviews with cleaned comments and a surrogate key, without deduplicating."""
    return _publish_staging_model(spark, data_dir, "order_reviews")


def stage_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage typed orders with their five lifecycle timestamps in UTC."""
    return _publish_staging_model(spark, data_dir, "orders")


def stage_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage typed products with corrected column names, including incomplete records."""
    return _publish_staging_model(spark, data_dir, "products")


def stage_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage typed sellers with their addresses."""
    return _publish_staging_model(spark, data_dir, "sellers")


def stage_category_translation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the lookup table that maps source category names to English."""
    return _publish_staging_model(spark, data_dir, "category_translation")


def staging_layer_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all nine staging models and profile each of their columns."""
    models = Models.open(spark, data_dir)
    models.publish(marts=())
    profiles = (
        prepend_literals(profile_columns(model), model=table)
        for table, model in models.staging_models().items()
    )
    return union_all(profiles).drop("value_sum")


def publish_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every staging model and mart as a SQL view, and list the views with their row counts."""
    Models.open(spark, data_dir).publish()
    return union_all(
        spark.table(view).agg(
            lit(view).alias("view_name"), count("*").alias("row_count")
        )
        for view in (*map(staging_name, SOURCE_TABLES), *MART_NAMES)
    )


def raw_tables_publish(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Write the raw tables to a warehouse, then read them by name from a separate session and profile them.

    That session is given only ``target``. If ``database`` is set, the tables are also registered in Spark's catalog.
    """
    warehouse = Warehouse(spark, target or new_scratch_path(spark, "warehouse"))
    warehouse.store(
        {table: read_raw(spark, data_dir, table) for table in SOURCE_TABLES}
    )
    if database:
        warehouse.register(database)
    reader_session = spark.newSession()
    Warehouse(reader_session, warehouse.folder.root).attach()
    profiles = union_all(
        prepend_literals(
            profile_table(reader_session.table(raw_name(name))), table_name=name
        )
        for name in SOURCE_TABLES
    )
    return spark.createDataFrame(profiles.toArrow())


def marts_rebuild(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Materialize, validate and publish the marts for a raw load without reading CSV, and profile their columns."""
    build = build_marts(spark, data_dir, target or new_scratch_path(spark, "marts"))
    build.models.publish()
    return build.mart_columns


def mart_reload_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the mart rows that order updates would add, remove or change. Nothing is published."""
    models = Models.open(spark, data_dir, share_facts=True)
    orders = preview.upsert_orders(
        models.staged("orders"), models.staged("order_updates")
    )
    return preview.diff_marts(
        models,
        materialize_to_parquet(orders, new_scratch_path(spark, "updated_orders")),
    )


def customer_repeat_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the mart of each customer's first-order state and whether they reordered."""
    return _publish_mart(spark, data_dir, "customer_repeat_rate")


def time_between_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the mart of each repeat customer's first two orders and the days between them."""
    return _publish_mart(spark, data_dir, "time_between_orders")


def first_order_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the mart of each customer's first-order review score and whether they reordered."""
    return _publish_mart(spark, data_dir, "first_order_retention")


def category_revenue_and_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the mart of delivered revenue and order count per category, ranked by each."""
    return _publish_mart(spark, data_dir, "category_revenue_and_volume")


def seller_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the mart of revenue, delivery performance and review score per seller, ranked by revenue."""
    return _publish_mart(spark, data_dir, "seller_performance")


def delivery_time_review_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the mart of delivery time and review score per delivered order and category."""
    return _publish_mart(spark, data_dir, "delivery_time_review_score")


def latest_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest review and distinct review count for each reviewed order."""
    return facts.get_latest_reviews_with_counts(
        Models.open(spark, data_dir).staged("order_reviews")
    )


def order_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's per-customer sequence number and the days since the previous order."""
    return facts.order_sequence(Models.open(spark, data_dir).buyer_orders)


def order_seller_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seller mart's input rows: revenue, delivery metrics and review score per order and seller."""
    return Models.open(spark, data_dir).seller_sales.select(
        "order_id",
        "seller_id",
        col("revenue").cast("double").alias("seller_order_revenue"),
        "on_time_flag",
        "days_early",
        "review_score",
    )


def order_fact_table(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write a wide fact table with each order's customer, totals, payment balance and review score."""
    models = Models.open(spark, data_dir)
    inputs = map(
        models.staged, ("orders", "customers", "order_items", "order_payments")
    )
    order_facts = marts.build_order_facts(*inputs, models.review_scores)
    return (
        Table(spark, target or new_scratch_path(spark, "order_facts"))
        .replace(order_facts)
        .read()
    )


def geolocation_zip_collapse(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write a lookup table with one location, city and state per zip prefix."""
    zip_lookup = places.build_zip_lookup(
        Models.open(spark, data_dir).staged("geolocation")
    )
    return (
        Table(spark, target or new_scratch_path(spark, "zip_directory"))
        .replace(zip_lookup)
        .read()
    )


def order_updates_merge(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert order updates into the orders table, and return all orders with their change type."""
    models = Models.open(spark, data_dir)
    orders = OrdersTable(spark, target or new_scratch_path(spark, "orders"))
    orders.seed(models.staged("orders"))
    orders.merge(models.staged("order_updates"))
    return orders.read()


def category_revenue_incremental_refresh(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Incrementally refresh stored category totals for orders whose status changed to or from ``delivered``."""
    models = Models.open(spark, data_dir)
    target = target or new_scratch_path(spark, "category_revenue")
    orders = OrdersTable(spark, f"{target}/orders")
    items = models.keyed("order_items", "order_id", "product_id")
    totals = CategoryRevenueTable(f"{target}/totals", orders, items, models.catalogue)
    orders.seed(models.staged("orders"))
    totals.refresh()
    orders.merge(models.staged("order_updates"))
    totals.refresh()
    return totals.read()
