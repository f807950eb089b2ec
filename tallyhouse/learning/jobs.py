"""Jobs that train a model on a data directory and return its scores. ``target`` is the path the model is saved to."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallyhouse.functions.times import fractional_days
from tallyhouse.learning import complaints, regions, reorder
from tallyhouse.learning.categories import predict_categories
from tallyhouse.learning.delivery_time import (
    NUMERIC_FEATURES,
    ORDER_COLUMNS,
    CATEGORICAL_FEATURES,
    DeliveryTimeModel,
    add_order_features,
)
from tallyhouse.learning.seller_scores import attribute_scores
from tallyhouse.operators.geometric_median import geometric_medians
from tallyhouse.operators.joins import mark_hot_keys
from tallyhouse.plans import places
from tallyhouse.plans.models import Models
from tallyhouse.session import create_literal_df
from tallyhouse.sources.scratch import checkpoint, new_scratch_path
from tallyhouse.sources.tables import Table


def seller_score_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each seller's review score, adjusted for multi-seller orders and small sample sizes."""
    models = Models.open(spark, data_dir)
    return attribute_scores(models.order_sellers, models.order_outcomes)


def zip_geometric_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each zip prefix's geometric median, which minimises the total distance to its points."""
    points = places.get_distinct_zip_coordinates(
        Models.open(spark, data_dir).keyed("geolocation", "geolocation_zip_code_prefix")
    )
    return geometric_medians(points, "zip_code_prefix", "lat", "lng")


def shipping_region_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each geolocated zip prefix to the nearest of twelve k-means region centres."""
    locations = Models.open(spark, data_dir).zip_locations.drop("point_count")
    return regions.assign_regions(locations, regions.fit_region_centres(locations))


def reorder_propensity_model(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Fit and save a logistic regression model, and return each buyer's reorder probability."""
    models = Models.open(spark, data_dir)
    buyers = checkpoint(
        reorder.build_first_order_features(models.buyer_orders, models.review_scores)
    )
    coefficients = reorder.fit_logistic(buyers, "reordered", reorder.FEATURES)
    model_table = Table(spark, target or new_scratch_path(spark, "reorder_model"))
    model_table.replace(
        create_literal_df(
            spark, coefficients.items(), "term string, coefficient double"
        ).coalesce(1)
    )
    probability = reorder.probability(coefficients)
    return buyers.select(
        "customer_unique_id", "reordered", probability.alias("reorder_probability")
    )


def delivery_time_forecast(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    cutoff: str = "2023-10-01",
) -> DataFrame:
    """Train on deliveries completed before ``cutoff``, save the model, and predict delivery times for orders since."""
    models = Models.open(spark, data_dir)
    orders = models.addressed_deliveries.select(
        *ORDER_COLUMNS, "order_delivered_customer_date"
    )
    features = add_order_features(orders, models)
    purchased_at = col("order_purchase_timestamp")
    delivered_at = col("order_delivered_customer_date")
    cutoff_ts = lit(cutoff).cast("timestamp")
    history = checkpoint(
        features.select(
            "order_id",
            *NUMERIC_FEATURES,
            *CATEGORICAL_FEATURES,
            fractional_days(purchased_at, delivered_at).alias("actual_days"),
            ((purchased_at < cutoff_ts) & (delivered_at < cutoff_ts)).alias("is_past"),
            (purchased_at >= cutoff_ts).alias("is_new"),
        )
    )
    history = mark_hot_keys(history, *CATEGORICAL_FEATURES)
    target = target or new_scratch_path(spark, "delivery_time_model")
    DeliveryTimeModel.fit(history.filter("is_past")).save(spark, target)
    forecasts = DeliveryTimeModel.load(spark, target).predict(history.filter("is_new"))
    return forecasts.select("order_id", "actual_days", "predicted_days")


def missing_category_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's predicted category alongside its existing category, if any."""
    models = Models.open(spark, data_dir)
    return predict_categories(models.staged("products"), models.staged("order_items"))


def review_complaint_topics(
    spark: SparkSession, data_dir: str, language: str = "english"
) -> DataFrame:
    """Cluster low-scoring review comments into topics and label each as delivery- or product-related."""
    models = Models.open(spark, data_dir)
    reviews = models.keyed("order_reviews", "order_id")
    sentences = complaints.extract_complaint_sentences(
        reviews, models.staged("orders"), language
    )
    return complaints.summarise_topics(complaints.cluster_sentences(sentences))
