"""Predict an order's delivery time from features available at purchase time."""

from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    expm1,
    greatest,
    lit,
    log,
    log1p,
    sqrt,
    struct,
    zeroifnull,
)

from tallyhouse.functions.stats import clamp
from tallyhouse.functions.times import fractional_days
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.reuse import reuse_shuffles
from tallyhouse.plans import places
from tallyhouse.plans.models import Models
from tallyhouse.session import create_literal_df
from tallyhouse.sources.scratch import checkpoint
from tallyhouse.sources.versions import VersionedFolder

# Order-level input columns, required in addition to the order's line items.
ORDER_COLUMNS = (
    "order_id",
    "order_purchase_timestamp",
    "order_estimated_delivery_date",
    "customer_zip_code_prefix",
    "customer_state",
)

NUMERIC_FEATURES = (
    "log_promised_days",
    "root_distance",
    "crosses_state",
    "log_weight",
    "log_sellers",
)

# One effect is fitted per distinct value of these columns, in this order.
CATEGORICAL_FEATURES = ("customer_state", "seller_id")

# Shrink each categorical effect toward 0 by adding this many pseudo-orders with zero residual.
_PRIOR_ORDERS = 10

# Cap predictions so they stay finite for any input: e^10 days is about 60 years.
_MAX_LOG_DAYS = 10.0


def add_order_features(orders: DataFrame, models: Models) -> DataFrame:
    """Add the model's features to ``orders``, which must contain ``ORDER_COLUMNS``. Missing features are null.

    The slowest shipment determines an order's delivery time, so each order is represented by its most distant seller.
    No post-purchase data is used, which avoids leakage.
    """
    orders = reuse_shuffles(orders)
    items = models.keyed("order_items", "order_id", "product_id", "seller_id")
    parcels = (
        lookup_join(
            items,
            models.staged("products").select("product_id", "product_weight_g"),
            "product_id",
        )
        .groupBy("order_id", "seller_id")
        .agg(F.max("product_weight_g").alias("weight"))
    )
    route_features = (
        places.shipments(
            parcels,
            orders,
            models.keyed("sellers", "seller_zip_code_prefix"),
            models.zip_locations,
        )
        .groupBy("order_id")
        .agg(
            F.max(struct("distance_km", "seller_id"))["seller_id"].alias("seller_id"),
            sqrt(F.max("distance_km")).alias("root_distance"),
            bool_or(col("seller_state") != col("customer_state"))
            .cast("double")
            .alias("crosses_state"),
            log1p(F.max("weight")).alias("log_weight"),
            log(count("*")).alias("log_sellers"),
        )
    )
    promised_days = fractional_days(
        "order_purchase_timestamp", "order_estimated_delivery_date"
    )
    return orders.join(route_features, "order_id", "left").withColumn(
        "log_promised_days", log1p(promised_days)
    )


@dataclass(frozen=True)
class DeliveryTimeModel:
    """A linear model of log(1 + days), plus a regularised effect for each destination state and each seller.

    The log transform reduces the influence of long-tail delays and targets the median, which minimises absolute error.
    The effects are kept as DataFrames because the number of sellers grows with the data.
    """

    coefficients: dict[str, float]
    effects: dict[str, DataFrame]

    @classmethod
    def fit(cls, training: DataFrame) -> "DeliveryTimeModel":
        """Fit the model on the output of :func:`add_order_features` plus an ``actual_days`` column."""
        labelled = training.withColumn(
            "label", log1p(greatest("actual_days", lit(0.0)))
        )
        model = cls(_fit_linear(labelled), {})
        for feature in CATEGORICAL_FEATURES:
            smoothed_residual = F.sum(col("label") - col("log_days")) / (
                count("*") + _PRIOR_ORDERS
            )
            effect = (
                model._with_log_days(labelled)
                .groupBy(feature)
                .agg(F.round(smoothed_residual, 6).alias("effect"))
            )
            model = cls(
                model.coefficients,
                {**model.effects, feature: checkpoint(effect.dropna())},
            )
        return model

    def predict(self, features: DataFrame) -> DataFrame:
        """Add ``predicted_days`` to the output of :func:`add_order_features`."""
        days = expm1(clamp(col("log_days"), 0.0, _MAX_LOG_DAYS))
        return self._with_log_days(features).select(
            *features.columns, days.alias("predicted_days")
        )

    def save(self, spark: SparkSession, root: str) -> None:
        """Save the model as a new version under ``root``."""
        with VersionedFolder(spark, root).new_version() as path:
            coefficients_df = create_literal_df(
                spark, self.coefficients.items(), "term string, coefficient double"
            )
            coefficients_df.coalesce(1).write.parquet(f"{path}/coefficients")
            for feature, effect in self.effects.items():
                effect.write.parquet(f"{path}/{feature}_effects")

    @classmethod
    def load(cls, spark: SparkSession, root: str) -> "DeliveryTimeModel":
        """Load the latest model version from ``root``."""
        path = VersionedFolder(spark, root).current()[-1].path
        coefficients = dict(spark.read.parquet(f"{path}/coefficients").collect())
        return cls(
            coefficients,
            {
                feature: spark.read.parquet(f"{path}/{feature}_effects")
                for feature in CATEGORICAL_FEATURES
            },
        )

    def _with_log_days(self, features: DataFrame) -> DataFrame:
        weighted_sum = sum(
            value * self.coefficients[name]
            for name, value in _regression_terms().items()
        )
        scored = features.withColumn(
            "log_days", weighted_sum + self.coefficients["intercept"]
        )
        for feature, effect in self.effects.items():
            adjusted = col("log_days") + zeroifnull("effect")
            scored = (
                lookup_join(scored, effect, feature)
                .withColumn("log_days", adjusted)
                .drop("effect")
            )
        return scored


def _regression_terms() -> dict[str, Column]:
    """Return a zero-imputed value and a missing-value indicator for each numeric feature."""
    return {
        **{f"{name}_value": zeroifnull(name) for name in NUMERIC_FEATURES},
        **{
            f"{name}_unknown": col(name).isNull().cast("double")
            for name in NUMERIC_FEATURES
        },
    }


def _fit_linear(labelled: DataFrame) -> dict[str, float]:
    terms = _regression_terms()
    min_label, max_label = labelled.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        return {"intercept": min_label or 0.0, **dict.fromkeys(terms, 0.0)}
    vectors = VectorAssembler(inputCols=list(terms), outputCol="features").transform(
        labelled.withColumns(terms)
    )
    model = LinearRegression(solver="normal", regParam=0.001).fit(vectors)
    # Round away floating-point noise from the task aggregation order so that reruns give identical results.
    values = (
        round(float(value), 6) for value in (model.intercept, *model.coefficients)
    )
    return dict(zip(("intercept", *terms), values))
