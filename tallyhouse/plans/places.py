"""Zip prefix locations. Geolocation has many rows per prefix and must be aggregated first to avoid join fan-out."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import zeroifnull

from tallyhouse.functions.geo import haversine_km
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.summaries import group_medians, group_modes


def get_distinct_zip_coordinates(geolocation_df: DataFrame) -> DataFrame:
    """Return the distinct non-null coordinate pairs per prefix, as ``zip_code_prefix``, ``lat`` and ``lng``."""
    coordinates_df = geolocation_df.select(
        F.col("geolocation_zip_code_prefix").alias("zip_code_prefix"),
        F.col("geolocation_lat").alias("lat"),
        F.col("geolocation_lng").alias("lng"),
    )
    return coordinates_df.filter(
        F.col("lat").isNotNull() & F.col("lng").isNotNull()
    ).distinct()


def zip_locations(geolocation_df: DataFrame) -> DataFrame:
    """Return the median latitude and longitude per prefix. Medians are used because they are robust to outliers."""
    medians_df = group_medians(
        get_distinct_zip_coordinates(geolocation_df), "zip_code_prefix", ["lat", "lng"]
    )
    return medians_df.withColumnRenamed("rows", "point_count")


def build_zip_lookup(geolocation_df: DataFrame) -> DataFrame:
    """Return one row per prefix, with its location and most frequent city and state."""
    city_state_df = geolocation_df.select(
        F.col("geolocation_zip_code_prefix").alias("zip_code_prefix"),
        F.col("geolocation_city").alias("city"),
        F.col("geolocation_state").alias("state"),
    )
    modes_df = group_modes(city_state_df, "zip_code_prefix", ["city", "state"])
    return modes_df.join(
        zip_locations(geolocation_df), "zip_code_prefix", "left"
    ).select(
        "zip_code_prefix",
        F.col("rows").alias("row_count"),
        zeroifnull("point_count").alias("point_count"),
        "lat",
        "lng",
        "city",
        "state",
    )


def with_location(df: DataFrame, locations_df: DataFrame, role: str) -> DataFrame:
    """Add ``<role>_lat`` and ``<role>_lng`` by joining on ``<role>_zip_code_prefix`` (null if unmatched)."""
    lookup_df = locations_df.select(
        *(
            F.col(col).alias(f"{role}_{col}")
            for col in ("zip_code_prefix", "lat", "lng")
        )
    )
    return lookup_join(df, lookup_df, f"{role}_zip_code_prefix")


def shipments(
    order_sellers_df: DataFrame,
    orders_df: DataFrame,
    sellers_df: DataFrame,
    locations_df: DataFrame,
) -> DataFrame:
    """Return one row per order and seller, with both addresses and their ``distance_km`` (null if unknown)."""
    joined_df = lookup_join(
        order_sellers_df,
        with_location(orders_df, locations_df, "customer"),
        "order_id",
        "inner",
    )
    routes_df = lookup_join(
        joined_df, with_location(sellers_df, locations_df, "seller"), "seller_id"
    )
    return routes_df.withColumn(
        "distance_km",
        haversine_km("seller_lat", "seller_lng", "customer_lat", "customer_lng"),
    )
