"""K-means clustering of zip prefixes into shipping regions, independent of state borders."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_min, col, hypot, lit, struct

from tallyhouse.learning.training import training_set

_PREFIXES_PER_TASK = 20_000


def fit_region_centres(
    locations: DataFrame, num_regions: int = 12, seed: int = 7
) -> list[tuple[float, float]]:
    """Fit k-means on ``lat`` and ``lng`` and return up to ``num_regions`` centres, sorted south to north."""
    points = locations.select(
        "zip_code_prefix", array_to_vector(array("lat", "lng")).alias("features")
    )
    with training_set(points, "zip_code_prefix", _PREFIXES_PER_TASK) as (
        train_df,
        row_count,
    ):
        if not row_count:
            return []
        model = KMeans(
            k=num_regions, seed=seed, maxIter=500, tol=1e-4, solver="row"
        ).fit(train_df)
    # Round away floating-point differences caused by task summation order, so that reruns give identical results.
    return sorted(
        (round(float(lat), 9), round(float(lng), 9))
        for lat, lng in model.clusterCenters()
    )


def assign_regions(
    locations: DataFrame, centres: Sequence[tuple[float, float]]
) -> DataFrame:
    """Add the ``region_id``, ``centre_lat`` and ``centre_lng`` of each location's nearest centre."""

    def build_candidate(region_id: int, lat: float, lng: float) -> Column:
        return struct(
            hypot(col("lat") - lat, col("lng") - lng).alias("distance"),
            lit(region_id).cast("bigint").alias("region_id"),
            lit(lat).alias("centre_lat"),
            lit(lng).alias("centre_lng"),
        )

    # No centres implies no locations, so the placeholder centre only determines the output schema.
    indexed_centres = enumerate(centres or [(0.0, 0.0)], start=1)
    nearest = array_min(
        array(
            *(
                build_candidate(region_id, *centre)
                for region_id, centre in indexed_centres
            )
        )
    )
    return (
        locations.withColumn("nearest", nearest)
        .select(*locations.columns, "nearest.*")
        .drop("distance")
    )
