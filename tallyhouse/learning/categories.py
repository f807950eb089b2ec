"""Predict a product's category from its size, its price and its seller's other products.

The model is a naive Bayes classifier stored in DataFrames. Products are assigned to folds by a hash of their id, and
each is scored by a model trained on the other folds. Accuracy on labelled products is therefore an out-of-fold estimate
of accuracy on unlabelled ones. The candidates for a product are all of its seller's categories plus the most frequent
ones overall, so the cost per product scales with the seller's category count rather than the catalogue's.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_remove,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    explode,
    floor,
    greatest,
    lit,
    log,
    pmod,
    struct,
    transform,
    try_divide,
    when,
    zeroifnull,
)

from tallyhouse.functions.money import to_decimal
from tallyhouse.functions.stats import safe_divide
from tallyhouse.operators.joins import lookup_join, mark_hot_keys
from tallyhouse.sources.scratch import new_scratch_path, materialize_to_parquet

NUMERIC_FEATURES = (
    "product_weight_g",
    "product_length_cm",
    "product_height_cm",
    "product_width_cm",
    "mean_price",
)

# Smoothing weights, as pseudo-counts of products. They shrink a category's variance toward the pooled variance and a
# seller's category distribution toward the global one.
_VARIANCE_PRIOR = 10.0
_SELLER_PRIOR = 3.0

# Score a seller's categories in chunks of this size to bound the row size.
_CATEGORIES_PER_CHUNK = 32


def predict_categories(
    products: DataFrame, items: DataFrame, num_folds: int = 5, top_n: int = 32
) -> DataFrame:
    """Return each product's ``known_category`` and its out-of-fold ``predicted_category``.

    The prediction is the most probable among the seller's categories and the ``top_n`` most frequent overall.
    """
    scratch_dir = new_scratch_path(products.sparkSession, "categories")
    features = mark_hot_keys(
        materialize_to_parquet(
            _build_product_features(products, items, num_folds),
            f"{scratch_dir}/products",
        ),
        "seller_id",
    )
    labelled = features.filter(col("known_category").isNotNull()).withColumnRenamed(
        "known_category", "category"
    )
    training = labelled.withColumn(
        "fold", explode(array_remove(lit(list(range(num_folds))), col("fold")))
    )
    profiles = materialize_to_parquet(
        _fit_category_profiles(training), f"{scratch_dir}/profiles"
    )

    seller_profiles = mark_hot_keys(training.dropna(subset="seller_id"), "category")
    seller_profiles = seller_profiles.groupBy("seller_id", "fold", "category").agg(
        F.count("*").alias("own_products")
    )
    seller_profiles = lookup_join(
        seller_profiles, profiles, ["category", "fold"], "inner"
    )
    seller_profiles = seller_profiles.withColumn(
        "prior", col("prior") + col("own_products")
    )
    seller_chunks = _chunk_profiles(seller_profiles, ["seller_id", "fold"], "of_seller")
    top_profiles = _collect_top_profiles(profiles, ["fold"], top_n, "overall")

    with_candidates = lookup_join(features, seller_chunks, ["seller_id", "fold"]).join(
        broadcast(top_profiles), "fold", "left"
    )
    candidates = concat(coalesce("of_seller", array()), "overall")
    scores = transform(
        candidates,
        lambda profile: struct(
            _log_posterior(profile), profile["category"].alias("name")
        ),
    )
    scored = with_candidates.groupBy("product_id", "known_category").agg(
        F.max(array_max(scores)).alias("best")
    )
    prediction = coalesce("best.name", _leave_one_out_mode(labelled))
    return scored.select(
        "product_id", "known_category", prediction.alias("predicted_category")
    )


def _build_product_features(
    products: DataFrame, items: DataFrame, num_folds: int
) -> DataFrame:
    """Return each product's fold, main seller and numeric features, scaled to floor(100 * log(x)) so sums are exact."""
    sales = (
        items.groupBy("product_id", "seller_id")
        .agg(F.count("*").alias("lines"), F.sum(to_decimal("price")).alias("revenue"))
        .groupBy("product_id")
        .agg(
            F.max(struct("lines", "seller_id"))["seller_id"].alias("seller_id"),
            safe_divide(F.sum("revenue"), F.sum("lines")).alias("mean_price"),
        )
    )
    return products.join(sales, "product_id", "left").select(
        "product_id",
        col("product_category_name").alias("known_category"),
        pmod(F.hash("product_id"), lit(num_folds)).alias("fold"),
        "seller_id",
        *(floor(100 * log(name)).alias(name) for name in NUMERIC_FEATURES),
    )


def _fit_category_profiles(training: DataFrame) -> DataFrame:
    """Estimate the ``prior`` and each feature's ``mean`` and ``variance`` (in ``shape``) per fold and category."""
    power_sums = (
        zeroifnull(F.sum(col(name) ** power)).alias(f"{name}_{power}")
        for name in NUMERIC_FEATURES
        for power in range(3)
    )
    category_sums = training.groupBy("fold", "category").agg(
        F.count("*").alias("products"), *power_sums
    )

    fold_aggs = [F.sum("products").alias("all_products")]
    feature_stats = []
    for name in NUMERIC_FEATURES:
        count, value_sum, sum_of_squares = (
            col(f"{name}_{power}") for power in range(3)
        )
        # Round so that the sum across categories does not depend on the order of addition.
        squared_deviations = F.round(
            sum_of_squares - value_sum**2 / greatest(count, lit(1))
        )
        total_count = greatest(F.sum(count), lit(1))
        fold_aggs.append((F.sum(value_sum) / total_count).alias(f"{name}_mean"))
        fold_aggs.append((F.sum(squared_deviations) / total_count).alias(f"{name}_var"))
        mean = coalesce(try_divide(value_sum, count), f"{name}_mean")
        variance = (squared_deviations + _VARIANCE_PRIOR * (1 + col(f"{name}_var"))) / (
            count + _VARIANCE_PRIOR
        )
        feature_stats.append(
            struct(mean.alias("mean"), variance.alias("variance")).alias(name)
        )

    prior = _SELLER_PRIOR * col("products") / col("all_products")
    with_totals = category_sums.join(
        broadcast(category_sums.groupBy("fold").agg(*fold_aggs)), "fold"
    )
    return with_totals.select(
        "fold", "category", prior.alias("prior"), struct(*feature_stats).alias("shape")
    )


def _collect_top_profiles(
    profiles: DataFrame, group_cols: list[str], top_n: int, output_col: str
) -> DataFrame:
    """Collect each group's ``top_n`` profiles by prior into an array. Spark applies the limit before the shuffle."""
    rank = F.row_number().over(
        Window.partitionBy(*group_cols).orderBy(desc("prior"), "category")
    )
    top = profiles.withColumn("place", rank).filter(col("place") <= top_n)
    return top.groupBy(*group_cols).agg(
        collect_list(struct("category", "prior", "shape")).alias(output_col)
    )


def _chunk_profiles(
    profiles: DataFrame, group_cols: list[str], output_col: str
) -> DataFrame:
    """Collect each group's profiles into arrays of bounded size, one row per chunk."""
    row_number = F.row_number().over(
        Window.partitionBy(*group_cols).orderBy("category")
    )
    chunks = profiles.withColumn(
        "chunk", ceil(row_number / _CATEGORIES_PER_CHUNK)
    ).groupBy(*group_cols, "chunk")
    return chunks.agg(
        collect_list(struct("category", "prior", "shape")).alias(output_col)
    ).drop("chunk")


def _log_posterior(profile: Column) -> Column:
    def gaussian_deviance(feature: str) -> Column:
        stats = profile["shape"][feature]
        return zeroifnull(
            (col(feature) - stats["mean"]) ** 2 / stats["variance"]
            + log(stats["variance"])
        )

    return log(profile["prior"]) - sum(map(gaussian_deviance, NUMERIC_FEATURES)) / 2


def _leave_one_out_mode(labelled: DataFrame) -> Column:
    """Return the most frequent category, excluding the row's own label.

    This is the fallback for a catalogue so small that all labelled products fall into one fold.
    """
    top_two = (
        labelled.groupBy("category").count().orderBy(desc("count"), "category").take(2)
    )
    (first, first_count), (second, second_count) = [*top_two, (None, 0), (None, 0)][:2]
    use_second = col("known_category").eqNullSafe(first) & lit(
        first_count <= max(second_count, 1)
    )
    return when(use_second, second).otherwise(first).cast("string")
