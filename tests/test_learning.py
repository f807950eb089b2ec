import random
from collections import Counter
from datetime import datetime, timedelta

import numpy as np
import pytest

from tallyhouse.catalog import get_reference_sql
from tallyhouse.learning import jobs
from tallyhouse.learning.delivery_time import DeliveryTimeModel, add_order_features
from tallyhouse.learning.reorder import fit_logistic
from tallyhouse.plans import facts
from tallyhouse.plans.models import Models
from tallyhouse.session import create_literal_df
from tallyhouse.sources.tables import Table
from tests.support import (
    assert_same_rows,
    make_timestamp,
    make_order_item,
    make_order,
    make_geolocation,
    make_product,
    query_duckdb,
    read_tables,
    review,
    collect_sorted_rows,
    write_tables,
)

CUTOFF = datetime(2023, 10, 1)


def write_shuffled_tables(folder, tables):
    rng = random.Random(0)
    return write_tables(
        folder, **{table: rng.sample(rows, len(rows)) for table, rows in tables.items()}
    )


def test_seller_scores_match_dense_ridge_regression(spark, any_dir):
    sql = f"""
        SELECT any_value(review_score), list(seller_id)
        FROM ({get_reference_sql("order_seller_outcomes")}) WHERE review_score IS NOT NULL GROUP BY order_id
    """
    scores, sellers_per_order = zip(*query_duckdb(any_dir, sql)[1])
    sellers = sorted({seller for group in sellers_per_order for seller in group})
    design = np.array(
        [
            [(seller in group) / len(group) for seller in sellers]
            for group in sellers_per_order
        ]
    )
    mean = np.mean(scores)
    expected = mean + np.linalg.solve(
        design.T @ design + 10 * np.eye(len(sellers)), design.T @ (scores - mean)
    )

    result = collect_sorted_rows(jobs.seller_score_attribution(spark, any_dir))
    assert [row[:2] for row in result] == list(zip(sellers, (design > 0).sum(axis=0)))
    assert [row[2] for row in result] == pytest.approx(expected, abs=1e-7)


def test_reorder_model_converges_to_regularized_optimum(spark, any_dir, tmp_path):
    sql = f"""
        SELECT customer_unique_id, total_orders > 1, 1, review_score, delivery_time_days, 1 - on_time_flag
        FROM ({get_reference_sql("order_sequence")}) JOIN ({get_reference_sql("order_outcomes")}) USING (order_id)
        WHERE order_sequence = 1 ORDER BY 1
    """
    customers = [row for row in query_duckdb(any_dir, sql)[1] if None not in row]
    labels = np.array([row[1] for row in customers])
    design = np.array([row[2:] for row in customers])

    result = collect_sorted_rows(
        jobs.reorder_propensity_model(spark, any_dir, str(tmp_path))
    )
    saved = dict(Table(spark, str(tmp_path)).read().collect())
    coefficients = np.array(
        [
            saved[term]
            for term in ("intercept", "review_score", "delivery_time_days", "was_late")
        ]
    )
    probabilities = 1 / (1 + np.exp(-design @ coefficients))

    assert [row[:2] for row in result] == [row[:2] for row in customers]
    assert [row[2] for row in result] == pytest.approx(probabilities)
    assert design.T @ (probabilities - labels) + coefficients * [
        0,
        1,
        1,
        1,
    ] == pytest.approx(np.zeros(4), abs=1e-6)


def test_fit_logistic_handles_separable_and_single_class_data(spark):
    df = create_literal_df(
        spark,
        [(0, 1, False)] * 500 + [(900, 1, True)],
        "x bigint, constant bigint, y boolean",
    )
    assert fit_logistic(df, "y", ["x", "constant"])["x"] > 0
    assert fit_logistic(df.filter("y"), "y", ["x"]) == {}


def test_forecast_beats_median_baseline_without_data_leakage(
    spark, sample_dir, tmp_path
):
    tables = read_tables(sample_dir)
    deliveries = [
        (
            row["order_id"],
            row["order_purchase_timestamp"],
            row["order_delivered_customer_date"],
        )
        for row in tables["orders"]
        if row["order_status"] == "delivered" and row["order_delivered_customer_date"]
    ]
    median = np.median(
        [
            (end - start) / timedelta(1)
            for _, start, end in deliveries
            if max(start, end) < CUTOFF
        ]
    )
    holdout = {
        order_id: (end - start) / timedelta(1)
        for order_id, start, end in deliveries
        if start >= CUTOFF
    }

    result = collect_sorted_rows(jobs.delivery_time_forecast(spark, sample_dir))
    assert_same_rows([row[:2] for row in result], holdout.items())
    actual, predicted = np.array([row[1:] for row in result]).T
    assert np.abs(predicted - actual).mean() <= 0.8 * np.abs(median - actual).mean()

    for row in tables["orders"] + tables["order_items"]:
        if row["order_id"] in holdout:
            post_purchase_columns = (
                "order_approved_at",
                "order_delivered_carrier_date",
                "order_delivered_customer_date",
            )
            row.update(
                dict.fromkeys(
                    (*post_purchase_columns, "shipping_limit_date"), make_timestamp()
                )
            )
    perturbed_result = collect_sorted_rows(
        jobs.delivery_time_forecast(spark, write_shuffled_tables(tmp_path, tables))
    )
    assert [row[2] for row in perturbed_result] == list(predicted)


def test_saved_forecast_model_scores_all_orders(spark, messy_dir, tmp_path):
    jobs.delivery_time_forecast(spark, messy_dir, str(tmp_path))
    models = Models.open(spark, messy_dir)
    orders = facts.with_buyer(
        models.staged("orders"), models.staged("customers"), "left"
    )
    features = add_order_features(orders, models)
    predicted = collect_sorted_rows(
        DeliveryTimeModel.load(spark, str(tmp_path)).predict(features), "predicted_days"
    )
    assert len(predicted) == orders.count() and all(
        0 <= days < 100 for (days,) in predicted
    )


def test_category_prediction_beats_majority_baseline_without_label_leakage(
    spark, sample_dir, tmp_path
):
    tables = read_tables(sample_dir)
    result = collect_sorted_rows(jobs.missing_category_prediction(spark, sample_dir))
    assert_same_rows(
        [row[:2] for row in result],
        [tuple(row.values())[:2] for row in tables["products"]],
    )
    label_counts = Counter(label for _, label, _ in result if label is not None)
    assert {predicted for _, _, predicted in result} <= set(label_counts)
    error_count = sum(label not in (None, predicted) for _, label, predicted in result)
    assert error_count <= (label_counts.total() - max(label_counts.values())) / 2

    product_id, _, predicted = next(row for row in result if row[1] == row[2])
    next(row for row in tables["products"] if row["product_id"] == product_id)[
        "product_category_name"
    ] = "only its own"
    relabelled = collect_sorted_rows(
        jobs.missing_category_prediction(spark, write_shuffled_tables(tmp_path, tables))
    )
    assert (product_id, "only its own", predicted) in relabelled


def test_rarest_seller_category_can_be_predicted(spark, tmp_path):
    specs = (
        [(f"common{i}", 100) for i in range(40)] * 20
        + [("pianos", 200_000)] * 4
        + [(None, 200_000)]
    )
    products = [
        make_product(f"p{i:03}", category, product_weight_g=grams)
        for i, (category, grams) in enumerate(specs)
    ]
    items = [
        make_order_item(f"o{i}", product=row["product_id"])
        for i, row in enumerate(products)
    ]
    data_dir = write_tables(tmp_path, products=products, order_items=items)
    result = collect_sorted_rows(jobs.missing_category_prediction(spark, data_dir))
    assert len(result) == len(products) and result[-1][1:] == (None, "pianos")


def test_single_labelled_product_is_used_for_all_predictions_except_its_own(
    spark, tmp_path
):
    unlabelled = [make_product(f"p{i:02}", None, product_weight_g=i) for i in range(20)]
    data_dir = write_tables(
        tmp_path, products=[make_product("lone", "toys"), *unlabelled]
    )
    assert [
        row[2]
        for row in collect_sorted_rows(
            jobs.missing_category_prediction(spark, data_dir)
        )
    ] == [None] + ["toys"] * 20


def test_region_clusters_are_compact_converged_and_deterministic(
    spark, any_dir, tmp_path
):
    result = collect_sorted_rows(jobs.shipping_region_clusters(spark, any_dir))
    locations = query_duckdb(
        any_dir,
        f"SELECT zip_code_prefix, lat, lng FROM ({get_reference_sql('zip_locations')})",
    )[1]
    assert_same_rows([row[:3] for row in result], locations)

    result_array = np.array(result)
    points = result_array[:, 1:3]
    regions = result_array[:, 3]
    centroids = result_array[:, 4:]
    assert set(regions) <= set(range(1, 13))
    squared_distances = ((points - centroids) ** 2).sum(axis=1)
    for region in set(regions):
        centroid = centroids[regions == region][0]
        assert np.hypot(*(points[regions == region].mean(axis=0) - centroid)) < 0.05
        assert (
            squared_distances <= ((points - centroid) ** 2).sum(axis=1) + 1e-12
        ).all()
    assert squared_distances.sum() <= 0.2 * ((points - points.mean(axis=0)) ** 2).sum()
    assert (
        collect_sorted_rows(
            jobs.shipping_region_clusters(
                spark, write_shuffled_tables(tmp_path, read_tables(any_dir))
            )
        )
        == result
    )


def test_clustering_handles_fewer_locations_than_clusters(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        geolocation=[
            make_geolocation(1, -3.5, -40.0),
            make_geolocation(2, -3.5, -40.0),
            make_geolocation(3, 1.0, 2.0),
        ],
    )
    result = collect_sorted_rows(jobs.shipping_region_clusters(spark, data_dir))
    assert [row[3:] for row in result] == [
        (1, -3.5, -40.0),
        (1, -3.5, -40.0),
        (2, 1.0, 2.0),
    ]


def test_zip_geometric_median_is_no_worse_than_medoid(spark, any_dir):
    sql = """
        SELECT geolocation_zip_code_prefix, list(DISTINCT [geolocation_lat, geolocation_lng]) FROM raw_geolocation
        WHERE geolocation_lat IS NOT NULL AND geolocation_lng IS NOT NULL GROUP BY 1 ORDER BY 1
    """
    result = collect_sorted_rows(jobs.zip_geometric_median(spark, any_dir))
    for (prefix, count, lat, lng, total_distance), (expected_prefix, coords) in zip(
        result, query_duckdb(any_dir, sql)[1], strict=True
    ):
        points = np.array(coords) @ [1, 1j]
        assert (prefix, count) == (expected_prefix, len(points))
        assert total_distance == pytest.approx(np.abs(points - complex(lat, lng)).sum())
        assert total_distance <= 1.001 * min(
            np.abs(points - candidate).sum() for candidate in points
        )


def test_complaint_topics_separate_delivery_from_product(spark, tmp_path):
    # Synthetic complaints. Most, but not all, delivery complaints belong to late orders.
    complaints = {
        "delivery": [
            f"The {subject} {issue}."
            for subject in ("parcel", "courier")
            for issue in ("came late", "got lost")
        ],
        "product": [
            f"The {subject} {issue}!"
            for subject in ("handle", "fabric")
            for issue in ("is broken", "feels cheap")
        ],
    }
    rng, orders, reviews = random.Random(0), [], []
    for i in range(900):
        theme = "product" if i % 3 else "delivery"
        is_late = rng.random() < (0.85 if theme == "delivery" else 0.1)
        orders.append(
            make_order(f"o{i}", delivered=make_timestamp(15 if is_late else 5))
        )
        reviews.append(
            review(f"o{i}", 1, message=" ".join(rng.sample(complaints[theme], 2)))
        )
    ignored_reviews = [
        review("o1", 5, "a", message="Lovely!"),
        review("o1", 1, "b", message="?!"),
        review("o2", 2, "c"),
    ]
    data_dir = write_tables(
        tmp_path,
        orders=orders,
        order_reviews=reviews + ignored_reviews + reviews[:1] * 500,
    )

    topics = jobs.review_complaint_topics(spark, data_dir).collect()

    assert sum(topic.mentions for topic in topics) == 1800
    assert all(topic.example in " ".join(complaints[topic.theme]) for topic in topics)
    assert sum(
        topic.complaint_share for topic in topics if topic.theme == "delivery"
    ) == pytest.approx(1 / 3)


def test_complaint_topics_are_deterministic(spark, sample_dir, tmp_path):
    result = collect_sorted_rows(jobs.review_complaint_topics(spark, sample_dir))
    assert {"delivery", "product"} <= {row[1] for row in result}
    assert (
        collect_sorted_rows(
            jobs.review_complaint_topics(
                spark, write_shuffled_tables(tmp_path, read_tables(sample_dir))
            )
        )
        == result
    )
