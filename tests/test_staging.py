import hashlib
import sys
from datetime import date, datetime

import pytest

from tallyhouse.plans import jobs
from tallyhouse.plans.staging import stage
from tallyhouse.schemas import SOURCE_TABLES
from tests.support import (
    make_arrow_table,
    make_order_item,
    make_order,
    review,
    collect_sorted_rows,
    write_tables,
)


def sellers(spark, zip_prefix):
    return spark.sql(f"SELECT 'x', 's', {zip_prefix}, '', 1").toDF(
        "extra", *SOURCE_TABLES["sellers"]
    )


@pytest.mark.parametrize("prefix", ["'01037'", "1037", "1037D"])
def test_casts_values_and_drops_extra_columns(spark, prefix):
    assert collect_sorted_rows(stage(sellers(spark, prefix), "sellers")) == [
        ("s", 1037, "", "1")
    ]


@pytest.mark.parametrize("prefix", ["'x'", "'40.0'", "2.5D", "1e30D"])
def test_invalid_cast_raises(spark, prefix):
    with pytest.raises(Exception, match="CAST_"):
        stage(sellers(spark, prefix), "sellers").collect()


def test_numeric_to_timestamp_cast_raises(spark):
    orders = spark.createDataFrame(make_arrow_table("orders", [make_order("a")]))
    with pytest.raises(Exception, match="CAST_"):
        stage(
            orders.selectExpr(
                "* EXCEPT (order_approved_at)", "20230517 AS order_approved_at"
            ),
            "orders",
        ).collect()


def test_missing_column_raises(spark):
    with pytest.raises(Exception, match="seller_city"):
        stage(sellers(spark, "1").drop("seller_city"), "sellers")


def test_trims_only_leading_and_trailing_whitespace_from_comments(spark):
    # Python treats four separator control characters as whitespace, but Unicode does not.
    whitespace = "".join(filter(str.isspace, map(chr, range(sys.maxunicode)))).replace(
        "\x1c\x1d\x1e\x1f", ""
    )
    preserved_texts = ["\N{ZERO WIDTH SPACE}", f"a{whitespace * 2000}b"]
    raw = make_arrow_table(
        "order_reviews",
        [
            review("o", 5, message=whitespace + text + whitespace)
            for text in ["", *preserved_texts]
        ],
    )
    cleaned = stage(spark.createDataFrame(raw), "order_reviews").collect()
    assert [row.review_comment_message for row in cleaned] == [None, *preserved_texts]


def test_surrogate_keys_distinguish_null_from_empty_string(spark):
    raw = make_arrow_table(
        "order_items",
        [make_order_item("é", 12), make_order_item("", 12), make_order_item(None, 12)],
    )
    keys = [
        row.surrogate_key
        for row in stage(spark.createDataFrame(raw), "order_items").collect()
    ]
    assert keys[0] == hashlib.md5("é-12".encode()).hexdigest() and len(set(keys)) == 3


def test_timestamps_are_utc_regardless_of_session_time_zone(spark, settings, tmp_path):
    settings({"spark.sql.session.timeZone": "Asia/Tokyo"})
    near_midnight = datetime(2023, 3, 1, 23, 30)
    data_dir = write_tables(
        tmp_path,
        order_reviews=[
            {
                **review("o", 5, answered=near_midnight),
                "review_creation_date": near_midnight,
            }
        ],
    )
    staged = jobs.stage_order_reviews(spark, data_dir)
    assert collect_sorted_rows(
        staged, "review_creation_date", "review_answer_timestamp"
    ) == [(date(2023, 3, 1), near_midnight)]
    assert collect_sorted_rows(
        spark.table("staged_order_reviews")
    ) == collect_sorted_rows(staged)
