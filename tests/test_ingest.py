import pytest
from pyspark.errors import PySparkException

from tallyhouse.landing.ingest import DeliveryError, load_delivery
from tallyhouse.sources.csv_files import reporting_faults

SELLERS_HEADER = "seller_id,seller_zip_code_prefix,seller_city,seller_state\n"
CUSTOMERS_HEADER = "customer_id,customer_unique_id,customer_zip_code_prefix,customer_city,customer_state\n"
PAYMENTS_HEADER = (
    "order_id,payment_sequential,payment_type,payment_installments,payment_value\n"
)


def test_reports_malformed_records_and_type_errors_together(spark, tmp_path):
    # The invalid records are synthetic test data.
    csv_by_table = {
        "sellers": SELLERS_HEADER + "s1,1,town,AA\ns2,2\n",
        "customers": CUSTOMERS_HEADER
        + 'c1,p1,1,"two\nlines",AA\nc2,p2,2,town,AA,surplus\n',
        "order_payments": PAYMENTS_HEADER + "o1,1,voucher,1,12d\n",
    }
    for table, text in csv_by_table.items():
        (tmp_path / f"{table}.csv").write_text(text)

    with pytest.raises(DeliveryError) as exc_info:
        load_delivery(
            spark,
            str(tmp_path),
            str(tmp_path / "load"),
            {f"{table}.csv": table for table in csv_by_table},
        )

    sellers_error, customers_error, payments_error = exc_info.value.problems
    assert sellers_error == "sellers: Malformed CSV record: s2,2"
    assert customers_error.startswith("customers: ") and customers_error.endswith(
        "too many fields: c2,p2,2,town,AA,surplus"
    )
    assert payments_error.startswith("order_payments.payment_value: ")


def test_unrelated_spark_errors_are_not_reported_as_input_errors(spark):
    with pytest.raises(PySparkException, match="disk full"), reporting_faults():
        spark.sql("SELECT raise_error('disk full')").collect()
