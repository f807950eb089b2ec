"""Test data builders and assertion helpers for small synthetic marketplace datasets."""

import math
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from tallyhouse.operators import joins
from tallyhouse.schemas import RAW_COLUMNS
from tallyhouse.sources.raw import raw_name, get_raw_path

START = datetime(2023, 3, 1)

ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us"),
}
SQL_TYPES = {"string": "VARCHAR", "timestamp_ntz": "TIMESTAMP"}

# Disable partition coalescing and automatic broadcast joins so that small inputs run like large ones.
FORCE_SHUFFLE_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def force_large_table_joins(monkeypatch, hot_key_rows=100):
    """Lower the join thresholds so that small inputs use the large-table join strategies."""
    monkeypatch.setattr(joins, "CHEAP_SHUFFLE_BYTES", 0)
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", hot_key_rows)


@contextmanager
def changed_settings(spark, values):
    original_values = {key: spark.conf.get(key) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def make_timestamp(days=0, **timedelta_kwargs):
    """Return a timestamp at the given offset from ``START``."""
    return START + timedelta(days=days, **timedelta_kwargs)


def make_order(
    order_id,
    purchased_at=START,
    delivered=make_timestamp(5),
    estimate=make_timestamp(10),
    status="delivered",
    **extra_columns,
):
    return {
        "order_id": order_id,
        "customer_id": f"c-{order_id}",
        "order_status": status,
        "order_purchase_timestamp": purchased_at,
        "order_delivered_customer_date": delivered,
        "order_estimated_delivery_date": estimate,
        **extra_columns,
    }


def make_customer(order_id, customer_unique_id, state="AA", prefix=None):
    return {
        "customer_id": f"c-{order_id}",
        "customer_unique_id": customer_unique_id,
        "customer_state": state,
        "customer_zip_code_prefix": prefix,
    }


def make_order_item(
    order_id, order_item_id=1, product="p", seller="s", price=10.0, **extra_columns
):
    return {
        "order_id": order_id,
        "order_item_id": order_item_id,
        "product_id": product,
        "seller_id": seller,
        "price": price,
        **extra_columns,
    }


def review(order_id, score, review_id="r", answered=make_timestamp(20), message=None):
    return {
        "review_id": review_id,
        "order_id": order_id,
        "review_score": score,
        "review_answer_timestamp": answered,
        "review_comment_message": message,
    }


def make_product(product_id, category, **extra_columns):
    return {
        "product_id": product_id,
        "product_category_name": category,
        **extra_columns,
    }


def make_translation(name, english_name):
    return {
        "product_category_name": name,
        "product_category_name_english": english_name,
    }


def make_geolocation(prefix, lat, lng, city=None, state=None):
    return dict(zip(RAW_COLUMNS["geolocation"], (prefix, lat, lng, city, state)))


def make_arrow_table(table, rows):
    """Build an Arrow table from dictionaries, filling missing columns with null."""
    schema = pa.schema(
        (name, ARROW_TYPES[dtype]) for name, dtype in RAW_COLUMNS[table].items()
    )
    return pa.Table.from_pylist(list(rows), schema)


def write_tables(folder, **rows):
    """Write all raw tables to ``folder`` as Parquet. Omitted tables are written empty."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    for table in RAW_COLUMNS:
        pq.write_table(
            make_arrow_table(table, rows.pop(table, [])),
            get_raw_path(str(folder), table),
        )
    assert not rows, f"unknown tables: {list(rows)}"
    return str(folder)


def read_tables(data_dir):
    """Read all raw tables in ``data_dir`` into the format that ``write_tables`` accepts."""
    return {
        table: pq.read_table(get_raw_path(data_dir, table)).to_pylist()
        for table in RAW_COLUMNS
    }


def query_duckdb(data_dir, sql):
    """Run SQL in DuckDB over the raw tables and return the result's (column, type) pairs and rows."""
    with duckdb.connect() as connection:
        for table in RAW_COLUMNS:
            connection.read_parquet(get_raw_path(data_dir, table)).create_view(
                raw_name(table)
            )
        result = connection.sql(sql)
        return list(zip(result.columns, map(str, result.types))), result.fetchall()


def collect_sorted_rows(df, *columns):
    """Collect a DataFrame's rows as a sorted list of tuples."""
    return sort_rows((df.select(*columns) if columns else df).collect())


def sort_rows(rows):
    def sort_key(row):
        return [
            (value is not None, round(value, 6) if isinstance(value, float) else value)
            for value in row
        ]

    return sorted(map(tuple, rows), key=sort_key)


def assert_same_rows(actual, expected):
    """Assert that rows are equal as multisets, tolerating floating-point error from summation order."""

    def values_match(a, b):
        both_doubles = isinstance(a, float) and isinstance(b, float)
        return (
            math.isclose(a, b, rel_tol=1e-10, abs_tol=1e-12) if both_doubles else a == b
        )

    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df, data_dir, sql):
    """Assert that ``df`` has the same column names, types and rows as the SQL result from DuckDB."""
    expected_schema, expected_rows = query_duckdb(data_dir, sql)
    actual_schema = [
        (name, SQL_TYPES.get(dtype, dtype.upper())) for name, dtype in df.dtypes
    ]
    assert actual_schema == expected_schema, f"{actual_schema} != {expected_schema}"
    assert_same_rows(df.collect(), expected_rows)


def reference_connected_components(linked_sets):
    """Merge overlapping sets into connected components and return (node, smallest node, component size) tuples."""
    component_by_node = {}
    for nodes in linked_sets:
        components = sorted(
            (component_by_node.setdefault(node, {node}) for node in nodes), key=len
        )
        for component in components[:-1]:
            if component is not components[-1]:
                components[-1] |= component
                component_by_node.update(dict.fromkeys(component, components[-1]))
    return sorted(
        (node, min(component), len(component))
        for node, component in component_by_node.items()
    )


def get_scan_row_counts(df, path_substring):
    """Return the row count of each scan of matching files in the executed plan. A reused exchange's scan counts once."""
    scan_counts = {}
    nodes = [df._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        node_type = node.getClass().getSimpleName()
        if node_type == "AdaptiveSparkPlanExec":
            nodes.append(node.executedPlan())
        elif node_type.endswith("QueryStageExec"):
            nodes.append(node.plan())
        elif node_type == "ReusedExchangeExec":
            nodes.append(node.child())
        elif (
            node_type == "FileSourceScanExec"
            and path_substring in node.relation().location().rootPaths().toString()
        ):
            metric = node.metrics().apply("numOutputRows")
            scan_counts[metric.id()] = metric.value()
        else:
            nodes.extend(
                node.children().apply(index) for index in range(node.children().size())
            )
    return list(scan_counts.values())
