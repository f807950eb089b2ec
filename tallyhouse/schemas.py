"""Schemas and keys of the marketplace source tables."""

# Column names and types of the nine source tables. Spelling and order match the source files.
SOURCE_TABLES = {
    "customers": {
        "customer_id": "string",
        "customer_unique_id": "string",
        "customer_zip_code_prefix": "bigint",
        "customer_city": "string",
        "customer_state": "string",
    },
    "geolocation": {
        "geolocation_zip_code_prefix": "bigint",
        "geolocation_lat": "double",
        "geolocation_lng": "double",
        "geolocation_city": "string",
        "geolocation_state": "string",
    },
    "order_items": {
        "order_id": "string",
        "order_item_id": "bigint",
        "product_id": "string",
        "seller_id": "string",
        "shipping_limit_date": "timestamp",
        "price": "double",
        "freight_value": "double",
    },
    "order_payments": {
        "order_id": "string",
        "payment_sequential": "bigint",
        "payment_type": "string",
        "payment_installments": "bigint",
        "payment_value": "double",
    },
    "order_reviews": {
        "review_id": "string",
        "order_id": "string",
        "review_score": "bigint",
        "review_comment_title": "string",
        "review_comment_message": "string",
        "review_creation_date": "timestamp",
        "review_answer_timestamp": "timestamp",
    },
    "orders": {
        "order_id": "string",
        "customer_id": "string",
        "order_status": "string",
        "order_purchase_timestamp": "timestamp",
        "order_approved_at": "timestamp",
        "order_delivered_carrier_date": "timestamp",
        "order_delivered_customer_date": "timestamp",
        "order_estimated_delivery_date": "timestamp",
    },
    "products": {
        "product_id": "string",
        "product_category_name": "string",
        "product_name_lenght": "bigint",
        "product_description_lenght": "bigint",
        "product_photos_qty": "bigint",
        "product_weight_g": "bigint",
        "product_length_cm": "bigint",
        "product_height_cm": "bigint",
        "product_width_cm": "bigint",
    },
    "sellers": {
        "seller_id": "string",
        "seller_zip_code_prefix": "bigint",
        "seller_city": "string",
        "seller_state": "string",
    },
    "category_translation": {
        "product_category_name": "string",
        "product_category_name_english": "string",
    },
}

# Incremental feeds between full deliveries: updates to individual orders, and landing files with their content.
FEEDS = {
    "order_updates": {**SOURCE_TABLES["orders"], "extracted_at": "timestamp"},
    "landing_files": {
        "file_id": "bigint",
        "delivery_id": "bigint",
        "file_name": "string",
        "landed_at": "timestamp",
        "content": "string",
    },
}

RAW_COLUMNS = {**SOURCE_TABLES, **FEEDS}

# Maps each file in a complete delivery to its target table.
MANIFEST = {f"{table}.csv": table for table in SOURCE_TABLES}

# All-string tables, whose header is indistinguishable from data. They are read by position, skipping the header.
DECLARED_TABLES = ("category_translation",)

# Tables that need two columns to uniquely identify a row.
COMPOSITE_KEYS = {
    "order_items": ("order_id", "order_item_id"),
    "order_payments": ("order_id", "payment_sequential"),
    "order_reviews": ("review_id", "order_id"),
}

# Lookup key for each table: the composite key if it has one, otherwise the first column.
ROW_KEYS = {
    table: COMPOSITE_KEYS.get(table, tuple(columns)[:1])
    for table, columns in SOURCE_TABLES.items()
}


def get_raw_ddl(table: str) -> str:
    """Return the declared schema of a source table or feed as a DDL string."""
    return ", ".join(
        f"{name} {data_type}" for name, data_type in RAW_COLUMNS[table].items()
    )
