"""Explicit schemas for the input tables, so that no job depends on schema inference."""

from collections.abc import Mapping

Schema = Mapping[str, str]

# Column names and types of the marketplace's daily export, in file order. Timestamps arrive as strings, zip
# prefixes are strings to preserve leading zeros, and "lenght" is the export's own spelling.
RAW_SCHEMAS: dict[str, Schema] = {
    "raw_orders": {
        "order_id": "string",
        "customer_id": "string",
        "order_status": "string",
        "order_purchase_timestamp": "string",
        "order_approved_at": "string",
        "order_delivered_carrier_date": "string",
        "order_delivered_customer_date": "string",
        "order_estimated_delivery_date": "string",
    },
    "raw_order_items": {
        "order_id": "string",
        "order_item_id": "int",
        "product_id": "string",
        "seller_id": "string",
        "shipping_limit_date": "string",
        "price": "double",
        "freight_value": "double",
    },
    "raw_order_payments": {
        "order_id": "string",
        "payment_sequential": "int",
        "payment_type": "string",
        "payment_installments": "int",
        "payment_value": "double",
    },
    "raw_order_reviews": {
        "review_id": "string",
        "order_id": "string",
        "review_score": "int",
        "review_comment_title": "string",
        "review_comment_message": "string",
        "review_creation_date": "string",
        "review_answer_timestamp": "string",
    },
    "raw_customers": {
        "customer_id": "string",
        "customer_unique_id": "string",
        "customer_zip_code_prefix": "string",
        "customer_city": "string",
        "customer_state": "string",
    },
    "raw_sellers": {
        "seller_id": "string",
        "seller_zip_code_prefix": "string",
        "seller_city": "string",
        "seller_state": "string",
    },
    "raw_products": {
        "product_id": "string",
        "product_category_name": "string",
        "product_name_lenght": "int",
        "product_description_lenght": "int",
        "product_photos_qty": "int",
        "product_weight_g": "double",
        "product_length_cm": "double",
        "product_height_cm": "double",
        "product_width_cm": "double",
    },
    "raw_product_category_translation": {
        "product_category_name": "string",
        "product_category_name_english": "string",
    },
}

# Incremental feeds received between exports: order updates and individual CSV files.
FEED_SCHEMAS: dict[str, Schema] = {
    "raw_order_updates": {
        "update_id": "bigint",
        "exported_at": "timestamp_ntz",
        **RAW_SCHEMAS["raw_orders"],
    },
    "export_files": {
        "file_id": "bigint",
        "target_table": "string",
        "received_at": "timestamp_ntz",
        "csv_text": "string",
    },
}

SCHEMAS = RAW_SCHEMAS | FEED_SCHEMAS


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for ``spark.read.schema``."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in schema.items())
