"""Declared schemas of the nine raw marketplace extracts.

Timestamps and review scores arrive as text exactly as exported, so they are
declared as strings here and parsed by the cleaners.
"""

from __future__ import annotations

from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType


def _schema(*cols: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in cols])


S, L, D = StringType(), LongType(), DoubleType()

ORDERS = _schema(
    ("order_id", S), ("customer_id", S), ("order_status", S),
    ("order_purchase_timestamp", S), ("order_approved_at", S),
    ("order_delivered_carrier_date", S), ("order_delivered_customer_date", S),
    ("order_estimated_delivery_date", S),
)
ITEMS = _schema(
    ("order_id", S), ("order_item_id", L), ("product_id", S), ("seller_id", S),
    ("shipping_limit_date", S), ("price", D), ("freight_value", D),
)
PRODUCTS = _schema(
    ("product_id", S), ("product_category_name", S),
    ("product_name_lenght", D), ("product_description_lenght", D),
    ("product_photos_qty", D), ("product_weight_g", D), ("product_length_cm", D),
    ("product_height_cm", D), ("product_width_cm", D),
)
CUSTOMERS = _schema(
    ("customer_id", S), ("customer_unique_id", S), ("customer_zip_code_prefix", L),
    ("customer_city", S), ("customer_state", S),
)
PAYMENTS = _schema(
    ("order_id", S), ("payment_sequential", L), ("payment_type", S),
    ("payment_installments", L), ("payment_value", D),
)
REVIEWS = _schema(
    ("review_id", S), ("order_id", S), ("review_score", S),
    ("review_comment_title", S), ("review_comment_message", S),
    ("review_creation_date", S), ("review_answer_timestamp", S),
)
TRANSLATION = _schema(("product_category_name", S), ("product_category_name_english", S))
SELLERS = _schema(
    ("seller_id", S), ("seller_zip_code_prefix", L), ("seller_city", S), ("seller_state", S),
)
GEOLOCATION = _schema(
    ("geolocation_zip_code_prefix", L), ("geolocation_lat", D), ("geolocation_lng", D),
    ("geolocation_city", S), ("geolocation_state", S),
)

# Logical table name -> (file stem, declared schema, columns the cleaner needs).
RAW_TABLES: dict[str, tuple[str, StructType, tuple[str, ...]]] = {
    "orders": ("shop_orders", ORDERS, ("order_id", "customer_id")),
    "items": ("order_lines", ITEMS, ("order_id", "product_id", "price", "freight_value")),
    "products": ("shop_products", PRODUCTS, ("product_id", "product_category_name")),
    "customers": ("shop_customers", CUSTOMERS, ("customer_id", "customer_city", "customer_state")),
    "payments": (
        "order_payments", PAYMENTS,
        ("order_id", "payment_type", "payment_installments", "payment_value"),
    ),
    "reviews": ("order_reviews", REVIEWS, ("review_id", "order_id", "review_score")),
    "translation": (
        "category_names", TRANSLATION,
        ("product_category_name", "product_category_name_english"),
    ),
    "sellers": ("shop_sellers", SELLERS, ("seller_id", "seller_city", "seller_state")),
    "geolocation": (
        "geo_points", GEOLOCATION,
        ("geolocation_zip_code_prefix", "geolocation_lat", "geolocation_lng"),
    ),
}

# Tables the item master and the analyses are built from.
MASTER_INPUTS = ("orders", "items", "products", "customers", "payments", "reviews", "translation")
