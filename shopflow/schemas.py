"""Declared schemas of the raw feeds and the value domains the checks use."""

from __future__ import annotations

from pyspark.sql import types as T

RAW_USERS = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("signup_date", T.DateType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

RAW_PRODUCTS = T.StructType(
    [
        T.StructField("product_id", T.StringType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("brand", T.StringType()),
        T.StructField("price", T.DecimalType(10, 2)),
        T.StructField("rating", T.DecimalType(3, 2)),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

RAW_ORDERS = T.StructType(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("order_date", T.TimestampNTZType()),
        T.StructField("order_status", T.StringType()),
        T.StructField("total_amount", T.DecimalType(10, 2)),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

RAW_ORDER_ITEMS = T.StructType(
    [
        T.StructField("order_item_id", T.StringType()),
        T.StructField("order_id", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("item_price", T.DecimalType(10, 2)),
        T.StructField("item_total", T.DecimalType(10, 2)),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

RAW_SCHEMAS = {
    "raw_users": RAW_USERS,
    "raw_products": RAW_PRODUCTS,
    "raw_orders": RAW_ORDERS,
    "raw_order_items": RAW_ORDER_ITEMS,
}

# Business key of each raw feed.
RAW_KEYS = {
    "raw_users": ["user_id"],
    "raw_products": ["product_id"],
    "raw_orders": ["order_id"],
    "raw_order_items": ["order_item_id", "order_id"],
}

# Landing-file prefix of each feed and the raw table it appends to.
FEED_PREFIXES = {
    "products": "products/",
    "users": "users/",
    "orders": "orders/",
    "order_items": "order_items/",
}
FEED_TABLES = {
    "products": "raw_products",
    "users": "raw_users",
    "orders": "raw_orders",
    "order_items": "raw_order_items",
}

# Value domains declared by the data checks.
ORDER_STATUSES = ["COMPLETED", "PROCESSING", "CANCELLED", "RETURNED", "SHIPPED"]
PRODUCT_CATEGORIES = [
    "GROCERIES",
    "TOYS",
    "SPORTS",
    "BEAUTY",
    "HOME & KITCHEN",
    "BOOKS",
    "CLOTHING",
    "ELECTRONICS",
    "PET SUPPLIES",
    "AUTOMOTIVE",
]
GENDER_CODES = ["M", "F", "U"]
TIERS = ["GOLD", "SILVER", "BRONZE", "NEW MEMBER"]

# Spend bounds that each loyalty tier is checked against (inclusive; None = open).
TIER_SPEND_BOUNDS = {
    "GOLD": (500, None),
    "SILVER": (200, 499.99),
    "BRONZE": (1, 199.99),
    "NEW MEMBER": (0, 0),
}
