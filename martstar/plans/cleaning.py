"""Raw -> clean: typed, de-duplicated tables.

Each cleaner filters required fields on the raw text, keeps the earliest export
row per key and parses values. The order of those steps matters: the filter
sees raw text, and items and payments de-duplicate on their *parsed* keys, so
``'1'`` and ``'01'`` collide. Every output has a fixed projection.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martstar.functions import normalize_lower, normalize_upper, parse_timestamp
from martstar.functions.parse import integral_of_text, number_of_text, with_number_texts
from martstar.operators.relational import ORD, keep_first, require_present

ORDER_TIMESTAMPS = (
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
)

CLEAN_TABLES = (
    "customers", "products", "sellers", "orders", "order_items", "order_payments",
    "order_reviews",
)

PRODUCT_MEASURES = ("product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm")


def clean_customers(raw: DataFrame) -> DataFrame:
    """Customers with an id, first row per ``customer_id``, city lower-cased and
    state upper-cased after stripping white space."""
    kept = keep_first(require_present(raw, "customer_id"), ["customer_id"])
    return kept.select(
        "customer_id",
        "customer_unique_id",
        "customer_zip_code_prefix",
        normalize_lower("customer_city").alias("customer_city"),
        normalize_upper("customer_state").alias("customer_state"),
    )


def clean_sellers(raw: DataFrame) -> DataFrame:
    """Sellers with an id, first row per ``seller_id``, normalised city and state."""
    kept = keep_first(require_present(raw, "seller_id"), ["seller_id"])
    return kept.select(
        "seller_id",
        "seller_zip_code_prefix",
        normalize_lower("seller_city").alias("seller_city"),
        normalize_upper("seller_state").alias("seller_state"),
    )


def clean_products_untranslated(raw: DataFrame, keep_ord: bool = False) -> DataFrame:
    """Products with an id, first row per ``product_id``, measures parsed to
    2-place numbers and the photo count to an integer. One row per product."""
    kept = keep_first(require_present(raw, "product_id"), ["product_id"])
    kept = with_number_texts(kept, [*PRODUCT_MEASURES, "product_photos_qty"])
    cols = [
        "product_id",
        "product_category_name",
        *[number_of_text(c).alias(c) for c in PRODUCT_MEASURES],
        integral_of_text("product_photos_qty").alias("product_photos_qty"),
    ]
    if keep_ord:
        cols.append(ORD)
    return kept.select(*cols)


def translate_categories(products: DataFrame, translation: DataFrame) -> DataFrame:
    """Left-join the English category name, NULL matching NULL.

    The lookup is never de-duplicated, so a category with k rows gives k rows.
    It is a fixed-size table; Spark broadcasts it from its scan statistics.
    """
    t = translation.select(
        F.col("product_category_name").alias("_t_category"),
        "product_category_name_english",
    )
    joined = products.join(
        t, products["product_category_name"].eqNullSafe(t["_t_category"]), "left"
    )
    return joined.drop("_t_category")


def clean_products(raw: DataFrame, translation: DataFrame) -> DataFrame:
    """Clean products with the English category name folded in."""
    translated = translate_categories(clean_products_untranslated(raw), translation)
    return translated.select(
        "product_id",
        "product_category_name",
        "product_category_name_english",
        *PRODUCT_MEASURES,
        "product_photos_qty",
    )


def clean_orders(raw: DataFrame, keep_ord: bool = False) -> DataFrame:
    """Orders with order and customer ids, first row per ``order_id``, five
    timestamps parsed. Status is kept as exported."""
    parsed = require_present(raw, "order_id", "customer_id").select(
        "order_id",
        "customer_id",
        "order_status",
        *[parse_timestamp(c).alias(c) for c in ORDER_TIMESTAMPS],
        ORD,
    )
    kept = keep_first(parsed, ["order_id"])
    return kept if keep_ord else kept.drop(ORD)


def parse_order_items(raw: DataFrame) -> DataFrame:
    """Item lines that carry order, item number, price and freight, parsed."""
    required = require_present(raw, "order_id", "order_item_id", "price", "freight_value")
    texts = with_number_texts(required, ["order_item_id", "price", "freight_value"])
    return texts.select(
        "order_id",
        integral_of_text("order_item_id").alias("order_item_id"),
        "product_id",
        "seller_id",
        parse_timestamp("shipping_limit_date").alias("shipping_limit_date"),
        number_of_text("price").alias("price"),
        number_of_text("freight_value").alias("freight_value"),
        ORD,
    )


ITEM_KEYS = ("order_id", "order_item_id")
ITEM_COLUMNS = (
    "order_id", "order_item_id", "product_id", "seller_id", "shipping_limit_date",
    "price", "freight_value",
)


def clean_order_items(raw: DataFrame, keep_ord: bool = False) -> DataFrame:
    """Parsed item lines, first line per order and parsed item number."""
    kept = keep_first(parse_order_items(raw), list(ITEM_KEYS))
    return kept.select(*ITEM_COLUMNS, *([ORD] if keep_ord else []))


def parse_order_payments(raw: DataFrame) -> DataFrame:
    """Payment lines with order and value, parsed; missing instalments are 1."""
    required = require_present(raw, "order_id", "payment_value")
    texts = with_number_texts(required, ["payment_sequential", "payment_installments", "payment_value"])
    return texts.select(
        "order_id",
        integral_of_text("payment_sequential").alias("payment_sequential"),
        "payment_type",
        F.coalesce(integral_of_text("payment_installments"), F.lit(1).cast("long")).alias(
            "payment_installments"
        ),
        number_of_text("payment_value").alias("payment_value"),
        ORD,
    )


def clean_order_payments(raw: DataFrame) -> DataFrame:
    """Parsed payments, first row per order and parsed sequence number."""
    kept = keep_first(parse_order_payments(raw), ["order_id", "payment_sequential"])
    return kept.select(
        "order_id", "payment_sequential", "payment_type", "payment_installments", "payment_value"
    )


def clean_order_reviews(raw: DataFrame) -> DataFrame:
    """Reviews with review and order ids, first row per ``review_id`` alone,
    score and two dates parsed. Out-of-range scores stay."""
    texts = with_number_texts(require_present(raw, "review_id", "order_id"), ["review_score"])
    parsed = texts.select(
        "review_id",
        "order_id",
        integral_of_text("review_score").alias("review_score"),
        parse_timestamp("review_creation_date").alias("review_creation_date"),
        parse_timestamp("review_answer_timestamp").alias("review_answer_timestamp"),
        ORD,
    )
    return keep_first(parsed, ["review_id"]).drop(ORD)


def clean_layer(raw: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """The seven clean tables from the eight raw ones (the category
    translation is folded into products)."""
    return {
        "customers": clean_customers(raw["customers"]),
        "products": clean_products(raw["products"], raw["product_category_translation"]),
        "sellers": clean_sellers(raw["sellers"]),
        "orders": clean_orders(raw["orders"]),
        "order_items": clean_order_items(raw["order_items"]),
        "order_payments": clean_order_payments(raw["order_payments"]),
        "order_reviews": clean_order_reviews(raw["order_reviews"]),
    }


# Required-field filter and de-duplication key of each cleaner, used to count
# how many rows the keep-first step removes.
def dedup_inputs(raw: Mapping[str, DataFrame]) -> dict[str, tuple[DataFrame, list[str]]]:
    """For each cleaner: the rows that pass its filter (keys parsed where the
    cleaner parses them) and its de-duplication key."""
    return {
        "customers": (require_present(raw["customers"], "customer_id"), ["customer_id"]),
        "products": (require_present(raw["products"], "product_id"), ["product_id"]),
        "sellers": (require_present(raw["sellers"], "seller_id"), ["seller_id"]),
        "orders": (require_present(raw["orders"], "order_id", "customer_id"), ["order_id"]),
        "order_items": (parse_order_items(raw["order_items"]), list(ITEM_KEYS)),
        "order_payments": (
            parse_order_payments(raw["order_payments"]),
            ["order_id", "payment_sequential"],
        ),
        "order_reviews": (require_present(raw["order_reviews"], "review_id", "order_id"), ["review_id"]),
    }
