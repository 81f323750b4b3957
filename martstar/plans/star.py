"""Clean -> star: five dimensions and the item-level sales fact.

The star keeps the clean layer's natural keys (no surrogate keys, no history).
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martstar.functions import (
    as_money,
    calendar_columns,
    day_of,
    elapsed_days,
    is_canceled,
    is_delivered,
    on_time,
    round_half_even,
)
from martstar.operators.relational import members

STAR_TABLES = ("dim_date", "dim_customer", "dim_product", "dim_seller", "dim_order", "fact_sales")

FACT_COLUMNS = (
    "order_id", "order_item_id", "date_id", "customer_id", "product_id", "seller_id",
    "item_price", "freight_value", "payment_value_allocated", "is_delivered",
    "is_canceled", "is_on_time", "order_item_count", "payment_type", "payment_installments",
)


def dim_date(orders: DataFrame) -> DataFrame:
    """One row per calendar day with at least one purchase, with calendar
    attributes, ordered by day. The distinct days are reduced map-side, so the
    sort only sees one row per day and partition."""
    days = (
        orders.select(day_of(F.col("order_purchase_timestamp")).alias("date_id"))
        .where(F.col("date_id").isNotNull())
        .distinct()
    )
    return days.select("date_id", *calendar_columns(F.col("date_id"))).orderBy("date_id")


def dim_customer(customers: DataFrame) -> DataFrame:
    """Projection of the clean customers."""
    return customers.select(
        "customer_id", "customer_unique_id", "customer_city", "customer_state",
        "customer_zip_code_prefix",
    )


def dim_seller(sellers: DataFrame) -> DataFrame:
    """Projection of the clean sellers."""
    return sellers.select("seller_id", "seller_city", "seller_state", "seller_zip_code_prefix")


def product_volume(length, height, width):
    """Length x height x width rounded half-to-even to 2 places; NULL if any is NULL."""
    return round_half_even(length * height * width)


def dim_product(products: DataFrame) -> DataFrame:
    """One row per clean product row (repeats from a repeated translation stay)."""
    return products.select(
        "product_id",
        "product_category_name",
        "product_category_name_english",
        "product_weight_g",
        product_volume(
            F.col("product_length_cm"), F.col("product_height_cm"), F.col("product_width_cm")
        ).alias("product_volume_cm3"),
    )


def dim_order(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Orders left-joined to their reviews (k reviews give k rows), with floored
    delivery days and delay against the estimate (positive is late)."""
    r = reviews.select("order_id", "review_score")
    joined = orders.join(r, "order_id", "left")
    return joined.select(
        "order_id",
        "order_status",
        "order_purchase_timestamp",
        "order_delivered_customer_date",
        "order_estimated_delivery_date",
        elapsed_days(F.col("order_purchase_timestamp"), F.col("order_delivered_customer_date")).alias(
            "delivery_days"
        ),
        elapsed_days(
            F.col("order_estimated_delivery_date"), F.col("order_delivered_customer_date")
        ).alias("delivery_delay_days"),
        "review_score",
    )


def payment_summary(payments: DataFrame) -> DataFrame:
    """Per order with a clean payment: ``total_payment`` (exact sum of present
    values, 0 if none) and the dominant payment, i.e. the largest single value
    (NULL last), ties to the lowest sequence (NULL last).

    Both come from one grouped aggregate with partial aggregation: the dominant
    row is the minimum of an ordering key, so no window or extra join is needed.
    """
    value = F.col("payment_value")
    seq = F.col("payment_sequential")
    rank_key = F.struct(
        value.isNull().alias("v_null"),
        (-value).alias("v_desc"),
        seq.isNull().alias("s_null"),
        seq.alias("s"),
    )
    return payments.groupBy("order_id").agg(
        F.coalesce(F.sum(as_money(value)), F.lit(0).cast("decimal(28,2)")).cast("double").alias(
            "total_payment"
        ),
        F.min_by(
            F.struct(
                F.col("payment_type").alias("payment_type"),
                F.col("payment_installments").alias("payment_installments"),
                value.alias("payment_value"),
                seq.alias("payment_sequential"),
            ),
            rank_key,
        ).alias("_dominant"),
    )


def dominant_payment(payments: DataFrame) -> DataFrame:
    """Per order, the type and instalments of its largest single payment."""
    return payment_summary(payments).select(
        "order_id",
        "_dominant.payment_type",
        "_dominant.payment_installments",
        "_dominant.payment_value",
        "_dominant.payment_sequential",
    )


def item_totals(items: DataFrame) -> DataFrame:
    """Per order over its clean items: ``sum_prices`` (exact, 0 when every price
    is NULL) and ``order_item_count`` (present item numbers)."""
    return items.groupBy("order_id").agg(
        F.coalesce(F.sum(as_money(F.col("price"))), F.lit(0).cast("decimal(28,2)")).cast(
            "double"
        ).alias("sum_prices"),
        F.count("order_item_id").alias("order_item_count"),
    )


def fact_sales(
    orders: DataFrame,
    order_items: DataFrame,
    order_payments: DataFrame,
    products: DataFrame,
    customers: DataFrame,
) -> DataFrame:
    """One row per sold item with its pro-rated share of the order's payment.

    Totals are taken over all clean items and payments of the order *before*
    unknown products and customers are removed, so surviving rows are not
    rescaled. The allocation keeps the grouping total * (price / sum_prices)
    and rounds each row alone, so three equal items of 100.00 get 33.33 each.

    Plan: per-order aggregates are partial aggregates; every join is on
    ``order_id`` except the two membership tests, which are semi joins that
    adaptive execution turns into broadcasts when the dimension is small and
    splits when one product or customer is hot.
    """
    # What the fact shows of an order is derived before the joins, which then move less.
    o = orders.where(F.col("order_purchase_timestamp").isNotNull()).select(
        "order_id",
        "customer_id",
        day_of(F.col("order_purchase_timestamp")).alias("date_id"),
        is_delivered(F.col("order_status")).alias("is_delivered"),
        is_canceled(F.col("order_status")).alias("is_canceled"),
        on_time(F.col("order_delivered_customer_date"), F.col("order_estimated_delivery_date")).alias(
            "is_on_time"
        ),
    )
    items = order_items.select(
        "order_id", "order_item_id", "product_id", "seller_id", "price", "freight_value"
    )
    fact = (
        items.join(o, "order_id", "inner")
        .join(item_totals(order_items), "order_id", "inner")
        .join(payment_summary(order_payments), "order_id", "inner")
        .where(F.col("sum_prices") > F.lit(0.0))
    )
    fact = members(fact, "product_id", products, "product_id")
    fact = members(fact, "customer_id", customers, "customer_id")
    allocated = F.col("total_payment") * F.try_divide(F.col("price"), F.col("sum_prices"))
    return fact.select(
        "order_id",
        "order_item_id",
        "date_id",
        "customer_id",
        "product_id",
        "seller_id",
        F.col("price").alias("item_price"),
        "freight_value",
        round_half_even(allocated).alias("payment_value_allocated"),
        "is_delivered",
        "is_canceled",
        "is_on_time",
        "order_item_count",
        F.col("_dominant.payment_type").alias("payment_type"),
        F.col("_dominant.payment_installments").alias("payment_installments"),
    )


def star_schema(clean: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """The five dimensions and the fact from the clean layer."""
    d_customer = dim_customer(clean["customers"])
    d_product = dim_product(clean["products"])
    return {
        "dim_date": dim_date(clean["orders"]),
        "dim_customer": d_customer,
        "dim_product": d_product,
        "dim_seller": dim_seller(clean["sellers"]),
        "dim_order": dim_order(clean["orders"], clean["order_reviews"]),
        "fact_sales": fact_sales(
            clean["orders"],
            clean["order_items"],
            clean["order_payments"],
            d_product,
            d_customer,
        ),
    }


def order_payment_totals(items: DataFrame, payments: DataFrame) -> DataFrame:
    """Per order found in items or payments: item price total and count (NULL
    without items) and payment total (NULL without payments)."""
    pay = payments.groupBy("order_id").agg(
        F.coalesce(F.sum(as_money(F.col("payment_value"))), F.lit(0).cast("decimal(28,2)"))
        .cast("double")
        .alias("total_payment")
    )
    return item_totals(items).join(pay, "order_id", "full_outer").select(
        "order_id", "sum_prices", "order_item_count", "total_payment"
    )
