"""Sales analytics over the item-level wide sales table: KPIs, price statistics,
outliers and the wide table's quality report."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martstar.functions import (
    as_money,
    is_canceled,
    is_delivered,
    money_sum0,
    on_time_strict,
    percent,
    ratio,
    round_half_even,
)
from martstar.plans.cleaning import translate_categories

WIDE_COLUMNS = (
    "order_id", "order_item_id", "product_id", "seller_id", "shipping_limit_date", "price",
    "freight_value", "customer_id", "order_status", "order_purchase_timestamp",
    "order_approved_at", "order_delivered_carrier_date", "order_delivered_customer_date",
    "order_estimated_delivery_date", "product_category_name", "product_weight_g",
    "product_length_cm", "product_height_cm", "product_width_cm", "product_photos_qty",
    "product_category_name_english", "payment_value", "is_delivered", "is_canceled",
    "is_on_time",
)

KPI_NAMES = (
    "gmv", "revenue", "total_orders", "total_freight", "cancellation_rate",
    "on_time_delivery", "aov",
)

# Columns whose missing values the wide quality report counts.
WIDE_NULL_COLUMNS = (
    "order_id", "product_id", "price", "freight_value", "payment_value", "order_status",
    "order_purchase_timestamp", "order_delivered_customer_date",
    "order_estimated_delivery_date", "product_category_name_english",
)


def payment_totals(payments: DataFrame) -> DataFrame:
    """Per order with a payment row: exact total of present values, 0 if none."""
    return payments.groupBy("order_id").agg(money_sum0(F.col("payment_value")).alias("payment_value"))


def wide_sales(
    items: DataFrame,
    orders: DataFrame,
    products_untranslated: DataFrame,
    translation: DataFrame,
    payments: DataFrame,
) -> DataFrame:
    """Items with their order (inner), translated product (left; a category
    with k translations repeats the item k times) and the order's payment total
    (left; NULL without a payment row), plus status and strict on-time flags."""
    products = translate_categories(products_untranslated, translation)
    o = orders.select(
        "order_id", "customer_id", "order_status", "order_purchase_timestamp",
        "order_approved_at", "order_delivered_carrier_date", "order_delivered_customer_date",
        "order_estimated_delivery_date",
    )
    wide = (
        items.select(
            "order_id", "order_item_id", "product_id", "seller_id", "shipping_limit_date",
            "price", "freight_value",
        )
        .join(o, "order_id", "inner")
        .join(products, "product_id", "left")
        .join(payment_totals(payments), "order_id", "left")
    )
    return wide.select(
        *[c for c in WIDE_COLUMNS if c not in ("is_delivered", "is_canceled", "is_on_time")],
        is_delivered(F.col("order_status")).alias("is_delivered"),
        is_canceled(F.col("order_status")).alias("is_canceled"),
        on_time_strict(
            F.col("order_delivered_customer_date"), F.col("order_estimated_delivery_date")
        ).alias("is_on_time"),
    )


def wide_prices(
    items: DataFrame, orders: DataFrame, products_untranslated: DataFrame, translation: DataFrame
) -> DataFrame:
    """Keys and prices of the wide table's rows: payments neither add nor remove rows there."""
    products = translate_categories(products_untranslated, translation).select("product_id")
    return (
        items.select("order_id", "order_item_id", "product_id", "price")
        .join(orders.select("order_id"), "order_id", "inner")
        .join(products, "product_id", "left")
        .select("order_id", "order_item_id", "product_id", "price")
    )


def _order_grain(wide: DataFrame) -> DataFrame:
    """Reduce the wide table to one row per order before counting distinct
    orders: exact money sums, the order's payment total and its flags. This
    avoids one shuffle of every row per distinct count."""
    return wide.groupBy("order_id").agg(
        F.sum(as_money(F.col("price"))).alias("_price"),
        F.sum(as_money(F.col("payment_value"))).alias("_payment_rows"),
        F.max(as_money(F.col("payment_value"))).alias("_payment_order"),
        F.sum(as_money(F.col("freight_value"))).alias("_freight"),
        F.max(F.col("is_canceled")).alias("_canceled"),
        F.max(F.col("is_delivered")).alias("_delivered"),
        F.max(F.col("is_on_time")).alias("_on_time"),
    )


def _kpis(wide: DataFrame, revenue_grain: str) -> DataFrame:
    per_order = _order_grain(wide)
    revenue_col = "_payment_rows" if revenue_grain == "row" else "_payment_order"
    zero = F.lit(0).cast("decimal(38,2)")
    totals = per_order.agg(
        F.coalesce(F.sum("_price"), zero).cast("double").alias("_gmv"),
        F.coalesce(F.sum(revenue_col), zero).cast("double").alias("_revenue"),
        F.count("order_id").alias("_orders"),
        F.coalesce(F.sum("_freight"), zero).cast("double").alias("_freight"),
        F.count_if(F.col("_canceled")).alias("_n_canceled"),
        F.count_if(F.col("_delivered")).alias("_n_delivered"),
        F.count_if(F.col("_on_time")).alias("_n_on_time"),
    )
    return totals.select(
        round_half_even(F.col("_gmv")).alias("gmv"),
        round_half_even(F.col("_revenue")).alias("revenue"),
        F.col("_orders").cast("long").alias("total_orders"),
        round_half_even(F.col("_freight")).alias("total_freight"),
        round_half_even(percent(F.col("_n_canceled"), F.col("_orders"))).alias("cancellation_rate"),
        round_half_even(percent(F.col("_n_on_time"), F.col("_n_delivered"))).alias(
            "on_time_delivery"
        ),
        round_half_even(ratio(F.col("_revenue"), F.col("_orders"))).alias("aov"),
    )


def sales_kpis(wide: DataFrame) -> DataFrame:
    """The seven headline KPIs. Revenue adds the order's payment total once per
    item row, as the report has always defined it; the on-time numerator is not
    limited to delivered orders, so that rate can exceed 100."""
    return _kpis(wide, "row")


def sales_kpis_order_grain(wide: DataFrame) -> DataFrame:
    """The KPIs with revenue counting each order's payment total once."""
    return _kpis(wide, "order")


def price_statistics(wide: DataFrame) -> DataFrame:
    """Mean, median, min, max and population deviation of price, rounded.

    The median is exact (linear interpolation). Spark's exact percentile keeps
    a count per distinct value, which stays small for 2-place money.
    """
    price = F.col("price")
    return wide.agg(
        round_half_even(ratio(F.sum(as_money(price)), F.count(price))).alias("price_mean"),
        round_half_even(F.median(price)).alias("price_median"),
        round_half_even(F.min(price)).alias("price_min"),
        round_half_even(F.max(price)).alias("price_max"),
        round_half_even(F.stddev_pop(price)).alias("price_std"),
    )


def price_fences(wide: DataFrame) -> DataFrame:
    """One row: Q1, Q3 (exact, interpolated) and the 1.5 IQR fences of price."""
    return _fences(_price_counts(wide))


def _price_counts(wide: DataFrame) -> DataFrame:
    """How many rows have each price, so that quantiles and outliers need no second look at the rows."""
    return wide.where(F.col("price").isNotNull()).groupBy("price").agg(F.count(F.lit(1)).alias("_rows"))


def _fences(price_counts: DataFrame) -> DataFrame:
    q = price_counts.agg(F.percentile(F.col("price"), [0.25, 0.75], F.col("_rows")).alias("_q"))
    q = q.select(F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("q3"))
    iqr = F.col("q3") - F.col("q1")
    return q.select(
        "q1", "q3",
        (F.col("q1") - F.lit(1.5) * iqr).alias("low"),
        (F.col("q3") + F.lit(1.5) * iqr).alias("high"),
    )


def _outside_fences(price_counts: DataFrame) -> Column:
    fences = _fences(price_counts).select(F.struct("low", "high").alias("f")).scalar()
    return (F.col("price") < fences.getField("low")) | (F.col("price") > fences.getField("high"))


def price_outliers(wide: DataFrame) -> DataFrame:
    """Wide rows whose price is strictly outside the IQR fences. The fences are
    scalar subqueries, evaluated once and inlined into the filter."""
    return wide.where(_outside_fences(_price_counts(wide))).select(
        "order_id", "order_item_id", "product_id", "price"
    )


def zero_payment_orders(wide: DataFrame) -> DataFrame:
    """Orders whose payment total is exactly 0, with their wide row count.
    Orders without a payment row (NULL total) are not listed."""
    return (
        wide.where(F.col("payment_value") == F.lit(0.0))
        .groupBy("order_id")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )


def wide_quality_report(wide: DataFrame, prices: DataFrame | None = None) -> DataFrame:
    """Quality metrics of the wide table as ``(metric, column, value)`` rows:
    nulls of ten columns, price outliers, max and mean, duplicate item keys and
    zero-payment orders. Percentages are shares of all wide rows.

    The table is reduced once, to items, then orders, then one row. Outliers come
    from the counts per price; ``prices`` (see ``wide_prices``) spares those the other joins."""
    nulls = [f"null_{c}" for c in WIDE_NULL_COLUMNS]
    price = F.col("price")
    per_item = wide.groupBy("order_id", "order_item_id").agg(
        F.count(F.lit(1)).alias("n"),
        *[F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in WIDE_NULL_COLUMNS],
        F.max(price).alias("price_max"),
        F.sum(as_money(price)).alias("price_sum"),
        F.max(F.col("payment_value") == F.lit(0.0)).alias("unpaid"),
    )
    per_order = per_item.groupBy("order_id").agg(
        *[F.sum(c).alias(c) for c in ("n", *nulls, "price_sum")],
        F.max("price_max").alias("price_max"),
        F.sum(F.col("n") - F.lit(1)).alias("n_duplicates"),
        F.max("unpaid").alias("unpaid"),
    )
    totals = per_order.agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("n", *nulls, "n_duplicates")],
        F.max("price_max").alias("price_max"),
        F.sum("price_sum").alias("price_sum"),
        F.count_if(F.col("unpaid")).alias("n_zero"),
    )
    counts = _price_counts(wide if prices is None else prices)
    n_outliers = counts.where(_outside_fences(counts)).agg(F.coalesce(F.sum("_rows"), F.lit(0))).scalar()
    one = totals.select(
        "*",
        ratio(F.col("price_sum"), F.col("n") - F.col("null_price")).alias("price_mean"),
        n_outliers.alias("n_outliers"),
    )

    def pct(col: str):
        return round_half_even(percent(F.col(col), F.col("n")))

    entries: list[tuple[str, str, object]] = []
    for c in WIDE_NULL_COLUMNS:
        entries.append(("null_count", c, F.col(f"null_{c}")))
        entries.append(("null_pct", c, pct(f"null_{c}")))
    entries += [
        ("outlier_count", "price", F.col("n_outliers")),
        ("outlier_pct", "price", pct("n_outliers")),
        ("price_max", "price", F.col("price_max")),
        ("price_mean", "price", round_half_even(F.col("price_mean"))),
        ("duplicate_rows", "", F.col("n_duplicates")),
        ("zero_payment_orders", "", F.col("n_zero")),
    ]
    rows = F.array(
        *[
            F.struct(F.lit(m).alias("metric"), F.lit(c).alias("column"), v.cast("double").alias("value"))
            for m, c, v in entries
        ]
    )
    return one.select(F.inline(rows))
