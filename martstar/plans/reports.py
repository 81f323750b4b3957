"""Business reports over the star and the clean layer.

Distinct order counts are taken by first reducing to one row per
(group, order) and then counting rows. Both steps are partial aggregates, so a
seller or product holding a large share of all lines is pre-aggregated on the
map side instead of landing whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martstar.functions import (
    as_money,
    elapsed_days,
    elapsed_micros,
    is_canceled,
    is_delivered,
    month_start,
    on_time,
    on_time_strict,
    percent,
    ratio,
)

def _dec_zero() -> Column:
    return F.lit(0).cast("decimal(38,2)")


def _money(col: str) -> Column:
    return F.sum(as_money(F.col(col))).alias(f"_m_{col}")


def _money_total(col: str) -> Column:
    """Exact total of a partial money sum column; 0 over only NULLs."""
    return F.coalesce(F.sum(f"_m_{col}"), _dec_zero()).cast("double")


def _per_order(fact: DataFrame, keys: list[str], money: tuple[str, ...] = ("item_price",), extra: tuple[Column, ...] = ()) -> DataFrame:
    """One row per (keys..., order_id) with item count and partial money sums."""
    return fact.groupBy(*keys, "order_id").agg(
        F.count(F.lit(1)).alias("_items"), *[_money(c) for c in money], *extra
    )


def daily_sales(fact: DataFrame) -> DataFrame:
    """Per purchase day: orders, items, GMV, freight and allocated payments."""
    po = _per_order(fact, ["date_id"], ("item_price", "freight_value", "payment_value_allocated"))
    return po.groupBy("date_id").agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.sum("_items").cast("long").alias("n_items"),
        _money_total("item_price").alias("gmv"),
        _money_total("freight_value").alias("freight"),
        _money_total("payment_value_allocated").alias("payments"),
    )


def weekday_sales(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Per day of the week (Monday 0): orders, GMV and mean item price."""
    days = dim_date.select("date_id", "day_of_week", "day_name")
    joined = fact.join(days, "date_id", "inner")
    po = _per_order(joined, ["day_of_week", "day_name"], extra=(F.count("item_price").alias("_n_price"),))
    return po.groupBy("day_of_week", "day_name").agg(
        F.count(F.lit(1)).alias("n_orders"),
        _money_total("item_price").alias("gmv"),
        ratio(F.sum("_m_item_price"), F.sum("_n_price")).alias("avg_item_price"),
    )


def monthly_cancellations(fact: DataFrame) -> DataFrame:
    """Per purchase month: orders, canceled orders and their share."""
    po = fact.groupBy(month_start(F.col("date_id")).alias("month"), "order_id").agg(
        F.max("is_canceled").alias("_c")
    )
    out = po.groupBy("month").agg(
        F.count(F.lit(1)).alias("n_orders"), F.count_if(F.col("_c")).alias("n_canceled")
    )
    return out.select("month", "n_orders", "n_canceled", percent(F.col("n_canceled"), F.col("n_orders")).alias("cancel_pct"))


def _product_categories(dim_product: DataFrame) -> DataFrame:
    """One category per product id (repeated product rows agree)."""
    return dim_product.groupBy("product_id").agg(F.first("product_category_name").alias("product_category_name"))


def monthly_category_sales(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Per purchase month and product category: items, orders and GMV."""
    joined = fact.join(_product_categories(dim_product), "product_id", "left")
    po = _per_order(joined.withColumn("month", month_start(F.col("date_id"))), ["month", "product_category_name"])
    return po.groupBy("month", "product_category_name").agg(
        F.sum("_items").cast("long").alias("n_items"),
        F.count(F.lit(1)).alias("n_orders"),
        _money_total("item_price").alias("gmv"),
    )


def category_freight_ratio(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Per product category: items, GMV, freight and freight / GMV."""
    joined = fact.join(_product_categories(dim_product), "product_id", "left")
    out = joined.groupBy("product_category_name").agg(
        F.count(F.lit(1)).alias("n_items"),
        F.coalesce(F.sum(as_money(F.col("item_price"))), _dec_zero()).cast("double").alias("gmv"),
        F.coalesce(F.sum(as_money(F.col("freight_value"))), _dec_zero()).cast("double").alias("freight"),
    )
    return out.select("product_category_name", "n_items", "gmv", "freight", ratio(F.col("freight"), F.col("gmv")).alias("freight_ratio"))


def seller_performance(fact: DataFrame, dim_seller: DataFrame) -> DataFrame:
    """Per seller in the fact: orders, items, GMV, freight, canceled items and
    the on-time share of orders with a known on-time flag."""
    po = _per_order(
        fact,
        ["seller_id"],
        ("item_price", "freight_value"),
        (
            F.count_if(F.col("is_canceled")).alias("_canceled"),
            F.max("is_on_time").alias("_on_time"),
        ),
    )
    per_seller = po.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.sum("_items").cast("long").alias("n_items"),
        _money_total("item_price").alias("gmv"),
        _money_total("freight_value").alias("freight"),
        F.sum("_canceled").cast("long").alias("n_canceled_items"),
        F.count_if(F.col("_on_time")).alias("_n_on_time"),
        F.count("_on_time").alias("_n_known"),
    )
    states = dim_seller.groupBy("seller_id").agg(F.first("seller_state").alias("seller_state"))
    joined = per_seller.join(states, "seller_id", "left")
    return joined.select(
        "seller_id", "seller_state", "n_orders", "n_items", "gmv", "freight", "n_canceled_items",
        percent(F.col("_n_on_time"), F.col("_n_known")).alias("on_time_pct"),
    )


def top_sellers_by_month(fact: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` sellers with the highest GMV in each purchase month (ties by
    seller id, NULL first). The per-month limit is applied on the map side."""
    per = fact.groupBy(month_start(F.col("date_id")).alias("month"), "seller_id").agg(
        F.coalesce(F.sum(as_money(F.col("item_price"))), _dec_zero()).cast("double").alias("gmv")
    )
    w = Window.partitionBy("month").orderBy(F.col("gmv").desc(), F.col("seller_id").asc_nulls_first())
    ranked = per.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    return ranked.select("month", F.col("rank").cast("int"), "seller_id", "gmv")


def top_products_by_gmv(fact: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` products with the highest GMV (ties by product id)."""
    po = _per_order(fact, ["product_id"])
    per = po.groupBy("product_id").agg(
        _money_total("item_price").alias("gmv"),
        F.sum("_items").cast("long").alias("n_items"),
        F.count(F.lit(1)).alias("n_orders"),
    )
    top = per.orderBy(F.col("gmv").desc(), F.col("product_id").asc_nulls_first()).limit(n)
    w = Window.orderBy(F.col("gmv").desc(), F.col("product_id").asc_nulls_first())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "product_id", "gmv", "n_items", "n_orders")


def customer_state_sales(fact: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Per customer state: buyers, orders, GMV, paid and mean paid per order.

    An order has one buyer, so sums per buyer and then per state count each order once."""
    cust = dim_customer.select("customer_id", "customer_unique_id", "customer_state")
    joined = fact.join(cust, "customer_id", "inner")
    po = _per_order(joined, ["customer_state", "customer_unique_id"], ("item_price", "payment_value_allocated"))
    buyers = po.groupBy("customer_state", "customer_unique_id").agg(
        F.count(F.lit(1)).alias("_orders"),
        F.sum("_m_item_price").alias("_m_item_price"),
        F.sum("_m_payment_value_allocated").alias("_m_payment_value_allocated"),
    )
    out = buyers.groupBy("customer_state").agg(
        F.count("customer_unique_id").alias("n_buyers"),
        F.sum("_orders").cast("long").alias("n_orders"),
        _money_total("item_price").alias("gmv"),
        _money_total("payment_value_allocated").alias("paid"),
    )
    return out.select("*", ratio(F.col("paid"), F.col("n_orders")).alias("avg_paid_per_order"))


def seller_customer_state_flows(fact: DataFrame, dim_seller: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Items, GMV and freight between each seller state and customer state."""
    sellers = dim_seller.select("seller_id", "seller_state")
    cust = dim_customer.select("customer_id", "customer_state")
    joined = fact.join(sellers, "seller_id", "left").join(cust, "customer_id", "inner")
    return joined.groupBy("seller_state", "customer_state").agg(
        F.count(F.lit(1)).alias("n_items"),
        F.coalesce(F.sum(as_money(F.col("item_price"))), _dec_zero()).cast("double").alias("gmv"),
        F.coalesce(F.sum(as_money(F.col("freight_value"))), _dec_zero()).cast("double").alias("freight"),
        ratio(F.sum(as_money(F.col("freight_value"))), F.count("freight_value")).alias("avg_freight"),
    )


def customer_spend(fact: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Per person (``customer_unique_id``): orders, items, total paid and the
    first and last purchase day."""
    cust = dim_customer.select("customer_id", "customer_unique_id").where(F.col("customer_unique_id").isNotNull())
    joined = fact.join(cust, "customer_id", "inner")
    po = _per_order(
        joined,
        ["customer_unique_id"],
        ("payment_value_allocated",),
        (F.min("date_id").alias("_first"), F.max("date_id").alias("_last")),
    )
    return po.groupBy("customer_unique_id").agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.sum("_items").cast("long").alias("n_items"),
        _money_total("payment_value_allocated").alias("total_paid"),
        F.min("_first").alias("first_date"),
        F.max("_last").alias("last_date"),
    )


def order_size_distribution(fact: DataFrame) -> DataFrame:
    """How many orders have each ``order_item_count``."""
    po = fact.groupBy("order_id").agg(F.first("order_item_count").alias("order_item_count"))
    return po.groupBy("order_item_count").agg(F.count(F.lit(1)).alias("n_orders"))


def repeat_customers(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """People with two or more distinct orders, with first and last purchase."""
    cust = customers.select("customer_id", "customer_unique_id").where(F.col("customer_unique_id").isNotNull())
    joined = orders.select("order_id", "customer_id", "order_purchase_timestamp").join(cust, "customer_id", "inner")
    po = joined.groupBy("customer_unique_id", "order_id").agg(
        F.min("order_purchase_timestamp").alias("_first"), F.max("order_purchase_timestamp").alias("_last")
    )
    per = po.groupBy("customer_unique_id").agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.min("_first").alias("first_purchase"),
        F.max("_last").alias("last_purchase"),
    )
    return per.where(F.col("n_orders") >= 2)


def _delivered_complete(orders: DataFrame) -> DataFrame:
    return orders.where(
        is_delivered(F.col("order_status"))
        & F.col("order_purchase_timestamp").isNotNull()
        & F.col("order_delivered_customer_date").isNotNull()
        & F.col("order_estimated_delivery_date").isNotNull()
    )


def delivery_performance_by_state(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Per customer state over delivered orders with all three dates: count,
    mean floored delivery days, late orders and their share."""
    cust = customers.select("customer_id", "customer_state")
    o = _delivered_complete(orders).join(cust, "customer_id", "left")
    out = o.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("n_delivered"),
        F.avg(elapsed_days(F.col("order_purchase_timestamp"), F.col("order_delivered_customer_date"))).alias(
            "avg_delivery_days"
        ),
        F.count_if(F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date")).alias("n_late"),
    )
    return out.select(
        "customer_state", "n_delivered", "avg_delivery_days", "n_late",
        percent(F.col("n_late"), F.col("n_delivered")).alias("late_pct"),
    )


def late_deliveries(orders: DataFrame) -> DataFrame:
    """Delivered orders that arrived after the estimate, with whole days late."""
    late = orders.where(
        is_delivered(F.col("order_status"))
        & (F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date"))
    )
    return late.select(
        "order_id", "customer_id", "order_purchase_timestamp", "order_estimated_delivery_date",
        "order_delivered_customer_date",
        elapsed_days(F.col("order_estimated_delivery_date"), F.col("order_delivered_customer_date")).alias("days_late"),
    )


def review_response_times(reviews: DataFrame) -> DataFrame:
    """Per review score: reviews with both dates, mean and max answer hours."""
    r = reviews.where(F.col("review_creation_date").isNotNull() & F.col("review_answer_timestamp").isNotNull())
    micros = elapsed_micros(F.col("review_creation_date"), F.col("review_answer_timestamp"))
    out = r.groupBy("review_score").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.sum(micros.cast("decimal(38,0)")).alias("_sum"),
        F.max(micros).alias("_max"),
    )
    hour = F.lit(3_600_000_000.0)
    return out.select(
        "review_score", "n_reviews",
        (F.col("_sum").cast("double") / F.col("n_reviews") / hour).alias("avg_hours"),
        (F.col("_max") / hour).alias("max_hours"),
    )


def review_score_by_delay(dim_order: DataFrame, clip_days: int = 30) -> DataFrame:
    """Mean review score by delivery delay in days, clipped to +-``clip_days``."""
    r = dim_order.where(F.col("review_score").isNotNull() & F.col("delivery_delay_days").isNotNull())
    delay = F.least(F.greatest(F.col("delivery_delay_days"), F.lit(-clip_days)), F.lit(clip_days)).cast("int")
    return r.groupBy(delay.alias("delay_days")).agg(
        F.count(F.lit(1)).alias("n_reviews"), F.avg("review_score").alias("avg_score")
    )


def payment_type_mix(payments: DataFrame) -> DataFrame:
    """Per payment type: payments, orders, value and share of all value."""
    po = payments.groupBy("payment_type", "order_id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum(as_money(F.col("payment_value"))).alias("_v")
    )
    per = po.groupBy("payment_type").agg(
        F.sum("_n").cast("long").alias("n_payments"),
        F.count(F.lit(1)).alias("n_orders"),
        F.coalesce(F.sum("_v"), _dec_zero()).alias("_total"),
    )
    grand = per.agg(F.sum("_total")).scalar()
    return per.select(
        "payment_type", "n_payments", "n_orders",
        F.col("_total").cast("double").alias("total_value"),
        percent(F.col("_total"), grand).alias("value_pct"),
    )


def installment_distribution(payments: DataFrame) -> DataFrame:
    """Credit-card payments per instalment count: number, value and mean."""
    cards = payments.where(F.col("payment_type") == F.lit("credit_card"))
    return cards.groupBy("payment_installments").agg(
        F.count(F.lit(1)).alias("n_payments"),
        F.coalesce(F.sum(as_money(F.col("payment_value"))), _dec_zero()).cast("double").alias("total_value"),
        ratio(F.sum(as_money(F.col("payment_value"))), F.count("payment_value")).alias("avg_value"),
    )


def payment_reconciliation(items: DataFrame, payments: DataFrame) -> DataFrame:
    """Orders whose clean payments differ from item value plus freight."""
    it = items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n_items"),
        (F.coalesce(F.sum(as_money(F.col("price"))), _dec_zero()) + F.coalesce(F.sum(as_money(F.col("freight_value"))), _dec_zero())).alias("_items"),
    )
    pay = payments.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n_payments"),
        F.coalesce(F.sum(as_money(F.col("payment_value"))), _dec_zero()).alias("_paid"),
    )
    both = it.join(pay, it["order_id"].eqNullSafe(pay["order_id"]), "full_outer").select(
        F.coalesce(it["order_id"], pay["order_id"]).alias("order_id"),
        F.coalesce(F.col("_items"), _dec_zero()).alias("_items"),
        F.coalesce(F.col("_paid"), _dec_zero()).alias("_paid"),
        F.coalesce(F.col("n_items"), F.lit(0)).cast("long").alias("n_items"),
        F.coalesce(F.col("n_payments"), F.lit(0)).cast("long").alias("n_payments"),
    )
    diff = F.col("_paid") - F.col("_items")
    return both.where(diff != 0).select(
        "order_id",
        F.col("_items").cast("double").alias("items_total"),
        F.col("_paid").cast("double").alias("paid_total"),
        diff.cast("double").alias("diff"),
        "n_items", "n_payments",
    )


def order_status_flags(orders: DataFrame) -> DataFrame:
    """Per clean order: delivered, canceled and both on-time flags."""
    d, e = F.col("order_delivered_customer_date"), F.col("order_estimated_delivery_date")
    return orders.select(
        "order_id",
        is_delivered(F.col("order_status")).alias("is_delivered"),
        is_canceled(F.col("order_status")).alias("is_canceled"),
        on_time(d, e).alias("is_on_time"),
        on_time_strict(d, e).alias("is_on_time_strict"),
    )


def approx_distinct_orders_by_state(fact: DataFrame, dim_customer: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per customer state: exact fact rows and a HyperLogLog estimate of
    distinct orders (relative standard deviation ``rsd``)."""
    cust = dim_customer.select("customer_id", "customer_state")
    joined = fact.join(cust, "customer_id", "inner")
    return joined.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct("order_id", rsd).cast("long").alias("approx_orders"),
    )


def price_quantiles_approx(items: DataFrame, qs: tuple[float, ...] = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99), accuracy: int = 10000) -> DataFrame:
    """Approximate price percentiles (Greenwald-Khanna sketch; the rank error
    is at most n / ``accuracy``); no rows without prices."""
    one = items.agg(
        F.count("price").alias("n_prices"),
        F.percentile_approx("price", list(qs), accuracy).alias("_q"),
    ).where(F.col("n_prices") > 0)
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"), F.col("_q").alias("price_q"))
    return one.select("n_prices", F.inline(pairs)).select("q", "n_prices", "price_q")


def monthly_gmv_trend(fact: DataFrame) -> DataFrame:
    """Per purchase month: orders, GMV, allocated payments, payment per order
    and GMV growth against the previous month with sales (NULL for the first).

    The growth window runs over one row per month, after the fact has been
    reduced by a grouped aggregate, so its single partition holds only months.
    """
    po = _per_order(
        fact.withColumn("month", month_start(F.col("date_id"))), ["month"], ("item_price", "payment_value_allocated")
    )
    per_month = po.groupBy("month").agg(
        F.count(F.lit(1)).alias("n_orders"),
        _money_total("item_price").alias("gmv"),
        _money_total("payment_value_allocated").alias("paid"),
    )
    prev = F.lag("gmv").over(Window.orderBy("month"))
    return per_month.select(
        "month", "n_orders", "gmv", "paid",
        ratio(F.col("paid"), F.col("n_orders")).alias("paid_per_order"),
        (ratio(F.col("gmv") - prev, prev) * F.lit(100.0)).alias("gmv_growth_pct"),
    )


def seller_delivery_lateness(fact: DataFrame, orders: DataFrame) -> DataFrame:
    """Per seller: delivered orders with both dates, those that arrived after
    the estimate, their share, and the mean whole days late of the late ones."""
    o = orders.where(
        is_delivered(F.col("order_status"))
        & F.col("order_delivered_customer_date").isNotNull()
        & F.col("order_estimated_delivery_date").isNotNull()
    ).select(
        "order_id",
        (F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date")).alias("_late"),
        elapsed_days(F.col("order_estimated_delivery_date"), F.col("order_delivered_customer_date")).alias("_days"),
    )
    pairs = fact.select("seller_id", "order_id").distinct().join(o, "order_id", "inner")
    out = pairs.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("n_delivered"),
        F.count_if(F.col("_late")).alias("n_late"),
        F.avg(F.when(F.col("_late"), F.col("_days"))).alias("avg_days_late"),
    )
    return out.select(
        "seller_id", "n_delivered", "n_late",
        percent(F.col("n_late"), F.col("n_delivered")).alias("late_pct"), "avg_days_late",
    )


def category_review_scores(fact: DataFrame, dim_product: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per product category: reviews of orders that bought it and their mean
    score. A review counts once per category its order bought."""
    cats = _product_categories(dim_product)
    order_cats = fact.select("order_id", "product_id").join(cats, "product_id", "left").select(
        "order_id", "product_category_name"
    ).distinct()
    scored = reviews.where(F.col("review_score").isNotNull()).select("review_id", "order_id", "review_score")
    joined = order_cats.join(scored, "order_id", "inner")
    return joined.groupBy("product_category_name").agg(
        F.count(F.lit(1)).alias("n_reviews"), F.avg("review_score").alias("avg_score")
    )


def customer_cohorts(fact: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Buyers (``customer_unique_id``) grouped by the month of their first
    purchase in the fact: per cohort and month offset, how many of them bought,
    the cohort's size and that share. Offset 0 is the cohort month itself."""
    cust = dim_customer.select("customer_id", "customer_unique_id").where(F.col("customer_unique_id").isNotNull())
    active = (
        fact.select("customer_id", month_start(F.col("date_id")).alias("month"))
        .join(cust, "customer_id", "inner")
        .groupBy("customer_unique_id", "month")
        .agg(F.count(F.lit(1)).alias("_rows"))
    )
    first = F.min("month").over(Window.partitionBy("customer_unique_id"))
    placed = active.select("month", first.alias("cohort_month"))
    offset = (F.year("month") * 12 + F.month("month")) - (F.year("cohort_month") * 12 + F.month("cohort_month"))
    per = placed.groupBy("cohort_month", offset.cast("int").alias("months_since")).agg(F.count(F.lit(1)).alias("n_buyers"))
    # Every buyer of a cohort bought in its first month, so that month's buyers are the cohort.
    size = F.max(F.when(F.col("months_since") == 0, F.col("n_buyers"))).over(Window.partitionBy("cohort_month"))
    return per.withColumn("cohort_size", size).select(
        "cohort_month", "months_since", "n_buyers", "cohort_size",
        percent(F.col("n_buyers"), F.col("cohort_size")).alias("retention_pct"),
    )


def freight_share_by_state_pair(fact: DataFrame, dim_seller: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Freight as a share of item value from each seller state to each customer state, to spot
    expensive routes. The share is that of the sums; it is NULL where the items cost nothing."""
    flows = seller_customer_state_flows(fact, dim_seller, dim_customer)
    return flows.select("seller_state", "customer_state", "gmv", "freight",
                        ratio(F.col("freight"), F.col("gmv")).alias("freight_share"))


def payment_installment_mix_by_category(payments: DataFrame, fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Per product category and number of instalments: card payments, their orders, and their
    share of the category's card payments. A payment counts once in each category its order bought."""
    categories = fact.select("order_id", "product_id").join(_product_categories(dim_product), "product_id", "left").select(
        "order_id", "product_category_name").distinct()
    cards = payments.where(F.col("payment_type") == "credit_card").groupBy("order_id", "payment_installments").agg(
        F.count(F.lit(1)).alias("_payments"))
    per = categories.join(cards, "order_id").groupBy("product_category_name", "payment_installments").agg(
        F.sum("_payments").cast("long").alias("n_payments"), F.count(F.lit(1)).alias("n_orders"))
    whole = F.sum("n_payments").over(Window.partitionBy("product_category_name"))
    return per.withColumn("payment_pct", percent(F.col("n_payments"), whole))
