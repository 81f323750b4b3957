"""How likely recent orders are to arrive late, judged by what was known when they were placed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martstar.functions import day_of

#: Recent days whose orders are rated. Only what had happened before them is learned from.
RATED_DAYS = 90
#: Orders that the coarser rate counts as, when a group's own late share is mixed with it.
PRIOR_ORDERS = 30


def _late_rates(past: DataFrame, groups: list[str], name: str, coarser) -> DataFrame:
    """The late share of each group, pulled towards ``coarser`` where the group has few orders."""
    share = (F.count_if("is_late") + PRIOR_ORDERS * coarser) / (F.count(F.lit(1)) + PRIOR_ORDERS)
    return past.groupBy(*groups).agg(share.alias(name))


def late_delivery_risk(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """``order_id``, ``is_late`` (NULL while unknown) and ``late_chance`` of the orders placed in the
    last 90 days on record, from clean orders and customers.

    What makes an order late is mostly how short a time was promised, then where it goes. So the late
    share is taken by promised days, and within these by the buyer's state. Orders count as known
    only if both their delivery and its estimate lie before the rated days: if late ones were
    left out only because they were still under way, the past would look too punctual. Without
    any known order the chance is one half."""
    purchased = day_of(F.col("order_purchase_timestamp"))
    states = customers.select("customer_id", "customer_state")
    dated = (orders.where("order_purchase_timestamp IS NOT NULL").join(states, "customer_id", "left")
             .withColumn("is_late", F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date"))
             .withColumn("_promised", F.date_diff("order_estimated_delivery_date", "order_purchase_timestamp")))
    start = F.date_sub(orders.agg(F.max(purchased)).scalar(), RATED_DAYS - 1)
    past = dated.where((purchased < start) & (F.col("order_delivered_customer_date") < start)
                       & (F.col("order_estimated_delivery_date") < start))

    overall = F.coalesce(past.agg(F.avg(F.col("is_late").cast("int"))).scalar(), F.lit(0.5))
    by_promise = _late_rates(past, ["_promised"], "_of_promise", overall)
    by_state = _late_rates(past.join(by_promise, "_promised"), ["_promised", "customer_state"], "_of_state", F.first("_of_promise"))
    return (dated.where(purchased >= start).join(by_promise, "_promised", "left")
            .join(by_state, ["_promised", "customer_state"], "left")
            .select("order_id", "is_late", F.coalesce("_of_state", "_of_promise", overall).alias("late_chance")))
