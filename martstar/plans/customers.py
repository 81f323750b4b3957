"""Reports on people, who may have many customer ids: one for each order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martstar.functions import as_money, day_of
from martstar.operators.ranks import value_ranks

_ADDRESS = ("customer_zip_code_prefix", "customer_city", "customer_state")
_MONEY = "decimal(38,2)"


def customer_address_history(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Which address a person had from when to when, told by their orders: one row for each period of
    consecutive orders from one address, the last without an end.

    Orders of one day are reduced to their address changes first. So a person with very many orders,
    such as a reseller, reaches the final ordering with few rows."""
    bought = (orders.select("order_id", "customer_id", "order_purchase_timestamp")
              .join(customers.select("customer_id", "customer_unique_id", F.struct(*_ADDRESS).alias("_address")), "customer_id")
              .where("customer_unique_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL")
              .select("customer_unique_id", "_address", F.struct("order_purchase_timestamp", "order_id").alias("_at"),
                      day_of(F.col("order_purchase_timestamp")).alias("_day")))

    def numbered(rows: DataFrame, *keys: str) -> DataFrame:
        """Number the stretches of equal addresses within ``keys``."""
        order = Window.partitionBy(*keys).orderBy("_at")
        moved = ~F.col("_address").eqNullSafe(F.lag("_address").over(order)) | (F.row_number().over(order) == 1)
        return rows.withColumn("_moved", moved.cast("long")).withColumn("period", F.sum("_moved").over(order))

    def merged(rows: DataFrame, count, *keys: str) -> DataFrame:
        return rows.groupBy(*keys, "period").agg(
            F.min("_at").alias("_at"), F.first("_address").alias("_address"), F.sum(count).alias("n_orders"))

    stays = merged(numbered(bought, "customer_unique_id", "_day"), F.lit(1), "customer_unique_id", "_day")
    periods = merged(numbered(stays.drop("period", "_day"), "customer_unique_id"), "n_orders", "customer_unique_id")
    start = F.col("_at.order_purchase_timestamp")
    return periods.select(
        "customer_unique_id", "period", "_address.*", start.alias("valid_from"),
        F.lead(start).over(Window.partitionBy("customer_unique_id").orderBy("period")).alias("valid_to"), "n_orders")


def customer_rfm_scores(fact: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Buyers rated from 1 to 5 by how recently, how often and for how much they bought. A score tells
    the fifth of all buyers in which the share of strictly worse ones falls, so equal buyers score alike."""
    sales = fact.select("customer_id", "order_id", "date_id", "payment_value_allocated").join(
        dim_customer.select("customer_id", "customer_unique_id").where("customer_unique_id IS NOT NULL"), "customer_id")
    per_order = sales.groupBy("customer_unique_id", "order_id").agg(
        F.max("date_id").alias("_day"), F.sum(as_money(F.col("payment_value_allocated"))).alias("_paid"))
    people = per_order.groupBy("customer_unique_id").agg(
        F.max("_day").alias("_day"), F.count(F.lit(1)).alias("n_orders"),
        F.coalesce(F.sum("_paid"), F.lit(0)).cast(_MONEY).alias("_paid"))
    latest = people.agg(F.max("_day")).scalar()
    people = people.withColumn("recency_days", F.date_diff(latest, F.col("_day")))
    # Higher is better for each of these.
    measures = {"r_score": -F.col("recency_days"), "f_score": F.col("n_orders"), "m_score": F.col("_paid")}
    scored = people
    for name, measure in measures.items():
        # Amounts have many values, so they are ordered by whole hundreds first.
        bucket = F.floor(F.col("_value") / 100) if name == "m_score" else F.col("_value")
        ranks = value_ranks(people.select(measure.alias("_value")), "_value", bucket)
        score = (1 + F.floor(5 * F.col("n_below") / F.col("n_rows"))).cast("int")
        ranks = ranks.select(F.col("_value").alias(f"_{name}"), score.alias(name))
        scored = scored.join(ranks, measure == F.col(f"_{name}"))
    return scored.select("customer_unique_id", "recency_days", "n_orders", F.col("_paid").cast("double").alias("total_paid"), *measures)
