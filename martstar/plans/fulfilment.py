"""How orders move from purchase to delivery."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martstar.functions import day_of, elapsed_hours, month_start
from martstar.operators.ranks import exact_quantiles

STAGES = {
    "approval": ("order_purchase_timestamp", "order_approved_at"),
    "handling": ("order_approved_at", "order_delivered_carrier_date"),
    "transport": ("order_delivered_carrier_date", "order_delivered_customer_date"),
}


def fulfilment_stage_times(orders: DataFrame) -> DataFrame:
    """Hours that orders of each purchase month spent in each stage: mean, median and the time within
    which nine of ten passed it. Stages with a missing time don't count."""
    stages = F.array(*[F.struct(F.lit(name).alias("stage"), elapsed_hours(F.col(start), F.col(end)).alias("hours"))
                       for name, (start, end) in STAGES.items()])
    times = (orders.where("order_purchase_timestamp IS NOT NULL")
             .select(month_start(day_of(F.col("order_purchase_timestamp"))).alias("month"), F.inline(stages))
             .where("hours IS NOT NULL"))
    keys = ["month", "stage"]
    means = times.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_orders"), F.avg("hours").alias("avg_hours"))
    quantiles = exact_quantiles(times, "hours", {"median_hours": 0.5, "p90_hours": 0.9}, F.floor("hours"), keys)
    return means.join(quantiles, keys).select(*keys, "n_orders", "avg_hours", "median_hours", "p90_hours")


def open_orders_by_day(orders: DataFrame, dim_date: DataFrame) -> DataFrame:
    """How many orders were open at the end of each day, by the stage they waited in, and how many of
    them were overdue. Cancelled orders and deliveries without a date are left out.

    Every order only adds and subtracts itself on the days its stage changes. Running sums over the
    calendar then give the backlog, so no order is repeated for each day it was open."""
    status = F.coalesce("order_status", F.lit(""))
    kept = orders.where(F.col("order_purchase_timestamp").isNotNull() & ~status.isin("canceled", "unavailable")
                        & ~((status == "delivered") & F.col("order_delivered_customer_date").isNull()))
    bought, approved, sent, arrived, due = (day_of(F.col(name)) for name in (
        "order_purchase_timestamp", "order_approved_at", "order_delivered_carrier_date", "order_delivered_customer_date",
        "order_estimated_delivery_date"))
    # An open order is in the last stage that it has reached; NULL is never reached.
    spans = {
        "n_open": (bought, arrived),
        "n_approval": (bought, F.least(approved, sent, arrived)),
        "n_handling": (F.greatest(bought, approved), F.least(sent, arrived)),
        "n_transport": (F.greatest(bought, sent), arrived),
        "n_overdue": (F.greatest(bought, due), arrived),
    }
    reached = {"n_handling": approved, "n_transport": sent, "n_overdue": due}

    def change(day: Column, name: str, by: int) -> Column:
        return F.struct(day.alias("date_id"), *[F.lit(by if other == name else 0).alias(other) for other in spans])

    changes = []
    for name, (start, end) in spans.items():
        happens = reached.get(name, bought).isNotNull() & (end.isNull() | (start < end))
        changes += [F.when(happens, change(start, name, 1)), F.when(happens & end.isNotNull(), change(end, name, -1))]
    daily = (kept.select(F.inline(F.array_compact(F.array(*changes)))).groupBy("date_id")
             .agg(*[F.sum(name).alias(name) for name in spans]))
    calendar = dim_date.select(F.col("date_id"), F.lit(True).alias("_listed"))
    so_far = Window.orderBy("date_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (daily.join(calendar, "date_id", "full_outer")
            .select("date_id", "_listed", *[F.coalesce(F.sum(name).over(so_far), F.lit(0)).alias(name) for name in spans])
            .where("_listed").drop("_listed"))
