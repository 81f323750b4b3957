"""The chance of a late delivery."""

import datetime as dt

import pytest

from martstar import queries
from martstar.plans.lateness import late_delivery_risk
from support import data_dir

ORDERS = ("order_id string, customer_id string, order_purchase_timestamp timestamp, "
          "order_delivered_customer_date timestamp, order_estimated_delivery_date timestamp")


def day(text):
    return text and dt.datetime.fromisoformat(text)


def rated(spark, orders, customers=()):
    frame = spark.createDataFrame([(key, buyer, *map(day, days)) for key, buyer, *days in orders], ORDERS)
    people = spark.createDataFrame(list(customers), "customer_id string, customer_state string")
    return {row["order_id"]: (row["is_late"], row["late_chance"]) for row in late_delivery_risk(frame, people).collect()}


def test_rates_by_promised_days_and_state(spark):
    orders = [
        # Known by 2022-01-02, when the rated 90 days begin: two promised in 5 days, one of them late.
        ("a", "x", "2021-06-01", "2021-06-08", "2021-06-06"),
        ("b", "y", "2021-06-01", "2021-06-03", "2021-06-06"),
        # Placed before, but delivered within the rated days, so its outcome isn't known yet.
        ("c", "x", "2021-12-30", "2022-01-09", "2022-01-01"),
        ("d", "x", "2022-01-02", "2022-01-20", "2022-01-07"),
        ("e", None, "2022-02-01", None, None),
        ("f", "y", "2022-04-01", None, "2022-04-06"),
        ("g", "y", None, None, "2022-04-06"),
    ]
    found = rated(spark, orders, [("x", "SP"), ("y", "RJ")])
    # Shares are mixed with 30 orders at the coarser rate, which is one half here.
    assert found == {"d": (True, pytest.approx((1 + 15) / 31)), "e": (None, 0.5), "f": (None, pytest.approx(15 / 31))}


def test_without_history_or_orders(spark):
    assert rated(spark, [("a", "x", "2022-01-01", "2022-01-09", "2022-01-05")]) == {"a": (True, 0.5)}
    assert rated(spark, []) == {}


def test_better_than_the_overall_share(spark):
    source = data_dir("sf0.1")
    known = [(row["is_late"], row["late_chance"]) for row in queries.late_delivery_risk(spark, source).collect() if row["is_late"] is not None]
    orders = queries.clean_orders(spark, source).where("order_purchase_timestamp IS NOT NULL")
    share = orders.selectExpr(
        "avg(CAST(order_delivered_customer_date > order_estimated_delivery_date AS INT)) FILTER (WHERE to_date(order_purchase_timestamp) "
        "< DATE'2022-10-03') AS share").first()["share"]
    assert len(known) >= 2000
    error = sum((chance - late) ** 2 for late, chance in known)
    assert error < 0.95 * sum((share - late) ** 2 for late, _ in known)
