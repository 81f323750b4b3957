"""Address history, buyer scores, baskets, stage times, backlog, forecast and word reports on rows made up
for the tests, with results worked out by hand."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from martstar import queries
from martstar.operators.changes import table_changes
from martstar.operators.ranks import exact_quantiles, value_ranks
from martstar.plans import baskets, customers, forecast
from martstar.plans.cleaning import clean_customers, clean_orders
from martstar.plans.model import Warehouse
from support import data_dir


def listed(frame, *columns):
    return sorted(map(tuple, (frame.select(*columns) if columns else frame).collect()), key=repr)


def day(text):
    return dt.datetime.fromisoformat(text)


def test_equal_buyers_get_equal_scores(spark):
    # Ten people: 1 to 4 bought once for 10, 5 to 9 once for 20, and 10 twice, for 5 and an unknown amount.
    rows = [(f"c{at}", f"o{at}", dt.date(2021, 6, 1), 10.0 if at < 5 else 20.0) for at in range(1, 10)]
    rows += [("c10", "o10", dt.date(2021, 6, 11), 5.0), ("c10", "o11", dt.date(2021, 6, 2), None)]
    fact = spark.createDataFrame(rows, "customer_id string, order_id string, date_id date, payment_value_allocated double")
    people = spark.createDataFrame([(f"c{at}", f"p{at}") for at in range(1, 11)] + [("c0", None)], "customer_id string, customer_unique_id string")
    scores = {row[0]: tuple(row)[1:] for row in customers.customer_rfm_scores(fact, people).collect()}
    assert scores["p1"] == (10, 1, 10.0, 1, 1, 1) and scores["p9"] == (10, 1, 20.0, 1, 1, 3)
    assert scores["p10"] == (0, 2, 5.0, 5, 5, 1) and len(scores) == 10
    assert customers.customer_rfm_scores(fact.limit(0), people).collect() == []


@pytest.mark.parametrize("part", [1, 2, 1000])
def test_pairs_count_once_per_order(spark, part):
    fact = spark.createDataFrame(
        [("o1", "a"), ("o1", "b"), ("o1", "b"), ("o1", "c"), ("o2", "b"), ("o2", "a"), ("o3", "a"), ("o4", "d")],
        "order_id string, product_id string")
    assert listed(baskets.products_bought_together(fact, part)) == [
        ("a", "b", 2, 3, 2, 2 * 4 / 6), ("a", "c", 1, 3, 1, 4 / 3), ("b", "c", 1, 2, 1, 2.0)]


def test_ranks_and_quantiles_with_ties(spark):
    df = spark.createDataFrame([(None, 1.0), (None, 1.0), (None, 250.0), ("g", 3.0), ("g", None)], "g string, v double")
    assert listed(value_ranks(df, "v", F.floor("v"), ["g"])) == [("g", 3.0, 1, 0, 1), (None, 1.0, 2, 0, 3), (None, 250.0, 1, 2, 3)]
    assert listed(exact_quantiles(df, "v", {"q": 0.75}, F.floor("v"), ["g"])) == [("g", 3.0), (None, 125.5)]


def test_changes_name_the_columns_that_differ(spark):
    old = spark.createDataFrame([("a", None, 1.0, None), ("b", 1, 2.0, "x"), ("c", 1, 3.0, "x")], "k string, n long, v double, t string")
    new = spark.createDataFrame([("a", None, 1.0, "y"), ("b", 1, 2.0, "x"), ("c", 2, 3.0, "x")], "k string, n long, v double, t string")
    assert listed(table_changes(old, new, ["k", "n"])) == [
        ("a", None, "changed", ["t"]), ("c", 1, "removed", None), ("c", 2, "added", None)]
    assert table_changes(new, new, ["k", "n"]).collect() == []


def test_forecast_of_steady_sales_is_steady(spark):
    # Seven items a week of one category and none lately of another, for ten weeks.
    start = dt.date(2021, 1, 1)
    rows = [("a", start + dt.timedelta(at)) for at in range(70)] + [("b", start)]
    fact = spark.createDataFrame(rows, "product_id string, date_id date")
    products = spark.createDataFrame([("a", "toys"), ("a", "toys"), ("b", None)], "product_id string, product_category_name string")
    found = {(row[0], row[1]): tuple(row)[2:] for row in forecast.category_demand_forecast(fact, products).collect()}
    assert len(found) == 16 and found["toys", 1][:2] == (dt.date(2021, 2, 12), 7) and found[None, 4][1] == 0
    # Seven items a week, of which toys had 70 of 71 in the last half year.
    assert found["toys", 8] == (dt.date(2021, 4, 2), None, pytest.approx(7 * 70 / 71))


def test_forecast_beats_repeating_the_last_week(spark):
    wh = Warehouse.from_dir(spark, data_dir("sf0.01"))
    held_out = queries.category_demand_forecast(spark, data_dir("sf0.01")).where("week <= 4").collect()
    latest = wh.fact.agg(F.max("date_id")).first()[0]
    week = wh.fact.where(F.date_diff(F.lit(latest), "date_id").between(28, 34))
    repeated = {row[0]: row[1] for row in week.join(wh.star["dim_product"].select("product_id", "product_category_name").distinct(), "product_id")
                .groupBy("product_category_name").count().collect()}
    assert sum(row["n_items"] for row in held_out) == wh.fact.where(F.date_diff(F.lit(latest), "date_id") < 28).count() >= 100
    assert sum((row["forecast"] - row["n_items"]) ** 2 for row in held_out) < sum(
        (repeated.get(row["product_category_name"], 0) - row["n_items"]) ** 2 for row in held_out)
