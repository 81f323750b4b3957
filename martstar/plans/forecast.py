"""Expected sales of the next weeks by product category."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WEEKS_AHEAD = 4
#: Weeks that tell the current level of sales, the mix of categories, and the weeks of a year.
LEVEL_WEEKS, MIX_WEEKS, YEAR_WEEKS = 8, 26, 52


def _level(weeks_before: Column, first: int, count: int) -> Column:
    """Mean weekly items in ``count`` weeks."""
    return F.sum(F.when(weeks_before.between(first, first + count - 1), F.col("n_items"))) / count


def category_demand_forecast(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Items sold per category and week: weeks 1 to 4 are the last four on record, forecast as if they
    hadn't happened yet, and weeks 5 to 8 the four after them.

    Single categories sell too few items a week to show a season of their own. So all sales together
    are forecast first: the level of the last eight weeks, moved as sales moved from the same eight
    weeks to the same week a year earlier, where the record goes back that far. Categories then share
    the total as they did in the last half year."""
    categories = dim_product.select("product_id", "product_category_name").distinct()
    latest = fact.agg(F.max("date_id")).scalar()
    # Weeks count backwards from 0, the last one on record.
    weekly = (fact.select("product_id", F.floor(F.date_diff(latest, F.col("date_id")) / 7).cast("int").alias("_week"))
              .join(categories, "product_id").groupBy("product_category_name", "_week").agg(F.count(F.lit(1)).alias("n_items")))
    totals = weekly.groupBy("_week").agg(F.sum("n_items").alias("n_items"))

    week, forecasts = F.col("_week"), []
    for origin, first in ((WEEKS_AHEAD, 1), (0, WEEKS_AHEAD + 1)):
        known = totals.where(week >= origin)
        outlook = []
        for step in range(1, WEEKS_AHEAD + 1):
            year_ago = origin - step + YEAR_WEEKS
            season = (_level(week, year_ago - 1, 3) / _level(week, origin + YEAR_WEEKS, LEVEL_WEEKS))
            outlook.append(F.struct(
                F.lit(first + step - 1).alias("week"), F.lit(origin - step).alias("_week"),
                (_level(week, origin, LEVEL_WEEKS) * F.coalesce(season, F.lit(1.0))).alias("_total")))
        recent = week.between(origin, origin + MIX_WEEKS - 1)
        mix = weekly.groupBy("product_category_name").agg(F.coalesce(F.sum(F.when(recent, F.col("n_items"))), F.lit(0)).alias("_items"))
        all_items = totals.agg(F.sum(F.when(recent, F.col("n_items")))).scalar()
        weeks = known.agg(F.array(*outlook)).scalar()
        forecasts.append(mix.select("product_category_name", "_items", F.inline(weeks)).select(
            "product_category_name", "week", "_week",
            F.coalesce(F.col("_total") * F.col("_items") / all_items, F.lit(0.0)).alias("forecast")))
    both = forecasts[0].union(forecasts[1]).alias("f")
    sold = weekly.alias("w")
    same = F.col("f.product_category_name").eqNullSafe(F.col("w.product_category_name")) & (F.col("f._week") == F.col("w._week"))
    return both.join(sold, same, "left").select(
        "f.product_category_name", "f.week", F.date_sub(latest, F.col("f._week") * 7 + 6).alias("week_start"),
        F.when(F.col("f.week") <= WEEKS_AHEAD, F.coalesce("w.n_items", F.lit(0))).alias("n_items"), "f.forecast")
