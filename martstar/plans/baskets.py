"""Which products are bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Products of one order that a task pairs with the others at a time.
BASKET_PART = 1000


def products_bought_together(fact: DataFrame, basket_part: int = BASKET_PART) -> DataFrame:
    """Pairs of products that share an order, and how much more often than if products were drawn by
    chance (``lift``): 1 is chance, 2 twice as often.

    Orders with one product are only counted. A large order is split: its products are dealt to
    parts, and each part meets all of them, so no task has to pair a whole large order."""
    baskets = fact.select("order_id", "product_id").distinct()
    counts = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("_orders"))
    n_baskets = baskets.select("order_id").distinct().agg(F.count(F.lit(1))).scalar()
    parts = baskets.groupBy("order_id").agg(F.count(F.lit(1)).alias("_size")).where("_size > 1").select(
        "order_id", F.ceil(F.col("_size") / basket_part).alias("_parts"))
    shared = baskets.join(parts, "order_id")
    left = shared.select("order_id", F.col("product_id").alias("product_a"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("_parts") - 1)).alias("_part"))
    right = shared.select("order_id", F.col("product_id").alias("product_b"), F.pmod(F.xxhash64("product_id"), F.col("_parts")).alias("_part"))
    pairs = left.join(right, ["order_id", "_part"]).where("product_a < product_b").groupBy("product_a", "product_b").agg(
        F.count(F.lit(1)).alias("n_orders"))
    for side in ("a", "b"):
        pairs = pairs.join(counts.select(F.col("product_id").alias(f"product_{side}"), F.col("_orders").alias(f"n_orders_{side}")), f"product_{side}")
    return pairs.select(
        "product_a", "product_b", "n_orders", "n_orders_a", "n_orders_b",
        (F.col("n_orders").cast("double") * n_baskets / (F.col("n_orders_a").cast("double") * F.col("n_orders_b"))).alias("lift"))
