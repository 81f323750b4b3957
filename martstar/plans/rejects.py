"""What gets lost on the way to the star: rows that cleaning drops, values it can't parse, and items that the
sales fact leaves out, each with the reason.

Every raw row meets one fate, the first of these that applies:

- ``missing``: a required column is null, and the row is dropped;
- ``repeated``: another row with the same key came earlier in the export and is kept instead;
- kept, with an ``unparsable`` entry for each text that becomes null (or a default) because it isn't
  a number, a whole number or a timestamp.

The list names rows by table and ``_ord``, so they can be looked up and repaired at the source.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martstar.functions import parse_timestamp
from martstar.functions.parse import integral_of_text, number_of_text, with_number_texts
from martstar.functions.text import present
from martstar.operators.relational import ORD
from martstar.plans.cleaning import ORDER_TIMESTAMPS, PRODUCT_MEASURES
from martstar.plans.star import item_totals


@dataclass(frozen=True)
class CleaningRule:
    """What a cleaner requires, by which columns it de-duplicates, and how it reads its columns. A key
    column that is read as a number is compared as one, so ``1`` and ``01`` are the same key."""

    required: tuple[str, ...]
    keys: tuple[str, ...]
    numbers: tuple[str, ...] = ()
    integers: tuple[str, ...] = ()
    timestamps: tuple[str, ...] = ()

    def parsed(self) -> dict[str, Column]:
        """Every column that is read as something other than text."""
        return ({name: number_of_text(name) for name in self.numbers}
                | {name: integral_of_text(name) for name in self.integers}
                | {name: parse_timestamp(name) for name in self.timestamps})


CLEANING_RULES = {
    "customers": CleaningRule(required=("customer_id",), keys=("customer_id",)),
    "products": CleaningRule(required=("product_id",), keys=("product_id",), numbers=PRODUCT_MEASURES,
                             integers=("product_photos_qty",)),
    "sellers": CleaningRule(required=("seller_id",), keys=("seller_id",)),
    "orders": CleaningRule(required=("order_id", "customer_id"), keys=("order_id",), timestamps=ORDER_TIMESTAMPS),
    "order_items": CleaningRule(
        required=("order_id", "order_item_id", "price", "freight_value"), keys=("order_id", "order_item_id"),
        numbers=("price", "freight_value"), integers=("order_item_id",), timestamps=("shipping_limit_date",)),
    "order_payments": CleaningRule(
        required=("order_id", "payment_value"), keys=("order_id", "payment_sequential"), numbers=("payment_value",),
        integers=("payment_sequential", "payment_installments")),
    "order_reviews": CleaningRule(
        required=("review_id", "order_id"), keys=("review_id",), integers=("review_score",),
        timestamps=("review_creation_date", "review_answer_timestamp")),
}

_ENTRY = "array<struct<reason:string,column:string,value:string,kept_ord:bigint>>"


def _entry(reason: str, column: str | None = None, value: Column | None = None, kept: Column | None = None) -> Column:
    return F.struct(F.lit(reason).alias("reason"), F.lit(column).alias("column"),
                    (F.lit(None) if value is None else value).alias("value"),
                    (F.lit(None) if kept is None else kept).alias("kept_ord"))


def _entries(conditions: Mapping[str, Column], reason: str, with_value: bool) -> Column:
    """An entry for each column whose condition holds."""
    found = [F.when(condition, _entry(reason, name, F.col(name) if with_value else None))
             for name, condition in conditions.items()]
    return F.array_compact(F.array(*found)).cast(_ENTRY) if found else F.array().cast(_ENTRY)


def table_rejects(raw: DataFrame, table: str) -> DataFrame:
    """The rejects of one raw table: ``(table, _ord, reason, column, value, kept_ord)``.

    The first row of each key is needed only where a key repeats, so the table meets a short list of
    repeated keys in place of being sorted by key."""
    rule = CLEANING_RULES[table]
    parsed = rule.parsed()
    complete = reduce(lambda a, b: a & b, [present(F.col(name)) for name in rule.required])
    keys = {f"_key_{at}": parsed.get(name, F.col(name)) for at, name in enumerate(rule.keys)}
    rows = with_number_texts(raw, [*rule.numbers, *rule.integers]).withColumns(keys)
    firsts = (rows.where(complete).groupBy(*keys).agg(F.min(ORD).alias("_first"), F.count(F.lit(1)).alias("_rows"))
              .where("_rows > 1").withColumnsRenamed({key: f"{key}_of" for key in keys}).drop("_rows"))
    same_key = reduce(lambda a, b: a & b, [F.col(key).eqNullSafe(F.col(f"{key}_of")) for key in keys])
    missing = _entries({name: ~present(F.col(name)) for name in rule.required}, "missing", with_value=False)
    unparsable = _entries({name: F.col(name).isNotNull() & value.isNull() for name, value in parsed.items()},
                          "unparsable", with_value=True)
    fate = (F.when(~complete, missing)
            .when(F.col("_first") < F.col(ORD), F.array(_entry("repeated", kept=F.col("_first"))).cast(_ENTRY))
            .otherwise(unparsable))
    return rows.join(firsts, same_key, "left").select(F.lit(table).alias("table"), ORD, F.inline(fate))


def cleaning_rejects(raw: Mapping[str, DataFrame]) -> DataFrame:
    """The rejects of all seven tables that are cleaned."""
    return reduce(DataFrame.unionByName, [table_rejects(raw[table], table) for table in CLEANING_RULES])


def fact_rejects(clean: Mapping[str, DataFrame]) -> DataFrame:
    """Clean order items that never reach the sales fact, with everything that keeps them out: no such
    ``order``, no ``purchase_time``, no ``payment``, no positive ``price_total`` to share the payment
    by, an unknown ``product`` or an unknown ``customer``."""
    items = clean["order_items"].select("order_id", "order_item_id", "price", "product_id")
    orders = clean["orders"].select("order_id", "customer_id", F.col("order_purchase_timestamp").alias("_bought"), F.lit(True).alias("_order"))

    def known(table: str, key: str) -> DataFrame:
        return clean[table].select(key).distinct().withColumn(f"_{table}", F.lit(True))

    joined = (items.join(orders, "order_id", "left").join(known("order_payments", "order_id"), "order_id", "left")
              .join(item_totals(clean["order_items"]), "order_id", "left").join(known("products", "product_id"), "product_id", "left")
              .join(known("customers", "customer_id"), "customer_id", "left"))
    ordered = F.col("_order").isNotNull()
    conditions = {
        "order": ~ordered,
        "purchase_time": ordered & F.col("_bought").isNull(),
        "payment": F.col("_order_payments").isNull(),
        "price_total": F.coalesce(F.col("sum_prices"), F.lit(0.0)) <= 0,
        "product": F.col("_products").isNull(),
        "customer": ordered & F.col("_customers").isNull(),
    }
    reasons = F.array_compact(F.array(*[F.when(condition, reason) for reason, condition in conditions.items()]))
    return joined.select("order_id", "order_item_id", "price", reasons.alias("reasons")).where(F.size("reasons") > 0)
