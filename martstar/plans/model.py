"""A lazily built warehouse over one set of raw tables.

Each layer is a mapping of lazy DataFrames, and a table is only planned when
something asks for it, so a query over one table does not plan the others.
Nothing runs until an action. The same object hands the same DataFrames to
every report, so a report that combines several layers plans them once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from martstar.plans import analytics, cleaning, star
from martstar.sources.raw import RAW_TABLES, find_source, read_raw_tables, source_paths


class LazyLayer(Mapping):
    """A mapping of table name to DataFrame, each built once on first access."""

    def __init__(self, builders: Mapping[str, Callable[[], DataFrame]]):
        self._builders = dict(builders)
        self._built: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._built:
            self._built[name] = self._builders[name]()
        return self._built[name]

    def __iter__(self) -> Iterator[str]:
        return iter(self._builders)

    def __len__(self) -> int:
        return len(self._builders)


class Warehouse:
    """Raw -> clean -> star, plus the wide sales table, for given raw tables."""

    def __init__(self, raw: Mapping[str, DataFrame]):
        self.raw = raw

    @classmethod
    def from_dir(cls, spark: SparkSession, source_dir: str) -> "Warehouse":
        """Read the eight raw exports of ``source_dir`` (Parquet or CSV), each on first use."""
        parquet, csv = source_paths(source_dir), source_paths(source_dir, "csv")

        def reader(table: str) -> Callable[[], DataFrame]:
            def read() -> DataFrame:
                path = find_source(spark, parquet[table], csv[table])
                return read_raw_tables(spark, {table: path}, tables=(table,))[table]

            return read

        return cls(LazyLayer({t: reader(t) for t in RAW_TABLES}))

    @cached_property
    def clean(self) -> Mapping[str, DataFrame]:
        raw = self.raw
        return LazyLayer(
            {
                "customers": lambda: cleaning.clean_customers(raw["customers"]),
                "products": lambda: cleaning.clean_products(raw["products"], raw["product_category_translation"]),
                "sellers": lambda: cleaning.clean_sellers(raw["sellers"]),
                "orders": lambda: cleaning.clean_orders(raw["orders"]),
                "order_items": lambda: cleaning.clean_order_items(raw["order_items"]),
                "order_payments": lambda: cleaning.clean_order_payments(raw["order_payments"]),
                "order_reviews": lambda: cleaning.clean_order_reviews(raw["order_reviews"]),
            }
        )

    @cached_property
    def star(self) -> Mapping[str, DataFrame]:
        c = self.clean
        layer: LazyLayer

        def fact() -> DataFrame:
            # Whether a product exists doesn't depend on its translation.
            return star.fact_sales(
                c["orders"], c["order_items"], c["order_payments"], self.products_untranslated, layer["dim_customer"]
            )

        layer = LazyLayer(
            {
                "dim_date": lambda: star.dim_date(c["orders"]),
                "dim_customer": lambda: star.dim_customer(c["customers"]),
                "dim_product": lambda: star.dim_product(c["products"]),
                "dim_seller": lambda: star.dim_seller(c["sellers"]),
                "dim_order": lambda: star.dim_order(c["orders"], c["order_reviews"]),
                "fact_sales": fact,
            }
        )
        return layer

    @cached_property
    def products_untranslated(self) -> DataFrame:
        return cleaning.clean_products_untranslated(self.raw["products"])

    @cached_property
    def wide(self) -> DataFrame:
        c = self.clean
        return analytics.wide_sales(
            c["order_items"],
            c["orders"],
            self.products_untranslated,
            self.raw["product_category_translation"],
            c["order_payments"],
        )

    @cached_property
    def wide_prices(self) -> DataFrame:
        """The price columns of the wide table, without the joins that add nothing to them."""
        return analytics.wide_prices(
            self.clean["order_items"],
            self.clean["orders"],
            self.products_untranslated,
            self.raw["product_category_translation"],
        )

    @property
    def fact(self) -> DataFrame:
        return self.star["fact_sales"]
