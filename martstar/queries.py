"""Named queries over a folder of raw exports.

Every function takes ``(spark, source_dir)``: it reads the eight raw exports of
``source_dir`` and returns a lazy DataFrame (jobs that write layers run their
writes and gates first). Jobs keep their layers under the shared checkpoint
folder (``spark.checkpoint.dir``), in a sub-folder named after the source.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from martstar.plans import analytics, baskets, customers, forecast, fulfilment, jobs, lateness, quality, rejects, reports, reviews, star
from martstar.plans.model import Warehouse
from martstar.sources.fs import describe_files, join_path
from martstar.sources.raw import SOURCE_FILES, find_sources
from martstar.streaming import jobs as streams

DERBY_URL_PREFIX = "jdbc:derby:memory:"


def _wh(spark: SparkSession, source_dir: str) -> Warehouse:
    return Warehouse.from_dir(spark, source_dir)


# Ingest and raw-layer views.


def raw_preview(spark: SparkSession, source_dir: str) -> DataFrame:
    return jobs.raw_preview(_wh(spark, source_dir).raw["order_items"])


def source_shapes(spark: SparkSession, source_dir: str) -> DataFrame:
    return jobs.source_shapes(spark, find_sources(spark, source_dir))


def raw_duplicate_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.raw_duplicate_counts(_wh(spark, source_dir).raw)


def order_timestamp_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.order_timestamp_rejects(_wh(spark, source_dir).raw["orders"])


def cleaning_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    return rejects.cleaning_rejects(_wh(spark, source_dir).raw)


def dedup_drop_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.dedup_drop_counts(_wh(spark, source_dir).raw)


# Clean tables.

def clean_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return _wh(spark, source_dir).clean["customers"]


def clean_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return _wh(spark, source_dir).clean["products"]


def clean_sellers(spark: SparkSession, source_dir: str) -> DataFrame:
    return _wh(spark, source_dir).clean["sellers"]


def clean_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return _wh(spark, source_dir).clean["orders"]


def clean_order_items(spark: SparkSession, source_dir: str) -> DataFrame:
    return _wh(spark, source_dir).clean["order_items"]


def clean_order_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    return _wh(spark, source_dir).clean["order_payments"]


def clean_order_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    return _wh(spark, source_dir).clean["order_reviews"]


# Clean-layer quality.

def validate_clean(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.validate_clean(_wh(spark, source_dir).clean)


def clean_null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.clean_null_profile(_wh(spark, source_dir).clean)


def clean_range_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.clean_range_checks(_wh(spark, source_dir).clean)


def clean_foreign_key_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.clean_foreign_key_checks(_wh(spark, source_dir).clean)


def orphan_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.orphan_rows(_wh(spark, source_dir).clean)


# Star tables.

def dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    return _wh(spark, source_dir).star["dim_date"]


def dim_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    return _wh(spark, source_dir).star["dim_customer"]


def dim_product(spark: SparkSession, source_dir: str) -> DataFrame:
    return _wh(spark, source_dir).star["dim_product"]


def dim_seller(spark: SparkSession, source_dir: str) -> DataFrame:
    return _wh(spark, source_dir).star["dim_seller"]


def dim_order(spark: SparkSession, source_dir: str) -> DataFrame:
    return _wh(spark, source_dir).star["dim_order"]


def fact_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return _wh(spark, source_dir).fact


def order_payment_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    c = _wh(spark, source_dir).clean
    return star.order_payment_totals(c["order_items"], c["order_payments"])


def dominant_payment(spark: SparkSession, source_dir: str) -> DataFrame:
    return star.dominant_payment(_wh(spark, source_dir).clean["order_payments"])


def order_status_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.order_status_flags(_wh(spark, source_dir).clean["orders"])


# Star-layer quality.

def validate_dwh(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return quality.validate_dwh(wh.star, wh.clean)


def fact_null_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.fact_null_keys(_wh(spark, source_dir).fact)


def fact_numeric_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.fact_numeric_summary(_wh(spark, source_dir).fact)


def fact_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return quality.retention(wh.fact, wh.clean["order_items"])


# Wide sales table and the sales report.

def wide_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return _wh(spark, source_dir).wide


def sales_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.sales_kpis(_wh(spark, source_dir).wide)


def sales_kpis_order_grain(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.sales_kpis_order_grain(_wh(spark, source_dir).wide)


def price_statistics(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.price_statistics(_wh(spark, source_dir).wide)


def price_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.price_outliers(_wh(spark, source_dir).wide_prices)


def zero_payment_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.zero_payment_orders(_wh(spark, source_dir).wide)


def wide_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return analytics.wide_quality_report(wh.wide, wh.wide_prices)


def sales_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return jobs.sales_report(_wh(spark, source_dir).wide)


def notebook_sales_flow(spark: SparkSession, source_dir: str) -> DataFrame:
    return jobs.notebook_sales_flow(_wh(spark, source_dir))


# Business reports.

def daily_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.daily_sales(_wh(spark, source_dir).fact)


def weekday_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return reports.weekday_sales(wh.fact, wh.star["dim_date"])


def monthly_cancellations(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.monthly_cancellations(_wh(spark, source_dir).fact)


def monthly_category_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return reports.monthly_category_sales(wh.fact, wh.star["dim_product"])


def category_freight_ratio(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return reports.category_freight_ratio(wh.fact, wh.star["dim_product"])


def seller_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return reports.seller_performance(wh.fact, wh.star["dim_seller"])


def top_sellers_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.top_sellers_by_month(_wh(spark, source_dir).fact)


def top_products_by_gmv(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.top_products_by_gmv(_wh(spark, source_dir).fact)


def customer_state_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return reports.customer_state_sales(wh.fact, wh.star["dim_customer"])


def seller_customer_state_flows(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return reports.seller_customer_state_flows(wh.fact, wh.star["dim_seller"], wh.star["dim_customer"])


def customer_spend(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return reports.customer_spend(wh.fact, wh.star["dim_customer"])


def order_size_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.order_size_distribution(_wh(spark, source_dir).fact)


def repeat_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    c = _wh(spark, source_dir).clean
    return reports.repeat_customers(c["orders"], c["customers"])


def delivery_performance_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    c = _wh(spark, source_dir).clean
    return reports.delivery_performance_by_state(c["orders"], c["customers"])


def late_deliveries(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.late_deliveries(_wh(spark, source_dir).clean["orders"])


def review_response_times(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.review_response_times(_wh(spark, source_dir).clean["order_reviews"])


def review_score_by_delay(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.review_score_by_delay(_wh(spark, source_dir).star["dim_order"])


def payment_type_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.payment_type_mix(_wh(spark, source_dir).clean["order_payments"])


def installment_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.installment_distribution(_wh(spark, source_dir).clean["order_payments"])


def payment_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    c = _wh(spark, source_dir).clean
    return reports.payment_reconciliation(c["order_items"], c["order_payments"])


def approx_distinct_orders_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return reports.approx_distinct_orders_by_state(wh.fact, wh.star["dim_customer"])


def price_quantiles_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.price_quantiles_approx(_wh(spark, source_dir).clean["order_items"])


# Streams over the raw exports of ``source_dir``. Each keeps its checkpoint and table under the source's
# job folder, so a rerun over the same files adds nothing new. Files that were added or replaced are read
# into a new table: a stream takes each path only once and would miss what replaced it.


def _raw_stream(spark: SparkSession, source_dir: str, table: str, max_files: int | None = None) -> DataFrame:
    # An export may be one file, several, or a folder of part files.
    return streams.read_raw_stream(spark, join_path(source_dir, f"{SOURCE_FILES[table]}*.parquet"), table, max_files)


# Further reports over the star.

def monthly_gmv_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.monthly_gmv_trend(_wh(spark, source_dir).fact)


def seller_delivery_lateness(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return reports.seller_delivery_lateness(wh.fact, wh.clean["orders"])


def category_review_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return reports.category_review_scores(wh.fact, wh.star["dim_product"], wh.clean["order_reviews"])


def customer_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return reports.customer_cohorts(wh.fact, wh.star["dim_customer"])


def freight_share_by_state_pair(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return reports.freight_share_by_state_pair(wh.fact, wh.star["dim_seller"], wh.star["dim_customer"])


def payment_installment_mix_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return reports.payment_installment_mix_by_category(wh.clean["order_payments"], wh.fact, wh.star["dim_product"])


def fact_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    return rejects.fact_rejects(_wh(spark, source_dir).clean)


# People, baskets and the way of an order.

def customer_address_history(spark: SparkSession, source_dir: str) -> DataFrame:
    clean = _wh(spark, source_dir).clean
    return customers.customer_address_history(clean["orders"], clean["customers"])


def customer_rfm_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return customers.customer_rfm_scores(wh.fact, wh.star["dim_customer"])


def products_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    return baskets.products_bought_together(_wh(spark, source_dir).fact)


def fulfilment_stage_times(spark: SparkSession, source_dir: str) -> DataFrame:
    return fulfilment.fulfilment_stage_times(_wh(spark, source_dir).clean["orders"])


def open_orders_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return fulfilment.open_orders_by_day(wh.clean["orders"], wh.star["dim_date"])


def late_delivery_risk(spark: SparkSession, source_dir: str) -> DataFrame:
    clean = _wh(spark, source_dir).clean
    return lateness.late_delivery_risk(clean["orders"], clean["customers"])


def category_demand_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return forecast.category_demand_forecast(wh.fact, wh.star["dim_product"])


def review_words_by_score(spark: SparkSession, source_dir: str) -> DataFrame:
    return reviews.review_words_by_score(_wh(spark, source_dir).raw["order_reviews"])
