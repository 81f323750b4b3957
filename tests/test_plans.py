"""Plan invariants: batch queries stay JVM-side and prune their scans."""

import re

import pytest

from martstar import queries
from martstar.plans import star
from support import data_dir

BATCH = [
    "clean_customers", "clean_products", "clean_orders", "clean_order_items", "clean_order_payments",
    "clean_order_reviews", "dim_date", "dim_order", "dim_product", "fact_sales", "wide_sales", "sales_kpis",
    "price_statistics", "price_outliers", "wide_quality_report", "validate_clean", "validate_dwh",
    "daily_sales", "seller_performance", "customer_state_sales", "top_sellers_by_month", "payment_reconciliation",
    "monthly_gmv_trend", "seller_delivery_lateness", "category_review_scores", "customer_cohorts",
]


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH)
def test_no_python_in_batch_plans(spark, name):
    text = plan_text(getattr(queries, name)(spark, data_dir("sf0.001")))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas"):
        assert marker not in text


def test_scans_read_only_needed_columns(spark):
    df = queries.late_deliveries(spark, data_dir("sf0.001"))
    text = df._jdf.queryExecution().explainString(
        spark.sparkContext._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )
    schemas = [line for line in text.splitlines() if line.startswith("ReadSchema")]
    assert schemas and all("order_approved_at" not in s and "order_delivered_carrier_date" not in s for s in schemas)


def moved_columns(spark, df):
    """The names of all columns that some exchange of ``df`` moves."""
    mode = spark.sparkContext._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    text = df._jdf.queryExecution().explainString(mode)
    inputs = re.findall(r"^\(\d+\) Exchange\nInput \[\d+\]: \[(.*)\]$", text, re.MULTILINE)
    return {name for columns in inputs for name in re.findall(r"(\w+)#\d+", columns)}


@pytest.fixture
def no_broadcast(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
