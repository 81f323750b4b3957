"""Daily loads: the stored star after each delivery, late rows, and loads that stop halfway."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from martstar.operators.changes import row_changes, row_digest
from martstar.plans import daily
from martstar.plans.model import Warehouse


def whole_star(spark, target):
    return {name: Counter(map(tuple, rows.collect())) for name, rows in Warehouse(daily.stored_raw(spark, target)).star.items()}


def changes(result):
    return {row["table"]: (row["n_rows"], row["n_added"], row["n_removed"]) for row in result.collect()}


def test_row_changes_count_repeated_rows(spark):
    old = spark.createDataFrame([(1, None), (1, None), (2, "b")], "a int, b string")
    new = spark.createDataFrame([(1, None), (3, None), (3, None)], "a int, b string")
    assert row_changes(old, new).collect() == [(2, 2)]
    assert row_changes(old.where(F.lit(False)), new.where(F.lit(False))).collect() == [(0, 0)]


def test_row_digests_tell_rows_apart(spark):
    rows = spark.createDataFrame([(1, None), (None, 1), (1, 1), (None, None), (1, None)], "a int, b int")
    assert rows.select(*row_digest(rows.columns)).distinct().count() == 4
