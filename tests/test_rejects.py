"""The list of dropped rows and unreadable values (all rows made up for the tests)."""

import pytest

from martstar import queries
from martstar.plans.cleaning import clean_layer
from martstar.plans.rejects import CLEANING_RULES, cleaning_rejects
from support import data_dir


def listed(df):
    return sorted((tuple(row)[1:] for row in df.collect()), key=lambda row: (row[0], row[2] or ""))


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_rejects_account_for_every_row(spark, size):
    warehouse = queries._wh(spark, data_dir(size))
    rejects = cleaning_rejects(warehouse.raw).collect()
    dropped = {(row["table"], row["_ord"]) for row in rejects if row["reason"] != "unparsable"}
    clean = clean_layer({**warehouse.raw, "product_category_translation": warehouse.raw["product_category_translation"].limit(0)})
    for table in CLEANING_RULES:
        rows = warehouse.raw[table].dropDuplicates(["_ord"]).count()
        assert clean[table].count() == rows - sum(name == table for name, _ in dropped), table
    repeated = {table: 0 for table in CLEANING_RULES}
    for row in rejects:
        repeated[row["table"]] += row["reason"] == "repeated"
        assert row["kept_ord"] is None or row["kept_ord"] < row["_ord"]
    drops = {row["table"]: row["n_dropped"] for row in queries.dedup_drop_counts(spark, data_dir(size)).collect()}
    assert size == "odd" or repeated == drops
