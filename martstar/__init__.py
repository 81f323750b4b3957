"""martstar: a marketplace order warehouse on Spark.

Raw order-system exports are cleaned into typed, de-duplicated tables, modelled
as a star schema around an item-level sales fact, gated by data-quality suites
and reported on. Every transformation is a function from DataFrames to a lazy
DataFrame built from native Spark expressions.
"""

__version__ = "0.1.0"
