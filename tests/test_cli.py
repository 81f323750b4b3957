"""The command line and the session helper."""

import pytest

from martstar.__main__ import main
from martstar.session import RECOMMENDED, build_session
from support import data_dir


def test_cli_writes_a_query_result(spark, tmp_path):
    out = str(tmp_path / "kpis")
    main(["sales_kpis", data_dir("sf0.001"), "--output", out])
    rows = spark.read.parquet(out).collect()
    assert len(rows) == 1 and rows[0]["total_orders"] > 0


def test_cli_rejects_unknown_queries():
    with pytest.raises(SystemExit):
        main(["no_such_query", data_dir("sf0.001")])


def test_session_applies_recommended_and_override_settings(spark):
    session = build_session("martstar-test", **{"spark.sql.adaptive.advisoryPartitionSizeInBytes": "32m"})
    assert session.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes") == "32m"
    assert session.conf.get("spark.sql.adaptive.skewJoin.enabled") == RECOMMENDED["spark.sql.adaptive.skewJoin.enabled"]
    launched = session.sparkContext.getConf().get("spark.sql.shuffle.partitions")
    build_session("martstar-test")
    assert session.conf.get("spark.sql.shuffle.partitions") == launched
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64m")
