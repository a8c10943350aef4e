import datetime as dt

import pytest
from keelson.sources.warehouse import warehouse_load


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_warehouse_dispositions(spark, tmp_path):
    schema = "k string, day date"
    target = str(tmp_path / "t")
    d1, d2 = dt.date(2025, 3, 1), dt.date(2025, 3, 2)
    warehouse_load(spark.createDataFrame([("a", d1)], schema), target, "day", "append")
    warehouse_load(spark.createDataFrame([("b", d1), ("c", d2)], schema), target, "day", "if_empty")
    assert _rows(spark.read.parquet(target).select("k", "day")) == [("a", d1), ("c", d2)]
    warehouse_load(spark.createDataFrame([("d", d1)], schema), target, "day", "truncate")
    assert _rows(spark.read.parquet(target).select("k", "day")) == [("c", d2), ("d", d1)]
    with pytest.raises(FileNotFoundError):
        warehouse_load(spark.createDataFrame([("e", d1)], schema), str(tmp_path / "none"), "day", create="never")
