"""Named Parquet tables in one folder.

A data folder holds one ``<name>.parquet`` per table. ``Tables`` reads them
lazily, so column pruning and filter pushdown reach the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from keelson.session import ensure_utc


class Tables:
    """Lazy access to the tables of one data folder, by name."""

    def __init__(self, spark: SparkSession, data_dir: str):
        ensure_utc(spark)
        self.spark = spark
        self.data_dir = data_dir

    def path(self, name: str) -> str:
        return os.path.join(self.data_dir, f"{name}.parquet")

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def register(self, *names: str) -> None:
        """Register tables as temp views under their own names for SQL."""
        for name in names:
            self[name].createOrReplaceTempView(name)


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return Tables(spark, data_dir)[name]
