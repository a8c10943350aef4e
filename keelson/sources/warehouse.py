"""Loading a day- or month-partitioned warehouse table with a write disposition.

Dispositions follow warehouse load jobs: ``truncate`` replaces the target
partitions, ``append`` adds rows, and ``if_empty`` writes only partitions that
hold no rows yet. ``create`` is ``if_needed`` (make the table on first load)
or ``never`` (the table must exist).
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.session import path_exists

DISPOSITIONS = ("truncate", "append", "if_empty")


def table_exists(spark: SparkSession, path: str) -> bool:
    return path_exists(spark, path)


def warehouse_load(df: DataFrame, path: str, partition_col: str, disposition: str = "if_empty",
                   create: str = "if_needed") -> None:
    """Load ``df`` into the partitioned table at ``path`` under a write disposition."""
    if disposition not in DISPOSITIONS:
        raise ValueError(f"disposition must be one of {DISPOSITIONS}")
    spark: SparkSession = df.sparkSession
    exists = table_exists(spark, path)
    if not exists and create == "never":
        raise FileNotFoundError(f"table {path} does not exist and create is 'never'")
    if exists and disposition == "if_empty":
        filled = spark.read.parquet(path).select(partition_col).distinct()
        df = df.join(F.broadcast(filled), partition_col, "left_anti") \
            if filled.count() <= 100_000 else df.join(filled, partition_col, "left_anti")
    writer = df.write.partitionBy(partition_col)
    if disposition == "truncate":
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    else:
        writer = writer.mode("append")
    writer.parquet(path)
