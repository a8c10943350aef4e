"""Period-partitioned loads: one day's load, and backfill of unloaded days.

A dated load reads the raw rows of one period, archives them, cleans them and
overwrites exactly that period's output partition (dynamic partition
overwrite), so a rerun replaces its own partition and leaves every other one
alone. Backfill looks at which partitions the target already holds, finds
the newest unbroken run of unloaded days before ``as_of`` and loads all of
them in one partitioned write.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.session import path_exists


def yesterday() -> dt.date:
    return dt.datetime.now(dt.timezone.utc).date() - dt.timedelta(days=1)


def overwrite_partitions(df: DataFrame, path: str, partition_col: str) -> None:
    """Replace only the partitions present in ``df``."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition_col).parquet(path))


def overwrite_day(df: DataFrame, path: str, day: dt.date) -> None:
    """Replace the partition of one day, also where ``df`` has no rows."""
    df.drop("day").write.mode("overwrite").parquet(f"{path.rstrip('/')}/day={day.isoformat()}")


def dated_load(
    raw: DataFrame,
    day_of: Callable[[DataFrame], DataFrame],
    clean: Callable[[DataFrame], DataFrame],
    target: str,
    archive: str,
    day: dt.date | None = None,
) -> DataFrame:
    """Load one day: archive its raw rows, clean them, overwrite its partition.

    ``day_of`` adds a ``day`` column to raw rows; ``clean`` turns the day's
    raw rows into output rows (keeping ``day``). Returns the written partition.
    """
    day = day or yesterday()
    todays = day_of(raw).filter(F.col("day") == F.lit(day))
    overwrite_day(todays, archive, day)
    overwrite_day(clean(todays), target, day)
    spark = raw.sparkSession
    return spark.read.parquet(target).filter(F.col("day") == F.lit(day))


def loaded_days(spark: SparkSession, target: str) -> DataFrame:
    """Days the target holds a partition for (empty when the target does not exist)."""
    if not path_exists(spark, target):
        return spark.createDataFrame([], "day date")
    return spark.read.parquet(target).select("day").distinct()


def unloaded_run(spark: SparkSession, target: str, as_of: dt.date, start: dt.date | None = None,
                 max_days: int = 60) -> DataFrame:
    """The newest unbroken run of unloaded days before ``as_of``: at most ``max_days``,
    or all since ``start`` when given."""
    limit = (as_of - start).days if start else max_days
    spine = spark.range(1, limit + 1).select(F.date_sub(F.lit(as_of), F.col("id").cast("int")).alias("day"))
    if start:
        spine = spine.filter(F.col("day") >= F.lit(start))
    last = spine.join(loaded_days(spark, target), "day", "left_semi").agg(F.max("day")).first()[0]
    return spine if last is None else spine.filter(F.col("day") > F.lit(last))


def backfill(
    raw: DataFrame,
    day_of: Callable[[DataFrame], DataFrame],
    clean: Callable[[DataFrame], DataFrame],
    target: str,
    as_of: dt.date,
    start: dt.date | None = None,
    max_days: int = 60,
) -> DataFrame:
    """Load every day of the newest unloaded run in one partitioned write; returns its rows."""
    spark = raw.sparkSession
    run = unloaded_run(spark, target, as_of, start, max_days).persist()
    days = [r.day for r in run.collect()]  # at most max_days rows
    todo = day_of(raw).filter(F.col("day").isin(days))
    written = clean(todo)
    if days:
        overwrite_partitions(written, target, "day")
    run.unpersist()
    return spark.read.parquet(target).filter(F.col("day").isin(days)) if days else written.limit(0)
