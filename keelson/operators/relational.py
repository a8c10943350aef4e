"""Relational building blocks: latest row per key, top-k, grouped lists, co-groups.

Each is a thin composition of DataFrame operators chosen so the plan stays
shuffle-light and skew-safe: per-key "latest" uses ``max_by`` (partial
aggregation runs before the shuffle, so a hot key costs one row per task),
and ranking uses window functions over an already-aggregated input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(names: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in names]


def latest_by_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                  values: Sequence[str]) -> DataFrame:
    """Per key, the values of the row with the greatest ``order`` (lexicographic)."""
    picked = F.max_by(F.struct(*[F.col(v) for v in values]), F.struct(*_cols(order))).alias("_latest")
    return df.groupBy(*keys).agg(picked).select(*keys, *[F.col(f"_latest.{v}").alias(v) for v in values])


def latest_non_null_by_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                           values: Sequence[str]) -> DataFrame:
    """Per key and per value column, the value of the greatest-ordered row where it is set.

    A NULL writes nothing: an earlier non-NULL value stays visible, as with
    sparse column stores. Rows tied on ``order`` resolve to the greater value.
    """
    aggs = [F.max(F.when(F.col(v).isNotNull(), F.struct(*_cols(order), F.col(v).alias("_v"))))["_v"].alias(v)
            for v in values]
    return df.groupBy(*keys).agg(*aggs)


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """The first k rows of each group by ``order`` (which must break ties)."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= k)


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first k rows overall; ``orderBy().limit()`` plans as a bounded top-k per task."""
    top = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return top.withColumn(rank_col, F.row_number().over(w))


def numbered_keys(df: DataFrame, key: str, number: str, parts: int = 64) -> DataFrame:
    """The distinct values of ``key`` with small whole numbers from 0 on, some of which are left out.

    Each of ``parts`` tasks numbers its own rows; the tasks' numbers take turns,
    so they stay close together and nothing is gathered in one task. The result
    must be written before it is used twice: a repeated run may number anew.
    """
    place = F.monotonically_increasing_id()
    return df.select(key).distinct().repartition(parts, key).select(
        key, (place.bitwiseAND((1 << 33) - 1) * parts + F.shiftright(place, 33)).alias(number))


def sorted_list_from_counts(df: DataFrame, keys: Sequence[str], item: str,
                            list_col: str, count_col: str | None = None) -> DataFrame:
    """Per key, every ``item`` with repeats, sorted ascending.

    Counts per (key, item) first, so a hot key contributes one row per distinct
    item to the shuffle instead of one per occurrence.
    """
    counted = df.groupBy(*keys, item).agg(F.count(F.lit(1)).alias("_n"))
    grouped = counted.groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.struct(F.col(item), F.col("_n")))).alias("_entries"))
    expanded = F.flatten(F.transform("_entries", lambda e: F.array_repeat(e[item], e["_n"].cast("int"))))
    out = grouped.select(*keys, expanded.alias(list_col))
    if count_col:
        out = out.withColumn(count_col, F.size(list_col).cast("bigint"))
    return out


def cogroup(left: DataFrame, right: DataFrame, key: str, left_value: str, right_value: str) -> DataFrame:
    """Per key, the sorted value list of each side; a missing side is an empty list."""
    lg = left.groupBy(key).agg(F.sort_array(F.collect_list(left_value)).alias("left_values"))
    rg = right.groupBy(key).agg(F.sort_array(F.collect_list(right_value)).alias("right_values"))
    return lg.join(rg, key, "full").select(
        key,
        F.coalesce("left_values", F.array().cast(lg.schema["left_values"].dataType)).alias("left_values"),
        F.coalesce("right_values", F.array().cast(rg.schema["right_values"].dataType)).alias("right_values"),
    )


def estimated_bytes(df: DataFrame) -> int:
    """Spark's size estimate of a plan (the statistic its own broadcast decision uses)."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def join_small_dimension(facts: DataFrame, dim: DataFrame, cond, how: str = "inner",
                         max_broadcast_rows: int = 2_000_000,
                         max_broadcast_bytes: int = 256 * 1024 * 1024) -> DataFrame:
    """Join a dimension table, broadcasting it only when its size is proven small.

    The plan's size estimate is checked first (free); then a row count (one
    cheap job over the dimension) must also be under the bound. Otherwise the
    join is left to Spark as a shuffle join.
    """
    small = estimated_bytes(dim) <= max_broadcast_bytes and dim.count() <= max_broadcast_rows
    return facts.join(F.broadcast(dim) if small else dim, cond, how)


def cluster_for_partitioned_write(df: DataFrame, partition_cols: Sequence[str],
                                  rows_per_file: int = 1_000_000) -> DataFrame:
    """Repartition so each output folder gets about one file per ``rows_per_file`` rows.

    Rows of one folder go to the same task, except that a folder holding more
    than ``rows_per_file`` rows is split over several tasks by a hash salt, so a
    hot folder is written in parallel. Folder sizes come from one aggregate
    (one row per folder), broadcast after a size check. Unlike the rebalance
    hint, this also holds where adaptive execution is off (streaming batches).
    """
    cols = list(partition_cols)
    sizes = df.groupBy(*cols).agg(F.ceil(F.count(F.lit(1)) / rows_per_file).cast("int").alias("_files"))
    salted = join_small_dimension(df, sizes, cols).withColumn(
        "_salt", F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.col("_files")))
    # An explicit count keeps adaptive execution from coalescing the folders
    # into a few tasks that would then write thousands of files one by one.
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return salted.repartition(parts, *cols, "_salt").drop("_files", "_salt")
