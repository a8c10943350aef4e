"""Connected components of large graphs by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.session import scratch_path


def _join_least(edges: DataFrame, path: str) -> DataFrame:
    """Edges (u, v) with the least neighbour of u, u itself included, as ``m``.

    The least neighbours are written first: Spark then joins two shuffled
    tables and can split a node that has very many edges.
    """
    edges.groupBy("u").agg(F.least("u", F.min("v")).alias("m")).write.parquet(path)
    return edges.join(edges.sparkSession.read.parquet(path), "u")


def connected_components(edges: DataFrame) -> DataFrame:
    """Component of every node that has an edge to another.

    ``edges`` has the long columns ``u`` and ``v``; direction, repeats, loops
    and null ends do not matter. Returns ``node`` and ``component``, the least
    node that is reachable.
    """
    spark = edges.sparkSession
    folder = scratch_path(spark, "components")
    edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).where(
        "u is not null and v is not null and u != v").distinct().write.parquet(f"{folder}/0")
    current, before, step = spark.read.parquet(f"{folder}/0"), None, 0
    while True:
        state = current.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v")), F.bit_xor(F.xxhash64("v", "u"))).first()
        if state == before or not state[0]:
            return current.select(F.col("u").alias("node"), F.col("v").alias("component")).unionAll(
                current.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
        before, step = state, step + 1
        both = current.unionAll(current.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _join_least(both, f"{folder}/{step}-large-least").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large.distinct().write.parquet(f"{folder}/{step}-large")
        small = _join_least(spark.read.parquet(f"{folder}/{step}-large"), f"{folder}/{step}-small-least")
        hooked = small.where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        hooked.unionAll(small.select("u", F.col("m").alias("v"))).distinct().write.parquet(f"{folder}/{step}")
        current = spark.read.parquet(f"{folder}/{step}")
