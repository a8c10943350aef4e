"""Incremental runs over a message log that resume from committed offsets.

Each run reads, per (topic, partition), the offsets after the last committed
one up to the newest available, writes its output, and only then commits the
new offsets as a state file of its own. A run that fails before the commit
is simply repeated from the same offsets; its output folder is overwritten.

Partitions without a commit start at their earliest offset; a committed
offset older than the earliest still available (expired data) moves up to
the earliest. The offset table has one row per partition, so it is
broadcast to the scan.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from keelson.session import list_names

OFFSET_SCHEMA = StructType([
    StructField("topic", StringType()),
    StructField("part_id", IntegerType()),
    StructField("next_offset", LongType()),
])


class OffsetLog:
    """Committed offsets, one Parquet folder per run: ``<path>/run=<n>``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def runs(self) -> list[int]:
        return sorted(int(n.split("=", 1)[1]) for n in list_names(self.spark, self.path) if n.startswith("run="))

    def latest(self) -> DataFrame:
        runs = self.runs()
        if not runs:
            return self.spark.createDataFrame([], OFFSET_SCHEMA)
        return self.spark.read.schema(OFFSET_SCHEMA).parquet(os.path.join(self.path, f"run={runs[-1]}"))

    def commit(self, run_id: int, offsets: DataFrame) -> None:
        offsets.select(*OFFSET_SCHEMA.names).coalesce(1).write.mode("overwrite") \
            .parquet(os.path.join(self.path, f"run={run_id}"))


def plan_ranges(log: DataFrame, committed: DataFrame, topics: list[str]) -> DataFrame:
    """Per partition: the first offset to read and the newest available offset."""
    available = log.filter(F.col("topic").isin(*topics)).groupBy("topic", "part_id").agg(
        F.min("msg_offset").alias("earliest"), F.max("msg_offset").alias("latest"))
    return available.join(committed, ["topic", "part_id"], "left").select(
        "topic", "part_id",
        F.greatest(F.coalesce("next_offset", "earliest"), F.col("earliest")).alias("start"),
        F.col("latest").alias("end"))


def run_increment(
    spark: SparkSession,
    log: DataFrame,
    offsets: OffsetLog,
    topics: list[str],
    write_output: Callable[[DataFrame, int], None],
) -> int:
    """Ingest the next offset range of ``topics``; returns the run id it committed."""
    run_id = (offsets.runs() or [-1])[-1] + 1
    committed = offsets.latest()
    ranges = plan_ranges(log, committed, topics).persist()
    # Filters that reach the scan; the exact range of each partition follows in the join.
    lowest = ranges.agg(F.min("start")).first()[0]
    unread = log.filter(F.col("topic").isin(*topics) & (F.col("msg_offset") >= F.lit(lowest)))
    batch = unread.join(F.broadcast(ranges), ["topic", "part_id"]).filter(
        (F.col("msg_offset") >= F.col("start")) & (F.col("msg_offset") <= F.col("end"))
    ).drop("start", "end")
    write_output(batch, run_id)
    advanced = ranges.select("topic", "part_id", (F.col("end") + 1).alias("next_offset"))
    kept = committed.join(advanced.select("topic", "part_id"), ["topic", "part_id"], "left_anti")
    offsets.commit(run_id, advanced.unionByName(kept))
    ranges.unpersist()
    return run_id
