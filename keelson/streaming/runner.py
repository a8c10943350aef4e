"""Running streaming queries to completion with replay-safe batch outputs.

``run_available`` drains what a source holds now (``availableNow``) and
stops; the checkpoint records offsets only after each batch's sink finished,
so a failure replays the batch. Sinks written through ``BatchFolders`` write
each batch into its own folder with overwrite, so a replay replaces the
earlier attempt instead of adding rows.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from keelson.session import list_names


def run_available(
    stream: DataFrame,
    checkpoint: str,
    process_batch: Callable[[DataFrame, int], None] | None = None,
    output_mode: str = "append",
) -> None:
    """Process everything currently available, then stop; errors fail the call."""
    writer = stream.writeStream.option("checkpointLocation", checkpoint).outputMode(output_mode)
    if process_batch is not None:
        writer = writer.foreachBatch(process_batch)
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")


class BatchFolders:
    """An output table made of one folder per micro-batch: ``<path>/batch_id=<n>``."""

    def __init__(self, path: str, schema: StructType | None = None):
        self.path = path
        self.schema = schema

    def write(self, df: DataFrame, batch_id: int, partition_by: tuple[str, ...] = (),
              fmt: str = "parquet") -> None:
        writer = df.write.mode("overwrite").format(fmt)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.save(os.path.join(self.path, f"batch_id={batch_id}"))

    def batch_ids(self, spark: SparkSession) -> list[int]:
        return sorted(int(n.split("=", 1)[1]) for n in list_names(spark, self.path) if n.startswith("batch_id="))

    def snapshot_upto(self, spark: SparkSession) -> int | None:
        """The last batch folded into the newest snapshot, if any."""
        ids = [int(n.rsplit("_", 1)[1]) for n in list_names(spark, self.path) if n.startswith("_snapshot_upto_")]
        return max(ids) if ids else None

    def _read_batches(self, spark: SparkSession, fmt: str) -> DataFrame:
        reader = spark.read.format(fmt)
        if self.schema is not None:
            schema = StructType(list(self.schema.fields))
            if "batch_id" not in schema.names:
                schema = schema.add("batch_id", "int")
            reader = reader.schema(schema)
        return reader.load(self.path)

    def read(self, spark: SparkSession, fmt: str = "parquet") -> DataFrame:
        """All rows with their ``batch_id``: the newest snapshot plus the batches after it.

        Snapshot folders start with '_' and hold no '=', so reading the folder
        itself never picks them up; empty when nothing was written.
        """
        upto = self.snapshot_upto(spark)
        newer = [b for b in self.batch_ids(spark) if upto is None or b > upto]
        parts = []
        if upto is not None:
            parts.append(spark.read.format(fmt).load(os.path.join(self.path, f"_snapshot_upto_{upto}"))
                         .withColumn("batch_id", F.lit(upto).cast("int")))
        if newer:
            batches = self._read_batches(spark, fmt)
            parts.append(batches.filter(F.col("batch_id") > upto) if upto is not None else batches)
        if not parts:
            if self.schema is None:
                raise ValueError(f"no batches under {self.path} and no schema given")
            return spark.createDataFrame([], self.schema).withColumn("batch_id", F.lit(0).cast("int"))
        out = parts[0]
        for extra in parts[1:]:
            out = out.unionByName(extra)
        return out

    def compact(self, spark: SparkSession, merge, fmt: str = "parquet") -> int | None:
        """Fold every batch so far into one snapshot folder and return the last batch folded.

        ``merge`` maps rows (with ``batch_id``) to merged rows of the same
        columns, for example the latest row per key; it must be associative, so
        a snapshot plus newer batches merges to the same result as all batches.
        Older folders are left in place; readers skip them.
        """
        ids = self.batch_ids(spark)
        upto = self.snapshot_upto(spark)
        if not ids or (upto is not None and ids[-1] <= upto):
            return upto
        merged = merge(self.read(spark, fmt))
        merged.drop("batch_id").write.mode("overwrite").format(fmt) \
            .save(os.path.join(self.path, f"_snapshot_upto_{ids[-1]}"))
        return ids[-1]
