"""Streaming sources: folders of arriving files and message logs.

A watched folder is read with Spark's file source, which records in its
checkpoint which files each micro-batch took, so a restarted query neither
loses nor repeats a file. A path naming a single file is watched through its
folder with a glob filter on the file name.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from keelson.session import is_file


def file_stream(
    spark: SparkSession,
    path: str,
    fmt: str = "parquet",
    schema: StructType | None = None,
    max_files_per_trigger: int | None = None,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Stream the files of ``path`` (a folder, or one file within its folder)."""
    if schema is None:
        schema = spark.read.format(fmt).options(**(options or {})).load(path).schema
    reader = spark.readStream.format(fmt).schema(schema).options(**(options or {}))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if is_file(spark, path):
        reader = reader.option("pathGlobFilter", os.path.basename(path))
        path = os.path.dirname(path)
    return reader.load(path)


def message_stream(
    spark: SparkSession,
    path: str,
    topics: list[str] | None = None,
    topic_pattern: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A message log as a stream, subscribed by topic list or by regex pattern.

    The same columns as a Kafka subscription (topic, partition, offset, key,
    value, timestamp), so jobs written against it also run on a broker feed.
    """
    df = file_stream(spark, path, max_files_per_trigger=max_files_per_trigger)
    if topics:
        df = df.filter(df.topic.isin(*topics))
    if topic_pattern:
        df = df.filter(df.topic.rlike(topic_pattern))
    return df


def dedupe_positions(stream: DataFrame) -> DataFrame:
    """Drop re-delivered copies of a log position, however much later they arrive.

    The state store keeps every position that was read, on disk, so a message
    never counts twice.
    """
    return stream.dropDuplicates(["topic", "part_id", "msg_offset"])


def kafka_stream(
    spark: SparkSession,
    bootstrap_servers: str,
    topics: list[str] | None = None,
    topic_pattern: str | None = None,
    starting_offsets: str = "latest",
    max_offsets_per_trigger: int | None = None,
    fail_on_data_loss: bool = False,
) -> DataFrame:
    """Subscribe to a broker by topic list or pattern, as a message table.

    Needs the Kafka connector on the classpath. ``fail_on_data_loss=False``
    moves past offsets that expired before they were read.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("startingOffsets", starting_offsets)
              .option("failOnDataLoss", str(fail_on_data_loss).lower()))
    if topics:
        reader = reader.option("subscribe", ",".join(topics))
    if topic_pattern:
        reader = reader.option("subscribePattern", topic_pattern)
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    df = reader.load()
    return df.select("topic", df["partition"].alias("part_id"), df["offset"].alias("msg_offset"),
                     df["key"].alias("msg_key"), df["value"].alias("msg_value"), df["timestamp"].alias("log_ts"))


def kafka_sink_options(bootstrap_servers: str, topic: str, checkpoint: str) -> dict[str, str]:
    """Options for writing ``key``/``value`` columns to a broker topic with ``writeStream``."""
    return {"kafka.bootstrap.servers": bootstrap_servers, "topic": topic, "checkpointLocation": checkpoint}
