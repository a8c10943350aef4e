"""Decoding protobuf message payloads into typed columns, by the topic's message type.

Message types come from a serialized ``FileDescriptorSet`` (what ``protoc
--descriptor_set_out`` writes), so no generated classes are needed. Decoding
runs per Arrow batch in a pandas UDF. A payload that does not parse yields a NULL struct, which the
ingest job routes to its rejects output instead of failing.
"""

from __future__ import annotations

import os
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType, DataType, DoubleType, FloatType, IntegerType, LongType, StringType, StructField, StructType,
)

from keelson.operators.relational import cluster_for_partitioned_write

# Ship this module's functions with each task, so executors need not import the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Protobuf scalar field types mapped to Spark types (by FieldDescriptor type number).
_SCALARS: dict[int, DataType] = {
    1: DoubleType(), 2: FloatType(), 3: LongType(), 4: LongType(), 5: IntegerType(), 6: LongType(),
    7: IntegerType(), 8: BooleanType(), 9: StringType(), 13: LongType(), 14: IntegerType(),
    15: IntegerType(), 16: LongType(), 17: IntegerType(), 18: LongType(),
}


def message_class(descriptor_set: bytes, message_name: str):
    """The message class for a full message name, built from the descriptor set.

    Building it takes well under a millisecond, so it is rebuilt per Arrow
    batch rather than cached in module state that tasks would have to carry.
    """
    from google.protobuf import descriptor_pb2, descriptor_pool, message_factory
    pool = descriptor_pool.DescriptorPool()
    for fd in descriptor_pb2.FileDescriptorSet.FromString(descriptor_set).file:
        pool.Add(fd)
    return message_factory.GetMessageClass(pool.FindMessageTypeByName(message_name))


def spark_schema(descriptor) -> StructType:
    """The Spark struct for a message descriptor (scalar and nested message fields)."""
    fields = []
    for f in descriptor.fields:
        if f.message_type is not None:
            dtype: DataType = spark_schema(f.message_type)
        else:
            dtype = _SCALARS.get(f.type, StringType())
        fields.append(StructField(f.name, dtype, True))
    return StructType(fields)


def _to_row(msg, schema: StructType) -> dict:
    row = {}
    for field in schema.fields:
        if isinstance(field.dataType, StructType):
            row[field.name] = _to_row(getattr(msg, field.name), field.dataType) \
                if msg.HasField(field.name) else None
        else:
            row[field.name] = getattr(msg, field.name)
    return row


def protobuf_decoder(descriptor_set: bytes, message_name: str):
    """A column function decoding binary payloads into the message's struct."""
    schema = spark_schema(message_class(descriptor_set, message_name).DESCRIPTOR)

    @F.pandas_udf(StructType([StructField("ok", BooleanType()), StructField("m", schema)]))
    def decode(values: pd.Series) -> pd.DataFrame:
        cls = message_class(descriptor_set, message_name)
        oks, rows = [], []
        for v in values:
            try:
                rows.append(_to_row(cls.FromString(bytes(v)), schema))
                oks.append(True)
            except Exception:
                rows.append(None)
                oks.append(False)
        return pd.DataFrame({"ok": oks, "m": rows})

    def apply(col: Column) -> Column:
        return decode(col)
    return apply


def ingest_protobuf(msgs: DataFrame, descriptor_set: bytes, message_by_topic: dict[str, str],
                    time_field: str, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Decode each topic's payloads with its message type and land them in Parquet.

    The event time is the whole seconds of the message's timestamp field. A
    topic without a message type is an error. Returns the landed rows of all
    topics (payload as JSON) and the rejected messages.
    """
    topics = [r.topic for r in msgs.select("topic").distinct().collect()]  # one row per topic
    unknown = sorted(set(topics) - set(message_by_topic))
    if unknown:
        raise ValueError(f"no message type for topics {unknown}")
    # Each topic is decoded by its own pass, so the input batch is kept once read.
    msgs = msgs.persist()
    landed, rejected = [], []
    for topic in topics:
        decode = protobuf_decoder(descriptor_set, message_by_topic[topic])
        part = msgs.filter(F.col("topic") == topic).withColumn("_d", decode(F.col("msg_value"))).persist()
        good = part.filter("_d.ok").select(
            "topic", "part_id", "msg_offset",
            F.timestamp_seconds(F.col(f"_d.m.{time_field}.seconds")).alias("event_ts"), "_d.m.*")
        path = os.path.join(out_dir, f"topic={topic}")
        dated = good.drop("topic").withColumn("event_date", F.to_date("event_ts"))
        cluster_for_partitioned_write(dated, ["event_date"]).write.mode("overwrite") \
            .partitionBy("event_date").parquet(path)
        rejected.append(part.filter(~F.col("_d.ok")).select(
            "topic", "part_id", "msg_offset", "msg_value",
            F.lit("TRANSFORMATION_ERROR").alias("error_type")))
        back = msgs.sparkSession.read.parquet(path)
        landed.append(back.select(F.lit(topic).alias("topic"), "part_id", "msg_offset", "event_ts",
                                  F.to_json(F.struct(*[c for c in back.columns if c not in (
                                      "part_id", "msg_offset", "event_ts", "event_date")])).alias("payload")))
        part.unpersist()
    msgs.unpersist()
    out, bad = landed[0], rejected[0]
    for df in landed[1:]:
        out = out.unionByName(df)
    for df in rejected[1:]:
        bad = bad.unionByName(df)
    return out, bad
