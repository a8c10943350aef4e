import pytest
from google.protobuf import descriptor_pb2

from keelson.operators.protobuf_records import ingest_protobuf, message_class
from keelson.session import scratch_path


def _descriptor() -> bytes:
    # A made-up message type for the test: a user with a nested timestamp.
    fdp = descriptor_pb2.FileDescriptorProto(name="t.proto", package="t", syntax="proto3")
    ts = fdp.message_type.add(name="Ts")
    ts.field.add(name="seconds", number=1, type=3, label=1)
    user = fdp.message_type.add(name="User")
    user.field.add(name="id", number=1, type=5, label=1)
    user.field.add(name="name", number=2, type=9, label=1)
    user.field.add(name="time", number=3, type=11, type_name=".t.Ts", label=1)
    return descriptor_pb2.FileDescriptorSet(file=[fdp]).SerializeToString()


def test_decode_land_and_reject(spark):
    desc = _descriptor()
    cls = message_class(desc, "t.User")
    good = cls(id=7, name="Åsa")
    good.time.seconds = 1740787200
    schema = "topic string, part_id int, msg_offset bigint, msg_value binary"
    msgs = spark.createDataFrame([("users", 0, 1, good.SerializeToString()),
                                  ("users", 0, 2, b"\xff\xff\xff")], schema)  # the second is corrupt
    landed, rejected = ingest_protobuf(msgs, desc, {"users": "t.User"}, "time", scratch_path(spark, "pb"))
    rows = landed.collect()
    assert len(rows) == 1 and rows[0].msg_offset == 1
    assert rows[0].event_ts.timestamp() == 1740787200
    assert '"name":"Åsa"' in rows[0].payload
    assert [r.msg_offset for r in rejected.collect()] == [2]


def test_unknown_topic_is_an_error(spark):
    msgs = spark.createDataFrame([("other", 0, 1, b"")], "topic string, part_id int, msg_offset bigint, msg_value binary")
    with pytest.raises(ValueError):
        ingest_protobuf(msgs, _descriptor(), {"users": "t.User"}, "time", scratch_path(spark, "pb"))
