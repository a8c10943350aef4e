import datetime as dt

from pyspark.sql import functions as F

from keelson.plans.messages import IncrementalEventIngest
from keelson.session import scratch_path
from oracle import assert_same_rows
from keelson.plans import messages as P


def _msg(part, offset, ts, hour):
    value = f'{{"type": "login", "name": "n{offset}", "location": "x", "ts": "{ts}"}}'.encode()
    return ("events", part, offset, b"u1", value, dt.datetime(2025, 3, 1, hour))


def test_runs_resume_after_commit_and_pick_up_new_partitions(spark):
    # Made-up log: partition 0 grows between runs, partition 1 appears only later.
    schema = "topic string, part_id int, msg_offset bigint, msg_key binary, msg_value binary, log_ts timestamp"
    first = [_msg(0, 10, "2025-03-01 00:00:00", 1), _msg(0, 12, "2025-03-01 00:30:00", 2)]
    later = [_msg(0, 13, "2025-03-01 03:00:00", 3), _msg(1, 5, "2025-03-01 04:00:00", 4),
             _msg(1, 5, "2025-03-01 04:00:00", 4)]
    ingest = IncrementalEventIngest(spark, scratch_path(spark, "inc"))
    assert ingest.run(spark.createDataFrame(first, schema)) == 0
    assert ingest.run(spark.createDataFrame(first + later, schema)) == 1
    rows = sorted((r.part_id, r.msg_offset) for r in ingest.good().collect())
    assert rows == [(0, 10), (0, 12), (0, 13), (1, 5)]
    # A third run over an unchanged log adds nothing.
    ingest.run(spark.createDataFrame(first + later, schema))
    assert ingest.good().count() == 4


def test_expired_offsets_move_up_to_earliest(spark):
    schema = "topic string, part_id int, msg_offset bigint, msg_key binary, msg_value binary, log_ts timestamp"
    ingest = IncrementalEventIngest(spark, scratch_path(spark, "inc"))
    ingest.run(spark.createDataFrame([_msg(0, 1, "2025-03-01 00:00:00", 1)], schema))
    # Offsets 2-99 were deleted by retention before the next run.
    ingest.run(spark.createDataFrame([_msg(0, 100, "2025-03-01 01:00:00", 2)], schema))
    assert sorted(r.msg_offset for r in ingest.good().collect()) == [1, 100]


def test_two_runs_equal_one_full_ingest(spark, sf):
    log = spark.read.parquet(f"{sf}/messages.parquet")
    ingest = IncrementalEventIngest(spark, scratch_path(spark, "inc"))
    ingest.run(log.filter(F.col("log_ts") < F.lit("2025-03-16 00:00:00").cast("timestamp")))
    ingest.run(log)
    assert_same_rows(ingest.good(), sf, P.EXPECTED_EVENT_INGEST_BY_TYPE_SQL)
