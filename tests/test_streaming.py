import os

from pyspark.sql import functions as F

from keelson.plans import messages as M
from keelson.plans import sensors as S
from keelson.session import scratch_path
from oracle import assert_same_rows


def test_click_totals_equal_batch_however_the_log_is_split(spark, sf, tmp_path):
    # The same log, split into one file per partition id, streamed one file per batch.
    data_dir = str(tmp_path)
    msgs = spark.read.parquet(f"{sf}/messages.parquet")
    msgs.repartition(4, "part_id").write.parquet(os.path.join(data_dir, "messages.parquet"))
    assert_same_rows(M.click_totals(spark, data_dir, files_per_batch=1), sf, M.EXPECTED_CLICK_TOTALS_SQL)
    files = [f for f in os.listdir(os.path.join(data_dir, "messages.parquet")) if f.endswith(".parquet")]
    sums = M.click_batch_sums(spark, data_dir, files_per_batch=1)
    assert sums.select("batch_id").distinct().count() >= len(files) - 1 > 1
    per_user = sums.groupBy("uid").agg(F.sum("batch_clicks").alias("total_clicks"))
    assert_same_rows(per_user, sf, M.EXPECTED_CLICK_TOTALS_SQL)


def _write_csv(path, lines):
    with open(path, "w") as f:
        f.write("\n".join(lines) + "\n")


def test_sensor_csv_folder_restarts_without_losing_or_doubling(spark, tmp_path):
    # Made-up sensor CSV files arriving in a watched folder.
    folder = tmp_path / "incoming"
    folder.mkdir()
    _write_csv(folder / "a.csv", ["PMP00001,3/1/25,0:05,1,2,3,4,4.5,6", "PMP00002,3/1/25,0:05,1,2,3,4,10,6"])
    _write_csv(folder / "b.csv", ["PMP00001,3/1/25,0:05,9,,,,,", "PMP00003,3/1/25,1:00,1,1,1,1,1,1"])
    root = scratch_path(spark, "sensor_csv")
    first = S.SensorIngest(spark, root).run(S.read_sensor_csv_stream(spark, str(folder), max_files_per_trigger=1))
    assert first.readings().count() == 3
    _write_csv(folder / "c.csv", ["PMP00002,3/1/25,0:05,,,,,3.0,"])
    again = S.SensorIngest(spark, root).run(S.read_sensor_csv_stream(spark, str(folder), max_files_per_trigger=1))
    rows = {r.row_key: r for r in again.readings().collect()}
    assert len(rows) == 3
    # Each line is stored once across the restart.
    assert again.data.read(spark).count() == 5
    assert rows["PMP00001_3/1/25 0:05"].hz == 9.0 and rows["PMP00001_3/1/25 0:05"].psi == 4.5
    assert rows["PMP00002_3/1/25 0:05"].psi == 3.0 and rows["PMP00002_3/1/25 0:05"].hz == 1.0
    alerts = {r.row_key: r.psi for r in again.alerts().collect()}
    assert alerts == {"PMP00001_3/1/25 0:05": 4.5, "PMP00002_3/1/25 0:05": 3.0, "PMP00003_3/1/25 1:00": 1.0}
    again.compact()
    assert {r.row_key: r.psi for r in again.alerts().collect()} == alerts
    compacted = {r.row_key: tuple(r) for r in again.readings().collect()}
    assert compacted == {k: tuple(v) for k, v in rows.items()}


def test_batch_folders_compaction_keeps_the_merged_result(spark, tmp_path):
    from keelson.operators.relational import latest_by_key
    from keelson.streaming.runner import BatchFolders
    # Made-up keyed writes over four batches.
    store = BatchFolders(str(tmp_path / "store"))
    schema = "k string, v int, seq int"
    batches = [[("a", 1, 1), ("b", 1, 1)], [("a", 2, 2)], [("c", 5, 3)], [("b", 9, 4), ("a", 0, 0)]]

    def merge(rows):
        return latest_by_key(rows, ["k"], ["seq"], ["v", "seq"])

    def current():
        return sorted((r.k, r.v) for r in merge(store.read(spark)).collect())

    for i, rows in enumerate(batches[:3]):
        store.write(spark.createDataFrame(rows, schema), i)
    before = current()
    assert store.compact(spark, merge) == 2
    assert current() == before
    store.write(spark.createDataFrame(batches[3], schema), 3)
    assert current() == [("a", 2), ("b", 9), ("c", 5)]
    assert store.compact(spark, merge) == 3 and current() == [("a", 2), ("b", 9), ("c", 5)]


def test_redelivered_log_counts_once_across_batches(spark, sf, tmp_path):
    # The same log delivered twice, as two files streamed one per batch.
    data_dir = str(tmp_path)
    msgs = spark.read.parquet(f"{sf}/messages.parquet")
    target = os.path.join(data_dir, "messages.parquet")
    msgs.coalesce(1).write.parquet(target)
    msgs.coalesce(1).write.mode("append").parquet(target)
    assert_same_rows(M.click_totals(spark, data_dir, files_per_batch=1), sf, M.EXPECTED_CLICK_TOTALS_SQL)
    assert_same_rows(M.message_word_count(spark, data_dir), sf, M.EXPECTED_MESSAGE_WORD_COUNT_SQL)
