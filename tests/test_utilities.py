import datetime as dt

from pyspark.sql import functions as F

from keelson.functions.times import epoch_millis_or_formats, period_label, period_start
from keelson.operators.quality import max_length, run_checks, sql_check
from keelson.operators.validation import missing_fields
from keelson.plans import sensors as S
from keelson.sources.tables import load_table


def test_epoch_millis_or_formats(spark):
    df = spark.createDataFrame([("1740787200123",), ("2025-03-01 10:00:00",), ("01/03/2025",), ("junk",)], "s string")
    got = [r.t for r in df.select(epoch_millis_or_formats("s", ["yyyy-MM-dd HH:mm:ss", "dd/MM/yyyy"]).alias("t"))
           .collect()]
    assert got == [dt.datetime(2025, 3, 1, 0, 0, 0, 123000), dt.datetime(2025, 3, 1, 10, 0),
                   dt.datetime(2025, 3, 1), None]


def test_iso_week_labels_across_year_ends(spark):
    days = [dt.date(2024, 12, 30), dt.date(2021, 1, 3), dt.date(2020, 12, 31), dt.date(2026, 1, 1)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    got = [r.label for r in df.select(period_label(period_start(F.col("d"), "week"), "week").alias("label")).collect()]
    assert got == [d.strftime("%G-W%V") for d in days]


def test_free_sql_and_length_checks(spark, sf):
    customer = load_table(spark, sf, "customer")
    report = {r.check_name: (r.passed, r.failed_rows) for r in run_checks(customer, [
        max_length("name_max_18", "c_name", 18), max_length("name_max_5", "c_name", 5),
        sql_check("positive_keys", "min(c_custkey) >= 0")]).collect()}
    assert report["name_max_18"] == (True, 0)
    assert report["name_max_5"][0] is False and report["name_max_5"][1] > 0
    assert report["positive_keys"] == (True, None)


def test_missing_fields_per_record(spark):
    df = spark.createDataFrame([(["id", "text"],), (["id", "text", "date"],)], "keys array<string>")
    got = [r.m for r in df.select(missing_fields("keys", ["id", "text", "date"]).alias("m")).collect()]
    assert got == [["date"], []]


def test_batch_alert_rules_equal_the_stream(spark, odd):
    stream = {r.row_key: r.psi for r in S.sensor_psi_alerts(spark, odd).collect()}
    batch = {r.row_key: r.psi for r in S.psi_alerts(load_table(spark, odd, "sensor_readings")).collect()}
    assert stream == batch and stream
