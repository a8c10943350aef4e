"""Jobs about pump pressure over time: incidents, anomalies, and figures that late readings changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.functions.times import sensor_timestamp
from keelson.operators.temporal import flagged_runs, with_history
from keelson.plans.sensors import LOW_PSI
from keelson.sources.tables import Tables


def pressures(readings: DataFrame) -> DataFrame:
    """One pressure for each pump and time: the one that arrived last, the lower of equal ones."""
    last = F.max(F.struct("arrived_at", (-F.col("psi")).alias("down")))
    return readings.select("resid", sensor_timestamp().alias("reading_ts"), "psi", "arrived_at").filter(
        "reading_ts IS NOT NULL AND psi IS NOT NULL").groupBy("resid", "reading_ts").agg((-last["down"]).alias("psi"))


def sensor_pressure_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unbroken runs of low pressures of one pump, and when it recovered."""
    found = pressures(Tables(spark, data_dir)["sensor_readings"]).withColumn("low", F.col("psi") < LOW_PSI)
    return flagged_runs(found, "resid", "reading_ts", "low", "psi").select(
        "resid", F.col("start").alias("started_at"), F.col("end").alias("last_low_at"), F.col("next").alias("recovered_at"),
        F.col("n").alias("n_readings"), F.col("least").alias("psi_min"))


def sensor_pressure_anomalies(spark: SparkSession, data_dir: str, days: int = 7, least_readings: int = 10,
                              deviations: float = 3.0) -> DataFrame:
    """Pressures far from what the same pump showed in the ``days`` before."""
    found = with_history(pressures(Tables(spark, data_dir)["sensor_readings"]), "resid", "reading_ts", days * 86_400, "psi")
    rounded = found.select("resid", "reading_ts", "psi", F.col("history_n").alias("baseline_n"), *(
        F.round(f"history_{c}", 6).alias(f"baseline_{c}") for c in ("avg", "sd")))
    return rounded.filter((F.col("baseline_n") >= least_readings) & (
        F.abs(F.col("psi") - F.col("baseline_avg")) > deviations * F.col("baseline_sd")))


def sensor_stats_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily pressure figures that late readings overtook, as first reported and as they are now.

    A day is first reported at 01:00 on the next one.
    """
    readings = Tables(spark, data_dir)["sensor_readings"].distinct().withColumn("day", F.to_date(sensor_timestamp())).filter("day IS NOT NULL")
    in_time = F.col("arrived_at") < F.date_add("day", 1).cast("timestamp") + F.expr("INTERVAL 1 HOUR")
    first = F.when(in_time, F.col("psi"))
    return readings.groupBy("resid", "day").agg(
        F.count_if(in_time).alias("n_first"), F.count(F.lit(1)).alias("n_final"), F.min(first).alias("psi_min_first"),
        F.min("psi").alias("psi_min_final"), F.max(first).alias("psi_max_first"), F.max("psi").alias("psi_max_final"),
        F.avg(first).alias("psi_avg_first"), F.avg("psi").alias("psi_avg_final")).filter("n_first < n_final")


# --------------------------------------------------------------------------
# DuckDB statements of the same results, used by the tests.
# --------------------------------------------------------------------------

_READINGS = """
WITH t AS (SELECT *, try_strptime(reading_date || ' ' || reading_time, '%m/%d/%y %H:%M') AS reading_ts
           FROM (SELECT DISTINCT * FROM sensor_readings)),
p AS (SELECT resid, reading_ts, arg_max(psi, (arrived_at, -psi)) AS psi FROM t
      WHERE psi IS NOT NULL AND reading_ts IS NOT NULL GROUP BY ALL)
"""

EXPECTED_SENSOR_PRESSURE_INCIDENTS_SQL = _READINGS + """,
n AS (SELECT *, psi < 5.0 AS low, lead(reading_ts) OVER w AS next,
             row_number() OVER w - row_number() OVER (PARTITION BY resid, psi < 5.0 ORDER BY reading_ts) AS run
      FROM p WINDOW w AS (PARTITION BY resid ORDER BY reading_ts))
SELECT resid, min(reading_ts) AS started_at, max(reading_ts) AS last_low_at, arg_max_null(next, reading_ts) AS recovered_at,
       count(*) AS n_readings, min(psi) AS psi_min
FROM n WHERE low GROUP BY resid, run
"""

EXPECTED_SENSOR_PRESSURE_ANOMALIES_SQL = _READINGS + """,
b AS (SELECT *, count(*) OVER w AS baseline_n, round(avg(psi) OVER w, 6) AS baseline_avg, round(stddev_samp(psi) OVER w, 6) AS baseline_sd
      FROM p WINDOW w AS (PARTITION BY resid ORDER BY reading_ts RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND INTERVAL 1 SECOND PRECEDING))
SELECT * FROM b WHERE baseline_n >= 10 AND abs(psi - baseline_avg) > 3 * baseline_sd
"""

EXPECTED_SENSOR_STATS_RESTATEMENT_SQL = _READINGS + """,
d AS (SELECT *, CAST(reading_ts AS DATE) AS day,
             arrived_at::TIMESTAMP < date_trunc('day', reading_ts) + INTERVAL 25 HOUR AS early FROM t WHERE reading_ts IS NOT NULL)
SELECT resid, day, count(*) FILTER (early) AS n_first, count(*) AS n_final, min(psi) FILTER (early) AS psi_min_first,
       min(psi) AS psi_min_final, max(psi) FILTER (early) AS psi_max_first, max(psi) AS psi_max_final,
       avg(psi) FILTER (early) AS psi_avg_first, avg(psi) AS psi_avg_final
FROM d GROUP BY ALL HAVING count(*) FILTER (early) < count(*)
"""
