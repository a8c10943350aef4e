"""Account snapshot import: parse CSV extracts, quarantine faulty lines, write changes.

Two daily extracts of ``customerId,name,address`` lines are parsed; faulty
lines go to a quarantine file with their raw text and a reason, and the valid
records of the new extract are compared with the old one to produce a change
file marking inserts, updates and deletes.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.operators.cdc import latest_per_key, parse_csv_lines, snapshot_diff, snapshot_history
from keelson.session import scratch_path
from keelson.sources.tables import Tables

ACCOUNT_FIELDS = ["customer_id", "name", "address"]
OLD_DAY = dt.date(2025, 3, 1)
NEW_DAY = dt.date(2025, 3, 2)
CSV_NULL = "\\N"  # marks a NULL field in written CSV, so empty strings stay empty


def parsed_lines(snapshots: DataFrame) -> DataFrame:
    return parse_csv_lines(snapshots, "line", ACCOUNT_FIELDS, "customer_id")


def quarantine(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("reason").isNotNull()).select("snapshot_date", "line_no", "line", "reason")


def accounts_of(parsed: DataFrame, day: dt.date) -> DataFrame:
    """Valid records of one snapshot, one per id (the last line wins)."""
    valid = parsed.filter(F.col("reason").isNull() & (F.col("snapshot_date") == F.lit(day)))
    return latest_per_key(valid, "customer_id", "line_no", ["name", "address"])


def account_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot lines that are not valid account records, with a reason."""
    return quarantine(parsed_lines(Tables(spark, data_dir)["account_snapshots"]))


def account_cdc_import(spark: SparkSession, data_dir: str, old_day: dt.date = OLD_DAY,
                       new_day: dt.date = NEW_DAY) -> DataFrame:
    """Change file of the new snapshot against the old, plus a faulty-lines file."""
    parsed = parsed_lines(Tables(spark, data_dir)["account_snapshots"]).persist()
    changes = snapshot_diff(accounts_of(parsed, new_day), accounts_of(parsed, old_day), ["customer_id"])
    root = scratch_path(spark, "account_cdc_import")
    changes_path, faulty_path = os.path.join(root, "changes"), os.path.join(root, "faulty")
    changes.write.option("header", "true").option("nullValue", CSV_NULL).csv(changes_path)
    quarantine(parsed).write.option("header", "true").option("nullValue", CSV_NULL).csv(faulty_path)
    parsed.unpersist()
    schema = "customer_id string, name string, address string, cdc string"
    return spark.read.schema(schema).option("header", "true").option("nullValue", CSV_NULL).csv(changes_path)


def account_history(spark: SparkSession, data_dir: str, old_day: dt.date = OLD_DAY, new_day: dt.date = NEW_DAY) -> DataFrame:
    """Every version of each account's name and address with the dates between which it held.

    The history is derived from both snapshots, so loading one again changes
    nothing. Faulty lines go to a folder of their own.
    """
    parsed = parsed_lines(Tables(spark, data_dir)["account_snapshots"])
    root = scratch_path(spark, "account_history")
    history = snapshot_history(accounts_of(parsed, new_day), accounts_of(parsed, old_day), "customer_id", new_day, old_day)
    history.write.parquet(os.path.join(root, "versions"))
    quarantine(parsed).write.parquet(os.path.join(root, "faulty"))
    return spark.read.parquet(os.path.join(root, "versions"))
