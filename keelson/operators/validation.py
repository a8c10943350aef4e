"""Record validation with status and reason, and split outputs for valid and invalid rows.

Rules are evaluated in order and the first failing rule gives the reason, so a
record carries exactly one reason. Valid rows plus invalid rows always equal
the input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def validate_required(df: DataFrame, rules: Sequence[tuple[str, str]], ok: str = "ok",
                      error: str = "error") -> DataFrame:
    """``status`` and ``reason`` from required columns: NULL or blank fails with the rule's message."""
    reason = F.lit(None).cast("string")
    for col, message in reversed(list(rules)):
        missing = F.col(col).isNull() | ~F.col(col).rlike(r"\S")
        reason = F.when(missing, F.lit(message)).otherwise(reason)
    return df.withColumn("reason", reason).withColumn(
        "status", F.when(F.col("reason").isNull(), F.lit(ok)).otherwise(F.lit(error)))


def validate_fields(df: DataFrame, expected: Sequence[str]) -> None:
    """Fail when the records do not have exactly the expected fields, naming the differences."""
    have, want = set(df.columns), set(expected)
    if have != want:
        raise ValueError(f"fields missing: {sorted(want - have)}; unexpected fields: {sorted(have - want)}")


def missing_fields(keys_col: str, expected: Sequence[str]):
    """Per record (dynamic keys as an array), the expected fields it lacks."""
    return F.array_except(F.array(*[F.lit(e) for e in expected]), F.col(keys_col))


def index_sink(df: DataFrame, good_path: str, bad_path: str, status_col: str = "status",
               ok: str = "ok") -> tuple[DataFrame, DataFrame]:
    """Write valid records to one index and invalid ones (with reason) to another, as JSON.

    The input is persisted once so both writes share one evaluation; returns
    the two outputs as written.
    """
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    cached.filter(F.col(status_col) == ok).write.json(good_path)
    cached.filter(F.col(status_col) != ok).write.json(bad_path)
    cached.unpersist()
    spark = df.sparkSession
    schema = df.schema
    return spark.read.schema(schema).json(good_path), spark.read.schema(schema).json(bad_path)
