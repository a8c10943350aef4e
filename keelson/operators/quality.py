"""Data-quality checks evaluated in one pass over all rows.

A check is a named boolean aggregate expression (true = passed). All checks of
one table are computed by a single ``agg`` (partial aggregation runs next to
the scan, so only one row per task is shuffled), then unpivoted into one row
per check. A check whose value is NULL counts as failed.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_log = logging.getLogger(__name__)


class QualityCheckError(RuntimeError):
    """Raised when at least one check fails; lists every failed check."""

    def __init__(self, failed: list[str]):
        super().__init__("quality checks failed: " + ", ".join(failed))
        self.failed = failed


@dataclass(frozen=True)
class Check:
    """A named check. ``broken`` marks a row that breaks it (NULL = not broken)."""

    name: str
    broken: Column | None = None
    passed: Column | None = None

    def failed_rows(self) -> Column:
        if self.broken is None:
            return F.lit(None).cast("bigint")
        return F.count_if(F.coalesce(self.broken, F.lit(False)))

    def passed_expr(self) -> Column:
        if self.passed is not None:
            return self.passed
        return self.failed_rows() == 0


def not_null(name: str, col: str) -> Check:
    return Check(name, broken=F.col(col).isNull())


def not_negative(name: str, expr: Column) -> Check:
    """Broken when the value is below zero; NULL values are not negative."""
    return Check(name, broken=expr < 0)


def max_length(name: str, col: str, limit: int) -> Check:
    return Check(name, broken=F.length(F.col(col)) > limit)


def sql_check(name: str, boolean_aggregate_sql: str) -> Check:
    """A free SQL check: any boolean aggregate over the table, e.g. ``min(x) > 0``."""
    return Check(name, passed=F.expr(boolean_aggregate_sql))


def run_checks(df: DataFrame, checks: list[Check]) -> DataFrame:
    """Evaluate checks over every row; returns ``check_name, passed, failed_rows``."""
    aggs = []
    for i, check in enumerate(checks):
        aggs.append(check.passed_expr().alias(f"p{i}"))
        aggs.append(check.failed_rows().alias(f"f{i}"))
    row = df.agg(*aggs)
    entries = [
        F.struct(
            F.lit(c.name).alias("check_name"),
            F.coalesce(F.col(f"p{i}"), F.lit(False)).alias("passed"),
            F.col(f"f{i}").cast("bigint").alias("failed_rows"),
        )
        for i, c in enumerate(checks)
    ]
    return row.select(F.inline(F.array(*entries)))


def enforce(results: DataFrame) -> DataFrame:
    """Fail the run if any check failed, naming all of them.

    The result table has one row per check, so collecting the failed names is
    bounded by the number of declared checks, not by the data.
    """
    failed = [r.check_name for r in results.filter(~F.col("passed")).select("check_name").collect()]
    if failed:
        raise QualityCheckError(failed)
    return results


def report(figures: DataFrame, path: str) -> None:
    """Write a job's figures, a table of few rows, as JSON, and log them."""
    figures.write.json(path)
    for row in figures.sparkSession.read.schema(figures.schema).json(path).collect():
        _log.info("%s: %s", path, row.asDict())
