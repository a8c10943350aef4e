"""Declared SQL pipelines: extracts, checked transforms and loads.

A pipeline registers each extract as a temp view, runs its SQL transforms in
the declared order (each becomes a view the next can read), evaluates the
quality checks attached to extracts and transforms, and writes the loads only if
all of them passed. Parameters are passed to ``spark.sql`` as named markers (``:run_date``),
never spliced into the text. Everything stays lazy until a check or a load
needs it, so transforms no load depends on are never computed.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from keelson.operators.quality import Check, QualityCheckError, run_checks


@dataclass(frozen=True)
class Transform:
    name: str
    sql: str
    checks: tuple[Check, ...] = ()
    persist: bool = False


@dataclass(frozen=True)
class Load:
    source: str
    path: str
    fmt: str = "parquet"
    mode: str = "errorifexists"
    partition_by: tuple[str, ...] = ()


@dataclass
class PipelineResult:
    views: dict[str, DataFrame] = field(default_factory=dict)
    checks: dict[str, DataFrame] = field(default_factory=dict)
    loaded: dict[str, str] = field(default_factory=dict)
    failed: list[str] = field(default_factory=list)


def default_params(today: dt.date | None = None) -> dict[str, object]:
    """Parameters describing yesterday: its date, month and day bounds."""
    day = (today or dt.datetime.now(dt.timezone.utc).date()) - dt.timedelta(days=1)
    start = dt.datetime(day.year, day.month, day.day)
    return {
        "run_date": day,
        "run_month": day.strftime("%Y-%m"),
        "day_start": start,
        "day_end": start + dt.timedelta(days=1),
    }


def _sql(spark: SparkSession, text: str, params: dict[str, object]) -> DataFrame:
    used = {k: v for k, v in params.items() if f":{k}" in text}
    return spark.sql(text, args=used) if used else spark.sql(text)


def _failures(named_checks: dict[str, DataFrame]) -> list[str]:
    """Evaluate several check tables in one job and name those that failed."""
    if not named_checks:
        return []
    frames = list(named_checks.items())
    union = None
    for name, df in frames:
        tagged = df.selectExpr(f"'{name}' AS step", "check_name", "passed")
        union = tagged if union is None else union.unionByName(tagged)
    return [f"{r.step}.{r.check_name}" for r in union.filter("NOT passed").collect()]


def run_pipeline(
    spark: SparkSession,
    extracts: dict[str, DataFrame],
    transforms: list[Transform],
    loads: list[Load],
    extract_checks: dict[str, list[Check]] | None = None,
    params: dict[str, object] | None = None,
    raise_on_failure: bool = True,
) -> PipelineResult:
    """Run a declared pipeline; after a failed check nothing is written.

    The failed checks are raised, or with ``raise_on_failure=False`` only named
    in the result, whose views then still hold all transforms.
    """
    params = {**default_params(), **(params or {})}
    result = PipelineResult()
    for name, df in extracts.items():
        df.createOrReplaceTempView(name)
        result.views[name] = df
    pre = {name: run_checks(result.views[name], list(checks))
           for name, checks in (extract_checks or {}).items() if checks}
    result.checks.update(pre)
    result.failed += _failures(pre)
    if result.failed and raise_on_failure:
        raise QualityCheckError(result.failed)

    for step in transforms:
        df = _sql(spark, step.sql, params)
        if step.persist:
            df = df.persist(StorageLevel.MEMORY_AND_DISK)
        df.createOrReplaceTempView(step.name)
        result.views[step.name] = df
    post = {s.name: run_checks(result.views[s.name], list(s.checks)) for s in transforms if s.checks}
    result.checks.update(post)
    result.failed += _failures(post)
    if result.failed and raise_on_failure:
        raise QualityCheckError(result.failed)

    for load in loads if not result.failed else []:
        writer = result.views[load.source].write.mode(load.mode).format(load.fmt)
        if load.partition_by:
            writer = writer.partitionBy(*load.partition_by)
        writer.save(load.path)
        result.loaded[load.source] = load.path
    for step in transforms:
        if step.persist:
            result.views[step.name].unpersist()
    return result
