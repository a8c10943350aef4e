"""Joins and groups along time: the latest row before another, and sessions between silences.

Both work in two steps, so that a key with very many rows is not one task's
work: first within each key and stretch of time, then between a key's
stretches, of which there are no more than the data spans in time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def join_latest(left: DataFrame, right: DataFrame, key: str, at: str, order: Sequence[str], values: Sequence[str],
                stretch_seconds: int = 3600) -> DataFrame:
    """Add to each ``left`` row the ``values`` of the latest ``right`` row not after it.

    Both sides have the columns ``key`` and ``at``, a timestamp. Of right rows
    at the same time, the one with the greatest ``order`` counts. Left rows
    without an earlier right row have NULL values; so have those whose key or
    time is NULL.
    """
    found = F.struct(at, *order, *values)
    kept = left.columns
    rows = left.select(key, at, F.struct(*kept).alias("_left"), F.lit(None).cast(right.select(found).schema[0].dataType).alias("_right")).unionByName(
        right.filter(F.col(key).isNotNull() & F.col(at).isNotNull()).select(
            key, at, F.lit(None).cast(left.select(F.struct(*kept)).schema[0].dataType).alias("_left"), found.alias("_right")))
    rows = rows.withColumn("_stretch", F.floor(F.unix_seconds(at) / stretch_seconds))
    # Rows at the same time are peers of a range frame, so a right row at that very time counts.
    within = Window.partitionBy(key, "_stretch").orderBy(at).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    before = Window.partitionBy(key).orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)
    carried = rows.groupBy(key, "_stretch").agg(F.max("_right").alias("_last")).select(
        key, "_stretch", F.max("_last").over(before).alias("_carried"))
    placed = rows.withColumn("_near", F.max("_right").over(within)).filter("_left IS NOT NULL")
    return placed.join(carried, [key, "_stretch"], "left").select(
        "_left.*", F.coalesce("_near", "_carried").alias("_found")).select(*kept, *[F.col(f"_found.{v}").alias(v) for v in values])


def _grouped_by_gap(rows: DataFrame, keys: Sequence[str], gap_seconds: int, merged: Sequence[Column]) -> DataFrame:
    """Join rows with a ``start`` and ``end`` that follow each other within the gap."""
    ordered = Window.partitionBy(*keys).orderBy("start")
    silence = F.unix_micros("start") - F.unix_micros(F.lag("end").over(ordered))
    numbered = rows.withColumn("_new", F.coalesce(silence > gap_seconds * 1_000_000, F.lit(True)).cast("int"))
    numbered = numbered.withColumn("_session", F.sum("_new").over(ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return numbered.groupBy(*keys, "_session").agg(F.min("start").alias("start"), F.max("end").alias("end"), *merged).drop("_session")


def sessions(rows: DataFrame, key: str, at: str, gap_seconds: int, counted: Sequence[str] = (), any_of: Sequence[str] = (),
             stretch_seconds: int = 86_400) -> DataFrame:
    """Sessions of each ``key``: rows that follow each other after at most ``gap_seconds``.

    Returns ``key``, ``start``, ``end``, the sums of the ``counted`` columns and
    whether ``any_of`` the boolean ones was true. Rows without a time take no part.
    """
    merged = [*(F.sum(c).alias(c) for c in counted), *(F.bool_or(c).alias(c) for c in any_of)]
    points = rows.filter(F.col(at).isNotNull()).select(
        key, F.floor(F.unix_seconds(at) / stretch_seconds).alias("_stretch"), F.col(at).alias("start"), F.col(at).alias("end"),
        *counted, *any_of)
    parts = _grouped_by_gap(points, [key, "_stretch"], gap_seconds, merged)
    return _grouped_by_gap(parts.drop("_stretch"), [key], gap_seconds, merged)


def flagged_runs(rows: DataFrame, key: str, at: str, flag: str, value: str, stretch_seconds: int = 7 * 86_400) -> DataFrame:
    """Longest runs of rows with a true ``flag`` that follow each other in the order of ``at`` within a ``key``.

    ``at`` is unique within a key. Returns ``key``, the times ``start`` and
    ``end`` of a run's first and last row, that of the ``next`` row behind it,
    its number of rows ``n`` and the ``least`` value of ``value``.
    """
    part = Window.partitionBy(key, "stretch").orderBy(at)
    changes = (F.col(flag) != F.lag(flag).over(part)).cast("int")
    runs = rows.withColumn("stretch", F.floor(F.unix_seconds(at) / stretch_seconds)).withColumn("_new", F.coalesce(changes, F.lit(0))) \
        .withColumn("run", F.sum("_new").over(part.rowsBetween(Window.unboundedPreceding, Window.currentRow))) \
        .groupBy(key, "stretch", "run", flag).agg(
            F.min(at).alias("start"), F.max(at).alias("end"), F.count(F.lit(1)).alias("n"), F.min(value).alias("least"))
    runs = runs.withColumn("next", F.lead("start").over(Window.partitionBy(key, "stretch").orderBy("run")))
    columns = [key, "start", "end", "next", "n", "least"]
    inner = runs.filter((F.col("run") > 0) & F.col("next").isNotNull())
    # Only the first and last run of a stretch may go on in another one.
    along = Window.partitionBy(key).orderBy("start")
    edges = runs.filter((F.col("run") == 0) | F.col("next").isNull())
    goes_on = F.col(flag) & F.lag(flag).over(along) & (F.lag("stretch").over(along) != F.col("stretch"))
    edges = edges.withColumns({"_new": (~F.coalesce(goes_on, F.lit(False))).cast("int"), "next": F.coalesce("next", F.lead("start").over(along))})
    joined = edges.withColumn("_run", F.sum("_new").over(along.rowsBetween(Window.unboundedPreceding, Window.currentRow))) \
        .filter(flag).groupBy(key, "_run").agg(
            F.max_by("next", "start").alias("next"), F.min("start").alias("start"), F.max("end").alias("end"),
            F.sum("n").alias("n"), F.min("least").alias("least"))
    return inner.filter(flag).select(*columns).unionByName(joined.select(*columns))


def with_history(rows: DataFrame, key: str, at: str, seconds: int, value: str) -> DataFrame:
    """Add what ``value`` was in rows of the same ``key`` in the ``seconds`` before each row, itself not included.

    ``history_n``, ``history_avg`` and ``history_sd`` are the number of values,
    their mean and their sample standard deviation. Each row also goes to the
    next stretch of that length, as history only, so a key's rows are spread over
    as many tasks as it has stretches. The time before a row is then the end of
    one stretch and the start of the next: both are running figures that take up
    each row once, however many rows the time holds.
    """
    second = F.unix_seconds(at)
    stretches = F.array(F.struct(F.floor(second / seconds).alias("_stretch"), second.alias("_second"), F.lit(True).alias("_own")),
                        F.struct((F.floor(second / seconds) + 1).alias("_stretch"), (second + seconds).alias("_second"), F.lit(False).alias("_own")))
    part = Window.partitionBy(key, "_stretch")
    # Rows of the stretch before stand where they leave the history.
    later = part.orderBy(F.desc("_second")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = part.orderBy("_second").rangeBetween(Window.unboundedPreceding, -1)

    def figures(own: bool, frame: Window) -> Column:
        found = F.when(F.col("_own") == own, F.col(value))
        return F.struct(F.count(found).over(frame).alias("n"), F.coalesce(F.sum(found).over(frame), F.lit(0.0)).alias("total"),
                        F.coalesce(F.var_pop(found).over(frame), F.lit(0.0)).alias("variance"))

    placed = rows.select("*", F.inline(stretches)).withColumn("_old", figures(False, later)).withColumn("_new", figures(True, earlier))
    n = F.col("_old.n") + F.col("_new.n")
    apart = F.when((F.col("_old.n") > 0) & (F.col("_new.n") > 0), F.col("_old.total") / F.col("_old.n") - F.col("_new.total") / F.col("_new.n"))
    squares = F.col("_old.n") * F.col("_old.variance") + F.col("_new.n") * F.col("_new.variance") + F.coalesce(
        apart * apart * F.col("_old.n") * F.col("_new.n") / n, F.lit(0.0))
    return placed.filter("_own").withColumns({
        "history_n": n, "history_avg": F.when(n > 0, (F.col("_old.total") + F.col("_new.total")) / n),
        "history_sd": F.when(n > 1, F.sqrt(squares / (n - 1)))}).drop("_own", "_stretch", "_second", "_old", "_new")
