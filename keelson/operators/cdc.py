"""Snapshot change capture and CSV line parsing with quarantine.

``snapshot_diff`` compares two snapshots of a keyed table in one full outer
join on the key: rows only in the new snapshot are inserts (I), rows only in
the old one deletes (D), and rows in both whose other columns differ
(NULL-safe) updates (U); unchanged rows produce nothing. Applying the changes
to the old snapshot gives the new one.

``split_csv_line`` parses one CSV line with a column expression: commas inside
double quotes do not split, quotes are removed and doubled quotes unescaped,
and fields are trimmed. Lines with the wrong number of fields are kept with a
reason instead of failing the job.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Quoted text (up to the end of the line, if the quote is never closed), other text, or a comma.
# No group is repeated, so a line may have any number of fields.
CSV_PARTS = r'"[^"]*"?|[^",]+|,'


def _with(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def split_csv_line(line: str | Column) -> Column:
    """The fields of a CSV line as an array of trimmed, unquoted strings."""
    col = F.col(line) if isinstance(line, str) else line

    def unquote(field: Column) -> Column:
        quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
        inner = F.regexp_replace(F.substring(field, 2, F.length(field) - 2), '""', '"')
        return F.trim(F.when(quoted, inner).otherwise(field))

    def fields(parts: Column) -> Column:
        commas = F.filter(F.sequence(F.lit(1), F.size(parts)), lambda i: F.get(parts, i - 1) == ",")
        bounds = F.concat(F.array(F.lit(0)), commas, F.array(F.size(parts) + 1))

        def between(at: Column) -> Callable[[Column], Column]:
            return lambda i: _with(F.trim(F.array_join(F.slice(
                parts, F.get(at, i - 1) + 1, F.get(at, i) - F.get(at, i - 1) - 1), "")), unquote)

        return _with(bounds, lambda at: F.transform(F.sequence(F.lit(1), F.size(at) - 1), between(at)))

    return F.when(~F.contains(col, F.lit('"')), F.transform(F.split(col, ","), lambda field: F.trim(field))).otherwise(
        _with(F.regexp_extract_all(col, F.lit(CSV_PARTS), F.lit(0)), fields))


def parse_csv_lines(lines: DataFrame, line_col: str, names: Sequence[str], key: str) -> DataFrame:
    """Add the parsed fields and a ``reason`` (NULL when the line is a valid record).

    A valid line has exactly ``len(names)`` fields and a non-empty key.
    """
    fields = split_csv_line(line_col)
    parsed = lines.withColumn("_f", fields)
    n = len(names)
    out = parsed.select("*", *[F.when(F.size("_f") == n, F.col("_f")[i]).alias(c) for i, c in enumerate(names)])
    reason = (F.when(F.trim(F.col(line_col)) == "", F.lit("empty line"))
              .when(F.size("_f") != n, F.concat(F.lit(f"expected {n} fields, found "), F.size("_f").cast("string")))
              .when(F.coalesce(F.col(key), F.lit("")) == "", F.lit(f"empty {key}")))
    return out.withColumn("reason", reason).drop("_f")


def latest_per_key(df: DataFrame, key: str, order: str, values: Sequence[str]) -> DataFrame:
    """One row per key: the values of the row with the greatest ``order``."""
    best = F.max(F.struct(F.col(order), *[F.col(v) for v in values])).alias("_b")
    return df.groupBy(key).agg(best).select(key, *[F.col(f"_b.{v}").alias(v) for v in values])


def snapshot_diff(new: DataFrame, old: DataFrame, keys: Sequence[str], cdc_col: str = "cdc") -> DataFrame:
    """Inserts and updates carry the new row, deletes the old row; unchanged rows drop."""
    values = [c for c in new.columns if c not in keys]
    n = new.select(*keys, *[F.col(c).alias(f"_n_{c}") for c in values], F.lit(True).alias("_in_new"))
    o = old.select(*keys, *[F.col(c).alias(f"_o_{c}") for c in values], F.lit(True).alias("_in_old"))
    j = n.join(o, list(keys), "full")
    same = F.lit(True)
    for c in values:
        same = same & F.col(f"_n_{c}").eqNullSafe(F.col(f"_o_{c}"))
    in_new, in_old = F.col("_in_new").isNotNull(), F.col("_in_old").isNotNull()
    kind = F.when(in_new & ~in_old, "I").when(~in_new & in_old, "D").when(~same, "U")
    return j.select(
        *keys,
        *[F.when(in_new, F.col(f"_n_{c}")).otherwise(F.col(f"_o_{c}")).alias(c) for c in values],
        kind.alias(cdc_col),
    ).filter(F.col(cdc_col).isNotNull())


def snapshot_history(new: DataFrame, old: DataFrame, key: str, new_day: dt.date, old_day: dt.date) -> DataFrame:
    """Every version of each row with the dates between which it held.

    A version holds from ``valid_from`` up to, but not on, ``valid_to``; NULL
    there means that it still holds. Equal rows of both snapshots are one version.
    """
    values = [c for c in new.columns if c != key]
    rows = new.select("*", F.lit(new_day).alias("day")).unionByName(old.select("*", F.lit(old_day).alias("day")))
    # Values are compared as a struct: NULLs are equal to each other.
    states = rows.groupBy(key).agg(*(F.max(F.when(F.col("day") == day, F.struct(F.lit(True), *values))).alias(name)
                                     for name, day in (("now", new_day), ("before", old_day))))
    same = F.col("now").eqNullSafe(F.col("before"))
    versions = F.array(
        F.when(F.col("before").isNotNull(), F.struct(F.col("before").alias("state"), F.lit(old_day).alias("valid_from"),
                                                     F.when(~same, F.lit(new_day)).alias("valid_to"))),
        F.when(F.col("now").isNotNull() & ~same, F.struct(F.col("now").alias("state"), F.lit(new_day).alias("valid_from"),
                                                          F.lit(None).cast("date").alias("valid_to"))))
    return states.select(key, F.explode(F.array_compact(versions)).alias("v")).select(
        key, *(F.col(f"v.state.{c}").alias(c) for c in values), "v.valid_from", "v.valid_to")


def apply_changes(old: DataFrame, changes: DataFrame, keys: Sequence[str], cdc_col: str = "cdc") -> DataFrame:
    """The new snapshot from the old one and its change set."""
    kept = old.join(changes.select(*keys), list(keys), "left_anti")
    upserts = changes.filter(F.col(cdc_col).isin("I", "U")).drop(cdc_col)
    return kept.unionByName(upserts)
