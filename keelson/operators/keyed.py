"""Keyed wide tables: upserts with an explicit write order and two NULL behaviours.

A batch of rows is merged into a table on its key columns. The last write per
key wins by an order column (a DataFrame has no arrival order). With
``nulls="overwrite"`` a NULL in the batch overwrites the stored value, as a SQL
insert does; with ``nulls="keep"`` a NULL writes nothing and the stored value
stays, as a column-store put does. One grouping by key does the merge, each
column taking the value of its latest writer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NULL_MODES = ("overwrite", "keep")


def upsert_rows(table: DataFrame, batch: DataFrame, keys: Sequence[str], order: str,
                nulls: str = "overwrite") -> DataFrame:
    """The table after merging the batch; ``order`` ranks writes (stored rows rank first)."""
    if nulls not in NULL_MODES:
        raise ValueError(f"nulls must be one of {NULL_MODES}")
    values = [c for c in table.columns if c not in keys]
    stored = table.select(*keys, *values, F.lit(0).alias("_src"), F.lit(None).cast(batch.schema[order].dataType)
                          .alias("_order"))
    written = batch.select(*keys, *values, F.lit(1).alias("_src"), F.col(order).alias("_order"))
    both = stored.unionByName(written)
    rank = F.struct("_src", "_order")
    if nulls == "overwrite":
        latest = F.max_by(F.struct(*values), rank).alias("_row")
        return both.groupBy(*keys).agg(latest).select(*keys, *[F.col(f"_row.{v}").alias(v) for v in values])
    aggs = [F.max(F.when(F.col(v).isNotNull(), F.struct(rank.alias("r"), F.col(v).alias("v"))))["v"].alias(v)
            for v in values]
    return both.groupBy(*keys).agg(*aggs)


def combine_yearly_files(spark, path_glob: str, year_pattern: str = r"(\d{4})", fill: str = "0",
                         header: str | None = None) -> DataFrame:
    """Combine per-year CSV files into one table tagged with the year from each file's path.

    Rows of a file whose path names no year have a null year.
    Every file repeats the header; lines equal to the header are dropped, '*'
    marks are stripped, and empty fields are filled with ``fill`` after
    parsing (so adjacent empty fields are filled too). Without ``header`` the
    first line read is taken as the header.
    """
    raw = spark.read.text(path_glob).select(
        "value", F.nullif(F.regexp_extract(F.col("_metadata.file_path"), year_pattern, 1), F.lit("")).cast("int").alias("year"))
    header = header if header is not None else raw.first()[0]
    names = [h.strip() for h in header.split(",")]
    lines = raw.filter(F.col("value") != header).filter(F.trim("value") != "")
    parts = F.split(F.regexp_replace("value", r"\*", ""), ",")
    cols = [F.coalesce(F.nullif(F.trim(parts.getItem(i)), F.lit("")), F.lit(fill)).alias(n)
            for i, n in enumerate(names)]
    return lines.select("year", *cols)
