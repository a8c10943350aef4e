"""Keyed, versioned, sparse tables held as cell tables.

A cell table has one row per stored cell: ``row_key``, ``family``,
``qualifier``, ``version`` (epoch ms) and ``cell_value`` (binary). The
current cell of a coordinate (row_key, family, qualifier) is its highest
version; different values at the same version resolve to the greatest value
in unsigned byte order (Spark orders binary that way).

Everything is a DataFrame transformation. "Current" is a single ``max`` over a
(version, value) struct per coordinate, which aggregates partially before the
shuffle, so a hot row costs one row per task.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keelson.functions.binary import decode_long_be, encode_long_be, from_bytes, java_bytes_hash, to_bytes

COORD = ["row_key", "family", "qualifier"]
CELL_COLUMNS = COORD + ["version", "cell_value"]


def current_cells(cells: DataFrame) -> DataFrame:
    """The current cell of every coordinate.

    Where cells carry the ``request_id`` that wrote them, the later request wins
    at equal versions, and any request wins over a cell without one.
    """
    order = ["version", "request_id", "cell_value"] if "request_id" in cells.columns else ["version", "cell_value"]
    newest = F.max(F.struct(*order)).alias("_c")
    return cells.groupBy(*COORD).agg(newest).select(
        *COORD, F.col("_c.version").alias("version"), F.col("_c.cell_value").alias("cell_value"))


def cells_as_of(cells: DataFrame, at: int | None = None, min_version: int | None = None,
                max_version: int | None = None, max_versions: int = 1) -> DataFrame:
    """Cells as the table stood at a time: restrict versions first, then keep the newest.

    Either an exact version ``at`` or a half-open range [min_version,
    max_version) is given, never both and never half a range. Up to
    ``max_versions`` distinct cells per coordinate are returned, newest first.
    """
    ranged = min_version is not None or max_version is not None
    if at is not None and ranged:
        raise ValueError("give an exact version or a version range, not both")
    if ranged and (min_version is None or max_version is None):
        raise ValueError("a version range needs both bounds")
    if at is not None:
        cells = cells.filter(F.col("version") == at)
    elif ranged:
        cells = cells.filter((F.col("version") >= min_version) & (F.col("version") < max_version))
    if max_versions == 1:
        return current_cells(cells)
    w = Window.partitionBy(*COORD).orderBy(F.desc("version"), F.desc("cell_value"))
    return (cells.select(*CELL_COLUMNS).distinct().withColumn("_n", F.row_number().over(w))
            .filter(F.col("_n") <= max_versions).drop("_n"))


def changes_between(cells: DataFrame, start: int, end: int) -> DataFrame:
    """What must be written over the table's state at ``start`` to give that at ``end``.

    The state at a time has the newest cell below it. Coordinates without a cell
    at ``start`` are inserts (I), those with another value updates (U); a newer
    version of an equal value is no change.
    """
    newest = F.struct("version", "cell_value")
    states = cells.filter(F.col("version") < end).groupBy(*COORD).agg(
        F.max(F.when(F.col("version") < start, newest)).alias("old"), F.max(newest).alias("new"))
    return states.filter(~F.col("old.cell_value").eqNullSafe(F.col("new.cell_value")) & (F.col("new.version") >= start)).select(
        *COORD, F.when(F.col("old").isNull(), "I").otherwise("U").alias("change"), F.col("old.cell_value").alias("old_value"),
        F.col("new.cell_value").alias("new_value"), F.col("new.version").alias("version"))


def key_range(cells: DataFrame, start: str | None = None, stop: str | None = None,
              prefix: str | None = None) -> DataFrame:
    """Rows with start <= row_key < stop (and/or a key prefix); pushes down to Parquet."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col("row_key") >= start)
    if stop is not None:
        cond = cond & (F.col("row_key") < stop)
    if prefix is not None:
        cond = cond & F.col("row_key").startswith(prefix)
    return cells.filter(cond)


def composite_key_range(df: DataFrame, keys: Sequence[str], start: Sequence = (), stop: Sequence = ()) -> DataFrame:
    """Rows with start <= (keys...) < stop, compared column by column in the order of ``keys``.

    A bound may name fewer values than there are keys: it then stands before
    all rows that begin with these values. An empty bound is none. The
    comparisons push down to Parquet.
    """
    if max(len(start), len(stop)) > len(keys):
        raise ValueError(f"a bound has more values than the {len(keys)} keys")

    def side(bound: Sequence, above: bool) -> Column:
        cond = F.lit(above)
        for key, value in reversed(list(zip(keys, bound))):
            beyond = F.col(key) > value if above else F.col(key) < value
            cond = beyond | ((F.col(key) == value) & cond)
        return cond

    if start:
        df = df.filter((F.col(keys[0]) >= start[0]) & side(start, True))
    if stop:
        df = df.filter((F.col(keys[0]) <= stop[0]) & side(stop, False))
    return df


# --------------------------------------------------------------------------
# Typed views.
# --------------------------------------------------------------------------

def utf8(value: Column) -> Column:
    """A cell value as UTF-8 text; an empty value reads as NULL."""
    return F.when(F.octet_length(value) > 0, value.cast("string"))


def be_long(value: Column) -> Column:
    """A cell value as an 8-byte big-endian signed integer; other lengths read NULL."""
    return decode_long_be(value)


def decimal_text_long(value: Column) -> Column:
    """A cell value holding an integer written as canonical decimal text; else NULL."""
    text = utf8(value)
    return F.when(text.rlike(r"^(0|-?[1-9][0-9]*)\z"), text.try_cast("bigint"))


@dataclass(frozen=True)
class Mapped:
    """A typed column of a wide view: family, qualifier and value decoder."""

    name: str
    family: str
    qualifier: str
    decode: object = utf8


def wide_view(cells: DataFrame, mapping: Sequence[Mapped]) -> DataFrame:
    """One typed row per row key from the current cell of each mapped column.

    Done in one grouping by row key: each mapped column takes the greatest
    (version, value) among its own cells. Rows with only unmapped cells still
    appear, with NULL columns.
    """
    aggs = []
    for m in mapping:
        mine = (F.col("family") == m.family) & (F.col("qualifier") == m.qualifier)
        aggs.append(F.max(F.when(mine, F.struct("version", "cell_value"))).alias(f"_{m.name}"))
    grouped = cells.groupBy("row_key").agg(*aggs)
    return grouped.select("row_key", *[m.decode(F.col(f"_{m.name}.cell_value")).alias(m.name)
                                       for m in mapping])


def nested_rows(cells: DataFrame) -> DataFrame:
    """Each row as family -> qualifier -> (current value, version)."""
    cur = current_cells(cells)
    by_family = cur.groupBy("row_key", "family").agg(F.map_from_entries(F.collect_list(F.struct(
        "qualifier", F.struct("cell_value", "version")))).alias("qualifiers"))
    return by_family.groupBy("row_key").agg(
        F.map_from_entries(F.collect_list(F.struct("family", "qualifiers"))).alias("families"))


def typed_cells(cur: DataFrame, text_families: Sequence[str], long_families: Sequence[str],
                text_long_families: Sequence[str]) -> DataFrame:
    """Decode current cells by family: text, big-endian longs, or integers as text."""
    fam = F.col("family")
    v = F.col("cell_value")
    return cur.select(
        *COORD, "version",
        F.when(fam.isin(*text_families), utf8(v)).alias("text_value"),
        F.when(fam.isin(*long_families), be_long(v))
         .when(fam.isin(*text_long_families), decimal_text_long(v)).alias("long_value"),
    )


def encoded_cells(typed: DataFrame, text_families: Sequence[str], long_families: Sequence[str],
                  text_long_families: Sequence[str]) -> DataFrame:
    """The inverse of ``typed_cells``: cells with their values as bytes; NULL stays NULL."""
    fam = F.col("family")
    return typed.select(
        *COORD, "version",
        F.when(fam.isin(*text_families), F.col("text_value").cast("binary"))
         .when(fam.isin(*long_families), encode_long_be("long_value"))
         .when(fam.isin(*text_long_families), F.col("long_value").cast("string").cast("binary")).alias("cell_value"),
    )


# --------------------------------------------------------------------------
# Writing rows as cells.
# --------------------------------------------------------------------------

def to_binary_cells(df: DataFrame, key: str, columns: Sequence[str], family: str, version: int) -> DataFrame:
    """Typed rows to cells whose key and values are bytes, by the types of their columns.

    A NULL has no cell, an empty text has an empty one.
    """
    types = dict(df.dtypes)
    values = F.array(*(F.struct(F.lit(c).alias("qualifier"), to_bytes(F.col(c), types[c]).alias("cell_value")) for c in columns))
    return df.select(to_bytes(F.col(key), types[key]).alias("row_key"), F.inline(values)).filter("cell_value IS NOT NULL").select(
        "row_key", F.lit(family).alias("family"), "qualifier", F.lit(version).cast("bigint").alias("version"), "cell_value")


def from_binary_cells(cells: DataFrame, key: str, types: dict[str, str]) -> DataFrame:
    """The inverse of ``to_binary_cells``; ``types`` names the type of the key and of each column."""
    found = cells.groupBy("row_key").agg(*(
        F.max(F.when(F.col("qualifier") == c, F.struct("version", "cell_value")))["cell_value"].alias(c) for c in types if c != key))
    return found.withColumnRenamed("row_key", key).select(*(from_bytes(F.col(c), t).alias(c) for c, t in types.items()))


def to_cells(df: DataFrame, key: str, columns: Sequence[str], family: str, version: int | Column,
             value_name: str = "value") -> DataFrame:
    """Wide rows to cells: one cell per non-empty value, qualifier = column name.

    NULL and empty values produce no cell, so a row without values produces
    nothing. Values are kept as text.
    """
    long = df.select(F.col(key).alias("row_key"), *[F.col(c).cast("string").alias(c) for c in columns]) \
        .unpivot("row_key", list(columns), "qualifier", value_name)
    ver = version if isinstance(version, Column) else F.lit(version).cast("bigint")
    return long.filter(F.col(value_name).isNotNull() & (F.col(value_name) != "")).select(
        "row_key", F.lit(family).alias("family"), "qualifier", ver.alias("version"), value_name)


# --------------------------------------------------------------------------
# Key layout: salting, splits, bulk load.
# --------------------------------------------------------------------------

def salt_keys(df: DataFrame, salts: Sequence[str], key: str = "row_key", out: str = "salted_key") -> DataFrame:
    """Prefix each key with the salt picked by ``(javaHash(utf8 bytes) & 0x7fffffff) % n``."""
    if len(salts) < 2 or len({len(s) for s in salts}) != 1:
        raise ValueError("need at least two salts of equal length")
    bucket = F.pmod(java_bytes_hash(F.encode(F.col(key), "UTF-8")).bitwiseAND(F.lit(0x7FFFFFFF)),
                    F.lit(len(salts)))
    salt = F.element_at(F.array(*[F.lit(s) for s in salts]), (bucket + 1).cast("int"))
    return df.withColumn(out, F.concat(salt, F.col(key)))


def salted_range(cells: DataFrame, salts: Sequence[str], start: str, stop: str) -> DataFrame:
    """Scan [start, stop) in every salt bucket (one OR-ed range filter) and strip the salt."""
    width = len(salts[0])
    cond = F.lit(False)
    for s in salts:
        cond = cond | ((F.col("row_key") >= s + start) & (F.col("row_key") < s + stop))
    return cells.filter(cond).withColumn("row_key", F.substring("row_key", width + 1, 1 << 30))


def exact_split_keys(keys: DataFrame, key: str, n: int) -> DataFrame:
    """Split keys K[floor(i * N / n)], i = 1..n-1, over the sorted distinct keys.

    Global positions come from a range-partitioned sort: each partition holds
    one contiguous key range, so a key's position is its rank within its
    partition plus the sizes of all earlier partitions (a table with one row
    per partition). No step gathers the keys in one task.
    """
    distinct = keys.select(F.col(key).alias("k")).filter(F.col("k").isNotNull()).distinct()
    ordered = distinct.repartitionByRange("k").withColumn("_pid", F.spark_partition_id())
    # Persisted: the partition sizes and the positions must come from one range sort.
    local = ordered.withColumn("_local", F.row_number().over(Window.partitionBy("_pid").orderBy("k")) - 1) \
        .persist(StorageLevel.MEMORY_AND_DISK)
    sizes = local.groupBy("_pid").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_size").over(
        Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    total = sizes.agg(F.sum("_size").alias("_total"))
    positioned = local.join(F.broadcast(offsets.select("_pid", "_offset")), "_pid") \
        .select("k", (F.col("_offset") + F.col("_local")).alias("_pos"))
    wanted = total.select(F.explode(F.sequence(F.lit(1), F.lit(n - 1))).alias("split_no"), "_total") \
        .filter(F.col("_total") > 0) \
        .select(F.col("split_no").cast("int"), F.floor(F.col("split_no") * F.col("_total") / n).alias("_pos"))
    return wanted.join(positioned, "_pos").select("split_no", F.col("k").alias("split_key"))


def bulk_load(cells: DataFrame, path: str, files: int | None = None) -> None:
    """Write cells as key-sorted, range-partitioned Parquet files.

    Range partitioning on the full sort key (row, family, qualifier, version
    descending) gives each file one contiguous key range, splits a hot row
    across files instead of one task, and also clusters equal cells, so
    whole-row repeats collapse without another shuffle.
    """
    order = [F.col("row_key"), F.col("family"), F.col("qualifier"), F.desc("version")]
    parts = (cells.repartitionByRange(files, *order) if files else cells.repartitionByRange(*order))
    parts.dropDuplicates(CELL_COLUMNS).sortWithinPartitions(*order).write.mode("errorifexists").parquet(path)
