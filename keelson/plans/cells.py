"""Jobs over the versioned profile table (a cell table) and its request batches.

Reads return current cells, typed views, key ranges and layouts; mutation
jobs load the table into a bucketed ``CellStore``, apply a batch of requests
to it (touching only the affected buckets) and return the batch's result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.operators import avro_records
from keelson.operators import cells as C
from keelson.operators import mutations as MU
from keelson.session import scratch_path
from keelson.sources.cell_store import CellStore
from keelson.sources.tables import Tables
from keelson.streaming.runner import run_available
from keelson.streaming.sources import file_stream

# The typed columns of a user profile row: (column, family, qualifier, decoding).
PROFILE_MAPPING = [
    C.Mapped("name", "info", "name", C.utf8),
    C.Mapped("city", "info", "city", C.utf8),
    C.Mapped("email", "info", "email", C.utf8),
    C.Mapped("phone", "info", "phone", C.utf8),
    C.Mapped("visits", "stats", "visits", C.be_long),
    C.Mapped("clicks", "stats", "clicks", C.be_long),
]

SALTS = ["0", "1", "2", "3"]
SCAN_START = "row000000000010"
SCAN_STOP = "row000000000030"


def _cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir)["cells"]


def cells_bulk_load(spark: SparkSession, data_dir: str, files: int | None = None) -> DataFrame:
    """Load the cells into key-sorted, range-partitioned files and read them back."""
    out = scratch_path(spark, "cells_bulk_load")
    C.bulk_load(_cells(spark, data_dir), out, files)
    return spark.read.parquet(out)


def cells_time_travel(spark: SparkSession, data_dir: str, min_version: int = 1740787200000,
                      max_version: int = 1742083200000) -> DataFrame:
    """The newest cell of each coordinate within a version range."""
    return C.cells_as_of(_cells(spark, data_dir), min_version=min_version, max_version=max_version)


def cells_incremental_export(spark: SparkSession, data_dir: str, start: int = 1741478400000, end: int = 1742083200000) -> DataFrame:
    """What changed between two times, written for a store that holds the earlier state."""
    out = scratch_path(spark, "cells_incremental_export")
    C.changes_between(_cells(spark, data_dir), start, end).write.parquet(out)
    return spark.read.parquet(out)


CUSTOMER_COLUMNS = ["c_name", "c_nationkey", "c_acctbal", "c_mktsegment"]


def customer_binary_cells(spark: SparkSession, data_dir: str, version: int = 1740787200000) -> DataFrame:
    """The customers as binary cells, written sorted by key, read back and compared with the table."""
    customers = Tables(spark, data_dir)["customer"].select("c_custkey", *CUSTOMER_COLUMNS)
    out = scratch_path(spark, "customer_binary_cells")
    C.bulk_load(C.to_binary_cells(customers, "c_custkey", CUSTOMER_COLUMNS, "info", version), out)
    written = spark.read.parquet(out)
    back = C.from_binary_cells(written, "c_custkey", dict(customers.dtypes)).alias("back")
    same = F.lit(True)
    for c in CUSTOMER_COLUMNS:
        same = same & F.col(f"back.{c}").eqNullSafe(F.col(f"customers.{c}"))
    changed = customers.alias("customers").join(back, "c_custkey", "left").filter(~same)
    if not changed.isEmpty():
        raise ValueError(f"cells under {out} do not give back every customer")
    return written


def cells_version_history(spark: SparkSession, data_dir: str, min_version: int = 1740787200000,
                          max_version: int = 1743465600000, max_versions: int = 3) -> DataFrame:
    """Up to the three newest distinct cells of each coordinate within a version range."""
    return C.cells_as_of(_cells(spark, data_dir), min_version=min_version, max_version=max_version,
                         max_versions=max_versions)


def cells_wide_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed profile rows from the current cell of each mapped column."""
    return C.wide_view(_cells(spark, data_dir), PROFILE_MAPPING)


def cells_nested_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each row as family -> qualifier -> (current value, version)."""
    return C.nested_rows(_cells(spark, data_dir))


def cells_key_range_scan(spark: SparkSession, data_dir: str, start: str = SCAN_START,
                         stop: str = SCAN_STOP) -> DataFrame:
    """Current cells of rows with start <= row_key < stop."""
    return C.current_cells(C.key_range(_cells(spark, data_dir), start, stop))


def cells_bulk_get(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the row keys named by the request batch, one answer per key."""
    tables = Tables(spark, data_dir)
    keys = tables["cell_mutations"].select("row_key").distinct()
    hits = tables["cells"].join(keys, "row_key", "left_semi")
    is_name = (F.col("family") == "info") & (F.col("qualifier") == "name")
    found = hits.groupBy("row_key").agg(
        F.count_distinct("family", "qualifier").alias("n_cells"),
        F.max(F.when(is_name, F.struct("version", "cell_value"))).alias("_name"))
    return keys.join(found, "row_key", "left").select(
        "row_key", F.col("n_cells").isNotNull().alias("found"),
        F.coalesce("n_cells", F.lit(0)).cast("bigint").alias("n_cells"),
        C.utf8(F.col("_name.cell_value")).alias("name"))


def cells_region_splits(spark: SparkSession, data_dir: str, n: int = 4) -> DataFrame:
    """Split keys cutting the distinct row keys into n equal-sized ranges."""
    return C.exact_split_keys(_cells(spark, data_dir), "row_key", n)


def cells_salted_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct row key with its hash-chosen salt prefix."""
    keys = _cells(spark, data_dir).select("row_key").distinct()
    return C.salt_keys(keys, SALTS)


def salted_range_scan(salted_cells: DataFrame, salts=SALTS, start: str = SCAN_START,
                      stop: str = SCAN_STOP) -> DataFrame:
    """Current cells of [start, stop) in a salted table, salt stripped from the keys."""
    return C.current_cells(C.salted_range(salted_cells, salts, start, stop))


def cells_decode_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current cells decoded by family: info as text, stats as 8-byte longs, pref as integers."""
    return C.typed_cells(C.current_cells(_cells(spark, data_dir)), ["info"], ["stats"], ["pref"])


CITY_SUMMARY_SQL = """
SELECT city, count(*) AS n_users, sum(visits) AS total_visits, max(clicks) AS max_clicks
FROM profiles GROUP BY city HAVING count(*) >= 2
"""


def cells_city_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users, visits and top clicks per city over the typed profile view."""
    cells_wide_view(spark, data_dir).createOrReplaceTempView("profiles")
    return spark.sql(CITY_SUMMARY_SQL)


PUMP_CELL_COLUMNS = ["pump_type", "purchasedate", "dateinservice", "vendor"]


def pumps_to_cells(spark: SparkSession, data_dir: str, version: int = 1740787200000) -> DataFrame:
    """Wide pump rows as cells of the 'info' family; absent values write nothing."""
    pumps = Tables(spark, data_dir)["pumps"]
    return C.to_cells(pumps, "resourceid", PUMP_CELL_COLUMNS, "info", version)


# The profile record written as Avro: field name and kind ("?" = union with null first).
PROFILE_AVRO_FIELDS = [("row_key", "string"), ("name", "?string"), ("city", "?string"), ("email", "?string"),
                       ("phone", "?string"), ("visits", "?long"), ("clicks", "?long")]


def avro_profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile rows encoded into an Avro binary column, and that column decoded back."""
    wide = cells_wide_view(spark, data_dir)
    encode = avro_records.to_avro_binary(PROFILE_AVRO_FIELDS)
    decode = avro_records.from_avro_binary(PROFILE_AVRO_FIELDS)
    encoded = wide.select("row_key", encode(*[F.col(n) for n, _ in PROFILE_AVRO_FIELDS]).alias("avro_value"))
    return encoded.select("row_key", "avro_value", decode("avro_value").alias("decoded"))


# --------------------------------------------------------------------------
# Request batches applied to the stored table.
# --------------------------------------------------------------------------

def _store(spark: SparkSession, cells: DataFrame, name: str) -> CellStore:
    return CellStore(spark, os.path.join(scratch_path(spark, name), "table")).load(cells)


def _kept(spark: SparkSession, result: DataFrame, name: str) -> DataFrame:
    """A result as written to a folder of its own, for uses before and after the store changes."""
    path = scratch_path(spark, name)
    result.write.parquet(path)
    return spark.read.parquet(path)


def cell_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the put requests; returns the current cell of every coordinate."""
    tables = Tables(spark, data_dir)
    store = _store(spark, tables["cells"], "cell_upsert")
    store.append(MU.put_cells(MU.requests_of(tables["cell_mutations"], "put")))
    return C.current_cells(store.read())


def counter_increments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the increment requests to 64-bit counters; one row per touched counter."""
    tables = Tables(spark, data_dir)
    cells = tables["cells"]
    counters = _kept(spark, MU.increment_counters(cells, MU.requests_of(tables["cell_mutations"], "increment")),
                     "counters")
    _store(spark, cells, "counter_increments").append(MU.counter_cells(counters))
    return counters.select("row_key", "qualifier", "counter")


def cell_check_and_put(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conditional puts checked against the table before the batch."""
    tables = Tables(spark, data_dir)
    cells = tables["cells"]
    result = _kept(spark, MU.checked(MU.requests_of(tables["cell_mutations"], "check_and_put"), cells), "checked_puts")
    _store(spark, cells, "cell_check_and_put").append(MU.put_cells(result.filter("applied")))
    return result.select("mutation_id", "applied")


def cell_delete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete the rows named by delete requests; returns the remaining table."""
    tables = Tables(spark, data_dir)
    keys = MU.requests_of(tables["cell_mutations"], "delete_row").select("row_key")
    store = _store(spark, tables["cells"], "cell_delete_rows")
    store.rewrite(keys, MU.delete_rows(store.read_buckets_of(keys), keys))
    return store.read().select(*C.CELL_COLUMNS)


def cell_delete_scoped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete families, columns or single versions as requested; returns the remaining table."""
    tables = Tables(spark, data_dir)
    requests = MU.requests_of(tables["cell_mutations"], "delete_family", "delete_column", "delete_version")
    store = _store(spark, tables["cells"], "cell_delete_scoped")
    store.rewrite(requests, MU.delete_scoped(store.read_buckets_of(requests), requests))
    return store.read().select(*C.CELL_COLUMNS)


def cell_check_and_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete whole rows whose checked cell holds the expected value."""
    tables = Tables(spark, data_dir)
    cells = tables["cells"]
    result = _kept(spark, MU.checked(MU.requests_of(tables["cell_mutations"], "check_and_delete"), cells),
                   "checked_deletes")
    keys = result.filter("applied").select("row_key")
    store = _store(spark, cells, "cell_check_and_delete")
    store.rewrite(keys, MU.delete_rows(store.read_buckets_of(keys), keys))
    return result.select("mutation_id", "applied")


def apply_mutation_batch(store: CellStore, batch: DataFrame) -> None:
    """Apply one batch of mixed requests to the store.

    Checks see the table before the batch. A delete (plain or checked) removes
    stored cells and what earlier requests of the batch wrote, by ``mutation_id``;
    increments add to what is left. Requests that the store has applied before
    are left out, so a batch may be replayed and a request sent again.
    """
    requests = store.not_applied(batch.dropDuplicates(["mutation_id"])).persist()
    before = store.read_buckets_of(requests).persist()
    checks = MU.checked(requests.filter(F.col("op").isin("check_and_put", "check_and_delete")),
                        before).persist()
    passed = checks.filter("applied").drop("applied")
    deletes = requests.filter(F.col("op").isin("delete_row", "delete_family", "delete_column", "delete_version")) \
        .unionByName(passed.filter("op = 'check_and_delete'").withColumn("op", F.lit("delete_row")))
    puts = requests.filter("op = 'put'").unionByName(passed.filter("op = 'check_and_put'"))
    remaining = MU.delete_earlier(MU.put_cells(puts, "mutation_id").unionByName(
        before.withColumn("mutation_id", F.lit(None).cast("bigint"))), deletes).drop("mutation_id").dropDuplicates()
    increments = MU.delete_earlier(requests.filter("op = 'increment'"), deletes)
    counters = MU.counter_cells(MU.increment_counters(remaining, increments))
    store.rewrite(requests, remaining.unionByName(counters, allowMissingColumns=True))
    for df in (requests, before, checks):
        df.unpersist()


def cell_mutation_apply(spark: SparkSession, data_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream the request log into the table batch by batch; returns the current cells."""
    tables = Tables(spark, data_dir)
    root = scratch_path(spark, "cell_mutation_apply")
    store = CellStore(spark, os.path.join(root, "table")).load(tables["cells"])
    stream = file_stream(spark, tables.path("cell_mutations"), max_files_per_trigger=files_per_batch)
    run_available(stream, os.path.join(root, "_checkpoint"),
                  lambda batch, batch_id: apply_mutation_batch(store, batch))
    return C.current_cells(store.read())


# --------------------------------------------------------------------------
# DuckDB statements of the same results, used by the tests.
# --------------------------------------------------------------------------

def _duck_be_long(v: str) -> str:
    u = f"('0x' || hex({v}))::UBIGINT"
    return (f"(CASE WHEN octet_length({v}) = 8 THEN CAST(CAST({u} AS HUGEINT) - CASE WHEN {u} >= "
            f"9223372036854775808 THEN CAST(18446744073709551616 AS HUGEINT) ELSE 0 END AS BIGINT) END)")


def _duck_utf8(v: str) -> str:
    return f"(CASE WHEN octet_length({v}) > 0 THEN decode({v}) END)"


_DUCK_CURRENT = """
cur AS (SELECT row_key, family, qualifier, max(version) AS version,
               arg_max(cell_value, (version, cell_value)) AS cell_value
        FROM cells {where} GROUP BY row_key, family, qualifier)
"""

EXPECTED_CELLS_BULK_LOAD_SQL = "SELECT DISTINCT row_key, family, qualifier, version, cell_value FROM cells"

EXPECTED_CELLS_TIME_TRAVEL_SQL = "WITH " + _DUCK_CURRENT.format(
    where="WHERE version >= 1740787200000 AND version < 1742083200000") + " SELECT * FROM cur"

EXPECTED_CELLS_VERSION_HISTORY_SQL = """
SELECT row_key, family, qualifier, version, cell_value FROM (
  SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY version DESC, cell_value DESC) AS n
  FROM (SELECT DISTINCT row_key, family, qualifier, version, cell_value FROM cells
        WHERE version >= 1740787200000 AND version < 1743465600000))
WHERE n <= 3
"""

EXPECTED_CELLS_KEY_RANGE_SCAN_SQL = "WITH " + _DUCK_CURRENT.format(
    where="WHERE row_key >= 'row000000000010' AND row_key < 'row000000000030'") + " SELECT * FROM cur"

_DUCK_WIDE = "WITH " + _DUCK_CURRENT.format(where="") + f"""
, wide AS (
  SELECT row_key,
    max(CASE WHEN family = 'info' AND qualifier = 'name' THEN {_duck_utf8('cell_value')} END) AS name,
    max(CASE WHEN family = 'info' AND qualifier = 'city' THEN {_duck_utf8('cell_value')} END) AS city,
    max(CASE WHEN family = 'info' AND qualifier = 'email' THEN {_duck_utf8('cell_value')} END) AS email,
    max(CASE WHEN family = 'info' AND qualifier = 'phone' THEN {_duck_utf8('cell_value')} END) AS phone,
    max(CASE WHEN family = 'stats' AND qualifier = 'visits' THEN {_duck_be_long('cell_value')} END) AS visits,
    max(CASE WHEN family = 'stats' AND qualifier = 'clicks' THEN {_duck_be_long('cell_value')} END) AS clicks
  FROM cur GROUP BY row_key)
"""

EXPECTED_CELLS_WIDE_VIEW_SQL = _DUCK_WIDE + " SELECT * FROM wide"

EXPECTED_CELLS_CITY_SUMMARY_SQL = _DUCK_WIDE + """
SELECT city, count(*) AS n_users, sum(visits)::BIGINT AS total_visits, max(clicks) AS max_clicks
FROM wide GROUP BY city HAVING count(*) >= 2
"""

EXPECTED_CELLS_BULK_GET_SQL = "WITH " + _DUCK_CURRENT.format(where="") + f"""
, keys AS (SELECT DISTINCT row_key FROM cell_mutations)
SELECT k.row_key, count(c.row_key) > 0 AS found, count(c.row_key) AS n_cells,
       max(CASE WHEN c.family = 'info' AND c.qualifier = 'name' THEN {_duck_utf8('c.cell_value')} END) AS name
FROM keys k LEFT JOIN cur c ON k.row_key = c.row_key GROUP BY k.row_key
"""

EXPECTED_CELLS_REGION_SPLITS_SQL = """
WITH k AS (SELECT DISTINCT row_key FROM cells),
n AS (SELECT count(*) AS n FROM k),
r AS (SELECT row_key, row_number() OVER (ORDER BY row_key) - 1 AS pos FROM k)
SELECT CAST(t.i AS INT) AS split_no, r.row_key AS split_key
FROM range(1, 4) t(i) CROSS JOIN n JOIN r ON r.pos = CAST(floor(t.i * n.n / 4) AS BIGINT)
"""

EXPECTED_CELLS_DECODE_TYPED_SQL = "WITH " + _DUCK_CURRENT.format(where="") + f"""
SELECT row_key, family, qualifier, version,
       CASE WHEN family = 'info' THEN {_duck_utf8('cell_value')} END AS text_value,
       CASE WHEN family = 'stats' THEN {_duck_be_long('cell_value')}
            WHEN family = 'pref' AND regexp_full_match({_duck_utf8('cell_value')}, '-?(0|[1-9][0-9]*)')
            THEN CAST(decode(cell_value) AS BIGINT) END AS long_value
FROM cur
"""

EXPECTED_PUMPS_TO_CELLS_SQL = """
SELECT resourceid AS row_key, 'info' AS family, qualifier, CAST(1740787200000 AS BIGINT) AS version, value
FROM (UNPIVOT (SELECT resourceid, pump_type, purchasedate, dateinservice, vendor FROM pumps)
      ON pump_type, purchasedate, dateinservice, vendor INTO NAME qualifier VALUE value)
WHERE value IS NOT NULL AND value <> ''
"""

EXPECTED_CELL_UPSERT_SQL = """
WITH puts AS (SELECT DISTINCT ON (mutation_id) * FROM cell_mutations WHERE op = 'put'),
u AS (SELECT row_key, family, qualifier, coalesce(version, epoch_ms(submitted_at)) AS version, 1 AS is_put,
             mutation_id, cell_value FROM puts
      UNION ALL
      SELECT row_key, family, qualifier, version, 0, NULL, cell_value FROM cells)
SELECT row_key, family, qualifier, max(version) AS version,
       arg_max(cell_value, (version, is_put, mutation_id, cell_value)) AS cell_value
FROM u GROUP BY row_key, family, qualifier
"""

EXPECTED_COUNTER_INCREMENTS_SQL = f"""
WITH inc AS (SELECT DISTINCT ON (mutation_id) * FROM cell_mutations WHERE op = 'increment'),
d AS (SELECT row_key, qualifier, CAST(sum(delta) AS BIGINT) AS delta FROM inc GROUP BY ALL),
cur AS (SELECT row_key, qualifier, arg_max(cell_value, (version, cell_value)) AS v
        FROM cells WHERE family = 'stats' GROUP BY ALL)
SELECT d.row_key, d.qualifier, coalesce({_duck_be_long('cur.v')}, 0) + d.delta AS counter
FROM d LEFT JOIN cur ON d.row_key = cur.row_key AND d.qualifier = cur.qualifier
"""

_DUCK_CHECK = """
WITH r AS (SELECT DISTINCT ON (mutation_id) * FROM cell_mutations WHERE op = '{op}'),
cur AS (SELECT row_key, family, qualifier, arg_max(cell_value, (version, cell_value)) AS v
        FROM cells GROUP BY ALL)
SELECT r.mutation_id,
       CASE WHEN r.expected IS NULL THEN cur.row_key IS NULL ELSE coalesce(cur.v = r.expected, false) END AS applied
FROM r LEFT JOIN cur ON r.row_key = cur.row_key AND r.family = cur.family AND r.qualifier = cur.qualifier
"""

EXPECTED_CELL_CHECK_AND_PUT_SQL = _DUCK_CHECK.format(op="check_and_put")
EXPECTED_CELL_CHECK_AND_DELETE_SQL = _DUCK_CHECK.format(op="check_and_delete")

EXPECTED_CELL_DELETE_ROWS_SQL = """
SELECT DISTINCT * FROM cells WHERE row_key NOT IN (SELECT row_key FROM cell_mutations WHERE op = 'delete_row')
"""

EXPECTED_CELL_DELETE_SCOPED_SQL = """
WITH r AS (SELECT * FROM cell_mutations WHERE op IN ('delete_family', 'delete_column', 'delete_version'))
SELECT DISTINCT c.* FROM cells c WHERE NOT EXISTS (
  SELECT 1 FROM r WHERE r.row_key = c.row_key AND r.family = c.family AND (
    r.op = 'delete_family' OR (r.qualifier = c.qualifier AND (
      r.op = 'delete_column' OR (r.op = 'delete_version' AND r.version = c.version)))))
"""
