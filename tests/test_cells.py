import math
import os
import struct

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from keelson.operators import cells as C
from keelson.plans import cells as P
from keelson.session import scratch_path
from oracle import assert_same_rows

EXACT = [
    ("cells_bulk_load", P.EXPECTED_CELLS_BULK_LOAD_SQL),
    ("cells_time_travel", P.EXPECTED_CELLS_TIME_TRAVEL_SQL),
    ("cells_version_history", P.EXPECTED_CELLS_VERSION_HISTORY_SQL),
    ("cells_key_range_scan", P.EXPECTED_CELLS_KEY_RANGE_SCAN_SQL),
    ("cells_wide_view", P.EXPECTED_CELLS_WIDE_VIEW_SQL),
    ("cells_city_summary", P.EXPECTED_CELLS_CITY_SUMMARY_SQL),
    ("cells_bulk_get", P.EXPECTED_CELLS_BULK_GET_SQL),
    ("cells_region_splits", P.EXPECTED_CELLS_REGION_SPLITS_SQL),
    ("cells_decode_typed", P.EXPECTED_CELLS_DECODE_TYPED_SQL),
    ("pumps_to_cells", P.EXPECTED_PUMPS_TO_CELLS_SQL),
    ("cell_upsert", P.EXPECTED_CELL_UPSERT_SQL),
    ("counter_increments", P.EXPECTED_COUNTER_INCREMENTS_SQL),
    ("cell_check_and_put", P.EXPECTED_CELL_CHECK_AND_PUT_SQL),
    ("cell_check_and_delete", P.EXPECTED_CELL_CHECK_AND_DELETE_SQL),
    ("cell_delete_rows", P.EXPECTED_CELL_DELETE_ROWS_SQL),
    ("cell_delete_scoped", P.EXPECTED_CELL_DELETE_SCOPED_SQL),
]


@pytest.mark.parametrize("name,sql", EXACT, ids=[n for n, _ in EXACT])
def test_cell_job_matches_duckdb(spark, sf, odd, name, sql):
    for folder in (sf, odd):
        assert_same_rows(getattr(P, name)(spark, folder), folder, sql)


def test_nested_rows_hold_every_current_cell(spark, odd):
    nested = P.cells_nested_rows(spark, odd)
    flat = nested.selectExpr("row_key", "explode(families) AS (family, q)") \
        .selectExpr("row_key", "family", "explode(q) AS (qualifier, c)") \
        .selectExpr("row_key", "family", "qualifier", "c.version AS version", "c.cell_value AS cell_value")
    assert nested.count() == nested.select("row_key").distinct().count()
    assert_same_rows(flat, odd, "WITH " + P._DUCK_CURRENT.format(where="") + " SELECT * FROM cur")


def _java_hash(data: bytes) -> int:
    h = 1
    for b in data:
        h = (31 * h + (b - 256 if b >= 128 else b)) & 0xFFFFFFFF
    return h - (1 << 32) if h >= (1 << 31) else h


def test_salted_keys_follow_java_byte_hash(spark, odd):
    got = {r.row_key: r.salted_key for r in P.cells_salted_keys(spark, odd).collect()}
    keys = set(pq.read_table(f"{odd}/cells.parquet", columns=["row_key"]).column(0).to_pylist())
    assert set(got) == keys
    for k in keys:
        bucket = (_java_hash(k.encode()) & 0x7FFFFFFF) % 4
        assert got[k] == str(bucket) + k


def test_salting_made_up_non_ascii_keys(spark):
    df = spark.createDataFrame([("é€-key",), ("",), ("z" * 40,)], "row_key string")
    for r in C.salt_keys(df, ["a", "b", "c"]).collect():
        assert r.salted_key == "abc"[(_java_hash(r.row_key.encode()) & 0x7FFFFFFF) % 3] + r.row_key


def test_time_travel_rejects_mixed_or_half_ranges(spark, sf):
    cells = spark.read.parquet(f"{sf}/cells.parquet")
    with pytest.raises(ValueError):
        C.cells_as_of(cells, at=1, min_version=0, max_version=2)
    with pytest.raises(ValueError):
        C.cells_as_of(cells, min_version=0)


def test_bulk_load_files_are_sorted_contiguous_ranges(spark, odd):
    out = scratch_path(spark, "bulk")
    C.bulk_load(spark.read.parquet(f"{odd}/cells.parquet"), out, files=5)
    ranges = []
    for name in sorted(os.listdir(out)):
        if not name.endswith(".parquet"):
            continue
        rows = pq.read_table(os.path.join(out, name)).to_pylist()
        if not rows:
            continue
        keys = [(r["row_key"], r["family"], r["qualifier"], -r["version"]) for r in rows]
        assert keys == sorted(keys)
        ranges.append((keys[0], keys[-1]))
    ranges.sort()
    assert len(ranges) > 1
    for (_, hi), (lo, _) in zip(ranges, ranges[1:]):
        assert hi <= lo


def test_typed_cells_encode_back_to_the_same_bytes(spark, data_root):
    families = ["info"], ["stats"], ["pref"]
    cells = C.current_cells(spark.read.parquet(os.path.join(data_root, "odd", "cells.parquet")))
    typed = C.typed_cells(cells, *families)
    readable = typed.where("text_value is not null or long_value is not null")
    back = C.encoded_cells(readable, *families)
    assert {r["family"] for r in back.select("family").distinct().collect()} == {"info", "stats", "pref"}
    assert back.count() > 0 and back.exceptAll(cells).count() == 0
    assert C.encoded_cells(typed.where("text_value is null and long_value is null"), *families).where(
        "cell_value is not null").count() == 0


def test_changes_give_the_later_state(spark, sf, odd):
    for folder in (sf, odd):
        start, end = 1741478400000, 1742083200000
        table = spark.read.parquet(f"{folder}/cells.parquet")

        def state(at):
            return {tuple(r[:3]): bytes(r.cell_value) for r in C.current_cells(table.filter(f"version < {at}")).collect()}

        before, after = state(start), state(end)
        changes = P.cells_incremental_export(spark, folder).collect()
        assert changes and after == before | {tuple(r[:3]): bytes(r.new_value) for r in changes}
        for r in changes:
            old = before.get(tuple(r[:3]))
            assert (r.change, r.old_value) == (("I", None) if old is None else ("U", old)) and old != r.new_value
        assert P.cells_incremental_export(spark, folder, end, end).count() == 0


def test_customers_come_back_from_binary_cells(spark, sf, odd):
    for folder in (sf, odd):
        customers = spark.read.parquet(f"{folder}/customer.parquet")
        got = P.customer_binary_cells(spark, folder).collect()
        filled = sum(customers.filter(f"{c} IS NOT NULL").count() for c in P.CUSTOMER_COLUMNS)
        assert len(got) == filled
        name = {struct.unpack(">q", r.row_key)[0]: bytes(r.cell_value).decode() for r in got if r.qualifier == "c_name"}
        assert name == {r.c_custkey: r.c_name for r in customers.collect() if r.c_name is not None}


@pytest.mark.parametrize("text,number", [("5", 5), ("-5", -5), ("0", 0), ("-0", None), ("5\n", None), ("05", None), ("", None)])
def test_only_canonical_numbers_decode(spark, text, number):
    assert spark.createDataFrame([(text.encode(),)], "v binary").select(C.decimal_text_long(F.col("v")).alias("n")).first().n == number


def test_composite_key_ranges(spark):
    rows = [(a, b, c) for a in "xyz" for b in range(3) for c in range(3)]
    df = spark.createDataFrame(rows, "a string, b int, c int")
    for start, stop in [((), ()), (("x", 1, 2), ("z", 0, 1)), (("y",), ("z",)), (("x", 2), ("y", 1)), (("y", 1, 1), ()), ((), ("x", 0, 0))]:
        want = [r for r in rows if r >= start and (not stop or r < stop)]
        assert sorted(map(tuple, C.composite_key_range(df, ["a", "b", "c"], start, stop).collect())) == want
    with pytest.raises(ValueError):
        C.composite_key_range(df, ["a"], ("x", 1))
