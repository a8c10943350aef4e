import csv

import pyarrow.parquet as pq
import pytest

from keelson.operators.cdc import apply_changes, parse_csv_lines, snapshot_diff, split_csv_line
from keelson.plans import accounts as P


def _python_records(folder):
    """Plain-Python statement of the parsing and change rules."""
    rows = pq.read_table(f"{folder}/account_snapshots.parquet").to_pylist()
    bad, snaps = set(), {P.OLD_DAY: {}, P.NEW_DAY: {}}
    for r in sorted(rows, key=lambda r: (r["snapshot_date"], r["line_no"])):
        fields = [f.strip() for f in next(csv.reader([r["line"]]))] if r["line"].strip() else []
        if len(fields) != 3 or fields[0] == "":
            bad.add((r["snapshot_date"], r["line_no"], r["line"]))
            continue
        snaps[r["snapshot_date"]][fields[0]] = tuple(fields[1:])
    old, new = snaps[P.OLD_DAY], snaps[P.NEW_DAY]
    changes = {(k, *v, "I") for k, v in new.items() if k not in old}
    changes |= {(k, *v, "U") for k, v in new.items() if k in old and old[k] != v}
    changes |= {(k, *v, "D") for k, v in old.items() if k not in new}
    return bad, changes


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_accounts_match_plain_python(spark, sf, odd, which):
    folder = sf if which == "sf" else odd
    bad, changes = _python_records(folder)
    got_bad = {(r.snapshot_date, r.line_no, r.line) for r in P.account_line_quarantine(spark, folder).collect()}
    assert got_bad == bad
    got = P.account_cdc_import(spark, folder).collect()
    assert len(got) == len(changes)
    assert {tuple(r) for r in got} == changes


def test_applying_the_diff_to_old_gives_new(spark):
    schema = "key int, value string"
    old = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c"), (5, None)], schema)
    new = spark.createDataFrame([(1, "a"), (3, "C"), (4, "d"), (5, None)], schema)
    diff = snapshot_diff(new, old, ["key"])
    assert sorted(tuple(r) for r in diff.collect()) == [(2, "b", "D"), (3, "C", "U"), (4, "d", "I")]
    assert sorted(tuple(r) for r in apply_changes(old, diff, ["key"]).collect()) == \
        sorted(tuple(r) for r in new.collect())


@pytest.mark.parametrize("line,fields", [
    # Made-up lines with quotes in places that are easy to split wrongly.
    ('1,"Lee, Ann", "12 ""High"" St" ', ["1", "Lee, Ann", '12 "High" St']), ("", [""]), (",", ["", ""]), ('"a', ['"a']),
    ('"a,b', ['"a,b']), ('x"y,z"w,v', ['x"y,z"w', "v"]), ('"",""', ["", ""]), ('""""', ['"']), (" a , b ", ["a", "b"]),
])
def test_csv_lines_split_outside_quotes(spark, line, fields):
    row = spark.createDataFrame([(line,)], "line string").select(split_csv_line("line").alias("f")).first()
    assert row.f == fields


def test_a_line_of_very_many_fields_is_quarantined(spark):
    lines = spark.createDataFrame([('"a",' * 100_000 + '"b"', 1), ('7,"x",y', 2)], "line string, line_no int")
    got = {r.line_no: (r.reason, r.name) for r in parse_csv_lines(lines, "line", ["customer_id", "name", "address"], "customer_id").collect()}
    assert got == {1: ("expected 3 fields, found 100001", None), 2: (None, "x")}


def test_history_holds_each_snapshot_once(spark, sf, odd):
    for folder in (sf, odd):
        _, changes = _python_records(folder)
        got = P.account_history(spark, folder).collect()
        assert len({(r.customer_id, r.valid_from) for r in got}) == len(got)
        old = {(r.customer_id, r.name, r.address) for r in got if r.valid_from == P.OLD_DAY}
        new = {(r.customer_id, r.name, r.address) for r in got if r.valid_to is None}
        parsed = P.parsed_lines(spark.read.parquet(f"{folder}/account_snapshots.parquet"))
        assert old == {tuple(r) for r in P.accounts_of(parsed, P.OLD_DAY).collect()}
        assert new == {tuple(r) for r in P.accounts_of(parsed, P.NEW_DAY).collect()}
        kinds = {"I": {r.customer_id for r in got if r.valid_from == P.NEW_DAY}, "D": {r.customer_id for r in got if r.valid_to == P.NEW_DAY}}
        changed = {kind: {c[0] for c in changes if c[-1] in (kind, "U")} for kind in kinds}
        assert kinds == changed
