import pytest

from keelson.operators.keyed import combine_yearly_files, upsert_rows

SCHEMA = "id int, name string, city string"


def test_upsert_last_write_wins_with_both_null_modes(spark):
    table = spark.createDataFrame([(1, "a", "x"), (2, "b", "y")], SCHEMA)
    batch = spark.createDataFrame([(1, None, "x2", 5), (1, "a3", None, 3), (3, "c", None, 1)],
                                  SCHEMA + ", seq int")
    over = {r.id: (r.name, r.city) for r in upsert_rows(table, batch, ["id"], "seq").collect()}
    assert over == {1: (None, "x2"), 2: ("b", "y"), 3: ("c", None)}
    keep = {r.id: (r.name, r.city) for r in upsert_rows(table, batch, ["id"], "seq", nulls="keep").collect()}
    assert keep == {1: ("a3", "x2"), 2: ("b", "y"), 3: ("c", None)}
    with pytest.raises(ValueError):
        upsert_rows(table, batch, ["id"], "seq", nulls="other")


def test_combine_yearly_files(spark, tmp_path):
    # Made-up per-year statistics files with repeated headers, marks and empty fields.
    for year, body in [(2015, "a*,1,,\nb,2,3,4\n"), (2016, "c,,,9\n")]:
        (tmp_path / f"stats_{year}.csv").write_text("player,pts,ast,reb\n" + body)
    rows = sorted(tuple(r) for r in combine_yearly_files(spark, str(tmp_path / "stats_*.csv")).collect())
    assert rows == [(2015, "a", "1", "0", "0"), (2015, "b", "2", "3", "4"), (2016, "c", "0", "0", "9")]
