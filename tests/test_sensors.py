import datetime as dt
import math
import random

import numpy as np
import pytest

from keelson.plans import pressure
from keelson.plans import sensors as P
from keelson.operators.temporal import flagged_runs, with_history
from keelson.session import scratch_path
from oracle import assert_same_rows, duckdb_rows

EXACT = [
    ("sensor_psi_alerts", P.EXPECTED_SENSOR_PSI_ALERTS_SQL),
    ("sensor_alert_dispatch", P.EXPECTED_SENSOR_ALERT_DISPATCH_SQL),
    ("sensor_daily_stats", P.EXPECTED_SENSOR_DAILY_STATS_SQL),
    ("sensor_orphan_readings", P.EXPECTED_SENSOR_ORPHAN_READINGS_SQL),
    ("pumps_without_readings", P.EXPECTED_PUMPS_WITHOUT_READINGS_SQL),
    ("sensor_quality_checks", P.EXPECTED_SENSOR_QUALITY_CHECKS_SQL),
    ("sensor_dated_load", P.EXPECTED_SENSOR_DATED_LOAD_SQL),
    ("pump_service_months", P.EXPECTED_PUMP_SERVICE_MONTHS_SQL),
    ("pump_type_index", P.EXPECTED_PUMP_TYPE_INDEX_SQL),
    ("sensor_psi_buckets", P.EXPECTED_SENSOR_PSI_BUCKETS_SQL),
    ("sensor_elementwise", P.EXPECTED_SENSOR_ELEMENTWISE_SQL),
    ("sensor_key_range_scan", P.EXPECTED_SENSOR_KEY_RANGE_SCAN_SQL),
]
PRESSURE = [
    ("sensor_pressure_incidents", pressure.EXPECTED_SENSOR_PRESSURE_INCIDENTS_SQL),
    ("sensor_pressure_anomalies", pressure.EXPECTED_SENSOR_PRESSURE_ANOMALIES_SQL),
    ("sensor_stats_restatement", pressure.EXPECTED_SENSOR_STATS_RESTATEMENT_SQL),
]


@pytest.mark.parametrize("name,sql", EXACT, ids=[n for n, _ in EXACT])
def test_sensor_job_matches_duckdb(spark, sf, odd, name, sql):
    for folder in (sf, odd):
        assert_same_rows(getattr(P, name)(spark, folder), folder, sql)


@pytest.mark.parametrize("name,sql", PRESSURE, ids=[n for n, _ in PRESSURE])
def test_pressure_job_matches_duckdb(spark, sf, odd, name, sql):
    for folder in (sf, odd):
        # Figures that are rounded to six decimals may differ in the last one.
        assert_same_rows(getattr(pressure, name)(spark, folder), folder, sql, digits=5 if "anomalies" in name else 8)


@pytest.mark.parametrize("stretch", [60, 600, 10 ** 6])
def test_runs_go_on_across_stretches(spark, stretch):
    draw = random.Random(stretch)
    flags = [draw.random() < 0.7 for _ in range(200)]
    at = [dt.datetime(2025, 3, 1) + dt.timedelta(seconds=17 * i) for i in range(len(flags))]
    rows = spark.createDataFrame([("p", t, f, float(i)) for i, (t, f) in enumerate(zip(at, flags))], "k string, at timestamp, f boolean, v double")
    expected, start = [], None
    for i, flag in enumerate([*flags, False]):
        if flag and start is None:
            start = i
        if not flag and start is not None:
            expected.append(("p", at[start], at[i - 1], at[i] if i < len(at) else None, i - start, float(start)))
            start = None
    assert sorted(map(tuple, flagged_runs(rows, "k", "at", "f", "v", stretch).collect())) == expected


def test_history_equals_a_comparison_with_all_rows(spark):
    draw = random.Random(3)
    rows = [(key, draw.randrange(2000), 1e6 + draw.randrange(500) / 100) for key in "aab" for _ in range(150)] + [("c", 5, 1.0)]
    start = dt.datetime(2025, 3, 1)
    table = spark.createDataFrame([(k, start + dt.timedelta(seconds=at), v) for k, at, v in rows], "k string, at timestamp, v double")
    found = with_history(table, "k", "at", 300, "v")
    # A frame that moves at both ends would be summed anew for each row.
    plan = found._jdf.queryExecution().executedPlan().toString().lower()
    assert plan.count("specifiedwindowframe") == plan.count("unboundedpreceding") > 0
    expected = []
    for key, at, value in rows:
        before = [v for k, t, v in rows if k == key and at - 300 <= t < at]
        expected.append((key, start + dt.timedelta(seconds=at), value, len(before), round(np.mean(before), 6) if before else -1,
                         round(np.std(before, ddof=1), 6) if len(before) > 1 else -1))
    got = [(*r[:4], *(-1 if x is None else round(x, 6) for x in r[4:])) for r in found.collect()]
    assert len(got) == len(rows)
    for a, b in zip(sorted(got), sorted(expected)):
        assert a[:4] == b[:4] and a[4:] == pytest.approx(b[4:], abs=2e-6)


def test_pumps_that_start_later_have_no_months(spark, tmp_path):
    spark.createDataFrame([("a", "2/20/2025"), ("b", "4/1/2025"), ("c", "")], "resourceid string, dateinservice string").write.parquet(
        str(tmp_path / "pumps.parquet"))
    assert sorted((r.resourceid, r.month_label) for r in P.pump_service_months(spark, str(tmp_path)).collect()) == [("a", "2025-02"), ("a", "2025-03")]


def test_enrich_with_pumps_read_from_csv(spark, odd, tmp_path):
    pumps_csv = str(tmp_path / "pumps")
    spark.read.parquet(f"{odd}/pumps.parquet").write.option("header", "true").option("nullValue", "\\N").csv(pumps_csv)
    got = P.sensor_pump_enrich_from(spark, odd, P.read_pumps_csv(spark, pumps_csv))
    assert_same_rows(got, odd, P.EXPECTED_SENSOR_PUMP_ENRICH_SQL)


def test_backfill_loads_newest_unloaded_run(spark, odd):
    root = scratch_path(spark, "backfill")
    for d in range(1, 11):
        P.load_sensor_day(spark, odd, root, dt.date(2025, 3, d))
    assert_same_rows(P.backfill_sensor_days(spark, odd, root, dt.date(2025, 4, 1)), odd,
                     P.EXPECTED_SENSOR_BACKFILL_SQL)
    # Everything is loaded now, so a second backfill writes nothing.
    assert P.backfill_sensor_days(spark, odd, root, dt.date(2025, 4, 1)).count() == 0


def test_dated_load_rerun_is_idempotent_and_leaves_other_days(spark, sf):
    root = scratch_path(spark, "dated")
    first = P.load_sensor_day(spark, sf, root, dt.date(2025, 3, 14)).count()
    P.load_sensor_day(spark, sf, root, dt.date(2025, 3, 15))
    again = P.load_sensor_day(spark, sf, root, dt.date(2025, 3, 15)).count()
    total = spark.read.parquet(f"{root}/clean").count()
    assert total == first + again


def test_dated_load_of_a_day_that_became_empty_clears_it(spark):
    from keelson.operators.dated import dated_load
    # Made-up rows of two days; the second extract lacks the first day.
    root, day = scratch_path(spark, "emptied"), dt.date(2025, 3, 1)
    rows = spark.createDataFrame([(1, day), (2, dt.date(2025, 3, 2))], "v int, day date")

    def load(raw, of):
        return dated_load(raw, lambda r: r, lambda r: r, f"{root}/clean", f"{root}/raw", of).count()

    assert load(rows, day) == 1 and load(rows, dt.date(2025, 3, 2)) == 1
    assert load(rows.filter("v = 2"), day) == 0
    assert [r.v for r in spark.read.parquet(f"{root}/clean").collect()] == [2]


def test_binary_rowkeys_sort_and_round_trip(spark, odd):
    rows = P.sensor_binary_rowkeys(spark, odd).collect()
    by_key = sorted(rows, key=lambda r: bytes(r.row_key))
    by_value = sorted(rows, key=lambda r: (r.resid, r.reading_ts))
    assert [bytes(r.row_key) for r in by_key] == [bytes(r.row_key) for r in by_value]
    _, expected = duckdb_rows(odd, f"SELECT DISTINCT resid, {P._DUCK_TS} FROM sensor_readings "
                                   f"WHERE resid IS NOT NULL AND {P._DUCK_TS} IS NOT NULL")
    assert sorted((r.resid, r.reading_ts) for r in rows) == sorted(expected)
    for r in rows[:50]:
        key = bytes(r.row_key)
        assert key[:10] == r.resid.encode().ljust(10, b"\0")
        secs = int((r.reading_ts - dt.datetime(1970, 1, 1)).total_seconds())
        assert key[10:] == ((secs + (1 << 63)) % (1 << 64)).to_bytes(8, "big")


def _features(folder):
    _, rows = duckdb_rows(folder, "WITH " + P._DUCK_STORED + " SELECT * FROM stored WHERE " +
                          " AND ".join(f"{m} IS NOT NULL" for m in P.MEASURES))
    return {r[0]: np.array(r[1:], dtype=float) for r in rows}


def _arrays(df, col):
    return {r.row_key: np.array(r[col], dtype=float) for r in df.collect()}


def test_scalers_match_numpy(spark, sf):
    feats = _features(sf)
    x = np.array(list(feats.values()))
    std, lo, hi, amax = x.std(axis=0, ddof=1), x.min(axis=0), x.max(axis=0), np.abs(x).max(axis=0)
    scaled = _arrays(P.sensor_standard_scale(spark, sf), "scaled")
    minmax = _arrays(P.sensor_minmax_scale(spark, sf), "scaled")
    maxabs = _arrays(P.sensor_maxabs_scale(spark, sf), "scaled")
    assert scaled.keys() == minmax.keys() == maxabs.keys() == feats.keys()
    for k, v in feats.items():
        np.testing.assert_allclose(scaled[k], np.where(std > 0, v / np.where(std > 0, std, 1), 0), rtol=1e-9)
        np.testing.assert_allclose(minmax[k], np.where(hi > lo, (v - lo) / np.where(hi > lo, hi - lo, 1), 0.5),
                                   rtol=1e-9, atol=1e-12)
        np.testing.assert_allclose(maxabs[k], np.where(amax > 0, v / np.where(amax > 0, amax, 1), 0), rtol=1e-9)


def test_row_transforms_match_numpy(spark, sf):
    feats = _features(sf)
    n = 6
    dct = np.array([[(math.sqrt(1 / n) if k == 0 else math.sqrt(2 / n)) * math.cos(math.pi / n * (i + 0.5) * k)
                     for i in range(n)] for k in range(n)])
    norm = P.sensor_normalize(spark, sf).collect()
    dcts = _arrays(P.sensor_dct(spark, sf), "dct")
    binary = _arrays(P.sensor_binarize(spark, sf), "binary")
    for r in norm:
        v = feats[r.row_key]
        l1, linf = np.abs(v).sum(), np.abs(v).max()
        np.testing.assert_allclose(r.l1, v / l1 if l1 else v, rtol=1e-9)
        np.testing.assert_allclose(r.linf, v / linf if linf else v, rtol=1e-9)
    for k, v in feats.items():
        np.testing.assert_allclose(dcts[k], dct @ v, rtol=1e-9, atol=1e-9)
        np.testing.assert_array_equal(binary[k], (v > 0.5).astype(float))


def test_pca_matches_numpy_up_to_sign(spark, sf):
    feats = _features(sf)
    x = np.array(list(feats.values()))
    vals, vecs = np.linalg.eigh(np.cov(x, rowvar=False))
    top = vecs[:, np.argsort(vals)[::-1][:3]]
    got = _arrays(P.sensor_pca(spark, sf), "pc")
    signs = None
    for k, v in feats.items():
        want = v @ top
        if signs is None:
            signs = np.sign(got[k]) * np.sign(want)
        np.testing.assert_allclose(got[k], want * signs, rtol=1e-6)


def test_polynomial_has_19_named_monomials(spark, sf):
    feats = _features(sf)
    rows = P.sensor_polynomial(spark, sf).collect()
    names = {r.monomial for r in rows}
    assert len(names) == 19 and {"hz", "hz^2*psi", "disp*psi", "psi^3", "hz*disp*psi"} <= names
    for r in rows[:400]:
        hz, disp, psi = feats[r.row_key][[0, 1, 4]]
        env = {"hz": hz, "disp": disp, "psi": psi}
        expected = 1.0
        for part in r.monomial.split("*"):
            var, _, power = part.partition("^")
            expected *= env[var] ** int(power or 1)
        assert math.isclose(r.value, expected, rel_tol=1e-9)


def test_quantile_bins_within_rank_bands(spark, sf):
    rows = P.sensor_quantile_bins(spark, sf).collect()
    psi = np.sort([r.psi for r in rows])
    n = len(psi)
    slack = 0.001 * n + 1
    for r in rows:
        rank_lo = np.searchsorted(psi, r.psi, "left")
        rank_hi = np.searchsorted(psi, r.psi, "right")
        exact = 0 if rank_hi <= n / 3 - slack else (2 if rank_lo >= 2 * n / 3 + slack else None)
        if exact is not None and not (n / 3 - slack < rank_hi and rank_lo < 2 * n / 3 + slack):
            assert r.bucket == exact, (r, rank_lo, rank_hi)


def test_vector_index_and_feature_slice(spark, sf):
    idx = P.sensor_vector_index(spark, sf).collect()
    assert all(r.categorical == [1, 2] for r in idx)
    assert {r.indexed[1] for r in idx} <= set(range(7)) and {r.indexed[2] for r in idx} <= set(range(5))
    for r in P.sensor_feature_slice(spark, sf).collect():
        assert r.sliced == [r.assembled[0], r.assembled[4], r.assembled[7]]


def test_categories_are_indexed_in_the_order_of_their_values(spark, sf, monkeypatch):
    rows = spark.createDataFrame([(str(i), float(v), float(i), 0.0) for i, v in enumerate([-1, 0, 1, 0, 5, -7] * 2)], "row_key string, hz double, weekday double, psi_bucket double")
    monkeypatch.setattr(P, "feature_rows", lambda spark, folder: rows)
    monkeypatch.setattr(P, "_with_time_features", lambda df: df)
    monkeypatch.setattr(P, "psi_bucket", lambda df, name: df)
    got = {r.row_key: (r.indexed, r.categorical) for r in P.sensor_vector_index(spark, sf).collect()}
    assert got == {str(i): ([v, float(i), 0.0], [0, 2]) for i, v in enumerate([1.0, 2.0, 3.0, 2.0, 4.0, 0.0] * 2)}


def test_chisq_picks_a_feature_with_consistent_values(spark, sf):
    rows = P.sensor_chisq_select(spark, sf).collect()
    assert len({r.selected_feature for r in rows}) == 1
    assert rows[0].selected_feature in P.CHISQ_FEATURES


def test_quality_checks_can_fail_the_run(spark, sf):
    from keelson.operators.quality import QualityCheckError
    with pytest.raises(QualityCheckError) as err:
        P.sensor_quality_checks(spark, sf, fail_on_error=True)
    assert "psi_not_negative" in str(err.value) and "hz_not_null" in str(err.value)
