import datetime as dt
import json
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from keelson.operators.messages import check_event_fields
from keelson.operators.temporal import join_latest, sessions
from keelson.plans import messages, users as P
from oracle import assert_same_rows

MESSAGES = "topic string, part_id int, msg_offset long, msg_key binary, msg_value binary, log_ts timestamp"
EPOCH = dt.datetime(1970, 1, 1)


@pytest.mark.parametrize("name,sql", [
    ("weekly_user_retention", P.EXPECTED_WEEKLY_USER_RETENTION_SQL),
    ("user_log_sessions", P.EXPECTED_USER_LOG_SESSIONS_SQL),
])
def test_user_jobs_match_duckdb(spark, sf, odd, name, sql):
    for folder in (sf, odd):
        assert_same_rows(getattr(P, name)(spark, folder), folder, sql)


def distinct_messages(spark, folder, topic):
    return spark.read.parquet(f"{folder}/messages.parquet").filter(f"topic = '{topic}'").dropDuplicates(["part_id", "msg_offset"]).collect()


def click_times(spark, folder):
    """Plain-Python statement of which clicks have a time, by user."""
    found = defaultdict(list)
    for m in distinct_messages(spark, folder, "user.clicks"):
        try:
            v = json.loads(bytes(m.msg_value))
            if v.get("uid") is None or isinstance(v["click_count"], (bool, str)) or v["click_count"] is None:
                continue
            at = EPOCH + dt.timedelta(milliseconds=int(v["event_time"]))
        except (ValueError, KeyError, TypeError, AttributeError, OverflowError):
            continue
        found[str(v["uid"])].append((at, m.log_ts, m.part_id, m.msg_offset, v.get("os_type")))
    return found


def test_last_clicks_equal_a_plain_search(spark, sf, odd):
    for folder in (sf, odd):
        found = click_times(spark, folder)
        good = {(r.part_id, r.msg_offset): r for r in messages.event_ingest_by_type(spark, folder).collect()}
        expected = []
        for m in distinct_messages(spark, folder, "events"):
            event = good.get((m.part_id, m.msg_offset))
            if event and event.msg_type == "purchase" and m.msg_key is not None:
                user = bytes(m.msg_key).decode()
                last = max((c[:4] + (c[4] or "",) for c in found[user] if c[0] <= event.event_ts), default=None)
                expected.append((m.part_id, m.msg_offset, user, event.event_ts, last and last[0], last and (last[4] or None)))
        got = [tuple(r) for r in P.purchase_last_click(spark, folder).collect()]
        assert sorted(got, key=str) == sorted(expected, key=str) and any(r[4] for r in got)


def test_profiles_add_up(spark, sf, odd):
    for folder in (sf, odd):
        got = {bytes(r.msg_key): r for r in P.user_activity_profile(spark, folder).collect()}
        rows = spark.read.parquet(f"{folder}/messages.parquet").filter("msg_key IS NOT NULL").dropDuplicates(
            ["topic", "part_id", "msg_offset"]).collect()
        seen = defaultdict(list)
        for m in rows:
            seen[bytes(m.msg_key)].append(m.log_ts)
        assert {k: (r.first_seen, r.last_seen, r.active_days, r.n_messages) for k, r in got.items()} == {
            k: (min(t), max(t), len({x.date() for x in t}), len(t)) for k, t in seen.items()}
        last = {r.user_key.encode(): r for r in messages.last_event_per_user(spark, folder).collect()}
        assert all(got[k].last_location == r.location for k, r in last.items() if r.location is not None)
        bought = defaultdict(int)
        for r in P.purchase_last_click(spark, folder).collect():
            bought[r.user_key.encode()] += 1
        assert {k: r.n_purchases for k, r in got.items() if r.n_purchases} == dict(bought)
        views = messages.web_hits_flatten_load(spark, folder).filter("eventtype = 'pageview'").join(
            spark.createDataFrame(rows), ["topic", "part_id", "msg_offset"]).count()
        assert sum(r.n_page_views for r in got.values()) == views


def test_latest_row_before_crosses_stretches_and_counts_ties(spark):
    t = [EPOCH + dt.timedelta(minutes=m) for m in range(0, 600, 30)]
    left = spark.createDataFrame([("a", t[0], 0), ("a", t[2], 1), ("a", t[15], 2), ("b", t[5], 3), (None, t[5], 4), ("a", None, 5)], "k string, at timestamp, n int")
    right = spark.createDataFrame([("a", t[1], 1, "x"), ("a", t[2], 1, "y"), ("a", t[2], 2, None), ("b", t[6], 1, "z"), (None, t[1], 1, "n")],
                                  "k string, at timestamp, o int, v string").withColumn("seen", F.col("at"))
    got = {r.n: (r.seen, r.v) for r in join_latest(left, right, "k", "at", ["o"], ["seen", "v"]).collect()}
    assert got == {0: (None, None), 1: (t[2], None), 2: (t[2], None), 3: (None, None), 4: (None, None), 5: (None, None)}


def test_a_gap_of_exactly_the_limit_continues_a_session(spark):
    day = dt.datetime(2025, 3, 1, 23, 0)
    minutes = [0, 30, 60, 90, 121, 3000]
    rows = spark.createDataFrame([("u", day + dt.timedelta(minutes=m), 1, m == 60) for m in minutes] + [("u", None, 1, True)], "k string, at timestamp, n long, f boolean")
    got = sorted(tuple(r) for r in sessions(rows, "k", "at", 1800, ["n"], ["f"]).collect())
    at = [day + dt.timedelta(minutes=m) for m in minutes]
    assert got == [("u", at[0], at[3], 4, True), ("u", at[4], at[4], 1, False), ("u", at[5], at[5], 1, False)]


def test_fields_of_each_event(spark):
    # Made-up payloads: good, reordered, repeated, nested, broken and doubled ones.
    full = '{"ts": null, "location": {"type": 1}, "name": "", "type": [1]}'
    cases = {
        full: ("ok", [], []), f" \n{full}\t": ("ok", [], []), full + "x": ("error", None, None), full + full: ("error", None, None),
        full + ",true]": ("error", None, None), full + ",1]}": ("error", None, None), f"[{full}]": ("error", None, None),
        '{"Type": 1, "type ": 2, "é": 3, "Type": 4}': ("error", ["type", "name", "location", "ts"], ["Type", "type ", "é"]),
        "{}": ("error", ["type", "name", "location", "ts"], []), '{"ts": 1': ("error", None, None), "": ("error", None, None),
        "null": ("error", None, None), "{'ts': 1}": ("error", None, None),
    }
    values = [(i, v.encode()) for i, v in enumerate(cases)] + [(-1, None), (-2, b'{"ts": "\xff"}')]
    got = {r.i: (r.status, r.missing_fields, r.extra_fields) for r in check_event_fields(spark.createDataFrame(values, "i int, msg_value binary")).collect()}
    assert got == dict(enumerate(cases.values())) | {-1: ("error", None, None), -2: ("error", None, None)}


def test_event_check_has_a_row_for_each_message(spark, sf, odd):
    for folder in (sf, odd):
        rows = messages.event_field_check(spark, folder)
        assert rows.count() == len(distinct_messages(spark, folder, "events"))
        assert {r.status for r in rows.select("status").distinct().collect()} == {"ok", "error"}
