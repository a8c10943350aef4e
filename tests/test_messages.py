import json

import pyarrow.parquet as pq
import pytest

from keelson.plans import messages as P
from oracle import assert_same_rows, duckdb_rows

EXACT = [
    ("last_event_per_user", P.EXPECTED_LAST_EVENT_PER_USER_SQL),
    ("user_event_history", P.EXPECTED_USER_EVENT_HISTORY_SQL),
    ("late_event_report", P.EXPECTED_LATE_EVENT_REPORT_SQL),
    ("daily_active_users", P.EXPECTED_DAILY_ACTIVE_USERS_SQL),
    ("topic_hourly_traffic", P.EXPECTED_TOPIC_HOURLY_TRAFFIC_SQL),
    ("producer_retry_report", P.EXPECTED_PRODUCER_RETRY_REPORT_SQL),
    ("top_songs_per_radio", P.EXPECTED_TOP_SONGS_PER_RADIO_SQL),
    ("radio_play_counts", P.EXPECTED_RADIO_PLAY_COUNTS_SQL),
    ("click_totals", P.EXPECTED_CLICK_TOTALS_SQL),
    ("topic_relay", P.EXPECTED_TOPIC_RELAY_SQL),
    ("message_word_count", P.EXPECTED_MESSAGE_WORD_COUNT_SQL),
    ("user_log_upsert", P.EXPECTED_USER_LOG_UPSERT_SQL),
]


@pytest.mark.parametrize("name,sql", EXACT, ids=[n for n, _ in EXACT])
def test_report_matches_duckdb(spark, sf, odd, name, sql):
    for folder in (sf, odd):
        assert_same_rows(getattr(P, name)(spark, folder), folder, sql)


def test_ingest_splits_every_event_into_good_or_dead_letter(spark, odd):
    ingest = P.EventIngest(spark, P.scratch_path(spark, "t")).run(f"{odd}/messages.parquet")
    good, bad = ingest.good(), ingest.rejects()
    assert_same_rows(good, odd, P.EXPECTED_EVENT_INGEST_BY_TYPE_SQL)
    assert_same_rows(bad.drop("reason"), odd, P.EXPECTED_EVENT_DEAD_LETTER_POSITIONS_SQL)
    assert bad.filter("reason IS NULL").count() == 0
    # Every distinct events position is in exactly one output.
    _, n = duckdb_rows(odd, "SELECT count(*) FROM (SELECT DISTINCT topic, part_id, msg_offset "
                            "FROM messages WHERE topic = 'events')")
    assert good.count() + bad.count() == n[0][0]


def test_only_single_json_objects_are_events(spark):
    from keelson.operators.messages import TRANSFORMATION_ERROR, parse_events
    # Made-up payloads, some of them broken on purpose.
    ts = '"ts": "2025-03-01 10:00:00"'
    payloads = {
        '{"type": "login", "name": 7, %s}\n' % ts: (None, "7"),
        '{"name": "a", "name": "b", %s}' % ts: (None, "b"),
        '{%s} {%s}' % (ts, ts): (TRANSFORMATION_ERROR, None),
        '{%s}, {%s}' % (ts, ts): (TRANSFORMATION_ERROR, None),
        '{%s} x' % ts: (TRANSFORMATION_ERROR, None),
        '{%s' % ts: (TRANSFORMATION_ERROR, None),
        '[{%s}]' % ts: (TRANSFORMATION_ERROR, None),
        '"{}"': (TRANSFORMATION_ERROR, None),
        "": (TRANSFORMATION_ERROR, None),
        "{}": ("PARTITION_TIMESTAMP_ERROR", None),
        '{"ts": 20250301}': ("PARTITION_TIMESTAMP_ERROR", None),
    }
    msgs = spark.createDataFrame([(p.encode(),) for p in payloads], "msg_value binary")
    for row in parse_events(msgs).collect():
        error, name = payloads[bytes(row.msg_value).decode()]
        assert row.error_type == error, row
        assert error or row.name == name


def test_payloads_stay_out_of_the_report_shuffles(spark, sf):
    for report in (P.topic_hourly_traffic, P.producer_retry_report):
        plan = report(spark, sf)._jdf.queryExecution().optimizedPlan().toString()
        first_aggregate = plan.rindex("Aggregate [")
        assert "msg_value" not in plan[:first_aggregate] + plan[first_aggregate:].split("\n")[0]


def test_json_export_round_trips_event_fields(spark, sf):
    out = P.event_json_export(spark, sf)
    good = P.event_ingest_by_type(spark, sf)
    joined = out.join(good, (out.part_id == good.part_id) & (out.source_offset == good.msg_offset))
    assert joined.count() == good.count() == out.count()
    for row in joined.select("out_value", "msg_type", "name", "location", "event_ts").collect():
        payload = json.loads(row.out_value)
        assert set(payload) == {"msg_type", "name", "location", "event_ts"}
        assert payload["msg_type"] == row.msg_type and payload["name"] == row.name
        assert payload["event_ts"] == row.event_ts.strftime("%Y-%m-%d %H:%M:%S")


def test_approximate_daily_users_within_bounds(spark, sf):
    approx = {(r.topic, r.day): r.n_users_approx for r in P.daily_active_users_approx(spark, sf).collect()}
    exact = {(r.topic, r.day): r.n_users for r in P.daily_active_users(spark, sf).collect()}
    assert approx.keys() == exact.keys()
    for key, n in exact.items():
        bound = 0.05 if n <= 100 else 0.15
        assert abs(approx[key] - n) <= bound * n + 1e-9, (key, n, approx[key])


def _flatten_expected(value: bytes):
    """A plain-Python statement of the web-hit flattening rules."""
    try:
        obj = json.loads(value)
    except (TypeError, ValueError):
        obj = {}
    if not isinstance(obj, dict):
        obj = {}
    page = obj.get("Page") if isinstance(obj.get("Page"), dict) else {}

    def text(v):
        return "" if v is None else (v if isinstance(v, str) else json.dumps(v))

    ts, uts = text(obj.get("Timestamp")), text(obj.get("User_Timestamp"))
    stamp = ts if len(ts) > 10 else (uts if len(uts) > 10 else "")
    domain = obj.get("Domain")
    return (text(obj.get("UserId")), text(obj.get("EventType")), text(page.get("Url")),
            text(page.get("Title")), ts, uts, domain, stamp[:8], stamp[8:10])


def test_web_hits_flatten_matches_plain_python(spark, odd):
    table = pq.read_table(f"{odd}/messages.parquet").to_pylist()
    expected = {}
    for r in table:
        if r["topic"] == "web.hits":
            expected[(r["part_id"], r["msg_offset"])] = _flatten_expected(r["msg_value"])
    got = P.web_hits_flatten_load(spark, odd).collect()
    assert len(got) == len(expected)
    for r in got:
        e = expected[(r.part_id, r.msg_offset)]
        domain = json.loads(r.domain) if r.domain else None
        assert (r.userid, r.eventtype, r.page_url, r.page_title, r.timestamp, r.user_timestamp) == e[:6]
        assert domain == e[6]
        assert (r.date_id, r.hour) == e[7:]


def test_click_batch_sums_add_up_to_totals(spark, sf):
    sums = P.click_batch_sums(spark, sf)
    totals = {r.uid: r.total_clicks for r in P.click_totals(spark, sf).collect()}
    per_user = {}
    for r in sums.collect():
        per_user[r.uid] = per_user.get(r.uid, 0.0) + r.batch_clicks
    assert per_user.keys() == totals.keys()
    assert all(abs(per_user[k] - totals[k]) < 1e-9 for k in totals)
