"""Jobs about what users do, over all topics of the message log.

Each log position counts once, while a producer retry is a message of its own.
Users are message keys. All jobs are plain batch jobs over the log, so the order
in which messages arrived does not matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.operators import messages as M
from keelson.operators.temporal import join_latest, sessions
from keelson.plans.messages import CLICK_FIELDS, valid_clicks
from keelson.session import scratch_path
from keelson.sources.tables import Tables

#: Milliseconds since 1970 of the years 1 to 9999, which timestamps can hold.
FIRST_MILLIS, LAST_MILLIS = -62_135_596_800_000, 253_402_300_799_999


def timed_clicks(msgs: DataFrame) -> DataFrame:
    """Valid clicks with the instant ``clicked_at``, where the message holds whole epoch milliseconds."""
    clicks = valid_clicks(msgs, {"event_time": "variant", "os_type": "string"})
    number = F.when(M.is_json_number(F.col("event_time")), F.try_variant_get("event_time", "$", "decimal(38, 9)"))
    text = F.try_variant_get("event_time", "$", "string")
    whole = F.when(text.rlike(r"^-?[0-9]+\z"), text.try_cast("decimal(38, 9)"))
    millis = F.coalesce(number, whole)
    fits = (millis == F.floor(millis)) & millis.between(FIRST_MILLIS, LAST_MILLIS)
    return clicks.withColumn("clicked_at", F.when(fits, F.timestamp_millis(millis.try_cast("bigint")))).filter("clicked_at IS NOT NULL")


def purchase_last_click(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each purchase with the time and system of the same user's latest click before it."""
    msgs = Tables(spark, data_dir)["messages"]
    purchases = M.good_events(M.ingest_events(msgs)).filter((F.col("msg_type") == "purchase") & F.col("msg_key").isNotNull()).select(
        "part_id", "msg_offset", F.col("msg_key").cast("string").alias("user_key"), "event_ts", F.col("event_ts").alias("at"))
    clicks = timed_clicks(M.distinct_positions(M.of_topic(msgs, "user.clicks"))).select(
        F.col("uid").alias("user_key"), F.col("clicked_at").alias("at"), "log_ts", "part_id", "msg_offset", "clicked_at", "os_type")
    return join_latest(purchases, clicks, "user_key", "at", ["log_ts", "part_id", "msg_offset"], ["clicked_at", "os_type"]).drop("at")


def user_log_sessions(spark: SparkSession, data_dir: str, gap_seconds: int = 1800) -> DataFrame:
    """Each user's activity in sessions, and whether a session reached checkout.

    A session ends where nothing follows for more than ``gap_seconds``.
    """
    lines = M.parse_user_log(M.distinct_positions(M.of_topic(Tables(spark, data_dir)["messages"], "user.log"))).filter("valid")
    stored = M.latest_log_lines(lines).select(
        "user_id", "time", F.lit(1).cast("bigint").alias("n_events"), (F.col("event") == "checkout event").alias("checked_out"))
    return sessions(stored, "user_id", "time", gap_seconds, ["n_events"], ["checked_out"]).select(
        "user_id", F.col("start").alias("session_start"), F.col("end").alias("session_end"), "n_events", "checked_out")


def user_activity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per user: when they were active and what they did, stored keyed by user.

    Payloads are read before the shuffle that finds repeated positions, so only
    the few values that count travel through it.
    """
    msgs = Tables(spark, data_dir)["messages"].filter(F.col("msg_key").isNotNull())
    base = [*M.POSITION, "msg_key", "log_ts"]
    events = M.parse_events(M.of_topic(msgs, "events"))
    good = F.col("error_type").isNull()
    parts = [
        msgs.filter(~F.col("topic").isin("events", "user.clicks", "web.hits")).select(*base),
        events.select(*base, (good & (F.col("msg_type") == "purchase")).cast("bigint").alias("purchases"),
                      F.when(good & F.col("location").isNotNull(), F.struct("event_ts", "log_ts", "part_id", "msg_offset", "location")).alias("place")),
        M.parse_json_fields(M.of_topic(msgs, "user.clicks"), CLICK_FIELDS).select(
            *base, F.when(F.col("uid").isNotNull() & M.is_json_number(F.col("click_count")), F.col("click_count").cast("double")).alias("clicks")),
        M.flatten_web_hits(M.of_topic(msgs, "web.hits")).select(*base, (F.col("eventtype") == "pageview").cast("bigint").alias("views")),
    ]
    rows = parts[1]
    for part in (parts[0], *parts[2:]):
        rows = rows.unionByName(part, allowMissingColumns=True)
    out = scratch_path(spark, "user_activity_profile")
    M.distinct_positions(rows).groupBy("msg_key").agg(
        F.min("log_ts").alias("first_seen"), F.max("log_ts").alias("last_seen"),
        F.count_distinct(F.to_date("log_ts")).alias("active_days"), F.count(F.lit(1)).alias("n_messages"),
        F.coalesce(F.sum("purchases"), F.lit(0)).alias("n_purchases"), F.coalesce(F.sum("clicks"), F.lit(0.0)).alias("total_clicks"),
        F.coalesce(F.sum("views"), F.lit(0)).alias("n_page_views"), F.max("place")["location"].alias("last_location"),
    ).write.parquet(out)
    return spark.read.parquet(out)


def weekly_user_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """For the users who first appeared in each week, how many were active in every later one."""
    weeks = Tables(spark, data_dir)["messages"].filter(F.col("msg_key").isNotNull()).select(
        "msg_key", F.to_date(F.date_trunc("week", "log_ts")).alias("week")).distinct()
    # A user has one row per week, so the list of weeks stays short.
    users = weeks.groupBy("msg_key").agg(F.collect_list("week").alias("weeks"))
    out = scratch_path(spark, "weekly_user_retention")
    users.select(F.array_min("weeks").alias("cohort_week"), F.explode("weeks").alias("week")).groupBy("cohort_week", "week").agg(
        F.count(F.lit(1)).alias("n_active")).write.parquet(out)
    active = spark.read.parquet(out)
    cohorts = active.filter("cohort_week = week").select("cohort_week", F.col("n_active").alias("cohort_size"))
    last = active.agg(F.max("week").alias("last")).first()["last"]
    grid = cohorts.select("*", F.explode(F.sequence("cohort_week", F.lit(last), F.expr("INTERVAL 7 DAYS"))).alias("week"))
    return grid.join(active, ["cohort_week", "week"], "left").select(
        "cohort_week", "week", "cohort_size", F.coalesce("n_active", F.lit(0)).alias("n_active"),
        (F.coalesce("n_active", F.lit(0)) / F.col("cohort_size")).alias("share"))


# --------------------------------------------------------------------------
# DuckDB statements of the same results, used by the tests.
# --------------------------------------------------------------------------

_DISTINCT_MESSAGES = "SELECT DISTINCT ON (topic, part_id, msg_offset) * FROM messages"

EXPECTED_WEEKLY_USER_RETENTION_SQL = """
WITH w AS (SELECT DISTINCT msg_key, CAST(date_trunc('week', log_ts) AS DATE) AS week FROM messages WHERE msg_key IS NOT NULL),
c AS (SELECT msg_key, min(week) AS cohort_week FROM w GROUP BY 1),
s AS (SELECT cohort_week, count(*) AS cohort_size FROM c GROUP BY 1),
g AS (SELECT *, CAST(unnest(generate_series(cohort_week, (SELECT max(week) FROM w), INTERVAL 7 DAY)) AS DATE) AS week FROM s),
a AS (SELECT cohort_week, week, count(*) AS n_active FROM w JOIN c USING (msg_key) GROUP BY ALL)
SELECT cohort_week, week, cohort_size, coalesce(n_active, 0) AS n_active, coalesce(n_active, 0) / cohort_size AS share
FROM g LEFT JOIN a USING (cohort_week, week)
"""

EXPECTED_USER_LOG_SESSIONS_SQL = f"""
WITH d AS ({_DISTINCT_MESSAGES} WHERE topic = 'user.log'),
s AS (SELECT *, string_split(decode(msg_value), ';') AS f FROM d),
p AS (SELECT trim(f[1]) AS user_id, coalesce(try_strptime(trim(f[2]), '%Y-%m-%d %H:%M:%S'),
                                             try_strptime(trim(f[2]), '%Y-%m-%dT%H:%M:%S')) AS time,
             trim(f[3]) AS event, log_ts, part_id, msg_offset FROM s WHERE len(f) = 3),
u AS (SELECT user_id, time, arg_max(event, (log_ts, part_id, msg_offset)) AS event FROM p WHERE time IS NOT NULL GROUP BY ALL),
n AS (SELECT *, coalesce(time - lag(time) OVER (PARTITION BY user_id ORDER BY time) > INTERVAL 30 MINUTE, true) AS new FROM u),
g AS (SELECT *, sum(new::INT) OVER (PARTITION BY user_id ORDER BY time) AS session FROM n)
SELECT user_id, min(time) AS session_start, max(time) AS session_end, count(*) AS n_events, bool_or(event = 'checkout') AS checked_out
FROM g GROUP BY user_id, session
"""
