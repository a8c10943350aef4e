"""Jobs over the message log: ingest, publish, keyed upserts and traffic reports.

Streaming jobs read the log with the file source (one micro-batch per file
group), drop re-delivered positions, and write each batch into its own
folder, so a replayed batch replaces its earlier attempt. Their functions run
the stream to completion and return what the sink holds. Reports over the log
are plain batch aggregations.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.operators import messages as M
from keelson.operators.relational import (
    cluster_for_partitioned_write, latest_by_key, sorted_list_from_counts, top_k_per_group,
)
from keelson.session import scratch_path
from keelson.sources.tables import Tables
from keelson.streaming.incremental import OffsetLog, run_increment
from keelson.streaming.runner import BatchFolders, run_available
from keelson.streaming.sources import dedupe_positions, message_stream


def _messages(spark: SparkSession, data_dir: str) -> tuple[Tables, DataFrame]:
    tables = Tables(spark, data_dir)
    return tables, tables["messages"]


# --------------------------------------------------------------------------
# Event ingestion: typed events filed by type and hour, rejects kept aside.
# --------------------------------------------------------------------------

class EventIngest:
    """Stream the events topic into Parquet folders ``<type>/<yyyy>/<MM>/<dd>/<HH>``.

    Good events are written partitioned by type and event hour, so late events
    land in the folder of their event time; rejects go to an errors folder with
    their bytes, error type and cause. The checkpoint commits a batch's offsets
    only after both writes finished.
    """

    def __init__(self, spark: SparkSession, out_dir: str):
        self.spark = spark
        self.out_dir = out_dir
        self.data = BatchFolders(os.path.join(out_dir, "data"))
        self.errors = BatchFolders(os.path.join(out_dir, "errors"))
        self.checkpoint = os.path.join(out_dir, "_checkpoint")

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        parsed = M.parse_events(batch).persist()
        good = M.good_events(parsed).select(
            *M.GOOD_EVENT_COLUMNS, "msg_key", "log_ts",
            F.date_format("event_ts", "yyyy").alias("event_year"),
            F.date_format("event_ts", "MM").alias("event_month"),
            F.date_format("event_ts", "dd").alias("event_day"),
            F.date_format("event_ts", "HH").alias("event_hour"),
            F.col("msg_type").alias("type_folder"))
        folders = ("type_folder", "event_year", "event_month", "event_day", "event_hour")
        self.data.write(cluster_for_partitioned_write(good, folders), batch_id, partition_by=folders)
        self.errors.write(M.dead_letters(parsed), batch_id)
        parsed.unpersist()

    def run(self, messages_path: str, topic: str = "events") -> "EventIngest":
        stream = dedupe_positions(message_stream(self.spark, messages_path, topics=[topic]))
        run_available(stream, self.checkpoint, self.write_batch)
        return self

    def good(self) -> DataFrame:
        return self.data.read(self.spark).select(*M.GOOD_EVENT_COLUMNS)

    def rejects(self) -> DataFrame:
        return self.errors.read(self.spark).select(*M.DEAD_LETTER_COLUMNS)


class IncrementalEventIngest:
    """Event ingestion as repeated runs, each resuming after the last committed offsets.

    Every run writes its typed events and rejects like ``EventIngest`` (one
    output folder per run) and then commits its offsets per partition.
    """

    def __init__(self, spark: SparkSession, out_dir: str, topic: str = "events"):
        self.spark = spark
        self.topic = topic
        self.ingest = EventIngest(spark, out_dir)
        self.offsets = OffsetLog(spark, os.path.join(out_dir, "_offsets"))

    def run(self, log: DataFrame) -> int:
        def write(batch: DataFrame, run_id: int) -> None:
            self.ingest.write_batch(M.distinct_positions(batch), run_id)
        return run_increment(self.spark, log, self.offsets, [self.topic], write)

    def good(self) -> DataFrame:
        return self.ingest.good()

    def rejects(self) -> DataFrame:
        return self.ingest.rejects()


def event_ingest_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed events of the events topic, as filed under their type and hour folders."""
    tables = Tables(spark, data_dir)
    return EventIngest(spark, scratch_path(spark, "event_ingest")).run(tables.path("messages")).good()


def event_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every events message that the ingest rejects, with bytes, error type and cause."""
    tables = Tables(spark, data_dir)
    errors = BatchFolders(scratch_path(spark, "event_dead_letters"))
    stream = dedupe_positions(message_stream(spark, tables.path("messages"), topics=["events"]))
    run_available(M.dead_letters(M.parse_events(stream)), os.path.join(errors.path, "_checkpoint"), errors.write)
    return errors.read(spark).select(*M.DEAD_LETTER_COLUMNS)


def event_field_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which fields each event lacks, and which it has beside the expected ones.

    Events with exactly the expected fields and those that fail, with the
    reason, are written to folders of their own.
    """
    checked = M.check_event_fields(M.distinct_positions(M.of_topic(Tables(spark, data_dir)["messages"], "events")))
    out = scratch_path(spark, "event_field_check")
    checked.select("part_id", "msg_offset", "msg_value", "status", "missing_fields", "extra_fields", "reason").write.partitionBy(
        "status").parquet(out)
    return spark.read.parquet(out).select("part_id", "msg_offset", "status", "missing_fields", "extra_fields")


def event_json_export(spark: SparkSession, data_dir: str, console: bool = False) -> DataFrame:
    """Publish each good event as a JSON message keyed by its user.

    The outbound topic is a message table folder; ``console=True`` also
    prints each batch for debugging.
    """
    tables = Tables(spark, data_dir)
    out = BatchFolders(scratch_path(spark, "event_json_export"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        good = M.good_events(M.parse_events(batch))
        rows = good.select("topic", "part_id", F.col("msg_offset").alias("source_offset"),
                           F.col("msg_key").alias("out_key"), M.event_json(good).alias("out_value"))
        if console:
            rows.show(truncate=False)
        out.write(rows, batch_id)

    stream = dedupe_positions(message_stream(spark, tables.path("messages"), topics=["events"]))
    run_available(stream, os.path.join(out.path, "_checkpoint"), publish)
    return out.read(spark).select("topic", "part_id", "source_offset", "out_key", "out_value")


def last_event_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's most recent good event by event time (ties: log time, partition, offset)."""
    _, msgs = _messages(spark, data_dir)
    good = M.good_events(M.ingest_events(msgs)).filter(F.col("msg_key").isNotNull())
    good = good.withColumn("user_key", F.col("msg_key").cast("string"))
    return latest_by_key(good, ["user_key"], ["event_ts", "log_ts", "part_id", "msg_offset"],
                         ["msg_type", "name", "location", "event_ts"])


def user_event_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """All event types of each user, repeats kept, sorted, with the list length."""
    _, msgs = _messages(spark, data_dir)
    good = M.good_events(M.ingest_events(msgs)).filter(F.col("msg_key").isNotNull())
    good = good.select(F.col("msg_key").cast("string").alias("user_key"), "msg_type")
    return sorted_list_from_counts(good, ["user_key"], "msg_type", "msg_types", "n")


def late_event_report(spark: SparkSession, data_dir: str, threshold_seconds: int = 3600) -> DataFrame:
    """Per type and event day, events logged more than the threshold after they happened."""
    _, msgs = _messages(spark, data_dir)
    good = M.good_events(M.ingest_events(msgs))
    lag_us = F.unix_micros("log_ts") - F.unix_micros("event_ts")
    late = good.select("msg_type", F.to_date("event_ts").alias("event_day"), lag_us.alias("lag_us")) \
        .filter(F.col("lag_us") > threshold_seconds * 1_000_000)
    return late.groupBy("msg_type", "event_day").agg(
        F.count(F.lit(1)).alias("n_late"),
        F.floor(F.max("lag_us") / 1_000_000).cast("bigint").alias("max_lag_seconds"))


# --------------------------------------------------------------------------
# Reports over the whole log.
# --------------------------------------------------------------------------

def daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct keys and distinct messages per topic and UTC day of log time."""
    _, msgs = _messages(spark, data_dir)
    keyed = msgs.filter(F.col("msg_key").isNotNull()).select(
        "topic", F.to_date("log_ts").alias("day"), "msg_key", "part_id", "msg_offset")
    return keyed.groupBy("topic", "day").agg(
        F.count_distinct("msg_key").alias("n_users"),
        F.count_distinct("part_id", "msg_offset").alias("n_messages"))


def daily_active_users_approx(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Distinct keys per topic and day from a HyperLogLog++ sketch (relative error ``rsd``).

    Sketches have a fixed size per group however many keys it has.
    """
    _, msgs = _messages(spark, data_dir)
    return msgs.filter(F.col("msg_key").isNotNull()).groupBy("topic", F.to_date("log_ts").alias("day")).agg(
        F.approx_count_distinct("msg_key", rsd).cast("bigint").alias("n_users_approx"))


def topic_hourly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages, payload bytes and keyless messages per topic and log hour."""
    _, msgs = _messages(spark, data_dir)
    # Payloads are measured before the shuffle that finds repeated positions.
    distinct = M.distinct_positions(msgs.select(
        *M.POSITION, F.date_trunc("hour", "log_ts").alias("hour"), F.length("msg_value").alias("n_bytes"),
        F.col("msg_key").isNull().alias("no_key")))
    return distinct.groupBy("topic", "hour").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.coalesce(F.sum("n_bytes"), F.lit(0)).cast("bigint").alias("value_bytes"),
        F.count_if("no_key").alias("n_null_keys"))


def producer_retry_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Same topic, key and value written at several offsets: producer retries.

    Values are hashed before the first shuffle, so payloads of several KB never
    travel through one.
    """
    _, msgs = _messages(spark, data_dir)
    distinct = M.distinct_positions(msgs.select(
        *M.POSITION, "msg_key", F.sha2("msg_value", 256).alias("value_sha256")))
    return (distinct.groupBy("topic", "msg_key", "value_sha256")
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.min("msg_offset").alias("first_offset"),
                 F.max("msg_offset").alias("last_offset"))
            .filter(F.col("copies") > 1))


RADIO_FIELDS = {"radio": "string", "artist": "string", "title": "string"}


def radio_plays(msgs: DataFrame) -> DataFrame:
    plays = M.parse_json_fields(M.of_topic(msgs, "radio.plays"), RADIO_FIELDS)
    return plays.filter("json_ok")


def top_songs_per_radio(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The k most played titles per station; ties by artist, then title."""
    _, msgs = _messages(spark, data_dir)
    counts = radio_plays(M.distinct_positions(msgs)).groupBy("radio", "artist", "title") \
        .agg(F.count(F.lit(1)).alias("n"))
    ranked = top_k_per_group(counts, ["radio"], [F.desc("n"), F.asc("artist"), F.asc("title")], k)
    return ranked.select("radio", F.col("rank").cast("int"), "artist", "title", "n")


# --------------------------------------------------------------------------
# Streaming jobs with keyed outputs.
# --------------------------------------------------------------------------

def radio_artist_counts(plays: DataFrame, artist: str) -> DataFrame:
    """Plays of one artist per station, artist and title: the same query for batch and stream."""
    return plays.filter(F.col("artist") == artist).groupBy("radio", "artist", "title") \
        .agg(F.count(F.lit(1)).alias("n"))


def radio_play_counts(spark: SparkSession, data_dir: str, artist: str = "The Quiet Lanterns") -> DataFrame:
    """Running play counts of one artist, upserted per batch and published as JSON."""
    tables = Tables(spark, data_dir)
    root = scratch_path(spark, "radio_play_counts")
    table = BatchFolders(os.path.join(root, "counts"))
    topic = BatchFolders(os.path.join(root, "published"))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        table.write(batch, batch_id)
        topic.write(batch.select(F.to_json(F.struct("radio", "artist", "title", "n")).alias("msg_value")),
                    batch_id)
        batch.unpersist()

    stream = dedupe_positions(message_stream(spark, tables.path("messages"), topics=["radio.plays"]))
    counts = radio_artist_counts(radio_plays(stream), artist)
    run_available(counts, os.path.join(root, "_checkpoint"), upsert, output_mode="update")
    return latest_by_key(table.read(spark), ["radio", "artist", "title"], ["batch_id"], ["n"])


CLICK_FIELDS = {"uid": "string", "click_count": "variant"}


def valid_clicks(msgs: DataFrame, further: dict[str, str] | None = None) -> DataFrame:
    """Valid click messages: JSON with a uid and a numeric click_count, and ``further`` typed fields."""
    further = further or {}
    parsed = M.parse_json_fields(msgs, CLICK_FIELDS | further)
    count = F.when(M.is_json_number(F.col("click_count")),
                   F.col("click_count").cast("double")).alias("click_count")
    return parsed.select(*msgs.columns, "uid", count, *further) \
        .filter(F.col("uid").isNotNull() & F.col("click_count").isNotNull())


def click_totals(spark: SparkSession, data_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Durable per-user click totals, written as absolute values each batch."""
    tables = Tables(spark, data_dir)
    root = scratch_path(spark, "click_totals")
    table = BatchFolders(os.path.join(root, "totals"))
    stream = dedupe_positions(message_stream(spark, tables.path("messages"), topics=["user.clicks"],
                                             max_files_per_trigger=files_per_batch))
    totals = valid_clicks(stream).groupBy("uid").agg(F.sum("click_count").alias("total_clicks"))
    run_available(totals, os.path.join(root, "_checkpoint"),
                  lambda batch, batch_id: table.write(batch, batch_id), output_mode="update")
    return latest_by_key(table.read(spark), ["uid"], ["batch_id"], ["total_clicks"])


def click_batch_sums(spark: SparkSession, data_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Click counts summed per user within each micro-batch, not cumulatively."""
    tables = Tables(spark, data_dir)
    root = scratch_path(spark, "click_batch_sums")
    table = BatchFolders(os.path.join(root, "sums"))

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        sums = valid_clicks(batch).groupBy("uid").agg(F.sum("click_count").alias("batch_clicks"))
        table.write(sums, batch_id)

    stream = dedupe_positions(message_stream(spark, tables.path("messages"), topics=["user.clicks"],
                                             max_files_per_trigger=files_per_batch))
    run_available(stream, os.path.join(root, "_checkpoint"), per_batch)
    return table.read(spark).select(F.col("batch_id").cast("bigint"), "uid", "batch_clicks")


def topic_relay(spark: SparkSession, data_dir: str, prefix: str = "user.",
                target: str = "user.all") -> DataFrame:
    """Forward the values of every topic starting with ``prefix`` to one topic, keys dropped."""
    tables = Tables(spark, data_dir)
    out = BatchFolders(scratch_path(spark, "topic_relay"))
    stream = message_stream(spark, tables.path("messages"))
    stream = dedupe_positions(stream.filter(F.col("topic").startswith(prefix)))
    relayed = stream.select(F.lit(target).alias("topic"), F.lit(None).cast("binary").alias("msg_key"),
                            "msg_value")
    run_available(relayed, os.path.join(out.path, "_checkpoint"),
                  lambda batch, batch_id: out.write(batch, batch_id))
    return out.read(spark).select("msg_value")


def message_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts of the user activity lines: per-batch counts, summed over batches."""
    tables = Tables(spark, data_dir)
    out = BatchFolders(scratch_path(spark, "message_word_count"))

    def count_batch(batch: DataFrame, batch_id: int) -> None:
        words = batch.select(F.explode(F.split(M.value_text(), " ")).alias("word")).filter("word != ''")
        out.write(words.groupBy("word").agg(F.count(F.lit(1)).alias("n")), batch_id)

    stream = dedupe_positions(message_stream(spark, tables.path("messages"), topics=["user.log"]))
    run_available(stream, os.path.join(out.path, "_checkpoint"), count_batch)
    return out.read(spark).groupBy("word").agg(F.sum("n").cast("bigint").alias("n"))


def user_log_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert parsed activity lines on (user, time); malformed lines go to rejects.

    The store keeps each batch's rows with their log position; the current
    row per key is the one with the greatest (log_ts, part_id, msg_offset).
    """
    tables = Tables(spark, data_dir)
    root = scratch_path(spark, "user_log_upsert")
    store = BatchFolders(os.path.join(root, "store"))
    rejects = BatchFolders(os.path.join(root, "rejects"))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        parsed = M.parse_user_log(batch).persist()
        store.write(parsed.filter("valid").select(
            "user_id", "time", "event",
            "log_ts", "part_id", "msg_offset"), batch_id)
        rejects.write(parsed.filter(~F.col("valid")).select(
            *M.POSITION, "msg_value", F.col("reject_reason").alias("reason")), batch_id)
        parsed.unpersist()

    stream = dedupe_positions(message_stream(spark, tables.path("messages"), topics=["user.log"]))
    run_available(stream, os.path.join(root, "_checkpoint"), upsert)
    return M.latest_log_lines(store.read(spark))


def web_hits_flatten_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten web-hit JSON into fixed columns and load each message exactly once.

    Each batch is written into its own folder keyed by batch id, which the
    checkpoint commits after the write: a restarted query rewrites an
    unfinished batch in place and never adds its rows twice.
    """
    tables = Tables(spark, data_dir)
    out = BatchFolders(scratch_path(spark, "web_hits_flatten_load"))
    stream = dedupe_positions(message_stream(spark, tables.path("messages"), topics=["web.hits"]))
    flat = M.flatten_web_hits(stream).select(*M.POSITION, *M.WEB_HIT_COLUMNS)
    run_available(flat, os.path.join(out.path, "_checkpoint"),
                  lambda batch, batch_id: out.write(batch, batch_id))
    return out.read(spark).select(*M.POSITION, *M.WEB_HIT_COLUMNS)


# --------------------------------------------------------------------------
# DuckDB statements of the same results, used by the tests.
# --------------------------------------------------------------------------

_DISTINCT_MESSAGES = "SELECT DISTINCT ON (topic, part_id, msg_offset) * FROM messages"

_DUCKDB_EVENTS = f"""
WITH d AS ({_DISTINCT_MESSAGES} WHERE topic = 'events'),
j AS (SELECT *, decode(msg_value) AS v FROM d),
p AS (
  SELECT *, CASE WHEN json_extract_string(v, '$.type') IN ('login', 'purchase', 'search', 'logout', 'view')
                 THEN json_extract_string(v, '$.type') ELSE 'Default' END AS msg_type,
         json_extract_string(v, '$.name') AS name, json_extract_string(v, '$.location') AS location,
         CASE WHEN json_type(v, '$.ts') = 'VARCHAR'
              THEN try_strptime(json_extract_string(v, '$.ts'), '%Y-%m-%d %H:%M:%S') END AS event_ts
  FROM j WHERE coalesce(json_valid(v), false) AND json_type(v) = 'OBJECT'),
good AS (SELECT * FROM p WHERE event_ts IS NOT NULL)
"""

EXPECTED_EVENT_INGEST_BY_TYPE_SQL = _DUCKDB_EVENTS + """
SELECT topic, part_id, msg_offset, msg_type, name, location, event_ts,
       msg_type || '/' || strftime(event_ts, '%Y/%m/%d/%H') AS folder FROM good
"""

EXPECTED_EVENT_DEAD_LETTER_POSITIONS_SQL = _DUCKDB_EVENTS + """
SELECT topic, part_id, msg_offset, msg_value,
       CASE WHEN msg_offset IN (SELECT msg_offset FROM p) THEN 'PARTITION_TIMESTAMP_ERROR'
            ELSE 'TRANSFORMATION_ERROR' END AS error_type
FROM j WHERE msg_offset NOT IN (SELECT msg_offset FROM good)
"""

EXPECTED_LAST_EVENT_PER_USER_SQL = _DUCKDB_EVENTS + """
SELECT decode(msg_key) AS user_key,
       arg_max(msg_type, (event_ts, log_ts, part_id, msg_offset)) AS msg_type,
       arg_max(name, (event_ts, log_ts, part_id, msg_offset)) AS name,
       arg_max(location, (event_ts, log_ts, part_id, msg_offset)) AS location,
       max(event_ts) AS event_ts
FROM good WHERE msg_key IS NOT NULL GROUP BY msg_key
"""

EXPECTED_USER_EVENT_HISTORY_SQL = _DUCKDB_EVENTS + """
SELECT decode(msg_key) AS user_key, list_sort(list(msg_type)) AS msg_types, count(*) AS n
FROM good WHERE msg_key IS NOT NULL GROUP BY msg_key
"""

EXPECTED_LATE_EVENT_REPORT_SQL = _DUCKDB_EVENTS + """
SELECT msg_type, CAST(event_ts AS DATE) AS event_day, count(*) AS n_late,
       CAST(floor(max(epoch_us(log_ts) - epoch_us(event_ts::TIMESTAMPTZ)) / 1000000) AS BIGINT) AS max_lag_seconds
FROM good WHERE epoch_us(log_ts) - epoch_us(event_ts::TIMESTAMPTZ) > 3600000000
GROUP BY ALL
"""

EXPECTED_DAILY_ACTIVE_USERS_SQL = """
SELECT topic, CAST(log_ts AS DATE) AS day, count(DISTINCT msg_key) AS n_users,
       count(DISTINCT (part_id, msg_offset)) AS n_messages
FROM messages WHERE msg_key IS NOT NULL GROUP BY ALL
"""

EXPECTED_TOPIC_HOURLY_TRAFFIC_SQL = f"""
SELECT topic, date_trunc('hour', log_ts) AS hour, count(*) AS n_messages,
       coalesce(sum(octet_length(msg_value)), 0) AS value_bytes,
       count(*) FILTER (WHERE msg_key IS NULL) AS n_null_keys
FROM ({_DISTINCT_MESSAGES}) GROUP BY ALL
"""

EXPECTED_PRODUCER_RETRY_REPORT_SQL = f"""
SELECT topic, msg_key, sha256(msg_value) AS value_sha256, count(*) AS copies,
       min(msg_offset) AS first_offset, max(msg_offset) AS last_offset
FROM ({_DISTINCT_MESSAGES}) GROUP BY topic, msg_key, msg_value HAVING count(*) > 1
"""

_DUCKDB_PLAYS = f"""
WITH d AS ({_DISTINCT_MESSAGES} WHERE topic = 'radio.plays'),
j AS (SELECT decode(msg_value) AS v FROM d),
p AS (SELECT json_extract_string(v, '$.radio') AS radio, json_extract_string(v, '$.artist') AS artist,
             json_extract_string(v, '$.title') AS title FROM j WHERE coalesce(json_valid(v), false))
"""

EXPECTED_TOP_SONGS_PER_RADIO_SQL = _DUCKDB_PLAYS + """
, c AS (SELECT radio, artist, title, count(*) AS n FROM p GROUP BY ALL)
SELECT radio, CAST(rank AS INT) AS rank, artist, title, n FROM (
  SELECT *, row_number() OVER (PARTITION BY radio ORDER BY n DESC, artist, title) AS rank FROM c)
WHERE rank <= 5
"""

EXPECTED_RADIO_PLAY_COUNTS_SQL = _DUCKDB_PLAYS + """
SELECT radio, artist, title, count(*) AS n FROM p WHERE artist = 'The Quiet Lanterns' GROUP BY ALL
"""

EXPECTED_CLICK_TOTALS_SQL = f"""
WITH d AS ({_DISTINCT_MESSAGES} WHERE topic = 'user.clicks'),
j AS (SELECT decode(msg_value) AS v FROM d WHERE coalesce(json_valid(decode(msg_value)), false))
SELECT json_extract_string(v, '$.uid') AS uid, sum(CAST(json_extract(v, '$.click_count') AS DOUBLE)) AS total_clicks
FROM j WHERE json_extract_string(v, '$.uid') IS NOT NULL
  AND json_type(v, '$.click_count') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
GROUP BY 1
"""

EXPECTED_TOPIC_RELAY_SQL = f"""
SELECT msg_value FROM ({_DISTINCT_MESSAGES}) WHERE starts_with(topic, 'user.')
"""

EXPECTED_MESSAGE_WORD_COUNT_SQL = f"""
WITH d AS ({_DISTINCT_MESSAGES} WHERE topic = 'user.log'),
w AS (SELECT unnest(string_split(decode(msg_value), ' ')) AS word FROM d)
SELECT word, count(*) AS n FROM w WHERE word <> '' GROUP BY word
"""

EXPECTED_USER_LOG_UPSERT_SQL = f"""
WITH d AS ({_DISTINCT_MESSAGES} WHERE topic = 'user.log'),
s AS (SELECT *, string_split(decode(msg_value), ';') AS f FROM d),
p AS (SELECT trim(f[1]) AS user_id,
             coalesce(try_strptime(trim(f[2]), '%Y-%m-%d %H:%M:%S'),
                      try_strptime(trim(f[2]), '%Y-%m-%dT%H:%M:%S')) AS time,
             trim(f[3]) || ' event' AS event, log_ts, part_id, msg_offset
      FROM s WHERE len(f) = 3)
SELECT user_id, time, arg_max(event, (log_ts, part_id, msg_offset)) AS event
FROM p WHERE time IS NOT NULL GROUP BY user_id, time
"""
