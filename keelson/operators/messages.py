"""Parsing and reporting over a message log.

A message table has the columns of a log record: ``topic``, ``part_id``,
``msg_offset``, ``msg_key`` (binary), ``msg_value`` (binary) and ``log_ts``.
A message is identified by (topic, part_id, msg_offset); a log re-read
delivers the same position again, while a producer retry writes the same key
and value at a new offset and is a distinct message.

Every parser here is a column expression evaluated by the JVM (JSON goes
through ``from_json`` / ``try_parse_json``), so a bad payload never fails a
job: it yields NULLs that the callers route to a rejects output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.operators.relational import latest_by_key

POSITION = ["topic", "part_id", "msg_offset"]

# Message types that get their own ingest folder; anything else is filed as 'Default'.
EVENT_TYPES = ["login", "purchase", "search", "logout", "view"]
DEFAULT_EVENT_TYPE = "Default"

EVENT_TS_FORMAT = "yyyy-MM-dd HH:mm:ss"
FOLDER_TIME_FORMAT = "yyyy/MM/dd/HH"

TRANSFORMATION_ERROR = "TRANSFORMATION_ERROR"
PARTITION_TIMESTAMP_ERROR = "PARTITION_TIMESTAMP_ERROR"


def distinct_positions(msgs: DataFrame) -> DataFrame:
    """One row per log position; rows sharing a position are whole copies."""
    return msgs.dropDuplicates(POSITION)


def of_topic(msgs: DataFrame, topic: str) -> DataFrame:
    return msgs.filter(F.col("topic") == topic)


def value_text(col: str = "msg_value") -> Column:
    """The payload decoded as UTF-8 text."""
    return F.col(col).cast("string")


def _parsed_once(df: DataFrame, fields: list[Column]) -> DataFrame:
    """Add derived fields through a generator, so later filters on them are not
    pushed below it and the payload is parsed once per message."""
    return df.select("*", F.inline(F.array(F.struct(*fields))))


def one_json_object(value: Column) -> Column:
    """The text of a payload that is exactly one JSON object, white space around it aside; else NULL.

    The payload is read as the first element of an array with the payload's own
    hash behind it. Only if the second element is that hash did nothing else
    follow the object, nor did it close the array.
    """
    text = value.cast("string")
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    mark = F.xxhash64(value).cast("string")
    elements = F.from_json(F.concat(F.lit("["), text, F.lit(","), mark, F.lit("]")), "array<string>", strict)
    alone = (F.size(elements) == 2) & (F.get(elements, F.lit(1)) == mark)
    return F.when(text.rlike(r"^\s*\{") & F.is_valid_utf8(text) & alone, F.get(elements, F.lit(0)))


EVENT_FIELDS = ["type", "name", "location", "ts"]


def check_event_fields(msgs: DataFrame, expected: list[str] = EVENT_FIELDS) -> DataFrame:
    """Compare each event's own top-level fields with the ``expected`` ones, whatever their values.

    Adds ``status`` ('ok' or 'error'), ``missing_fields`` in the order of
    ``expected``, ``extra_fields`` ascending, and a ``reason`` for errors.
    Payloads that are not one JSON object have NULL lists.
    """
    names = F.array_distinct(F.json_object_keys(one_json_object(F.col("msg_value"))))
    known = F.array(*map(F.lit, expected))
    checked = _parsed_once(msgs, [names.alias("_names")]).select(
        "*", F.array_except(known, "_names").alias("missing_fields"), F.array_sort(F.array_except("_names", known)).alias("extra_fields"))
    reason = (F.when(F.col("_names").isNull(), F.lit("payload is not a JSON object"))
              .when((F.size("missing_fields") > 0) | (F.size("extra_fields") > 0), F.concat(
                  F.lit("missing: "), F.array_join("missing_fields", ", "), F.lit("; not expected: "), F.array_join("extra_fields", ", "))))
    return checked.withColumn("reason", reason).withColumn(
        "status", F.when(F.col("reason").isNull(), "ok").otherwise("error")).drop("_names")


def parse_events(msgs: DataFrame) -> DataFrame:
    """Type JSON event payloads and classify failures.

    Adds ``msg_type``, ``name``, ``location``, ``event_ts``, ``folder``, and for
    rejects ``error_type`` and ``reason`` (both NULL on good rows). A payload
    that is not one JSON object is a TRANSFORMATION_ERROR; an object whose ``ts``
    is missing or not ``yyyy-MM-dd HH:mm:ss`` is a PARTITION_TIMESTAMP_ERROR. Of
    repeated keys the last one counts.
    """
    fields = F.from_json("_object", "type string, name string, location string, ts string")
    event = msgs.withColumn("_object", one_json_object(F.col("msg_value"))).withColumn("_event", fields)
    raw_type = F.col("_event.type")
    parsed = _parsed_once(event, [
        F.col("_object").isNotNull().alias("_is_object"),
        F.when(raw_type.isin(*EVENT_TYPES), raw_type).otherwise(F.lit(DEFAULT_EVENT_TYPE)).alias("msg_type"),
        F.col("_event.name").alias("name"),
        F.col("_event.location").alias("location"),
        F.try_to_timestamp("_event.ts", F.lit(EVENT_TS_FORMAT)).alias("event_ts"),
        F.col("_event.ts").alias("_ts_text"),
    ]).drop("_object", "_event")
    error_type = (F.when(~F.col("_is_object"), F.lit(TRANSFORMATION_ERROR))
                  .when(F.col("event_ts").isNull(), F.lit(PARTITION_TIMESTAMP_ERROR)))
    reason = (F.when(F.col("msg_value").isNull(), F.lit("payload is null"))
              .when(~F.col("_is_object"), F.lit("payload is not a JSON object"))
              .when(F.col("_ts_text").isNull(), F.lit("field ts is missing"))
              .when(F.col("event_ts").isNull(),
                    F.concat(F.lit(f"field ts does not match {EVENT_TS_FORMAT}: "), F.col("_ts_text"))))
    folder = F.concat_ws("/", F.col("msg_type"), F.date_format("event_ts", FOLDER_TIME_FORMAT))
    return (parsed
            .withColumn("error_type", error_type)
            .withColumn("reason", reason)
            .withColumn("folder", F.when(F.col("error_type").isNull(), folder))
            .drop("_is_object", "_ts_text"))


GOOD_EVENT_COLUMNS = POSITION + ["msg_type", "name", "location", "event_ts", "folder"]
DEAD_LETTER_COLUMNS = POSITION + ["msg_value", "error_type", "reason"]


def good_events(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("error_type").isNull())


def dead_letters(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("error_type").isNotNull()).select(*DEAD_LETTER_COLUMNS)


def ingest_events(msgs: DataFrame, topic: str = "events") -> DataFrame:
    """Distinct messages of the events topic, parsed and classified."""
    return parse_events(distinct_positions(of_topic(msgs, topic)))


def event_json(parsed_good: DataFrame) -> Column:
    """The outbound JSON of a good event: type, name, location and UTC time."""
    return F.to_json(F.struct(
        F.col("msg_type"), F.col("name"), F.col("location"),
        F.date_format("event_ts", EVENT_TS_FORMAT).alias("event_ts")), {"ignoreNullFields": "false"})


def parse_user_log(msgs: DataFrame) -> DataFrame:
    """Split ``user_id;time;event`` lines; ``valid`` marks three fields and a real time.

    The event is stored with the word "event" behind it.

    The time is parsed strictly (no rollover of impossible dates or hours) as
    ``yyyy-MM-dd HH:mm:ss`` or else ``yyyy-MM-dd'T'HH:mm:ss``.
    """
    parts = F.split(value_text(), ";")
    time_text = F.trim(parts.getItem(1))
    time = F.coalesce(F.try_to_timestamp(time_text, F.lit("yyyy-MM-dd HH:mm:ss")),
                      F.try_to_timestamp(time_text, F.lit("yyyy-MM-dd'T'HH:mm:ss")))
    n_fields = F.size(parts)
    out = msgs.select(
        "*",
        F.when(n_fields == 3, F.trim(parts.getItem(0))).alias("user_id"),
        F.when(n_fields == 3, time).alias("time"),
        F.when(n_fields == 3, F.concat(F.trim(parts.getItem(2)), F.lit(" event"))).alias("event"),
        n_fields.alias("_n_fields"),
    )
    reason = (F.when(F.col("msg_value").isNull(), F.lit("line is null"))
              .when(F.col("_n_fields") != 3,
                    F.concat(F.lit("expected 3 fields, found "), F.col("_n_fields").cast("string")))
              .when(F.col("time").isNull(), F.lit("time does not parse")))
    return out.withColumn("reject_reason", reason).withColumn(
        "valid", F.col("reject_reason").isNull()).drop("_n_fields")


def latest_log_lines(lines: DataFrame) -> DataFrame:
    """The event of each user and time: that of the message logged last."""
    return latest_by_key(lines, ["user_id", "time"], ["log_ts", "part_id", "msg_offset"], ["event"])


WEB_HIT_COLUMNS = ["userid", "eventtype", "page_url", "page_title", "timestamp",
                   "user_timestamp", "domain", "date_id", "hour"]


def flatten_web_hits(msgs: DataFrame) -> DataFrame:
    """Flatten nested web-hit JSON into fixed lower-case columns.

    Keys count in any spelling of upper and lower case. Nested paths join with '_', ``domain`` stays JSON text, and a missing value
    is ''. ``date_id`` and ``hour`` are characters 1-8 and 9-10 of
    ``timestamp`` when it is longer than 10 characters, else of
    ``user_timestamp`` under the same rule, else ''.
    """
    def fields(text: Column | str, *names: str) -> list[Column]:
        entries = F.map_entries(F.from_json(text, "map<string,string>"))

        def field(name: str) -> Column:
            return F.get(F.filter(entries, lambda e: F.lower(e["key"]) == name), F.lit(0))["value"].alias(f"_{name}")

        return [field(name) for name in names]

    step = msgs.select("*", *fields(value_text(), "userid", "eventtype", "page", "timestamp", "user_timestamp", "domain"))
    step = step.select("*", *fields("_page", "url", "title"))

    def blank(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(""))

    ts, uts = blank("_timestamp"), blank("_user_timestamp")
    stamp = F.when(F.length(ts) > 10, ts).when(F.length(uts) > 10, uts)
    return step.select(
        *[c for c in msgs.columns],
        blank("_userid").alias("userid"),
        blank("_eventtype").alias("eventtype"),
        blank("_url").alias("page_url"),
        blank("_title").alias("page_title"),
        ts.alias("timestamp"),
        uts.alias("user_timestamp"),
        blank("_domain").alias("domain"),
        F.coalesce(F.substring(stamp, 1, 8), F.lit("")).alias("date_id"),
        F.coalesce(F.substring(stamp, 9, 2), F.lit("")).alias("hour"),
    )


def parse_json_fields(msgs: DataFrame, fields: dict[str, str]) -> DataFrame:
    """Typed top-level JSON fields; NULL when the payload or the field is unusable.

    ``fields`` maps a field name to a Spark type; numbers where text is expected
    become their JSON text. ``json_ok`` tells whether the payload parsed.
    """
    v = F.col("_v")
    with_v = msgs.withColumn("_v", F.try_parse_json(value_text()))
    derived = [F.try_variant_get(v, f"$.{name}", dtype).alias(name) for name, dtype in fields.items()]
    return _parsed_once(with_v, derived + [v.isNotNull().alias("json_ok")]).drop("_v")


def is_json_number(variant: Column) -> Column:
    """True when a variant holds a JSON number (integer, decimal or floating)."""
    kind = F.schema_of_variant(variant)
    return kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT") | kind.startswith("DECIMAL")
