"""Relational jobs over the order schema (region, nation, customer, supplier, part,
orders, lineitem) and the event table: projections, predicates, joins,
aggregations, rankings, set operations, subqueries, scalar functions and user
functions, written the way a Spark user writes them.

Each job is an ordinary DataFrame or SQL query; its DuckDB statement of the
same result sits next to it and the tests compare the two.
"""

from __future__ import annotations

import datetime as dt
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from keelson.functions.random import normal, uniform
from keelson.functions.times import parse_timestamp, period_end, period_label, period_start
from keelson.operators.messages import of_topic, value_text
from keelson.operators.relational import cogroup, join_small_dimension, top_k, top_k_per_group
from keelson.session import scratch_path
from keelson.sources.tables import Tables

# Ship this module's functions with each task, so executors need not import the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

def _t(spark: SparkSession, data_dir: str) -> Tables:
    return Tables(spark, data_dir)


# --------------------------------------------------------------------------
# Projections and predicates.
# --------------------------------------------------------------------------

def project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns, aliases, expressions, one column twice and a quoted name."""
    li = _t(spark, data_dir)["lineitem"]
    return li.select("l_orderkey", "l_linenumber",
                     (F.col("l_extendedprice") * (1 - F.col("l_discount"))).alias("net_price"),
                     F.col("l_returnflag").alias("flag"), F.col("l_returnflag").alias("flag again"))


EXPECTED_PROJECT_SQL = """
SELECT l_orderkey, l_linenumber, l_extendedprice * (1 - l_discount) AS net_price,
       l_returnflag AS flag, l_returnflag AS "flag again" FROM lineitem
"""


def filter_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comparisons with AND, OR, NOT and an inclusive BETWEEN."""
    li = _t(spark, data_dir)["lineitem"]
    cond = F.col("l_quantity").between(10, 20) & ((F.col("l_discount") > 0.05) | ~(F.col("l_returnflag") == "N"))
    return li.filter(cond).select("l_orderkey", "l_linenumber", "l_quantity", "l_discount", "l_returnflag")


EXPECTED_FILTER_COMPARE_SQL = """
SELECT l_orderkey, l_linenumber, l_quantity, l_discount, l_returnflag FROM lineitem
WHERE l_quantity BETWEEN 10 AND 20 AND (l_discount > 0.05 OR NOT l_returnflag = 'N')
"""

# 2,000 order dates: every other day from 1 January 1995.
LONG_DATE_LIST = [dt.date(1995, 1, 1) + dt.timedelta(days=2 * i) for i in range(2000)]


def filter_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """IN and NOT IN, one with a list of 2,000 values."""
    o = _t(spark, data_dir)["orders"]
    return o.filter(F.to_date("o_orderdate").isin(LONG_DATE_LIST) &
                    ~F.col("o_orderpriority").isin("1-URGENT", "2-HIGH")).select("o_orderkey", "o_custkey",
                                                                                 "o_orderpriority")


EXPECTED_FILTER_IN_SQL = f"""
SELECT o_orderkey, o_custkey, o_orderpriority FROM orders
WHERE CAST(o_orderdate AS DATE) IN ({", ".join(f"DATE '{d}'" for d in LONG_DATE_LIST)})
  AND o_orderpriority NOT IN ('1-URGENT', '2-HIGH')
"""


def filter_string(spark: SparkSession, data_dir: str) -> DataFrame:
    """Starts with, ends with, contains, not contains and LIKE."""
    p = _t(spark, data_dir)["part"]
    cond = ((F.col("p_name").startswith("red") | F.col("p_name").endswith("bolt")) &
            ~F.col("p_type").contains("SMALL") & F.col("p_brand").like("Brand#1%"))
    return p.filter(cond).select("p_partkey", "p_name", "p_type", "p_brand")


EXPECTED_FILTER_STRING_SQL = """
SELECT p_partkey, p_name, p_type, p_brand FROM part
WHERE (starts_with(p_name, 'red') OR ends_with(p_name, 'bolt')) AND NOT contains(p_type, 'SMALL')
  AND p_brand LIKE 'Brand#1%'
"""


def filter_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """IS NULL and IS NOT NULL on derived NULLs, combined with a key predicate."""
    o = _t(spark, data_dir)["orders"].select(
        "o_orderkey", "o_orderstatus", F.nullif(F.col("o_orderpriority"), F.lit("1-URGENT")).alias("priority"))
    return o.filter((F.col("o_orderstatus") == "F") & F.col("priority").isNull()) \
        .unionByName(o.filter((F.col("o_orderstatus") != "F") & F.col("priority").isNotNull())) \
        .drop("o_orderstatus")


EXPECTED_FILTER_NULL_SQL = """
WITH o AS (SELECT o_orderkey, o_orderstatus, nullif(o_orderpriority, '1-URGENT') AS priority FROM orders)
SELECT o_orderkey, priority FROM o WHERE o_orderstatus = 'F' AND priority IS NULL
UNION ALL SELECT o_orderkey, priority FROM o WHERE o_orderstatus <> 'F' AND priority IS NOT NULL
"""


def flat_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per word of each part name."""
    p = _t(spark, data_dir)["part"]
    return p.select("p_partkey", F.posexplode(F.split("p_name", " ")).alias("pos", "word"))


EXPECTED_FLAT_MAP_SQL = """
SELECT p_partkey, CAST(i - 1 AS INT) AS pos, string_split(p_name, ' ')[i] AS word FROM (
  SELECT p_partkey, p_name, unnest(generate_series(1, len(string_split(p_name, ' ')))) AS i FROM part)
"""

CONFORMED_EVENT_SCHEMA = ("event_id bigint, user_id bigint, kind string, amount double, "
                          "event_day date, processing_date date")


def conform_schema(spark: SparkSession, data_dir: str, run_date: dt.date = dt.date(2024, 2, 1)) -> DataFrame:
    """Rename, derive, stamp the processing date and select in the target order."""
    ev = _t(spark, data_dir)["events"]
    renamed = ev.withColumnsRenamed({"event_type": "kind", "value": "amount"})
    derived = renamed.withColumn("event_day", F.to_date("ts")).withColumn("processing_date", F.lit(run_date))
    return derived.to(spark.createDataFrame([], CONFORMED_EVENT_SCHEMA).schema)


EXPECTED_CONFORM_SCHEMA_SQL = """
SELECT event_id, user_id, event_type AS kind, value AS amount, CAST(ts AS DATE) AS event_day,
       DATE '2024-02-01' AS processing_date FROM events
"""


# --------------------------------------------------------------------------
# Joins.
# --------------------------------------------------------------------------

def join_inner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders with their customer's name and segment."""
    t = _t(spark, data_dir)
    return t["orders"].join(t["customer"], F.col("o_custkey") == F.col("c_custkey")).select(
        "o_orderkey", "c_name", "c_mktsegment", "o_totalprice")


EXPECTED_JOIN_INNER_SQL = """
SELECT o_orderkey, c_name, c_mktsegment, o_totalprice FROM orders JOIN customer ON o_custkey = c_custkey
"""


def _orders_1995(t: Tables) -> DataFrame:
    return t["orders"].filter(F.year("o_orderdate") == 1995).select("o_orderkey", "o_custkey")


def join_outer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers against their 1995 orders as left, right and full outer joins."""
    t = _t(spark, data_dir)
    c = t["customer"].select("c_custkey", "c_name")
    o = _orders_1995(t)
    cond = c.c_custkey == o.o_custkey
    parts = [c.join(o, cond, how).select(F.lit(how).alias("kind"), "c_custkey", "o_orderkey")
             for how in ("left", "right", "full")]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


EXPECTED_JOIN_OUTER_SQL = """
WITH c AS (SELECT c_custkey, c_name FROM customer),
o AS (SELECT o_orderkey, o_custkey FROM orders WHERE year(o_orderdate) = 1995)
SELECT 'left' AS kind, c_custkey, o_orderkey FROM c LEFT JOIN o ON c_custkey = o_custkey
UNION ALL SELECT 'right', c_custkey, o_orderkey FROM c RIGHT JOIN o ON c_custkey = o_custkey
UNION ALL SELECT 'full', c_custkey, o_orderkey FROM c FULL JOIN o ON c_custkey = o_custkey
"""


def join_semi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers with at least one urgent order."""
    t = _t(spark, data_dir)
    urgent = t["orders"].filter(F.col("o_orderpriority") == "1-URGENT")
    return t["customer"].join(urgent, F.col("c_custkey") == F.col("o_custkey"), "left_semi").select(
        "c_custkey", "c_name")


EXPECTED_JOIN_SEMI_SQL = """
SELECT c_custkey, c_name FROM customer
WHERE c_custkey IN (SELECT o_custkey FROM orders WHERE o_orderpriority = '1-URGENT')
"""


def join_theta_semi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nations whose region key is below some region's key (a semi-join on an inequality).

    Some key is greater exactly if the greatest is, so one value takes the place of a join.
    """
    t = _t(spark, data_dir)
    return t["nation"].where(F.col("n_regionkey") < t["region"].select(F.max("r_regionkey")).scalar())


EXPECTED_JOIN_THETA_SEMI_SQL = """
SELECT * FROM nation n WHERE EXISTS (SELECT 1 FROM region r WHERE n.n_regionkey < r.r_regionkey)
"""


def join_anti(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers with no order in 1995."""
    t = _t(spark, data_dir)
    return t["customer"].join(_orders_1995(t), F.col("c_custkey") == F.col("o_custkey"), "left_anti") \
        .select("c_custkey", "c_name")


EXPECTED_JOIN_ANTI_SQL = """
SELECT c_custkey, c_name FROM customer c
WHERE NOT EXISTS (SELECT 1 FROM orders o WHERE year(o.o_orderdate) = 1995 AND o.o_custkey = c.c_custkey)
"""


def join_multiway(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per region through lines, orders, customers, nations and regions."""
    t = _t(spark, data_dir)
    line = t["lineitem"].select("l_orderkey", (F.col("l_extendedprice") * (1 - F.col("l_discount"))).alias("rev"))
    per_order = line.groupBy("l_orderkey").agg(F.sum("rev").alias("rev"))
    joined = (per_order.join(t["orders"], F.col("l_orderkey") == F.col("o_orderkey"))
              .join(t["customer"], F.col("o_custkey") == F.col("c_custkey"))
              .join(t["nation"], F.col("c_nationkey") == F.col("n_nationkey"))
              .join(t["region"], F.col("n_regionkey") == F.col("r_regionkey")))
    return joined.groupBy("r_name").agg(F.round(F.sum("rev"), 2).alias("revenue"))


EXPECTED_JOIN_MULTIWAY_SQL = """
SELECT r_name, round(sum(l_extendedprice * (1 - l_discount)), 2) AS revenue
FROM lineitem, orders, customer, nation, region
WHERE l_orderkey = o_orderkey AND o_custkey = c_custkey AND c_nationkey = n_nationkey AND n_regionkey = r_regionkey
GROUP BY r_name
"""


def join_null_safe(spark: SparkSession, data_dir: str) -> DataFrame:
    """A null-safe join matching NULL keys to each other."""
    t = _t(spark, data_dir)
    left = t["nation"].select(F.when(F.col("n_regionkey") != 0, F.col("n_regionkey")).alias("k"), "n_name")
    right = t["region"].select(F.when(F.col("r_regionkey") != 0, F.col("r_regionkey")).alias("k2"), "r_name")
    return left.join(right, left.k.eqNullSafe(right.k2)).select("n_name", "r_name")


EXPECTED_JOIN_NULL_SAFE_SQL = """
WITH l AS (SELECT CASE WHEN n_regionkey <> 0 THEN n_regionkey END AS k, n_name FROM nation),
r AS (SELECT CASE WHEN r_regionkey <> 0 THEN r_regionkey END AS k2, r_name FROM region)
SELECT n_name, r_name FROM l JOIN r ON l.k IS NOT DISTINCT FROM r.k2
"""


def join_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events enriched from the customer dimension (broadcast after a size check)."""
    t = _t(spark, data_dir)
    dim = t["customer"].select(F.col("c_custkey").alias("user_id"), "c_mktsegment")
    return join_small_dimension(t["events"].select("event_id", "user_id", "event_type"), dim, "user_id", "left")


EXPECTED_JOIN_DIMENSION_SQL = """
SELECT e.user_id, event_id, event_type, c_mktsegment FROM events e LEFT JOIN customer c ON e.user_id = c.c_custkey
"""


def cogroup_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order key, the sorted statuses of 1995 orders and the sorted line numbers of lines
    shipped in 1995 (a missing side is an empty list; NULL values are not listed)."""
    t = _t(spark, data_dir)
    o = t["orders"].filter(F.year("o_orderdate") == 1995).select(F.col("o_orderkey").alias("k"), "o_orderstatus")
    li = t["lineitem"].filter(F.year("l_shipdate") == 1995).select(F.col("l_orderkey").alias("k"), "l_linenumber")
    return cogroup(o, li, "k", "o_orderstatus", "l_linenumber")


EXPECTED_COGROUP_SQL = """
WITH o AS (SELECT o_orderkey AS k, list_sort(list(o_orderstatus) FILTER (WHERE o_orderstatus IS NOT NULL)) AS l
           FROM orders WHERE year(o_orderdate) = 1995 GROUP BY 1),
s AS (SELECT l_orderkey AS k, list_sort(list(l_linenumber) FILTER (WHERE l_linenumber IS NOT NULL)) AS r
      FROM lineitem WHERE year(l_shipdate) = 1995 GROUP BY 1)
SELECT coalesce(o.k, s.k) AS k, coalesce(l, []) AS left_values, coalesce(r, []) AS right_values
FROM o FULL JOIN s ON o.k = s.k
"""


# --------------------------------------------------------------------------
# Aggregations.
# --------------------------------------------------------------------------

def agg_global(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, sum, min, max and average over all lines (NULLs ignored)."""
    li = _t(spark, data_dir)["lineitem"]
    return li.agg(F.count(F.lit(1)).alias("n"), F.count("l_quantity").alias("n_quantity"),
                  F.sum("l_quantity").alias("sum_qty"), F.min("l_discount").alias("min_disc"),
                  F.max("l_discount").alias("max_disc"), F.avg("l_linenumber").alias("avg_line"))


EXPECTED_AGG_GLOBAL_SQL = """
SELECT count(*) AS n, count(l_quantity) AS n_quantity, sum(l_quantity) AS sum_qty, min(l_discount) AS min_disc,
       max(l_discount) AS max_disc, avg(l_linenumber) AS avg_line FROM lineitem
"""


def agg_grouped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pricing summary per return flag and line status."""
    li = _t(spark, data_dir)["lineitem"]
    disc = F.col("l_extendedprice") * (1 - F.col("l_discount"))
    return li.groupBy("l_returnflag", "l_linestatus").agg(
        F.sum("l_quantity").alias("sum_qty"), F.round(F.sum(disc), 4).alias("sum_disc_price"),
        F.round(F.avg("l_discount"), 8).alias("avg_disc"), F.count(F.lit(1)).alias("count_order"))


EXPECTED_AGG_GROUPED_SQL = """
SELECT l_returnflag, l_linestatus, sum(l_quantity) AS sum_qty,
       round(sum(l_extendedprice * (1 - l_discount)), 4) AS sum_disc_price,
       round(avg(l_discount), 8) AS avg_disc, count(*) AS count_order
FROM lineitem GROUP BY ALL
"""


def agg_having(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers with more than 12 orders, by order count."""
    o = _t(spark, data_dir)["orders"]
    return o.groupBy("o_custkey").agg(F.count(F.lit(1)).alias("n_orders")) \
        .filter(F.col("n_orders") > 12).orderBy(F.desc("n_orders"), "o_custkey")


EXPECTED_AGG_HAVING_SQL = """
SELECT o_custkey, count(*) AS n_orders FROM orders GROUP BY o_custkey HAVING count(*) > 12
"""


def agg_by_expression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per type and day grouped by expressions, then the average daily count per type."""
    ev = _t(spark, data_dir)["events"]
    daily = ev.groupBy("event_type", F.to_date("ts").alias("day"),
                       (F.get_json_object("props", "$.k").cast("int") % 2).alias("k_parity")) \
        .agg(F.count(F.lit(1)).alias("n"))
    return daily.groupBy("event_type", "k_parity").agg(F.avg("n").alias("avg_daily"))


EXPECTED_AGG_BY_EXPRESSION_SQL = """
WITH d AS (SELECT event_type, CAST(ts AS DATE) AS day, CAST(json_extract_string(props, '$.k') AS INT) % 2 AS k_parity,
                  count(*) AS n FROM events GROUP BY ALL)
SELECT event_type, k_parity, avg(n) AS avg_daily FROM d GROUP BY ALL
"""


def distinct_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (status, priority) pairs of orders."""
    return _t(spark, data_dir)["orders"].select("o_orderstatus", "o_orderpriority").distinct()


EXPECTED_DISTINCT_SQL = "SELECT DISTINCT o_orderstatus, o_orderpriority FROM orders"


def count_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct counts over one and over two columns."""
    li = _t(spark, data_dir)["lineitem"]
    return li.agg(F.count_distinct("l_partkey").alias("parts"),
                  F.count_distinct("l_partkey", "l_suppkey").alias("part_suppliers"))


EXPECTED_COUNT_DISTINCT_SQL = """
SELECT count(DISTINCT l_partkey) AS parts,
       count(DISTINCT (l_partkey, l_suppkey)) FILTER (WHERE l_partkey IS NOT NULL AND l_suppkey IS NOT NULL)
         AS part_suppliers FROM lineitem
"""


def approx_distinct(spark: SparkSession, data_dir: str, rsd: float = 0.05) -> DataFrame:
    """Approximate distinct parts per return flag (HyperLogLog++ at relative deviation ``rsd``)."""
    li = _t(spark, data_dir)["lineitem"]
    return li.groupBy("l_returnflag").agg(F.approx_count_distinct("l_partkey", rsd).alias("parts_approx"))


def agg_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's last event type by time (ties: larger event id, then type); untimed events skipped."""
    ev = _t(spark, data_dir)["events"].filter(F.col("ts").isNotNull())
    order = F.struct("ts", "event_id", "event_type")
    return ev.groupBy("user_id").agg(F.max(F.struct(order.alias("o"), "event_type"))["event_type"].alias("last_type"))


EXPECTED_AGG_LAST_SQL = """
SELECT user_id, arg_max_null(event_type, (ts, event_id, event_type)) AS last_type FROM events
WHERE ts IS NOT NULL GROUP BY user_id
"""


def group_collect(spark: SparkSession, data_dir: str) -> DataFrame:
    """All part keys of each order's lines, sorted (NULL keys are not listed)."""
    li = _t(spark, data_dir)["lineitem"]
    return li.groupBy("l_orderkey").agg(F.sort_array(F.collect_list("l_partkey")).alias("parts"))


EXPECTED_GROUP_COLLECT_SQL = """
SELECT l_orderkey, coalesce(list_sort(list(l_partkey) FILTER (WHERE l_partkey IS NOT NULL)), []) AS parts
FROM lineitem GROUP BY l_orderkey
"""


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Case-sensitive space-separated token counts over all documents."""
    docs = _t(spark, data_dir)["documents"]
    words = docs.select(F.explode(F.split("text", " ")).alias("word")).filter(F.col("word") != "")
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


EXPECTED_WORD_COUNT_SQL = """
SELECT word, count(*) AS n FROM (SELECT unnest(string_split(text, ' ')) AS word FROM documents)
WHERE word <> '' GROUP BY word
"""


def daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min, max and average event value per user and day."""
    ev = _t(spark, data_dir)["events"]
    return ev.groupBy("user_id", F.to_date("ts").alias("day")).agg(
        F.min("value").alias("value_min"), F.max("value").alias("value_max"), F.avg("value").alias("value_avg"))


EXPECTED_DAILY_STATS_SQL = """
SELECT user_id, CAST(ts AS DATE) AS day, min(value) AS value_min, max(value) AS value_max, avg(value) AS value_avg
FROM events GROUP BY ALL
"""


def observe_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write events per type while counting rows, errors and large values in the same pass."""
    ev = _t(spark, data_dir)["events"]
    obs = Observation("event_counts")
    observed = ev.observe(obs, F.count(F.lit(1)).alias("rows"),
                          F.count_if(F.col("event_type") == "error").alias("errors"),
                          F.count_if(F.col("value") > 100).alias("large_values"))
    observed.write.partitionBy("event_type").parquet(scratch_path(spark, "observed_events"))
    metrics = obs.get
    return spark.createDataFrame([(metrics["rows"], metrics["errors"], metrics["large_values"])],
                                 "rows bigint, errors bigint, large_values bigint")


EXPECTED_OBSERVE_COUNTS_SQL = """
SELECT count(*) AS rows, count(*) FILTER (WHERE event_type = 'error') AS errors,
       count(*) FILTER (WHERE value > 100) AS large_values FROM events
"""


# --------------------------------------------------------------------------
# Rankings, sorts and limits.
# --------------------------------------------------------------------------

def top_orders_per_segment(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The k most expensive orders of each market segment (ties: smaller order key)."""
    t = _t(spark, data_dir)
    o = t["orders"].join(t["customer"], F.col("o_custkey") == F.col("c_custkey"))
    ranked = top_k_per_group(o, ["c_mktsegment"], [F.desc("o_totalprice"), F.asc("o_orderkey")], k)
    return ranked.select("c_mktsegment", F.col("rank").cast("int"), "o_orderkey", "o_totalprice")


EXPECTED_TOP_K_PER_GROUP_SQL = """
SELECT c_mktsegment, CAST(rank AS INT) AS rank, o_orderkey, o_totalprice FROM (
  SELECT c_mktsegment, o_orderkey, o_totalprice,
         row_number() OVER (PARTITION BY c_mktsegment ORDER BY o_totalprice DESC, o_orderkey) AS rank
  FROM orders JOIN customer ON o_custkey = c_custkey) WHERE rank <= 3
"""


def order_by(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders sorted by priority ascending, price descending and an unselected column."""
    o = _t(spark, data_dir)["orders"]
    return o.orderBy(F.asc("o_orderpriority"), F.desc("o_totalprice"), F.asc("o_orderdate")) \
        .select("o_orderkey", "o_orderpriority", "o_totalprice")


EXPECTED_ORDER_BY_SQL = "SELECT o_orderkey, o_orderpriority, o_totalprice FROM orders"


def sort_within(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines hash-partitioned by order and sorted inside each partition."""
    li = _t(spark, data_dir)["lineitem"].select("l_orderkey", "l_linenumber", "l_quantity")
    return li.repartition("l_orderkey").sortWithinPartitions("l_orderkey", "l_linenumber")


EXPECTED_SORT_WITHIN_SQL = "SELECT l_orderkey, l_linenumber, l_quantity FROM lineitem"


def limit_orders(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The first n orders by key."""
    return _t(spark, data_dir)["orders"].orderBy("o_orderkey").limit(n).select("o_orderkey", "o_custkey")


EXPECTED_LIMIT_SQL = "SELECT o_orderkey, o_custkey FROM orders ORDER BY o_orderkey LIMIT 10"


def top_orders(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k most expensive orders (ties: smaller key)."""
    o = _t(spark, data_dir)["orders"]
    return top_k(o, [F.desc("o_totalprice"), F.asc("o_orderkey")], k).select(
        F.col("rank").cast("int"), "o_orderkey", "o_totalprice")


EXPECTED_TOP_K_SQL = """
SELECT CAST(rank AS INT) AS rank, o_orderkey, o_totalprice FROM (
  SELECT o_orderkey, o_totalprice, row_number() OVER (ORDER BY o_totalprice DESC, o_orderkey) AS rank FROM orders)
WHERE rank <= 10
"""


# --------------------------------------------------------------------------
# Set operations and subqueries.
# --------------------------------------------------------------------------

def union_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer and supplier names in one list, duplicates kept."""
    t = _t(spark, data_dir)
    return t["customer"].select(F.col("c_nationkey").alias("nation"), F.col("c_name").alias("name")) \
        .union(t["supplier"].select("s_nationkey", "s_name"))


EXPECTED_UNION_ALL_SQL = """
SELECT c_nationkey AS nation, c_name AS name FROM customer UNION ALL SELECT s_nationkey, s_name FROM supplier
"""


def union_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nation keys of customers and nation names of suppliers, widened to text, distinct."""
    t = _t(spark, data_dir)
    a = t["customer"].select(F.col("c_nationkey").cast("string").alias("v"))
    b = t["supplier"].join(t["nation"], F.col("s_nationkey") == F.col("n_nationkey")).select(F.col("n_name").alias("v"))
    return a.union(b).distinct()


EXPECTED_UNION_DISTINCT_SQL = """
SELECT CAST(c_nationkey AS VARCHAR) AS v FROM customer
UNION SELECT n_name FROM supplier JOIN nation ON s_nationkey = n_nationkey
"""


def intersect_nations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nations with both customers and suppliers."""
    t = _t(spark, data_dir)
    return t["customer"].select(F.col("c_nationkey").alias("nation")) \
        .intersect(t["supplier"].select("s_nationkey"))


EXPECTED_INTERSECT_SQL = "SELECT c_nationkey AS nation FROM customer INTERSECT SELECT s_nationkey FROM supplier"


def except_nations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nations with customers of the machinery segment but no well-funded supplier."""
    t = _t(spark, data_dir)
    c = t["customer"].filter(F.col("c_mktsegment") == "MACHINERY").select(F.col("c_nationkey").alias("nation"))
    return c.subtract(t["supplier"].filter(F.col("s_acctbal") > 5000).select("s_nationkey"))


EXPECTED_EXCEPT_SQL = """
SELECT c_nationkey AS nation FROM customer WHERE c_mktsegment = 'MACHINERY'
EXCEPT SELECT s_nationkey FROM supplier WHERE s_acctbal > 5000
"""

SUBQUERY_SQL = """
WITH spend AS (SELECT o_custkey, sum(o_totalprice) AS total FROM orders GROUP BY o_custkey)
SELECT c.c_custkey, c.c_name, s.total
FROM (SELECT * FROM customer WHERE c_acctbal > 0) c JOIN spend s ON c.c_custkey = s.o_custkey
WHERE s.total > (SELECT avg(total) FROM spend)
"""


def subqueries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers spending above average: a CTE, a derived table and a scalar subquery."""
    _t(spark, data_dir).register("orders", "customer")
    return spark.sql(SUBQUERY_SQL)


EXPECTED_SUBQUERIES_SQL = SUBQUERY_SQL


# --------------------------------------------------------------------------
# Scalar functions.
# --------------------------------------------------------------------------

def fn_string(spark: SparkSession, data_dir: str) -> DataFrame:
    """substr, upper, lower, length, trim, replace, split and concatenation on part columns."""
    p = _t(spark, data_dir)["part"]
    return p.select(
        "p_partkey", F.substring("p_name", 1, 3).alias("prefix"), F.upper("p_name").alias("upper_name"),
        F.lower("p_type").alias("lower_type"), F.length("p_name").alias("name_len"),
        F.trim(F.concat(F.lit("  "), F.col("p_brand"), F.lit(" "))).alias("brand"),
        F.replace(F.col("p_brand"), F.lit("Brand#"), F.lit("B")).alias("short_brand"),
        F.split("p_name", " ").getItem(0).alias("first_word"),
        F.concat_ws("/", "p_brand", "p_type").alias("brand_type"))


EXPECTED_FN_STRING_SQL = """
SELECT p_partkey, substr(p_name, 1, 3) AS prefix, upper(p_name) AS upper_name, lower(p_type) AS lower_type,
       length(p_name) AS name_len, trim('  ' || p_brand || ' ') AS brand, replace(p_brand, 'Brand#', 'B') AS short_brand,
       string_split(p_name, ' ')[1] AS first_word, concat_ws('/', p_brand, p_type) AS brand_type FROM part
"""


def fn_math(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arithmetic, unary minus, abs, sqrt, ceil, floor and acos on line columns."""
    li = _t(spark, data_dir)["lineitem"]
    return li.select(
        "l_orderkey", "l_linenumber", (-F.col("l_quantity")).alias("neg_qty"),
        F.abs(F.col("l_discount") - 0.05).alias("abs_diff"), F.sqrt("l_quantity").alias("sqrt_qty"),
        F.ceil(F.col("l_extendedprice") / 7).cast("bigint").alias("ceil_div"),
        F.floor(F.col("l_extendedprice") / 7).cast("bigint").alias("floor_div"),
        F.acos("l_discount").alias("acos_disc"), (F.col("l_tax") * 100 % 3).alias("tax_mod"))


EXPECTED_FN_MATH_SQL = """
SELECT l_orderkey, l_linenumber, -l_quantity AS neg_qty, abs(l_discount - 0.05) AS abs_diff,
       sqrt(l_quantity) AS sqrt_qty, CAST(ceil(l_extendedprice / 7) AS BIGINT) AS ceil_div,
       CAST(floor(l_extendedprice / 7) AS BIGINT) AS floor_div, acos(l_discount) AS acos_disc,
       fmod(l_tax * 100, 3) AS tax_mod FROM lineitem
"""


def order_random_numbers(spark: SparkSession, data_dir: str, seed: int = 5) -> DataFrame:
    """A uniform and a normal random number for every order, the same in every run with this seed."""
    return Tables(spark, data_dir)["orders"].select(
        "o_orderkey", uniform(seed, "o_orderkey").alias("u"), normal(seed, "o_orderkey").alias("z"))


def fn_bitwise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bitwise and, or, xor and not on order keys."""
    o = _t(spark, data_dir)["orders"]
    k = F.col("o_orderkey")
    return o.select("o_orderkey", k.bitwiseAND(7).alias("and7"), k.bitwiseOR(8).alias("or8"),
                    k.bitwiseXOR(F.col("o_custkey")).alias("xor_cust"), F.bitwise_not(k).alias("not_key"))


EXPECTED_FN_BITWISE_SQL = """
SELECT o_orderkey, o_orderkey & 7 AS and7, o_orderkey | 8 AS or8, xor(o_orderkey, o_custkey) AS xor_cust,
       ~o_orderkey AS not_key FROM orders
"""


def fn_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simple and searched CASE on order status and price."""
    o = _t(spark, data_dir)["orders"]
    simple = F.when(F.col("o_orderstatus") == "F", "filled").when(F.col("o_orderstatus") == "O", "open") \
        .otherwise("partial")
    searched = F.when(F.col("o_totalprice") > 300000, "large").when(F.col("o_totalprice") > 100000, "medium") \
        .otherwise("small")
    return o.select("o_orderkey", simple.alias("status"), searched.alias("size"))


EXPECTED_FN_CASE_SQL = """
SELECT o_orderkey, CASE o_orderstatus WHEN 'F' THEN 'filled' WHEN 'O' THEN 'open' ELSE 'partial' END AS status,
       CASE WHEN o_totalprice > 300000 THEN 'large' WHEN o_totalprice > 100000 THEN 'medium' ELSE 'small' END AS size
FROM orders
"""


def fn_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Casts: price to decimal and integer, dates to text and back, text compared as timestamps."""
    o = _t(spark, data_dir)["orders"]
    return o.select(
        "o_orderkey", F.col("o_totalprice").cast("decimal(12,2)").alias("price_dec"),
        F.col("o_totalprice").cast("bigint").alias("price_int"),
        F.date_format("o_orderdate", "yyyy-MM-dd").alias("day_text"),
        (F.col("o_orderdate") >= F.lit("1998-01-01 00:00:00").cast("timestamp_ntz")).alias("from_1998"))


EXPECTED_FN_CAST_SQL = """
SELECT o_orderkey, CAST(o_totalprice AS DECIMAL(12,2)) AS price_dec, CAST(trunc(o_totalprice) AS BIGINT) AS price_int,
       strftime(o_orderdate, '%Y-%m-%d') AS day_text, o_orderdate >= TIMESTAMP '1998-01-01 00:00:00' AS from_1998
FROM orders
"""


def fn_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    """0-based array index, map lookup and struct field over embedding vectors."""
    e = _t(spark, data_dir)["embeddings"]
    m = F.map_from_arrays(F.array(F.lit("first"), F.lit("last")),
                          F.array(F.col("embedding")[0], F.element_at("embedding", -1)))
    s = F.struct(F.col("label").alias("l"), F.size("embedding").alias("dims"))
    return e.select("vec_id", F.get(F.col("embedding"), 1).cast("double").alias("second"),
                    m["last"].cast("double").alias("last"), s["dims"].alias("dims"), s["l"].alias("label"))


EXPECTED_FN_NESTED_SQL = """
SELECT vec_id, CAST(embedding[2] AS DOUBLE) AS second, CAST(embedding[-1] AS DOUBLE) AS last,
       len(embedding) AS dims, label FROM embeddings
"""


def fn_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Path extraction, JSON to struct and row to JSON on event properties."""
    ev = _t(spark, data_dir)["events"]
    parsed = F.from_json("props", "k int")
    return ev.select("event_id", F.get_json_object("props", "$.k").alias("k_text"),
                     parsed["k"].alias("k"), F.to_json(F.struct("event_type", parsed["k"].alias("k"))).alias("out"))


EXPECTED_FN_JSON_SQL = """
SELECT event_id, json_extract_string(props, '$.k') AS k_text, CAST(json_extract(props, '$.k') AS INT) AS k,
       '{"event_type":"' || event_type || '","k":' || CAST(CAST(json_extract(props, '$.k') AS INT) AS VARCHAR) || '}'
         AS out FROM events
"""

ACTIVITY_TIME_FORMATS = ["yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd'T'HH:mm:ss"]


def parse_activity_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activity-line times in either of two formats; the first format that parses wins."""
    msgs = of_topic(_t(spark, data_dir)["messages"], "user.log")
    time_text = F.split(value_text(), ";").getItem(1)
    return msgs.select("part_id", "msg_offset", parse_timestamp(time_text, ACTIVITY_TIME_FORMATS).alias("time"))


EXPECTED_PARSE_TIMESTAMP_SQL = """
SELECT part_id, msg_offset,
       coalesce(try_strptime(string_split(decode(msg_value), ';')[2], '%Y-%m-%d %H:%M:%S'),
                try_strptime(string_split(decode(msg_value), ';')[2], '%Y-%m-%dT%H:%M:%S')) AS time
FROM messages WHERE topic = 'user.log'
"""

PERIOD_UNITS = ["day", "week", "month", "quarter", "year"]


def calendar_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order's day, ISO week, month, quarter and year with [start, end) and label."""
    o = _t(spark, data_dir)["orders"].select("o_orderkey", F.to_date("o_orderdate").alias("d"))
    periods = []
    for unit in PERIOD_UNITS:
        start = period_start(F.col("d"), unit)
        label = F.when(start.isNotNull(), period_label(start, unit))
        periods.append(F.struct(F.lit(unit).alias("unit"), start.alias("start"),
                                period_end(start, unit).alias("end"), label.alias("label")))
    return o.select("o_orderkey", F.inline(F.array(*periods)))


EXPECTED_CALENDAR_PERIOD_SQL = """
WITH o AS (SELECT o_orderkey, CAST(o_orderdate AS DATE) AS d FROM orders)
SELECT o_orderkey, 'day' AS unit, d AS start, CAST(d + INTERVAL 1 DAY AS DATE) AS "end", strftime(d, '%Y-%m-%d') AS label FROM o
UNION ALL SELECT o_orderkey, 'week', CAST(date_trunc('week', d) AS DATE), CAST(date_trunc('week', d) + INTERVAL 7 DAY AS DATE),
  strftime(date_trunc('week', d), '%G-W%V') FROM o
UNION ALL SELECT o_orderkey, 'month', CAST(date_trunc('month', d) AS DATE), CAST(date_trunc('month', d) + INTERVAL 1 MONTH AS DATE),
  strftime(d, '%Y-%m') FROM o
UNION ALL SELECT o_orderkey, 'quarter', CAST(date_trunc('quarter', d) AS DATE),
  CAST(date_trunc('quarter', d) + INTERVAL 3 MONTH AS DATE), CAST(year(d) AS VARCHAR) || '-Q' || CAST(quarter(d) AS VARCHAR) FROM o
UNION ALL SELECT o_orderkey, 'year', CAST(date_trunc('year', d) AS DATE), CAST(date_trunc('year', d) + INTERVAL 1 YEAR AS DATE),
  CAST(year(d) AS VARCHAR) FROM o
"""


def period_expand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order expanded into the weeks between its order date and its last ship date,
    starting with the week that contains the earlier of the two."""
    t = _t(spark, data_dir)
    last_ship = t["lineitem"].groupBy("l_orderkey").agg(F.max("l_shipdate").alias("shipped"))
    o = t["orders"].join(last_ship, F.col("o_orderkey") == F.col("l_orderkey"))
    first = F.least(F.to_date("o_orderdate"), F.to_date("shipped"))
    last = F.greatest(F.to_date("o_orderdate"), F.to_date("shipped"))
    weeks = F.sequence(period_start(first, "week"), last, F.expr("INTERVAL 7 DAYS"))
    return o.select("o_orderkey", F.explode(weeks).alias("week_start"))


EXPECTED_PERIOD_EXPAND_SQL = """
WITH s AS (SELECT l_orderkey, max(l_shipdate) AS shipped FROM lineitem GROUP BY 1),
o AS (SELECT o_orderkey, CAST(date_trunc('week', least(CAST(o_orderdate AS DATE), CAST(shipped AS DATE))) AS DATE) AS ws,
             greatest(CAST(o_orderdate AS DATE), CAST(shipped AS DATE)) AS se
      FROM orders JOIN s ON o_orderkey = l_orderkey)
SELECT o_orderkey, CAST(w AS DATE) AS week_start FROM o, unnest(generate_series(ws, se, INTERVAL 7 DAY)) AS t(w)
"""


# --------------------------------------------------------------------------
# User functions.
# --------------------------------------------------------------------------

@F.pandas_udf(IntegerType())
def word_total(names: pd.Series) -> pd.Series:
    """Number of words in each text (vectorised over an Arrow batch)."""
    return names.fillna("").str.split().str.len().astype("int32")


def scalar_udf(spark: SparkSession, data_dir: str) -> DataFrame:
    """A vectorised user function used in SELECT, WHERE and GROUP BY."""
    p = _t(spark, data_dir)["part"]
    return p.filter(word_total("p_type") >= 1).groupBy(word_total("p_name").alias("words")) \
        .agg(F.count(F.lit(1)).alias("n"))


EXPECTED_SCALAR_UDF_SQL = """
SELECT CAST(len(list_filter(string_split_regex(coalesce(p_name, ''), '\\s+'), lambda x: x <> '')) AS INT) AS words,
       count(*) AS n FROM part
WHERE len(list_filter(string_split_regex(coalesce(p_type, ''), '\\s+'), lambda x: x <> '')) >= 1 GROUP BY 1
"""

PRICE_BANDS = [(0.0, "low"), (100000.0, "mid"), (250000.0, "high")]  # lower bound of each price band


def _band_partition(batches):
    bounds = pd.Series([b for b, _ in PRICE_BANDS])  # one shared lookup per partition
    names = [n for _, n in PRICE_BANDS]
    for pdf in batches:
        price = pdf["o_totalprice"]
        idx = bounds.searchsorted(price.fillna(0.0), side="right") - 1
        bands = [None if pd.isna(p) else names[max(i, 0)] for p, i in zip(price, idx)]
        yield pd.DataFrame({"o_orderkey": pdf["o_orderkey"], "band": bands})


def map_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-partition user code with one shared resource: price bands of orders."""
    o = _t(spark, data_dir)["orders"].select("o_orderkey", "o_totalprice")
    return o.mapInPandas(_band_partition, "o_orderkey bigint, band string")


EXPECTED_MAP_PARTITIONS_SQL = """
SELECT o_orderkey, CASE WHEN o_totalprice >= 250000 THEN 'high' WHEN o_totalprice >= 100000 THEN 'mid'
                        WHEN o_totalprice IS NOT NULL THEN 'low' END AS band FROM orders
"""
