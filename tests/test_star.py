import pytest

from keelson.functions.random import normal, uniform
from keelson.plans import star as P
from oracle import assert_same_rows

# Registered name -> job function name in the relational module.
JOBS = {
    "project": "project",
    "filter_compare": "filter_compare",
    "filter_in": "filter_in",
    "filter_string": "filter_string",
    "filter_null": "filter_null",
    "flat_map": "flat_map",
    "conform_schema": "conform_schema",
    "join_inner": "join_inner",
    "join_outer": "join_outer",
    "join_semi": "join_semi",
    "join_theta_semi": "join_theta_semi",
    "join_anti": "join_anti",
    "join_multiway": "join_multiway",
    "join_null_safe": "join_null_safe",
    "join_dimension": "join_dimension",
    "cogroup": "cogroup_orders",
    "agg_global": "agg_global",
    "agg_grouped": "agg_grouped",
    "agg_having": "agg_having",
    "agg_by_expression": "agg_by_expression",
    "distinct": "distinct_statuses",
    "count_distinct": "count_distinct",
    "agg_last": "agg_last",
    "group_collect": "group_collect",
    "word_count": "word_count",
    "daily_stats": "daily_stats",
    "observe_counts": "observe_counts",
    "top_k_per_group": "top_orders_per_segment",
    "order_by": "order_by",
    "sort_within": "sort_within",
    "limit": "limit_orders",
    "top_k": "top_orders",
    "union_all": "union_all",
    "union_distinct": "union_distinct",
    "intersect": "intersect_nations",
    "except": "except_nations",
    "subqueries": "subqueries",
    "fn_string": "fn_string",
    "fn_math": "fn_math",
    "fn_bitwise": "fn_bitwise",
    "fn_case": "fn_case",
    "fn_cast": "fn_cast",
    "fn_nested": "fn_nested",
    "fn_json": "fn_json",
    "parse_timestamp": "parse_activity_times",
    "calendar_period": "calendar_period",
    "period_expand": "period_expand",
    "scalar_udf": "scalar_udf",
    "map_partitions": "map_partitions",
}


def _job(name):
    return getattr(P, JOBS[name])


def _sql(name):
    return getattr(P, f"EXPECTED_{name.upper()}_SQL")


@pytest.mark.parametrize("name", sorted(JOBS))
def test_relational_job_matches_duckdb(spark, sf, name):
    assert_same_rows(_job(name)(spark, sf), sf, _sql(name), digits=6)


@pytest.mark.parametrize("name", [n for n in sorted(JOBS) if n != "fn_json"])
def test_relational_job_on_odd_rows(spark, odd, name):
    assert_same_rows(_job(name)(spark, odd), odd, _sql(name), digits=6)


def test_approx_distinct_within_bounds(spark, sf):
    from oracle import duckdb_rows
    _, exact = duckdb_rows(sf, "SELECT l_returnflag, count(DISTINCT l_partkey) FROM lineitem GROUP BY 1")
    approx = {r.l_returnflag: r.parts_approx for r in P.approx_distinct(spark, sf).collect()}
    for flag, n in exact:
        assert abs(approx[flag] - n) <= 0.15 * n


def test_sorted_jobs_keep_their_order(spark, sf):
    rows = [(r.o_orderpriority, -r.o_totalprice) for r in P.order_by(spark, sf).collect()]
    assert rows == sorted(rows)
    rows = [(-r.n_orders, r.o_custkey) for r in P.agg_having(spark, sf).collect()]
    assert rows == sorted(rows)


def test_lines_are_sorted_within_partitions(spark, sf):
    from pyspark.sql import functions as F
    parts = {}
    for r in P.sort_within(spark, sf).withColumn("part", F.spark_partition_id()).collect():
        parts.setdefault(r.part, []).append((r.l_orderkey, r.l_linenumber))
    assert all(rows == sorted(rows) for rows in parts.values())
    orders = [{key for key, _ in rows} for rows in parts.values()]
    assert sum(map(len, orders)) == len(set().union(*orders))


def test_random_numbers_depend_on_key_and_seed_alone(spark, sf):
    first = P.order_random_numbers(spark, sf)
    rows = first.toPandas()
    n = len(rows)
    assert abs(rows.u.mean() - 0.5) <= 1.5 / n ** 0.5 and rows.u.between(0, 1, inclusive="left").all()
    assert abs(rows.z.mean()) <= 5 / n ** 0.5 and abs(rows.z.var() - 1) <= 8 / n ** 0.5 and abs(rows.u.corr(rows.z)) <= 5 / n ** 0.5
    again = spark.read.parquet(f"{sf}/orders.parquet").repartition(13).select("o_orderkey", uniform(5, "o_orderkey").alias("u"), normal(5, "o_orderkey").alias("z"))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, first.collect()))
    assert not set(rows.u) & set(P.order_random_numbers(spark, sf, seed=6).toPandas().u)
