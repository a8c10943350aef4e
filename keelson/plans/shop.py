"""Shop marts: spending per client, purchases per item, units per segment.

The shop vocabulary (client, item, transaction) is mapped onto the order
tables: a client is a customer, an item is a part priced at its retail price,
and a transaction is an order line (the order's customer buys the line's part
in the line's quantity). Prices and quantities are truncated to integers
before multiplying, and sums are 64-bit.

``client_spending`` runs as a declared pipeline: the three extracts are
checked for NULLs and negative values before the transform, the mart is
checked before it is loaded, and the load is a Parquet write. After a failed
check the mart is still computed and returned, but not loaded.
"""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.operators.pipeline import Load, Transform, run_pipeline
from keelson.operators.quality import Check, enforce, not_negative, not_null, run_checks
from keelson.session import scratch_path
from keelson.sources.tables import Tables

_log = logging.getLogger(__name__)

INT_PRICE = "CAST(try_cast(price AS INT) AS BIGINT)"
INT_QUANTITY = "CAST(try_cast(quantity AS INT) AS BIGINT)"


def shop_extracts(tables: Tables) -> dict[str, DataFrame]:
    """The client, item and transaction extracts over the order tables."""
    client = tables["customer"].select(
        F.col("c_custkey").alias("id"), F.col("c_name").alias("name"),
        F.col("c_mktsegment").alias("segment"))
    item = tables["part"].select(
        F.col("p_partkey").alias("id"), F.col("p_name").alias("name"),
        F.col("p_retailprice").alias("price"))
    orders = tables["orders"].select("o_orderkey", "o_custkey")
    lines = tables["lineitem"].select("l_orderkey", "l_partkey", "l_quantity")
    transaction = orders.join(lines, orders.o_orderkey == lines.l_orderkey).select(
        F.col("o_custkey").alias("client_id"), F.col("l_partkey").alias("item_id"),
        F.col("l_quantity").alias("quantity"))
    return {"client": client, "item": item, "transaction": transaction}


def extract_checks() -> dict[str, list[Check]]:
    """NULL and sign checks on each extract, as run before any transform."""
    return {
        "client": [not_null("client_id_not_null", "id"), not_null("client_name_not_null", "name")],
        "item": [
            not_null("item_id_not_null", "id"),
            not_null("item_name_not_null", "name"),
            not_null("item_price_not_null", "price"),
            not_negative("item_price_not_negative", F.expr(INT_PRICE)),
        ],
        "transaction": [
            not_null("transaction_client_not_null", "client_id"),
            not_null("transaction_item_not_null", "item_id"),
            not_null("transaction_quantity_not_null", "quantity"),
            not_negative("transaction_quantity_not_negative", F.expr(INT_QUANTITY)),
        ],
    }


CLIENT_SPENDING_SQL = f"""
SELECT c.id AS c_custkey, c.name AS c_name, s.total_spending
FROM client c
LEFT JOIN (
    SELECT t.client_id, SUM(CAST(try_cast(i.price AS INT) AS BIGINT) * {INT_QUANTITY}) AS total_spending
    FROM transaction t JOIN item i ON t.item_id = i.id
    GROUP BY t.client_id
) s ON c.id = s.client_id
"""

# Pre-aggregate quantities per item before joining the item table: the price
# is constant per item, so sum(price * q) = price * sum(q) and the join then
# sees one row per item instead of one per order line.
ITEM_PURCHASE_SQL = f"""
SELECT i.id AS p_partkey, i.name AS p_name,
       CAST(try_cast(i.price AS INT) AS BIGINT) * q.units AS total_purchase
FROM item i
JOIN (
    SELECT t.item_id, SUM({INT_QUANTITY}) AS units
    FROM transaction t LEFT SEMI JOIN client c ON t.client_id = c.id
    GROUP BY t.item_id
) q ON i.id = q.item_id
"""

SEGMENT_PURCHASE_SQL = f"""
SELECT i.id AS p_partkey, i.name AS p_name, q.units
FROM item i
JOIN (
    SELECT t.item_id, SUM({INT_QUANTITY}) AS units
    FROM transaction t LEFT SEMI JOIN client c ON t.client_id = c.id AND c.segment = :segment
    WHERE try_cast(t.quantity AS INT) > 0
    GROUP BY t.item_id
) q ON i.id = q.item_id
"""

# DuckDB statements of the same results over the raw tables; tests compare
# the Spark jobs with them. DuckDB rounds when casting to INTEGER, so the
# truncation is explicit.
EXPECTED_CLIENT_SPENDING_SQL = """
SELECT c.c_custkey, c.c_name, s.total_spending
FROM customer c LEFT JOIN (
  SELECT o.o_custkey, SUM(CAST(trunc(p.p_retailprice) AS BIGINT) * CAST(trunc(l.l_quantity) AS BIGINT)) AS total_spending
  FROM orders o JOIN lineitem l ON o.o_orderkey = l.l_orderkey JOIN part p ON l.l_partkey = p.p_partkey
  GROUP BY o.o_custkey) s ON c.c_custkey = s.o_custkey
"""

EXPECTED_ITEM_PURCHASE_SQL = """
SELECT p.p_partkey, p.p_name,
       SUM(CAST(trunc(p.p_retailprice) AS BIGINT) * CAST(trunc(l.l_quantity) AS BIGINT)) AS total_purchase
FROM orders o JOIN customer c ON o.o_custkey = c.c_custkey
JOIN lineitem l ON o.o_orderkey = l.l_orderkey JOIN part p ON l.l_partkey = p.p_partkey
GROUP BY p.p_partkey, p.p_name
"""

EXPECTED_SEGMENT_PURCHASE_SQL = """
SELECT p.p_partkey, p.p_name, SUM(CAST(trunc(l.l_quantity) AS BIGINT)) AS units
FROM orders o JOIN customer c ON o.o_custkey = c.c_custkey
JOIN lineitem l ON o.o_orderkey = l.l_orderkey JOIN part p ON l.l_partkey = p.p_partkey
WHERE c.c_mktsegment = 'BUILDING' AND CAST(trunc(l.l_quantity) AS BIGINT) > 0
GROUP BY p.p_partkey, p.p_name
"""

EXPECTED_SHOP_EXTRACT_CHECKS_SQL = """
SELECT * FROM (VALUES
 ('client_id_not_null', (SELECT count(*) FROM customer WHERE c_custkey IS NULL) = 0),
 ('client_name_not_null', (SELECT count(*) FROM customer WHERE c_name IS NULL) = 0),
 ('item_id_not_null', (SELECT count(*) FROM part WHERE p_partkey IS NULL) = 0),
 ('item_name_not_null', (SELECT count(*) FROM part WHERE p_name IS NULL) = 0),
 ('item_price_not_null', (SELECT count(*) FROM part WHERE p_retailprice IS NULL) = 0),
 ('item_price_not_negative', (SELECT count(*) FROM part WHERE trunc(p_retailprice) < 0) = 0),
 ('transaction_client_not_null', (SELECT count(*) FROM orders o JOIN lineitem l ON o.o_orderkey = l.l_orderkey WHERE o.o_custkey IS NULL) = 0),
 ('transaction_item_not_null', (SELECT count(*) FROM orders o JOIN lineitem l ON o.o_orderkey = l.l_orderkey WHERE l.l_partkey IS NULL) = 0),
 ('transaction_quantity_not_null', (SELECT count(*) FROM orders o JOIN lineitem l ON o.o_orderkey = l.l_orderkey WHERE l.l_quantity IS NULL) = 0),
 ('transaction_quantity_not_negative', (SELECT count(*) FROM orders o JOIN lineitem l ON o.o_orderkey = l.l_orderkey WHERE trunc(l.l_quantity) < 0) = 0)
) AS t(check_name, passed)
"""


def _mart(spark: SparkSession, data_dir: str, name: str, sql: str,
          result_checks: list[Check], params: dict | None = None) -> DataFrame:
    root = scratch_path(spark, name)
    out, staged = os.path.join(root, "mart"), os.path.join(root, "transaction")
    extracts = shop_extracts(Tables(spark, data_dir))
    # Orders and lines are joined once; the checks and the mart read the result.
    extracts["transaction"].write.parquet(staged)
    result = run_pipeline(
        spark,
        extracts=extracts | {"transaction": spark.read.parquet(staged)},
        extract_checks=extract_checks(),
        # The mart is persisted: its checks and its load read one computation.
        transforms=[Transform(name, sql, checks=tuple(result_checks), persist=True)],
        loads=[Load(name, out)],
        params=params,
        raise_on_failure=False,
    )
    if result.failed:
        _log.warning("%s is not loaded; failed checks: %s", name, ", ".join(result.failed))
        return result.views[name]
    return spark.read.parquet(out)


def client_spending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total spending per customer; NULL for customers without priced purchases."""
    checks = [not_null("id_not_null", "c_custkey"), not_null("name_not_null", "c_name"),
              not_negative("spending_not_negative", F.col("total_spending"))]
    return _mart(spark, data_dir, "client_spending", CLIENT_SPENDING_SQL, checks)


def item_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase value per item bought by known customers."""
    checks = [not_null("id_not_null", "p_partkey"),
              not_negative("purchase_not_negative", F.col("total_purchase"))]
    return _mart(spark, data_dir, "item_purchase", ITEM_PURCHASE_SQL, checks)


def segment_purchase(spark: SparkSession, data_dir: str, segment: str = "BUILDING") -> DataFrame:
    """Units of each item sold to customers of one market segment (positive quantities)."""
    checks = [not_null("id_not_null", "p_partkey"), Check("units_positive", broken=F.col("units") <= 0)]
    return _mart(spark, data_dir, "segment_purchase", SEGMENT_PURCHASE_SQL, checks,
                 params={"segment": segment})


def shop_extract_checks(spark: SparkSession, data_dir: str, fail_on_error: bool = True) -> DataFrame:
    """Every extract check with its outcome; raises when any check failed."""
    extracts = shop_extracts(Tables(spark, data_dir))
    frames = [run_checks(extracts[name], checks) for name, checks in extract_checks().items()]
    results = frames[0].unionByName(frames[1]).unionByName(frames[2]).select("check_name", "passed")
    results = spark.createDataFrame(results.collect(), results.schema)
    if fail_on_error:
        enforce(results)
    return results
