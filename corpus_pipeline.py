"""From raw documents to packed training sequences, in four stages.

Toxic documents go, one of each group of near-duplicates stays, secrets are
blanked out, and the remaining texts are packed. ``run`` writes what each stage
returns as Parquet under the shared checkpoint folder and reads it for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm.balanced_packing import pack_balanced
from keelson.llm.near_duplicates import near_duplicate_groups
from keelson.llm.secrets import redact_secrets
from keelson.llm.toxicity import score_documents, train_model
from keelson.session import scratch_path
from keelson.sources.tables import load_table

#: Documents with at least this toxicity are rejected.
MOST_TOXICITY = 0.5


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the model learned from the folder's labels does not call toxic."""
    scored = score_documents(docs, train_model(docs, load_table(spark, sf_dir, "labels")))
    return scored.where(F.col("toxicity") < MOST_TOXICITY).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group whose five-word shingles are 80 per cent alike, that of the least ``doc_id``.

    Rows are told apart by a number of their own, so ids may repeat or be null;
    a row without an id stays only if its group has no other. The numbers are
    written once, as a repeated task could deal them out differently.
    """
    folder = scratch_path(spark, "numbered")
    docs.withColumn("_row", F.monotonically_increasing_id()).write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")
    groups = near_duplicate_groups(rows.select(F.col("_row").alias("doc_id"), "text")).select(
        F.col("doc_id").alias("_row"), F.col("component_id").alias("_group"))
    groups.where("_row != _group").write.parquet(f"{folder}/copies")
    copies = spark.read.parquet(f"{folder}/copies")
    members = copies.unionAll(copies.select(F.col("_group").alias("_row"), "_group").distinct()).join(
        rows.select("_row", "doc_id"), "_row")
    first = members.groupBy("_group").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row"))["_row"].alias("_row"))
    return rows.join(members.join(first, "_row", "left_anti"), "_row", "left_anti").select(docs.columns)


def blank_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with a placeholder for each secret."""
    return redact_secrets(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences of token ids, about equal in cost."""
    return pack_balanced(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("secrets", blank_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a data folder."""
    folder = scratch_path(spark, "corpus")
    docs = load_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
