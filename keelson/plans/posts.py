"""Jobs over social posts: validation with sentiment, profiles, word counts and text features.

Documents are posts rows (repeated rows count as separate documents). Token
features use lower-cased word tokens; models are fitted with ``pyspark.ml``
estimators whose statistics are distributed aggregations.
"""

from __future__ import annotations

import os

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, HashingTF, NGram, SQLTransformer, StopWordsRemover, Word2Vec
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.functions.nulls import is_defined
from keelson.functions.text import STOP_WORDS, lexicon_sentiment, whitespace_words, word_tokens
from keelson.operators.features import as_array
from keelson.operators.validation import index_sink, validate_fields, validate_required
from keelson.session import scratch_path
from keelson.sources.tables import Tables

POST_COLUMNS = ["id", "date", "text", "author_name", "retweets", "likes", "latitude", "longitude"]
CSV_NULL = "\\N"  # marks a NULL field in post CSV text, so empty strings stay empty

TOKENIZE_SQL = (
    "SELECT *, filter(split(lower(coalesce(text, '')), '[^A-Za-z0-9_]'), t -> t != '') AS tokens FROM __THIS__"
)


def _posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir)["posts"]


def tokenized(posts: DataFrame) -> DataFrame:
    return posts.withColumn("tokens", word_tokens("text"))


def read_posts_csv(spark: SparkSession, path: str) -> DataFrame:
    """Posts from CSV text, the header naming the fields; every field is a string."""
    return (spark.read.option("header", "true").option("multiLine", "true").option("escape", '"')
            .option("nullValue", CSV_NULL).csv(path))


def write_posts_csv(posts: DataFrame, path: str) -> None:
    (posts.write.option("header", "true").option("escape", '"').option("nullValue", CSV_NULL)
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false").csv(path))


# --------------------------------------------------------------------------
# Validation, sentiment and index outputs.
# --------------------------------------------------------------------------

REQUIRED = [("text", "Text field should not be empty"), ("date", "Date field should not be empty")]


def validate_and_label(posts: DataFrame) -> DataFrame:
    """Status and reason from the required fields; valid records get a sentiment."""
    validate_fields(posts, POST_COLUMNS)
    checked = validate_required(posts, REQUIRED)
    return checked.withColumn("sentiment", F.when(F.col("status") == "ok", lexicon_sentiment("text")))


def post_validation_sentiment_from(spark: SparkSession, posts: DataFrame) -> DataFrame:
    """Validate posts, label valid ones, write valid and invalid records to separate indexes."""
    root = scratch_path(spark, "post_validation")
    good, bad = index_sink(validate_and_label(posts), os.path.join(root, "valid"), os.path.join(root, "invalid"))
    cols = ["id", "status", "reason", "sentiment"]
    return good.select(*cols).unionByName(bad.select(*cols))


def post_validation_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation and sentiment over the posts table."""
    return post_validation_sentiment_from(spark, _posts(spark, data_dir))


def null_marker_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per column: rows, really defined values, and values that are the text 'null'."""
    posts = _posts(spark, data_dir)
    aggs = [F.count(F.lit(1)).alias("_total")]
    for c in POST_COLUMNS:
        aggs += [F.count_if(is_defined(c)).alias(f"d_{c}"), F.count_if(F.col(c) == "null").alias(f"n_{c}")]
    row = posts.agg(*aggs)
    entries = [F.struct(F.lit(c).alias("column_name"), F.col("_total").alias("total"),
                        F.col(f"d_{c}").alias("defined"), F.col(f"n_{c}").alias("nullified_nulls"))
               for c in POST_COLUMNS]
    return row.select(F.inline(F.array(*entries)))


def post_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Case-sensitive whitespace-separated word counts over all post texts."""
    words = _posts(spark, data_dir).select(F.explode(whitespace_words("text")).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), "word")


# --------------------------------------------------------------------------
# Token features.
# --------------------------------------------------------------------------

def post_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word tokens of each post, with and without stop words."""
    tokens = tokenized(_posts(spark, data_dir))
    remover = StopWordsRemover(inputCol="tokens", outputCol="content_tokens", stopWords=STOP_WORDS,
                               caseSensitive=True)
    return remover.transform(tokens).select("id", "tokens", "content_tokens",
                                            F.size("tokens").alias("n_tokens"))


def post_bigrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consecutive token pairs of each post."""
    return NGram(n=2, inputCol="tokens", outputCol="bigrams").transform(
        tokenized(_posts(spark, data_dir))).select("id", "bigrams")


def top_vocabulary(tokens: DataFrame, size: int, min_df: int) -> list[str]:
    """The ``size`` terms with the highest corpus count among terms in at least ``min_df`` documents.

    Counts are distributed aggregations; only the chosen terms reach the driver.
    """
    per_doc = tokens.select(F.explode(F.array_distinct("tokens")).alias("term")).groupBy("term") \
        .agg(F.count(F.lit(1)).alias("df"))
    totals = tokens.select(F.explode("tokens").alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("tf"))
    ranked = totals.join(per_doc.filter(F.col("df") >= min_df), "term") \
        .orderBy(F.desc("tf"), F.asc("term")).limit(size)
    return [r.term for r in ranked.collect()]


def post_term_counts(spark: SparkSession, data_dir: str, size: int = 3, min_df: int = 2) -> DataFrame:
    """Counts of each post's terms over a small corpus-fitted vocabulary."""
    tokens = tokenized(_posts(spark, data_dir)).select("id", "tokens").persist()
    vocab = top_vocabulary(tokens, size, min_df)

    def occurrences(term: str) -> F.Column:
        return F.size(F.filter("tokens", lambda x: x == F.lit(term))).cast("bigint")

    entries = [F.struct(F.lit(i).alias("term_index"), F.lit(t).alias("term"), occurrences(t).alias("n"))
               for i, t in enumerate(vocab)]
    if not entries:
        return spark.createDataFrame([], "id string, term_index int, term string, n bigint")
    counted = tokens.select("id", F.inline(F.array(*entries)))
    return counted.filter(F.col("n") > 0)


def post_tfidf(spark: SparkSession, data_dir: str, buckets: int = 20) -> DataFrame:
    """Hashed term frequencies (MurmurHash3, seed 42) weighted by smoothed IDF."""
    tokens = tokenized(_posts(spark, data_dir)).select("id", "tokens")
    tf = HashingTF(inputCol="tokens", outputCol="tf", numFeatures=buckets).transform(tokens)
    weighted = IDF(inputCol="tf", outputCol="tfidf").fit(tf).transform(tf)
    exploded = weighted.select("id", F.posexplode(F.arrays_zip(as_array("tf").alias("t"),
                                                               as_array("tfidf").alias("w"))).alias("bucket", "e"))
    return exploded.filter(F.col("e.t") > 0).select(
        "id", F.col("bucket").cast("int"), F.col("e.t").cast("bigint").alias("tf"), F.col("e.w").alias("weight"))


def post_word_vectors(spark: SparkSession, data_dir: str, size: int = 3, seed: int = 42) -> DataFrame:
    """Three-dimensional word embeddings; each post is the mean vector of its tokens.

    Training is spread over the session's default parallelism (each partition
    trains on its shard and the vectors are merged per iteration).
    """
    tokens = tokenized(_posts(spark, data_dir)).select("id", "tokens")
    parts = max(1, spark.sparkContext.defaultParallelism)
    model = Word2Vec(vectorSize=size, minCount=0, inputCol="tokens", outputCol="vec", seed=seed,
                     numPartitions=parts).fit(tokens)
    return model.transform(tokens).select("id", as_array("vec").alias("vector"))


def text_classifier_pipeline(features: int = 1000, iterations: int = 10, reg: float = 0.001) -> Pipeline:
    """Tokenize (SQL stage) -> hashed term frequencies -> logistic regression."""
    return Pipeline(stages=[
        SQLTransformer(statement=TOKENIZE_SQL),
        HashingTF(inputCol="tokens", outputCol="features", numFeatures=features),
        LogisticRegression(maxIter=iterations, regParam=reg, featuresCol="features", labelCol="label"),
    ])


def post_text_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on labelled posts, save and reload the model, score the unlabelled posts."""
    t = Tables(spark, data_dir)
    posts, labels = t["posts"], t["post_labels"]
    training = posts.join(labels, posts.id == labels.post_id).select("id", "text", "label")
    path = os.path.join(scratch_path(spark, "post_text_classifier"), "model")
    text_classifier_pipeline().fit(training).write().save(path)
    model = PipelineModel.load(path)
    unlabelled = posts.join(labels, posts.id == labels.post_id, "left_anti").select("id", "text")
    scored = model.transform(unlabelled)
    return scored.select("id", as_array("probability")[1].alias("probability"), "prediction")


EXPECTED_NULL_MARKER_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) AS total, "
    f"count(*) FILTER (WHERE {c} IS NOT NULL AND {c} <> '' AND {c} <> 'null') AS defined, "
    f"count(*) FILTER (WHERE {c} = 'null') AS nullified_nulls FROM posts" for c in POST_COLUMNS)
