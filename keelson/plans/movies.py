"""Rating analytics and item-based recommendation over movie ratings.

Aggregations count or sum rating rows (repeats included unless a job says
otherwise); rankings break ties on the smaller id. Similarity uses the latest
rating per (user, movie); recommendation and the streaming recommender reuse
the same neighbour lists.
"""

from __future__ import annotations

import os

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, RFormula
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.functions.times import period_end, period_label, period_start
from keelson.operators.features import as_array, assemble, frequency_index
from keelson.operators.quality import report
from keelson.operators.recommend import item_neighbours, item_similarities, latest_ratings, recommend_unseen
from keelson.operators.relational import join_small_dimension, latest_by_key, numbered_keys, top_k, top_k_per_group
from keelson.session import scratch_path
from keelson.sources.tables import Tables
from keelson.streaming.runner import BatchFolders, run_available
from keelson.streaming.sources import file_stream

RATING_FIELDS = [("user_id", "bigint"), ("movie_id", "bigint"), ("rating", "int"), ("rated_at", "bigint")]


def movie_audience_profile(spark: SparkSession, data_dir: str, movie_id: int = 14) -> DataFrame:
    """Rating counts of one movie by gender, by age band, and by both."""
    t = Tables(spark, data_dir)
    rated = join_small_dimension(t["ratings"].filter(F.col("movie_id") == movie_id), t["raters"], "user_id")
    rated.select("gender", "age").createOrReplaceTempView("movie_raters")
    return spark.sql("""
        SELECT CASE grouping_id(gender, age) WHEN 1 THEN 'gender' WHEN 2 THEN 'age' ELSE 'gender_age' END
                 AS grouping,
               gender, age, count(*) AS n
        FROM movie_raters GROUP BY GROUPING SETS ((gender), (age), (gender, age))
    """)


def segment_top_movies(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k most-rated known titles within each rater age band."""
    t = Tables(spark, data_dir)
    counts = join_small_dimension(t["ratings"], t["raters"].select("user_id", "age"), "user_id") \
        .groupBy("age", "movie_id").agg(F.count(F.lit(1)).alias("n_ratings"))
    titled = join_small_dimension(counts, t["movies"].select("movie_id", "title"), "movie_id")
    return top_k_per_group(titled, ["age"], [F.desc("n_ratings"), F.asc("movie_id")], k).select(
        "age", F.col("rank").cast("int"), "movie_id", "title", "n_ratings")


def movie_rating_leaders(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k movies with the highest sum of ratings, with their titles."""
    t = Tables(spark, data_dir)
    sums = t["ratings"].groupBy("movie_id").agg(F.sum("rating").cast("bigint").alias("rating_sum"))
    leaders = top_k(sums, [F.desc("rating_sum"), F.asc("movie_id")], k)
    return leaders.join(t["movies"].select("movie_id", "title"), "movie_id", "left").select(
        F.col("rank").cast("int"), "movie_id", "title", "rating_sum")


def rater_leaders(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k users with the most rating rows."""
    counts = Tables(spark, data_dir)["ratings"].groupBy("user_id").agg(F.count(F.lit(1)).alias("n_ratings"))
    return top_k(counts, [F.desc("n_ratings"), F.asc("user_id")], k).select(
        F.col("rank").cast("int"), "user_id", "n_ratings")


def rater_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's distinct rated movies, ascending, stored keyed by user."""
    pairs = Tables(spark, data_dir)["ratings"].select("user_id", "movie_id").distinct()
    history = pairs.groupBy("user_id").agg(F.sort_array(F.collect_list("movie_id")).alias("movie_ids"))
    out = scratch_path(spark, "rater_history")
    history.write.parquet(out)
    return spark.read.parquet(out)


def movie_genre_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating count and average rating per genre (a rating counts once per genre of its movie).

    Ratings are first reduced to count and sum per movie, so the genre
    expansion touches one row per movie, not one per rating.
    """
    t = Tables(spark, data_dir)
    per_movie = t["ratings"].groupBy("movie_id").agg(F.count(F.lit(1)).alias("_n"), F.sum("rating").alias("_s"))
    genres = t["movies"].select("movie_id", F.explode(F.split("genres", r"\|")).alias("genre"))
    return per_movie.join(genres, "movie_id").groupBy("genre").agg(
        F.sum("_n").cast("bigint").alias("n_ratings"), (F.sum("_s") / F.sum("_n")).cast("double").alias("avg_rating"))


PERIOD_UNITS = ["week", "month", "quarter", "year"]


def rating_period_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings per calendar week, month, quarter and year, with labelled [start, end) bounds.

    Ratings are counted per day first; each day then expands into its four periods.
    """
    ratings = Tables(spark, data_dir)["ratings"]
    days = ratings.groupBy(F.to_date(F.timestamp_seconds("rated_at")).alias("d")).agg(F.count(F.lit(1)).alias("_n"))
    periods = []
    for unit in PERIOD_UNITS:
        start = period_start(F.col("d"), unit)
        periods.append(F.struct(F.lit(unit).alias("unit"), period_label(start, unit).alias("label"),
                                start.alias("period_start"), period_end(start, unit).alias("period_end")))
    expanded = days.select("_n", F.explode(F.array(*periods)).alias("p")).select("p.*", "_n")
    return expanded.groupBy("unit", "label", "period_start", "period_end").agg(
        F.sum("_n").cast("bigint").alias("n"))


def rater_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occupations indexed by frequency (ties: smaller code) and one-hot encoded, last dropped."""
    raters = frequency_index(Tables(spark, data_dir)["raters"], "occupation", "occupation_index")
    encoded = OneHotEncoder(inputCol="occupation_index", outputCol="vec", dropLast=True).fit(raters).transform(raters)
    return encoded.select("user_id", "occupation_index", as_array("vec").alias("one_hot"))


def rater_rformula(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features and label from ``rating ~ gender + occupation`` over rated movies."""
    t = Tables(spark, data_dir)
    joined = join_small_dimension(t["ratings"], t["raters"].select("user_id", "gender", "occupation"), "user_id")
    model = RFormula(formula="rating ~ gender + occupation", featuresCol="vec", labelCol="label").fit(joined)
    return model.transform(joined).select("user_id", "movie_id", as_array("vec").alias("features"),
                                          F.col("label").cast("double"))


AGE_BANDS = [1, 18, 25, 35, 45, 50, 56]  # rater age band codes, ascending


def rater_interaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each age-band indicator times the occupation code."""
    raters = Tables(spark, data_dir)["raters"]
    inter = F.array(*[F.when(F.col("age") == b, F.col("occupation").cast("double")).otherwise(F.lit(0.0))
                      for b in AGE_BANDS])
    return raters.select("user_id", inter.alias("interaction"))


# --------------------------------------------------------------------------
# Similarity and recommendation.
# --------------------------------------------------------------------------

def rating_matrix(ratings: DataFrame) -> DataFrame:
    """The latest rating of each (user, movie)."""
    return latest_ratings(ratings, "user_id", "movie_id", "rating", "rated_at")


def movie_neighbours(ratings: DataFrame, k: int = 20, digits: int | None = None) -> DataFrame:
    """Top-k cosine neighbours per movie over the latest rating of each (user, movie)."""
    return item_neighbours(rating_matrix(ratings), "user_id", "movie_id", "rating", k, digits)


def movie_similarity_sampled(spark: SparkSession, data_dir: str, threshold: float = 0.1) -> DataFrame:
    """Every pair of movies that are at least ``threshold`` alike, however many a movie has."""
    pairs = item_similarities(rating_matrix(Tables(spark, data_dir)["ratings"]), "user_id", "movie_id", "rating", threshold)
    return pairs.select(F.col("item").alias("movie_id"), F.col("similar").alias("similar_id"), "similarity")


def movie_similarity(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Each movie's k most similar movies, stored as neighbour lists keyed by movie."""
    neighbours = movie_neighbours(Tables(spark, data_dir)["ratings"], k)
    out = scratch_path(spark, "movie_similarity")
    neighbours.select(F.col("item").alias("movie_id"), "rank", F.col("similar").alias("similar_id"),
                      "similarity").write.parquet(out)
    return spark.read.parquet(out)


def recommend_movies(spark: SparkSession, data_dir: str, k: int = 10, neighbours_k: int = 20) -> DataFrame:
    """Ten unseen movies per user from the neighbours of the movies they rated."""
    ratings = Tables(spark, data_dir)["ratings"]
    neighbours = movie_neighbours(ratings, neighbours_k)
    return recommend_unseen(ratings, neighbours, "user_id", "movie_id", k)


def recommendation_hit_rate(spark: SparkSession, data_dir: str, k: int = 10, neighbours_k: int = 20) -> DataFrame:
    """Where the recommender ranks the movie that each user rated last, once that is hidden from it.

    The hidden movie is that of the user's newest rating; users with one movie
    keep it. The share of users whose hidden movie is recommended is written
    beside the ranks and logged.
    """
    ratings = Tables(spark, data_dir)["ratings"]
    newest = F.max(F.struct("rated_at", "movie_id"))["movie_id"]
    hidden = ratings.groupBy("user_id").agg(
        newest.alias("movie_id"), F.min("movie_id").alias("least"), F.max("movie_id").alias("greatest"),
    ).filter("least < greatest").select("user_id", "movie_id")
    # Both are read more than once, and each time would go through all ratings again.
    out = scratch_path(spark, "recommendation_hit_rate")
    hidden.write.parquet(os.path.join(out, "hidden"))
    hidden = spark.read.parquet(os.path.join(out, "hidden"))
    ratings.join(hidden, ["user_id", "movie_id"], "left_anti").write.parquet(os.path.join(out, "known"))
    known = spark.read.parquet(os.path.join(out, "known"))
    offered = recommend_unseen(known, movie_neighbours(known, neighbours_k, digits=9), "user_id", "movie_id", k)
    hidden.join(offered, ["user_id", "movie_id"], "left").select(
        "user_id", "movie_id", F.col("rank").alias("hit_rank")).write.parquet(os.path.join(out, "ranks"))
    ranks = spark.read.parquet(os.path.join(out, "ranks"))
    report(ranks.agg(F.avg(F.col("hit_rank").isNotNull().cast("double")).alias("hit_share")), os.path.join(out, "report"))
    return ranks


def rating_prediction(spark: SparkSession, data_dir: str, rank: int = 8, regularisation: float = 0.3) -> DataFrame:
    """Predict the rating that each user gave last from all ratings before.

    A prediction is what user and movie usually get, plus what matrix
    factorisation finds in the rest. Movies and users that no other rating
    knows have no such rest, and their usual rating is the mean. The error on
    the predicted ratings is written beside them and logged.
    """
    matrix = Tables(spark, data_dir)["ratings"].groupBy("user_id", "movie_id").agg(
        F.max(F.struct("rated_at", "rating")).alias("last")).select("user_id", "movie_id", "last.*")
    out = scratch_path(spark, "rating_prediction")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(os.path.join(out, name))
        return spark.read.parquet(os.path.join(out, name))

    tested = stored(matrix.groupBy("user_id").agg(
        F.max(F.struct("rated_at", "movie_id", "rating")).alias("t"), F.count(F.lit(1)).alias("n"),
    ).filter("n > 1").select("user_id", "t.movie_id", "t.rating"), "tested")
    training = stored(matrix.join(tested, ["user_id", "movie_id"], "left_anti"), "training")
    mean = training.agg(F.avg("rating")).first()[0]
    # Few ratings pull a user's or movie's usual rating less far from the mean.
    usual = F.sum("rest") / (F.count(F.lit(1)) + 10)
    rests = training.select("user_id", "movie_id", (F.col("rating") - F.lit(mean)).alias("rest"))
    by_movie = stored(rests.groupBy("movie_id").agg(usual.alias("movie_usual")), "movies")
    rests = rests.join(by_movie, "movie_id").withColumn("rest", F.col("rest") - F.col("movie_usual"))
    by_user = stored(rests.groupBy("user_id").agg(usual.alias("user_usual")), "users")
    rests = rests.join(by_user, "user_id").withColumn("rest", (F.col("rest") - F.col("user_usual")).cast("float"))
    # The factorisation takes 32-bit ids only.
    users = stored(numbered_keys(training, "user_id", "u"), "user-numbers")
    items = stored(numbered_keys(training, "movie_id", "m"), "movie-numbers")

    def numbered(df: DataFrame, how: str) -> DataFrame:
        return df.join(users, "user_id", how).join(items, "movie_id", how).withColumns(
            {"u": F.col("u").cast("int"), "m": F.col("m").cast("int")})

    model = ALS(rank=rank, regParam=regularisation, maxIter=10, userCol="u", itemCol="m", ratingCol="rest", seed=1,
                coldStartStrategy="nan").fit(numbered(rests, "inner"))
    scored = model.transform(numbered(tested, "left").fillna(-1, ["u", "m"]))
    usual_rating = F.lit(mean) + F.coalesce("movie_usual", F.lit(0.0)) + F.coalesce("user_usual", F.lit(0.0))
    predictions = stored(scored.join(by_movie, "movie_id", "left").join(by_user, "user_id", "left").select(
        "user_id", "movie_id", "rating",
        (usual_rating + F.nanvl(F.col("prediction").cast("double"), F.lit(0.0))).alias("prediction")), "predictions")
    error, constant = ((F.col("rating") - guess) ** 2 for guess in (F.col("prediction"), F.lit(mean)))
    report(predictions.agg(F.sqrt(F.avg(error)).alias("rmse"), F.sqrt(F.avg(constant)).alias("rmse_of_mean")),
           os.path.join(out, "report"))
    return predictions


def rater_taste_groups(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Raters in ``k`` groups by the share of each genre among the movies they rated."""
    t = Tables(spark, data_dir)
    genres = t["movies"].select("movie_id", F.explode(F.split("genres", r"\|")).alias("genre"))
    counts = join_small_dimension(t["ratings"].select("user_id", "movie_id").distinct(), genres, "movie_id").groupBy("user_id", "genre").agg(
        F.count(F.lit(1)).alias("n"))
    names = [r.genre for r in genres.select("genre").distinct().orderBy("genre").collect()]
    columns = [f"g{i}" for i in range(len(names))]
    tastes = counts.groupBy("user_id").agg(F.sum("n").alias("total"), *(
        F.sum(F.when(F.col("genre") == name, F.col("n")).otherwise(0)).alias(c) for name, c in zip(names, columns)))
    out = scratch_path(spark, "rater_taste_groups")
    tastes.select("user_id", *((F.col(c) / F.col("total")).alias(c) for c in columns)).write.parquet(out)
    rows = assemble(spark.read.parquet(out), columns)
    # Groups are settled when their centres no longer move.
    model = KMeans(k=k, seed=1, maxIter=200, tol=1e-9, predictionCol="taste_group").fit(rows)
    return model.transform(rows).select("user_id", "taste_group")


def stream_recommend(spark: SparkSession, data_dir: str, neighbours_k: int = 20) -> DataFrame:
    """Keep each user's list current from the rating stream.

    Each batch joins its rating events to the neighbour table (events of
    movies without neighbours drop out, so they leave the list unchanged),
    keeps each user's last event by (rated_at, movie_id) and upserts it; the
    stored list is the neighbours of the latest stored event.
    """
    tables = Tables(spark, data_dir)
    neighbours = movie_neighbours(tables["ratings"], neighbours_k)
    out_dir = scratch_path(spark, "stream_recommend")
    neighbours.write.parquet(os.path.join(out_dir, "neighbours"))
    table = spark.read.parquet(os.path.join(out_dir, "neighbours"))
    has_list = table.select(F.col("item").alias("movie_id")).distinct()
    store = BatchFolders(os.path.join(out_dir, "lists"))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        events = batch.join(has_list, "movie_id", "left_semi")
        last = latest_by_key(events, ["user_id"], ["rated_at", "movie_id"], ["movie_id", "rated_at"])
        store.write(last, batch_id)

    stream = file_stream(spark, tables.path("ratings"))
    run_available(stream, os.path.join(out_dir, "_checkpoint"), upsert)
    current = latest_by_key(store.read(spark), ["user_id"], ["rated_at", "movie_id"], ["movie_id"])
    return current.join(table.withColumnRenamed("item", "movie_id"), "movie_id").select(
        "user_id", "rank", F.col("similar").alias("movie_id"), "similarity")


# --------------------------------------------------------------------------
# DuckDB statements of the same results, used by the tests.
# --------------------------------------------------------------------------

EXPECTED_RATINGS_DAT_PARSE_SQL = "SELECT user_id, movie_id, rating, rated_at FROM ratings"

EXPECTED_MOVIE_AUDIENCE_PROFILE_SQL = """
WITH j AS (SELECT x.gender, x.age FROM ratings r JOIN raters x USING (user_id) WHERE r.movie_id = 14)
SELECT 'gender' AS grouping, gender, CAST(NULL AS INT) AS age, count(*) AS n FROM j GROUP BY gender
UNION ALL SELECT 'age', NULL, age, count(*) FROM j GROUP BY age
UNION ALL SELECT 'gender_age', gender, age, count(*) FROM j GROUP BY gender, age
"""

EXPECTED_SEGMENT_TOP_MOVIES_SQL = """
WITH c AS (SELECT x.age, r.movie_id, m.title, count(*) AS n_ratings
           FROM ratings r JOIN raters x USING (user_id) JOIN movies m USING (movie_id) GROUP BY ALL),
k AS (SELECT *, row_number() OVER (PARTITION BY age ORDER BY n_ratings DESC, movie_id) AS rank FROM c)
SELECT age, CAST(rank AS INT) AS rank, movie_id, title, n_ratings FROM k WHERE rank <= 10
"""

EXPECTED_MOVIE_RATING_LEADERS_SQL = """
WITH s AS (SELECT movie_id, CAST(sum(rating) AS BIGINT) AS rating_sum FROM ratings GROUP BY movie_id),
k AS (SELECT *, row_number() OVER (ORDER BY rating_sum DESC, movie_id) AS rank FROM s)
SELECT CAST(rank AS INT) AS rank, k.movie_id, m.title, rating_sum FROM k LEFT JOIN movies m USING (movie_id)
WHERE rank <= 10
"""

EXPECTED_RATER_LEADERS_SQL = """
SELECT CAST(rank AS INT) AS rank, user_id, n_ratings FROM (
  SELECT user_id, count(*) AS n_ratings, row_number() OVER (ORDER BY count(*) DESC, user_id) AS rank
  FROM ratings GROUP BY user_id) WHERE rank <= 10
"""

EXPECTED_RATER_HISTORY_SQL = """
SELECT user_id, list_sort(list(DISTINCT movie_id)) AS movie_ids FROM ratings GROUP BY user_id
"""

EXPECTED_MOVIE_GENRE_COUNTS_SQL = """
SELECT g.genre, count(*) AS n_ratings, avg(r.rating) AS avg_rating
FROM ratings r JOIN (SELECT movie_id, unnest(string_split(genres, '|')) AS genre FROM movies) g USING (movie_id)
GROUP BY g.genre
"""

EXPECTED_RATING_PERIOD_COUNTS_SQL = """
WITH d AS (SELECT CAST(to_timestamp(rated_at) AS DATE) AS d FROM ratings)
SELECT 'week' AS unit, strftime(date_trunc('week', d), '%G-W%V') AS label,
       CAST(date_trunc('week', d) AS DATE) AS period_start,
       CAST(date_trunc('week', d) + INTERVAL 7 DAY AS DATE) AS period_end, count(*) AS n FROM d GROUP BY ALL
UNION ALL
SELECT 'month', strftime(d, '%Y-%m'), CAST(date_trunc('month', d) AS DATE),
       CAST(date_trunc('month', d) + INTERVAL 1 MONTH AS DATE), count(*) FROM d GROUP BY ALL
UNION ALL
SELECT 'quarter', CAST(year(d) AS VARCHAR) || '-Q' || CAST(quarter(d) AS VARCHAR), CAST(date_trunc('quarter', d) AS DATE),
       CAST(date_trunc('quarter', d) + INTERVAL 3 MONTH AS DATE), count(*) FROM d GROUP BY ALL
UNION ALL
SELECT 'year', CAST(year(d) AS VARCHAR), CAST(date_trunc('year', d) AS DATE),
       CAST(date_trunc('year', d) + INTERVAL 1 YEAR AS DATE), count(*) FROM d GROUP BY ALL
"""

EXPECTED_RATER_ONE_HOT_SQL = """
WITH c AS (SELECT occupation, count(*) AS n FROM raters GROUP BY 1),
r AS (SELECT occupation, row_number() OVER (ORDER BY n DESC, occupation) - 1 AS idx FROM c),
k AS (SELECT count(*) AS k FROM c)
SELECT x.user_id, CAST(r.idx AS DOUBLE) AS occupation_index,
       list_transform(range(0, k.k - 1), lambda i: CASE WHEN i = r.idx THEN 1.0 ELSE 0.0 END::DOUBLE) AS one_hot
FROM raters x JOIN r USING (occupation) CROSS JOIN k
"""

EXPECTED_RATER_RFORMULA_SQL = """
WITH j AS (SELECT r.user_id, r.movie_id, r.rating, x.gender, x.occupation FROM ratings r JOIN raters x USING (user_id)),
g AS (SELECT gender, row_number() OVER (ORDER BY count(*) DESC, gender) - 1 AS idx FROM j GROUP BY gender),
k AS (SELECT count(*) AS k FROM g)
SELECT j.user_id, j.movie_id,
       list_concat(list_transform(range(0, k.k - 1), lambda i: CASE WHEN i = g.idx THEN 1.0 ELSE 0.0 END::DOUBLE),
                   [CAST(j.occupation AS DOUBLE)]) AS features,
       CAST(j.rating AS DOUBLE) AS label
FROM j JOIN g USING (gender) CROSS JOIN k
"""

EXPECTED_RATER_INTERACTION_SQL = "SELECT user_id, [" + ", ".join(
    f"CAST(CASE WHEN age = {b} THEN occupation ELSE 0 END AS DOUBLE)" for b in AGE_BANDS) + "] AS interaction FROM raters"

_DUCK_NEIGHBOURS = """
m AS (SELECT user_id, movie_id, arg_max(rating, (rated_at, rating)) AS r FROM ratings GROUP BY ALL),
n AS (SELECT movie_id, sqrt(sum(r * r)) AS norm FROM m GROUP BY movie_id),
d AS (SELECT a.movie_id, b.movie_id AS similar_id, sum(a.r * b.r) AS dot
      FROM m a JOIN m b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id GROUP BY ALL),
s AS (SELECT d.movie_id, d.similar_id, dot / (na.norm * nb.norm) AS similarity
      FROM d JOIN n na ON na.movie_id = d.movie_id JOIN n nb ON nb.movie_id = d.similar_id
      WHERE na.norm > 0 AND nb.norm > 0),
nb AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY round(similarity, 12) DESC,
                                                    similar_id) AS rank
                      FROM s WHERE similarity > 0) WHERE rank <= 20)
"""

EXPECTED_MOVIE_SIMILARITY_SQL = "WITH " + _DUCK_NEIGHBOURS + """
SELECT movie_id, CAST(rank AS INT) AS rank, similar_id, similarity FROM nb
"""

EXPECTED_RECOMMEND_MOVIES_SQL = "WITH " + _DUCK_NEIGHBOURS + """
, seen AS (SELECT DISTINCT user_id, movie_id FROM ratings),
cand AS (SELECT s.user_id, nb.similar_id AS movie_id, max(nb.similarity) AS score
         FROM seen s JOIN nb ON nb.movie_id = s.movie_id GROUP BY ALL),
unseen AS (SELECT * FROM cand c WHERE NOT EXISTS (
             SELECT 1 FROM seen s WHERE s.user_id = c.user_id AND s.movie_id = c.movie_id))
SELECT user_id, CAST(rank AS INT) AS rank, movie_id, score FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY round(score, 12) DESC, movie_id) AS rank FROM unseen)
WHERE rank <= 10
"""

_DUCK_SIMILARITIES = _DUCK_NEIGHBOURS[:_DUCK_NEIGHBOURS.index("nb AS")].rstrip().rstrip(",")

EXPECTED_MOVIE_SIMILARITY_SAMPLED_SQL = "WITH " + _DUCK_SIMILARITIES + """
SELECT movie_id, similar_id, similarity FROM s WHERE movie_id < similar_id AND round(similarity, 9) >= 0.1
"""

EXPECTED_RECOMMENDATION_HIT_RATE_SQL = """
WITH hidden AS (SELECT user_id, arg_max(movie_id, (rated_at, movie_id)) AS movie_id FROM ratings
                GROUP BY user_id HAVING count(DISTINCT movie_id) > 1),
known AS (SELECT * FROM ratings ANTI JOIN hidden USING (user_id, movie_id)),
""" + _DUCK_SIMILARITIES.replace("FROM ratings", "FROM known") + """,
nb AS (SELECT * FROM (SELECT movie_id, similar_id, round(similarity, 9) AS similarity,
         row_number() OVER (PARTITION BY movie_id ORDER BY round(similarity, 9) DESC, similar_id) AS rank
         FROM s WHERE round(similarity, 9) > 0) WHERE rank <= 20),
cand AS (SELECT s.user_id, nb.similar_id AS movie_id, max(nb.similarity) AS score
         FROM (SELECT DISTINCT user_id, movie_id FROM known) s JOIN nb USING (movie_id) GROUP BY ALL),
offered AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, movie_id) AS rank
            FROM cand ANTI JOIN known USING (user_id, movie_id))
SELECT h.user_id, h.movie_id, CAST(o.rank AS INT) AS hit_rank
FROM hidden h LEFT JOIN offered o ON h.user_id = o.user_id AND h.movie_id = o.movie_id AND o.rank <= 10
"""

EXPECTED_STREAM_RECOMMEND_SQL = "WITH " + _DUCK_NEIGHBOURS + """
, last AS (SELECT user_id, arg_max(movie_id, (rated_at, movie_id)) AS movie_id FROM ratings
           WHERE movie_id IN (SELECT movie_id FROM nb) GROUP BY user_id)
SELECT l.user_id, CAST(nb.rank AS INT) AS rank, nb.similar_id AS movie_id, nb.similarity
FROM last l JOIN nb ON nb.movie_id = l.movie_id
"""
