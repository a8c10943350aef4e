import itertools
import math
import random

import numpy as np
import pyarrow as pa
import pytest

from keelson.operators.recommend import Block, _packed, item_neighbours, item_similarities, products, recommend_unseen
from keelson.plans import movies as P
from oracle import assert_same_rows

EXACT = [
    ("movie_audience_profile", P.EXPECTED_MOVIE_AUDIENCE_PROFILE_SQL),
    ("segment_top_movies", P.EXPECTED_SEGMENT_TOP_MOVIES_SQL),
    ("movie_rating_leaders", P.EXPECTED_MOVIE_RATING_LEADERS_SQL),
    ("rater_leaders", P.EXPECTED_RATER_LEADERS_SQL),
    ("rater_history", P.EXPECTED_RATER_HISTORY_SQL),
    ("movie_genre_counts", P.EXPECTED_MOVIE_GENRE_COUNTS_SQL),
    ("rating_period_counts", P.EXPECTED_RATING_PERIOD_COUNTS_SQL),
    ("rater_one_hot", P.EXPECTED_RATER_ONE_HOT_SQL),
    ("rater_rformula", P.EXPECTED_RATER_RFORMULA_SQL),
    ("rater_interaction", P.EXPECTED_RATER_INTERACTION_SQL),
    ("movie_similarity", P.EXPECTED_MOVIE_SIMILARITY_SQL),
    ("recommend_movies", P.EXPECTED_RECOMMEND_MOVIES_SQL),
    ("movie_similarity_sampled", P.EXPECTED_MOVIE_SIMILARITY_SAMPLED_SQL),
    ("recommendation_hit_rate", P.EXPECTED_RECOMMENDATION_HIT_RATE_SQL),
    ("stream_recommend", P.EXPECTED_STREAM_RECOMMEND_SQL),
]


@pytest.mark.parametrize("name,sql", EXACT, ids=[n for n, _ in EXACT])
def test_movie_job_matches_duckdb(spark, sf, odd, name, sql):
    for folder in (sf, odd):
        assert_same_rows(getattr(P, name)(spark, folder), folder, sql, digits=9)


def cosines(rows):
    """Similarity of each pair of items, for (user, item, value) rows."""
    columns = {}
    for user, item, value in rows:
        columns.setdefault(item, {})[user] = value
    norms = {i: math.sqrt(sum(v * v for v in c.values())) for i, c in columns.items()}
    out = {}
    for a, b in itertools.combinations(sorted(columns), 2):
        dot = sum(v * columns[b].get(user, 0) for user, v in columns[a].items())
        if dot:
            out[a, b] = dot / (norms[a] * norms[b])
    return out


@pytest.fixture(scope="module")
def wide_ratings():
    """Made-up ratings with ids of up to 2^62, one user who rated everything, and some rare movies."""
    draw = random.Random(5)
    items = [0, -7, 3_000_000_000, *(draw.randrange(1 << 62) for _ in range(60))]
    rows = [(1 << 61, item, draw.randint(1, 5)) for item in items]
    rows += [(user, item, draw.randint(0, 5)) for user in range(40) for item in items[:50] if draw.random() < 0.6]
    return rows


@pytest.mark.parametrize("threshold", [0.0, 0.1, 0.5])
def test_similarities_equal_a_comparison_of_all_pairs(spark, wide_ratings, threshold):
    matrix = spark.createDataFrame(wide_ratings, "u long, m long, r int")
    got = {(r.item, r.similar): r.similarity for r in item_similarities(matrix, "u", "m", "r", threshold, block_ratings=7).collect()}
    expected = {pair: s for pair, s in cosines(wide_ratings).items() if round(s, 9) >= threshold}
    assert got == pytest.approx(expected) and len(expected) > 100


def test_neighbours_of_great_ids(spark, wide_ratings):
    matrix = spark.createDataFrame(wide_ratings, "u long, m long, r int")
    got = sorted((r.item, r["rank"], r.similar) for r in item_neighbours(matrix, "u", "m", "r", 5, digits=9, block_ratings=7).collect())
    near = {}
    for (a, b), s in cosines(wide_ratings).items():
        near.setdefault(a, []).append((-round(s, 9), b))
        near.setdefault(b, []).append((-round(s, 9), a))
    assert got == sorted((a, rank, b) for a, found in near.items() for rank, (_, b) in enumerate(sorted(found)[:5], 1))


def test_ties_beyond_k_go_to_the_smaller_id(spark):
    # Made-up ratings: all movies are equally alike, and one rating of an unknown user changes a norm only.
    rows = [(1, movie, 3) for movie in range(100, 0, -1)] + [(None, 7, 4)]
    matrix = spark.createDataFrame(rows, "u long, m long, r int")
    got = {}
    for r in item_neighbours(matrix, "u", "m", "r", 3).collect():
        got.setdefault(r.item, []).append((r["rank"], r.similar, round(r.similarity, 6)))
    assert {i: sorted(n) for i, n in got.items()} == {
        i: [(rank, j, 0.6 if i == 7 else 1.0) for rank, j in enumerate([j for j in range(1, 101) if j != i and (j != 7 or i == 7)][:3], 1)]
        for i in range(1, 101)}


def most_rows(df):
    """The rows of a query, and the most that any of its operators passed on."""
    found = len(df.collect())
    most, plans = 0, [df._jdf.queryExecution().executedPlan()]
    while plans:
        plan = plans.pop()
        if plan.getClass().getSimpleName() == "AdaptiveSparkPlanExec":
            plans.append(plan.executedPlan())
        elif plan.getClass().getSimpleName().endswith("QueryStageExec"):
            plans.append(plan.plan())
        rows = plan.metrics().get("numOutputRows")
        most = max(most, rows.get().value() if rows.isDefined() else 0)
        plans += [plan.children().apply(i) for i in range(plan.children().size())]
    return found, most


def test_pairs_of_movies_are_not_passed_on(spark):
    # Made-up ratings: three users who rated everything make 720,000 products of 240,000 pairs.
    matrix = spark.range(3 * 700).selectExpr("id % 3 AS u", "id div 3 AS m", "cast(1 + id * 7 % 5 AS int) AS r")
    found, most = most_rows(item_neighbours(matrix, "u", "m", "r", 2))
    assert found == 1400 <= most <= 8 * 1400
    found, most = most_rows(item_similarities(matrix, "u", "m", "r", 0.9999999))
    assert found == 700 * 139 // 2 and most <= max(found, 2100)


@pytest.mark.parametrize("factor,kind", [(1, np.float32), (0.5, np.float64), (1000, np.float64)])
def test_sums_are_exact_and_in_single_precision_where_that_holds_them(factor, kind):
    # Made-up ratings of 30 users, a few of whom rated every item.
    draw = np.random.default_rng(2)
    ratings = draw.integers(1, 6, (30, 80)) * (draw.random((30, 80)) < np.linspace(0.02, 1.2, 30)[:, None]) * factor
    blocks = []
    for part in (ratings[:, :50], ratings[:, 50:]):
        users, items = np.nonzero(part)
        table = pa.table({"u": users, "i": items, "v": part[users, items].astype(float)})
        blocks.append(Block(_packed((pa.scalar(0),), table).to_pylist()[0]))
    rows = [sums.copy() for _, sums in products(*blocks)]
    assert {r.dtype for r in rows} == {np.dtype(kind)}
    assert np.array_equal(np.concatenate(rows), (ratings[:, :50].T @ ratings[:, 50:])[np.ix_(blocks[0].items, blocks[1].items)])


def test_candidates_are_ranked_where_the_user_is(spark):
    # Made-up ratings and neighbours: many equal scores, a user who saw nearly everything, an unknown user.
    draw = random.Random(8)
    near = {i: {j: draw.choice([0.25, 0.5, 0.75]) for j in draw.sample(range(300), 20) if j != i} for i in range(280)}
    seen = {user: draw.sample(range(300), n) for user, n in [(1, 3), (2, 40), (1 << 60, 150), (4, 297), (None, 5), (5, 1)]}
    seen[6] = [290]
    pairs = spark.createDataFrame([(u, i) for u, items in seen.items() for i in items * 2], "u long, m long")
    lists = spark.createDataFrame([(i, j, s) for i, found in near.items() for j, s in found.items()], "item long, similar long, similarity double")
    expected = set()
    for user, items in seen.items():
        best = {}
        for i in items:
            for j, score in near.get(i, {}).items():
                best[j] = max(score, best.get(j, 0))
        ranked = sorted((-score, j) for j, score in best.items() if j not in items)[:4]
        expected |= {(user, rank, j, -score) for rank, (score, j) in enumerate(ranked, 1)}
    recommended = recommend_unseen(pairs, lists, "u", "m", 4)
    assert {tuple(r) for r in recommended.collect()} == expected
    found, most = most_rows(recommended)
    assert found == len(expected) and most <= 2 * sum(map(len, seen.values()))


def test_hidden_movies_are_taken_out_once(spark, sf, monkeypatch):
    read = []
    recommend = P.recommend_unseen
    monkeypatch.setattr(P, "recommend_unseen", lambda seen, *more: read.extend(seen.inputFiles()) or recommend(seen, *more))
    assert P.recommendation_hit_rate(spark, sf).count() == 120
    assert read and not any("ratings.parquet" in path for path in read)


def test_predictions_beat_the_bar_and_are_complete(spark, sf, odd, tmp_path):
    for folder in (sf, odd):
        got = P.rating_prediction(spark, folder).toPandas()
        ratings = spark.read.parquet(f"{folder}/ratings.parquet").toPandas().sort_values(["rated_at", "rating"])
        last = ratings.drop_duplicates(["user_id", "movie_id"], keep="last").sort_values(["rated_at", "movie_id"])
        tested = last[last.duplicated("user_id", keep="first")].drop_duplicates("user_id", keep="last")
        assert {*zip(got.user_id, got.movie_id, got.rating)} == {*zip(tested.user_id, tested.movie_id, tested.rating)}
        training = last.drop(tested.index).rating.mean()
        assert ((got.rating - got.prediction) ** 2).mean() ** 0.5 <= 1.1 * ((got.rating - training) ** 2).mean() ** 0.5


def test_movies_without_earlier_ratings_have_a_prediction(spark, tmp_path):
    # Made-up ratings: user 1's last movie was rated by nobody else, user 3 has no other rating to learn from.
    rows = [(1, 10, 4, 1), (1, 1 << 50, 5, 2), (2, 10, 3, 1), (2, 11, 2, 2), (3, 11, 1, 1)]
    spark.createDataFrame(rows, "user_id long, movie_id long, rating int, rated_at long").write.parquet(str(tmp_path / "ratings.parquet"))
    got = {(r.user_id, r.movie_id): r.prediction for r in P.rating_prediction(spark, str(tmp_path)).collect()}
    assert set(got) == {(1, 1 << 50), (2, 11)} and all(math.isfinite(p) for p in got.values())


def test_unknown_movies_take_no_rank(spark, tmp_path):
    tables = {"ratings": ([(1, 5, 3, 1), (1, 5, 3, 1), (1, 6, 3, 1)], "user_id long, movie_id long, rating int, rated_at long"),
              "raters": ([(1, 25)], "user_id long, age int"), "movies": ([(6, "Known")], "movie_id long, title string")}
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert [tuple(r) for r in P.segment_top_movies(spark, str(tmp_path)).collect()] == [(25, 1, 6, "Known", 1)]


def test_taste_groups_are_near_their_centres(spark, sf):
    genres = {r.movie_id: r.genres.split("|") for r in spark.read.parquet(f"{sf}/movies.parquet").collect()}
    names = sorted({g for found in genres.values() for g in found})
    tastes = {}
    for r in spark.read.parquet(f"{sf}/ratings.parquet").select("user_id", "movie_id").distinct().collect():
        for genre in genres.get(r.movie_id, []):
            tastes.setdefault(r.user_id, np.zeros(len(names)))[names.index(genre)] += 1
    group = {r.user_id: r.taste_group for r in P.rater_taste_groups(spark, sf).collect()}
    assert set(group) == set(tastes) and set(group.values()) == set(range(5))
    rows = np.array([tastes[u] / tastes[u].sum() for u in group])
    own = np.array(list(group.values()))
    centres = np.array([rows[own == g].mean(axis=0) for g in range(5)])
    distances = ((rows[:, None] - centres) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) != own).mean() <= 0.02
    assert distances[np.arange(len(own)), own].sum() <= 0.95 * ((rows - rows.mean(axis=0)) ** 2).sum()
