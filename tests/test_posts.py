import math
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from keelson.plans import posts as P
from oracle import assert_same_rows


def _posts(folder):
    return pq.read_table(f"{folder}/posts.parquet").to_pylist()


def _tokens(text):
    return [t for t in re.split(r"[^A-Za-z0-9_]", (text or "").lower()) if t]


def murmur3_32(data: bytes, seed: int = 42) -> int:
    """MurmurHash3 x86 32-bit (the published algorithm), as a signed int."""
    c1, c2, h = 0xCC9E2D51, 0x1B873593, seed
    n = len(data) // 4
    for i in range(n):
        k = int.from_bytes(data[4 * i:4 * i + 4], "little")
        k = (k * c1) & 0xFFFFFFFF
        k = ((k << 15) | (k >> 17)) & 0xFFFFFFFF
        k = (k * c2) & 0xFFFFFFFF
        h ^= k
        h = ((h << 13) | (h >> 19)) & 0xFFFFFFFF
        h = (h * 5 + 0xE6546B64) & 0xFFFFFFFF
    tail, k = data[4 * n:], 0
    for i, b in enumerate(tail):
        k |= b << (8 * i)
    if tail:
        k = (k * c1) & 0xFFFFFFFF
        k = ((k << 15) | (k >> 17)) & 0xFFFFFFFF
        k = (k * c2) & 0xFFFFFFFF
        h ^= k
    h ^= len(data)
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & 0xFFFFFFFF
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & 0xFFFFFFFF
    h ^= h >> 16
    return h - (1 << 32) if h >= (1 << 31) else h


def test_murmur_known_values():
    assert murmur3_32(b"", 0) == 0
    assert murmur3_32(b"hello", 0) == 613153351


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_token_features_match_python(spark, sf, odd, which):
    folder = sf if which == "sf" else odd
    posts = _posts(folder)
    want = Counter((p["id"], tuple(_tokens(p["text"]))) for p in posts)
    got = P.post_tokens(spark, folder).collect()
    assert Counter((r.id, tuple(r.tokens)) for r in got) == want
    for r in got:
        assert r.content_tokens == [t for t in r.tokens if t not in P.STOP_WORDS]
        assert r.n_tokens == len(r.tokens)
    bigrams = Counter((r.id, tuple(r.bigrams)) for r in P.post_bigrams(spark, folder).collect())
    assert bigrams == Counter((p["id"], tuple(f"{a} {b}" for a, b in zip(_tokens(p["text"]), _tokens(p["text"])[1:])))
                              for p in posts)


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_term_counts_and_tfidf_match_python(spark, sf, odd, which):
    folder = sf if which == "sf" else odd
    docs = [(p["id"], _tokens(p["text"])) for p in _posts(folder)]
    total, df = Counter(), Counter()
    for _, toks in docs:
        total.update(toks)
        df.update(set(toks))
    vocab = sorted((t for t in total if df[t] >= 2), key=lambda t: (-total[t], t))[:3]
    want = Counter((i, (v_i, v, toks.count(v))) for i, toks in docs for v_i, v in enumerate(vocab) if v in toks)
    got = Counter((r.id, (r.term_index, r.term, r.n)) for r in P.post_term_counts(spark, folder).collect())
    assert got == want

    m = len(docs)
    buckets = [[murmur3_32(t.encode()) % 20 for t in toks] for _, toks in docs]
    bdf = Counter(b for bs in buckets for b in set(bs))
    want_tfidf = Counter()
    for (i, _), bs in zip(docs, buckets):
        for b, tf in Counter(bs).items():
            want_tfidf[(i, b, tf, round(tf * math.log((m + 1) / (bdf[b] + 1)), 9))] += 1
    got_tfidf = Counter((r.id, r.bucket, r.tf, round(r.weight, 9)) for r in P.post_tfidf(spark, folder).collect())
    assert got_tfidf == want_tfidf


def test_word_count_matches_python_split(spark, odd):
    want = Counter(w for p in _posts(odd) if p["text"] is not None for w in p["text"].split())
    got = {r.word: r.n for r in P.post_word_count(spark, odd).collect()}
    assert got == dict(want)


def test_null_marker_profile(spark, odd):
    assert_same_rows(P.null_marker_profile(spark, odd), odd, P.EXPECTED_NULL_MARKER_PROFILE_SQL)


def test_validation_rules_and_csv_round_trip(spark, odd, tmp_path):
    path = str(tmp_path / "posts")
    P.write_posts_csv(spark.read.parquet(f"{odd}/posts.parquet"), path)
    back = P.read_posts_csv(spark, path)
    assert Counter(tuple(r) for r in back.collect()) == Counter(tuple(p.values()) for p in _posts(odd))
    got = P.post_validation_sentiment_from(spark, back).collect()
    want = Counter()
    for p in _posts(odd):
        if p["text"] is None or p["text"].strip() == "":
            want[(p["id"], "error", "Text field should not be empty")] += 1
        elif p["date"] is None or p["date"].strip() == "":
            want[(p["id"], "error", "Date field should not be empty")] += 1
        else:
            want[(p["id"], "ok", None)] += 1
    assert Counter((r.id, r.status, r.reason) for r in got) == want
    assert all((r.sentiment in ("positive", "negative", "neutral")) == (r.status == "ok") for r in got)


def test_word_vectors_depend_only_on_token_multiset(spark, sf):
    rows = P.post_word_vectors(spark, sf).collect()
    tokens = {p["id"]: _tokens(p["text"]) for p in _posts(sf)}
    by_bag = {}
    for r in rows:
        assert len(r.vector) == 3 and all(math.isfinite(x) for x in r.vector)
        bag = tuple(sorted(tokens[r.id]))
        if not bag:
            assert r.vector == [0.0, 0.0, 0.0]
        if bag in by_bag:
            assert all(abs(a - b) < 1e-9 for a, b in zip(by_bag[bag], r.vector))
        by_bag[bag] = r.vector


def test_text_classifier_scores_unlabelled_posts(spark, sf):
    from pyspark.sql import functions as F
    posts = spark.read.parquet(f"{sf}/posts.parquet")
    labels = spark.read.parquet(f"{sf}/post_labels.parquet")
    training = posts.join(labels, posts.id == labels.post_id).select("id", "text", "label")
    fitted = P.text_classifier_pipeline().fit(training).transform(training)
    accuracy = fitted.select(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]
    assert accuracy >= 0.8
    scored = P.post_text_classifier(spark, sf).collect()
    unlabelled = posts.join(labels, posts.id == labels.post_id, "left_anti").count()
    assert len(scored) == unlabelled
    assert all(0 <= r.probability <= 1 and r.prediction == (1.0 if r.probability > 0.5 else 0.0) for r in scored)
