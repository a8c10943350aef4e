import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from keelson.llm import collocations
from keelson.llm import quotient_filters as Q
from keelson.llm.collocations import mine_collocations


def brute_collocations(rows, longest, least, k):
    counts = defaultdict(Counter)
    for lang, text in rows:
        text = "".join(c.lower() if c.isascii() else c for c in text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", text):
            words = tuple(w for w in re.split("[ \t]", piece) if w)
            for n in range(1, longest + 1):
                counts[lang or "und"].update(words[i:i + n] for i in range(len(words) - n + 1))
    out = []
    for lang, f in counts.items():
        n = sum(c for p, c in f.items() if len(p) == 1)
        phrases = {p: c for p, c in f.items() if len(p) > 1 and c >= least}
        inner = defaultdict(int)
        for p, c in phrases.items():
            for size in range(2, len(p)):
                for i in range(len(p) - size + 1):
                    inner[p[i:i + size]] = max(inner[p[i:i + size]], c)
        scored = []
        for p, a in phrases.items():
            if inner[p] < a:
                score, _, left, right = min((1000 * a * n // (f[p[:i]] * f[p[i:]]), i, f[p[:i]], f[p[i:]]) for i in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:k], 1):
            out.append((lang, rank, p.decode(), -a, left, right, n, -score))
    return sorted(out)


@pytest.mark.parametrize("slice_bytes,k", [(1 << 22, 2000), (200, 20)])
def test_phrases_equal_a_plain_count(spark, monkeypatch, slice_bytes, k):
    monkeypatch.setattr(collocations, "SLICE", slice_bytes)
    # Made-up texts of few words, so that phrases repeat and overlap.
    draw = random.Random(3)
    parts = ["New", "new", "york", "a", "a", "ü", "Ü", "12", ", ", ".", "\n", "\t", "\x0b", "\x1c", "of", "the", "of the", "New York City"]
    rows = [(draw.choice(["en", "de", None, "und"]), " ".join(draw.choices(parts, k=draw.randrange(60)))) for _ in range(400)]
    rows += [(None, None), ("en", ""), ("fr", "seldom"), ("en", "long line " * 3000)]
    documents = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, n int").repartition(3)
    got = mine_collocations(documents, longest=4, least=10, k=k)
    expected = brute_collocations(rows, 4, 10, k)
    assert len(expected) >= 40 and sorted(map(tuple, got.collect())) == expected


def test_an_empty_table_has_no_phrases(spark):
    assert mine_collocations(spark.createDataFrame([], "lang string, text string")).count() == 0


@pytest.mark.parametrize("n,bits", [(2, 1), (2, 21), (3, 22), (5, 17), (5, 32)])
def test_filters_lose_nothing(n, bits):
    random_ids = np.random.default_rng(n)
    ids = [random_ids.integers(0, min(1 << bits, 40), 5000) for _ in range(n)]
    grams = Q.Grams(n, bits)
    columns = grams.permute(grams.pack(ids))
    order, heads = Q.sort_equal(columns)
    columns, counts = [c[order[heads]] for c in columns], np.diff(heads, append=len(order))
    counts[0] += 1 << 40
    expected = Counter(zip(*(i.tolist() for i in ids)))
    shard_bits = min(2, grams.width)
    shards = columns[0] >> np.uint64(grams.width - shard_bits)
    found = {}
    for shard in np.unique(shards).tolist():
        chosen = shards == shard
        stored = Q.store(grams, shard_bits, [c[chosen] for c in columns], counts[chosen])
        back, numbers = Q.load(grams, shard_bits, shard, stored)
        found |= dict(zip(zip(*(i.tolist() for i in grams.unpack(grams.restore(back)))), numbers.tolist()))
    first = next(iter(zip(*(i.tolist() for i in grams.unpack(grams.restore([c[:1] for c in columns]))))))
    expected[first] += 1 << 40
    assert found == expected


def test_languages_with_blanks_keep_their_words(spark):
    # Made-up languages and texts.
    rows = [("pt br", "a b c. a b"), (" ", "a b"), ("pt", "br a b"), ("\t", "a b\na b"), ("pt\nbr ", "a b")] * 5
    got = mine_collocations(spark.createDataFrame(rows, "lang string, text string"), longest=3, least=5, k=10)
    assert sorted(map(tuple, got.collect())) == brute_collocations(rows, 3, 5, 10)


def test_joins_leave_slices_where_they_are(spark, tmp_path):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        slices = collocations.write_by_slice(spark.range(8).selectExpr("id as slice", "id * 2 as codes"), str(tmp_path / "slices"))
        answers = spark.range(16).selectExpr("id % 4 as slice").groupBy("slice").count()
        joined = slices.join(answers, "slice")
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange hashpartitioning") == 1  # of the answers
        assert sorted(map(tuple, joined.collect())) == [(i, 2 * i, 4) for i in range(4)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert not [t.name for t in spark.catalog.listTables() if t.name.startswith("slices_")]


def test_each_word_list_is_one_row_for_a_part(spark):
    words = [f"en w{i}" for i in range(5000)]
    slices = spark.createDataFrame([(s, words, [s + 1] * 5000) for s in range(3)], "slice bigint, words array<string>, counts array<bigint>")
    lists = slices.mapInArrow(collocations._word_lists(4), collocations._LIST_SCHEMA)
    assert lists.count() == 12
    merged = lists.groupBy("part").applyInArrow(
        collocations._number_words(4, 6), "word string, id bigint, f bigint, slice bigint, codes binary, ids binary").collect()
    known = {r.word: r.id for r in merged if r.word is not None}
    assert sorted(known) == sorted(words) and len(set(known.values())) == 5000
    for s in range(3):
        told = {}
        for r in merged:
            if r.slice == s:
                told |= zip(np.cumsum(collocations.from_planes(r.codes, "<i8")).tolist(), collocations.from_planes(r.ids, "<i8").tolist())
        assert told == {i: known[word] for i, word in enumerate(words)}


def test_filters_and_word_numbers_are_compact():
    random_ids = np.random.default_rng(1)
    grams = Q.Grams(2, 17)
    columns = grams.permute(grams.pack([random_ids.integers(0, 1 << 17, 40000) for _ in range(2)]))
    order, heads = Q.sort_equal(columns)
    stored = Q.store(grams, 0, [c[order[heads]] for c in columns], np.diff(heads, append=len(order)))
    assert sum(map(len, stored.values())) < 3.5 * len(heads)
    ids = np.where(random_ids.random(40000) < 0.1, -1, random_ids.integers(0, 256, 40000))
    packed = collocations.to_planes(ids)
    assert len(packed) < 1.1 * len(ids) and (collocations.from_planes(packed, "<i8") == ids).all()
