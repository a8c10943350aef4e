import itertools
import random
import re
import zlib
from collections import Counter

import pytest

from keelson.llm.spelling_variants import FORM_FACTOR, damaged_words, group_variants, number_nodes


def near(a, b):
    """Whether one inserted, deleted or replaced character makes two words equal."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def brute_variants(counts):
    near_to = {w: [] for w in counts}
    for a, b in itertools.combinations(counts, 2):
        if near(a, b):
            near_to[a].append(b)
            near_to[b].append(a)
    forms = {}
    for word, others in near_to.items():
        best = min(others, key=lambda o: (-counts[o], o), default=None)
        forms[word] = best if best is not None and counts[best] >= FORM_FACTOR * counts[word] else None
    out = set()
    for word, n in counts.items():
        root = word
        while forms[root] is not None:
            root = forms[root]
        out.add((word, forms[word], root, n, len(near_to[word]), counts.get(forms[word])))
    return out


@pytest.mark.parametrize("seed", [1, 2])
def test_variants_equal_a_comparison_of_all_pairs(spark, seed):
    # Made-up words of few letters, so that many are near each other and letters repeat.
    draw = random.Random(seed)
    counts = {"".join(draw.choices("abÿ", k=draw.randrange(1, 7))): 10 ** draw.randrange(5) for _ in range(500)}
    counts |= {"long" * 500: 3, "long" * 499 + "lon": 40}
    words = spark.createDataFrame([(w, n, "x") for w, n in counts.items()], "word string, n long, id string").repartition(7)
    got = group_variants(words).collect()
    assert len(got) == len(counts) and set(map(tuple, got)) == brute_variants(counts)


def test_equal_beginnings_have_equal_nodes(spark, tmp_path):
    words = ["".join(w) for k in (1, 2, 3, 4) for w in itertools.product("ab", repeat=k)]
    rows = number_nodes(spark.createDataFrame([(w,) for w in words], "word string").repartition(3), "word", "path", "row", str(tmp_path / "n")).collect()
    node_of = {}
    for r in rows:
        for i, node in enumerate(r["path"], 1):
            assert node_of.setdefault(r["word"][:i], node) == node
    assert len(set(node_of.values())) == len(node_of)
    assert [r["word"] for r in sorted(rows, key=lambda r: r["row"])] == sorted(words)


def test_null_repeated_and_missing_words(spark):
    rows = [("variant", 1), ("variant", 1), (None, 5), ("variants", 30), ("alone", None)]
    got = set(map(tuple, group_variants(spark.createDataFrame(rows, "word string, n long")).collect()))
    assert got == {("variant", "variants", "variants", 2, 1, 30), ("variants", None, "variants", 30, 1, None)}
    assert group_variants(spark.createDataFrame([], "word string, n long")).count() == 0


def test_damaged_words_equal_plain_python(spark, sf):
    documents = spark.read.parquet(f"{sf}/documents.parquet").select("doc_id", "text")
    documents = documents.unionAll(spark.createDataFrame([(None, "No number"), (7, None), (8, ""), (9, "ß" * 9 + "-" + "Æ" * 9)], documents.schema))
    counts = Counter()
    for doc_id, text in documents.collect():
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = "".join(c.lower() if c.isascii() else c for c in run)
            mark = zlib.crc32(f"{'' if doc_id is None else doc_id}:{run}".encode())
            counts[run if mark % 31 else run[:mark % len(run)] + run[mark % len(run) + 1:]] += 1
    expected = {(w, n) for w, n in counts.items() if len(w) >= 7 and n >= 2}
    assert set(map(tuple, damaged_words(documents).collect())) == expected
