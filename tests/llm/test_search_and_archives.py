import base64
import gzip
import hashlib
import math

import numpy as np
import pytest

from keelson.llm import bit_sliced_search, warc_archives
from keelson.session import scratch_path


def brute_top(rows, k):
    kept = {}
    for i, v in rows:
        if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v):
            q = [math.floor(256 * x) for x in v]
            kept[i] = min(kept.get(i, q), q)
    found = set()
    for i, q in kept.items():
        if i % 50 == 0:
            scores = sorted((-sum(a * b for a, b in zip(q, v)), j) for j, v in kept.items() if j != i)[:k]
            found |= {(i, rank, j, -s) for rank, (s, j) in enumerate(scores, 1)}
    return found


def test_search_is_exact_with_ties_and_odd_vectors(spark, monkeypatch):
    monkeypatch.setattr(bit_sliced_search, "BLOCK_ROWS", 64)
    random = np.random.default_rng(1)
    rows = [(i, [float(x) for x in random.integers(-2, 3, 3)]) for i in range(300)]
    rows += [(-100, [1.0]), (7, [0.0, 0.0, 9.0]), (None, [1.0]), (900, None), (901, [math.nan]), (902, [None, 1.0]), (950, [])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = bit_sliced_search.search(vectors, vectors.where("vec_id % 50 = 0"))
    assert set(map(tuple, got.collect())) == brute_top(rows, 5)
    assert bit_sliced_search.search(vectors.limit(0), vectors).count() == 0


def test_search_takes_large_components(spark):
    rows = [(i, [float(i % 7 - 3), i / 3, -1.0]) for i in range(1, 60)]
    rows += [(100, [1e8, -2.5, 3.0]), (101, [1e5, 0.0, -7e4]), (150, [-65537.0, 1e5, 0.25]), (102, [-1e5])]
    search = lambda rows: bit_sliced_search.search(
        *(spark.createDataFrame(part, "vec_id long, embedding array<double>") for part in (rows, [r for r in rows if r[0] % 50 == 0])))
    assert set(map(tuple, search(rows).collect())) == brute_top(rows, 5)
    with pytest.raises(Exception, match="64 bits"):
        search([(50, [1e8]), (51, [1e8])]).collect()


def plain_records(data):
    """Record types of a WARC file and the bytes of their blocks, by nothing but the lengths in their heads."""
    found = []
    while data:
        head, _, data = data.partition(b"\r\n\r\n")
        version, *lines = head.decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        length = int(fields["Content-Length"])
        assert version == "WARC/1.1" and data[length:length + 4] == b"\r\n\r\n"
        found.append((fields["WARC-Type"], data[:length]))
        data = data[length + 4:]
    return found


@pytest.mark.parametrize("compression", ["none", "gzip"])
def test_archives_are_plain_sequences_of_records(spark, compression):
    # Made-up pages, one with what looks like a record's end and another's head.
    pages = [(1, "http://a/1", "x\r\n\r\nWARC/1.1\r\n"), (2, "http://a/2", "é"), (3, None, "é"), (4, "http://a/4", None)]
    path = scratch_path(spark, "plain-archives")
    warc_archives.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), path, compression=compression)
    files = [bytes(r["content"]) for r in spark.read.format("binaryFile").load(path).collect()]
    records = [r for data in files for r in plain_records(gzip.decompress(data) if compression == "gzip" else data)]
    assert sorted(kind for kind, _ in records) == ["response"] * 3 + ["revisit"]
    assert sorted(block.partition(b"\r\n\r\n")[2] for kind, block in records if kind == "response") == sorted(
        [b"", "é".encode(), pages[0][2].encode()])
    if compression == "gzip":
        assert warc_archives.read_archives(spark, path).count() == 4
    else:
        with pytest.raises(ValueError, match="gzipped"):
            warc_archives.read_archives(spark, path)


def test_archives_give_back_payloads_and_originals(spark):
    # Made-up pages whose payloads hold line ends and record headers.
    texts = ["", "a", "hot", "x\r\n", "x\r\n\r\n", "\r\n\r\n\r\nWARC/1.1\r\n", "é\r", "\n"]
    rows = [(i if i % 7 else None, f"http://a/{i}\r\nb" if i % 3 else None, (texts[i % 8] if i % 5 else "hot") if i % 11 else None)
            for i in range(1, 400)]
    path = scratch_path(spark, "archives")
    warc_archives.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), path)
    records = warc_archives.read_archives(spark, path).collect()
    first = {}
    for page, _, html in rows:
        key = (page is None, page or 0)
        first[html or ""] = min(first.get(html or "", key), key)
    expected = []
    for page, _, html in rows:
        data, original = (html or "").encode(), first[html or ""][1]
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        kind = ("response", None, data) if page == original else ("revisit", original, None)
        expected.append((page, len(data), digest, *kind))
    got = [(r["page_id"], r["payload_bytes"], r["payload_digest"], r["record_type"], r["refers_to"],
            None if r["payload"] is None else bytes(r["payload"])) for r in records]
    assert sorted(got, key=str) == sorted(expected, key=str)
