"""Near-duplicate documents by MinHash, with every link confirmed on whole shingle sets.

1. Each text becomes the set of its distinct word shingles and, from that, the
   minima of many universal hash functions. Texts with equal sets go on as one.
2. Bands of minima put similar texts into the same buckets. Within a bucket,
   signatures tell which texts may be similar enough; these form families.
3. The shingle sets of each family meet once and decide on the real links.

Only connections matter, so a text that is linked with a family is compared no
further with the rest of it: the work in a group of copies grows with the texts
that are hard to place, not with all pairs. Groups too large for one task are
dealt out as pairs of blocks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm.components import connected_components
from keelson.session import scratch_path
from keelson.sources.tables import load_table

N_HASHES = 128
BAND_ROWS = 4
#: Share of equal minima from which texts go on to the exact comparison. A pair with a
#: similarity of 0.8 falls below it about once in a hundred million times.
LEAST_AGREEMENT = 0.6
BLOCK_TEXTS = 1 << 14
BLOCK_SHINGLES = 1 << 22

_RANDOM = np.random.default_rng(20)
_LETTERS = _RANDOM.integers(1, 1 << 63, 256, dtype=np.uint64)
_LETTERS[ord("A"):ord("Z") + 1] = _LETTERS[ord("a"):ord("z") + 1]
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LETTERS[_SPACE] = 0
_FACTORS = _RANDOM.integers(0, 1 << 32, N_HASHES, dtype=np.uint32) | np.uint32(1)
_SHIFTS = _RANDOM.integers(0, 1 << 32, N_HASHES, dtype=np.uint32)
_BASE = 0x9E3779B97F4A7C15
_POWERS = np.array([pow(_BASE, i, 1 << 64) for i in range(1024)], dtype=np.uint64)
_HIGH_POWERS = np.array([pow(_BASE, i << 10, 1 << 64) for i in range(1024)], dtype=np.uint64)
_SLICE = 1 << 22


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(31))


def word_hashes(text: np.ndarray) -> np.ndarray:
    """64-bit hashes of a UTF-8 text's words; A-Z count as a-z, ASCII white space separates."""
    found = []
    start = 0
    while start < len(text):
        stop = min(len(text), start + _SLICE)
        while stop < len(text) and not _SPACE[text[stop]]:
            stop += 1
        part = text[start:stop]
        start = stop
        gaps = _SPACE[part]
        starts = np.flatnonzero(~gaps & np.concatenate([[True], gaps[:-1]]))
        if len(starts):
            place = np.arange(starts[0], len(part)) - np.repeat(starts, np.diff(starts, append=len(part)))
            terms = _LETTERS[part[starts[0]:]] * _POWERS[place & 1023]
            if place.max() > 1023:
                terms *= _HIGH_POWERS[place >> 10 & 1023]
            found.append(_mix(np.add.reduceat(terms, starts - starts[0])))
    return np.concatenate(found) if found else np.zeros(0, dtype=np.uint64)


def shingle_set(text: bytes, n_words: int) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``n_words`` words; of all words, if there are fewer."""
    words = word_hashes(np.frombuffer(text, dtype=np.uint8))
    if not len(words):
        return words
    width = min(n_words, len(words))
    runs = np.zeros(len(words) - width + 1, dtype=np.uint64)
    for i in range(width):
        runs = runs * np.uint64(_BASE) + words[i:i + len(runs)]
    return np.unique(_mix(runs))


def signature(shingles: np.ndarray) -> np.ndarray:
    """Least value of each universal hash function over a set."""
    folded = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(N_HASHES, 0xFFFFFFFF, dtype="<u4")
    for start in range(0, len(folded), 2048):
        values = _FACTORS[:, None] * folded[None, start:start + 2048]
        values += _SHIFTS[:, None]
        np.minimum(least, values.min(axis=1), out=least)
    return least


def gather(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The slices ``values[start:start + length]``, one behind the other."""
    ends = np.cumsum(lengths)
    return values[np.repeat(starts - (ends - lengths), lengths) + np.arange(ends[-1] if len(ends) else 0)]


def link_group(n: int, similar: Callable[[int, np.ndarray], np.ndarray]) -> Iterator[tuple[int, int]]:
    """Links that connect all of ``n`` members that chains of similar ones connect.

    ``similar`` compares one member with several. Each member is compared once
    with those that are not yet connected.
    """
    rest = np.arange(n)
    while len(rest):
        root, rest = int(rest[0]), rest[1:]
        waiting = [root]
        while waiting and len(rest):
            near = similar(waiting.pop(), rest)
            for member in rest[near].tolist():
                waiting.append(member)
                yield root, member
            rest = rest[~near]


def similar_signatures(signatures: np.ndarray) -> Callable[[int, np.ndarray], np.ndarray]:
    least = int(LEAST_AGREEMENT * N_HASHES)
    return lambda i, others: (signatures[others] == signatures[i]).sum(axis=1) >= least


def similar_sets(sets: list[np.ndarray], percent: int) -> Callable[[int, np.ndarray], np.ndarray]:
    """Whether the intersection has at least ``percent`` of the union."""
    sizes = np.array([len(s) for s in sets])
    starts = np.cumsum(sizes) - sizes
    values, numbers = np.unique(np.concatenate(sets), return_inverse=True)
    marked = np.zeros(len(values), dtype=bool)

    def similar(i: int, others: np.ndarray) -> np.ndarray:
        out = np.zeros(len(others), dtype=bool)
        own = numbers[starts[i]:starts[i] + sizes[i]]
        close = np.flatnonzero(100 * np.minimum(sizes[others], sizes[i]) >= percent * np.maximum(sizes[others], sizes[i]))
        if len(close):
            chosen = others[close]
            marked[own] = True
            hits = marked[gather(numbers, starts[chosen], sizes[chosen])].astype(np.int64)
            marked[own] = False
            shared = np.add.reduceat(hits, np.cumsum(sizes[chosen]) - sizes[chosen])
            out[close] = 100 * shared >= percent * (sizes[chosen] + sizes[i] - shared)
        return out

    return similar


def _groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Runs of rows with equal keys of batches that are sorted by them."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = np.stack([np.asarray(batch.column(k)) for k in keys], axis=1)
        cuts = [0, *(np.flatnonzero((columns[1:] != columns[:-1]).any(axis=1)) + 1).tolist(), batch.num_rows]
        for start, stop in zip(cuts[:-1], cuts[1:]):
            key = tuple(columns[start])
            if held and key != last:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(start, stop - start))
            last = key
    if held:
        yield pa.Table.from_batches(held)


def _in_blocks(members: DataFrame, n_blocks: Column) -> DataFrame:
    """Add ``low`` and ``high``: each pair of a group's blocks, so that any two members meet."""
    own = F.pmod(F.xxhash64("node"), F.col("_blocks")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("_blocks") - 1), lambda other: F.struct(
        F.least(own, other).alias("low"), F.greatest(own, other).alias("high")))
    return members.withColumn("_blocks", F.greatest(F.lit(1), n_blocks.cast("int"))).withColumn(
        "_pair", F.explode(pairs)).select("*", "_pair.low", "_pair.high").drop("_pair", "_blocks")


def _link(members: DataFrame, group: str, payload: str, compare: Callable[[list[bytes]], Callable]) -> DataFrame:
    """Edges (u, v) within each group, found by comparing the members' ``payload``."""

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        us: list[int] = []
        vs: list[int] = []

        def flush() -> pa.RecordBatch:
            out = pa.RecordBatch.from_arrays([pa.array(us, pa.int64()), pa.array(vs, pa.int64())], ["u", "v"])
            us.clear(), vs.clear()
            return out

        for table in _groups(batches, [group, "low", "high"]):
            if table.num_rows > 1:
                nodes = table.column("node").to_pylist()
                for a, b in link_group(len(nodes), compare(table.column(payload).to_pylist())):
                    us.append(nodes[a])
                    vs.append(nodes[b])
                if len(us) > 50_000:
                    yield flush()
        yield flush()

    keys = [group, "low", "high"]
    placed = members.select(*keys, "node", payload).repartition(*keys).sortWithinPartitions(*keys)
    return placed.mapInArrow(link, "u bigint, v bigint")


def _describe(documents: DataFrame, n_words: int) -> DataFrame:
    """Set size, set digest and signature of each document; texts without words have no digest."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, signatures = [], [], []
            for text in batch.column(1):
                shingles = shingle_set(text.as_buffer() or b"", n_words)
                sizes.append(len(shingles))
                digests.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest() if len(shingles) else None)
                signatures.append(signature(shingles).tobytes() if len(shingles) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(signatures, pa.binary())],
                ["doc_id", "n_shingles", "digest", "signature"])

    return documents.mapInArrow(describe, "doc_id bigint, n_shingles bigint, digest binary, signature binary")


def _families(texts: DataFrame, folder: str) -> DataFrame:
    """Texts (node, signature) that may be linked: ``node`` and ``component``."""
    spark = texts.sparkSession
    bands = F.array([F.xxhash64(F.lit(b), F.substring("signature", 4 * BAND_ROWS * b + 1, 4 * BAND_ROWS))
                     for b in range(N_HASHES // BAND_ROWS)])
    placed = texts.select("node", F.explode(bands).alias("bucket"))
    # Similar texts share many buckets; of buckets with the same members one is enough.
    shared = placed.groupBy("bucket").agg(
        F.count("*").alias("n"), F.bit_xor(F.xxhash64("node")).alias("a"), F.bit_xor(F.xxhash64("node", F.lit(1))).alias("b"),
    ).where("n > 1").groupBy("n", "a", "b").agg(F.min("bucket").alias("bucket")).select("bucket", "n")
    shared.write.parquet(f"{folder}/buckets")
    members = placed.join(spark.read.parquet(f"{folder}/buckets"), "bucket").join(texts, "node")

    def compare(signatures: list[bytes]) -> Callable:
        return similar_signatures(np.frombuffer(b"".join(signatures), dtype="<u4").reshape(-1, N_HASHES))

    edges = _link(_in_blocks(members, F.ceil(F.col("n") / BLOCK_TEXTS)), "bucket", "signature", compare)
    return connected_components(edges)


def _confirmed(documents: DataFrame, texts: DataFrame, families: DataFrame, n_words: int, percent: int) -> DataFrame:
    """Links between the texts of each family, by their whole shingle sets."""
    sizes = families.join(texts, "node").groupBy("component").agg(F.sum("n_shingles").alias("n"))
    wanted = families.join(texts.select("node", "digest"), "node").join(sizes, "component")
    rows = documents.join(wanted, documents["doc_id"] == wanted["node"]).select("node", "component", "n", "digest", "text")

    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(text.as_buffer() or b"", n_words).tobytes() for text in batch.column(4)]
            same = [hashlib.blake2b(s, digest_size=16).digest() == d.as_py() for s, d in zip(sets, batch.column(3))]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(i) for i in range(3)), pa.array(sets, pa.binary())], ["node", "component", "n", "shingles"],
            ).filter(pa.array(same, pa.bool_()))

    sets = rows.mapInArrow(shingle, "node bigint, component bigint, n bigint, shingles binary")
    return _link(_in_blocks(sets, F.ceil(F.col("n") / BLOCK_SHINGLES)), "component", "shingles",
                 lambda found: similar_sets([np.frombuffer(s, dtype=np.uint64) for s in found], percent))


def near_duplicate_groups(documents: DataFrame, n_words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents that chains of near-duplicates connect.

    Two documents are near-duplicates if their sets of ``n_words``-word shingles
    share at least ``percent`` per cent of their union. Returns ``doc_id``,
    ``n_shingles`` and ``component_id``, the least id of the group.

    Texts with fewer words have one shingle; null texts and texts without words
    have none and stay alone. Rows without a ``doc_id`` join those of the same text. Rows that share
    a ``doc_id`` count as linked. Other columns are left out.
    """
    spark = documents.sparkSession
    folder = scratch_path(spark, "near-duplicates")
    chosen = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    _describe(chosen, n_words).write.parquet(f"{folder}/documents")
    described = spark.read.parquet(f"{folder}/documents")
    described.where("digest is not null and doc_id is not null").groupBy("digest").agg(
        F.min("doc_id").alias("node"), F.any_value("n_shingles").alias("n_shingles"),
        F.any_value("signature").alias("signature")).write.parquet(f"{folder}/texts")
    texts = spark.read.parquet(f"{folder}/texts")
    _families(texts, folder).write.parquet(f"{folder}/families")
    families = spark.read.parquet(f"{folder}/families")
    groups = connected_components(_confirmed(chosen, texts, families, n_words, percent))
    texts.join(groups, "node", "left").select(
        "digest", F.coalesce("component", "node").alias("component_id")).write.parquet(f"{folder}/groups")
    return described.join(spark.read.parquet(f"{folder}/groups"), "digest", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicates among all documents, by four-word shingles."""
    groups = near_duplicate_groups(load_table(spark, data_dir, "documents"), n_words=4)
    return groups.select("*", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))
