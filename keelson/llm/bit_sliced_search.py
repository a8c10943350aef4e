"""Exact top-k search by inner product over a bit-sliced index.

The index keeps blocks of vectors by bit: for every component and every binary
digit one bitmap that has a bit for each vector. A query's scores for a whole
block come from adding these bitmaps with carry-save adders, which gives the
scores in bit slices too. The top rows are selected from the most significant
slice downward, and rows that still tie at the boundary go by the smaller id.

A block is shuffled and indexed once, and the queries are sent to it; they are
answered one after the other, so a task holds one block however many there are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keelson.session import scratch_path
from keelson.sources.tables import load_table

#: Vectors in a block of the index.
BLOCK_ROWS = 1 << 15
SCALE = 256
_LEAST, _MOST = np.iinfo(np.int64).min, np.iinfo(np.int64).max


def add_slices(terms: dict[int, list[np.ndarray]], n_words: int) -> np.ndarray:
    """Sum of bitmaps, each counted with its power of two, as slices from low to high.

    Three bitmaps of one weight become one of that weight and one of the next,
    many at a time, until each weight has one.
    """
    out, weight = [], 0
    carried = np.zeros((0, n_words), dtype=np.uint64)
    while len(carried) or any(w >= weight for w in terms):
        bits = np.concatenate([carried, *terms.get(weight, [])])
        carries = []
        while len(bits) > 1:
            n = len(bits) // 3
            if n:
                a, b, c = bits[:n], bits[n:2 * n], bits[2 * n:3 * n]
                half = a ^ b
                carries.append((a & b) | (half & c))
                bits = np.concatenate([half ^ c, bits[3 * n:]])
            else:
                carries.append(bits[:1] & bits[1:])
                bits = bits[:1] ^ bits[1:]
        out.append(bits[0] if len(bits) else np.zeros(n_words, dtype=np.uint64))
        carried = np.concatenate(carries) if carries else np.zeros((0, n_words), dtype=np.uint64)
        weight += 1
    return np.stack(out) if out else np.zeros((1, n_words), dtype=np.uint64)


def _rows_of(bitmap: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.unpackbits(bitmap.view(np.uint8), bitorder="little"))


def _first(bitmap: np.ndarray, k: int) -> np.ndarray:
    """The lowest ``k`` rows of a bitmap."""
    words = np.flatnonzero(bitmap)[:k]
    rows = np.flatnonzero(np.unpackbits(bitmap[words].view(np.uint8), bitorder="little"))[:k]
    return words[rows // 64] * 64 + rows % 64


class SliceIndex:
    """Bit slices of a block of integer vectors, whose rows are sorted by id."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids = ids
        self.n_words = -(-len(ids) // 64)
        self.least = vectors.min(axis=0)
        above = (vectors - self.least).astype(np.uint64)
        self.valid = self._bitmap(np.ones(len(ids), dtype=bool))
        self.slices = [np.stack([self._bitmap((column >> np.uint64(b) & np.uint64(1)).astype(bool))
                                 for b in range(max(1, int(column.max()).bit_length()))]) for column in above.T]

    def _bitmap(self, flags: np.ndarray) -> np.ndarray:
        padded = np.zeros(self.n_words * 8, dtype=np.uint8)
        packed = np.packbits(flags, bitorder="little")
        padded[:len(packed)] = packed
        return padded.view(np.uint64)

    def scores(self, query: np.ndarray) -> tuple[np.ndarray, int]:
        """Slices of the scores of all rows, and what is to be added to each score.

        Negative factors multiply the complement of a component, so that every
        term is positive.
        """
        base = 0
        terms: dict[int, list[np.ndarray]] = {}
        for factor, least, slices in zip(query.tolist(), self.least.tolist(), self.slices):
            base += factor * least
            if factor < 0:
                base += factor * ((1 << len(slices)) - 1)
                factor, slices = -factor, ~slices
            for shift in range(factor.bit_length()):
                if factor >> shift & 1:
                    for weight, bitmap in enumerate(slices, shift):
                        terms.setdefault(weight, []).append(bitmap[None])
        return add_slices(terms, self.n_words), base

    def top(self, query: np.ndarray, k: int, own_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best rows other than the query's own."""
        slices, base = self.scores(query)
        left = self.valid.copy()
        own = np.searchsorted(self.ids, own_id)
        if own < len(self.ids) and self.ids[own] == own_id:
            left[own // 64] &= ~(np.uint64(1) << np.uint64(own % 64))
        sure = np.zeros_like(left)
        for bits in slices[::-1]:
            high = left & bits
            n = int(np.bitwise_count(sure | high).sum())
            if n > k:
                left = high
            else:
                sure |= high
                left &= ~bits
                if n == k:
                    break
        rows = _rows_of(sure)
        rows = np.concatenate([rows, _first(left, k - len(rows))]).astype(np.int64)
        digits = slices[:, rows // 64] >> (rows % 64).astype(np.uint64) & np.uint64(1)
        scores = [base + sum(1 << weight for weight in np.flatnonzero(row).tolist()) for row in digits.T]
        if scores and not _LEAST <= min(scores) <= max(scores) <= _MOST:
            raise ValueError(f"a score of query {own_id} does not fit into 64 bits")
        return self.ids[rows], np.array(scores, dtype=np.int64)


def quantised(vectors: Column) -> Column:
    """``floor(256 * x)`` of each component, in double precision; null if a component is null or not finite."""
    doubles = vectors.cast("array<double>")
    finite = F.forall(doubles, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(doubles, lambda x: F.floor(x * SCALE)))


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(vectors), width), dtype=np.int64)
    for row, vector in zip(out, vectors):
        row[:len(vector)] = vector[:width]
    if ((out == _LEAST) | (out == _MOST)).any():  # where Spark's floor() ends
        raise ValueError(f"components beyond {_MOST / SCALE:.1e} are not supported")
    return out


def _answers(k: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Read each block's vectors, index them, and answer the queries that follow."""

    def answer(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        place, held, index, width = None, [], None, 0
        for batch in batches:
            for key, rows in batch.groupby(["block", "share", "asked"]):
                if key[:2] != place:
                    place, held, index = key[:2], [], None
                if not key[2]:
                    held.append(rows)
                    continue
                if index is None and held:
                    block = pd.concat(held)
                    width = max(map(len, block["v"]))
                    index, held = SliceIndex(block["vec_id"].to_numpy(), _matrix(block["v"], width)), []
                if index is not None:
                    for query_id, query in zip(rows["vec_id"], _matrix(rows["v"], width)):
                        ids, scores = index.top(query, k, query_id)
                        yield pd.DataFrame({"query_id": query_id, "vec_id": ids, "score": scores})

    return answer


def search(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the greatest inner product for each of ``queries``.

    Both have ``vec_id`` and ``embedding``. Returns ``query_id``, ``rank`` from
    1, ``vec_id`` and ``score``; equal scores go by the smaller ``vec_id``, and
    a query's own id is no result. Rows without an id, and vectors that are
    null or hold null or non-finite components, take no part. Of rows that
    repeat an id the least vector counts. Shorter vectors count as filled up
    with zeros. Other columns are left out. Scores are exact at any size; one
    among the best that does not fit into 64 bits is an error.
    """
    spark = vectors.sparkSession

    def prepared(rows: DataFrame) -> DataFrame:
        whole = rows.select(F.col("vec_id").cast("long").alias("vec_id"), quantised(F.col("embedding")).alias("v"))
        return whole.where("vec_id is not null and v is not null").groupBy("vec_id").agg(F.min("v").alias("v"))

    folder = scratch_path(spark, "bit-slices")
    prepared(vectors).write.parquet(f"{folder}/vectors")
    prepared(queries).write.parquet(f"{folder}/queries")
    rows, asked = spark.read.parquet(f"{folder}/vectors"), spark.read.parquet(f"{folder}/queries")
    n_blocks = max(1, -(-rows.count() // BLOCK_ROWS))
    # A few blocks are given to several tasks each, so that all cores have work.
    n_shares = -(-spark.sparkContext.defaultParallelism // n_blocks)
    places = {"block": F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks)).cast("int"), "share": F.pmod(F.xxhash64("vec_id"), F.lit(n_shares)).cast("int")}
    indexed = rows.select("vec_id", "v", places["block"].alias("block"), F.explode(F.sequence(F.lit(0), F.lit(n_shares - 1))).alias("share"), F.lit(0).alias("asked"))
    asking = asked.select("vec_id", "v", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))).alias("block"), places["share"].alias("share"), F.lit(1).alias("asked"))
    keys = ["block", "share"]
    tops = indexed.unionByName(asking).repartition(n_blocks * n_shares, *keys).sortWithinPartitions(*keys, "asked", "vec_id").mapInPandas(
        _answers(k), "query_id bigint, vec_id bigint, score bigint")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return tops.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 nearest embeddings of each whose id is divisible by 50, among all others."""
    embeddings = load_table(spark, data_dir, "embeddings")
    return search(embeddings, embeddings.where("vec_id % 50 = 0"))
