"""Item-to-item recommendation: cosine similarity, neighbour lists, recommendations.

Similarities are exact sums over the users who rated both items. Spark deals the
items into blocks and gives each pair of blocks to a task, which sums a few rows
of the block's products at a time and passes on only the similarities that are
asked for. The sums of all pairs of items are never stored or shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keelson.operators.relational import estimated_bytes, join_small_dimension
from keelson.session import scratch_path

# Similarities are ranked on this many decimals, so values equal up to float
# rounding tie-break on the smaller id whatever the summation order.
RANK_DIGITS = 12
# Ratings in a block of items, about, and blocks that there are at least, so that all cores have work.
BLOCK_RATINGS = 4_000_000
LEAST_BLOCKS = 8
MOST_TASKS = 500
# Sums that a task has in memory at a time, and products that it adds to them in one go.
SUMS = 1 << 19
PRODUCTS = 1 << 20
# A product of single ratings takes as long as this many within a product of dense matrices.
DENSE_GAIN = 400
DENSE_CELLS = 1 << 25
DENSE_ROWS = 1024
# Similarities in single precision are off by less than this.
SLACK = 1e-6
# Users are recommended to in so many groups, in tasks for about so many bytes of ratings.
USER_GROUPS = 1 << 14
TASK_BYTES = 1 << 21


def latest_ratings(ratings: DataFrame, user: str, item: str, value: str, at: str) -> DataFrame:
    """One matrix value per (user, item): the latest rating, ties by the greater rating."""
    return ratings.groupBy(user, item).agg(
        F.max(F.struct(F.col(at), F.col(value).alias("_v")))["_v"].alias(value))


class Block:
    """The ratings of some items, sorted by user; items are numbered in the order of their ids."""

    def __init__(self, row: dict):
        self.items, self.norms = (np.array(row[c]) for c in ("items", "norms"))
        ratings = pa.ipc.open_stream(row["ratings"]).read_all()
        self.users = np.cumsum(ratings["user"].to_numpy())
        self.places, self.values = ratings["place"].to_numpy(), ratings["value"].to_numpy()


def _packed(key: tuple, ratings: pa.Table) -> pa.Table:
    """A block as one row, with its ratings compressed."""
    items, places = np.unique(ratings["i"].to_numpy(), return_inverse=True)
    values = ratings["v"].to_numpy()
    norms = np.sqrt(np.bincount(places, values * values))
    # Ratings of unknown users count for the norm only.
    known = np.flatnonzero(ratings["u"].is_valid().to_numpy())
    users = ratings["u"].take(pa.array(known)).to_numpy()
    order = np.argsort(users, kind="stable")
    table = pa.table({"user": np.diff(users[order], prepend=users.dtype.type(0)), "place": places[known][order].astype(np.int32),
                      "value": values[known][order]})
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_table(table)
    return pa.table({"block": [key[0].as_py()], "items": [items], "norms": [norms], "ratings": pa.array([sink.getvalue().to_pybytes()], pa.binary())})


def products(left: Block, right: Block) -> Iterator[tuple[int, np.ndarray]]:
    """Sums over common users for a few ``left`` items at a time: the first one's number, and a row for each."""
    # No sum is greater than the product of two norms. Single precision holds whole numbers up to 2^24 exactly.
    whole = all(np.array_equal(b.values, np.rint(b.values)) for b in (left, right))
    exact = whole and left.norms.max(initial=0) * right.norms.max(initial=0) < 1 << 24
    kind = np.float32 if exact else np.float64
    users, starts, sizes = np.unique(right.users, return_index=True, return_counts=True)
    at = np.searchsorted(users, left.users)
    common = np.flatnonzero(np.append(users, 0)[at] == left.users) if len(users) else np.zeros(0, dtype=np.int64)
    common = common[at[common] < len(users)]
    at, places, values = at[common], left.places[common], left.values[common]
    n_left, n_right = len(left.items), len(right.items)
    # Users who rated much of both blocks are multiplied as dense matrices.
    work = np.bincount(at, minlength=len(users)) * sizes
    busy = np.argsort(-work)[:DENSE_CELLS // (n_left + n_right)]
    busy = busy[work[busy] * DENSE_GAIN > n_left * n_right]
    row_of = np.full(len(users), -1)
    row_of[busy] = np.arange(len(busy))
    dense_left, dense_right = (np.zeros((len(busy), n), dtype=kind) for n in (n_left, n_right))
    dense = row_of[at] >= 0
    dense_left[row_of[at[dense]], places[dense]] = values[dense]
    rows = np.repeat(row_of, sizes)
    dense_right[rows[rows >= 0], right.places[rows >= 0]] = right.values[rows >= 0]

    order = np.flatnonzero(~dense)
    order = order[np.argsort(places[order], kind="stable")]
    at, places, values = at[order], places[order], values[order]
    height = max(1, SUMS // max(1, n_right))
    for top in range(0, n_left, DENSE_ROWS):
        slab = dense_left[:, top:top + DENSE_ROWS].T @ dense_right
        for first in range(top, top + len(slab), height):
            sums = slab[first - top:first - top + height]
            start, stop = np.searchsorted(places, [first, first + len(sums)])
            ends = np.cumsum(sizes[at[start:stop]])
            cuts = np.searchsorted(ends, np.arange(PRODUCTS, ends[-1] if len(ends) else 0, PRODUCTS)) + start
            for a, b in zip([start, *cuts], [*cuts, stop]):
                n = sizes[at[a:b]]
                theirs = np.arange(n.sum()) + np.repeat(starts[at[a:b]] - np.cumsum(n) + n, n)
                cells = np.repeat((places[a:b] - first).astype(np.int64) * n_right, n) + right.places[theirs]
                sums += np.bincount(cells, np.repeat(values[a:b], n) * right.values[theirs], minlength=sums.size).reshape(sums.shape)
            yield first, sums


def _rounded(x, digits: int):
    return np.floor(x * 10.0 ** digits + 0.5) / 10.0 ** digits


def _cosines(sums: np.ndarray, norms: np.ndarray, other_norms: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    return sums[rows, columns].astype(np.float64) / (norms[rows] * other_norms[columns])


_PAIRS = "item bigint, similar bigint, similarity double"


def _similar_pairs(matrix: DataFrame, user: str, item: str, value: str, block_ratings: int, both_ways: bool, choose) -> DataFrame:
    """What ``choose`` keeps of the similarities of all pairs of blocks, each pair once or ``both_ways``.

    It gets rows of sums, the norms of their items and of the columns', and the
    ids of both, and returns the numbers of rows and columns and the similarities to keep.
    """
    folder = scratch_path(matrix.sparkSession, "similarities")
    matrix.filter((F.col(value) != 0) & F.col(item).isNotNull()).select(
        F.col(user).alias("u"), F.col(item).cast("long").alias("i"), F.col(value).cast("double").alias("v")).write.parquet(folder)
    entries = matrix.sparkSession.read.parquet(folder)
    ratings, items = entries.agg(F.count("i"), F.count_distinct("i")).first()
    n = max(1, min(items, max(LEAST_BLOCKS, -(-ratings // block_ratings))))
    blocks = entries.groupBy(F.pmod(F.xxhash64("i"), F.lit(n)).alias("block")).applyInArrow(
        _packed, "block bigint, items array<bigint>, norms array<double>, ratings binary")
    other = F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    met = blocks.select("*", other.alias("other"))
    pairs = met.select(F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "items", "norms", "ratings")
    if both_ways:
        pairs = pairs.select(F.explode(F.when(F.col("low") == F.col("high"), F.array(F.lit(False))).otherwise(
            F.array(F.lit(False), F.lit(True)))).alias("turned"), "*")
    else:
        pairs = pairs.select(F.lit(False).alias("turned"), "*")

    def compare(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        low, high, turned = (k.as_py() for k in key)
        found = {row["block"]: row for batch in batches for row in batch.to_pylist()}
        if low not in found or high not in found:
            return
        left, right = (Block(found[b]) for b in ((high, low) if turned else (low, high)))
        for first, sums in products(left, right):
            ids, norms = (a[first:first + len(sums)] for a in (left.items, left.norms))
            rows, columns, similarities = choose(sums, norms, right.norms, ids, right.items, low == high)
            yield pa.RecordBatch.from_arrays([pa.array(ids[rows]), pa.array(right.items[columns]), pa.array(similarities)],
                                             ["item", "similar", "similarity"])

    return pairs.repartition(min(n * n, MOST_TASKS), "low", "high", "turned").groupBy("low", "high", "turned").applyInArrow(compare, _PAIRS)


def item_similarities(matrix: DataFrame, user: str, item: str, value: str, threshold: float = 0.0,
                      block_ratings: int = BLOCK_RATINGS) -> DataFrame:
    """Cosine similarity of every pair of items with a common user: ``item`` < ``similar``, ``similarity``.

    ``matrix`` holds one value per (user, item); ids may be any integers. With a
    ``threshold``, pairs whose similarity, rounded to 9 decimals, is below it are
    left out; those with a similarity of 0 always are.
    """
    def choose(sums: np.ndarray, norms: np.ndarray, other_norms: np.ndarray, ids: np.ndarray, others: np.ndarray, same: bool):
        # A quick comparison leaves out most pairs, and the exact one decides on the others.
        kept = sums >= np.outer(norms * (threshold - SLACK), other_norms).astype(sums.dtype) if threshold > SLACK else sums != 0
        if same:
            kept &= ids[:, None] < others
        rows, columns = np.divmod(np.flatnonzero(kept), len(others))
        near = _cosines(sums, norms, other_norms, rows, columns)
        kept = (near != 0) & (_rounded(near, 9) >= threshold) if threshold > 0 else near != 0
        return rows[kept], columns[kept], near[kept]

    found = _similar_pairs(matrix, user, item, value, block_ratings, False, choose)
    return found.select(F.least("item", "similar").alias("item"), F.greatest("item", "similar").alias("similar"), "similarity")


def item_neighbours(matrix: DataFrame, user: str, item: str, value: str, k: int, digits: int | None = None,
                    block_ratings: int = BLOCK_RATINGS) -> DataFrame:
    """For every item, up to k other items with cosine similarity > 0, best first.

    ``matrix`` holds one value per (user, item). Returns item, rank, similar,
    similarity; ties go to the smaller similar id. With ``digits``, similarities
    are rounded before they are ranked. Each pair of blocks passes on k
    neighbours of an item at most.
    """
    def choose(sums: np.ndarray, norms: np.ndarray, other_norms: np.ndarray, ids: np.ndarray, others: np.ndarray, same: bool):
        if same:
            sums[ids[:, None] == others] = 0
        near = sums * (1 / other_norms).astype(sums.dtype)
        near *= (1 / norms).astype(sums.dtype)[:, None]
        # Rounding moves a similarity by less than this.
        slack = max(SLACK, 2 * 10.0 ** -min(RANK_DIGITS, digits or RANK_DIGITS))
        least = np.partition(near, -k, axis=1)[:, -k, None] - near.dtype.type(slack) if near.shape[1] > k else 0
        rows, columns = np.divmod(np.flatnonzero((near >= least) & (near > 0)), len(others))
        found = _cosines(sums, norms, other_norms, rows, columns)
        if digits is not None:
            found = _rounded(found, digits)
        order = np.lexsort((columns, -_rounded(found, RANK_DIGITS), rows))
        order = order[found[order] > 0]
        rank = np.arange(len(order)) - np.searchsorted(rows[order], rows[order])
        order = order[rank < k]
        return rows[order], columns[order], found[order]

    found = _similar_pairs(matrix, user, item, value, block_ratings, True, choose)
    w = Window.partitionBy("item").orderBy(F.desc(F.floor(F.col("similarity") * 10.0 ** RANK_DIGITS + 0.5)), F.asc("similar"))
    return (found.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select("item", F.col("rank").cast("int"), "similar", "similarity"))


def _best_unseen(near: np.ndarray, scores: np.ndarray, seen: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k best of a user's candidates that are not ``seen``, each with its highest score."""
    size = 8 * k
    while True:
        # Mostly the first few scores suffice. Those that round like the least of them are looked at, too.
        least = np.partition(scores, -size)[-size] if size < len(scores) else -np.inf
        kept = np.flatnonzero(scores >= least - 2 * 10.0 ** -RANK_DIGITS)
        kept = kept[np.lexsort((-scores[kept], near[kept]))]
        kept = kept[np.diff(near[kept], prepend=near[kept[:1]] - 1) != 0]
        kept = kept[~np.isin(near[kept], seen)]
        kept = kept[np.lexsort((near[kept], -_rounded(scores[kept], RANK_DIGITS)))][:k]
        if size >= len(scores) or len(kept) == k and scores[kept[-1]] >= least:
            return near[kept], scores[kept]
        size *= 8


def recommend_unseen(seen: DataFrame, neighbours: DataFrame, user: str, item: str, k: int) -> DataFrame:
    """Per user, the k best items among neighbours of seen items, minus seen items.

    A candidate's score is its highest similarity to any seen item. Ratings are
    dealt by user once, and the lists of neighbours are ranked where the user is;
    candidates are no rows of their own.
    """
    # The neighbour table holds one row per item, so it is broadcast when its
    # checked size allows; a movie everyone rated then costs no hot join partition.
    stored = scratch_path(neighbours.sparkSession, "neighbours")
    neighbours.groupBy(F.col("item").alias(item)).agg(F.collect_list(F.struct("similar", "similarity")).alias("near")).select(
        item, F.col("near.similar").alias("near"), F.col("near.similarity").alias("scores")).write.parquet(stored)
    lists = neighbours.sparkSession.read.parquet(stored)
    tasks = min(MOST_TASKS, max(seen.sparkSession.sparkContext.defaultParallelism, estimated_bytes(seen) // TASK_BYTES))
    pairs = seen.select(F.pmod(F.xxhash64(user), F.lit(USER_GROUPS)).alias("_group"), user, F.col(item).cast("long").alias(item)).repartition(
        tasks, "_group").distinct()

    def best(rows: pa.Table) -> pa.Table:
        users = rows[user].combine_chunks().dictionary_encode(null_encoding="encode")
        rows = rows.take(pa.array(np.argsort(np.asarray(users.indices), kind="stable"))).combine_chunks()
        ends = np.cumsum(np.bincount(np.asarray(users.indices)))
        items, known = rows[item].fill_null(0).to_numpy(), rows[item].is_valid().to_numpy()
        near, scores = (rows[c].combine_chunks().flatten().to_numpy() for c in ("near", "scores"))
        offsets = np.append(0, np.cumsum(rows["near"].combine_chunks().value_lengths().fill_null(0).to_numpy()))
        found = []
        for a, b in zip([0, *ends], ends):
            own = slice(offsets[a], offsets[b])
            found.append(_best_unseen(near[own], scores[own], items[a:b][known[a:b]], k))
        sizes = np.array([len(ids) for ids, _ in found])
        ranks = np.arange(1, sizes.sum() + 1) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        return pa.table([users.dictionary.take(pa.array(np.repeat(np.arange(len(sizes)), sizes))), pa.array(ranks, pa.int32()),
                         *(pa.array(np.concatenate(c)) for c in zip(*found))], [user, "rank", item, "score"])

    schema = T.StructType([seen.select(user).schema[0], T.StructField("rank", T.IntegerType()), T.StructField(item, T.LongType()), T.StructField("score", T.DoubleType())])
    return join_small_dimension(pairs, lists, item, "left").groupBy("_group").applyInArrow(best, schema)
