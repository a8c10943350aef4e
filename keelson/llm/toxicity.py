"""Toxicity scores by a small bidirectional gated recurrent network with attention.

A text is read as words. Each word enters the network with how much likelier
it, and the runs of characters in it, are in toxic texts than in others, so
that unseen words with telling parts count too. The network reads windows of
words in both directions, attention weighs the words of a window, and a text
has the score of its worst window. Windows overlap and cover the whole text.

Tables and weights are learned from labelled texts with numpy; Spark's tasks read
the texts, and the driver trains the network on one short window of each.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from keelson.session import scratch_path
from keelson.sources.tables import load_table

#: Labelled texts that the model learns from, at most.
TRAINING_TEXTS = 6_000
WINDOW, STRIDE = 48, 36
RUNS = (4, 5, 6)
N_INPUTS = 1 + len(RUNS)
N_UNITS = 6
#: Occurrences that speak for neither class, added to every count.
PRIOR = 5.0
_BUCKET_BITS = 18
_PART = 1 << 22
#: Tasks that read the labelled texts.
_TRAINING_TASKS = 32

_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[ord("A"):ord("Z") + 1] += 32
_GAP = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_LOWER[_GAP] = 32
_BASE = np.uint64(0x9E3779B97F4A7C15)


def _bucket(hashes: np.ndarray) -> np.ndarray:
    return ((hashes ^ (hashes >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)) >> np.uint64(64 - _BUCKET_BITS)


def word_features(text: bytes) -> Iterator[tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]]:
    """For each part of a text, the starts of its words, and for every kind of
    input the table buckets and which word each belongs to."""
    data = np.frombuffer(text, dtype=np.uint8)
    start = 0
    while start < len(data):
        stop = min(len(data), start + _PART)
        while stop < len(data) and not _GAP[data[stop]]:
            stop += 1
        part = np.concatenate([[32], data[start:stop], np.full(max(RUNS), 32)]).astype(np.uint8)
        start = stop
        codes, gap = _LOWER[part], _GAP[part]
        starts = np.flatnonzero(gap[:-1] & ~gap[1:])  # the gap before a word is part of its runs
        if not len(starts):
            continue
        n = len(codes) - max(RUNS)
        word = np.cumsum(gap[:n] & ~gap[1:n + 1]) - 1
        kinds, hashes, broken = [], codes[:n].copy(), np.zeros(n, dtype=bool)
        for length in range(2, max(RUNS) + 1):
            hashes = hashes * _BASE + codes[length - 1:length - 1 + n]
            if length in RUNS:
                whole = np.flatnonzero(~broken & (word >= 0))
                kinds.append((_bucket(hashes[whole] + np.uint64(length)), word[whole]))
            broken |= gap[length - 1:length - 1 + n]
        ends = np.flatnonzero(~gap[:-1] & gap[1:]) + 1
        size = ends - starts
        place = np.arange(n) - starts[np.maximum(word, 0)]
        terms = np.where(gap[:n], 0, codes[:n] * (place.astype(np.uint64) * _BASE | np.uint64(1)))
        totals = np.add.reduceat(terms, starts) * np.uint64(31) + size.astype(np.uint64)
        yield starts, [(_bucket(totals), np.arange(len(starts))), *kinds]


def word_inputs(text: bytes, tables: np.ndarray) -> np.ndarray:
    """Inputs of all words: the word's own weight, and the greatest weight of its runs of each length."""
    parts = []
    for starts, kinds in word_features(text):
        inputs = np.zeros((len(starts), N_INPUTS), dtype=np.float32)
        for i, (buckets, words) in enumerate(kinds):
            if len(words):
                first = np.flatnonzero(np.concatenate([[True], words[1:] != words[:-1]]))
                inputs[words[first], i] = np.maximum.reduceat(tables[i][buckets], first)
        parts.append(inputs)
    return np.concatenate(parts) if parts else np.zeros((0, N_INPUTS), dtype=np.float32)


def _windows(n_words: int) -> np.ndarray:
    """First words of the windows that cover a text."""
    return np.arange(0, max(1, n_words - WINDOW + STRIDE), STRIDE)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Network:
    """Two gated recurrent layers, attention over their states, and a logistic output."""

    def __init__(self, seed: int = 1):
        random = np.random.default_rng(seed)
        self.weights: dict[str, np.ndarray] = {}
        for side in "fb":
            self.weights |= {
                f"{side}x": random.normal(0, 0.4, (N_INPUTS, 3 * N_UNITS)), f"{side}h": random.normal(0, 0.3, (N_UNITS, 3 * N_UNITS)),
                f"{side}0": np.zeros(3 * N_UNITS)}
        self.weights |= {"attend": random.normal(0, 0.3, 2 * N_UNITS), "out": random.normal(0, 0.5, 2 * N_UNITS), "bias": np.zeros(1)}
        self.weights = {k: v.astype(np.float32) for k, v in self.weights.items()}

    def _read(self, side: str, inputs: np.ndarray, mask: np.ndarray, keep: list | None) -> np.ndarray:
        """States (step, window, unit); words beyond a text's end leave the state as it is."""
        w_h, n = self.weights[f"{side}h"], N_UNITS
        given = inputs @ self.weights[f"{side}x"] + self.weights[f"{side}0"]
        state = np.zeros((inputs.shape[1], n), dtype=np.float32)
        states = np.empty((*inputs.shape[:2], n), dtype=np.float32)
        for t in range(len(inputs)) if side == "f" else range(len(inputs) - 1, -1, -1):
            back = state @ w_h
            gates = _sigmoid(given[t, :, :2 * n] + back[:, :2 * n])
            reset, update = gates[:, :n], gates[:, n:] * mask[t]
            fresh = np.tanh(given[t, :, 2 * n:] + reset * back[:, 2 * n:])
            if keep is not None:
                keep.append((t, state, back[:, 2 * n:], reset, gates[:, n:], fresh))
            state = state + update * (fresh - state)
            states[t] = state
        return states

    def _pool(self, inputs: np.ndarray, mask: np.ndarray, keep: dict | None = None) -> np.ndarray:
        tapes = {side: [] if keep is not None else None for side in "fb"}
        states = np.concatenate([self._read(side, inputs, mask, tapes[side]) for side in "fb"], axis=2)
        attention = np.exp(np.clip(states @ self.weights["attend"], -30, 30)) * mask[:, :, 0]
        attention /= np.maximum(attention.sum(axis=0), 1e-30)
        pooled = np.einsum("tb,tbu->bu", attention, states)
        if keep is not None:
            keep |= {"tapes": tapes, "states": states, "attention": attention, "pooled": pooled}
        return pooled

    def scores(self, inputs: np.ndarray, mask: np.ndarray) -> np.ndarray:
        return _sigmoid(self._pool(inputs, mask) @ self.weights["out"] + self.weights["bias"])

    def gradients(self, inputs: np.ndarray, mask: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean log loss."""
        kept: dict = {}
        pooled = self._pool(inputs, mask, kept)
        error = (_sigmoid(pooled @ self.weights["out"] + self.weights["bias"]) - labels) / len(labels)
        d_pooled = error[:, None] * self.weights["out"]
        found = {"out": pooled.T @ error, "bias": error.sum(keepdims=True)}
        states, attention = kept["states"], kept["attention"]
        d_energy = attention * np.einsum("tbu,bu->tb", states - pooled, d_pooled)
        found["attend"] = np.einsum("tb,tbu->u", d_energy, states)
        d_states = attention[:, :, None] * d_pooled + d_energy[:, :, None] * self.weights["attend"]
        n = N_UNITS
        for side, own in (("f", d_states[:, :, :n]), ("b", d_states[:, :, n:])):
            w_h = self.weights[f"{side}h"]
            d_given, d_w, d_state = np.zeros((*inputs.shape[:2], 3 * n)), np.zeros_like(w_h), np.zeros(own.shape[1:])
            for t, state, back, reset, update, fresh in reversed(kept["tapes"][side]):
                d_state = d_state + own[t]
                d_fresh = d_state * update * mask[t] * (1 - fresh * fresh)
                d_update = d_state * (fresh - state) * mask[t] * update * (1 - update)
                d_reset = d_fresh * back * reset * (1 - reset)
                d_given[t] = np.concatenate([d_reset, d_update, d_fresh], axis=1)
                d_back = np.concatenate([d_reset, d_update, d_fresh * reset], axis=1)
                d_w += state.T @ d_back
                d_state = d_state * (1 - update * mask[t]) + d_back @ w_h.T
            found |= {f"{side}h": d_w, f"{side}0": d_given.sum(axis=(0, 1)), f"{side}x": np.einsum("tbi,tbg->ig", inputs, d_given)}
        return found

    def train(self, inputs: np.ndarray, mask: np.ndarray, labels: np.ndarray, steps: int = 250, batch: int = 128) -> None:
        """Adam on batches with as many toxic windows as others."""
        random = np.random.default_rng(2)
        sides = [np.flatnonzero(labels == label) for label in (0, 1)]
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        square = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for step in range(1, steps + 1):
            chosen = np.concatenate([random.choice(side, batch // 2) for side in sides])
            for k, g in self.gradients(inputs[:, chosen], mask[:, chosen], labels[chosen]).items():
                mean[k] = 0.9 * mean[k] + 0.1 * g
                square[k] = 0.99 * square[k] + 0.01 * g * g
                rate = 0.02 * (1 - step / (steps + 1)) + 0.001
                change = rate * (mean[k] / (1 - 0.9 ** step)) / (np.sqrt(square[k] / (1 - 0.99 ** step)) + 1e-8)
                self.weights[k] = (self.weights[k] - change).astype(np.float32)


def _arrange(words: np.ndarray, firsts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Inputs (step, window, input) and mask of windows that start at ``firsts`` and stop at ``ends``."""
    at = firsts[None, :] + np.arange(WINDOW)[:, None]
    mask = at < ends[None, :]
    inputs = words[np.minimum(at, len(words) - 1)] * mask[:, :, None]
    return inputs, mask[:, :, None].astype(np.float32)


@dataclass
class ToxicityModel:
    tables: np.ndarray
    network: Network | None

    def score(self, texts: list[bytes]) -> np.ndarray:
        """Score between 0 and 1 of each text; 0 for texts without words."""
        if self.network is None:
            return np.zeros(len(texts))
        return worst_scores(self.network, (word_inputs(text, self.tables) for text in texts), len(texts))


def worst_scores(network: Network, texts: Iterator[np.ndarray], n_texts: int) -> np.ndarray:
    """The greatest score among the windows of each text, given as the inputs of its words."""
    scores = np.zeros(n_texts)
    held: list[np.ndarray] = []
    owners: list[int] = []

    def flush() -> None:
        lengths = np.array([len(w) for w in held])
        ends = np.cumsum(lengths)
        firsts = [_windows(n) + end - n for n, end in zip(lengths, ends)]
        counts = [len(f) for f in firsts]
        words, starts = np.concatenate(held), np.concatenate(firsts)
        stops, texts_of = np.repeat(ends, counts), np.repeat(owners, counts)
        for i in range(0, len(starts), 4096):
            found = network.scores(*_arrange(words, starts[i:i + 4096], stops[i:i + 4096]))
            np.maximum.at(scores, texts_of[i:i + 4096], found)
        held.clear(), owners.clear()

    size = 0
    for i, words in enumerate(texts):
        if len(words):
            held.append(words)
            owners.append(i)
            size += len(words)
        if size > 1 << 17:
            flush()
            size = 0
    if held:
        flush()
    return scores


def count_buckets(texts: Iterator[tuple[bytes, int]]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all kinds of input that occur, and in how many texts of each group they do."""
    counts = np.zeros((4, N_INPUTS << _BUCKET_BITS), dtype=np.int32)
    for text, group in texts:
        seen: list[list[np.ndarray]] = [[] for _ in range(N_INPUTS)]
        for _, kinds in word_features(text):
            for own, (buckets, _) in zip(seen, kinds):
                own.append(np.unique(buckets))
        for kind, own in enumerate(seen):
            if own:
                counts[group, (kind << _BUCKET_BITS) + np.unique(np.concatenate(own)).astype(np.int64)] += 1
    found = np.flatnonzero(counts.any(axis=0))
    return found, counts[:, found]


def _weigh(counts: np.ndarray, n_texts: np.ndarray) -> np.ndarray:
    """Log of how much likelier each bucket is in toxic texts than in others, from both labels' counts."""
    clean, toxic = counts / (n_texts / n_texts.sum())[:, None] + PRIOR
    return np.log(toxic / clean).astype(np.float32).reshape(N_INPUTS, -1)


def worst_window(words: np.ndarray) -> np.ndarray:
    """The inputs of a text's most suspicious window, by the sum of its words' squared weights."""
    firsts = _windows(len(words))
    sums = np.concatenate([[0], np.cumsum(np.maximum(words, 0).max(axis=1) ** 2)])
    first = firsts[np.argmax(sums[np.minimum(firsts + WINDOW, len(words))] - sums[firsts])]
    return words[first:first + WINDOW]


def _best_cut(scores: np.ndarray, labels: np.ndarray) -> float:
    """The logit that parts the labels with the fewest errors, in the middle of the gap there."""
    order = np.argsort(scores, kind="stable")
    logits = np.log(np.clip(scores, 1e-9, 1 - 1e-9) / np.clip(1 - scores, 1e-9, 1))[order]
    errors = np.concatenate([[0], np.cumsum(labels[order])]) + np.concatenate([np.cumsum((1 - labels[order])[::-1])[::-1], [0]])
    edges = np.concatenate([logits[:1], logits, logits[-1:]])
    cut = int(np.argmin(errors))
    return float(edges[cut] + edges[cut + 1]) / 2


def held_out(doc_id: Column) -> Column:
    """A fifth of all documents, whose labels are never learned from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def labelled_texts(documents: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    """Write the texts to learn from, each with its ``part``: twice its half, plus its label.

    They are dealt to the halves in turn, those of each label by themselves. Of
    several texts with one ``doc_id`` the least counts.
    """
    usable = labels.where(F.col("toxic").isin(0, 1) & ~held_out(F.col("doc_id"))).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = usable.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    half = F.row_number().over(Window.partitionBy("toxic").orderBy("doc_id")) % 2
    parts = chosen.select("doc_id", (2 * half + F.col("toxic")).cast("int").alias("part"))
    texts = documents.select("doc_id", F.col("text").cast("binary").alias("text")).where("text is not null").join(
        F.broadcast(parts), "doc_id").repartition(_TRAINING_TASKS, "doc_id").groupBy("doc_id", "part").agg(F.min("text").alias("text"))
    path = scratch_path(documents.sparkSession, "labelled-texts")
    texts.write.parquet(path)
    return documents.sparkSession.read.parquet(path)


def learn_tables(texts: DataFrame, n_texts: np.ndarray) -> np.ndarray:
    """A table of weights for each kind of input, from either half of the texts.

    The buckets are few, so that their sums fit the driver whatever the texts hold.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, counts = count_buckets(
            (text.as_buffer(), part) for batch in batches for part, text in zip(batch.column(0).to_pylist(), batch.column(1)))
        columns = [pa.array(found, pa.int32()), *(pa.array(own, pa.int32()) for own in counts)]
        yield pa.RecordBatch.from_arrays(columns, ["bucket", "n0", "n1", "n2", "n3"])

    counted = texts.select("part", "text").mapInArrow(count, "bucket int, n0 int, n1 int, n2 int, n3 int")
    sums = counted.groupBy("bucket").agg(*(F.sum(f"n{part}").alias(f"n{part}") for part in range(4))).toPandas()
    counts = np.zeros((4, N_INPUTS << _BUCKET_BITS))
    counts[:, sums["bucket"]] = sums.drop(columns="bucket").to_numpy().T
    return np.stack([_weigh(counts[2 * half:2 * half + 2], n_texts[2 * half:2 * half + 2]) for half in (0, 1)])


def _inputs_by_other_half(texts: DataFrame, tables: np.ndarray, network: Network | None) -> pd.DataFrame:
    """For each text with words its label, its worst window, and the network's score if there is one."""
    shared = texts.sparkSession.sparkContext.broadcast((tables, network))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables, network = shared.value
        for batch in batches:
            rows = []
            for doc_id, part, text in zip(batch.column(0), batch.column(1).to_pylist(), batch.column(2)):
                words = word_inputs(text.as_buffer(), tables[1 - part // 2])
                if len(words):
                    score = float(worst_scores(network, iter([words]), 1)[0]) if network else None
                    rows.append((str(doc_id), part % 2, None if network else worst_window(words).tobytes(), score))
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(zip(*rows) if rows else [[]] * 4, (
                    pa.string(), pa.int32(), pa.binary(), pa.float64()))], ["doc_id", "label", "window", "score"])

    found = texts.select("doc_id", "part", "text").mapInArrow(read, "doc_id string, label int, window binary, score double")
    return found.toPandas().sort_values("doc_id")


def train_model(documents: DataFrame, labels: DataFrame, limit: int = TRAINING_TEXTS) -> ToxicityModel:
    """Learn the column ``toxic`` of ``labels`` from at most ``limit`` labelled texts.

    They are those with the least hashes of their ``doc_id``. Held-out
    documents, null labels and null texts take no part.

    The network trains on each text's most suspicious window, with weights from
    the other half of the texts, so that it does not trust words seen once. Its
    output is then shifted so that a score of 0.5 parts the texts best.
    Without texts of both labels in each half the model scores everything 0.

    Texts are read in tasks only; a window, a score and the counts of a fixed
    number of buckets are all that reaches the driver, however long they are.
    """
    texts = labelled_texts(documents, labels, limit)
    n_texts = np.zeros(4)
    for part, n in texts.groupBy("part").count().collect():
        n_texts[part] = n
    if not n_texts.all():
        return ToxicityModel(np.zeros((N_INPUTS, 1 << _BUCKET_BITS), dtype=np.float32), None)
    tables = learn_tables(texts, n_texts)
    found = _inputs_by_other_half(texts, tables, None)
    if found["label"].nunique() < 2:
        return ToxicityModel(tables.mean(axis=0), None)
    windows = [np.frombuffer(w, dtype=np.float32).reshape(-1, N_INPUTS) for w in found["window"]]
    arranged = [_arrange(w, np.array([0]), np.array([len(w)])) for w in windows]
    network = Network()
    network.train(*(np.concatenate(part, axis=1) for part in zip(*arranged)), found["label"].to_numpy())
    scored = _inputs_by_other_half(texts, tables, network)
    network.weights["bias"] -= np.float32(_best_cut(scored["score"].to_numpy(), scored["label"].to_numpy()))
    return ToxicityModel(tables.mean(axis=0), network)


def score_documents(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add the column ``toxicity``, from 0 to 1, of each whole ``text``.

    Null texts and texts without words have 0. All columns are kept; an old
    ``toxicity`` is replaced.
    """
    spark = documents.sparkSession
    rows = documents.drop("toxicity")
    shared = spark.sparkContext.broadcast(model)
    place = rows.columns.index("text")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [text.as_buffer() or b"" for text in batch.column(place)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(shared.value.score(texts), pa.float64())], [*batch.schema.names, "toxicity"])

    return rows.mapInArrow(score, StructType([*rows.schema, StructField("toxicity", DoubleType())]))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of all documents by a model learned from their labels."""
    documents = load_table(spark, data_dir, "documents").select("doc_id", "text")
    model = train_model(documents, load_table(spark, data_dir, "labels"))
    return score_documents(documents, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))
