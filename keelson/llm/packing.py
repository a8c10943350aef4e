"""Packing of documents into fixed-length training sequences of token ids.

Every document is encoded, closed with an end id and cut into pieces of at
most ``capacity`` ids. The pieces go into sequences by best-fit decreasing:
the longest first, each into the fullest sequence that still has room, which a
segment tree over the free capacities finds in a few steps. What is then still
half empty is cut to fill the others, so that hardly any padding is left.

Each task packs the documents that it reads, a bounded number of ids at a
time: nothing is shuffled, and a source or key with many rows makes no task
larger than its share of the input files.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm.vocabulary import default_file, load_vocabulary
from keelson.session import scratch_path
from keelson.sources.tables import load_table

CAPACITY = 1024
#: Ids that a task packs together: enough to fill sequences well, 16 MB of ids.
WINDOW_IDS = 1 << 22

#: A piece of a document: its number in the window, its first id and its length.
Piece = tuple[int, int, int]
#: Deals the ids of a window of documents out to sequences of a capacity.
Arrangement = Callable[[list[np.ndarray], int], list[list[Piece]]]

SEQUENCE_SCHEMA = """sequence_id bigint, n_ids int, input_ids binary, position_ids binary,
    cu_seqlens array<int>, doc_ids array<bigint>, starts array<bigint>, doc_tokens array<bigint>"""


class CapacityTree:
    """Open sequences by free capacity, with a search for the tightest fit."""

    def __init__(self, capacity: int):
        self.size = 1 << capacity.bit_length()
        self.count = [0] * (2 * self.size)
        self.open: list[list[int]] = [[] for _ in range(self.size)]

    def add(self, free: int, sequence: int) -> None:
        self.open[free].append(sequence)
        node = free + self.size
        while node:
            self.count[node] += 1
            node >>= 1

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove and return the fullest sequence with room for ``length``, and its free capacity."""
        node = length + self.size
        while not self.count[node]:
            while node & 1:
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.size:
            node *= 2
            node += not self.count[node]
        free = node - self.size
        while node:
            self.count[node] -= 1
            node >>= 1
        return self.open[free].pop(), free


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Piece numbers of each sequence. ``lengths`` lie between 1 and ``capacity``."""
    tree, sequences = CapacityTree(capacity), []
    for piece in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[piece])
        if found := tree.take(length):
            sequence, free = found
            sequences[sequence].append(piece)
        else:
            sequence, free = len(sequences), capacity
            sequences.append([piece])
        if free > length:
            tree.add(free - length, sequence)
    return sequences


def fill_gaps(sequences: list[list[Piece]], capacity: int) -> list[list[Piece]]:
    """Cut the pieces of the emptiest sequences to fill the gaps of the others.

    Sequences that are full stay as they are; at most one is left with a gap.
    """
    used = [sum(piece[2] for piece in s) for s in sequences]
    order = sorted(range(len(sequences)), key=lambda i: -used[i])
    first, last = 0, len(order) - 1
    while first < last:
        gap = capacity - used[order[first]]
        if not gap:
            first += 1
            continue
        donor = sequences[order[last]]
        document, start, length = donor.pop()
        moved = min(gap, length)
        sequences[order[first]].append((document, start + length - moved, moved))
        if moved < length:
            donor.append((document, start, length - moved))
        used[order[first]] += moved
        used[order[last]] -= moved
        if not donor:
            last -= 1
    return [sequences[i] for i in order[: last + 1]]


def pack_window(documents: list[np.ndarray], capacity: int) -> list[list[Piece]]:
    """Best-fit decreasing over the rests of all documents, behind what fills sequences alone."""
    whole, rests = [], []
    for document, ids in enumerate(documents):
        full = len(ids) // capacity * capacity
        whole.extend([(document, start, capacity)] for start in range(0, full, capacity))
        if full < len(ids):
            rests.append((document, full, len(ids) - full))
    packed = best_fit_decreasing(np.array([r[2] for r in rests], dtype=np.int64), capacity)
    return whole + fill_gaps([[rests[i] for i in s] for s in packed], capacity)


def padded_length(n_ids: int, capacity: int) -> int:
    """Sequences are padded to the capacity, but for those as long as a power of two."""
    return n_ids if n_ids & (n_ids - 1) == 0 else capacity


def _rows(keys: list, documents: list[np.ndarray], sequences: list[list[Piece]], capacity: int, first: int) -> dict[str, list]:
    out: dict[str, list] = {name: [] for name in (
        "sequence_id", "n_ids", "input_ids", "position_ids", "cu_seqlens", "doc_ids", "starts", "doc_tokens")}
    steps = np.arange(capacity, dtype="<u4")
    for number, pieces in enumerate(sequences, first):
        ends = np.cumsum([0, *(length for _, _, length in pieces)])
        n_ids = int(ends[-1])
        ids = np.zeros(padded_length(n_ids, capacity), dtype="<u4")
        positions = np.zeros(len(ids), dtype="<u4")
        for (document, start, length), at in zip(pieces, ends.tolist()):
            ids[at:at + length] = documents[document][start:start + length]
            positions[at:at + length] = steps[:length]
        for name, value in (
            ("sequence_id", number), ("n_ids", n_ids), ("input_ids", ids.tobytes()),
            ("position_ids", positions.tobytes()), ("cu_seqlens", ends),
            ("doc_ids", [keys[d] for d, _, _ in pieces]), ("starts", [start for _, start, _ in pieces]),
            ("doc_tokens", [len(documents[d]) for d, _, _ in pieces]),
        ):
            out[name].append(value)
    return out


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str | None = None,
    capacity: int = CAPACITY,
    end_id: int = 0,
    window_ids: int = WINDOW_IDS,
    arrange: Arrangement = pack_window,
) -> DataFrame:
    """Pack the ``text`` of all documents into sequences of at most ``capacity`` ids.

    Returns a row per sequence: the matrix row ``input_ids`` and the
    ``position_ids``, which start again at 0 with each piece (both unsigned
    32-bit little-endian), the cumulative segment lengths ``cu_seqlens``, and
    for each segment its document, the number of that document's ids before it
    and in all. Padding is 0 behind the last segment.

    A null or empty text is a document of the end id alone. A null ``doc_id``
    stays null, repeated rows are packed each on their own, other columns are
    left out, and an empty table gives no sequence. Sequence ids are unique,
    not consecutive.
    """
    path = tokenizer_file or default_file()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = load_vocabulary(path)
        number = TaskContext.get().partitionId() << 36
        schema = pa.schema([
            ("sequence_id", pa.int64()), ("n_ids", pa.int32()), ("input_ids", pa.binary()),
            ("position_ids", pa.binary()), ("cu_seqlens", pa.list_(pa.int32())), ("doc_ids", pa.list_(pa.int64())),
            ("starts", pa.list_(pa.int64())), ("doc_tokens", pa.list_(pa.int64()))])
        keys: list = []
        window: list[np.ndarray] = []
        held = 0

        def flush() -> Iterator[pa.RecordBatch]:
            nonlocal number, held
            rows = _rows(keys, window, arrange(window, capacity), capacity, number)
            number += len(rows["sequence_id"])
            keys.clear()
            window.clear()
            held = 0
            packed = pa.RecordBatch.from_pydict(rows, schema=schema)
            for start in range(0, packed.num_rows, 1024):
                yield packed.slice(start, 1024)

        for batch in batches:
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = vocabulary.ids(text.as_py() or "")
                keys.append(key)
                window.append(np.append(ids, np.uint32(end_id)))
                held += len(ids) + 1
                if held >= window_ids:
                    yield from flush()
        if window:
            yield from flush()

    chosen = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return chosen.mapInArrow(pack, SEQUENCE_SCHEMA)


def pieces_of(sequences: DataFrame) -> DataFrame:
    """A row per segment of packed sequences: where it lies, and a checksum of its ids."""
    segment = F.posexplode(F.arrays_zip("doc_ids", "starts", "doc_tokens")).alias("i", "segment")
    placed = sequences.select("sequence_id", "input_ids", "cu_seqlens", segment).select(
        "*", F.expr("cu_seqlens[i]").alias("offset"), F.expr("cu_seqlens[i + 1] - cu_seqlens[i]").alias("length"))
    return placed.select(
        F.col("segment.doc_ids").alias("doc_id"),
        F.col("segment.starts").alias("start"),
        F.col("length").cast("long").alias("length"),
        F.expr("crc32(substring(input_ids, 4 * offset + 1, 4 * length))").alias("ids_crc32"),
        F.col("segment.doc_tokens").alias("doc_tokens"),
        "sequence_id",
        F.col("offset").cast("long").alias("offset"),
    )


def write_and_list(sequences: DataFrame) -> DataFrame:
    """Write packed sequences, and list the pieces that the files hold."""
    spark = sequences.sparkSession
    path = scratch_path(spark, "packed-sequences")
    sequences.write.option("compression", "zstd").parquet(path)
    return pieces_of(spark.read.parquet(path))


def packed_document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents by best fit, and report where each piece lies."""
    return write_and_list(pack_documents(load_table(spark, data_dir, "documents")))
