"""Document fingerprints by winnowing.

All runs of ``GRAM`` characters are hashed, and of every ``WINDOW`` runs in a
row the least hash is kept, the rightmost of equal ones. Two texts that share a
passage of at least ``GUARANTEE`` characters then share a kept hash, wherever
the passage lies, and its kept positions tell where.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GRAM = 16
WINDOW = 32
GUARANTEE = GRAM + WINDOW - 1
#: Windows that are looked at together; bounds the memory that a very long text needs.
_BLOCK = 1 << 20
_BASE = 0x9E3779B97F4A7C15


def gram_hashes(codes: np.ndarray) -> np.ndarray:
    """32-bit hashes of all runs of ``GRAM`` code points; of the whole text, if it is shorter."""
    width, hashes = 1, codes.astype(np.uint64) + np.uint64(1)
    if len(codes) < GRAM:
        power = np.ones(1, dtype=np.uint64)
        for code in hashes:
            power = power * np.uint64(_BASE) + code
        hashes = power
    else:
        while width < GRAM:  # two runs side by side make one of twice the width
            hashes = hashes[:-width] * np.uint64(pow(_BASE, width, 1 << 64)) + hashes[width:]
            width *= 2
    hashes ^= hashes >> np.uint64(31)
    hashes *= np.uint64(0xBF58476D1CE4E5B9)
    return hashes >> np.uint64(32)


def window_minima(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least hash of every window and its position, each position once."""
    last = np.uint64(0xFFFFFFFF)
    keys = (hashes << np.uint64(32)) | (last - np.arange(len(hashes), dtype=np.uint64))
    if len(keys) <= WINDOW:
        minima = keys.min(keepdims=True)
    else:
        width = 1
        while width < WINDOW:
            keys = np.minimum(keys[:-width], keys[width:])
            width *= 2
        minima = keys[np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))]
    return (minima >> np.uint64(32)).astype("<u4"), (last - (minima & last)).astype(np.int64)


def winnow(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Kept hashes of a text, by position, and their positions. An empty text has none."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4")
    if not len(codes):
        return np.zeros(0, dtype="<u4"), np.zeros(0, dtype=np.int64)
    kept, places = [], []
    for start in range(0, max(1, len(codes) - GUARANTEE + 1), _BLOCK):
        hashes, positions = window_minima(gram_hashes(codes[start:start + _BLOCK + GUARANTEE - 1]))
        again = int(bool(places) and places[-1][-1] == positions[0] + start)
        kept.append(hashes[again:])
        places.append(positions[again:] + start)
        if not len(places[-1]):
            kept.pop(), places.pop()
    return np.concatenate(kept), np.concatenate(places)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Shared among all distinct hashes of two fingerprints; 1 if both are empty."""
    a, b = np.unique(a), np.unique(b)
    both = len(np.unique(np.concatenate([a, b])))
    return (len(a) + len(b) - both) / both if both else 1.0


def fingerprint_documents(documents: DataFrame) -> DataFrame:
    """Fingerprint of each row's whole ``text``: the kept ``hashes`` and their ``positions``.

    Both are little-endian, unsigned 32-bit and signed 64-bit. Positions count
    characters from 0. Null and empty texts have empty fingerprints, texts
    shorter than a run one hash. Null or repeated ``doc_id`` values are carried
    along, other columns are left out.
    """

    def fingerprint(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [winnow(text.as_py() or "") for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([h.tobytes() for h, _ in found], pa.binary()),
                 pa.array([p.tobytes() for _, p in found], pa.binary())],
                ["doc_id", "hashes", "positions"])

    return documents.select("doc_id", F.col("text").cast("string")).mapInArrow(
        fingerprint, f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, hashes binary, positions binary")


def compare_versions(versions: DataFrame) -> DataFrame:
    """Compare each ``text`` with its ``edited`` version and with the ``next`` text.

    Returns both fingerprints as hexadecimal text, eight digits a hash, and how
    alike the fingerprints are. Null texts count as empty.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ahead, ahead_hashes = None, np.zeros(0, dtype="<u4")
        for batch in batches:
            rows = []
            for text, edited, following in zip(*(batch.column(i) for i in (1, 2, 3))):
                text, edited, following = (x.as_py() or "" for x in (text, edited, following))
                own = ahead_hashes if text == ahead else winnow(text)[0]
                changed = own if edited == text else winnow(edited)[0]
                ahead, ahead_hashes = following, winnow(following)[0]
                rows.append((own.astype(">u4").tobytes().hex(), changed.astype(">u4").tobytes().hex(),
                             likeness(own, changed), likeness(own, ahead_hashes)))
            columns = zip(*rows) if rows else [[]] * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, t) for c, t in zip(columns, [pa.string()] * 2 + [pa.float64()] * 2)),
                 *(batch.column(i) for i in (4, 5))],
                ["doc_id", "fingerprint", "edited_fingerprint", "near_edited", "near_next", "n_chars", "edited_sha256"])

    text, edited = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("text", "edited"))
    return versions.select(
        F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"), edited.alias("edited"), "next",
        F.char_length(text).cast("long").alias("n_chars"), F.sha2(edited, 256).alias("edited_sha256"),
    ).mapInArrow(compare, """doc_id bigint, fingerprint string, edited_fingerprint string, near_edited double,
        near_next double, n_chars bigint, edited_sha256 string""").select(
        "doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next")
