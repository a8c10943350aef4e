"""Counting quotient filters: compact, lossless counters of word-id n-grams.

An n-gram of word ids is packed into one or more 64-bit numbers, which an
invertible permutation spreads evenly. The upper bits of the first number are
the quotient, which is not stored with each entry but tells where it stands;
the rest is the full remainder. So nothing is lost: entries come back as the
ids that they were made of, and two sorted filters merge into one.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import zstandard

_FACTORS = (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9)
#: Entries that share a quotient, on average.
LOAD = 8

Columns = list[np.ndarray]


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(_FACTORS[1])
    return x ^ (x >> np.uint64(31))


@dataclass(frozen=True)
class Grams:
    """How n-grams of ``n`` ids of ``bits`` bits each lie in 64-bit columns."""

    n: int
    bits: int

    @property
    def sizes(self) -> list[int]:
        """Number of ids in each column."""
        each = 64 // self.bits
        return [min(each, self.n - start) for start in range(0, self.n, each)]

    @property
    def width(self) -> int:
        """Bits of the first column, from which quotients are taken."""
        return self.sizes[0] * self.bits

    @property
    def _mask(self) -> np.uint64:
        return np.uint64((1 << self.width) - 1)

    def pack(self, ids: Columns) -> Columns:
        columns, rest = [], list(ids)
        for size in self.sizes:
            column = np.zeros(len(ids[0]), dtype=np.uint64)
            for part in rest[:size]:
                column = (column << np.uint64(self.bits)) | part.astype(np.uint64)
            rest = rest[size:]
            columns.append(column)
        return columns

    def unpack(self, columns: Columns) -> Columns:
        low = np.uint64((1 << self.bits) - 1)
        return [((column >> np.uint64(self.bits * (size - 1 - i))) & low).astype(np.int64)
                for column, size in zip(columns, self.sizes) for i in range(size)]

    def permute(self, columns: Columns) -> Columns:
        first, *others = columns
        for other in others:
            first = first ^ (_mix(other) & self._mask)
        half = np.uint64((self.width + 1) // 2)
        for factor in _FACTORS:
            first = (first * np.uint64(factor)) & self._mask
            first = first ^ (first >> half)
        return [first, *others]

    def restore(self, columns: Columns) -> Columns:
        """What ``permute`` was given."""
        first, *others = columns
        half = np.uint64((self.width + 1) // 2)
        for factor in reversed(_FACTORS):
            first = first ^ (first >> half)
            first = (first * np.uint64(pow(factor, -1, 1 << 64))) & self._mask
        for other in others:
            first = first ^ (_mix(other) & self._mask)
        return [first, *others]


def sort_equal(columns: Columns) -> tuple[np.ndarray, np.ndarray]:
    """An order that puts equal entries together, ascending, and where each distinct one begins in it."""
    order = np.argsort(columns[0], kind="stable") if len(columns) == 1 else np.lexsort(columns[::-1])
    new = np.ones(len(order), dtype=bool)
    new[1:] = np.any([column[order[1:]] != column[order[:-1]] for column in columns], axis=0)
    return order, np.flatnonzero(new)


def _cut(column: np.ndarray, bits: int) -> bytes:
    """The low bytes that hold ``bits`` bits: the lowest of all numbers, then the next ones, which compress apart."""
    return column.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :-(-bits // 8)].T.tobytes()


def _widen(data: bytes, bits: int, n: int) -> np.ndarray:
    out = np.zeros((n, 8), dtype=np.uint8)
    if bits:
        out[:, :-(-bits // 8)] = np.frombuffer(data, dtype=np.uint8).reshape(-(-bits // 8), n).T
    return out.view("<u8").ravel().astype(np.uint64)


def store(grams: Grams, shard_bits: int, columns: Columns, counts: np.ndarray) -> dict[str, bytes]:
    """A filter of sorted, distinct entries that agree in the first ``shard_bits`` bits."""
    left = grams.width - shard_bits
    quotient_bits = min(left, max(0, (len(counts) // LOAD).bit_length() - 1))
    first = columns[0] & np.uint64((1 << left) - 1)
    low = left - quotient_bits
    large = counts >= 255
    parts = {
        "runs": _cut(np.bincount((first >> np.uint64(low)).astype(np.int64), minlength=1 << quotient_bits), 32),
        "remainders": _cut(first & np.uint64((1 << low) - 1), low),
        "others": b"".join(_cut(column, size * grams.bits) for column, size in zip(columns[1:], grams.sizes[1:])),
        "counts": np.where(large, 255, counts).astype(np.uint8).tobytes(),
        "large": counts[large].astype("<i8").tobytes(),
    }
    compressor = zstandard.ZstdCompressor(level=1)
    return {name: compressor.compress(part) for name, part in parts.items()}


def load(grams: Grams, shard_bits: int, shard: int, stored: dict[str, bytes]) -> tuple[Columns, np.ndarray]:
    """The entries and counts that ``store`` was given."""
    decompressor = zstandard.ZstdDecompressor()
    stored = {name: decompressor.decompress(part) for name, part in stored.items()}
    counts = np.frombuffer(stored["counts"], dtype=np.uint8).astype(np.int64)
    counts[counts == 255] = np.frombuffer(stored["large"], dtype="<i8")
    runs = _widen(stored["runs"], 32, len(stored["runs"]) // 4).astype(np.int64)
    left = grams.width - shard_bits
    low = left - (len(runs).bit_length() - 1)
    first = np.repeat(np.arange(len(runs), dtype=np.uint64), runs) << np.uint64(low)
    first |= _widen(stored["remainders"], low, len(counts)) | np.uint64(shard << left)
    others, start = [], 0
    for size in grams.sizes[1:]:
        stop = start + len(counts) * -(-size * grams.bits // 8)
        others.append(_widen(stored["others"][start:stop], size * grams.bits, len(counts)))
        start = stop
    return [first, *others], counts
