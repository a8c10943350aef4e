"""Conversations as training text with turn markers and a loss mask.

A turn becomes ``<|im_start|>role\\n`` + text + ``<|im_end|>\\n``. Wherever a
role or text holds ``<|``, or ``<`` and ``|`` with backslashes between, one
more backslash goes between them, so only the template writes markers and the
texts can be read back exactly.

The bytes are assembled by column: the lengths of all markers, roles and texts
of a batch give their offsets, and each column is copied into one buffer that
becomes the Arrow column of formatted turns.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.session import scratch_path

START, AFTER_ROLE, END = b"<|im_start|>", b"\n", b"<|im_end|>\n"
TRAINED_ROLE = "assistant"

FORMATTED_SCHEMA = "conv_id bigint, turn bigint, formatted string, loss_start int, loss_end int"


def escape(texts: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(texts, r"<(\\*)\|", r"<\\\1|")


def unescape(texts: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(texts, r"<\\(\\*)\|", r"<\1|")


def escape_role(roles: pa.Array) -> pa.Array:
    """Roles also keep to one line."""
    return escape(pc.replace_substring(pc.replace_substring(roles, "%", "%25"), "\n", "%0A"))


def unescape_role(roles: pa.Array) -> pa.Array:
    return pc.replace_substring(pc.replace_substring(unescape(roles), "%0A", "\n"), "%25", "%")


def _bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column, and each value's length."""
    column = column.cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    values = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, dtype=np.uint8)
    return values[offsets[0]:offsets[-1]], np.diff(offsets)


def assemble(parts: list[pa.Array | bytes], n_rows: int) -> pa.Array:
    """Concatenate columns and constants row by row into one preallocated buffer."""
    columns = [(np.frombuffer(p, dtype=np.uint8), np.full(n_rows, len(p))) if isinstance(p, bytes) else _bytes(p)
               for p in parts]
    lengths = np.stack([length for _, length in columns], axis=1)
    starts = np.cumsum(lengths.ravel()) - lengths.ravel()
    starts = starts.reshape(lengths.shape)
    offsets = np.append(starts[:, 0], lengths.sum()).astype(np.int64)
    out = np.empty(offsets[-1], dtype=np.uint8)
    for part, (values, length), start in zip(parts, columns, starts.T):
        if isinstance(part, bytes):
            out[(start[:, None] + np.arange(len(part))).ravel()] = np.tile(values, n_rows)
        else:
            shift = start - (np.cumsum(length) - length)
            out[np.repeat(shift, length) + np.arange(len(values))] = values
    return pa.Array.from_buffers(pa.large_string(), n_rows, [None, pa.py_buffer(offsets), pa.py_buffer(out)])


def format_turns(conversations: DataFrame) -> DataFrame:
    """Format every row of ``conversations`` as a turn of training text.

    The turns of a conversation, concatenated by ``turn``, are its text.
    ``loss_start`` and ``loss_end`` bound the characters of a turn that are
    trained on: the text of assistant turns, else none. Null roles and texts
    count as empty; null or repeated ids and turns are carried along, other
    columns are left out.
    """

    def formatted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            roles, texts = escape_role(batch.column(2)), escape(batch.column(3))
            turns = assemble([START, roles, AFTER_ROLE, texts, END], batch.num_rows)
            start = pc.add(pc.utf8_length(roles), len(START) + len(AFTER_ROLE))
            trained = pc.equal(batch.column(2), TRAINED_ROLE)
            end = pc.if_else(trained, pc.add(start, pc.utf8_length(texts)), start)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), turns.cast(pa.string()), start.cast(pa.int32()), end.cast(pa.int32())],
                ["conv_id", "turn", "formatted", "loss_start", "loss_end"])

    return conversations.select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    ).mapInArrow(formatted, FORMATTED_SCHEMA)


def read_turns(turns: pa.RecordBatch) -> tuple[list[str], list[str], list[str]]:
    """Roles, texts and trained texts of formatted turns."""
    text = turns.column("formatted")
    inner = pc.utf8_slice_codeunits(text, len(START))
    raw = [t.as_py().split("\n", 1) for t in inner]
    roles = unescape_role(pa.array([r for r, _ in raw], pa.string()))
    texts = unescape(pa.array([t[:-len(END)] for _, t in raw], pa.string()))
    trained = unescape(pa.array([t[a:b] for t, a, b in zip(
        text.to_pylist(), turns.column("loss_start").to_pylist(), turns.column("loss_end").to_pylist())], pa.string()))
    return roles.to_pylist(), texts.to_pylist(), trained.to_pylist()


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Read formatted turns back: counts and SHA-256 digests for each conversation.

    A conversation's turns pass one task in order, a batch at a time, so a very
    long conversation needs no more memory than a short one. Turns with equal
    numbers go by their text. Rows without a ``conv_id`` form one conversation.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, started, rows = None, False, []

        def close() -> None:
            rows.append((current, n_turns, all_turns.hexdigest(), loss_chars, all_loss.hexdigest(), chars))

        def emit() -> pa.RecordBatch:
            columns = list(zip(*rows)) if rows else [[]] * 6
            rows.clear()
            kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            return pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds)],
                ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

        for batch in batches:
            lengths = pc.utf8_length(batch.column("formatted")).to_pylist()
            for key, role, text, loss, length in zip(batch.column(0).to_pylist(), *read_turns(batch), lengths):
                if not started or key != current:
                    if started:
                        close()
                    current, started = key, True
                    n_turns = loss_chars = chars = 0
                    all_turns, all_loss = hashlib.sha256(), hashlib.sha256()
                all_turns.update(f"{role}\n{text}\n".encode())
                all_loss.update(loss.encode())
                n_turns, loss_chars, chars = n_turns + 1, loss_chars + len(loss), chars + length
            yield emit()
        if started:
            close()
            yield emit()

    placed = turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "formatted")
    return placed.mapInArrow(digest, """conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint,
        loss_sha256 string, formatted_chars bigint""")


def write_and_digest(spark: SparkSession, conversations: DataFrame) -> DataFrame:
    """Write the formatted turns, then digest what the files hold."""
    path = scratch_path(spark, "formatted-turns")
    format_turns(conversations).write.parquet(path)
    return conversation_digests(spark.read.parquet(path))
