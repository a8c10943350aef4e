"""BPE encoding through tables of distinct words, and decoding through a table of pieces.

BPE never merges across words, so equal words have equal ids. Spark splits the
texts into words; each task keeps a table of the distinct words it has met,
encodes a word the first time only, and puts the ids back by position. To
decode, each task looks the ids up in the table of all pieces.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm.vocabulary import Vocabulary, default_file, load_vocabulary
from keelson.sources.tables import load_table

#: Words that a task's table holds before it starts anew; bounds its memory, not the result.
TABLE_WORDS = 200_000
#: Texts that a task encodes or decodes together.
TEXTS = 256

ENCODED_SCHEMA = "doc_id bigint, ids binary"


def _java_quoted(text: str) -> str:
    return "".join(f"\\{c}" if not c.isalnum() and c.isascii() else c for c in text)


def split_words(text: Column, special: list[str]) -> Column:
    """The words of a text, in order, which joined together give the text again.

    Special tokens are words of their own and end the word before them. A text
    with characters that the JVM's Unicode tables lack stays one word, which the
    vocabulary can split as well.
    """
    space = r"\p{IsWhite_Space}"
    pattern = (rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^\p{{IsWhite_Space}}\p{{L}}\p{{N}}]+"
               rf"|{space}+(?!\P{{IsWhite_Space}})|{space}+")
    words = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    if special:
        names = "|".join(map(_java_quoted, special))
        parts = F.split(text, f"(?={names})|(?<={names})")
        words = F.when(text.rlike(names), F.flatten(F.transform(parts, lambda part: F.when(
            part.isin(special), F.array(part)).otherwise(F.regexp_extract_all(part, F.lit(pattern), F.lit(0)))))).otherwise(words)
    return F.when(text.rlike(r"\p{Cn}"), F.array(text)).otherwise(words)


def gather(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The slices ``values[start:start + length]``, one behind the other."""
    ends = np.cumsum(lengths)
    shift = np.repeat(starts - (ends - lengths), lengths)
    return values[shift + np.arange(len(shift))]


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch.slice(start, TEXTS) for batch in batches for start in range(0, batch.num_rows, TEXTS))


class WordTable:
    """Distinct words and their ids."""

    def __init__(self, vocabulary: Vocabulary, limit: int = TABLE_WORDS):
        self.vocabulary = vocabulary
        self.limit = limit
        self.ids: dict[str, bytes] = {}

    def encode(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words one behind the other, and each word's number of ids."""
        if len(self.ids) > self.limit:
            self.ids = {}
        coded = words.dictionary_encode()
        found = []
        for word in coded.dictionary.to_pylist():
            ids = self.ids.get(word)
            if ids is None:
                ids = self.ids[word] = self.vocabulary.ids(word).astype("<u4").tobytes()
            found.append(ids)
        lengths = np.fromiter(map(len, found), dtype=np.int64, count=len(found)) // 4
        flat = np.frombuffer(b"".join(found), dtype="<u4")
        at = np.asarray(coded.indices)
        return gather(flat, (np.cumsum(lengths) - lengths)[at], lengths[at]), lengths[at]


def encode_documents(documents: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Ids of every whole ``text``, as unsigned 32-bit little-endian numbers.

    The ids are those of the ``tokenizers`` library without added tokens; the
    strings of special tokens inside a text count as these tokens. Null and
    empty texts have no ids. Rows are independent: a null or repeated
    ``doc_id`` is carried along, other columns are left out.
    """
    path = tokenizer_file or default_file()
    special = list(load_vocabulary(path).special)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = WordTable(load_vocabulary(path))
        for batch in _slices(batches):
            words = batch.column(1)
            ids, lengths = table.encode(words.flatten())
            ends = np.concatenate([[0], np.cumsum(lengths)])[np.asarray(words.offsets) - words.offsets[0].as_py()]
            rows = [ids[a:b].tobytes() for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.binary())], ["doc_id", "ids"])

    words = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        split_words(F.coalesce(F.col("text").cast("string"), F.lit("")), special).alias("words"))
    return words.mapInArrow(encode, ENCODED_SCHEMA)


class PieceTable:
    """The bytes of every id."""

    def __init__(self, vocabulary: Vocabulary):
        pieces = vocabulary.pieces()
        self.lengths = np.array([len(p) for p in pieces], dtype=np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.frombuffer(b"".join(pieces), dtype=np.uint8)

    def decode(self, ids: np.ndarray) -> str:
        """The text of the ids; bytes that are no UTF-8 become U+FFFD."""
        return gather(self.bytes, self.starts[ids], self.lengths[ids]).tobytes().decode("utf-8", "replace")


def decode_documents(encoded: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Add the ``text`` that each row's ``ids`` stand for; null ids have a null text."""
    path = tokenizer_file or default_file()

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = PieceTable(load_vocabulary(path))
        for batch in _slices(batches):
            texts = [None if ids is None else table.decode(np.frombuffer(ids, dtype="<u4"))
                     for ids in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, f"{ENCODED_SCHEMA}, text string")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode all documents, decode the ids again, and digest both."""
    decoded = decode_documents(encode_documents(load_table(spark, data_dir, "documents")))
    return decoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )
