"""Token counts of whole texts by merging all words of a batch in step.

The texts of a batch stay one array of bytes. Character kinds tell where words
begin, equal words are merged once, and what counts is how many symbols are
left of each. No token ids are kept, and no text is turned into Python words.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Regex, pre_tokenizers

from keelson.llm.pair_merging import load_merges
from keelson.llm.vocabulary import default_file, load_vocabulary
from keelson.sources.tables import load_table

LIMIT = 512
#: Bytes of text that are looked at together; longer texts are cut before a word.
BLOCK = 1 << 22
_CUT = re.compile(rb"[!-~] ")

OTHER, LETTER, NUMBER, SPACE = range(4)
#: What may follow an apostrophe as a word of its own.
ENDINGS = ["s", "t", "re", "ve", "m", "ll", "d"]


@lru_cache(maxsize=1)
def character_kinds() -> np.ndarray:
    """Kind of every code point, by the Unicode tables of the ``tokenizers`` library.

    Unicode has no letters, numbers or white space from U+40000 on.
    """
    points = np.concatenate([np.arange(0xD800), np.arange(0xE000, 0x40000)])
    text = points.astype("<u4").tobytes().decode("utf-32-le")
    kinds = np.zeros(0x110000, dtype=np.uint8)
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\s+")):
        runs = pre_tokenizers.Split(Regex(pattern), "removed").pre_tokenize_str(text)
        found = np.ones(len(points), dtype=bool)
        for _, (start, stop) in runs:
            found[start:stop] = False
        kinds[points[found]] = kind
    return kinds


def word_starts(codes: np.ndarray, breaks: np.ndarray) -> np.ndarray:
    """Whether a word begins at each code point. No word reaches across ``breaks``.

    A space belongs to the word behind it, the rest of a run of white space is a
    word, and so are an apostrophe and its ending.
    """
    kinds = character_kinds()[codes]
    starts = np.diff(kinds, prepend=255) != 0
    edge = np.zeros(len(codes) + 1, dtype=bool)
    edge[breaks] = edge[-1] = True
    starts |= edge[:-1]
    before = np.flatnonzero((kinds[:-1] == SPACE) & (kinds[1:] != SPACE) & ~edge[1:-1])
    starts[before] = True
    starts[before[codes[before] == ord(" ")] + 1] = False

    quotes = np.flatnonzero((codes == ord("'")) & starts)
    for ending in ENDINGS:
        at = quotes[quotes + len(ending) < len(codes)]
        for i, letter in enumerate(ending, 1):
            at = at[(codes[at + i] == ord(letter)) & ~edge[at + i]]
        for i in range(1, len(ending) + 1):
            starts[at + i] = False
        behind = at + len(ending) + 1
        starts[behind[behind < len(codes)]] = True
    return starts


class TokenCounter:
    """Counts the tokens of texts in one array of UTF-8 bytes."""

    def __init__(self, path: str):
        self.merges = load_merges(path)
        special = sorted((name.encode() for name in load_vocabulary(path).special), key=len, reverse=True)
        self.special = special
        self.special_pattern = re.compile(b"|".join(map(re.escape, special))) if special else None

    def _words(self, data: np.ndarray, breaks: np.ndarray) -> np.ndarray:
        """Offsets of the words in ``data``, its end included."""
        text = data.tobytes()
        codes = np.frombuffer(text.decode().encode("utf-32-le"), dtype="<u4")
        widths = 1 + (codes > 0x7F) + (codes > 0x7FF) + (codes > 0xFFFF).astype(np.int64)
        places = np.cumsum(widths) - widths
        spans = [m.span() for m in self.special_pattern.finditer(text)] if self.special_pattern else []
        # A special token never reaches from one text into the next.
        inside = np.array(spans, dtype=np.int64).reshape(-1, 2)
        within = np.searchsorted(breaks, inside[:, 0], side="right") == np.searchsorted(breaks, inside[:, 1], side="left")
        inside = np.searchsorted(places, inside[within])
        edges = np.concatenate([np.searchsorted(places, breaks), inside.ravel()])
        starts = word_starts(codes, edges)
        for start, stop in inside.tolist():
            starts[start + 1:stop] = False
        return np.append(places[starts], len(data))

    def _tokens(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Number of tokens of each word; equal words are merged once."""
        words = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1,
                                      [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)])
        coded = words.dictionary_encode()
        distinct = coded.dictionary
        ends = np.frombuffer(distinct.buffers()[1], dtype=np.int64)[:len(distinct) + 1]
        flat = np.frombuffer(distinct.buffers()[2], dtype=np.uint8)[:ends[-1]]
        counts = self.merges.merge(flat, np.diff(ends))[1]
        for name in self.special:
            found = distinct.index(pa.scalar(name, pa.large_binary())).as_py()
            if found >= 0:
                counts[found] = 1
        return counts[np.asarray(coded.indices)]

    def count(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Number of tokens between each two ``offsets``, which begin at 0 and end with the data."""
        before = np.zeros(len(offsets), dtype=np.int64)
        start = total = 0
        while start < len(data):
            cut = _CUT.search(data, start + BLOCK)
            stop = cut.start() + 1 if cut else len(data)
            first, last = np.searchsorted(offsets, [start, stop], side="left")
            inside = offsets[first:last] - start
            words = self._words(data[start:stop], inside)
            tokens = np.concatenate([[0], np.cumsum(self._tokens(data[start:stop], words))])
            before[first:last] = total + tokens[np.searchsorted(words, inside)]
            total += int(tokens[-1])
            start = stop
        before[np.searchsorted(offsets, len(data)):] = total
        return np.diff(before)


def count_tokens(documents: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Number of tokens (``n_tokens``) and of bytes (``n_bytes``) of every whole ``text``.

    Tokens are those that the ``tokenizers`` library gives without added ones;
    the strings of special tokens inside a text count as these tokens. Null and
    empty texts have none, bytes that are no UTF-8 count as U+FFFD. Rows are independent: a null or
    repeated ``doc_id`` is carried along, other columns are left out.
    """
    path = tokenizer_file or default_file()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter(path)
        for batch in batches:
            texts = batch.column(2).cast(pa.large_binary())
            offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
            data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)[offsets[0]:offsets[-1]] if len(texts) else None
            tokens = counter.count(data, offsets - offsets[0]) if len(texts) else np.zeros(0, dtype=np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(tokens)],
                                             ["doc_id", "n_bytes", "n_tokens"])

    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return documents.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.octet_length(text).cast("long").alias("n_bytes"),
        F.make_valid_utf8(text).alias("text"),
    ).mapInArrow(count, "doc_id bigint, n_bytes bigint, n_tokens bigint")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of all documents, and which exceed the context limit."""
    counted = count_tokens(load_table(spark, data_dir, "documents"))
    return counted.select("*", (F.col("n_tokens") > LIMIT).alias("over_limit"))
