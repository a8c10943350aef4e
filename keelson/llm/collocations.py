"""Phrases whose words occur together more often than apart.

1. Texts become slices of word numbers, each with a list of its own distinct
   words.
2. These lists are dealt into parts by the words' hashes, and those of equal parts
   merged. This gives the number of occurrences of every word, and an id to those
   frequent enough to be part of a phrase. Each slice is told the ids of its words;
   no task needs the whole vocabulary, and each list is sent only once.
3. The n-grams of each slice are counted in counting quotient filters, two words
   first, then longer ones. Filters are split into shards by their quotients, and
   those of equal shards merged: n-grams are spread evenly, however often one
   occurs. Each slice is told which of its n-grams are frequent and goes on with
   the stretches that these cover, since only there longer phrases can be.
4. What is frequent enough is scored against its parts with Spark's decimals.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pandas.util import hash_array
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keelson.llm import quotient_filters as Q
from keelson.llm.near_duplicates import gather
from keelson.session import scratch_path
from keelson.sources.tables import load_table

LONGEST = 5
LEAST_COUNT = 100
PHRASES = 2000

#: Bytes of text in a slice; a piece of text without punctuation is never cut.
SLICE = 1 << 22
#: Words of the corpus for which there is one shard of the filters.
SHARD = 1 << 22
#: Words of the corpus for which there is one part of the word lists, and the least number of parts.
PART = 1 << 23
LEAST_PARTS = 64

_WORD, _BLANK, _BREAK = range(3)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_KIND = np.zeros(256, dtype=np.uint8)
_KIND[[0x20, 0x09]] = _BLANK
_KIND[[*b".,;:!?", *range(0x0A, 0x0E)]] = _BREAK
_BREAKS = re.compile(rb"[.,;:!?\n-\r]")

def to_planes(numbers: np.ndarray) -> bytes:
    """Compress numbers from -1 on: the lowest bytes of all, then the next ones, of which the highest are mostly 0."""
    planes = (numbers + 1).view(np.uint8).reshape(len(numbers), numbers.itemsize).T.tobytes()
    return zstandard.ZstdCompressor(level=1).compress(planes)


def from_planes(data: bytes, kind: str) -> np.ndarray:
    planes, size = zstandard.ZstdDecompressor().decompress(data), np.dtype(kind).itemsize
    return np.frombuffer(planes, dtype=np.uint8).reshape(size, len(planes) // size).T.copy().view(kind).ravel() - 1


#: A language and one of its words, with a blank between them, are one of the ``words``.
SLICE_SCHEMA = "slice bigint, codes binary, langs array<string>, sizes array<bigint>, words array<string>, counts array<bigint>"


def read_slice(data: np.ndarray, texts: np.ndarray, langs: np.ndarray) -> tuple[np.ndarray, pa.Array, np.ndarray, np.ndarray]:
    """Words of texts that begin at ``texts`` and are in ``langs``.

    Returns the number of each word in reading order, with -1 between pieces,
    and of the distinct ones, the most frequent first: the word, its language
    and its occurrences.
    """
    kinds = _KIND[data]
    inside = kinds == _WORD
    fresh = np.zeros(len(data), dtype=bool)
    fresh[texts[texts < len(data)]] = True
    starts = np.flatnonzero(inside & (fresh | ~np.concatenate([[False], inside[:-1]])))
    places = np.cumsum(inside, dtype=np.int32 if len(data) < 1 << 31 else np.int64)
    offsets = np.append(places[starts] - 1, places[-1:]).astype(np.int64)
    words = pa.Array.from_buffers(pa.large_string(), len(starts),
                                  [None, pa.py_buffer(offsets), pa.py_buffer(_LOWER[data[inside]])]).dictionary_encode()
    of_text = langs[np.searchsorted(texts, starts, side="right") - 1]
    size = max(1, len(words.dictionary))
    pairs, numbers, counts = np.unique(of_text * size + np.asarray(words.indices), return_inverse=True, return_counts=True)
    order = np.argsort(-counts, kind="stable")
    ranks = np.empty(len(order), dtype="<i4")
    ranks[order] = np.arange(len(order))
    pieces = np.cumsum(fresh | (kinds == _BREAK), dtype=places.dtype)[starts]
    codes = np.insert(ranks[numbers], np.flatnonzero(np.diff(pieces)) + 1, -1)
    pairs = pairs[order]
    return codes, words.dictionary.take(pa.array(pairs % size)), pairs // size, counts[order]


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    number = TaskContext.get().partitionId() << 32
    for batch in batches:
        if not batch.num_rows:
            continue
        langs = batch.column(0).dictionary_encode()
        texts = batch.column(1).cast(pa.large_binary())
        offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)[offsets[0]:offsets[-1]]
        offsets, of_text = offsets[:-1] - offsets[0], np.asarray(langs.indices).astype(np.int64)
        start = 0
        while start < len(data):
            cut = _BREAKS.search(data, start + SLICE)
            stop = cut.start() if cut else len(data)
            later = np.searchsorted(offsets, start + SLICE)
            stop = min(stop, int(offsets[later])) if later < len(offsets) else stop
            first = np.searchsorted(offsets, start, side="right") - 1
            last = np.searchsorted(offsets, stop, side="left")
            codes, words, of_word, counts = read_slice(
                data[start:stop], np.maximum(offsets[first:last] - start, 0), of_text[first:last])
            if len(codes):
                names = langs.dictionary.cast(pa.string())
                sizes = np.bincount(of_word, weights=counts).astype(np.int64)
                used = np.flatnonzero(sizes)
                words = pc.binary_join_element_wise(names.take(pa.array(of_word)), words.cast(pa.string()), " ")
                yield pa.RecordBatch.from_arrays(
                    [pa.array([number]), pa.array([to_planes(codes)], pa.binary()),
                     *(pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values) for values in (
                         names.take(pa.array(used)), pa.array(sizes[used]), words, pa.array(counts)))],
                    ["slice", "codes", "langs", "sizes", "words", "counts"])
                number += 1
            start = stop


_LIST_SCHEMA = "slice bigint, part bigint, codes binary, counts binary, lengths binary, words binary"


def _word_lists(parts: int):
    """Deal the distinct words of each slice into parts by their hashes, a row for each part."""
    schema = pa.schema([("slice", pa.int64()), ("part", pa.int64()),
                        *((name, pa.binary()) for name in ("codes", "counts", "lengths", "words"))])

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, words, counts in zip(*batch.columns):
                part = (hash_array(words.values.to_numpy(zero_copy_only=False), categorize=False) % parts).astype(np.int64)
                codes = np.argsort(part, kind="stable")
                counts = np.asarray(counts.values)[codes]
                words = words.values.take(pa.array(codes)).cast(pa.large_binary())
                offsets = np.frombuffer(words.buffers()[1], dtype=np.int64, count=len(words) + 1)
                text = memoryview(words.buffers()[2])
                cuts = np.flatnonzero(np.diff(part[codes], prepend=-1)).tolist()
                yield pa.RecordBatch.from_pylist([{
                    "slice": number.as_py(), "part": int(part[codes[a]]),
                    "codes": to_planes(np.diff(codes[a:b], prepend=0)), "counts": to_planes(counts[a:b]),
                    "lengths": to_planes(np.diff(offsets[a:b + 1])),
                    "words": zstandard.ZstdCompressor(level=1).compress(text[offsets[a]:offsets[b]]),
                } for a, b in zip(cuts, [*cuts[1:], len(codes)])], schema=schema)

    return deal


def _number_words(parts: int, least: int):
    """Merge the word lists of a part: frequent words with their ids, and for each slice which of its words have which.

    Parts take turns, each with its most frequent word first, so that ids stay
    small and those of frequent words are the smallest.
    """
    def merge(key: tuple, lists: pa.Table) -> pa.Table:
        offsets = np.cumsum(np.concatenate([[0], *(from_planes(x.as_py(), "<i8") for x in lists["lengths"])]), dtype=np.int64)
        text = b"".join(zstandard.ZstdDecompressor().decompress(x.as_py()) for x in lists["words"])
        words = pa.Array.from_buffers(
            pa.large_string(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(text)]).dictionary_encode()
        places = np.asarray(words.indices)
        totals = np.zeros(len(words.dictionary), dtype=np.int64)
        np.add.at(totals, places, np.concatenate([from_planes(x.as_py(), "<i8") for x in lists["counts"]]))
        frequent = np.flatnonzero(totals >= least)
        frequent = frequent[np.argsort(-totals[frequent], kind="stable")]
        id_of = np.full(len(totals), -1, dtype=np.int64)
        id_of[frequent] = np.arange(len(frequent)) * parts + key[0].as_py()
        told, start = [], 0
        for number, codes in zip(lists["slice"], lists["codes"]):
            codes = np.cumsum(from_planes(codes.as_py(), "<i8"))
            ids = id_of[places[start:start + len(codes)]]
            start += len(codes)
            told.append({"slice": number.as_py(), "codes": to_planes(np.diff(codes[ids >= 0], prepend=0)), "ids": to_planes(ids[ids >= 0])})
        known = pa.table({"word": words.dictionary.take(pa.array(frequent)).cast(pa.string()),
                          "id": pa.array(id_of[frequent]), "f": pa.array(totals[frequent])})
        told = pa.Table.from_pylist(told, schema=pa.schema([("slice", pa.int64()), ("codes", pa.binary()), ("ids", pa.binary())]))
        return pa.concat_tables([known, told], promote_options="default").select(["word", "id", "f", "slice", "codes", "ids"])

    return merge


_PARTS = ["runs", "remainders", "others", "counts", "large"]
_FILTER_SCHEMA = "slice bigint, shard bigint, " + ", ".join(f"{part} binary" for part in _PARTS)


def stretches(ids: np.ndarray, starts: np.ndarray, n: int) -> np.ndarray:
    """What n-grams at the ascending ``starts`` cover, with -1 behind each run of them.

    Runs of a single n-gram are left out, as no longer one lies within them.
    """
    heads = np.flatnonzero(np.diff(starts, prepend=-2) != 1)
    sizes = np.diff(heads, append=len(starts))
    heads, sizes = heads[sizes > 1], sizes[sizes > 1] + n
    out = gather(np.append(ids, -1), starts[heads], sizes)
    out[np.cumsum(sizes) - 1] = -1
    return out


class SliceGrams:
    """The n-grams of a slice's ids, sorted as they stand in its filters."""

    def __init__(self, ids: np.ndarray, grams: Q.Grams, shard_bits: int):
        fits = ids[:max(0, len(ids) - grams.n + 1)] >= 0
        for i in range(1, grams.n):
            fits &= ids[i:len(fits) + i] >= 0
        self.starts = np.flatnonzero(fits)
        self.columns = grams.permute(grams.pack([ids[self.starts + i] for i in range(grams.n)]))
        self.order, self.heads = Q.sort_equal(self.columns)
        self.counts = np.diff(self.heads, append=len(self.order))
        self.columns = [column[self.order[self.heads]] for column in self.columns]
        shards = (self.columns[0] >> np.uint64(grams.width - shard_bits)).astype(np.int64)
        self.cuts = np.flatnonzero(np.diff(shards, prepend=-1))
        self.shards = shards[self.cuts]

    def frequent_starts(self, answers: dict[int, bytes]) -> np.ndarray:
        """Where the n-grams begin that the ``answers`` of the shards mark, a bit for each entry."""
        sizes = np.diff(self.cuts, append=len(self.heads)).tolist()
        marks = [np.unpackbits(np.frombuffer(answers[shard], dtype=np.uint8), count=size)
                 for shard, size in zip(self.shards.tolist(), sizes)]
        found = np.zeros(len(self.starts), dtype=bool)
        if marks:
            found[self.order] = np.repeat(np.concatenate(marks).astype(bool), self.counts)
        return self.starts[found]


def _known_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Slices as stretches of the ids of frequent words."""
    for batch in batches:
        for number, codes, answers in zip(*batch.columns):
            codes = from_planes(codes.as_py(), "<i4")
            id_of = np.full(int(codes.max(initial=-1)) + 2, -1, dtype=np.int64)
            for answer in answers.as_py():
                id_of[np.cumsum(from_planes(answer["codes"], "<i8"))] = from_planes(answer["ids"], "<i8")
            ids = id_of[codes]
            yield pa.RecordBatch.from_arrays(
                [pa.array([number.as_py()]), pa.array([to_planes(stretches(ids, np.flatnonzero(ids >= 0), 1))], pa.binary())],
                ["slice", "ids"])


def _filters(grams: Q.Grams, shard_bits: int):
    """Count the n-grams of each slice, a filter for each shard."""
    schema = pa.schema([("slice", pa.int64()), ("shard", pa.int64()), *((part, pa.binary()) for part in _PARTS)])

    def filters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, ids in zip(*batch.columns):
                found = SliceGrams(from_planes(ids.as_py(), "<i8"), grams, shard_bits)
                ends = [*found.cuts[1:].tolist(), len(found.heads)]
                rows = [{"slice": number.as_py(), "shard": shard}
                        | Q.store(grams, shard_bits, [c[a:b] for c in found.columns], found.counts[a:b])
                        for shard, a, b in zip(found.shards.tolist(), found.cuts.tolist(), ends)]
                for start in range(0, len(rows), 256):
                    yield pa.RecordBatch.from_pylist(rows[start:start + 256], schema=schema)

    return filters


def _merge(grams: Q.Grams, shard_bits: int, least: int):
    """Merge the filters of a shard: frequent phrases, and for each slice which of its entries are frequent."""

    def merge(key: tuple, filters: pa.Table) -> pa.Table:
        shard = key[0].as_py()
        loaded = [Q.load(grams, shard_bits, shard, row) for row in filters.select(_PARTS).to_pylist()]
        columns = [np.concatenate(c) for c in zip(*(columns for columns, _ in loaded))]
        order, heads = Q.sort_equal(columns)
        totals = np.add.reduceat(np.concatenate([counts for _, counts in loaded])[order], heads)
        frequent = totals >= least
        marks = np.zeros(len(order), dtype=bool)
        marks[order] = np.repeat(frequent, np.diff(heads, append=len(order)))
        ends = np.cumsum([len(counts) for _, counts in loaded]).tolist()
        answers = [np.packbits(marks[a:b]).tobytes() for a, b in zip([0, *ends], ends)]
        ids = grams.unpack(grams.restore([c[order[heads[frequent]]] for c in columns]))
        phrases = pa.table({"ids": pa.array(list(np.stack(ids, axis=1)), pa.list_(pa.int64())), "f": pa.array(totals[frequent], pa.int64())})
        told = pa.table({"slice": filters["slice"], "shard": pa.array([shard] * len(answers), pa.int64()), "frequent": pa.array(answers, pa.binary())})
        return pa.concat_tables([phrases, told], promote_options="default").select(["ids", "f", "slice", "shard", "frequent"])

    return merge


def _frequent_stretches(grams: Q.Grams, shard_bits: int):
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, ids, answers in zip(*batch.columns):
                ids = from_planes(ids.as_py(), "<i8")
                told = {a["shard"]: a["frequent"] for a in answers.as_py()}
                starts = SliceGrams(ids, grams, shard_bits).frequent_starts(told)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([number.as_py()]), pa.array([to_planes(stretches(ids, starts, grams.n))], pa.binary())], ["slice", "ids"])

    return keep


def write_by_slice(rows: DataFrame, path: str) -> DataFrame:
    """Write rows to a folder in buckets of their ``slice``, and return them as a table for joins.

    Joins by slice leave them where they are. Spark writes buckets only through
    its catalog, which forgets the table at once; the files stay. What needs no
    join reads the folder, in tasks of equal size, with the table's schema, as no
    rows make no files.
    """
    spark, name = rows.sparkSession, f"slices_{uuid.uuid4().hex}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows.write.bucketBy(buckets, "slice").saveAsTable(name, format="parquet", path=path)
    written = spark.table(name)
    spark.sql(f"drop table {name}")
    return written


def count_phrases(documents: DataFrame, longest: int, least: int, folder: str) -> tuple[DataFrame, DataFrame]:
    """Frequent words (``lang``, ``word``, ``id``, ``f``, and ``n``, all words of the language), and
    the phrases of two or more of them (``ids``, ``f``)."""
    spark = documents.sparkSession
    texts = documents.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"),
                             F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit(""))).alias("text"))
    slices = write_by_slice(texts.mapInArrow(_slices, SLICE_SCHEMA), f"{folder}/slices")
    files = spark.read.schema(slices.schema).parquet(f"{folder}/slices")
    files.select(F.inline(F.arrays_zip(F.col("langs").alias("lang"), F.col("sizes").alias("n")))).groupBy("lang").agg(
        F.sum("n").alias("n")).write.parquet(f"{folder}/totals")
    totals = spark.read.parquet(f"{folder}/totals")
    size = totals.agg(F.sum("n")).first()[0] or 0
    shard_bits = max(6, int(size // SHARD).bit_length())
    parts = max(LEAST_PARTS, int(size // PART))

    files.select("slice", "words", "counts").mapInArrow(_word_lists(parts), _LIST_SCHEMA).groupBy("part").applyInArrow(
        _number_words(parts, least), "word string, id bigint, f bigint, slice bigint, codes binary, ids binary",
    ).write.parquet(f"{folder}/counted-1")
    counted = spark.read.parquet(f"{folder}/counted-1")
    words = counted.where("word is not null").select(
        F.expr("substring(word, 1, length(word) - length(substring_index(word, ' ', -1)) - 1)").alias("lang"),
        F.substring_index("word", " ", -1).alias("word"), "id", "f")
    bits = max(1, int(words.agg(F.max("id")).first()[0] or 0).bit_length())
    known = counted.where("slice is not null").groupBy("slice").agg(F.collect_list(F.struct("codes", "ids")).alias("answers"))
    current = write_by_slice(slices.select("slice", "codes").join(known, "slice").select("slice", "codes", "answers").mapInArrow(
        _known_words, "slice bigint, ids binary"), f"{folder}/stretches-1")
    for n in range(2, longest + 1):
        grams = Q.Grams(n, bits)
        used = min(shard_bits, grams.width)
        files = spark.read.schema(current.schema).parquet(f"{folder}/stretches-{n - 1}")
        files.mapInArrow(_filters(grams, used), _FILTER_SCHEMA).groupBy("shard").applyInArrow(
            _merge(grams, used, least), "ids array<bigint>, f bigint, slice bigint, shard bigint, frequent binary",
        ).write.parquet(f"{folder}/counted-{n}")
        if n < longest:
            answers = spark.read.parquet(f"{folder}/counted-{n}").where("slice is not null").groupBy("slice").agg(
                F.collect_list(F.struct("shard", "frequent")).alias("answers"))
            current = write_by_slice(current.join(answers, "slice").select("slice", "ids", "answers").mapInArrow(
                _frequent_stretches(grams, used), "slice bigint, ids binary"), f"{folder}/stretches-{n}")
    phrases = spark.read.parquet(*(f"{folder}/counted-{n}" for n in range(2, longest + 1)))
    return words.join(totals, "lang"), phrases.where("ids is not null").select("ids", "f")


def score_phrases(words: DataFrame, phrases: DataFrame) -> DataFrame:
    """Score each phrase by the cut that its parts explain best.

    Cutting a phrase of ``a`` occurrences into parts of ``l`` and ``r`` gives
    floor(1000 * a * n / (l * r)). The lowest counts; of equal ones that with
    the shortest first part.
    """
    known = phrases.unionByName(words.select(F.array("id").alias("ids"), "f"))
    cuts = phrases.select("ids", F.col("f").alias("a"), F.explode(F.sequence(F.lit(1), F.size("ids") - 1)).alias("k")).select(
        "*", F.slice("ids", F.lit(1), F.col("k")).alias("head"), F.slice("ids", F.col("k") + 1, F.size("ids") - F.col("k")).alias("tail"),
        F.get("ids", F.lit(0)).alias("first"))
    parts = cuts.join(known.select(F.col("ids").alias("head"), F.col("f").alias("l")), "head").join(
        known.select(F.col("ids").alias("tail"), F.col("f").alias("r")), "tail").join(
        words.select(F.col("id").alias("first"), "lang", "n"), "first")
    wide = {c: f"cast({c} as decimal(17, 0))" for c in "anlr"}
    score = F.expr(f"cast(1000 as decimal(4, 0)) * ({wide['a']} * {wide['n']}) div ({wide['l']} * {wide['r']})")
    return parts.select("ids", "lang", "n", "a", F.struct(score.alias("score"), "k", "l", "r").alias("cut")).groupBy(
        "ids", "lang", "n", "a").agg(F.min("cut").alias("cut")).select("ids", "lang", "n", "a", "cut.score", "cut.l", "cut.r")


def without_parts(phrases: DataFrame, percent: int = 100) -> DataFrame:
    """Drop phrases that lie inside a longer one with ``percent`` of their occurrences or more."""
    inner = F.flatten(F.transform(F.sequence(F.lit(2), F.size("ids") - 1), lambda n: F.transform(
        F.sequence(F.lit(1), F.size("ids") - n + 1), lambda start: F.slice("ids", start, n))))
    covered = phrases.where(F.size("ids") > 2).select(F.explode(inner).alias("ids"), F.col("f").alias("longer")).groupBy("ids").agg(
        F.max("longer").alias("longer"))
    return phrases.join(covered, "ids", "left").where(
        f"longer is null or 100 * longer < {percent} * f").drop("longer")


def mine_collocations(documents: DataFrame, longest: int = LONGEST, least: int = LEAST_COUNT, k: int = PHRASES) -> DataFrame:
    """The ``k`` best phrases of 2 to ``longest`` words in each ``lang`` of whole ``text`` columns.

    A-Z count as a-z, punctuation and line ends separate pieces that no phrase
    crosses, blanks and tabs separate words. Phrases have ``least`` occurrences
    or more, overlapping ones included. Equal scores go by occurrences, then by
    text. A null ``lang`` is ``und``, null texts are empty, repeated rows count
    again, and an empty table has no phrases. Other columns are left out.
    """
    folder = scratch_path(documents.sparkSession, "collocations")
    words, phrases = count_phrases(documents, longest, least, folder)
    scored = score_phrases(words, phrases).join(without_parts(phrases).select("ids"), "ids", "left_semi")
    named = scored.select("*", F.posexplode("ids").alias("i", "id")).join(words.select("id", "word"), "id").groupBy(
        "ids", "lang", "a", "l", "r", "n", "score").agg(F.array_sort(F.collect_list(F.struct("i", "word"))).alias("parts"))
    named = named.withColumn("phrase", F.array_join("parts.word", " "))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return named.withColumn("rank", F.row_number().over(best).cast("long")).where(F.col("rank") <= k).select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best phrases among all documents, by language."""
    return mine_collocations(load_table(spark, data_dir, "documents"))
