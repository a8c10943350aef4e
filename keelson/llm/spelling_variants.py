"""Groups spelling variants: words that differ by one character, and the form they stand for.

The words make two tries, one of their beginnings and one of their ends, whose
nodes are numbered. A word without its i-th character is then a pair of
integers: the node of what lies before the gap and the node of what lies
behind it. Words that share such a pair differ in that character only; a word
whose own two halves are that pair is the other one without it. Hence every
pair of nodes has no more members than the alphabet has letters, however
frequent the words are, and its members are all near each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.session import scratch_path
from keelson.sources.tables import load_table

LEAST_LENGTH = 7
LEAST_COUNT = 2
#: A near word with so many times a word's occurrences is its form.
FORM_FACTOR = 10
LETTERS = r"[A-Za-zÀ-ÿ]"
#: One in so many runs of letters loses a character, to have misspelt words as well.
DAMAGED = 31


def common_length(a: str, b: str) -> int:
    """Number of characters that two texts begin with in common."""
    low, high = 0, min(len(a), len(b))
    if a[:high] == b[:high]:
        return high
    while high - low > 1:
        middle = (low + high) // 2
        low, high = (middle, high) if a[:middle] == b[:middle] else (low, middle)
    return low


def _number_locally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the trie nodes of one part's sorted texts, from 0 in each part."""
    part, row, nodes, last, path = TaskContext.get().partitionId(), 0, 0, "", []
    for batch in batches:
        paths, firsts = [], []
        for text in batch.column(0).to_pylist():
            shared = common_length(last, text)
            firsts.append(nodes)
            path = path[:shared] + list(range(nodes, nodes + len(text) - shared))
            nodes += len(text) - shared
            paths.append(path)
            last = text
        rows = np.arange(row, row + batch.num_rows)
        row += batch.num_rows
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.full(batch.num_rows, part), pa.int32()), pa.array(rows), *batch.columns,
             pa.array(paths, pa.list_(pa.int64())), pa.array(firsts, pa.int64())],
            ["part", "row", *batch.schema.names, "path", "first"])


def number_nodes(words: DataFrame, text: str, path: str, row: str, folder: str) -> DataFrame:
    """Add to each word the trie nodes on the way to it (``path``), and its rank among all (``row``).

    ``text`` holds distinct texts. The node of a text's first i characters has
    one number wherever it occurs. Texts are sorted over many tasks, each of
    which numbers its own nodes; those that reach back into the part before are
    then given their numbers from there, for which the last path of each part
    is gathered, one row a part.
    """
    spark = words.sparkSession
    others = [c for c in words.columns if c != text]
    types = ", ".join(f"`{c}` {words.schema[c].dataType.simpleString()}" for c in [text, *others])
    words.select(text, *others).repartitionByRange(text).sortWithinPartitions(text).mapInArrow(
        _number_locally, f"part int, row bigint, {types}, path array<bigint>, first bigint").write.parquet(folder)
    numbered = spark.read.parquet(folder)
    ends = numbered.groupBy("part").agg(
        F.count("*").alias("rows"), F.min(text).alias("low"), F.max_by(F.struct(F.col(text).alias("high"), "path", "first"), "row").alias("end"),
    ).orderBy("part").collect()

    rows = nodes = 0
    last, way, parts = "", [], []
    for part in ends:
        shared = way[:common_length(last, part["low"])]
        parts.append((part["part"], rows, nodes, shared))
        end = part["end"]
        way = [shared[node] if node < len(shared) else nodes + node for node in end["path"]]
        last, rows, nodes = end["high"], rows + part["rows"], nodes + max(end["first"], *end["path"]) + 1
    starts = spark.createDataFrame(parts, "part int, _rows bigint, _nodes bigint, _shared array<bigint>")
    return numbered.join(F.broadcast(starts), "part").select(
        text, *others, (F.col("row") + F.col("_rows")).alias(row),
        F.transform("path", lambda node: F.when(node < F.size("_shared"), F.get("_shared", node.cast("int")))
                    .otherwise(node + F.col("_nodes"))).alias(path))


def _entries(words: DataFrame) -> DataFrame:
    """A row for every gap in a word, and for every place between its characters.

    ``gap`` is 0 between characters, 2 at a character that equals the one before
    it, since leaving out either gives the same text, and else 1.
    """
    letters = words.withColumn("letters", F.split("word", ""))
    # Texts of i characters are behind i nodes; the empty text is node -1.
    before, behind = (lambda i, c=c: F.when(i > 0, F.get(c, i - 1)).otherwise(F.lit(-1)) for c in ("beginnings", "ends"))
    size = F.size("beginnings")
    gaps = F.transform(F.sequence(F.lit(0), size - 1), lambda i: F.struct(
        before(i).alias("before"), behind(size - 1 - i).alias("behind"),
        F.when((i > 0) & (F.get("letters", i) == F.get("letters", i - 1)), 2).otherwise(1).alias("gap")))
    places = F.transform(F.sequence(F.lit(0), size), lambda i: F.struct(
        before(i).alias("before"), behind(size - i).alias("behind"), F.lit(0).alias("gap")))
    return letters.select("id", "n", F.inline(F.concat(gaps, places)))


def near_words(words: DataFrame) -> DataFrame:
    """Number of near words of each numbered word (``id``), and the most frequent one.

    All members of a pair of nodes are near each other, so its two most
    frequent members tell each member its most frequent neighbour; no pairs of
    words are made.
    """
    members = _entries(words).groupBy("before", "behind").agg(
        F.sort_array(F.collect_list(F.struct("n", (-F.col("id")).alias("order"), "gap")), asc=False).alias("members"),
    ).where(F.size("members") > 1)
    counted = members.select(
        F.get("members", F.lit(0)).alias("best"), F.get("members", F.lit(1)).alias("second"),
        F.size(F.filter("members", lambda m: m["gap"] > 0)).alias("gaps"),
        F.size(F.filter("members", lambda m: m["gap"] == 1)).alias("shortened"),
        F.exists("members", lambda m: m["gap"] == 0).cast("int").alias("whole"), F.inline("members"))
    near = F.when(F.col("gap") == 0, F.col("shortened")).otherwise(
        F.col("gaps") - 1 + F.when(F.col("gap") == 1, F.col("whole")).otherwise(0))
    other = F.when(F.col("best.order") == F.col("order"), F.col("second")).otherwise(F.col("best"))
    return counted.select((-F.col("order")).alias("id"), near.alias("near"), other.alias("other")).groupBy("id").agg(
        F.sum("near").alias("n_near"), F.max(F.struct("other.n", "other.order")).alias("other"),
    ).select("id", "n_near", (-F.col("other.order")).alias("other_id"), F.col("other.n").alias("other_n"))


def last_forms(links: DataFrame, folder: str) -> DataFrame:
    """Follow ``id`` to ``form_id`` until a form has none of its own.

    A form is ``FORM_FACTOR`` times as frequent as its word, so chains are short;
    each step doubles the way that has been followed.
    """
    spark, step = links.sparkSession, 0
    links.select("id", F.col("form_id").alias("root_id")).write.parquet(f"{folder}-0")
    while True:
        current = spark.read.parquet(f"{folder}-{step}")
        ahead = current.select(F.col("id").alias("root_id"), F.col("root_id").alias("next_id"))
        if current.join(ahead, "root_id", "left_semi").isEmpty():
            return current
        step += 1
        current.join(ahead, "root_id", "left").select(
            "id", F.coalesce("next_id", "root_id").alias("root_id")).write.parquet(f"{folder}-{step}")


def group_variants(words: DataFrame) -> DataFrame:
    """Form and root of every ``word``, given with its number of occurrences ``n``.

    Two words are near if one inserted, deleted or replaced character makes them
    equal. A word's ``form`` is its most frequent near word (of equal ones the
    first in code-point order) if that has at least ``FORM_FACTOR`` times as many
    occurrences, ``form_n``; else null. ``root`` is reached by following forms;
    a word without a form is its own root. ``n_near`` counts near words.

    Null words and counts take no part; a repeated word counts with the sum of its rows.
    """
    spark = words.sparkSession
    folder = scratch_path(spark, "spelling-variants")
    counted = words.where("word is not null and n is not null").groupBy("word").agg(F.sum("n").cast("long").alias("n"))
    forward = number_nodes(counted, "word", "beginnings", "id", f"{folder}/forward")
    backward = number_nodes(forward.withColumn("reversed", F.reverse("word")), "reversed", "ends", "_row", f"{folder}/backward")
    numbered = backward.select("id", "word", "n", "beginnings", "ends")
    numbered.select("id", "word", "n").write.parquet(f"{folder}/words")
    near_words(numbered).write.parquet(f"{folder}/near")
    known, near = spark.read.parquet(f"{folder}/words"), spark.read.parquet(f"{folder}/near")
    forms = known.join(near, "id", "left").select(
        "id", "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.expr(f"if(other_n >= {FORM_FACTOR} * n, other_id, null)").alias("form_id"))
    links = forms.where("form_id is not null").select("id", "form_id")
    roots = last_forms(links, f"{folder}/roots")
    names = links.join(roots, "id").join(
        known.select(F.col("id").alias("form_id"), F.col("word").alias("form"), F.col("n").alias("form_n")), "form_id",
    ).join(known.select(F.col("id").alias("root_id"), F.col("word").alias("root")), "root_id").select("id", "form", "form_n", "root")
    return forms.join(names, "id", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def damaged_words(documents: DataFrame, least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT) -> DataFrame:
    """Words of whole ``text`` columns and their occurrences, some of them misspelt.

    Words are maximal runs of ``LETTERS`` in which A-Z count as a-z. A checksum
    of document and run decides which runs lose a character, and which one.
    Shorter and rarer results are left out. Null texts have no words.
    """
    runs = documents.select(
        F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("key"),
        F.explode(F.regexp_extract_all(F.col("text").cast("string"), F.lit(f"{LETTERS}{{{least_length},}}"), F.lit(0))).alias("run"))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    marked = runs.withColumn("run", F.translate("run", upper, upper.lower())).withColumn(
        "mark", F.crc32(F.concat_ws(":", "key", "run")))
    gap = F.expr("cast(mark % char_length(run) as int)")
    word = F.when(F.col("mark") % DAMAGED == 0, F.concat(
        F.expr("left(run, cast(mark % char_length(run) as int))"), F.substring(F.col("run"), gap + 2, F.char_length("run"))))
    return marked.select(word.otherwise(F.col("run")).alias("word")).groupBy("word").agg(F.count("*").alias("n")).where(
        (F.char_length("word") >= least_length) & (F.col("n") >= least_count))


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spelling variants among the words of all documents."""
    return group_variants(damaged_words(load_table(spark, data_dir, "documents")))
