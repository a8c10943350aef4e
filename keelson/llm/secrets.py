"""Secrets in texts: known forms, and long tokens that look random.

Three patterns find assignments such as ``token = ...``, access keys and long
hexadecimal strings. Beyond these, two character Markov models decide whether a
long token is a random string or an ordinary identifier, by the log-likelihood
ratio of its character pairs. They learn from fixed tokens of both labels and from
the texts: what the patterns found is labelled random, tokens of letters alone
ordinary.

All of it is built from Spark's own functions; only the counts of character
pairs, at most one for every two ASCII characters and label, reach the driver.
"""

from __future__ import annotations

import math
from collections import Counter
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm.token_samples import ordinary_tokens, random_tokens
from keelson.session import scratch_path
from keelson.sources.tables import load_table

#: Kinds of spans, in the order in which spans with equal starts are listed.
KINDS = {
    "assign": r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]{12,}",
    "hex": r"[0-9a-f]{32,}",
    "random": r"[A-Za-z0-9+/_=-]{20,}",
}
#: An assigned value must have as many characters.
LEAST_VALUE = 8
#: Natural logarithm of how much likelier a token must be as a random string.
LEAST_RATIO = 12.0
PLACEHOLDER = "[secret]"

_CODES = 128
#: Pairs that every model has seen after each character beforehand, spread evenly.
_WEIGHT = 10
_SPAN = "struct<start:int,end:int,value:string>"


def match_spans(text: Column, pattern: str, matches: Column) -> Column:
    """Starts, ends and texts of a pattern's ``matches``, in characters from 0.

    What lies between the matches comes from splitting the text at them, so the
    positions are running sums of lengths.
    """
    pieces = F.zip_with(F.split(text, pattern, -1), matches,
                        lambda gap, value: F.struct(F.length(gap).alias("gap"), value.alias("value")))
    start = F.struct(F.lit(0).alias("at"), F.expr(f"cast(array() as array<{_SPAN}>)").alias("spans"))

    def add(done: Column, piece: Column) -> Column:
        begin = done["at"] + piece["gap"]
        end = begin + F.length(piece["value"])
        span = F.struct(begin.alias("start"), end.alias("end"), piece["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

    found = F.aggregate(F.slice(pieces, 1, F.size(matches)), start, add, lambda done: done["spans"])
    return F.when(F.size(matches) > 0, found).otherwise(F.expr(f"cast(array() as array<{_SPAN}>)"))


def scan_patterns(documents: DataFrame) -> DataFrame:
    """Add a column of spans for each kind; those of ``random`` are candidates still.

    Of a long token that the other kinds cover in part, the rest is a candidate,
    each piece by itself.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    scanned = documents.select("*", text.alias("_text")).select("*", *(
        F.regexp_extract_all("_text", F.lit(p), F.lit(0)).alias(f"_{kind}") for kind, p in KINDS.items()))
    spans = {kind: match_spans(F.col("_text"), p, F.col(f"_{kind}")) for kind, p in KINDS.items()}
    spans["assign"] = F.filter(spans["assign"], lambda s: F.length(
        F.regexp_extract(s["value"], KINDS["assign"], 1)) >= LEAST_VALUE)
    found = scanned.select(*(scanned[c] for c in documents.columns), *(s.alias(f"_{kind}") for kind, s in spans.items()))
    known = F.concat("_assign", "_access", "_hex")
    return found.withColumn("_secret", F.filter("_random", lambda c: F.exists(known, lambda s: _overlap(c, s)))) \
        .withColumn("_random", F.flatten(F.transform("_random", lambda c: F.when(
            F.exists(known, lambda s: _overlap(c, s)), _uncovered(c, known)).otherwise(F.array(c)))))


def _overlap(a: Column, b: Column) -> Column:
    return (a["start"] < b["end"]) & (b["start"] < a["end"])


def _uncovered(token: Column, spans: Column) -> Column:
    """The pieces of a token that no span covers."""
    def piece(start: Column, end: Column) -> Column:
        return F.struct(start.alias("start"), end.alias("end"),
                        F.substring(token["value"], start - token["start"] + 1, end - start).alias("value"))

    def add(done: Column, span: Column) -> Column:
        pieces = F.when(span["start"] > done["at"], F.concat(done["pieces"], F.array(piece(done["at"], span["start"])))) \
            .otherwise(done["pieces"])
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"), pieces.alias("pieces"))

    start = F.struct(token["start"].alias("at"), F.expr(f"cast(array() as array<{_SPAN}>)").alias("pieces"))
    return F.aggregate(F.array_sort(F.filter(spans, lambda s: _overlap(token, s))), start, add, lambda done: F.when(
        done["at"] < token["end"], F.concat(done["pieces"], F.array(piece(done["at"], token["end"])))).otherwise(done["pieces"]))


def _pairs(token: Column) -> Column:
    """Numbers of a token's character pairs."""
    codes = F.transform(F.split(token, ""), lambda c: F.ascii(c))
    return F.zip_with(F.slice(codes, 1, F.size(codes) - 1), F.slice(codes, 2, F.size(codes) - 1),
                      lambda a, b: a * _CODES + b)


def train_models(scanned: DataFrame) -> list[float]:
    """Log-likelihood ratio of every character pair, random string against identifier.

    The texts count for no more than the fixed tokens of a label, so that an
    alphabet which prevails in them does not make the others unlikely. Both models
    start from the same few pairs, which cover all characters.
    """
    samples = scanned.select(F.explode(F.concat(
        F.transform("_secret", lambda s: F.struct(s["value"].alias("token"), F.lit(1).alias("label"))),
        F.transform(F.filter("_random", lambda s: s["value"].rlike("^[A-Za-z]+$")),
                    lambda s: F.struct(s["value"].alias("token"), F.lit(0).alias("label")))))).select("col.*")
    counts = samples.select("label", F.explode(_pairs(F.col("token"))).alias("pair")).groupBy("label", "pair").count()
    seen = {(r["label"], r["pair"]): r["count"] for r in counts.collect()}
    alphabet = [c for c in range(_CODES) if chr(c).isalnum() or chr(c) in "+/_=-"]
    ratios = [0.0] * _CODES * _CODES
    for label, sign, tokens in ((0, -1, ordinary_tokens()), (1, 1, random_tokens())):
        fixed = Counter(ord(a) * _CODES + ord(b) for token in tokens for a, b in pairwise(token))
        own = {a * _CODES + b: seen.get((label, a * _CODES + b), 0) for a in alphabet for b in alphabet}
        share = min(1.0, fixed.total() / max(1, sum(own.values())))
        for a in alphabet:
            pairs = {a * _CODES + b: fixed[a * _CODES + b] + share * own[a * _CODES + b] for b in alphabet}
            total = sum(pairs.values()) + _WEIGHT
            for pair, n in pairs.items():
                ratios[pair] += sign * math.log((n + _WEIGHT / len(alphabet)) / total)
    return ratios


def log_ratio(token: Column, ratios: list[float]) -> Column:
    table = F.split(F.lit(",".join(f"{r:.4f}" for r in ratios)), ",").cast("array<double>")
    return F.aggregate(_pairs(token), F.lit(0.0), lambda total, pair: total + F.get(table, pair))


def judge_spans(scanned: DataFrame, ratios: list[float]) -> DataFrame:
    """Replace the candidates by ``secrets``: all spans of each row as (start, kind number, end), sorted."""
    kept = {"random": F.filter("_random", lambda s: log_ratio(s["value"], ratios) >= LEAST_RATIO)}

    def placed(kind: str, number: int) -> Column:
        return F.transform(kept.get(kind, F.col(f"_{kind}")), lambda s: F.struct(
            s["start"].alias("start"), F.lit(number).alias("kind"), s["end"].alias("end")))

    spans = F.concat(*(placed(kind, number) for number, kind in enumerate(KINDS)))
    return scanned.withColumn("secrets", F.array_sort(spans)).drop("_secret", *(f"_{k}" for k in KINDS))


def find_secrets(documents: DataFrame) -> DataFrame:
    """Secrets in every whole ``text``.

    Returns the ``doc_id`` and ``secrets`` of each row, an array of start, kind
    number (place in ``KINDS``) and end. Null and empty texts have none. Null or
    repeated ids are carried along, other columns are left out.
    """
    spark = documents.sparkSession
    path = scratch_path(spark, "secret-candidates")
    scan_patterns(documents.select("doc_id", "text")).drop("text").write.parquet(path)
    scanned = spark.read.parquet(path)
    return judge_spans(scanned, train_models(scanned))


def redact_secrets(documents: DataFrame) -> DataFrame:
    """The same rows with every secret in ``text`` replaced by a placeholder.

    ``n_chars`` follows where there is such a column. Texts without secrets,
    null ones too, stay as they are, and so do all other columns.
    """
    ratios = train_models(scan_patterns(documents.select("text")))
    judged = judge_spans(scan_patterns(documents), ratios)
    start = F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<string>)").alias("parts"))

    def cut(done: Column, span: Column) -> Column:
        before = F.substring(F.col("text"), done["at"] + 1, span["start"] - done["at"])
        parts = F.when(span["start"] < done["at"], done["parts"]).otherwise(
            F.concat(done["parts"], F.array(before, F.lit(PLACEHOLDER))))
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"), parts.alias("parts"))

    text = F.aggregate("secrets", start, cut, lambda done: F.concat(
        F.array_join(done["parts"], ""), F.substring(F.col("text"), done["at"] + 1, F.length("text"))))
    clean = judged.withColumn("text", F.when(F.size("secrets") > 0, text).otherwise(F.col("text")))
    if "n_chars" in documents.columns:
        clean = clean.withColumn("n_chars", F.when(
            F.size("secrets") > 0, F.length("text").cast(documents.schema["n_chars"].dataType)).otherwise(F.col("n_chars")))
    return clean.select(documents.columns)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, positions and a digest of the secrets in all documents."""
    found = find_secrets(load_table(spark, data_dir, "documents"))
    names = F.array(*map(F.lit, KINDS))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(kind: int) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")

    return found.select(
        "doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
        F.sha2(listed(F.filter("secrets", lambda s: s["kind"] < 3)), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"))
