"""Deduplicated WARC archives of web pages.

Pages with equal payloads are stored once. Only headers (page, URL, payload
digest) are shuffled to find the original of each payload; the payloads of
originals then go into ``response`` records, and all other pages become
``revisit`` records that refer to their original.

Archives are written with Spark's text writer: a WARC record ends with two
line ends, which are the writer's line separator. They are read as a stream of
the same pieces, so neither side holds a whole archive in memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.session import scratch_path
from keelson.sources.tables import load_table

RECORD_END = "\r\n\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Headers of a payload that very many pages share are joined in this many parts.
SALTS = 32

RECORD_SCHEMA = """record_type string, page_id bigint, url string, payload_digest string, payload_bytes bigint,
    refers_to bigint, payload binary"""


def base32_sha1(data: Column) -> Column:
    """Bare upper-case base32 of the SHA-1: 20 bits, 5 hexadecimal digits, make 4 letters."""
    digest = F.sha1(data)
    groups = [F.lpad(F.conv(F.substring(digest, 5 * i + 1, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def page_headers(pages: DataFrame) -> DataFrame:
    """Pages with their payload's digest and length; the payload of null HTML is empty."""
    html = F.coalesce(F.col("html").cast("string"), F.lit(""))
    return pages.select(
        F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), html.alias("html"),
        base32_sha1(html.cast("binary")).alias("digest"), F.octet_length(html).cast("long").alias("payload_bytes"))


def resolve_revisits(headers: DataFrame, min_revisit_bytes: int = 0) -> DataFrame:
    """The pages that revisit another, with their ``original`` page and its URL.

    The original of a payload is its page of the smallest ``page_id`` (pages
    without one come last). Payloads below ``min_revisit_bytes`` and payloads
    of a single page have no revisits.
    """
    known = headers.where(F.col("payload_bytes") >= min_revisit_bytes)
    originals = known.groupBy("digest").agg(
        F.count("*").alias("n"), F.min(F.struct(F.isnull("page_id"), "page_id", "url")).alias("first"),
    ).where("n > 1").select(
        "digest", F.col("first.page_id").alias("original"), F.col("first.url").alias("original_url"),
        F.explode(F.array([F.lit(i) for i in range(SALTS)])).alias("salt"))
    dealt = known.withColumn("salt", F.pmod(F.xxhash64("page_id", "url"), F.lit(SALTS)).cast("int"))
    return dealt.join(originals, ["digest", "salt"]).where("not page_id <=> original").select(
        "page_id", "url", "digest", "payload_bytes", "original", "original_url")


def record_id(page_id: Column, digest: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(page_id.cast("string"), F.lit("")), F.lit(":"), digest, F.lit(">"))


def _header(name: str, value: Column) -> Column:
    """A header line, left out for null values; line ends in values are escaped."""
    clean = F.replace(F.replace(value, F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    return F.coalesce(F.concat(F.lit(f"{name}: "), clean, F.lit("\r\n")), F.lit(""))


def record_text(kind: str, written_at: str) -> Column:
    """A whole WARC record but for its end. Its block is an HTTP response, of which a revisit has the head only."""
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.col("payload_bytes").cast("string"), F.lit(RECORD_END))
    head = [_header("WARC-Record-ID", record_id(F.col("page_id"), F.col("digest"))),
            _header("WARC-Date", F.lit(written_at)), _header("WARC-Target-URI", F.col("url")),
            _header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest")))]
    length = F.octet_length(http).cast("long")
    if kind == "revisit":
        head += [_header("WARC-Profile", F.lit(PROFILE)),
                 _header("WARC-Refers-To", record_id(F.col("original"), F.col("digest"))),
                 _header("WARC-Refers-To-Target-URI", F.col("original_url"))]
        block = [http]
    else:
        length, block = length + F.col("payload_bytes"), [http, F.col("html")]
    return F.concat(F.lit(f"WARC/1.1\r\nWARC-Type: {kind}\r\n"), *head,
                    F.lit("Content-Type: application/http; msgtype=response\r\n"),
                    _header("Content-Length", length.cast("string")), F.lit("\r\n"), *block)


def write_archives(pages: DataFrame, path: str, min_revisit_bytes: int = 0, compression: str = "gzip") -> None:
    """Write a record for each row of ``pages`` into WARC files in a new folder.

    Each file is one gzip stream, as ``read_archives`` needs it. Many other
    readers expect a stream for each record; for them, write plain files with
    ``compression="none"``.

    Rows that repeat a page with the same payload are written alike. URLs and
    HTML may be null or empty, other columns are left out; of an empty table
    the folder holds no record.
    """
    spark = pages.sparkSession
    revisits_path = f"{path.rstrip('/')}-revisits"
    headers = page_headers(pages)
    resolve_revisits(headers.drop("html"), min_revisit_bytes).write.parquet(revisits_path)
    revisits = spark.read.parquet(revisits_path)
    written_at = spark.range(1).select(
        F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")).first()[0]
    known = revisits.select("page_id", "digest").distinct()
    same = known["page_id"].eqNullSafe(headers["page_id"]) & (known["digest"] == headers["digest"])
    responses = headers.join(known, same, "left_anti").select(record_text("response", written_at).alias("value"))
    records = responses.unionAll(revisits.select(record_text("revisit", written_at).alias("value")))
    records.write.option("lineSep", RECORD_END).option("compression", compression).text(path)


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode().split("\r\n")[1:]
    return {name.lower(): value for name, _, value in (line.partition(": ") for line in lines)}


def _page_of(record: str | None) -> int | None:
    number = record.split(":")[2] if record else ""
    return int(number) if number else None


def parse_records(pieces: Iterator[bytes]) -> Iterator[tuple]:
    """Records of archives that were cut at every double line end.

    The cuts are undone by length: a head ends at the first double line end, and
    its block takes as many bytes as the head says. What a file lacks of a last
    cut shows as an empty head.
    """
    end = RECORD_END.encode()
    rest = b""
    while True:
        while end not in rest:
            if (piece := next(pieces, None)) is None:
                return
            rest += piece + end
        head, _, rest = rest.partition(end)
        if not head:
            continue
        fields = _fields(head)
        wanted = int(fields["content-length"]) + len(end)
        block, size = [rest], len(rest)
        while size < wanted:
            piece = next(pieces)
            block += [piece, end]
            size += len(piece) + len(end)
        data = b"".join(block)
        data, rest = data[:wanted - len(end)], data[wanted:]
        http, _, payload = data.partition(end)
        kind = fields["warc-type"]
        yield (kind, _page_of(fields["warc-record-id"]), fields.get("warc-target-uri"),
               fields["warc-payload-digest"].removeprefix("sha1:"), int(_fields(http)["content-length"]),
               _page_of(fields.get("warc-refers-to")), payload if kind == "response" else None)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Records of the gzipped archives that ``write_archives`` left in a folder; revisits have no payload.

    Plain files are refused: Spark would cut them into parts, and only the start
    of a file is sure to be the start of a record.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = pa.schema([("record_type", pa.string()), ("page_id", pa.int64()), ("url", pa.string()),
                           ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("refers_to", pa.int64()),
                           ("payload", pa.binary())])
        pieces = (piece.as_buffer().to_pybytes() for batch in batches for piece in batch.column(0))
        rows, size = [], 0
        for record in parse_records(pieces):
            rows.append(record)
            size += len(record[-1] or b"")
            if size > 1 << 24 or len(rows) == 10_000:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), kinds)], schema=kinds)
                rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), kinds)], schema=kinds)

    lines = spark.read.option("lineSep", RECORD_END).text(path)
    if not all(name.endswith(".gz") for name in lines.inputFiles()):
        raise ValueError(f"not all archives in {path} are gzipped")
    return lines.select(F.col("value").cast("binary")).mapInArrow(parse, RECORD_SCHEMA)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages and report what the archives hold of each."""
    path = scratch_path(spark, "warc")
    write_archives(load_table(spark, data_dir, "pages"), path)
    records = read_archives(spark, path)
    stored = F.col("payload").isNotNull()
    return records.select(
        "page_id",
        F.when(stored, F.octet_length("payload").cast("long")).otherwise(F.col("payload_bytes")).alias("payload_bytes"),
        F.when(stored, base32_sha1(F.col("payload"))).otherwise(F.col("payload_digest")).alias("payload_digest"),
        "record_type", "refers_to")
