"""Write pages as deduplicated WARC archives and read archives back.

Pages with equal payloads are stored once. The headers alone are grouped by
payload digest to choose the response that keeps the payload; every other page
of the group becomes a revisit record that refers to it. All records get fresh
headers.

Archives are written by Spark's text writer, so they are committed and retried
like any table and can go to any store that Spark reaches. Each file is one gzip
stream of records; reading accepts streams per record too.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotewise.operators.joins import materialize
from quotewise.session import fresh_folder

END = "\r\n\r\n"
RECORD_ID = "urn:page:"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
MIN_PAYLOAD_BYTES = 0


def base32_sha1(payload: Column) -> Column:
    """The SHA-1 digest in upper-case base32: each 5 hexadecimal digits are 4 of base 32."""
    digest = F.sha1(payload)
    groups = [F.lpad(F.conv(F.substring(digest, 1 + 5 * k, 5), 16, 32), 4, "0") for k in range(8)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def resolve_revisits(pages: DataFrame, min_payload_bytes: int = MIN_PAYLOAD_BYTES) -> DataFrame:
    """`page_id`, `url`, `digest`, `bytes`, `payload` and `refers_to` of every page's record.

    Of pages with equal payloads of at least `min_payload_bytes` bytes, the one
    with the largest id keeps it; smaller payloads are kept by every page. The
    others are revisits: their `payload` is NULL and `refers_to` is that page.
    Only headers are grouped by digest. Payloads are matched to the pages that
    keep them by page, so copies of a frequent page don't meet in one task.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    headed = pages.select("page_id", "url", payload.alias("payload")).select(
        "page_id",
        "url",
        base32_sha1(F.col("payload")).alias("digest"),
        F.octet_length("payload").cast("long").alias("bytes"),
        "payload",
    )
    headers, _ = materialize(pages.sparkSession, headed.drop("payload"), "page-headers")
    large = headers.where(F.col("bytes") >= min_payload_bytes)
    kept, _ = materialize(
        pages.sparkSession, large.groupBy("digest").agg(F.max("page_id").alias("kept_by")), "kept-payloads"
    )
    revisits = (
        large.join(kept, "digest")
        .where(~F.col("page_id").eqNullSafe(F.col("kept_by")))
        .select(*headers.columns, F.lit(None).cast("binary").alias("payload"), F.col("kept_by").alias("refers_to"))
    )
    keeper = kept.select(F.col("digest").alias("of"), "kept_by")
    own = (F.col("digest") == F.col("of")) & F.col("page_id").eqNullSafe(F.col("kept_by"))
    responses = headed.join(keeper, own, "left").where((F.col("bytes") < min_payload_bytes) | F.col("of").isNotNull())
    return responses.select(*headed.columns, F.lit(None).cast(dict(pages.dtypes)["page_id"]).alias("refers_to")).union(revisits)


def write_archives(pages: DataFrame, path: str, min_payload_bytes: int = MIN_PAYLOAD_BYTES) -> None:
    """Write one WARC/1.1 record per row of `pages` (page_id, url, html) to gzip files under `path`.

    A NULL html is an empty payload. A NULL url leaves out the target. Line
    breaks in a url are percent-encoded. Rows that repeat the id and payload of
    a response are responses as well; a NULL id yields to any other. Other
    columns are ignored; an empty table writes no record.
    """
    page = resolve_revisits(pages, min_payload_bytes)
    revisit = F.col("payload").isNull()
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("bytes"), F.lit(END)
    )
    block_bytes = F.length(http) + F.when(revisit, 0).otherwise(F.col("bytes"))
    url = F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    date = F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")

    def field(name: str, value: Column) -> Column:
        """A header line, or nothing where the value is NULL."""
        return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))

    def record_uri(page_id: Column) -> Column:
        return F.concat(F.lit(f"<{RECORD_ID}"), F.coalesce(page_id.cast("string"), F.lit("")), F.lit(">"))

    header = F.concat(
        F.lit("WARC/1.1\r\n"),
        field("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        field("WARC-Record-ID", record_uri(F.col("page_id"))),
        field("WARC-Date", date),
        field("WARC-Target-URI", url),
        field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        field("WARC-Refers-To", F.when(revisit, record_uri(F.col("refers_to")))),
        field("WARC-Profile", F.when(revisit, REVISIT_PROFILE)),
        F.lit("Content-Type: application/http; msgtype=response\r\nContent-Length: "),
        block_bytes,
        F.lit(END),
    )
    record = F.concat(header, http, F.when(revisit, "").otherwise(F.col("payload").cast("string")))
    page.select(record.alias("value")).write.option("lineSep", END).text(path, compression="gzip")


class RecordStream:
    """Cuts a stream of bytes into WARC records by the lengths their headers state."""

    def __init__(self) -> None:
        self.pieces: list[bytes] = []
        self.held = 0
        self.header: dict[str, str] | None = None
        self.wanted = 0

    def open(self, piece: bytes) -> None:
        """Start a record if `piece` holds its header; blank lines between records are skipped."""
        lines = piece.decode("utf-8", "replace").strip("\r\n").split("\r\n")
        if lines[0].startswith("WARC/"):
            self.header = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines[1:])}
            self.wanted, self.pieces, self.held = int(self.header["content-length"]), [], 0

    def feed(self, piece: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
        """Take the bytes up to the next blank line; yield the record that they complete."""
        if self.header is None:
            self.open(piece)
            return
        self.pieces.append(piece)
        self.held += len(piece)
        if self.held < self.wanted:
            self.held += len(END)
            return
        block, header = END.encode().join(self.pieces), self.header
        self.header = None
        yield header, block[: self.wanted]
        self.open(block[self.wanted :])  # a payload that ends in a line break moves the next blank line


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The response and revisit records of the gzip archives under `path`.

    Returns `page_id`, `record_type`, `url`, `refers_to` (page id), `digest` as
    stated, `payload` (NULL for revisits) and `intact`, whether a response's
    payload has that digest. Archives are streamed, so memory holds a few
    records, not a file.
    """
    schema = pa.schema(
        [
            ("page_id", pa.int64()),
            ("record_type", pa.string()),
            ("url", pa.string()),
            ("refers_to", pa.int64()),
            ("digest", pa.string()),
            ("payload", pa.large_binary()),
            ("intact", pa.bool_()),
        ]
    )

    def id_of(uri: str | None) -> int | None:
        number = (uri or "").strip("<>").removeprefix(RECORD_ID)
        return int(number) if number else None

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stream = RecordStream()
        for batch in batches:
            rows = []
            for piece in batch.column("value"):
                for head, block in stream.feed(piece.as_py()):
                    kind, digest = head.get("warc-type"), head.get("warc-payload-digest", "").removeprefix("sha1:")
                    if kind not in ("response", "revisit"):
                        continue
                    payload = block.partition(END.encode())[2] if kind == "response" else None
                    intact = None if payload is None else base64.b32encode(hashlib.sha1(payload).digest()).decode() == digest
                    ids = id_of(head.get("warc-record-id")), id_of(head.get("warc-refers-to"))
                    rows.append((ids[0], kind, head.get("warc-target-uri"), ids[1], digest, payload, intact))
            columns = zip(*rows, strict=True) if rows else [[]] * len(schema)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, schema.types, strict=True)], schema=schema)

    pieces = spark.read.option("lineSep", END).option("pathGlobFilter", "*.gz").schema("value string").text(path)
    types = "page_id long, record_type string, url string, refers_to long, digest string, payload binary, intact boolean"
    return pieces.select(F.col("value").cast("binary")).mapInArrow(parse, types)


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Archive every page, read the archives back and describe each page's record."""
    path = fresh_folder(spark, "archives")
    write_archives(spark.read.parquet(f"{tables}/pages.parquet"), path)
    headers = read_archives(spark, path).select(
        "page_id", "record_type", "refers_to", "digest", F.octet_length("payload").cast("long").alias("bytes")
    )
    records, _ = materialize(spark, headers, "archive-headers")
    responses = records.where("record_type = 'response'").groupBy("digest").agg(F.first("bytes").alias("payload_bytes"))
    return records.join(responses, "digest").select(
        "page_id", "payload_bytes", F.col("digest").alias("payload_digest"), "record_type", "refers_to"
    )
