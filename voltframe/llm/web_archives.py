"""WARC archives: write captured pages and assemble their transactions again.

A capture is three records: the request, the response, and metadata. A response whose
payload was stored before becomes a revisit, which refers to the first one. Reading
joins the records of a capture through their WARC-Concurrent-To identifiers.
"""

from __future__ import annotations

from collections.abc import Iterator
import hashlib
import zlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from voltframe.llm.storage import Workspace

#: Smaller payloads are stored again rather than referred to.
MIN_SHARED_BYTES = 100
RECORDS_PER_FILE = 6_000
BATCH_BYTES = 4 << 20
_LINE, _END = "\r\n", "\r\n\r\n"
_RECORD = "record_id string, type string, concurrent_to string, refers_to string, target_uri string, payload_digest string, payload_bytes long, payload binary, fields map<string,string>"


def _identifier(kind: str, key: Column) -> Column:
    code = F.md5(F.concat(F.lit(f"{kind} "), key))
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(code, "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-"), F.lit(">"))


def _record(kind: Column | str, record_id: Column, block: Column, *headers: tuple[str, Column]) -> Column:
    """Text of a record without its final blank lines; headers that are null are left out."""
    kind = F.lit(kind) if isinstance(kind, str) else kind
    every = [("WARC-Type", kind), ("WARC-Record-ID", record_id), *headers, ("Content-Length", F.octet_length(block).cast("string"))]
    lines = [F.lit("WARC/1.1"), *(F.concat(F.lit(f"{name}: "), value) for name, value in every)]
    return F.concat(F.concat_ws(_LINE, *lines), F.lit(_END), block)


def write_archives(pages: DataFrame, path: str, work: Workspace, id_column: str = "page_id", url_column: str = "url", html_column: str = "html") -> None:
    """Write a capture for each page as gzipped WARC files under the new folder ``path``.

    Null html is an empty payload. Line breaks in an address are dropped. An id and a payload name one capture:
    rows that repeat an id with another payload are captures of their own, rows that repeat both are written once.
    """
    html = F.coalesce(F.col(html_column), F.lit(""))
    if not pages.groupBy(id_column).count().where("count > 1").isEmpty():
        pages = pages.withColumn("_payload", F.sha2(html, 256)).dropDuplicates([id_column, "_payload"])
    rows = pages.select(F.col(id_column).cast("string").alias("page"), F.col(id_column).alias("id"),
                        F.regexp_replace(F.col(url_column), "[\r\n]+", "").alias("url"), html.alias("html"))
    digest = F.sha2("html", 256)
    shared = work.keep("shared", rows.where(F.octet_length("html") >= MIN_SHARED_BYTES).select("id", digest.alias("digest"))
                       .groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"))
    rows = rows.withColumn("digest", digest).join(shared, "digest", "left")
    again = F.coalesce(F.col("first") != F.col("id"), F.lit(False))
    key = F.concat_ws(" ", F.coalesce("page", F.lit("none")), "digest")
    capture = _identifier("capture", key)
    head = F.concat(F.lit(f"HTTP/1.1 200 OK{_LINE}Content-Type: text/html; charset=utf-8{_LINE}Content-Length: "), F.octet_length("html").cast("string"), F.lit(_END))
    uri, date = ("WARC-Target-URI", F.col("url")), ("WARC-Date", F.lit("1970-01-01T00:00:00Z"))
    http = ("Content-Type", F.lit("application/http"))
    address = F.regexp_extract(F.coalesce("url", F.lit("")), "^[a-z]+://([^/]*)(.*)$", 2)
    request = F.concat(F.lit("GET "), F.when(address == "", "/").otherwise(address), F.lit(f" HTTP/1.1{_END}"))
    about = F.concat(F.concat_ws(_LINE, F.concat(F.lit("page-id: "), "page"), F.concat(F.lit("payload-length: "), F.octet_length("html").cast("string"))), F.lit(_LINE))
    records = F.array(
        _record("request", _identifier("request", key), request, ("WARC-Concurrent-To", capture), uri, date, http),
        _record(F.when(again, "revisit").otherwise("response"), capture, F.when(again, head).otherwise(F.concat(head, "html")), uri, date, http,
                ("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
                ("WARC-Refers-To", F.when(again, _identifier("capture", F.concat_ws(" ", F.col("first").cast("string"), "digest"))))),
        _record("metadata", _identifier("metadata", key), about, ("WARC-Concurrent-To", capture), date, ("Content-Type", F.lit("application/warc-fields"))))
    # Records end with two line breaks, which the writer puts after each row.
    (rows.select(F.explode(records).alias("value")).write.option("lineSep", _END).option("compression", "gzip")
     .option("maxRecordsPerFile", RECORDS_PER_FILE).text(path))


def _fields(lines: bytes) -> dict[str, str]:
    return {name.strip().lower(): value.strip() for name, colon, value in (x.partition(":") for x in lines.decode().split(_LINE)) if colon}


def parse_records(archive: bytes) -> Iterator[dict]:
    """The records of one archive, gzipped as a whole, by record, or not at all."""
    if archive[:2] == b"\x1f\x8b":
        parts = []
        while archive:
            stream = zlib.decompressobj(31)
            parts.append(stream.decompress(archive))
            archive = stream.unused_data
        archive = b"".join(parts)
    at = archive.find(b"WARC/")
    while at >= 0:
        begin = archive.index(b"\r\n\r\n", at) + 4
        head = _fields(archive[at:begin])
        end = begin + int(head["content-length"])
        block, kind = archive[begin:end], head["warc-type"]
        payload = block.partition(b"\r\n\r\n")[2] if kind == "response" else None
        yield {
            "record_id": head["warc-record-id"], "type": kind, "concurrent_to": head.get("warc-concurrent-to"), "refers_to": head.get("warc-refers-to"),
            "target_uri": head.get("warc-target-uri"), "payload": payload, "payload_bytes": None if payload is None else len(payload),
            "payload_digest": head.get("warc-payload-digest", "").removeprefix("sha256:") or None if payload is None else hashlib.sha256(payload).hexdigest(),
            "fields": list(_fields(block).items()) if kind == "metadata" else None}
        at = archive.find(b"WARC/", end)


def read_records(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """Every record of the archives under ``path``. The digest of a response is computed from its payload."""
    names = [x.split()[0] for x in _RECORD.split(", ")]
    kinds = [pa.string()] * 6 + [pa.int64(), pa.binary(), pa.map_(pa.string(), pa.string())]

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch["content"]:
                rows, size = [], 0
                for record in parse_records(archive.as_py()):
                    size += record["payload_bytes"] or 0
                    rows.append(record if with_payload else record | {"payload": None})
                    if size > BATCH_BYTES:
                        yield pa.RecordBatch.from_arrays([pa.array([r[n] for r in rows], k) for n, k in zip(names, kinds)], names)
                        rows, size = [], 0
                yield pa.RecordBatch.from_arrays([pa.array([r[n] for r in rows], k) for n, k in zip(names, kinds)], names)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(parse, _RECORD)


def transactions(records: DataFrame) -> DataFrame:
    """One nested row for each capture: ``response`` (or revisit), ``request`` and ``metadata``.

    A capture without a request or metadata has null there; such records without a capture are left out.
    """
    def side(name: str, *columns: str) -> DataFrame:
        return records.where(F.col("type") == name).select(F.col("concurrent_to").alias("record_id"), F.struct("record_id", *columns).alias(name))

    captures = records.where("type IN ('response', 'revisit')").select(
        "record_id", F.struct("type", "target_uri", "payload_digest", "payload_bytes", "refers_to", "payload").alias("response"))
    return captures.join(side("request", "target_uri"), "record_id", "left").join(side("metadata", "fields"), "record_id", "left")


def archived_pages(pages: DataFrame, id_column: str = "page_id") -> DataFrame:
    """Write all pages to archives and describe each as read back.

    Returns id, ``payload_bytes`` and ``payload_digest`` of the full payload, ``record_type`` and ``refers_to`` (id of the
    page whose response a revisit refers to).
    """
    work = Workspace(pages.sparkSession, "web-archives")
    write_archives(pages, f"{work.folder}/archives", work, id_column)
    records = work.keep("records", read_records(pages.sparkSession, f"{work.folder}/archives", with_payload=False).drop("payload").withColumn("payload", F.lit(None).cast("binary")))
    fields = F.col("metadata.fields")
    kind = pages.schema[id_column].dataType
    found = work.keep("captures", transactions(records).select(
        "record_id", F.element_at(fields, "page-id").cast(kind).alias(id_column), F.element_at(fields, "payload-length").cast("long").alias("payload_bytes"),
        F.col("response.payload_digest").alias("payload_digest"), F.col("response.type").alias("record_type"), F.col("response.refers_to").alias("first")))
    revisits = found.where("first IS NOT NULL").join(found.select(F.col("record_id").alias("first"), F.col(id_column).alias("refers_to")), "first", "left")
    columns = [id_column, "payload_bytes", "payload_digest", "record_type", "refers_to"]
    return found.where("first IS NULL").withColumn("refers_to", F.lit(None).cast(kind)).select(columns).unionByName(revisits.select(columns))
