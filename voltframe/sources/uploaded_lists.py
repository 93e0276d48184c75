"""Plant lists saved from a spreadsheet, read strictly.

A damaged file must be set aside whole, so a quote left open or a record longer
than the header is a fault here, while the reader of the stored exports takes
what it can.  Each file is read inside ``mapInArrow``; files are independent.
"""

from __future__ import annotations

import re
import sys

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from voltframe.functions.text import NULL_TOKENS
from voltframe.session import limit_batches

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A quoted field with the text after its closing quote, or a plain field.
_FIELD = re.compile(r'"((?:[^"]|"")*+)"([^,\n]*)|(?!")([^,\n]*)')
_FILE_SCHEMA = pa.schema([("upload_id", pa.int64()), ("line_no", pa.int64()), ("header", pa.list_(pa.string())),
                          ("fields", pa.list_(pa.string())), ("bad_record", pa.int64())])
FILE_COLUMNS = "upload_id long, line_no long, header array<string>, fields array<string>, bad_record long"
ROWS_PER_BATCH = 2000


def split_records(text: str):
    """Records of a CSV text as lists of fields; None, as the last one, for a record whose quote is never closed.

    Records end at \\n or \\r\\n, and lines of white space between records are skipped.  A quote opens a field
    only at its start."""
    at = 0
    while at < len(text):
        end = text.find("\n", at)
        end = len(text) if end < 0 else end
        if not text[at:end].strip():
            at = end + 1
            continue
        fields: list[str] = []
        while True:
            match = _FIELD.match(text, at)
            if match is None:
                yield None
                return
            at = match.end()
            quoted, rest, plain = match.groups()
            tail = plain if quoted is None else rest
            if text[at:at + 1] == "\n":
                tail = tail.removesuffix("\r")
            fields.append(tail if quoted is None else quoted.replace('""', '"') + tail)
            at += 1
            if text[at - 1:at] != ",":
                break
        yield fields


def read_list(content: str | None) -> tuple[list[str], list[list[str | None]], int | None]:
    """Header, records and the first faulty record (0: the header; None: no fault); a faulty file has no records."""
    found = split_records((content or "").removeprefix("\ufeff"))
    header = next(found, None)
    if header is None:
        return [], [], 0
    records: list[list[str | None]] = []
    for number, fields in enumerate(found, start=1):
        if fields is None or len(fields) > len(header):
            return header, [], number
        records.append([None if f in NULL_TOKENS else f for f in fields])
    return header, records, None


def _read_batches(batches):
    for batch in batches:
        for upload_id, content in zip(batch.column("upload_id").to_pylist(), batch.column("content").to_pylist()):
            header, records, bad = read_list(content)
            yield pa.RecordBatch.from_pylist(
                [{"upload_id": upload_id, "line_no": 0, "header": header, "bad_record": bad}], schema=_FILE_SCHEMA)
            for start in range(0, len(records), ROWS_PER_BATCH):
                yield pa.RecordBatch.from_pylist(
                    [{"upload_id": upload_id, "line_no": n, "header": header, "fields": fields}
                     for n, fields in enumerate(records[start:start + ROWS_PER_BATCH], start=start + 1)], schema=_FILE_SCHEMA)


def read_lists(uploads: DataFrame) -> DataFrame:
    """One row per record (line_no from 1), and one per file (line_no 0) with its header and first faulty record."""
    limit_batches(uploads.sparkSession)
    return uploads.select("upload_id", "content").mapInArrow(_read_batches, FILE_COLUMNS)
