"""CSV export files stored as text, parsed into records.

Each stored file is parsed by the standard ``csv`` module inside
``mapInArrow``: first line the header, comma separated, '"' quotes with
doubled quotes inside, quoted fields may span lines.  A quoted multi-line
file cannot be split safely, so one file is the unit of parsing; files are
spread over tasks.  Fields equal to a null token become null; nothing is
trimmed.  Columns are then bound by exact header name with array functions.
"""

from __future__ import annotations

import csv
import io
import sys

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltframe.functions.text import NULL_TOKENS
from voltframe.session import limit_batches

cloudpickle.register_pickle_by_value(sys.modules[__name__])

PLANT_FIELDS = ["Name", "Operator", "Source", "Method", "Output_Raw", "Output_MW"]
ARROW_SCHEMA = pa.schema([("export_id", pa.int64()), ("line_no", pa.int64()),
                          ("header", pa.list_(pa.string())), ("fields", pa.list_(pa.string())),
                          ("utf8_bytes", pa.int64()), ("error", pa.string())])
PARSED_SCHEMA = ("export_id long, line_no long, header array<string>, fields array<string>, "
                 "utf8_bytes long, error string")
ROWS_PER_BATCH = 2000


def parse_csv_text(content: str | None) -> tuple[list[str], list[list[str | None]], str | None]:
    """Header and data records of one CSV text (blank lines skipped), and why reading stopped early, if it did."""
    csv.field_size_limit(2**31 - 1)
    tokens = set(NULL_TOKENS)
    reader = csv.reader(io.StringIO(content or "", newline=""))
    header: list[str] = []
    records: list[list[str | None]] = []
    try:
        for i, rec in enumerate(reader):
            if i == 0:
                header = rec
                continue
            if not rec:
                continue
            records.append([None if f in tokens else f for f in rec])
    except csv.Error as problem:
        return header, records, str(problem)
    return header, records, None


def _parse_batches(batches):
    for batch in batches:
        for export_id, text in zip(batch.column("export_id"), batch.column("content")):
            export_id, content = export_id.as_py(), text.as_py()
            header, records, error = parse_csv_text(content)
            size = len((content or "").encode("utf-8"))
            yield pa.RecordBatch.from_pylist([{"export_id": export_id, "line_no": 0, "header": header, "fields": None,
                                               "utf8_bytes": size, "error": error}], schema=ARROW_SCHEMA)
            for start in range(0, len(records), ROWS_PER_BATCH):
                yield pa.RecordBatch.from_pylist(
                    [{"export_id": export_id, "line_no": line_no, "header": header, "fields": fields, "utf8_bytes": size}
                     for line_no, fields in enumerate(records[start:start + ROWS_PER_BATCH], start=start + 1)], schema=ARROW_SCHEMA)


def parse_exports(files: DataFrame) -> DataFrame:
    """One row per data record (line_no 1, 2, ...) plus one row per file
    (line_no 0, fields null) carrying the header and the UTF-8 size."""
    limit_batches(files.sparkSession)
    return files.select("export_id", "content").mapInArrow(_parse_batches, PARSED_SCHEMA)


def damaged_files(parsed: DataFrame) -> DataFrame:
    """Files that could not be read to their end, and why; the records before that point are kept."""
    return parsed.where("line_no = 0 AND error IS NOT NULL").select("export_id", F.col("error").alias("Error"))


def field(name: str) -> Column:
    """The record's value in the column named exactly ``name``, null when absent."""
    pos = F.array_position("header", F.lit(name))
    return F.when(pos > 0, F.get("fields", (pos - 1).cast("int")))


def file_name(path: Column | str = "path") -> Column:
    return F.element_at(F.split(F.col(path) if isinstance(path, str) else path, "/"), -1)


def area_of(path: Column | str = "path") -> Column:
    """The area folder: the second segment of exports/<area>/<file>."""
    return F.get(F.split(F.col(path) if isinstance(path, str) else path, "/"), 1)


def export_kind(path: Column | str = "path") -> Column:
    """'full', 'valid' or 'other' from the file name."""
    name = file_name(path)
    return (F.when(name.rlike(r"^plants_full_.*\.csv$"), "full")
            .when(name.rlike(r"^plants_valid_.*\.csv$"), "valid").otherwise("other"))


def is_csv(path: Column | str = "path") -> Column:
    return (F.col(path) if isinstance(path, str) else path).endswith(".csv")
