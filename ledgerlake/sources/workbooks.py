"""Spreadsheet workbooks (.xlsx) loaded by column position into a typed table.

Workbooks are zip archives of XML and cannot be split, so parallelism is
across files: Spark's ``binaryFile`` source hands each task whole files and
``mapInArrow`` parses the first sheet of each, streaming its rows in Arrow
batches. A task holds the packed file, its shared strings and one batch, never
a whole sheet. Only what a staging load needs is understood: shared strings,
inline strings, numbers, booleans, blank cells and date serials. A blank or
missing cell is NULL; text keeps its blanks, case and accents.
"""

from __future__ import annotations

import datetime as dt
import posixpath
import zipfile
from array import array
from collections.abc import Callable, Iterator
from decimal import Decimal
from functools import cache
from itertools import islice
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructType,
    TimestampNTZType,
)

from ledgerlake.tables import STAGING_SCHEMA

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_VALUE = f"{_MAIN}v"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"
_EPOCH = dt.datetime(1899, 12, 30)  # day 0 of the 1900 date system as spreadsheets count it
BATCH_ROWS = 10000
CHUNK_BYTES = 1 << 18


@cache
def _column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch.upper()) - 64)
    return n - 1


def _children(fh, parent: str) -> Iterator[ElementTree.Element]:
    """The children of the first ``parent`` element, each dropped soon after it was read."""
    builder = ElementTree.TreeBuilder()
    root = builder.start("file", {})
    parser = ElementTree.XMLParser(target=builder)
    while chunk := fh.read(CHUNK_BYTES):
        parser.feed(chunk)
        found = next(root.iter(parent), ())
        yield from found[:-1]  # the last one may go on in the next chunk
        if len(found) > 1:
            del found[:-1]
    parser.close()
    yield from next(root.iter(parent), ())


class _SharedStrings:
    """The shared strings of a workbook in one buffer, a fraction of the size of a list of them."""

    def __init__(self, zf: zipfile.ZipFile):
        self._text, self._ends = bytearray(), array("Q", [0])
        if "xl/sharedStrings.xml" not in zf.namelist():
            return
        with zf.open("xl/sharedStrings.xml") as fh:
            for el in _children(fh, f"{_MAIN}sst"):
                self._text += "".join(t.text or "" for t in el.iter(f"{_MAIN}t")).encode()
                self._ends.append(len(self._text))

    def __getitem__(self, i: int) -> str:
        return self._text[self._ends[i]:self._ends[i + 1]].decode()


def _first_sheet_path(zf: zipfile.ZipFile) -> str:
    book = ElementTree.fromstring(zf.read("xl/workbook.xml"))
    first = book.find(f"{_MAIN}sheets/{_MAIN}sheet")
    rel_id = first.get(f"{_REL}id")
    rels = ElementTree.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.iter(f"{_PKG_REL}Relationship"):
        if rel.get("Id") == rel_id:
            target = rel.get("Target")
            return target.lstrip("/") if target.startswith("/") else posixpath.normpath(
                posixpath.join("xl", target))
    raise ValueError("workbook has no first sheet")


def _cell_value(cell, strings: _SharedStrings):
    kind = cell.get("t", "n")
    if kind == "inlineStr":
        return "".join(t.text or "" for t in cell.iter(f"{_MAIN}t"))
    v = cell.find(_VALUE)
    if v is None or v.text is None:
        return None
    if kind == "s":
        return strings[int(v.text)]
    if kind == "b":
        return v.text == "1"
    if kind in ("str", "e"):
        return v.text
    return ("n", v.text)


def _converter(dtype) -> Callable:
    """A function that makes a raw cell, not None, the target column type."""
    def text(value) -> str:
        return value[1] if isinstance(value, tuple) else str(value).strip()

    def whole(value) -> int:
        digits = text(value)
        try:
            return int(digits)
        except ValueError:  # such as 3.0 or 1E2
            return int(Decimal(digits))

    def moment(value) -> dt.datetime:
        if not isinstance(value, tuple):
            return dt.datetime.fromisoformat(text(value))
        # Serials are days as doubles; spreadsheets keep milliseconds at most.
        return _EPOCH + dt.timedelta(milliseconds=round(float(value[1]) * 86400000))

    if isinstance(dtype, StringType):
        return lambda value: (value[1] if isinstance(value, tuple) else str(value)) or None
    if isinstance(dtype, (IntegerType, LongType)):
        return whole
    if isinstance(dtype, DecimalType):
        unit = Decimal(1).scaleb(-dtype.scale)
        return lambda value: Decimal(text(value)).quantize(unit)
    if isinstance(dtype, TimestampNTZType):
        return moment
    return lambda value: value


def _rows_of_first_sheet(content, schema: StructType, header: bool) -> Iterator[list]:
    """The rows of the first sheet of a workbook, ``content`` being a file object."""
    converters = [_converter(f.dataType) for f in schema.fields]
    width = len(converters)
    with zipfile.ZipFile(content) as zf:
        strings = _SharedStrings(zf)
        with zf.open(_first_sheet_path(zf)) as fh:
            rows = _children(fh, f"{_MAIN}sheetData")
            if header:
                next(rows, None)
            for row in rows:
                values = [None] * width
                for pos, cell in enumerate(row.iter(f"{_MAIN}c")):
                    ref = cell.get("r")
                    idx = _column_index(ref.rstrip("0123456789")) if ref else pos
                    if idx < width:
                        value = _cell_value(cell, strings)
                        values[idx] = None if value is None else converters[idx](value)
                yield values


def _parser(schema: StructType, header: bool):
    arrow_schema = to_arrow_schema(schema)

    def record_batch(rows: list[list]) -> pa.RecordBatch:
        columns = [pa.array(values, f.type) for values, f in zip(zip(*rows), arrow_schema)]
        return pa.RecordBatch.from_arrays(columns, schema=arrow_schema)

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                rows = _rows_of_first_sheet(pa.BufferReader(content.as_buffer()), schema, header)
                while some := list(islice(rows, BATCH_ROWS)):
                    yield record_batch(some)

    return parse


def read_workbooks(
    spark: SparkSession,
    path: str,
    schema: StructType = STAGING_SCHEMA,
    pattern: str = "*.xlsx",
    header: bool = True,
) -> DataFrame:
    """Rows of the first sheet of every workbook under ``path``, bound by position."""
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", pattern)
        .option("recursiveFileLookup", True)
        .load(path)
        .select("content")
    )
    return files.mapInArrow(_parser(schema, header), schema)

