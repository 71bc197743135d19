"""Spreadsheet workbooks (.xlsx): one named sheet of every file, under a declared schema.

Each workbook is parsed by one task, row by row, so many files are read in parallel. A
sheet holds at most 1,048,576 rows, which bounds the work of a file; only the workbook's
table of shared strings is kept in memory while its rows stream by.
"""

from __future__ import annotations

import datetime as dt
import io
import re
import zipfile
from collections.abc import Iterator
from typing import BinaryIO
from xml.etree.ElementTree import Element, TreeBuilder, XMLParser, parse

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
LINK = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"
CELL, VALUE, INLINE, TEXT, RUN = (f"{MAIN}{tag}" for tag in ("c", "v", "is", "t", "r"))
ESCAPED = re.compile("_x([0-9A-Fa-f]{4})_")
ARROW_TYPES = {"string": pa.string(), "bigint": pa.int64(), "int": pa.int32(), "double": pa.float64(), "boolean": pa.bool_(),
               "date": pa.date32(), "timestamp_ntz": pa.timestamp("us")}


def _children(xml: BinaryIO, tag: str, size: int = 1 << 14) -> Iterator[Element]:
    """The elements inside the first ``tag``, each once it is complete; only those of one piece of the file are in memory."""
    builder = TreeBuilder()
    top, parent = builder.start("top", {}), None
    parser = XMLParser(target=builder)
    while piece := xml.read(size):
        parser.feed(piece)
        parent = next(top.iter(tag), None) if parent is None else parent
        if parent is not None:
            complete = parent[:-1]  # the last one may go on in the next piece
            del parent[:-1]
            yield from complete
    parser.close()
    yield from parent if parent is not None else ()


def _unescaped(text: str) -> str:
    return ESCAPED.sub(lambda code: chr(int(code[1], 16)), text) if "_x" in text else text


def _text(element) -> str:
    """The text of a string item, which may be cut into formatted runs; reading aids are left out."""
    if len(element) == 1 and element[0].tag == TEXT:
        return _unescaped(element[0].text or "")
    parts = element.findall(TEXT) + element.findall(f"{RUN}/{TEXT}")
    return _unescaped("".join(part.text or "" for part in parts))


def _shared_strings(book: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in book.namelist():
        return []
    with book.open("xl/sharedStrings.xml") as xml:
        return [_text(element) for element in _children(xml, f"{MAIN}sst") if element.tag == f"{MAIN}si"]


def _sheet_part(book: zipfile.ZipFile, sheet: str) -> tuple[str, dt.datetime]:
    """Where the workbook stores ``sheet``, and the day from which it counts dates."""
    outline = parse(book.open("xl/workbook.xml"))
    links = {found.get(f"{MAIN}name", found.get("name")): found.get(LINK) for found in outline.iter(f"{MAIN}sheet")}
    if sheet not in links:
        raise ValueError(f"no sheet {sheet!r} among {sorted(links)}")
    targets = {link.get("Id"): link.get("Target") for link in parse(book.open("xl/_rels/workbook.xml.rels")).getroot()}
    target = targets[links[sheet]]
    settings = outline.find(f"{MAIN}workbookPr")
    from_1904 = settings is not None and settings.get("date1904") in ("1", "true")
    return target.lstrip("/") if target.startswith("/") else f"xl/{target}", dt.datetime(1904, 1, 1) if from_1904 else dt.datetime(1899, 12, 30)


def _column_number(reference: str) -> int:
    number = 0
    for letter in reference.rstrip("0123456789"):
        number = number * 26 + ord(letter) - ord("A") + 1
    return number - 1


def _value(cell, strings: list[str]):
    """A cell as text, number or truth value; empty cells and error values are None."""
    kind = cell.get("t", "n")
    if kind == "inlineStr":
        inline = cell.find(INLINE)
        return None if inline is None else _text(inline)
    raw = cell.findtext(VALUE)
    if raw is None or kind == "e":
        return None
    if kind == "s":
        return strings[int(raw)]
    if kind == "b":
        return raw == "1"
    if kind == "n":
        return int(raw) if raw.lstrip("-").isdigit() else float(raw)
    return _unescaped(raw)


def sheet_rows(content: bytes, sheet: str) -> Iterator[tuple[dict, dt.datetime]]:
    """Each row of the sheet that has cells, as {column number: value}, with the workbook's first day."""
    with zipfile.ZipFile(io.BytesIO(content)) as book:
        part, first_day = _sheet_part(book, sheet)
        strings = _shared_strings(book)
        with book.open(part) as xml:
            for row in _children(xml, f"{MAIN}sheetData"):
                values, place = {}, -1
                for cell in row.iter(CELL):
                    reference = cell.get("r")
                    place = _column_number(reference) if reference else place + 1
                    values[place] = _value(cell, strings)
                if values:
                    yield values, first_day


def _converted(value, kind: str, first_day: dt.datetime):
    """``value`` as the declared type; dates are counted in days and kept to the millisecond."""
    if value is None or (value == "" and kind != "string"):
        return None
    if kind == "string":
        return str(int(value)) if isinstance(value, float) and value.is_integer() else str(value)
    if kind in ("bigint", "int"):
        number = value if isinstance(value, int) else float(value)
        if number != int(number):
            raise ValueError("not a whole number")
        return int(number)
    if kind == "double":
        return float(value)
    if kind == "boolean":
        return value if isinstance(value, bool) else {"true": True, "false": False, "1": True, "0": False}[str(value).lower()]
    if isinstance(value, str):
        moment = dt.datetime.fromisoformat(value).replace(tzinfo=None)
    else:
        leap = 1 if first_day.year == 1899 and value < 60 else 0  # the format counts a 29 February 1900 that never was
        moment = first_day + dt.timedelta(days=leap, milliseconds=round(value * 86_400_000))
    return moment.date() if kind == "date" else moment


def read_workbooks(spark: SparkSession, folder: str, sheet: str, schema: T.StructType, bad_cells: str = "fail",
                   rows_per_batch: int = 20_000) -> DataFrame:
    """Rows of ``sheet`` in every .xlsx file of ``folder``, with the file's path in ``source_file``.

    The sheet's first row names its columns, in any order; columns that a file lacks are
    null, others are left out. A cell that doesn't fit its declared type stops the read with
    its place, or is null if ``bad_cells`` is "null". Wholly empty rows are skipped.
    """
    kinds = {field.name: field.dataType.simpleString() for field in schema.fields}
    unknown = sorted(set(kinds.values()) - set(ARROW_TYPES))
    if unknown:
        raise ValueError(f"sheets cannot hold columns of type {', '.join(unknown)}")
    if bad_cells not in ("fail", "null"):
        raise ValueError("bad_cells is 'fail' or 'null'")

    def packed(rows: list[list], path: str) -> pa.RecordBatch:
        columns = zip(*rows)
        return pa.record_batch([*(pa.array(values, ARROW_TYPES[kind]) for values, kind in zip(columns, kinds.values())),
                                pa.array([path] * len(rows), pa.string())], [*kinds, "source_file"])

    def workbook(path: str, content: bytes) -> Iterator[pa.RecordBatch]:
        places, rows = None, []
        for number, (values, first_day) in enumerate(sheet_rows(content, sheet), 1):
            if places is None:
                places = {str(name).strip(): place for place, name in values.items() if name is not None}
                continue
            row = []
            for name, kind in kinds.items():
                value = values.get(places.get(name))
                try:
                    row.append(_converted(value, kind, first_day))
                except (ValueError, KeyError, OverflowError) as reason:
                    if bad_cells == "fail":
                        raise ValueError(f"{path}, row {number}: {name} is {value!r}, not {kind}") from reason
                    row.append(None)
            if any(value is not None for value in values.values()):
                rows.append(row)
            if len(rows) == rows_per_batch:
                yield packed(rows, path)
                rows = []
        if rows:
            yield packed(rows, path)

    def tables(batches):
        for batch in batches:
            for path, content in zip(batch.column("path"), batch.column("content")):
                yield from workbook(path.as_py(), content.as_py())

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").load(folder).select("path", "content")
    return files.mapInArrow(tables, T.StructType([*schema.fields, T.StructField("source_file", T.StringType())]))
