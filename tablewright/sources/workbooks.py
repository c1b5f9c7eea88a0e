"""Spreadsheet workbooks (.xlsx) read in parallel, one task per group of files.

An .xlsx file is a zip of XML parts. Executors read each file's cells with ``zipfile``
and ``xml.etree`` inside ``mapInPandas`` and emit text cells with their file, sheet and
row position; typing is left to Spark casts afterwards. A workbook cannot be split, so
parallelism comes from the number of files, which the file scan deals out by size.
"""

from __future__ import annotations

import datetime as dt
import io
import sys
import posixpath
import re
import zipfile
from collections.abc import Iterator, Sequence
from decimal import Decimal
from itertools import islice
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.sources.sinks import replace_table

# Executors run the parsing code of this module; ship it with the task so workers need
# no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"
HELD_ROWS = 20_000  # rows of a workbook that a task holds at a time
_CELL_REF = re.compile(r"([A-Z]+)([0-9]+)")


# Built-in number formats that show a date (ECMA-376, 18.8.30).
DATE_FORMATS = {*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)}
# What a format code shows as is: quoted or escaped text, and colours or conditions in brackets.
_LITERAL = re.compile(r'"[^"]*"|\\.|\[[^\]]*\]')


def _date_styles(z: zipfile.ZipFile) -> set[str]:
    """Numbers of the cell styles that show a number as a date."""
    if "xl/styles.xml" not in z.namelist():
        return set()
    root = ET.fromstring(z.read("xl/styles.xml"))
    own = {int(f.get("numFmtId")): _LITERAL.sub("", f.get("formatCode")).lower() for f in root.iter(f"{MAIN}numFmt")}
    dates = DATE_FORMATS | {i for i, code in own.items() if set(code) & set("ymdhs") and code != "general"}
    styles = root.find(f"{MAIN}cellXfs")
    return {str(i) for i, xf in enumerate(styles if styles is not None else [])
            if int(xf.get("numFmtId") or 0) in dates}


def date_text(serial: float, from_1904: bool = False) -> str:
    """A day number as ISO text, with the time of day only if it has one."""
    # Day 60 is a 29 February 1900 that never was, so days before it count from one day later.
    start = dt.datetime(1904, 1, 1) if from_1904 else dt.datetime(1899, 12, 30 if serial >= 60 else 31)
    moment = start + dt.timedelta(seconds=round(serial * 86400))
    return moment.isoformat(" ") if moment.time() != dt.time() else moment.date().isoformat()


def column_index(letters: str) -> int:
    """'A' -> 0, 'Z' -> 25, 'AA' -> 26."""
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


class NumberText(str):
    """The text of a number cell."""


def _text(node: ET.Element) -> str:
    return "".join(t.text or "" for t in node.iter(f"{MAIN}t"))


def _shared_strings(z: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in z.namelist():
        return []
    root = ET.fromstring(z.read("xl/sharedStrings.xml"))
    return [_text(si) for si in root.iter(f"{MAIN}si")]


def _sheet_parts(z: zipfile.ZipFile) -> list[tuple[str, str]]:
    """(sheet name, part path) in workbook order."""
    wb = ET.fromstring(z.read("xl/workbook.xml"))
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    targets = {r.get("Id"): r.get("Target") for r in rels.iter(f"{PKG_REL}Relationship")}
    parts = []
    for sheet in wb.iter(f"{MAIN}sheet"):
        target = targets[sheet.get(f"{REL}id")]
        path = target.lstrip("/") if target.startswith("/") else posixpath.normpath(
            posixpath.join("xl", target))
        parts.append((sheet.get("name"), path))
    return parts


def sheet_rows(data: bytes, sheets: Sequence[str] | None = None
               ) -> Iterator[tuple[str, int, dict[int, str]]]:
    """(sheet name, row number, {column index: cell text}) for every non-empty row. Dates are ISO text."""
    with zipfile.ZipFile(io.BytesIO(data)) as z:
        shared = _shared_strings(z)
        dates = _date_styles(z)
        settings = ET.fromstring(z.read("xl/workbook.xml")).find(f"{MAIN}workbookPr")
        from_1904 = settings is not None and settings.get("date1904") in ("1", "true")
        for name, part in _sheet_parts(z):
            if sheets is not None and name not in sheets:
                continue
            table = None
            for event, row in ET.iterparse(z.open(part), ("start", "end")):
                if event == "start":
                    table = row if row.tag == f"{MAIN}sheetData" else table
                    continue
                if row.tag != f"{MAIN}row":
                    continue
                cells: dict[int, str] = {}
                for i, c in enumerate(row.iter(f"{MAIN}c")):
                    ref = _CELL_REF.match(c.get("r") or "")
                    col = column_index(ref.group(1)) if ref else i
                    kind = c.get("t")
                    v = c.find(f"{MAIN}v")
                    if kind == "inlineStr":
                        node = c.find(f"{MAIN}is")
                        value = _text(node) if node is not None else None
                    elif v is None:
                        value = None
                    elif kind == "s":
                        value = shared[int(v.text)]
                    elif kind == "b":
                        value = "true" if v.text == "1" else "false"
                    elif kind in (None, "n") and v.text and c.get("s", "0") in dates:
                        value = date_text(float(v.text), from_1904)
                    elif kind in (None, "n") and v.text:
                        value = NumberText(v.text)
                    else:
                        value = v.text if v.text is not None else ""
                    if value is not None:
                        cells[col] = value
                yield name, int(row.get("r")), cells
                table.clear()  # a read row would otherwise stay in memory


def parse_range(cell_range: str) -> tuple[int, int, int, int]:
    """'A1:F361' -> (first column, first row, last column, last row), columns from 0."""
    a, b = cell_range.upper().split(":")
    ma, mb = _CELL_REF.match(a), _CELL_REF.match(b)
    return column_index(ma.group(1)), int(ma.group(2)), column_index(mb.group(1)), int(mb.group(2))


def read_workbooks(spark: SparkSession, path: str, columns: Sequence[str],
                   sheets: Sequence[str] | None = None, header_row: int | None = None,
                   glob: str = "*.xlsx", cell_range: str | None = None) -> DataFrame:
    """Read every workbook under ``path`` into one table of text cells.

    Output: ``file_name`` (the workbook's name), ``sheet``, ``row_pos`` (1 for the row
    after the header) and one string column per name in ``columns``, matched against
    each sheet's header row; a blank cell or a missing column gives NULL. Only the
    named ``sheets`` are read when given; ``cell_range`` (e.g. ``'A1:F361'``) skips
    cells outside the range, its first row being the header, and rows without a cell in it.
    """
    first_col, first_row, last_col, last_row = (parse_range(cell_range) if cell_range
                                                else (0, 1, 1 << 30, 1 << 62))
    header_row = header_row if header_row is not None else first_row
    files = (spark.read.format("binaryFile").option("pathGlobFilter", glob)
             .option("recursiveFileLookup", "true").load(path).select("path", "content"))
    wanted = list(columns)
    wanted_sheets = list(sheets) if sheets is not None else None
    schema = "file_name string, sheet string, row_pos int, " + ", ".join(f"`{c}` string" for c in wanted)

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for file_path, content in zip(batch["path"], batch["content"]):
                name = posixpath.basename(file_path)
                out: list[list] = []
                positions: dict[str, dict[str, int]] = {}
                for sheet, r, cells in sheet_rows(content, wanted_sheets):
                    if r > last_row:
                        continue
                    cells = {k: v for k, v in cells.items() if first_col <= k <= last_col}
                    if r == header_row:
                        positions[sheet] = {v: k for k, v in cells.items()}
                        continue
                    if r < header_row or (cell_range and not cells):
                        continue
                    where = positions.get(sheet, {})
                    out.append([name, sheet, r - header_row] +
                               [cells.get(where[c]) if c in where else None for c in wanted])
                    if len(out) == HELD_ROWS:
                        yield pd.DataFrame(out, columns=["file_name", "sheet", "row_pos", *wanted])
                        out = []
                if out:
                    yield pd.DataFrame(out, columns=["file_name", "sheet", "row_pos", *wanted])

    return files.mapInPandas(parse, schema)


def plain_number(text: str) -> str:
    """A number cell in plain digits, as a sheet keeps it (15 digits): '1.7E1' and '17.0' are '17'."""
    digits = format(Decimal(f"{float(text):.15g}"), "f")
    digits = digits.rstrip("0").rstrip(".") if "." in digits else digits
    return "0" if digits in ("-0", "") else digits


def read_cells(spark: SparkSession, path: str, glob: str = "*.xlsx") -> DataFrame:
    """Every filled cell of every workbook under ``path``, for sheets without a header row.

    Output: file_name, sheet, row_no and col_no (from 1), value (numbers in plain digits) and
    is_number. Empty text counts as a blank cell.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).option("recursiveFileLookup", "true").load(path)
    names = ["file_name", "sheet", "row_no", "col_no", "value", "is_number"]

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for file_path, content in zip(batch["path"], batch["content"]):
                cells = ([posixpath.basename(file_path), sheet, row, col + 1,
                          plain_number(value) if isinstance(value, NumberText) else value, isinstance(value, NumberText)]
                         for sheet, row, found in sheet_rows(content) for col, value in found.items() if value)
                while part := list(islice(cells, HELD_ROWS)):
                    yield pd.DataFrame(part, columns=names)

    return files.select("path", "content").mapInPandas(
        parse, "file_name string, sheet string, row_no int, col_no int, value string, is_number boolean")


NUMBER = "decimal(38,15)"  # holds every number of 15 digits up to its size of 23


def cell_columns(cells: DataFrame) -> DataFrame:
    """(col_no, kind, n_filled, lowest, highest) of each column over all of its cells.

    ``kind`` is whole if every filled cell is a whole number, decimal if every one is a number,
    else text; numbers are compared as numbers only if the column has nothing else.
    """
    number = F.when(F.col("is_number"), F.col("value").try_cast(NUMBER))
    found = cells.groupBy("col_no").agg(
        F.count(F.lit(1)).alias("n_filled"), F.count(number).alias("_numbers"), F.count(F.when(number == F.floor(number), 1)).alias("_whole"),
        *[f(F.struct(number.alias("n"), "value"))["value"].alias(f"_{f.__name__}_number") for f in (F.min, F.max)],
        *[f("value").alias(f"_{f.__name__}_text") for f in (F.min, F.max)])
    numeric = F.col("_numbers") == F.col("n_filled")
    kind = F.when(F.col("_whole") == F.col("n_filled"), "whole").when(numeric, "decimal").otherwise("text")
    return found.select("col_no", kind.alias("kind"), "n_filled", *[
        F.when(numeric, F.col(f"_{f}_number")).otherwise(F.col(f"_{f}_text")).alias(name) for f, name in (("min", "lowest"), ("max", "highest"))])


def typed_rows(cells: DataFrame, kinds: dict[int, str], names: Sequence[str]) -> DataFrame:
    """One row per sheet row, column n under ``names[n - 1]`` in the type that ``kinds`` found for it."""
    types = {"whole": "bigint", "decimal": NUMBER, "text": "string"}
    return cells.groupBy("file_name", "sheet", "row_no").agg(*[
        F.max(F.when(F.col("col_no") == i, F.col("value"))).cast(types[kinds.get(i, "text")]).alias(name)
        for i, name in enumerate(names, 1)])


def load_untyped(spark: SparkSession, path: str, names: Sequence[str], target: str) -> DataFrame:
    """Load workbooks without header and types as one typed table at ``target``; report its columns.

    Column types come from all cells of all workbooks. A column of ``names`` without any cell is text.
    """
    cells = replace_table(read_cells(spark, path), f"{target}_cells")
    found = cell_columns(cells).where(F.col("col_no") <= len(names)).checkpoint(eager=True)
    replace_table(typed_rows(cells, {r["col_no"]: r["kind"] for r in found.collect()}, names), target)
    every = spark.range(1, len(names) + 1).select(F.col("id").cast("int").alias("col_no"))
    return every.join(found, "col_no", "left").select("col_no", F.coalesce("kind", F.lit("text")).alias("kind"),
                                                      F.coalesce("n_filled", F.lit(0)).alias("n_filled"), "lowest", "highest")
