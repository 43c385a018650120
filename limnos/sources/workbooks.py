"""Rows of delivered spreadsheet workbooks (``.xlsx``), read on the executors.

A workbook is a zip archive with one XML file for each sheet.  Sheets are parsed as streams, row by row, so a
large one never stands in memory as a whole; only the texts that its cells share do.  Banner rows above the header
are skipped, and every cell is given under its header, as headers and columns drift from one delivery to the next.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
from collections.abc import Iterable, Iterator
from datetime import datetime, timedelta
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
LINKED = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"
#: Numbers of the built-in formats that show dates or times.
DATE_FORMATS = frozenset((*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)))
#: What a format of one's own shows apart from quoted text, colours and conditions.
SHOWN = re.compile(r'"[^"]*"|\\.|\[[^\]]*\]')
FIRST_DAY, FIRST_DAY_1904 = datetime(1899, 12, 30), datetime(1904, 1, 1)
ROWS_AT_ONCE = 2000


def _elements(archive: zipfile.ZipFile, part: str, tag: str) -> Iterator[ElementTree.Element]:
    """Elements called ``tag`` of one file of a workbook; each is emptied once it has been used."""
    with archive.open(part) as file:
        events = ElementTree.iterparse(file, ("start", "end"))
        _, root = next(events)
        holders = [root]
        for event, element in events:
            if event == "start" and element.tag != tag and len(holders) < 2:
                holders.append(element)
            elif event == "end" and element.tag == tag:
                yield element
                for holder in holders:
                    if element in list(holder)[-1:]:
                        holder.remove(element)
                element.clear()


def _text(element: ElementTree.Element) -> str:
    """All text runs of a cell, without the reading aids of East Asian texts."""
    own = [t.text or "" for t in element.findall(f"{MAIN}t")]
    return "".join(own + [t.text or "" for run in element.findall(f"{MAIN}r") for t in run.findall(f"{MAIN}t")])


class Workbook:
    """Sheets, shared texts and date formats of one workbook."""

    def __init__(self, content: bytes):
        self.archive = zipfile.ZipFile(io.BytesIO(content))
        names = set(self.archive.namelist())
        book = ElementTree.fromstring(self.archive.read("xl/workbook.xml"))
        links = {link.get("Id"): link.get("Target") for link in ElementTree.fromstring(self.archive.read("xl/_rels/workbook.xml.rels"))}
        self.sheets = [(sheet.get("name"), posixpath.normpath(posixpath.join("/xl", links[sheet.get(LINKED)])).lstrip("/"))
                       for sheet in book.iter(f"{MAIN}sheet")]
        settings = book.find(f"{MAIN}workbookPr")
        self.first_day = FIRST_DAY_1904 if settings is not None and settings.get("date1904") in ("1", "true") else FIRST_DAY
        shared = "xl/sharedStrings.xml"
        self.texts = [_text(item) for item in _elements(self.archive, shared, f"{MAIN}si")] if shared in names else []
        self.dates = self._date_styles() if "xl/styles.xml" in names else set()

    def _date_styles(self) -> set[int]:
        styles = ElementTree.fromstring(self.archive.read("xl/styles.xml"))
        own = {int(f.get("numFmtId")) for f in styles.iter(f"{MAIN}numFmt")
               if re.search("[dmyhs]", SHOWN.sub("", f.get("formatCode", "").split(";")[0]), re.IGNORECASE)}
        formats = styles.find(f"{MAIN}cellXfs")
        return {k for k, style in enumerate(formats if formats is not None else ())
                if int(style.get("numFmtId", 0)) in own | DATE_FORMATS}

    def _value(self, cell: ElementTree.Element) -> str | None:
        kind, value = cell.get("t", "n"), cell.findtext(f"{MAIN}v")
        if kind == "inlineStr":
            inner = cell.find(f"{MAIN}is")
            return None if inner is None else _text(inner)
        if value is None or kind == "e":
            return None
        if kind == "s":
            return self.texts[int(value)]
        if kind == "b":
            return "true" if value == "1" else "false"
        if kind != "n":
            return value
        number = float(value)
        if int(cell.get("s", 0)) in self.dates:
            moment = self.first_day + timedelta(seconds=round(number * 86400))
            return moment.date().isoformat() if number == int(number) else moment.isoformat(sep=" ")
        return str(int(number)) if number == int(number) and abs(number) < 1e15 else repr(number)

    def rows(self, part: str) -> Iterator[tuple[int, dict[int, str]]]:
        """Number and filled cells, by column, of each row of a sheet."""
        number = 0
        for row in _elements(self.archive, part, f"{MAIN}row"):
            number, column, cells = int(row.get("r", number + 1)), 0, {}
            for cell in row.findall(f"{MAIN}c"):
                letters = re.match("[A-Z]*", cell.get("r", ""))[0]
                column = sum((ord(c) - 64) * 26**k for k, c in enumerate(reversed(letters))) if letters else column + 1
                if (value := self._value(cell)) is not None:
                    cells[column] = value
            yield number, cells


def read_workbooks(files: DataFrame, sheet: str | None = None, position: int | None = None, banner_rows: int = 0) -> DataFrame:
    """``file_name``, ``sheet``, ``position``, ``row`` and ``cells`` of each filled row below the header of chosen sheets.

    ``files`` has ``file_name`` and ``content``.  Sheets are chosen by ``sheet``, a pattern that matches their whole
    name, by ``position`` (from 1), or by both; without either all are read.  The header is the first filled row below
    ``banner_rows``, blank ones included.  ``cells`` maps each header, trimmed, to its value as text: numbers as short as
    they can be, dates as ``yyyy-mm-dd``.  Empty cells and cells without a header are left out, and of equal headers the first
    filled one counts.  Lock files and other kinds of files are skipped; a damaged workbook is an error.
    """
    names = ["file_name", "sheet", "position", "row", "cells"]
    types = [pa.string(), pa.string(), pa.int32(), pa.int32(), pa.map_(pa.string(), pa.string())]

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), types)], names=names)

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for own in batches:
            for file, content in zip(own.column("file_name"), own.column("content")):
                book, rows = Workbook(content.as_py()), []
                for place, (title, part) in enumerate(book.sheets, 1):
                    if sheet and not re.fullmatch(sheet, title) or position and place != position:
                        continue
                    header: dict[int, str] = {}
                    for number, cells in book.rows(part):
                        if number <= banner_rows or not cells:
                            continue
                        if not header:
                            header = {column: text.strip() for column, text in cells.items() if text.strip()}
                            continue
                        filled: dict[str, str] = {}
                        for column, text in cells.items():
                            if column in header:
                                filled.setdefault(header[column], text)
                        rows.append((file.as_py(), title, place, number, [*filled.items()]))
                        if len(rows) == ROWS_AT_ONCE:
                            yield batch(rows)
                            rows = []
                if rows:
                    yield batch(rows)

    books = files.where(F.col("file_name").rlike(r"(?i)\.xlsx$") & ~F.col("file_name").rlike(r"(^|/)~\$"))
    return books.select("file_name", "content").mapInArrow(
        read, "file_name string, sheet string, position int, row int, cells map<string,string>")


def cell(header: str) -> Column:
    """The first filled cell whose header matches the pattern ``header`` as a whole."""
    return F.get(F.map_values(F.map_filter("cells", lambda name, _: name.rlike(f"^(?:{header})$"))), F.lit(0))
