"""Readers for the transaction files: CSV feeds and workbooks.

Both return DataFrames of text cells with the file's header names, ready for
``operators.landing.land_text_table``. Nothing is inferred: every cell stays text
until landing converts it under the warehouse's rules.
"""

from __future__ import annotations

import datetime as dt
import io
import re
import zipfile
import xml.etree.ElementTree as ET
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType


def read_csv_feed(spark: SparkSession, path: str | list[str], null_value: str = "") -> DataFrame:
    """Read headed CSV files as text cells, binding columns by header name.

    The header is read from the files and every column is a string; an empty field
    becomes NULL (``null_value``). Many files or one large file are read in
    parallel splits; FAILFAST makes a malformed line fail the read. Every file must
    carry the same header: Spark would bind a differently ordered file by position,
    so ``enforceSchema=False`` turns such a file into an error instead.
    """
    return (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("enforceSchema", False)
        .option("mode", "FAILFAST")
        .option("nullValue", null_value)
        .option("multiLine", False)
        .csv(path)
    )


_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main"}
_REL_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
_CELL_REF = re.compile(r"([A-Z]+)(\d+)")


def _column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _first_sheet_path(zf: zipfile.ZipFile) -> str:
    wb = ET.fromstring(zf.read("xl/workbook.xml"))
    sheet = wb.find("m:sheets/m:sheet", _NS)
    rid = sheet.get(f"{{{_REL_NS}}}id") if sheet is not None else None
    if rid and "xl/_rels/workbook.xml.rels" in zf.namelist():
        rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
        for rel in rels:
            if rel.get("Id") == rid:
                target = rel.get("Target").lstrip("/")
                return target if target.startswith("xl/") else f"xl/{target}"
    return "xl/worksheets/sheet1.xml"


def _number_text(v: str) -> str:
    """Whole numbers stored as floats (``1.0``) become digits; others stay as stored."""
    try:
        f = float(v)
    except ValueError:
        return v
    if f.is_integer() and "e" not in v.lower():
        return str(int(f))
    return v


# Built-in number formats that display dates or times (ECMA-376 part 1, 18.8.30).
_BUILTIN_DATE_FORMATS = {14, 15, 16, 17, 18, 19, 20, 21, 22, 45, 46, 47}
_EPOCH_1900 = dt.datetime(1899, 12, 30)
_EPOCH_1904 = dt.datetime(1904, 1, 1)


def _date_styles(zf: zipfile.ZipFile) -> set[int]:
    """Indexes of cell styles whose number format shows a date or time."""
    if "xl/styles.xml" not in zf.namelist():
        return set()
    styles = ET.fromstring(zf.read("xl/styles.xml"))
    custom = {}
    for nf in styles.iterfind("m:numFmts/m:numFmt", _NS):
        code = re.sub(r'"[^"]*"|\[[^\]]*\]', "", nf.get("formatCode", "")).lower()
        custom[int(nf.get("numFmtId"))] = bool(re.search(r"[dmyhs]", code))
    out = set()
    for i, xf in enumerate(styles.iterfind("m:cellXfs/m:xf", _NS)):
        fmt = int(xf.get("numFmtId", "0"))
        if fmt in _BUILTIN_DATE_FORMATS or custom.get(fmt, False):
            out.add(i)
    return out


def _uses_1904(zf: zipfile.ZipFile) -> bool:
    pr = ET.fromstring(zf.read("xl/workbook.xml")).find("m:workbookPr", _NS)
    return pr is not None and pr.get("date1904") in ("1", "true")


def _serial_text(v: str, epoch: dt.datetime) -> str:
    """A date serial number as 'yyyy-MM-dd HH:mm:ss', rounded to the second."""
    moment = epoch + dt.timedelta(days=float(v))
    return (moment + dt.timedelta(microseconds=500_000)).replace(microsecond=0) \
        .strftime("%Y-%m-%d %H:%M:%S")


def workbook_rows(content: bytes) -> list[list[str | None]]:
    """Decode the first sheet of an .xlsx workbook into rows of text cells.

    Shared and inline strings are resolved, skipped cells are NULL, whole numbers
    stored as floats become digits, and numbers in a date-formatted cell become
    'yyyy-MM-dd HH:mm:ss' text in the workbook's own date system (1900 or 1904).
    """
    with zipfile.ZipFile(io.BytesIO(content)) as zf:
        shared: list[str] = []
        if "xl/sharedStrings.xml" in zf.namelist():
            sst = ET.fromstring(zf.read("xl/sharedStrings.xml"))
            for si in sst.findall("m:si", _NS):
                shared.append("".join(t.text or "" for t in si.iter(f"{{{_NS['m']}}}t")))
        sheet = ET.fromstring(zf.read(_first_sheet_path(zf)))
        date_styles = _date_styles(zf)
        epoch = _EPOCH_1904 if _uses_1904(zf) else _EPOCH_1900
    rows: list[list[str | None]] = []
    for row in sheet.iterfind("m:sheetData/m:row", _NS):
        cells: dict[int, str | None] = {}
        for c in row.iterfind("m:c", _NS):
            ref = c.get("r")
            idx = _column_index(_CELL_REF.match(ref).group(1)) if ref else len(cells)
            kind = c.get("t")
            if kind == "inlineStr":
                value = "".join(t.text or "" for t in c.iter(f"{{{_NS['m']}}}t"))
            else:
                v = c.find("m:v", _NS)
                if v is None or v.text is None:
                    value = None
                elif kind == "s":
                    value = shared[int(v.text)]
                elif kind in ("str", "b", "e"):
                    value = v.text
                elif int(c.get("s", "0")) in date_styles:
                    value = _serial_text(v.text, epoch)
                else:
                    value = _number_text(v.text)
            cells[idx] = value
        width = max(cells) + 1 if cells else 0
        rows.append([cells.get(i) for i in range(width)])
    return rows


def read_workbook_feed(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read the first sheet of every .xlsx workbook under ``path`` as text cells.

    Workbooks are listed with the ``binaryFile`` source and decoded on executors by
    ``mapInPandas``, one workbook per task, so many workbooks load in parallel.
    The first row of each sheet is its header; cells bind to ``columns`` by header
    name, and a header naming a column outside ``columns`` fails the read. A
    missing cell is NULL.
    """
    wanted = list(columns)
    out_schema = StructType([StructField(c, StringType(), True) for c in wanted])

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for content in batch["content"]:
                rows = workbook_rows(bytes(content))
                if not rows:
                    continue
                header = [h.strip() if isinstance(h, str) else h for h in rows[0]]
                unknown = [h for h in header if h is not None and h not in wanted]
                if unknown:
                    raise ValueError(f"workbook has unknown columns: {unknown}")
                positions = {h: i for i, h in enumerate(header) if h is not None}
                body = rows[1:]
                data = {
                    c: [r[positions[c]] if c in positions and positions[c] < len(r) else None
                        for r in body]
                    for c in wanted
                }
                yield pd.DataFrame(data, columns=wanted, dtype=object)

    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.xlsx")
        .option("recursiveFileLookup", True)
        .load(path)
        .select("path", "content")
    )
    # Spread workbooks over tasks by path so large ones do not queue behind each other.
    return files.repartition(F.col("path")).select("content").mapInPandas(decode, out_schema)
