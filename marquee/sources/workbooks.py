"""Spreadsheet workbooks (.xlsx) as a Spark source and sink.

Spark has no workbook format, so both directions run inside tasks:

* ``write_workbooks`` shuffles rows by a split key, sorts each partition by it, and streams
  every group into its own workbook through ``mapInPandas``; a writer holds one Arrow batch
  at a time, never a whole group. It returns a manifest of the files and row counts.
* ``read_workbooks`` lists a folder with the ``binaryFile`` source and decodes each file in
  the task that reads it, typing cells by a declared schema. A workbook is not splittable,
  so parallelism comes from many files.

Only the subset needed for report files is handled: tables with the header in row one, inline
and shared strings, numbers, booleans, cached formula values, sparse (blank) cells, and
date serials. Files go through ``pyarrow.fs``, so local paths, HDFS and object stores work.
"""

from __future__ import annotations

import datetime as dt
import functools
import hashlib
import io
import re
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree as ET
from xml.sax.saxutils import escape

import numpy as np
import pandas as pd
from pyarrow import fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from marquee.session import ship_package

# Day zero of the workbook date system (serial 0), as spreadsheet programs count it.
EPOCH = dt.datetime(1899, 12, 30)
MAIN_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PKG_REL_NS = "http://schemas.openxmlformats.org/package/2006/relationships"
_NS = {"m": MAIN_NS}
CELL, VALUE, TEXT = (f"{{{MAIN_NS}}}{tag}" for tag in ("c", "v", "t"))
# Cell types other than numbers, as ``_convert`` tells them apart.
KINDS = {"s": "s", "str": "s", "e": "s", "b": "b"}

# Built-in number formats that display dates or times.
DATE_FORMATS = set(range(14, 23)) | set(range(45, 48))

# Rows that a sheet holds at most, its header included.
MAX_SHEET_ROWS = 1_048_576

# Rows that are compressed in one go.
ROWS_AT_ONCE = 200

_XML = '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'
_PART = "application/vnd.openxmlformats-officedocument.spreadsheetml"
_ROOT_RELS = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'
    f'<Relationships xmlns="{PKG_REL_NS}">'
    '<Relationship Id="rId1" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/officeDocument" Target="xl/workbook.xml"/>'
    "</Relationships>"
)
# Cell styles: 0 general, 1 date and time (format 22), 2 date only (format 14).
_STYLES = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'
    f'<styleSheet xmlns="{MAIN_NS}">'
    '<fonts count="1"><font><sz val="11"/><name val="Calibri"/></font></fonts>'
    '<fills count="1"><fill><patternFill patternType="none"/></fill></fills>'
    '<borders count="1"><border/></borders>'
    '<cellStyleXfs count="1"><xf numFmtId="0" fontId="0" fillId="0" borderId="0"/></cellStyleXfs>'
    '<cellXfs count="3"><xf numFmtId="0" fontId="0" fillId="0" borderId="0" xfId="0"/>'
    '<xf numFmtId="22" fontId="0" fillId="0" borderId="0" xfId="0" applyNumberFormat="1"/>'
    '<xf numFmtId="14" fontId="0" fillId="0" borderId="0" xfId="0" applyNumberFormat="1"/>'
    "</cellXfs></styleSheet>"
)
# Header row of a storefront (Apple) sales report and the feed column each header fills.
APPLE_REPORT_HEADERS = [
    ("vendor_identifier", "Vendor Identifier"),
    ("units", "Units"),
    ("customer_price", "Customer Price"),
    ("royalty_price", "Royalty Price"),
    ("download_date", "Download Date (PST)"),
    ("customer_currency", "Customer Currency"),
    ("country_code", "Country Code"),
    ("product_type_identifier", "Product Type Identifier"),
    ("asset_content_flavor", "Asset/Content Flavor"),
    ("provider", "Provider"),
]

# Characters XML can't carry or would change (a carriage return), and text that looks like an
# escape. Workbooks write them as _xHHHH_.
_ESCAPED = re.compile("_(?=x[0-9A-Fa-f]{4}_)|[\r\x00-\x08\x0b\x0c\x0e-\x1f￾￿]")


_ESCAPE = re.compile("_x([0-9A-Fa-f]{4})_")


def _escaped(text: str) -> str:
    return escape(_ESCAPED.sub(lambda found: f"_x{ord(found[0]):04X}_", text))


def _plain(text: str) -> str:
    return _ESCAPE.sub(lambda found: chr(int(found[1], 16)), text) if "_x" in text else text


def _column_letters(index: int) -> str:
    letters = ""
    index += 1
    while index:
        index, rem = divmod(index - 1, 26)
        letters = chr(65 + rem) + letters
    return letters


@functools.cache
def _column_of(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch.upper()) - 64)
    return n - 1


def _serials(moments: pd.Series) -> list[float]:
    """Day numbers of a column of dates with times."""
    micros = (moments.to_numpy("datetime64[us]") - np.datetime64(EPOCH, "us")).astype("int64")
    days, rest = np.divmod(micros, 86_400_000_000)
    return (days + rest / 86_400e6).tolist()


def _content(value) -> str:
    """A cell as it is written after its place in the sheet; nothing for a blank."""
    if value is None or value is pd.NaT or (isinstance(value, float) and value != value):
        return ""
    if isinstance(value, bool):
        return f' t="b"><v>{int(value)}</v></c>'
    if isinstance(value, (int, float)):
        return f"><v>{value!r}</v></c>"
    if isinstance(value, dt.datetime):
        return f' s="1"><v>{_serials(pd.Series([value.replace(tzinfo=None)]))[0]!r}</v></c>'
    if isinstance(value, dt.date):
        return f' s="2"><v>{(dt.datetime(value.year, value.month, value.day) - EPOCH).days}</v></c>'
    return f' t="inlineStr"><is><t xml:space="preserve">{_escaped(str(value))}</t></is></c>'


def _contents(column: pd.Series) -> list[str]:
    """``_content`` of a whole column. Texts mostly recur, so each is escaped once."""
    if column.dtype.kind == "M" and getattr(column.dtype, "tz", None) is None:
        serials = zip(_serials(column), column.isna())
        return ["" if blank else f' s="1"><v>{serial!r}</v></c>' for serial, blank in serials]
    values = column.tolist()
    texts = {value: _content(value) for value in {value for value in values if isinstance(value, str)}}
    return [texts[value] if isinstance(value, str) else _content(value) for value in values]


class WorkbookWriter:
    """Streams rows into a workbook written to ``path``.

    Rows that no longer fit the sheet go on in further ones, named ``<sheet> (2)`` and so on, each
    with the header in row one.
    """

    def __init__(self, path: str, headers: list[str], sheet: str = "Sheet1", max_rows: int = MAX_SHEET_ROWS):
        filesystem, target = pafs.FileSystem.from_uri(path)
        parent = target.rsplit("/", 1)[0]
        if parent:
            filesystem.create_dir(parent, recursive=True)
        self._out = filesystem.open_output_stream(target)
        self._zip = zipfile.ZipFile(self._out, "w", zipfile.ZIP_DEFLATED, compresslevel=1)
        self._headers, self._name, self._max_rows = headers, sheet, max_rows
        self._letters = [_column_letters(i) for i in range(len(headers))]
        self._sheets = self.rows = 0
        self._open_sheet()

    def _open_sheet(self) -> None:
        self._sheets += 1
        self._sheet = self._zip.open(f"xl/worksheets/sheet{self._sheets}.xml", "w", force_zip64=True)
        self._put(f'{_XML}<worksheet xmlns="{MAIN_NS}"><sheetData>')
        self._line, self._waiting = 0, []
        self._row([_content(header) for header in self._headers])

    def _close_sheet(self) -> None:
        self._put("".join(self._waiting) + "</sheetData></worksheet>")
        self._sheet.close()

    def _put(self, text: str) -> None:
        self._sheet.write(text.encode("utf-8"))

    def _row(self, contents) -> None:
        self._line += 1
        line = self._line
        cells = "".join([f'<c r="{col}{line}"{content}' for col, content in zip(self._letters, contents) if content])
        self._waiting.append(f'<row r="{line}">{cells}</row>')
        if len(self._waiting) >= ROWS_AT_ONCE:
            self._put("".join(self._waiting))
            self._waiting = []

    def append(self, contents) -> None:
        """Add a row, given as the ``_content`` of its cells."""
        if self._line >= self._max_rows:
            self._close_sheet()
            self._open_sheet()
        self._row(contents)
        self.rows += 1

    def close(self) -> int:
        """Finish the file; returns the number of data rows written."""
        self._close_sheet()
        numbers = range(1, self._sheets + 1)
        types = "".join(f'<Override PartName="/xl/worksheets/sheet{n}.xml" ContentType="{_PART}.worksheet+xml"/>' for n in numbers)
        links = "".join(f'<Relationship Id="rId{n}" Type="{REL_NS}/worksheet" Target="worksheets/sheet{n}.xml"/>' for n in numbers)
        sheets = "".join(f'<sheet name="{escape(_sheet_name(self._name, n))}" sheetId="{n}" r:id="rId{n}"/>' for n in numbers)
        parts = {
            "[Content_Types].xml": '<Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types">'
            '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
            '<Default Extension="xml" ContentType="application/xml"/>'
            f'<Override PartName="/xl/workbook.xml" ContentType="{_PART}.sheet.main+xml"/>{types}'
            f'<Override PartName="/xl/styles.xml" ContentType="{_PART}.styles+xml"/></Types>',
            "xl/_rels/workbook.xml.rels": f'<Relationships xmlns="{PKG_REL_NS}">{links}'
            f'<Relationship Id="rId{self._sheets + 1}" Type="{REL_NS}/styles" Target="styles.xml"/></Relationships>',
            "xl/workbook.xml": f'<workbook xmlns="{MAIN_NS}" xmlns:r="{REL_NS}"><sheets>{sheets}</sheets></workbook>',
        }
        for name, text in parts.items():
            self._zip.writestr(name, _XML + text)
        self._zip.writestr("_rels/.rels", _ROOT_RELS)
        self._zip.writestr("xl/styles.xml", _STYLES)
        self._zip.close()
        self._out.close()
        return self.rows


def _sheet_name(name: str, number: int) -> str:
    return name if number == 1 else f"{name} ({number})"


def safe_file_name(key: str | None) -> str:
    """A file name that is distinct per key and readable: a slug plus a short digest."""
    text = "" if key is None else str(key)
    slug = re.sub(r"[^A-Za-z0-9._-]+", "_", text).strip("._")[:60] or "blank"
    digest = hashlib.sha1(("\x00" if key is None else "\x01" + text).encode("utf-8")).hexdigest()
    return f"{slug}-{digest[:12]}.xlsx"


def write_workbooks(
    df: DataFrame,
    root: str,
    split_by: str,
    columns: list[tuple[str, str]],
    name_of: str = "hashed",
    order_by: list[str] | None = None,
    max_rows: int = MAX_SHEET_ROWS,
) -> DataFrame:
    """Write one workbook per distinct ``split_by`` value under ``root``.

    ``columns`` lists (column, header) pairs in sheet order. With ``name_of="hashed"`` the
    file is named from the key by ``safe_file_name``; with ``name_of="key"`` the key itself
    is the relative path of the file (for keys that already are file names). Rows of a
    group are written in ``order_by`` order, on further sheets beyond ``max_rows``. Returns (key, file, rows) per workbook.
    """
    ship_package(df.sparkSession)
    root = root.rstrip("/")
    names = [c for c, _ in columns]
    headers = [h for _, h in columns]
    ordered = df.select(F.col(split_by).alias("_key"), *names).repartition("_key")
    ordered = ordered.sortWithinPartitions("_key", *(order_by or []))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, writer, done = object(), None, []
        for pdf in batches:
            keys = pdf["_key"].tolist()
            for key, row in zip(keys, zip(*[_contents(pdf[name]) for name in names])):
                if key != current:
                    if writer is not None:
                        done.append((current, file_name, writer.close()))
                    file_name = str(key) if name_of == "key" else safe_file_name(key)
                    writer = WorkbookWriter(f"{root}/{file_name}", headers, max_rows=max_rows)
                    current = key
                writer.append(row)
        if writer is not None:
            done.append((current, file_name, writer.close()))
        if done:
            yield pd.DataFrame(done, columns=["key", "file", "rows"])

    key_type = dict(df.dtypes)[split_by]
    return ordered.mapInPandas(write, f"key {key_type}, file string, rows bigint")


def _shared_strings(book: zipfile.ZipFile) -> list[str]:
    try:
        data = book.read("xl/sharedStrings.xml")
    except KeyError:
        return []
    out = []
    for si in ET.fromstring(data).iterfind("m:si", _NS):
        out.append(_plain("".join(t.text or "" for t in si.iter(f"{{{MAIN_NS}}}t"))))
    return out


def _sheet_paths(book: zipfile.ZipFile) -> dict[str, str]:
    """Name and path of every sheet, in workbook order."""
    targets = {rel.get("Id"): rel.get("Target").lstrip("/") for rel in ET.fromstring(book.read("xl/_rels/workbook.xml.rels"))}
    sheets = ET.fromstring(book.read("xl/workbook.xml")).iterfind("m:sheets/m:sheet", _NS)
    paths = {sheet.get("name"): targets[sheet.get(f"{{{REL_NS}}}id")] for sheet in sheets}
    return {name: path if path.startswith("xl/") else f"xl/{path}" for name, path in paths.items()}


def _date_styles(book: zipfile.ZipFile) -> set[int]:
    try:
        styles = ET.fromstring(book.read("xl/styles.xml"))
    except KeyError:
        return set()
    custom = {}
    for fmt in styles.iterfind("m:numFmts/m:numFmt", _NS):
        code = (fmt.get("formatCode") or "").lower()
        custom[int(fmt.get("numFmtId"))] = any(ch in code for ch in "dmyhs")
    out = set()
    xfs = styles.find("m:cellXfs", _NS)
    for i, xf in enumerate(xfs if xfs is not None else []):
        fid = int(xf.get("numFmtId", "0"))
        if fid in DATE_FORMATS or custom.get(fid, False):
            out.add(i)
    return out


def _from_serial(value: float) -> dt.datetime:
    micros = round(value * 86_400e6)
    return EPOCH + dt.timedelta(microseconds=micros)


def _convert(raw, kind: str, dtype):
    """Type one cell by the declared column type; ``kind`` is 'n', 's' or 'b'."""
    if raw is None:
        return None
    if isinstance(dtype, StringType):
        if kind == "n":
            number = float(raw)
            return str(int(number)) if number.is_integer() else repr(number)
        if kind == "b":
            return "TRUE" if raw in ("1", "true") else "FALSE"
        return raw
    if isinstance(dtype, (DoubleType,)):
        return float(raw)
    if isinstance(dtype, (LongType, IntegerType)):
        return int(float(raw))
    if isinstance(dtype, BooleanType):
        return raw in ("1", "true", "TRUE")
    if isinstance(dtype, (TimestampNTZType, TimestampType)):
        if kind == "n":
            return _from_serial(float(raw))
        return dt.datetime.fromisoformat(raw)
    if isinstance(dtype, DateType):
        if kind == "n":
            return _from_serial(float(raw)).date()
        return dt.date.fromisoformat(raw[:10])
    return raw


def parse_workbook(
    data: bytes,
    schema: StructType,
    headers: dict[str, str],
    sheet: str | None = None,
    strict: bool = False,
    max_rows: int = MAX_SHEET_ROWS,
) -> list[list]:
    """Rows of a sheet (the first unless named), typed by ``schema``.

    ``headers`` maps header to field. A full sheet goes on in ``<sheet> (2)`` and so on, if the
    workbook has it. A named sheet that is missing raises, and with ``strict`` so does a missing header.
    """
    book = zipfile.ZipFile(io.BytesIO(data))
    strings, paths = _shared_strings(book), _sheet_paths(book)
    name = next(iter(paths)) if sheet is None else sheet
    if name not in paths:
        raise ValueError(f"the workbook has no sheet {name!r}")
    out, number, full = [], 1, True
    while full and _sheet_name(name, number) in paths:
        rows, lines = _sheet_rows(book, paths[_sheet_name(name, number)], strings, schema, headers, strict)
        out += rows
        number, full = number + 1, lines >= max_rows
    return out


def _sheet_rows(
    book: zipfile.ZipFile, path: str, strings: list[str], schema: StructType, headers: dict[str, str], strict: bool
) -> tuple[list[list], int]:
    """Typed data rows of one sheet, and how many rows it has with its header."""
    places = {field.name: (at, field.dataType, isinstance(field.dataType, StringType)) for at, field in enumerate(schema.fields)}
    position: dict[int, tuple] | None = None
    out, lines = [], 0
    with book.open(path) as sheet:
        for element in _elements(sheet):
            lines += 1
            cells = dict(_cells(element, strings))
            if position is None:
                position = {col: places[headers[text]] for col, (text, _) in cells.items() if text is not None and text in headers}
                found = {at for at, _, _ in position.values()}
                absent = [text for text, field in headers.items() if places[field][0] not in found]
                if strict and absent:
                    raise ValueError(f"the sheet has no column {', '.join(absent)}")
                continue
            row = [None] * len(places)
            for col, (at, dtype, is_text) in position.items():
                if col in cells:
                    raw, kind = cells[col]
                    row[at] = raw if is_text and kind == "s" else _convert(raw, kind, dtype)
            out.append(row)
    return out, lines


def _elements(sheet) -> Iterator[ET.Element]:
    """The row elements of a sheet, of which only a piece is in memory at a time."""
    builder = ET.TreeBuilder()
    top = builder.start("top", {})  # the parser hangs the sheet's elements below this one
    parser, rows = ET.XMLParser(target=builder), None
    while piece := sheet.read(1 << 18):
        parser.feed(piece)
        if rows is None:
            rows = top.find(f"*/{{{MAIN_NS}}}sheetData")
        if rows is not None:
            done = rows[:-1]  # the last one may go on in the next piece
            del rows[:-1]
            yield from done
    parser.close()
    yield from rows if rows is not None else ()


def _cells(row: ET.Element, strings: list[str]) -> Iterator[tuple[int, tuple[str | None, str]]]:
    """Column, raw value and kind (see ``_convert``) of each cell."""
    for cell in row:
        if cell.tag != CELL:
            continue
        column, kind = _column_of(cell.get("r", "A").rstrip("0123456789")), cell.get("t", "n")
        if kind == "inlineStr":
            yield column, (_plain("".join([text.text or "" for text in cell.iter(TEXT)])), "s")
            continue
        raw = next((value.text for value in cell if value.tag == VALUE), None)
        if kind == "s" and raw is not None:
            raw = strings[int(raw)]
        yield column, (raw, KINDS.get(kind, "n"))


def read_workbooks(
    spark: SparkSession,
    root: str,
    schema: StructType,
    headers: dict[str, str],
    sheet: str | None = None,
    strict: bool = False,
    max_rows: int = MAX_SHEET_ROWS,
) -> DataFrame:
    """Read every ``.xlsx`` under ``root`` (recursively) into ``schema`` columns.

    ``headers`` maps each header text to a field of ``schema``. Adds ``source_file`` (the
    file's path relative to ``root``) and ``row_seq`` (1-based data row in its sheet,
    counted on through further sheets). ``sheet`` names the sheet to read, by default the first; see
    ``parse_workbook`` for ``strict`` and ``max_rows``.
    """
    ship_package(spark)
    root_path = re.sub(r"^[a-zA-Z][a-zA-Z0-9+.-]*:/+", "/", root.rstrip("/"))
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.xlsx")
        .load(root)
        .select("path", "content")
    )
    out_schema = StructType(
        [*schema.fields, StructField("source_file", StringType()), StructField("row_seq", LongType())]
    )
    names = [f.name for f in out_schema.fields]

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for path, content in zip(pdf["path"], pdf["content"]):
                local = re.sub(r"^[a-zA-Z][a-zA-Z0-9+.-]*:/+", "/", path)
                rel = local.split(root_path, 1)[-1].lstrip("/")
                rows = parse_workbook(bytes(content), schema, headers, sheet, strict, max_rows)
                frame = pd.DataFrame(rows, columns=[f.name for f in schema.fields])
                frame["source_file"] = rel
                frame["row_seq"] = range(1, len(rows) + 1)
                yield frame[names]

    return files.mapInPandas(parse, out_schema)


def read_apple_reports(spark: SparkSession, root: str) -> DataFrame:
    """Read a folder of Apple sales report workbooks into the feed's ten columns.

    Adds ``source_file`` and ``row_seq``; columns are typed as in the Apple feed.
    """
    from marquee.schemas import APPLE_FEED

    wanted = [name for name, _ in APPLE_REPORT_HEADERS]
    schema = StructType([f for f in APPLE_FEED.fields if f.name in wanted])
    headers = {header: name for name, header in APPLE_REPORT_HEADERS}
    return read_workbooks(spark, root, schema, headers)
