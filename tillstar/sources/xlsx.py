"""Parse the first sheet of an ``.xlsx`` file, a format Spark has no data source for.

This module is pickled by value and runs on executors, so it imports nothing from this library.
"""

import io
import math
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator
from decimal import Decimal
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

import pyarrow as pa

TEXT_HEADERS = ("invoiceno", "stockcode", "description", "country")
NUMBER_HEADERS = ("quantity", "invoicedate", "unitprice", "customerid")

DECODED_SCHEMA = pa.schema(
    [
        ("workbook_id", pa.int64()),
        ("file_no", pa.int64()),
        ("problem", pa.string()),
        ("sheet_row", pa.int32()),
        *((name, pa.string()) for name in TEXT_HEADERS),
        *((name, pa.float64()) for name in NUMBER_HEADERS),
    ]
)

# Exceptions that zipfile, the XML parser and the number parsers raise on a corrupt file.
_CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    ArithmeticError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)

# OOXML escapes for control characters, and for an underscore that would otherwise start an escape.
_ESCAPE = re.compile(r"_x(00[01][0-9A-Fa-f]|005[Ff])_")

# Serial dates count days from 1899-12-30, or from 1904-01-01 in the 1904 date system.
_DAYS_TO_1904 = 1462

Cell = str | Decimal


class MissingColumnsError(ValueError):
    """Raised when the header row is missing required invoice columns."""


def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Decode each file into its rows, or into a single row with the error in ``problem``."""
    for batch in batches:
        for index in range(batch.num_rows):
            [file] = batch.slice(index, 1).to_pylist()
            content = file.pop("file_bytes")
            try:
                decoded = _to_batch([file | row for row in read_invoice_rows(content)])
            except MissingColumnsError as error:
                decoded = _to_batch([file | {"problem": f"missing columns: {error}"}])
            except _CORRUPT_FILE_ERRORS as error:
                decoded = _to_batch([file | {"problem": f"unreadable: {error!r}"}])
            yield decoded


def read_invoice_rows(content: bytes) -> Iterator[dict]:
    """Yield the data rows that have a value in at least one invoice column."""
    archive = zipfile.ZipFile(io.BytesIO(content))
    workbook = ElementTree.fromstring(archive.read("xl/workbook.xml"))
    uses_1904 = any(
        p.get("date1904") in ("1", "true") for p in workbook.iterfind("{*}workbookPr")
    )
    rows = _read_first_sheet(archive, workbook)
    row_number, header = next(rows, (0, {}))
    columns: dict[str, int] = {}
    for column, title in sorted(header.items() if row_number == 1 else ()):
        if str(title).lower() in TEXT_HEADERS + NUMBER_HEADERS:
            columns.setdefault(title.lower(), column)
    if missing := [
        name for name in TEXT_HEADERS + NUMBER_HEADERS if name not in columns
    ]:
        raise MissingColumnsError(", ".join(missing))

    for row_number, cells in rows:
        values = {
            name: (
                _as_text(cells[column])
                if name in TEXT_HEADERS
                else _as_number(cells[column])
            )
            for name, column in columns.items()
            if column in cells
        }
        if uses_1904 and values.get("invoicedate") is not None:
            values["invoicedate"] += _DAYS_TO_1904
        if values:
            yield {"sheet_row": row_number, **values}


def _to_batch(rows: list[dict]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(rows, schema=DECODED_SCHEMA)


def _as_text(cell: Cell) -> str:
    if isinstance(cell, str):
        return cell
    return (
        str(int(cell))
        if math.isfinite(cell) and cell == int(cell)
        else str(float(cell))
    )


def _as_number(cell: Cell) -> float | None:
    return None if isinstance(cell, str) else float(cell)


def _read_first_sheet(
    archive: zipfile.ZipFile, workbook: Element
) -> Iterator[tuple[int, dict[int, Cell]]]:
    """Stream the row numbers and cells of the first sheet by tab order, regardless of file name."""
    relationships = ElementTree.fromstring(archive.read("xl/_rels/workbook.xml.rels"))
    paths = {}
    for rel in relationships:
        path = posixpath.normpath(posixpath.join("/xl", rel.attrib["Target"])).lstrip(
            "/"
        )
        paths[rel.attrib["Id"]] = paths[posixpath.basename(rel.attrib["Type"])] = path
    sheet = workbook.findall("{*}sheets/{*}sheet")[0]
    [rel_id] = (value for name, value in sheet.attrib.items() if name.endswith("}id"))

    shared_strings = []
    if paths.get("sharedStrings") in archive.namelist():
        shared_strings = [
            _extract_text(entry)
            for entry in _iter_elements(archive, paths["sharedStrings"], "si")
        ]
    row_number = 0
    for row in _iter_elements(archive, paths[rel_id], "row"):
        row_number = int(row.get("r", row_number + 1))
        cells, column = {}, 0
        for cell in row:
            column = _column_number(cell.get("r", "")) or column + 1
            if (value := _value(cell, shared_strings)) is not None:
                cells[column] = value
        yield row_number, cells


def _iter_elements(archive: zipfile.ZipFile, path: str, tag: str) -> Iterator[Element]:
    suffix = "}" + tag
    with archive.open(path) as part:
        for _, element in ElementTree.iterparse(part):
            if element.tag.endswith(suffix):
                yield element
                element.clear()


def _column_number(cell_ref: str) -> int:
    number = 0
    for letter in cell_ref.rstrip("0123456789"):
        number = number * 26 + ord(letter) - ord("A") + 1
    return number


def _value(cell: Element, shared_strings: list[str]) -> Cell | None:
    cell_type = cell.get("t", "n")
    for child in cell:
        if child.tag.endswith("}is"):
            return _extract_text(child)
        if child.tag.endswith("}v"):
            if cell_type not in ("n", "s"):
                return child.text or ""
            if child.text:
                return (
                    Decimal(child.text)
                    if cell_type == "n"
                    else shared_strings[int(child.text)]
                )
    return None


def _extract_text(string: Element) -> str:
    """Concatenate and unescape a string's rich text runs, skipping phonetic hints."""
    nodes = (
        node for run in string if not run.tag.endswith("}rPh") for node in run.iter()
    )
    text = "".join(node.text or "" for node in nodes if node.tag.endswith("}t"))
    return _ESCAPE.sub(lambda match: chr(int(match[1], 16)), text)
