"""Helpers for writing and reading small .xlsx files in tests."""

import html
import io
import re
import zipfile
from collections import defaultdict
from string import ascii_uppercase
from xml.sax.saxutils import escape

HEADER = "InvoiceNo StockCode Description Quantity InvoiceDate UnitPrice CustomerID Country".split()

_MAIN_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_COLUMN_LETTERS = [
    prefix + letter for prefix in ("", "A") for letter in ascii_uppercase
]


class RawCell(str):
    """Raw XML for a cell's attributes and content, written without escaping."""


def workbook(
    rows: list[list], shared_strings: bool = True, from_1904: bool = False
) -> bytes:
    """Build an .xlsx file with ``rows`` on its first sheet.

    An empty second sheet is stored as ``sheet1.xml``, the name normally used for the first.
    """
    string_indexes: dict[str, int] = {}

    def render_cell(address: str, value) -> str:
        if value is None:
            return ""
        if isinstance(value, RawCell):
            return f'<c r="{address}" {value}</c>'
        if not isinstance(value, str):
            return f'<c r="{address}"><v>{value!r}</v></c>'
        if shared_strings:
            return f'<c r="{address}" t="s"><v>{string_indexes.setdefault(value, len(string_indexes))}</v></c>'
        return f'<c r="{address}" t="inlineStr"><is><t>{escape(value)}</t></is></c>'

    rows_xml = ""
    for row_num, values in enumerate(rows, start=1):
        cells_xml = "".join(
            render_cell(f"{column}{row_num}", value)
            for column, value in zip(_COLUMN_LETTERS, values)
        )
        rows_xml += f'<row r="{row_num}">{cells_xml}</row>' if values else ""
    strings_xml = "".join(f"<si><t>{escape(text)}</t></si>" for text in string_indexes)
    parts = {
        "xl/workbook.xml": f'<workbook {_MAIN_XMLNS} xmlns:r="{_RELATIONSHIPS_NS}">'
        f'<workbookPr date1904="{from_1904:d}"/><sheets>'
        '<sheet name="Lines" sheetId="7" r:id="b"/><sheet name="Notes" sheetId="1" r:id="a"/>'
        "</sheets></workbook>",
        "xl/_rels/workbook.xml.rels": "<Relationships>"
        f'<Relationship Id="a" Type="{_RELATIONSHIPS_NS}/worksheet" Target="worksheets/sheet1.xml"/>'
        f'<Relationship Id="b" Type="{_RELATIONSHIPS_NS}/worksheet" Target="/xl/worksheets/sheet2.xml"/>'
        f'<Relationship Id="c" Type="{_RELATIONSHIPS_NS}/sharedStrings" Target="sharedStrings.xml"/>'
        "</Relationships>",
        "xl/worksheets/sheet1.xml": f"<worksheet {_MAIN_XMLNS}><sheetData/></worksheet>",
        "xl/worksheets/sheet2.xml": f"<worksheet {_MAIN_XMLNS}><sheetData>{rows_xml}</sheetData></worksheet>",
        "xl/sharedStrings.xml": f"<sst {_MAIN_XMLNS}>{strings_xml}</sst>",
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, text in parts.items():
            archive.writestr(zipfile.ZipInfo(name), text, zipfile.ZIP_DEFLATED)
    return buffer.getvalue()


def reference_read_workbook(content: bytes) -> dict[int, dict[str, str | float]]:
    """Parse a simple workbook independently of the production reader.

    Return a mapping from row number to that row's values, keyed by lowercase header.
    """
    if not zipfile.is_zipfile(io.BytesIO(content)):
        return {}
    archive = zipfile.ZipFile(io.BytesIO(content))
    parts = {name: archive.read(name).decode() for name in archive.namelist()}
    rel_id = re.search(r'<sheet [^>]*r:id="(\w+)"', parts["xl/workbook.xml"])[1]
    sheet_path = re.search(
        f'Id="{rel_id}"[^>]*Target="([^"]+)"', parts["xl/_rels/workbook.xml.rels"]
    )[1]

    def extract_text(markup: str) -> str:
        return html.unescape(re.sub("<[^>]+>", "", markup))

    shared_strings = re.findall(
        "<si>(.*?)</si>", parts.get("xl/sharedStrings.xml", ""), re.DOTALL
    )
    cells = re.findall(
        r'<c r="([A-Z]+)(\d+)"([^>]*)>(.*?)</c>', parts[f"xl/{sheet_path}"], re.DOTALL
    )
    headers, rows = {}, defaultdict(dict)
    for column, row_num, attributes, markup in cells:
        value = extract_text(
            shared_strings[int(extract_text(markup))]
            if 't="s"' in attributes
            else markup
        )
        if row_num == "1":
            headers[column] = value.lower()
        else:
            typed_value = value if "t=" in attributes else float(value)
            rows[int(row_num)].setdefault(headers[column], typed_value)
    return rows if set(map(str.lower, HEADER)) <= set(headers.values()) else {}
