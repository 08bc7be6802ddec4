"""Tests for workbook ingestion, from raw bytes to the star schema. Corrupt files are synthetic."""

import random
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from tests import samples
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.spreadsheets import HEADER, RawCell, reference_read_workbook, workbook
from tillstar.plans.full_load import load_workbooks, workbooks_to_warehouse
from tillstar.sources import workbooks, xlsx
from tillstar.storage.store import Store
from tillstar.warehouse.schema import DIM_PRODUCT, FACT_SALES, REJECTED_ROWS

COLUMNS = [name.lower() for name in HEADER]
VALID_ROW = ["1001", "100A", "MUG", 2, 40544.5, 2.5, 17850, "France"]


def uploads(spark, *contents):
    return samples.make_df(
        spark, "invoice_workbooks", [{"file_bytes": content} for content in contents]
    )


def ingest(spark, target, *contents):
    store = Store(spark, target)
    return workbooks.stage_uploads(store, uploads(spark, *contents)), store


def test_workbook_round_trip_preserves_rows(strained, small_tables, target):
    table = pq.read_table(f"{small_tables}/invoice_lines.parquet", columns=COLUMNS)
    source_rows = [
        [None if v != v else v for v in row.values()] for row in table.to_pylist()
    ]

    def to_cell_value(value):
        is_datetime = isinstance(value, datetime)
        return (
            (value - datetime(1899, 12, 30)) / timedelta(days=1)
            if is_datetime
            else value
        )

    cells = [[to_cell_value(value) for value in row] for row in source_rows]
    files = [
        workbook([HEADER, *cells[part::5]], shared_strings=part < 3)
        for part in range(5)
    ]
    df, _ = ingest(strained, target, *files)
    assert_same_rows(collect_sorted_rows(df, *COLUMNS), list(map(tuple, source_rows)))


def test_decoded_uploads_match_reference_reader(spark, large_tables):
    def cast_cell(name, value):
        if name in xlsx.TEXT_HEADERS:
            return f"{value:.0f}" if isinstance(value, float) else value
        if not isinstance(value, float):
            return None
        if name == "invoicedate":
            return datetime(1899, 12, 30) + timedelta(seconds=round(value * 86400))
        if name == "quantity":
            return (
                int(value) if value.is_integer() and -(2**31) <= value < 2**31 else None
            )
        return value

    files = pq.read_table(f"{large_tables}/invoice_workbooks.parquet").sort_by(
        "workbook_id"
    )
    first_id_by_content = {
        file["file_bytes"]: file["workbook_id"] for file in reversed(files.to_pylist())
    }
    expected = [
        (workbook_id, sheet_row, *(cast_cell(name, row.get(name)) for name in COLUMNS))
        for content, workbook_id in first_id_by_content.items()
        for sheet_row, row in reference_read_workbook(content).items()
        if row.keys() & COLUMNS
    ]
    assert expected
    assert_same_rows(
        collect_sorted_rows(workbooks.ingest_workbooks(spark, large_tables)), expected
    )


def test_cells_are_cast_to_column_types(spark, target):
    rich_text = RawCell(
        't="inlineStr"><is><r><t>A_x000D_</t></r><r><t>B</t></r><rPh><t>b</t></rPh></is>'
    )
    sheet = [
        HEADER,
        [536365, 12345678901234567890, 1.5, 2.0, 40544.999999, 3, 17850.5, ""],
        [],
        [None] * 8 + ["a note beside the table"],
        [
            1e21,
            " x ",
            rich_text,
            "two",
            "today",
            "free",
            "guest",
            RawCell('t="str"><f>A1</f><v>Y</v>'),
        ],
        ["C1", None, None, 2**31, 1e12, RawCell('t="e"><v>#N/A</v>')],
        [None, None, None, 1.5],
        [RawCell('s="1">')],
    ]
    df, _ = ingest(spark, target, workbook(sheet))
    assert collect_sorted_rows(df, "sheet_row", *COLUMNS) == [
        (
            2,
            "536365",
            "12345678901234567890",
            "1.5",
            2,
            datetime(2011, 1, 2),
            3.0,
            17850.5,
            "",
        ),
        (5, str(10**21), " x ", "A\rB", None, None, None, None, "Y"),
        (6, "C1", *[None] * 7),
        (7, *[None] * 8),
    ]


def test_supports_1904_date_system(spark, target):
    df, _ = ingest(spark, target, workbook([HEADER, VALID_ROW], from_1904=True))
    assert collect_sorted_rows(df, "invoicedate") == [
        (datetime(1904, 1, 1) + timedelta(VALID_ROW[4]),)
    ]


def test_header_matching_ignores_order_and_case_and_uses_first_duplicate(spark, target):
    padding = [None] * 25
    header = [
        "Checked",
        *padding,
        *(name.upper() for name in reversed(HEADER)),
        "country",
    ]
    df, _ = ingest(
        spark,
        target,
        workbook([header, ["yes", *padding, *reversed(VALID_ROW), "Spain"]]),
    )
    assert collect_sorted_rows(df, "invoiceno", "quantity", "country") == [
        ("1001", 2, "France")
    ]


def test_invalid_and_duplicate_files_are_rejected_with_reason(spark, target):
    valid_file = workbook([HEADER, VALID_ROW])
    cases = [
        (valid_file, None),
        (valid_file, "repeats an earlier upload"),
        (valid_file[:-60], "unreadable"),
        (b"", "unreadable"),
        (workbook([HEADER, VALID_ROW, [RawCell("><v>1</unclosed>")]]), "unreadable"),
        (workbook([HEADER, VALID_ROW, [RawCell('t="s"><v>999</v>')]]), "unreadable"),
        (workbook([HEADER[:-1], VALID_ROW]), "missing columns"),
        (workbook([[], HEADER, VALID_ROW]), "missing columns"),
        (workbook([HEADER]), None),
    ]
    df, store = ingest(spark, target, *(content for content, _ in cases))
    assert collect_sorted_rows(df, "workbook_id") == [(1,)]
    upload_log = collect_sorted_rows(
        store.read(workbooks.WORKBOOKS), "workbook_id", "problem"
    )
    assert [error and error.split(":")[0] for _, error in upload_log] == [
        reason for _, reason in cases
    ]


def test_decoding_corrupted_files_does_not_raise():
    rng = random.Random(4)
    valid_file = workbook([HEADER, VALID_ROW])
    corrupted_files = [valid_file[:length] for length in range(0, len(valid_file), 7)]
    for offset in range(len(valid_file)):
        for byte in (0, 14, 255, rng.randrange(256)):
            corrupted_files.append(
                valid_file[:offset] + bytes([byte]) + valid_file[offset + 1 :]
            )
    batch = pa.RecordBatch.from_pydict({"file_bytes": corrupted_files})
    for decoded in xlsx.decode_batches(iter([batch])):
        [row] = decoded.to_pylist()
        assert row["problem"] or row["country"] == "France"


def test_incremental_load_appends_only_new_uploads(spark, target):
    first_file = workbook([HEADER, VALID_ROW, [*VALID_ROW[:7], None]])
    second_file = workbook([HEADER, ["1002", "200", *VALID_ROW[2:]]])
    version = load_workbooks(uploads(spark, first_file), target).version
    assert load_workbooks(uploads(spark, first_file), target).version == version

    store = load_workbooks(uploads(spark, second_file, first_file), target)
    assert collect_sorted_rows(store.read(FACT_SALES), "sale_id", "invoice_no") == [
        (1, "1001"),
        (2, "1002"),
    ]
    products = collect_sorted_rows(store.read(DIM_PRODUCT), "product_key", "stock_code")
    assert products == [(1, "100A"), (2, "200")]
    assert collect_sorted_rows(store.read(REJECTED_ROWS), "reason") == [
        ("missing_country",)
    ]


def test_files_added_to_a_folder_get_new_ids(spark, tmp_path, target):
    store = Store(spark, target)
    folder = tmp_path / "uploads"
    folder.mkdir()
    for name in ("b", "a"):
        (folder / f"{name}.xlsx").write_bytes(
            workbook([HEADER, [name, *VALID_ROW[1:]]])
        )
        workbooks.stage_uploads(store, workbooks.read_new_files(store, str(folder)))
    df = store.read(workbooks.WORKBOOK_ROWS)
    assert collect_sorted_rows(df, "workbook_id", "invoiceno") == [(1, "b"), (2, "a")]
    assert collect_sorted_rows(store.read(workbooks.WORKBOOKS), "problem") == [
        (None,),
        (None,),
    ]
