"""Tests for the marketplace ledger, which maps stored rows to their source invoice lines."""

import shutil
from datetime import date

import pytest

from tests import samples
from tests.comparing import collect_sorted_rows
from tillstar.plans.incremental_load import load_marketplace, marketplace_ledger
from tillstar.sources.marketplace import CURRENT_LINES
from tillstar.storage.store import Store
from tillstar.warehouse.schema import FACT_SALES, REJECTED_ROWS

MESSAGES = [
    {"line_no": 7, "revision": 4, "ship_region": "North"},
    {"line_no": 8, "revision": 5, "country": None},
]
LEDGER = [
    (
        "1001",
        7,
        4,
        1,
        "fact",
        date(2011, 1, 3),
        "100",
        "10100",
        "France",
        "North",
        1,
        2,
        2,
        0,
    ),
    ("1001", 8, 5, 2, "quarantine", *[None] * 9),
]


@pytest.fixture(scope="module")
def warehouse(spark, tmp_path_factory):
    warehouse_dir = str(tmp_path_factory.mktemp("ledger"))
    load_marketplace(
        samples.make_df(spark, "marketplace_lines", MESSAGES), warehouse_dir
    )
    return warehouse_dir


def test_ledger_does_not_join_messages(spark, warehouse):
    ledger_df = marketplace_ledger(spark, warehouse)
    assert collect_sorted_rows(ledger_df) == LEDGER
    input_files = " ".join(ledger_df.inputFiles())
    assert FACT_SALES.name in input_files and CURRENT_LINES.name not in input_files


@pytest.mark.parametrize(
    "table", [FACT_SALES, REJECTED_ROWS], ids=lambda table: table.name
)
def test_ledger_falls_back_to_messages_for_missing_line_columns(
    spark, warehouse, target, table
):
    shutil.copytree(warehouse, target)
    store = Store(spark, target)
    store.replace(table, store.read(table))
    store.commit()
    assert collect_sorted_rows(marketplace_ledger(spark, target)) == LEDGER
