"""Tests for compaction, retention, corrections and product history (SCD Type 2)."""

import shutil
from datetime import datetime, timedelta
from pathlib import Path

import pytest

from tests import samples
from tests.comparing import collect_sorted_rows
from tillstar.errors import IntegrityError
from tillstar.plans import incremental_load, maintenance
from tillstar.storage import retention
from tillstar.storage.store import Store, Table
from tillstar.warehouse.product_history import PRODUCT_HISTORY, upsert_catalog_entries
from tillstar.warehouse.star import read_star

NOTES = Table("notes", {"item": "int"})
ZERO_RETENTION = timedelta(0)


def test_compaction_preserves_data_and_rejects_lossy_merge(spark, target, monkeypatch):
    batches = [
        samples.make_df(spark, "oltp_transactions", [{"id": n, "stock_code": str(n)}])
        for n in (1, 2)
    ]
    for batch_df in batches:
        incremental_load.append_transactions(batch_df, target)

    def collect_star_rows():
        return [collect_sorted_rows(df) for df in read_star(spark, target).values()]

    def merge_with_data_loss(store, table, folders):
        """Simulate a faulty merge that drops rows."""
        store.replace(table, store.read(table, extras=True).limit(1))

    rows_before = collect_star_rows()
    with monkeypatch.context() as patch, pytest.raises(
        IntegrityError, match="would change"
    ):
        patch.setattr(Store, "merge", merge_with_data_loss)
        maintenance.compact_star(spark, target, ZERO_RETENTION)
    assert collect_star_rows() == rows_before

    report = {
        row.table_name: row
        for row in maintenance.compact_star(spark, target, ZERO_RETENTION).collect()
    }
    assert all(
        row.rows_on_disk == row.row_count and row.files_after == 1
        for row in report.values()
    )
    assert report["fact_sales"].files_before > 1
    incremental_load.append_transactions(batches[0], target)
    assert collect_star_rows() == rows_before


def test_retention_deletes_only_expired_folders_from_current_run(spark, target):
    store = Store(spark, target)
    for row_count in (1, 2):
        store.replace(NOTES, spark.range(row_count).toDF("item"))
        store.commit()
    table_dir = Path(target, "notes")
    [current] = store.folders(NOTES)
    shutil.copytree(table_dir / current, table_dir / "write_id=wolder")
    (table_dir / "readme.txt").write_text("not the store's")

    assert retention.reclaim_space(store, timedelta(hours=1)) == []
    assert len(list(table_dir.iterdir())) == 4
    assert retention.reclaim_space(store, ZERO_RETENTION) == [
        f"{store.root}/notes/write_id=wolder"
    ]
    assert {path.name for path in table_dir.iterdir()} == {
        current,
        "write_id=wolder",
        "readme.txt",
    }
    with pytest.raises(PermissionError):
        store.files.delete_own("notes")


@pytest.mark.parametrize(
    "batches", [[[0, 1, 2, 3, 4]], [[0, 1, 2], [3, 4]], [[3, 4], [0, 1, 2]]], ids=str
)
def test_corrections_produce_same_ledger_regardless_of_batching(spark, target, batches):
    messages = [
        {"line_no": 1, "country": None},
        {"line_no": 2},
        {"line_no": 3},
        {"line_no": 1, "revision": 2},
        {"line_no": 2, "revision": 2, "unit_price": 0},
    ]
    for batch in batches:
        rows = [messages[event_id] | {"event_id": event_id} for event_id in batch]
        incremental_load.load_marketplace(
            samples.make_df(spark, "marketplace_lines", rows), target
        )
    ledger_df = incremental_load.marketplace_ledger(spark, target)
    assert collect_sorted_rows(
        ledger_df, "line_no", "event_id", "status", "total_revenue"
    ) == [
        (1, 3, "fact", 2),
        (2, 4, "removed", None),
        (3, 2, "fact", 2),
    ]


def test_backdated_entries_split_and_merge_versions(spark, target):
    def make_entry(entry_id, month, category):
        return {
            "entry_id": entry_id,
            "valid_from": datetime(2010, month, 1),
            "category": category,
        }

    def upsert(*entries):
        upsert_catalog_entries(
            samples.make_df(spark, "product_catalog", list(entries)), target
        )
        history_df = (
            Store(spark, target).read(PRODUCT_HISTORY).filter("stock_code = '100'")
        )
        return collect_sorted_rows(
            history_df.selectExpr(
                "version_no", "entry_id", "month(valid_to)", "is_latest"
            )
        )

    other_product = make_entry(9, 1, "Toys") | {"stock_code": "200"}
    assert upsert(make_entry(1, 1, None), make_entry(2, 9, None), other_product) == [
        (1, 1, None, True)
    ]
    assert upsert(make_entry(3, 5, "Mugs")) == [
        (1, 1, 5, False),
        (2, 3, 9, False),
        (3, 2, None, True),
    ]
    assert (
        upsert(make_entry(4, 5, None))
        == upsert(make_entry(3, 5, "Mugs"))
        == [(1, 1, None, True)]
    )
    store = Store(spark, target)
    assert store.version == 3 and store.read(PRODUCT_HISTORY).count() == 2
