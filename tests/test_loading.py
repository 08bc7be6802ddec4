"""Tests for load idempotency, failure recovery, incremental loads and corrections."""

from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import lit

from tests import samples
from tests.comparing import collect_sorted_rows
from tests.spreadsheets import HEADER, workbook
from tillstar.errors import IntegrityError, SchemaError, WarehouseNotReady
from tillstar.plans import daily_revenue, full_load, incremental_load
from tillstar.sources import marketplace, operational
from tillstar.storage.store import STAGING, Store
from tillstar.warehouse import enrichment, loader
from tillstar.warehouse.schema import (
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_GEOGRAPHY,
    DIM_PRODUCT,
    DIMENSIONS,
    FACT_SALES,
    REJECTED_ROWS,
    STAR_TABLES,
)
from tillstar.warehouse.star import read_star


def content(store):
    tables = (*STAR_TABLES, REJECTED_ROWS)
    return {
        table.name: collect_sorted_rows(store.read(table).drop("loaded_at"))
        for table in tables
    }


@pytest.fixture(scope="module")
def week(spark):
    return samples.make_raw_df(spark, samples.make_sample_week_rows())


@pytest.fixture(scope="module")
def loaded(week, tmp_path_factory):
    return full_load.load_with_audits(week, str(tmp_path_factory.mktemp("warehouse")))


def test_load_reconciles_row_counts_and_writes_audit_tables(loaded):
    counts = dict(
        collect_sorted_rows(
            full_load.count_rows_by_table(loaded), "table_name", "row_count"
        )
    )
    assert (counts["fact_sales"], counts["removed"], counts["quarantine"]) == (10, 3, 0)
    assert collect_sorted_rows(
        loaded.read_named("audit_cleaning_funnel"), "removed_rows"
    ) == [(0,), (1,), (2,)]
    assert collect_sorted_rows(
        loaded.read_named("audit_revenue_extremes"), "row_id"
    ) == [(2,), (4,)]
    assert collect_sorted_rows(
        loaded.read_named("audit_internal_codes"), "stock_code"
    ) == [("POST",)]
    assert loaded.read_named("audit_segments").count() == 3


def test_load_reports_write_metrics_and_writes_fact_table_last(loaded):
    writes = [write for write in loaded.writes if not write.table.startswith("audit")]
    assert (writes[-1].table, writes[-1].rows) == ("fact_sales", 10)
    assert len(writes) == 6 and all(write.seconds > 0 for write in writes)


def test_load_is_idempotent(spark, week, loaded):
    rerun_store = Store(spark, loaded.root)
    loader.load_rows(rerun_store, week)
    assert (rerun_store.version, rerun_store.writes) == (loaded.version, [])


@pytest.mark.parametrize("row_id", [2, 5], ids=["loaded", "rejected"])
def test_conflicting_row_with_existing_id_raises_integrity_error(spark, loaded, row_id):
    modified_row = samples.make_sample_week_rows()[row_id - 1] | {"stockcode": "999"}
    conflicting_df = samples.make_raw_df(spark, [modified_row, {"row_id": 99}])
    with pytest.raises(IntegrityError, match=f"different row with id {row_id}"):
        loader.load_rows(Store(spark, loaded.root), conflicting_df)


def test_rejected_or_repeated_chunked_load_leaves_warehouse_unchanged(
    spark, week, loaded
):
    with pytest.raises(IntegrityError, match="different row"):
        loader.load_in_chunks(
            Store(spark, loaded.root), samples.make_raw_df(spark, [{}]), chunks=2
        )
    assert loader.load_in_chunks(Store(spark, loaded.root), week, chunks=2)
    assert Store(spark, loaded.root).version == loaded.version


def test_load_commits_nothing_when_validation_fails(spark, week, target, monkeypatch):
    original_fn = loader.fact_rows
    monkeypatch.setattr(
        loader,
        "fact_rows",
        lambda *args: original_fn(*args).withColumn("product_key", lit(99)),
    )
    with pytest.raises(IntegrityError):
        loader.load_rows(Store(spark, target), week)
    with pytest.raises(WarehouseNotReady):
        read_star(spark, target)
    upload = {
        "file_bytes": workbook([HEADER, [1, 100, "MUG", 2, 40546, 2.5, 7, "Peru"]])
    }
    with pytest.raises(IntegrityError):
        full_load.load_workbooks(
            samples.make_df(spark, "invoice_workbooks", [upload]), target
        )
    assert [path.name for path in Path(target).iterdir()] == [STAGING]


def test_chunks_are_balanced_with_skewed_row_ids(spark, target):
    raw_df = samples.make_raw_df(spark, [*[{}] * 9, {"row_id": 10**15}])
    store = Store(spark, target)
    assert not loader.load_in_chunks(store, raw_df, chunks=2, stop_after=1)
    assert store.read(FACT_SALES).count() == 5


def test_price_clamped_to_decimal_limit_is_logged(spark, target, caplog):
    loader.load_rows(
        Store(spark, target), samples.make_raw_df(spark, [{"unitprice": 99999999.996}])
    )
    assert "fact_sales.unit_price: 1 values are held at the type's limit" in caplog.text


def test_load_is_deterministic_under_task_retries(strained, loaded, target):
    def fail_first_attempt(batches):
        """Fail each input task on its first attempt, after it has emitted its rows."""
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost")

    raw_df = samples.make_raw_df(strained, samples.make_sample_week_rows()).repartition(
        2
    )
    store = Store(strained, target)
    loader.load_rows(store, raw_df.mapInArrow(fail_first_attempt, raw_df.schema))
    assert content(store) == content(loaded)


def test_crashed_load_is_detected_and_resumed(spark, week, loaded, target, monkeypatch):
    assert not loader.load_in_chunks(Store(spark, target), week, chunks=3, stop_after=1)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        # Inject a failure after the second chunk's files are written but before they are committed.
        patch.setattr(loader, "validate", lambda star: 1 / 0)
        loader.load_in_chunks(Store(spark, target), week, chunks=3)

    partial_store = Store(spark, target)
    assert 0 < partial_store.read(FACT_SALES).count() < 10
    with pytest.raises(WarehouseNotReady, match="unfinished"):
        read_star(spark, target)
    with pytest.raises(WarehouseNotReady, match="Finish"):
        loader.load_rows(Store(spark, target), week)
    with pytest.raises(WarehouseNotReady, match="other input"):
        loader.load_in_chunks(
            Store(spark, target), week.withColumn("country", lit("Peru")), 3
        )

    resumed_store = Store(spark, target)
    assert loader.load_in_chunks(resumed_store, week, chunks=3)
    assert content(resumed_store) == content(loaded)
    assert all(
        resumed_store.folders(table) == partial_store.folders(table)
        for table in DIMENSIONS
    )
    assert read_star(spark, target)[FACT_SALES].count() == 10


def test_incremental_load_preserves_surrogate_keys_and_extends_date_dimension(
    spark, target
):
    initial_rows = [{"id": 5}, {"id": 6, "country": None}]
    late = {
        "id": 2,
        "stock_code": "200",
        "unit_price": 9,
        "invoice_date": datetime(2010, 12, 30),
    }
    for batch_id, rows in enumerate([initial_rows, [*initial_rows, late]], start=1):
        batch_df = samples.make_df(spark, "oltp_transactions", rows)
        incremental_load.append_transactions(batch_df, target, batch_id)
    star = read_star(spark, target)
    products = collect_sorted_rows(
        star[DIM_PRODUCT], "product_key", "stock_code", "first_batch"
    )
    assert products == [(1, "100", 1), (2, "200", 2)]
    assert collect_sorted_rows(star[FACT_SALES], "sale_id", "row_id") == [
        (1, 5),
        (2, 2),
    ]
    assert star[DIM_DATE].count() == 5
    assert collect_sorted_rows(Store(spark, target).read(REJECTED_ROWS), "row_id") == [
        (6,)
    ]


def test_marketplace_load_shares_customer_dimension_and_upserts_corrections(
    spark, target
):
    loader.load_rows(Store(spark, target), samples.make_raw_df(spark, [{}]))
    shop_fact_rows = collect_sorted_rows(read_star(spark, target)[FACT_SALES])
    original = {"category": "Mugs", "ship_region": "North"}
    correction = original | {"event_id": 3, "revision": 2, "quantity": 7}
    messages = [original, original | {"line_no": 2}, correction]
    versions = []
    for batch in (messages[:2], messages[2:], messages[:2]):
        incremental_load.load_marketplace(
            samples.make_df(spark, "marketplace_lines", batch), target
        )
        versions.append(Store(spark, target).version)

    star = read_star(spark, target)
    assert versions[0] < versions[1] == versions[2]
    assert (
        collect_sorted_rows(star[FACT_SALES].filter("source = 'uci'")) == shop_fact_rows
    )
    marketplace_fact_df = star[FACT_SALES].filter("source = 'marketplace'")
    assert collect_sorted_rows(marketplace_fact_df, "row_id", "quantity") == [
        (2, 1),
        (3, 7),
    ]
    assert collect_sorted_rows(star[DIM_PRODUCT], "product_key", "category") == [
        (1, None),
        (2, "Mugs"),
    ]
    assert collect_sorted_rows(star[DIM_GEOGRAPHY], "geography_key", "region") == [
        (1, None),
        (2, "North"),
    ]
    assert star[DIM_CUSTOMER].count() == 1


def test_customer_refresh_uses_both_sources_with_shop_precedence(spark, target):
    loader.load_rows(Store(spark, target), samples.make_raw_df(spark, [{"row_id": 50}]))
    bulk_order = {
        "country": "Peru",
        "quantity": 900,
        "invoice_date": datetime(2010, 5, 5),
    }
    marketplace_df = samples.make_df(spark, "marketplace_lines", [bulk_order])
    incremental_load.load_marketplace(marketplace_df, target)
    customers_df = incremental_load.refresh_customers(spark, target)
    assert collect_sorted_rows(customers_df) == [
        (1, "10100", "B2B", "France", date(2010, 5, 5))
    ]


def test_next_load_reuses_enriched_geography_row(spark, target):
    store = Store(spark, target)
    loader.load_rows(store, samples.make_raw_df(spark, [{}]))
    lookup_row = {"country": "FRANCE ", "iso_code": "FR", "sales_region": "West"}
    countries_df = samples.make_df(spark, "country_lookup", [lookup_row])
    enrichment.update_dimension(
        store, DIM_GEOGRAPHY, lambda df: enrichment.with_regions(df, countries_df)
    )
    loader.load_rows(store, samples.make_raw_df(spark, [{}, {}]))
    assert collect_sorted_rows(store.read(DIM_GEOGRAPHY)) == [
        (1, "France", "West", "FR")
    ]
    assert collect_sorted_rows(store.read(FACT_SALES), "geography_key") == [(1,), (1,)]


def test_extraction_resumes_from_high_water_mark(spark, target):
    source_df = samples.make_df(
        spark, "oltp_transactions", [{"id": 3}, {"id": 8}, {"id": 9}]
    )
    for snapshot_df in (source_df.filter("id < 9"), source_df, source_df):
        operational.extract_new_rows(Store(spark, target), snapshot_df)
    store = Store(spark, target)
    assert collect_sorted_rows(store.read(operational.EXTRACTED_ROWS), "row_id") == [
        (3,),
        (8,),
        (9,),
    ]
    assert store.version == 2
    with pytest.raises(SchemaError, match="unit_price"):
        operational.extract_new_rows(store, source_df.drop("unit_price"))


def test_stale_and_replayed_messages_are_ignored(spark, target):
    def upsert(message, commit=True):
        store = Store(spark, target)
        marketplace.stage_messages(
            store, samples.make_df(spark, "marketplace_lines", [message])
        )
        if commit:
            store.commit()
        reader = Store(spark, target)
        return reader.version, collect_sorted_rows(
            reader.read(marketplace.CURRENT_LINES), "event_id"
        )

    correction = {"event_id": 1, "revision": 2}
    date_update = {"event_id": 3, "revision": 2, "invoice_date": None}
    assert upsert(correction) == (1, [(1,)])
    assert upsert({"event_id": 2, "revision": 1}) == upsert(correction) == (1, [(1,)])
    assert upsert(date_update, commit=False) == (1, [(1,)])
    assert upsert(date_update) == (2, [(3,)])


def test_daily_revenue_rewrites_only_affected_months(spark, target):
    march_row = {"invoiceno": "7", "invoicedate": datetime(2011, 3, 1)}
    daily_revenue.apply_batch(
        samples.make_lines_df(spark, [{}, march_row]), target, batch=1
    )
    january_folder = Store(spark, target).folders(daily_revenue.DAILY_REVENUE)[0]
    for _ in range(2):
        daily_revenue.apply_batch(
            samples.make_lines_df(spark, [march_row]), target, batch=2
        )
    store = Store(spark, target)
    assert collect_sorted_rows(store.read(daily_revenue.DAILY_REVENUE)) == [
        (date(2011, 1, 3), 1, 1, Decimal(2), 1, 1),
        (date(2011, 3, 1), 1, 2, Decimal(4), 1, 2),
    ]
    assert store.version == 2 and january_folder in store.folders(
        daily_revenue.DAILY_REVENUE
    )
