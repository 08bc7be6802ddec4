"""Tests for streaming jobs under failures, micro-batch replays and late-arriving data."""

from dataclasses import replace
from datetime import date, datetime

import pytest
from pyspark.errors import StreamingQueryException

from tests import samples
from tests.comparing import collect_sorted_rows
from tillstar.storage.store import Store
from tillstar.streaming.country_revenue import COUNTRY_DAYS, COUNTRY_REVENUE
from tillstar.streaming.customer_profiles import CUSTOMER_PROFILES, PROFILES
from tillstar.streaming.fact_load import FACT_LOAD
from tillstar.streaming.marketplace_revenue import CATEGORY_DAYS, MARKETPLACE_REVENUE
from tillstar.streaming.reversal_alerts import ALERTS, REVERSAL_ALERTS
from tillstar.warehouse.schema import FACT_SALES


def feed(spark, job, target, *batches):
    """Apply each micro-batch twice to simulate Spark replaying it after a failure."""
    for batch_id, rows in enumerate(batches):
        for _ in range(2):
            job.apply(samples.make_df(spark, job.feed, rows), batch_id, target)
    return Store(spark, target)


@pytest.mark.parametrize("committed", [False, True])
def test_batch_is_applied_exactly_once_on_failure_before_or_after_commit(
    spark, tmp_path, committed
):
    def stage_and_fail(store, batch_df):
        COUNTRY_REVENUE.stage(store, batch_df)
        if committed:
            store.commit()
        raise OSError("a failure made up for this test")

    landing_dir = str(tmp_path / "landing")
    target = str(tmp_path / "store")
    samples.make_df(spark, "oltp_transactions", [{"id": 1}]).write.parquet(
        f"{landing_dir}/a"
    )
    with pytest.raises(StreamingQueryException):
        failing_job = replace(COUNTRY_REVENUE, stage=stage_and_fail)
        failing_job.start(spark, landing_dir, target).awaitTermination()

    samples.make_df(spark, "oltp_transactions", [{"id": 2}]).write.parquet(
        f"{landing_dir}/b"
    )
    COUNTRY_REVENUE.start(spark, landing_dir, target).awaitTermination()
    daily_totals_df = Store(spark, target).read(COUNTRY_DAYS)
    assert collect_sorted_rows(daily_totals_df, "total_orders", "total_units_sold") == [
        (1, 2)
    ]


def test_stream_with_trigger_interval_keeps_processing_new_files(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    target = str(tmp_path / "store")
    landing_dir.mkdir()
    query = COUNTRY_REVENUE.start(
        spark, str(landing_dir), target, every="100 milliseconds"
    )
    try:
        for count in (1, 2):
            samples.make_df(spark, "oltp_transactions", [{}]).write.parquet(
                f"{landing_dir}/{count}"
            )
            # The first call may return after a directory listing that predates the new file.
            query.processAllAvailable()
            query.processAllAvailable()
            daily_totals_df = Store(spark, target).read(COUNTRY_DAYS)
            assert collect_sorted_rows(daily_totals_df, "total_units_sold") == [
                (count,)
            ]
    finally:
        query.stop()


def test_stale_batch_id_is_rejected_after_checkpoint_loss(spark, target):
    feed(spark, REVERSAL_ALERTS, target, [], [])
    with pytest.raises(RuntimeError, match="older"):
        feed(spark, REVERSAL_ALERTS, target, [{}])


def test_fact_load_deduplicates_rows_across_batches(spark, target):
    store = feed(spark, FACT_LOAD, target, [{"id": 1}], [{"id": 1}])
    assert collect_sorted_rows(store.read(FACT_SALES), "row_id") == [(1,)]


def test_late_row_updates_profile_country_and_segment(spark, target):
    late_row = {
        "id": 1,
        "country": "Peru",
        "quantity": 300,
        "invoice_date": datetime(2010, 5, 5),
    }
    store = feed(spark, CUSTOMER_PROFILES, target, [{"id": 2}], [late_row])
    columns = ("segment", "country", "first_order_date", "last_order_date", "frequency")
    assert collect_sorted_rows(store.read(PROFILES), *columns) == [
        ("B2B", "Peru", date(2010, 5, 5), date(2011, 1, 3), 1)
    ]


def test_reversal_alert_is_raised_once_regardless_of_arrival_order(spark, target):
    sale = {"quantity": 500, "invoice_date": datetime(2011, 1, 31, 10)}
    reversal = {
        "invoice_no": "C1",
        "quantity": -500,
        "invoice_date": datetime(2011, 2, 1, 10),
    }
    outside_window = reversal | {"invoice_date": datetime(2011, 2, 1, 10, 0, 1)}
    batches = (
        [reversal | {"id": 1}],
        [sale | {"id": 2}, outside_window | {"id": 3}],
        [reversal | {"id": 4}],
    )
    alerts_df = feed(spark, REVERSAL_ALERTS, target, *batches).read(ALERTS)
    pairs = collect_sorted_rows(alerts_df, "sale_id", "return_id", "seconds_between")
    assert pairs == [(2, 1, 86400), (2, 4, 86400)]


@pytest.mark.parametrize(
    "day", [datetime(2011, 10, 5), datetime(9999, 12, 31)], ids=str
)
def test_same_day_sale_and_reversal_match_across_batches(spark, target, day):
    sale = {"id": 1, "quantity": 500, "invoice_date": day.replace(hour=10)}
    reversal = {
        "id": 2,
        "invoice_no": "C1",
        "quantity": -500,
        "invoice_date": day.replace(hour=11),
    }
    alerts_df = feed(spark, REVERSAL_ALERTS, target, [sale], [reversal]).read(ALERTS)
    assert collect_sorted_rows(
        alerts_df, "sale_id", "return_id", "seconds_between"
    ) == [(1, 2, 3600)]


def test_group_is_removed_when_its_last_sale_is_recategorized(spark, target):
    sale = {"event_id": 1, "category": "Mugs"}
    correction = {"event_id": 2, "revision": 2, "category": "Toys", "quantity": 3}
    store = feed(spark, MARKETPLACE_REVENUE, target, [sale, sale], [correction, sale])
    daily_totals = collect_sorted_rows(
        store.read(CATEGORY_DAYS), "category", "sale_count", "total_revenue"
    )
    assert daily_totals == [("Toys", 1, 6)]
