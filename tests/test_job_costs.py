"""Tests that job I/O scales with batch size rather than the amount of historical data."""

import json
import re
from collections import Counter
from contextlib import contextmanager
from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import pytest

from tests import samples
from tests.comparing import collect_sorted_rows
from tillstar.sources.tables import read_table
from tillstar.storage.store import Store
from tillstar.streaming.customer_profiles import CUSTOMER_PROFILES, PROFILES
from tillstar.streaming.fact_load import FACT_LOAD
from tillstar.streaming.marketplace_revenue import MARKETPLACE_REVENUE
from tillstar.warehouse import loader
from tillstar.warehouse.schema import DIM_CUSTOMER, DIM_PRODUCT


@pytest.fixture
def scans(spark, event_log):
    """Return a context manager that counts executed file scans by table name."""
    [log_path] = event_log.glob("local-*")

    def map_metric_ids_to_tables(node: dict) -> dict[int, str]:
        tables = {}
        if match := re.search(
            "invoice_lines|fact_sales", node["metadata"].get("Location", "")
        ):
            metrics = {
                metric["name"]: metric["accumulatorId"] for metric in node["metrics"]
            }
            tables[metrics["number of files read"]] = match[0]
        for child in node["children"]:
            tables |= map_metric_ids_to_tables(child)
        return tables

    def flush_and_get_log_size() -> int:
        # Run a trivial job, since Spark flushes the event log when a job ends.
        spark.range(1).count()
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return log_path.stat().st_size

    @contextmanager
    def count_scans():
        counts = Counter()
        start_offset = flush_and_get_log_size()
        yield counts
        flush_and_get_log_size()
        tables, updated_ids = {}, set()
        with log_path.open("rb") as log_file:
            log_file.seek(start_offset)
            for event in map(json.loads, log_file):
                if "sparkPlanInfo" in event:
                    tables |= map_metric_ids_to_tables(event["sparkPlanInfo"])
                updated_ids |= {
                    metric_id for metric_id, _ in event.get("accumUpdates", ())
                }
        counts.update(tables[metric_id] for metric_id in updated_ids & tables.keys())

    return count_scans


@pytest.fixture
def unbroadcast(spark):
    """Return a session with auto-broadcast joins disabled and full paths in query plans."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    return session


@pytest.mark.parametrize(
    "job", [CUSTOMER_PROFILES, MARKETPLACE_REVENUE], ids=lambda job: job.name
)
def test_small_batch_does_not_rewrite_historical_rows(
    spark, medium_tables, target, job
):
    history_df = read_table(spark, medium_tables, job.feed)
    initial_df = samples.make_df(spark, job.feed, [{"id": -1, "event_id": -1}])
    job.apply(history_df.union(initial_df), 0, target)
    store = Store(spark, target)
    job.stage(
        store,
        samples.make_df(spark, job.feed, [{"id": -2, "event_id": -2, "revision": 2}]),
    )
    assert 0 < sum(write.rows for write in store.writes) <= 2


def test_small_batch_validates_only_referenced_dimension_rows(
    spark, small_tables, target, monkeypatch
):
    FACT_LOAD.apply(read_table(spark, small_tables, FACT_LOAD.feed), 0, target)
    validated_counts = []
    monkeypatch.setattr(
        loader,
        "validate",
        lambda star: validated_counts.extend(
            star[t].count() for t in (DIM_CUSTOMER, DIM_PRODUCT)
        ),
    )
    FACT_LOAD.apply(samples.make_df(spark, FACT_LOAD.feed, [{"id": 10**12}]), 1, target)
    assert validated_counts == [1, 1]


def test_long_running_stream_keeps_folder_count_bounded(spark, target):
    job = replace(CUSTOMER_PROFILES, retention=timedelta(0))
    max_folders = 0
    for batch_id in range(30):
        rows = [
            {
                "id": batch_id,
                "invoice_no": str(batch_id // 2),
                "customer_id": str(7 + batch_id % 2),
            }
        ]
        job.apply(samples.make_df(spark, "oltp_transactions", rows), batch_id, target)
        store = Store(spark, target)
        max_folders = max(
            max_folders, *(len(store.folders(table)) for table in job.tables)
        )
    assert max_folders <= 12 and len(list(Path(target, PROFILES.name).iterdir())) < 20
    assert collect_sorted_rows(store.read(PROFILES), "customer_id", "frequency") == [
        ("7", 15),
        ("8", 15),
    ]
