"""Tests for upserting marketplace messages into a store with a single shuffle of the full rows."""

import json
import re
from contextlib import contextmanager

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import input_file_name

from tests import samples
from tests.comparing import collect_sorted_rows
from tillstar.sources.marketplace import CURRENT_LINES, stage_messages
from tillstar.storage.store import Store


@pytest.fixture
def shuffles(strained, event_log):
    """Yield a context manager that captures the input columns of each planned shuffle."""
    [log_path] = event_log.glob("local-*")

    def flush_and_get_log_size() -> int:
        strained.range(1).collect()
        strained.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return log_path.stat().st_size

    @contextmanager
    def capture_shuffles():
        shuffle_inputs = []
        start_offset = flush_and_get_log_size()
        yield shuffle_inputs
        flush_and_get_log_size()
        with log_path.open("rb") as log_file:
            log_file.seek(start_offset)
            for event in map(json.loads, log_file):
                plan = event.get("physicalPlanDescription", "")
                shuffle_inputs += re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)

    original_mode = strained.conf.get("spark.sql.ui.explainMode")
    strained.conf.set("spark.sql.ui.explainMode", "formatted")
    yield capture_shuffles
    strained.conf.set("spark.sql.ui.explainMode", original_mode)


def feed(spark, messages):
    columns = ("event_id", "invoice_no", "revision", "quantity")
    return samples.make_df(
        spark, "marketplace_lines", [dict(zip(columns, m)) for m in messages]
    )


def test_single_shuffle_deduplicates_and_clusters_messages(strained, target, shuffles):
    store = Store(strained, target)
    with shuffles() as shuffle_inputs:
        stage_messages(
            store, feed(strained, [(n, str(n % 9), n // 9, n) for n in range(18)])
        )
    assert sum("line_no" in columns for columns in shuffle_inputs) == 1
    stored_df = store.read_named(CURRENT_LINES.name)
    assert collect_sorted_rows(stored_df, "invoice_no", "quantity") == [
        (str(n), n + 9) for n in range(9)
    ]
    by_file = stored_df.withColumn("file", input_file_name()).groupBy("file")
    key_ranges = sorted(
        row[1:]
        for row in by_file.agg(F.min("invoice_no"), F.max("invoice_no")).collect()
    )
    assert len(key_ranges) > 1 and all(
        a[1] < b[0] for a, b in zip(key_ranges, key_ranges[1:])
    )


def test_hot_key_keeps_latest_revision(strained, target):
    messages = [*((n, "hot", 50 - n, n) for n in range(50)), (50, "other", 1, 7)]
    accepted_df, _ = stage_messages(Store(strained, target), feed(strained, messages))
    assert collect_sorted_rows(accepted_df, "invoice_no", "quantity") == [
        ("hot", 0),
        ("other", 7),
    ]


def test_replay_is_detected_without_joining_full_rows(strained, target, shuffles):
    store = Store(strained, target)
    batch_df = feed(strained, [(n, str(n), 1, n) for n in range(9)])
    stage_messages(store, batch_df)
    with shuffles() as shuffle_inputs:
        accepted_df, replaced_df = stage_messages(store, batch_df)
    assert sum("description" in columns for columns in shuffle_inputs) == 1
    assert accepted_df.isEmpty() and replaced_df.isEmpty() and len(store.writes) == 1


def test_upsert_handles_batch_of_new_corrected_stale_and_replayed_lines(either, target):
    store = Store(either, target)
    stage_messages(
        store, feed(either, [(1, "a", 1, 10), (5, "b", 2, 20), (3, "c", 1, 30)])
    )
    batch = [(6, "a", 2, 11), (7, "b", 1, 21), (3, "c", 1, 30), (8, "d", 1, 40)]
    accepted_df, replaced_df = stage_messages(store, feed(either, batch))
    assert collect_sorted_rows(accepted_df, "invoice_no", "quantity") == [
        ("a", 11),
        ("d", 40),
    ]
    assert collect_sorted_rows(replaced_df, "invoice_no", "quantity") == [("a", 10)]
    assert collect_sorted_rows(store.read(CURRENT_LINES, only=["quantity"])) == [
        (11,),
        (20,),
        (30,),
        (40,),
    ]
