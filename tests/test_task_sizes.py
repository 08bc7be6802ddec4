"""Tests that jobs holding groups in memory scale by adding tasks and keep task size bounded."""

from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import input_file_name, spark_partition_id

from tests import samples
from tests.comparing import collect_sorted_rows
from tillstar.models.snapshots import build_snapshots
from tillstar.operators import itemsets
from tillstar.operators.skew import MIN_HOT_ROWS, ROWS_PER_TASK
from tillstar.quality.profiling import find_duplicate_rows
from tillstar.storage.store import Store
from tillstar.warehouse.loader import load_rows
from tillstar.warehouse.schema import FACT_SALES


@pytest.fixture
def small_tasks(spark):
    """Return a session that targets 50 rows per task and treats keys with over 200 rows as hot."""
    session = spark.newSession()
    session.conf.set(ROWS_PER_TASK, "50")
    session.conf.set(MIN_HOT_ROWS, "200")
    return session


def get_max_partition_rows(df):
    return max(size for _, size in df.groupBy(spark_partition_id()).count().collect())


def test_snapshots_have_bounded_partition_size(small_tasks):
    rows = [{"stockcode": str(n)} for n in range(1000)] + [{"stockcode": "7"}] * 300
    sales_df = samples.make_lines_df(small_tasks, rows)
    snapshot_df = build_snapshots(
        sales_df, "stock_code", "quantity", date(2011, 1, 9), 28
    ).current()
    assert sorted(
        collect_sorted_rows(snapshot_df, "stock_code", "days", "lines")
    ) == sorted((str(n), 1, 301 if n == 7 else 1) for n in range(1000))
    assert get_max_partition_rows(snapshot_df) <= 100


def test_basket_aggregation_has_bounded_partition_size(small_tasks, monkeypatch):
    max_partition_sizes = []
    original_materialize = itemsets.materialize

    def materialize_spy(df):
        materialized_df = original_materialize(df)
        if (
            materialized_df.columns == ["basket", "item"]
            or "ids" in materialized_df.columns
        ):
            max_partition_sizes.append(get_max_partition_rows(materialized_df))
        return materialized_df

    monkeypatch.setattr(itemsets, "materialize", materialize_spy)
    basket_items_df = small_tasks.range(1000).selectExpr(
        "id div 2 AS basket", "id % 10 AS item"
    )
    actual = itemsets.frequent_itemsets(
        basket_items_df, "basket", "item", min_baskets=5, max_size=2
    ).collect()
    assert sorted(row[:2] for row in actual) == [
        ([n, n + 1], 100) for n in range(0, 10, 2)
    ]
    assert len(max_partition_sizes) == 2 and max(max_partition_sizes) <= 100


def test_duplicate_detection_has_bounded_partition_size(small_tasks):
    rows = [{"invoiceno": str(n // 2)} for n in range(1000)] + [
        {"invoiceno": "hot"}
    ] * 300
    duplicates_df = find_duplicate_rows(samples.make_raw_df(small_tasks, rows))
    assert sorted(
        collect_sorted_rows(duplicates_df, "first_row_id", "last_row_id", "copies")
    ) == [
        *((n, n + 1, 2) for n in range(1, 1000, 2)),
        (1001, 1300, 300),
    ]
    assert get_max_partition_rows(duplicates_df) <= 50


def test_fact_sort_and_write_have_bounded_partition_size(small_tasks, tmp_path, target):
    small_tasks.conf.set(ROWS_PER_TASK, "5")
    num_rows = 80 * small_tasks.sparkContext.defaultParallelism
    raw_table = samples.make_arrow_table("invoice_lines", [{}] * num_rows)
    pq.write_to_dataset(
        raw_table, tmp_path / "raw", max_rows_per_file=20, row_group_size=20
    )
    store = Store(small_tasks, target)
    load_rows(store, small_tasks.read.parquet(str(tmp_path / "raw")))
    fact_df = store.read(FACT_SALES)
    assert sorted(collect_sorted_rows(fact_df, "sale_id", "row_id")) == [
        (n, n) for n in range(1, num_rows + 1)
    ]
    assert (
        max(size for _, size in fact_df.groupBy(input_file_name()).count().collect())
        <= 40
    )
    assert small_tasks.conf.get("spark.sql.files.minPartitionNum", None) is None
