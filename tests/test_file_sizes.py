"""Tests for the on-disk size of stored tables."""

from pathlib import Path

import pytest

from tillstar.storage.store import Store, Table


@pytest.mark.parametrize("period", [None, "int(id div 50000)"])
def test_sequential_ids_compress_to_under_two_bytes_per_row(spark, target, period):
    table = Table("ids", {"id": "bigint"}, period=period, sorted_by="id")
    write_result = Store(spark, target).append(
        table, spark.range(100_000, numPartitions=2)
    )
    assert write_result.row_count == 100_000
    assert (
        0
        < sum(file.stat().st_size for file in Path(target).rglob("*.parquet"))
        < 200_000
    )
