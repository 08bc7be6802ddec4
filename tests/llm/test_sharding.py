"""Tests for sharding with rendezvous hashing."""

import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit

from tests.llm.texts import (
    documents,
    read_input_rows,
    has_clashing_columns,
    with_conflicting_columns,
)
from tillstar.llm.sharding import (
    assign_shards,
    equal_weights,
    shard_documents,
    shard_for_key,
)


def assert_contiguous_slots(rows) -> None:
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_distribution_follows_weights_and_keys_move_only_to_or_from_changed_shard(
    spark,
):
    base_weights = {0: 1, 1: 2, 2: 5, 3: 0}
    weight_configs = [
        base_weights,
        {**base_weights, 9: 2},
        {1: 2, 2: 5},
        {**base_weights, 1: 4},
    ]
    rows = (
        spark.range(40_000)
        .select(*(shard_for_key(col("id"), w) for w in weight_configs))
        .collect()
    )
    shard_fractions = {
        shard: count / len(rows)
        for shard, count in Counter(row[0] for row in rows).items()
    }
    assert shard_fractions == pytest.approx({0: 1 / 8, 1: 2 / 8, 2: 5 / 8}, abs=0.01)
    assert Counter(r[1] for r in rows if r[1] != r[0]) == {
        9: pytest.approx(8000, rel=0.05)
    }
    assert {row[0] for row in rows if row[2] != row[0]} == {0}
    assert {row[3] for row in rows if row[3] != row[0]} == {1}


def test_hot_null_and_duplicate_keys_get_same_slots_across_sessions(spark, strained):
    rows = [
        *((n, "a") for n in range(90)),
        *[(7, "b")] * 60,
        (None, None),
        (None, "x" * 100_000),
    ]

    def collect_assignments(session):
        docs = with_conflicting_columns(documents(session, rows)).withColumn(
            "slot", lit("old")
        )
        return assign_shards(docs, "doc_id", equal_weights(3), ["text"]).collect()

    result = collect_assignments(spark)
    assert Counter(result) == Counter(collect_assignments(strained))
    assert Counter(row[:2] for row in result) == Counter(rows)
    assert len({row.shard for row in result if row.doc_id == 7}) == 1
    assert all(map(has_clashing_columns, result))
    assert_contiguous_slots(result)


def test_empty_input_returns_empty_result(spark):
    assert (
        assign_shards(documents(spark, []), "doc_id", equal_weights(2)).collect() == []
    )


@pytest.mark.parametrize("weights", [{}, {0: 0}, {0: 1, 1: -1}, {0: float("nan")}])
def test_rejects_invalid_weights(spark, weights):
    with pytest.raises(ValueError):
        shard_for_key(lit(1), weights)


def test_shard_documents_returns_size_checksum_and_shard_per_document(
    spark, medium_tables
):
    result = sorted(shard_documents(spark, medium_tables).collect())
    texts = [
        (row["doc_id"], row["text"].encode())
        for row in read_input_rows(medium_tables, "documents")
    ]
    assert [row[:4] for row in result] == [
        (n, len(t) + 1, zlib.crc32(t), "key") for n, t in texts
    ]
    assert {row.shard for row in result} == set(range(8))
    assert {row.grown_shard for row in result if row.grown_shard != row.shard} == {8}
    assert_contiguous_slots(result)
