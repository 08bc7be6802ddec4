"""Compare the skew-safe operators with native windows, joins and brute-force results."""

import random
import statistics
from collections import Counter, defaultdict
from itertools import combinations
from math import prod

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, ntile, rank, row_number

from tests.comparing import assert_same_rows, collect_sorted_rows
from tillstar.operators import dense_ids, ordering
from tillstar.operators.components import connected_components
from tillstar.operators.itemsets import frequent_itemsets
from tillstar.operators.joins import fits_broadcast, lookup
from tillstar.operators.latest import as_of_join, keep_first, keep_last
from tillstar.operators.medians import exact_medians
from tillstar.operators.skew import find_hot_keys


def make_skewed_df(session, num_rows=600):
    """Build a DataFrame with a third of its rows on one key, null keys and values, and ties."""
    return session.range(num_rows, numPartitions=4).selectExpr(
        "id",
        "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 7 > 0 THEN string(id % 41) END AS key",
        "if(id % 11 = 0, NULL, id * 37 % 23 - 5) AS value",
    )


def test_salting_splits_hot_key_into_small_groups(strained):
    df = make_skewed_df(strained, 6000)
    salted_counts_df = df.groupBy(
        "key", find_hot_keys(df, ["key"]).salt(["id"])
    ).count()
    assert salted_counts_df.agg(F.max("count")).first()[0] < 600


def test_small_groups_are_not_hot_keys(spark):
    assert not find_hot_keys(make_skewed_df(spark), ["key"])


def test_broadcast_depends_on_measured_bytes(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "2kb")
    assert fits_broadcast(session.range(10).selectExpr("repeat('x', 100)"))
    assert not fits_broadcast(session.range(10).selectExpr("repeat('x', 300)"))
    assert not fits_broadcast(
        session.range(10).selectExpr("struct(id, repeat('x', 300)) AS s")
    )


def test_lookup_rejects_mismatched_join_key_types(spark):
    with pytest.raises(TypeError):
        lookup(
            spark.range(3), spark.range(3).selectExpr("int(id) AS id"), ["id"], ["id"]
        )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_matches_native_join(either, how):
    df = make_skewed_df(either)
    lookup_df = either.sql(
        "VALUES ('hot', 1), ('hot', 2), ('5', 3), (NULL, 4), ('x', 5) t(key, label)"
    )
    expected_df = df.join(
        lookup_df.toDF("other", "label"), expr("key <=> other"), how
    ).drop("other")
    assert collect_sorted_rows(
        lookup(df, lookup_df, ["key"], ["id"], how)
    ) == collect_sorted_rows(expected_df)


def test_number_rows_matches_row_number_with_offset(either):
    df = make_skewed_df(either)
    order_by = [desc("value"), "id"]
    expected_df = df.withColumn("n", row_number().over(Window.orderBy(order_by)) + 40)
    assert collect_sorted_rows(
        ordering.number_rows(df, order_by, "n", after=40)
    ) == collect_sorted_rows(expected_df)


@pytest.mark.parametrize("count", [0, 3, 7, 104])
def test_with_ntiles_matches_native_ntile(strained, count):
    df = make_skewed_df(strained, count)
    measures = {"low": F.col("value"), "high": -F.col("value")}
    ntile_cols = {
        name: ntile(5).over(Window.orderBy(col, "id")) for name, col in measures.items()
    }
    assert collect_sorted_rows(
        ordering.with_ntiles(df, measures, "id", 5)
    ) == collect_sorted_rows(df.withColumns(ntile_cols))


@pytest.mark.parametrize("by", [[], ["key"]])
def test_running_aggregates_match_window_functions(either, by):
    df = make_skewed_df(either)
    value_col = F.col("value")
    aggregates = {
        "total": ordering.running_sum(value_col),
        "peak": ordering.running_max(value_col),
    }
    window = Window.partitionBy(by).orderBy("id")
    expected_df = df.select(
        "*", F.sum(value_col).over(window), F.max(value_col).over(window)
    )
    assert collect_sorted_rows(
        ordering.with_running_aggregates(df, by, ["id"], **aggregates)
    ) == collect_sorted_rows(expected_df)


@pytest.mark.parametrize("by", [[], ["key"]])
def test_ties_share_rank_and_cumulative_sum(strained, by):
    df = make_skewed_df(strained).dropna(subset="value")
    window = Window.partitionBy(by).orderBy(desc("value"))
    expected_df = df.select("*", rank().over(window), F.sum("value").over(window))
    assert collect_sorted_rows(
        ordering.with_rank_and_cumulative(df, "value", ["id"], by)
    ) == collect_sorted_rows(expected_df)


def test_block_index_assigns_dense_ranks_to_ids(strained):
    ids = sorted({-(2**63), -65, -64, -1, 0, 63, 64, 2**63 - 1, *range(100, 900, 3)})
    df = strained.createDataFrame([(n,) for n in ids], "id long")
    indexed_df = df.withColumn(dense_ids.BLOCK_COLUMN, dense_ids.id_block("id")).join(
        dense_ids.build_rank_index(df, "id"), dense_ids.BLOCK_COLUMN
    )
    ranked_df = indexed_df.select(dense_ids.id_rank("id"), "id")
    assert collect_sorted_rows(ranked_df) == list(enumerate(ids, start=1))


def test_keep_first_and_keep_last_preserve_entire_rows(spark):
    df = spark.sql(
        "VALUES (1, 'a', NULL), (2, 'a', 'x'), (3, NULL, 'y') t(id, key, note)"
    )
    assert collect_sorted_rows(keep_first(df, ["key"], ["id"])) == [
        (1, "a", None),
        (3, None, "y"),
    ]
    assert collect_sorted_rows(keep_last(df, ["key"], ["id"])) == [
        (2, "a", "x"),
        (3, None, "y"),
    ]


@pytest.mark.parametrize(
    "count", [45, 200], ids=["short histories", "one long history"]
)
def test_as_of_join_finds_latest_version(either, count):
    events_df = make_skewed_df(either, 300).dropna()
    history_df = make_skewed_df(either, count).dropna()
    versions_df = history_df.selectExpr("key", "value + 4 AS since", "id AS version")
    joined_df = as_of_join(
        events_df, versions_df, ["key"], ("value", "id"), ("since", "version"), "found"
    )
    version_rows = versions_df.collect()

    def get_version_as_of(key, time):
        candidates = [
            (since, version)
            for version_key, since, version in version_rows
            if version_key == key and since <= time
        ]
        return max(candidates, default=(None, None))[1]

    expected = [
        (event_id, get_version_as_of(key, time))
        for event_id, key, time in collect_sorted_rows(events_df)
    ]
    assert collect_sorted_rows(joined_df, "id", "found.version") == expected


def test_medians_are_exact(either):
    df = make_skewed_df(either)
    values_by_key = defaultdict(list)
    for _, key, value in df.dropna(subset="value").collect():
        values_by_key[key].append(value)
    expected = [
        (key, float(statistics.median(values))) for key, values in values_by_key.items()
    ]
    assert_same_rows(
        collect_sorted_rows(exact_medians(df, ["key"], "value", "median")), expected
    )


def test_connected_components_handles_long_chains_and_hubs(either):
    chain_edges = [(n, n + 1) for n in range(150)]
    hub_edges = [(1000, n) for n in range(1001, 1100)]
    cyclic_edges = [(2000, 2001), (2001, 2000), (3000, 3000)]
    edges_df = either.createDataFrame(
        chain_edges + hub_edges + cyclic_edges, "a long, b long"
    )
    components = defaultdict(set)
    for node, component in connected_components(edges_df, "a", "b").collect():
        components[component].add(node)
    actual = sorted(components.values(), key=min)
    assert actual == [set(range(151)), set(range(1000, 1100)), {2000, 2001}]


@pytest.mark.parametrize(
    "limits",
    [
        {},
        {"baskets_per_task": 5},
        {"wide_basket": 12},
        {"wide_basket": 5},
        {"wide_basket": 0},
    ],
    ids=["arrays", "salted", "few wide", "many wide", "all wide"],
)
def test_frequent_itemsets_match_brute_force(spark, limits):
    rng = random.Random(3)
    baskets = [{0, *rng.sample(range(1, 14), rng.randint(0, 6))} for _ in range(70)]
    baskets += [set(range(20))] * 3 + [set(range(14, 21))] * 4 + [{5}, {19, 20}]
    counts = Counter(
        items
        for b in baskets
        for size in range(1, 5)
        for items in combinations(sorted(b), size)
    )
    num_baskets = len(baskets)
    expected = [
        (
            list(items),
            n,
            n / num_baskets / prod(counts[(item,)] / num_baskets for item in items),
        )
        for items, n in counts.items()
        if n >= 5 and len(items) > 1
    ]
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    basket_items_df = spark.createDataFrame(rows + rows[:20], "basket int, item int")
    result_df = frequent_itemsets(
        basket_items_df, "basket", "item", min_baskets=5, max_size=4, **limits
    )
    assert_same_rows(collect_sorted_rows(result_df), expected)


def test_itemset_counts_are_exact_for_very_wide_baskets(spark):
    item_matrix = np.random.default_rng(1).random((26, 4000)).argsort(axis=1) < 2000
    item_matrix[0] = True
    baskets, items = np.nonzero(item_matrix)
    # Only items that meet the minimum support can be part of a frequent itemset.
    frequent_items = np.flatnonzero(item_matrix.sum(axis=0) >= 15)
    pair_counts = np.triu(
        item_matrix[:, frequent_items].T.astype(int) @ item_matrix[:, frequent_items],
        k=1,
    )
    expected = [
        ([frequent_items[a], frequent_items[b]], pair_counts[a, b])
        for a, b in np.argwhere(pair_counts >= 15)
    ]
    basket_items_df = spark.createDataFrame(
        pa.table({"basket": baskets, "item": items})
    )
    result_df = frequent_itemsets(
        basket_items_df, "basket", "item", min_baskets=15, max_size=2
    )
    assert expected and collect_sorted_rows(result_df, "items", "baskets") == expected
