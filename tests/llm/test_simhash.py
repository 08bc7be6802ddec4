"""Tests for SimHash fingerprints, Hamming distance search and near-duplicate grouping."""

import random
from itertools import combinations, product

import numpy as np
import pytest
import regex
import xxhash

from tests.llm.texts import (
    documents,
    read_input_rows,
    has_clashing_columns,
    make_prose,
    table,
    with_conflicting_columns,
)
from tillstar.llm import hamming, simhash
from tillstar.llm.corpus import utf8


def plain_fingerprint(text: str | None) -> int:
    lowered = regex.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = regex.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    bit_counts = [
        np.count_nonzero(np.array(hashes, np.uint64) & np.uint64(1 << b))
        for b in range(64)
    ]
    return sum(
        1 << bit for bit, count in enumerate(bit_counts) if 2 * count > len(hashes)
    )


def make_clustered_fingerprints(seed: int) -> list[int]:
    rng = random.Random(seed)
    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(20))]
    values = {
        centre
        ^ sum(1 << bit for bit in rng.sample(range(0, 64, step), rng.randint(0, 4)))
        for centre, step, size in [
            (centres[2], 7, 300),
            *((centre, 1, 12) for centre in centres),
        ]
        for _ in range(size)
    }
    return sorted(value - 2**64 if value >> 63 else value for value in values)


def test_simhash_matches_reference_on_edge_cases(spark):
    texts = [
        None,
        "",
        " \t\n",
        "One",
        "one TWO",
        "É é\xa0x\x1cy z",
        "a b a b a b",
        "wx yz " * 200_000,
    ]
    actual = (
        documents(spark, enumerate(texts))
        .select("doc_id", simhash.simhash(utf8()))
        .collect()
    )
    assert [value % 2**64 for _, value in sorted(actual)] == list(
        map(plain_fingerprint, texts)
    )


@pytest.mark.parametrize(
    ("distance", "probe_cost"), [(0, 10), (2, 10), (2, 1e-9), (3, 0.1)]
)
def test_hamming_pairs_match_brute_force_across_probe_plans(
    spark, distance, probe_cost
):
    values = make_clustered_fingerprints(distance)
    fingerprints_df = table(spark, zip(values), fingerprint="int64")
    expected = [
        (low, high)
        for low, high in combinations(values, 2)
        if ((low ^ high) % 2**64).bit_count() <= distance
    ]
    assert (
        sorted(
            hamming.find_hamming_pairs(fingerprints_df, distance, probe_cost).collect()
        )
        == expected
    )


def test_falls_back_to_direct_neighbour_lookup_when_all_buckets_are_hot(spark):
    values = [
        sum(bits)
        for n in (1, 2)
        for bits in combinations([1 << b for b in range(63)], n)
    ]
    pairs_df = hamming.find_hamming_pairs(
        table(spark, zip(values), fingerprint="int64"), 1, 0.001
    )
    assert pairs_df.count() == 63 * 62


def test_hot_bucket_is_excluded_from_join_without_losing_pairs(spark, monkeypatch):
    rng = random.Random(4)
    # These fingerprints share half their bits, like pages built from the same template.
    # Some have a neighbour outside the hot bucket.
    hot_values = [rng.getrandbits(31) << 32 for _ in range(1500)]
    values = {
        *hot_values,
        *(value ^ 1 << rng.randrange(63) for value in hot_values[:300]),
    }
    indexes = []
    original_prune = hamming._without_cells

    def prune_spy(*args):
        indexes.append(original_prune(*args))
        return indexes[-1]

    monkeypatch.setattr(hamming, "group_bits", lambda *_: [2**32 - 1, 2**64 - 2**32])
    monkeypatch.setattr(hamming, "_without_cells", prune_spy)
    pairs_df = hamming.find_hamming_pairs(
        table(spark, zip(values), fingerprint="int64"), 1
    )
    candidates = ((low, low ^ 1 << bit) for low in values for bit in range(63))
    assert sorted(pairs_df.collect()) == sorted(
        (a, b) for a, b in candidates if a < b and b in values
    )
    assert indexes[0].groupBy("part", "key").count().filter("count > 100").isEmpty()


def test_planner_picks_cheapest_thresholds_satisfying_pigeonhole_principle():
    costs = np.random.default_rng(3).exponential(size=(3, 3, 1 << 16)).cumsum(axis=1)
    planner = hamming.ProbePlanner(2, [0xF, 0xF0, 0xF00], costs, np.inf)
    values = np.arange(0, 4096, 37)
    valid_options = [
        option for option in product(range(-1, 3), repeat=3) if sum(option) == 0
    ]

    def compute_cost(value, option):
        return sum(
            costs[p, t, value & planner.masks[p]]
            for p, t in enumerate(option)
            if t >= 0
        )

    actual = list(map(tuple, planner.allocate(values)[0]))
    assert actual == [
        min(valid_options, key=lambda option: compute_cost(value, option))
        for value in values
    ]
    assert len(set(actual)) > 3


def test_correlated_bits_share_a_partition():
    parity = np.arange(64) % 2
    masks = hamming.group_bits(np.where(parity[:, None] == parity, -0.8, 0.1), 2)
    assert sorted(masks) == [0x5555555555555555, 0xAAAAAAAAAAAAAAAA]


def test_deduplication_keeps_one_row_per_group(either):
    long_text = make_prose(1, lines=200)
    rows = [
        (5, long_text),
        (3, long_text + " more"),
        (None, long_text),
        (7, None),
        (8, " "),
        (None, make_prose(3)),
    ]
    docs_df = documents(either, [*rows, *[(9, make_prose(2))] * 30, (9, make_prose(4))])
    actual = simhash.without_near_duplicates(
        with_conflicting_columns(docs_df)
    ).collect()
    expected = [rows[1], rows[3], rows[5], (9, make_prose(2)), (9, make_prose(4))]
    assert sorted((row[:2] for row in actual), key=str) == sorted(expected, key=str)
    assert all(map(has_clashing_columns, actual))


def test_deduplication_avoids_sort_and_shuffle_with_few_duplicates(spark):
    deduped_df = simhash.without_near_duplicates(
        documents(spark, ((n, make_prose(n % 8)) for n in range(10)))
    )
    assert sorted(row.doc_id for row in deduped_df.collect()) == list(range(8))
    plan = deduped_df._jdf.queryExecution().executedPlan().toString()
    assert "Sort" not in plan and "hashpartitioning" not in plan


def test_near_duplicate_groups_match_brute_force(spark, medium_tables):
    fingerprints = {
        r["doc_id"]: plain_fingerprint(r["text"])
        for r in read_input_rows(medium_tables, "documents")
    }
    groups = {doc_id: {doc_id} for doc_id in fingerprints}
    for left_id, right_id in combinations(fingerprints, 2):
        if (fingerprints[left_id] ^ fingerprints[right_id]).bit_count() <= 2:
            merged = groups[left_id] | groups[right_id]
            groups.update(dict.fromkeys(merged, merged))
    expected = [
        (doc_id, f"{value:016x}", min(groups[doc_id]))
        for doc_id, value in fingerprints.items()
    ]
    assert (
        sorted(simhash.group_near_duplicate_documents(spark, medium_tables).collect())
        == expected
    )
