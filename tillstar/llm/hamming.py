"""Hamming-distance self-join of 64-bit fingerprints, using the general pigeonhole principle.

If the bits are split into ``m`` partitions with thresholds that sum to ``distance - m + 1``, two
fingerprints within ``distance`` must be within the threshold of at least one partition. A
threshold of -1 skips a partition. Thresholds are chosen per fingerprint to probe sparse buckets
and avoid hot ones (Qin et al., "GPH", ICDE 2018).
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, expr, lit, posexplode

BITS = 64

# Number of cells per partition in the bucket-size sketch, independent of the bucket count.
_NUM_CELLS = 1 << 16

# Sentinel ID for the partition covering all 64 bits, whose buckets hold one fingerprint each.
_WHOLE = -1

_PROBES_PER_BATCH = 1 << 18


@dataclass(frozen=True)
class ProbePlanner:
    """Chooses minimum-cost thresholds for each fingerprint and generates its probe keys.

    Attributes:
        masks: The bitmask of each partition.
        costs: ``costs[p][t][cell]`` is the estimated cost of probing partition ``p`` up to
            threshold ``t`` from a key in ``cell``.
        whole_cost: The cost of looking up every value within the distance. This fallback bounds
            the cost per fingerprint, even in a very large cluster.
    """

    distance: int
    masks: list[int]
    costs: np.ndarray
    whole_cost: float

    def allocate(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each value's optimal thresholds (one column per partition) and their cost.

        Threshold ``t`` uses ``t + 1`` units of a ``distance + 1`` budget. Dynamic programming
        finds the minimum-cost allocation of each budget over each prefix of the partitions.
        """
        budget = self.distance + 1
        rows = np.arange(len(values))
        min_costs = np.full((budget + 1, len(values)), np.inf)
        min_costs[0] = 0
        choices = []
        for mask, cost_table in zip(self.masks, self.costs):
            part_costs = np.vstack(
                [np.zeros(len(values)), cost_table[:, _cell(values & _to_signed(mask))]]
            )
            options = [
                min_costs[total::-1] + part_costs[: total + 1]
                for total in range(budget + 1)
            ]
            choices.append(np.array([option.argmin(axis=0) for option in options]))
            min_costs = np.array([option.min(axis=0) for option in options])
        remaining = np.full(len(values), budget)
        thresholds = []
        for choice in reversed(choices):
            allocated = choice[remaining, rows]
            thresholds.insert(0, allocated - 1)
            remaining = remaining - allocated
        return np.column_stack(thresholds), min_costs[budget]

    def probes(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield every ``(part, key)`` join key that may match a neighbour of each fingerprint."""
        for batch in batches:
            values = batch["fingerprint"].to_numpy()
            thresholds, cost = self.allocate(values)
            use_fallback = cost > self.whole_cost
            yield from _generate_probe_batches(
                values[use_fallback], _WHOLE, (1 << BITS) - 1, self.distance
            )
            for part, mask in enumerate(self.masks):
                for threshold in range(self.distance + 1):
                    selected = ~use_fallback & (thresholds[:, part] == threshold)
                    yield from _generate_probe_batches(
                        values[selected], part, mask, threshold
                    )


def find_hamming_pairs(
    fingerprints: DataFrame, distance: int, probe_cost: float = 10.0
) -> DataFrame:
    """Return all fingerprint pairs ``(low, high)`` that differ in at most ``distance`` bits.

    Args:
        fingerprints: A materialized table of distinct, non-null ``fingerprint`` values.
        probe_cost: The cost of shuffling one probe, measured in comparisons. Affects only the
            plan, not the result.
    """
    if not 0 <= distance < BITS:
        raise ValueError(f"The distance must be from 0 to {BITS - 1}")
    values = fingerprints.select("fingerprint")
    count, cooccurrences = _count_bit_cooccurrences(values)
    masks = group_bits(
        _compute_bit_correlations(count, cooccurrences),
        _choose_partition_count(count, distance, probe_cost),
    )
    keys = array(*(col("fingerprint").bitwiseAND(_to_signed(mask)) for mask in masks))
    index = values.select(
        col("fingerprint").alias("high"), posexplode(keys).alias("part", "key")
    )
    sizes = _get_max_bucket_sizes(index, len(masks))
    planner = ProbePlanner(
        distance,
        masks,
        _compute_probe_costs(sizes, masks, distance, probe_cost),
        (probe_cost + 1) * _hamming_ball_size(BITS, distance),
    )
    probes = values.mapInArrow(planner.probes, "low long, part int, key long")
    # A bucket that costs more than enumerating the full Hamming ball is never probed. Pruning it
    # loses no pairs and limits skew by bounding the number of rows per join key.
    index = _without_cells(index, np.argwhere(sizes > planner.whole_cost))
    index = index.union(values.select("fingerprint", lit(_WHOLE), "fingerprint"))
    return (
        probes.join(index, ["part", "key"])
        .filter(f"low < high AND bit_count(low ^ high) <= {distance}")
        .select("low", "high")
        .distinct()
    )


def group_bits(correlations: np.ndarray, n_partitions: int) -> list[int]:
    """Greedily group the most correlated bits into masks of near-equal size."""
    abs_correlations = np.abs(correlations) * (1 - np.eye(BITS))
    unassigned, masks = list(range(BITS)), []
    for remaining in range(n_partitions, 0, -1):
        size = len(unassigned) // remaining
        group = [
            unassigned.pop(
                int(
                    abs_correlations[np.ix_(unassigned, unassigned)]
                    .max(axis=1)
                    .argmax()
                )
            )
        ]
        while len(group) < size:
            group.append(
                unassigned.pop(
                    int(
                        abs_correlations[np.ix_(unassigned, group)].sum(axis=1).argmax()
                    )
                )
            )
        masks.append(sum(1 << bit for bit in group))
    return masks


def _choose_partition_count(count: int, distance: int, probe_cost: float) -> int:
    """Return the minimum-cost number of bit partitions for ``count`` uniformly distributed values.

    Fewer partitions need more probes but have smaller buckets, so large corpora use fewer.
    """

    def estimate_cost(n_partitions: int) -> float:
        width = BITS // n_partitions
        budgets = [
            (distance + 1 + part) // n_partitions for part in range(n_partitions)
        ]
        return sum(_hamming_ball_size(width, budget - 1) for budget in budgets) * (
            probe_cost + count / 2**width
        )

    return min(range(1, distance + 2), key=estimate_cost)


def _count_bit_cooccurrences(values: DataFrame) -> tuple[int, np.ndarray]:
    """Return the row count and, for each pair of bits, the number of values with both set."""

    def count_partition_bits(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # An extra, always-set bit provides the row count.
        cooccurrences = np.zeros((BITS + 1, BITS + 1))
        for batch in batches:
            bits = np.ones((batch.num_rows, BITS + 1))
            bits[:, :BITS] = (
                batch["fingerprint"].to_numpy()[:, None] >> np.arange(BITS)
            ) & 1
            cooccurrences += bits.T @ bits
        yield pa.record_batch(
            {"bit": np.arange(BITS + 1), "counts": cooccurrences.tolist()}
        )

    sums_sql = ", ".join(f"sum(counts[{other_bit}])" for other_bit in range(BITS + 1))
    partial_counts = values.mapInArrow(
        count_partition_bits, "bit long, counts array<double>"
    )
    cooccurrences = np.zeros((BITS + 1, BITS + 1))
    for bit, counts in (
        partial_counts.groupBy("bit").agg(expr(f"array({sums_sql})")).collect()
    ):
        cooccurrences[bit] = counts
    return int(cooccurrences[BITS, BITS]), cooccurrences[:BITS, :BITS]


def _compute_bit_correlations(count: int, cooccurrences: np.ndarray) -> np.ndarray:
    joint_probs = cooccurrences / max(count, 1)
    covariance = joint_probs - np.outer(joint_probs.diagonal(), joint_probs.diagonal())
    stddev = np.sqrt(np.maximum(covariance.diagonal(), 1e-12))
    return covariance / np.outer(stddev, stddev)


def _get_max_bucket_sizes(index: DataFrame, n_partitions: int) -> np.ndarray:
    """Return the maximum bucket size per partition and cell, so estimates are upper bounds."""
    cells = (
        index.groupBy("part", "key")
        .count()
        .groupBy("part", expr(_CELL_SQL).alias("cell"))
        .agg(F.max("count").alias("size"))
        .toArrow()
    )
    sizes = np.zeros((n_partitions, _NUM_CELLS), np.float32)
    sizes[cells["part"].to_numpy(), cells["cell"].to_numpy()] = cells["size"].to_numpy()
    return sizes


def _without_cells(index: DataFrame, cells: np.ndarray) -> DataFrame:
    """Drop index buckets in the given ``(part, cell)`` pairs, a bounded set safe to broadcast."""
    if not len(cells):
        return index
    excluded_cells = index.sparkSession.createDataFrame(
        pa.table([*cells.T], ["part", "cell"])
    )
    index_with_cell = index.withColumn("cell", expr(_CELL_SQL))
    return index_with_cell.join(
        broadcast(excluded_cells), ["part", "cell"], "anti"
    ).select(*index.columns)


def _compute_probe_costs(
    sizes: np.ndarray, masks: list[int], distance: int, probe_cost: float
) -> np.ndarray:
    """Build the :class:`ProbePlanner` cost table, one bit of each partition at a time."""
    cells = np.arange(_NUM_CELLS)
    costs = np.zeros((len(masks), distance + 1, _NUM_CELLS), np.float32)
    for cost_table, bucket_sizes, mask in zip(costs, sizes, masks):
        cost_table[0] = bucket_sizes + probe_cost
        for bit in _split_mask_bits(mask):
            cost_table[1:] += cost_table[:-1, cells ^ _cell(bit)]
    return costs.cumsum(axis=1)


# XOR folding ensures that flipping a bit of a key flips the corresponding bit of its cell.
_CELL_SQL = f"(key ^ (key >> 16) ^ (key >> 32) ^ (key >> 48)) & {_NUM_CELLS - 1}"


def _cell(key):
    return (key ^ (key >> 16) ^ (key >> 32) ^ (key >> 48)) & (_NUM_CELLS - 1)


def _generate_probe_batches(
    values: np.ndarray, part: int, mask: int, threshold: int
) -> Iterator[pa.RecordBatch]:
    if not len(values):
        return
    subsets = (
        bits
        for n in range(threshold + 1)
        for bits in combinations(_split_mask_bits(mask), n)
    )
    flip_masks = np.array([_to_signed(sum(bits)) for bits in subsets], np.int64)
    chunk_size = max(_PROBES_PER_BATCH // len(flip_masks), 1)
    for start in range(0, len(values), chunk_size):
        chunk = values[start : start + chunk_size]
        keys = ((chunk & _to_signed(mask))[:, None] ^ flip_masks).ravel()
        yield pa.record_batch(
            {
                "low": chunk.repeat(len(flip_masks)),
                "part": np.full(len(keys), part, "i4"),
                "key": keys,
            }
        )


def _split_mask_bits(mask: int) -> list[int]:
    return [1 << bit for bit in range(BITS) if mask >> bit & 1]


def _hamming_ball_size(n_bits: int, radius: int) -> int:
    return sum(math.comb(n_bits, n_flipped) for n_flipped in range(radius + 1))


def _to_signed(bits: int) -> int:
    return bits - (1 << BITS) if bits >> (BITS - 1) else bits
