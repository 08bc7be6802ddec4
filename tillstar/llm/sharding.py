"""Assign records to weighted shards using rendezvous hashing.

Each shard is scored with a hash of the record's key and the shard id, scaled by the shard's
weight, and the record goes to the highest-scoring shard (Thaler and Ravishankar, 1998;
Schindelhauer and Schomaker, 2005). Adding, removing or reweighting one shard leaves the other
scores unchanged, so records move only into or out of that shard.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    broadcast,
    col,
    crc32,
    expr,
    length,
    lit,
    log,
    monotonically_increasing_id,
    pmod,
    shiftright,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)

from tillstar.llm.corpus import read_corpus_table, utf8
from tillstar.operators.ordering import running_sum, with_running_aggregates

# Shards are split into hash buckets for row numbering, targeting about this many per task.
_BUCKETS_PER_TASK = 64


def equal_weights(num_shards: int) -> dict[int, float]:
    """Return equal weights for shards 0 to ``num_shards - 1``."""
    return dict.fromkeys(range(num_shards), 1.0)


def shard_for_key(key: Column, weights: Mapping[int, float]) -> Column:
    """Return the shard for a key. Keys are distributed in proportion to the shard weights.

    Keys are hashed as strings, so widening an integer column does not change assignments. Null is
    treated as a regular key. A shard with weight 0 receives no keys.
    """
    if not any(weights.values()) or not all(
        0 <= w < math.inf for w in weights.values()
    ):
        raise ValueError(
            "Weights must be finite and not negative, and one must be positive"
        )
    candidates_sql = ", ".join(
        f"struct({int(shard)} AS shard, {float(weight)}D AS weight)"
        for shard, weight in weights.items()
        if weight
    )

    def score_shard(candidate: Column) -> Column:
        key_hash = shiftrightunsigned(
            xxhash64(key.cast("string"), candidate["shard"]), 12
        )
        uniform = (key_hash + 0.5) / 2.0**52
        return struct(
            log(uniform) / candidate["weight"], candidate["shard"].alias("shard")
        )

    return array_max(transform(expr(f"array({candidates_sql})"), score_shard))["shard"]


def assign_shards(
    records: DataFrame,
    key: str,
    weights: Mapping[int, float],
    tie_break: Sequence[str] = (),
) -> DataFrame:
    """Add each record's ``shard`` and ``slot``, its contiguous zero-based index in that shard.

    No task sorts a whole shard. Records are numbered within hash buckets, then offset by the sizes
    of the preceding buckets, which are computed from the key column only. Records are shuffled once.

    Records with the same key, including null, share a shard and get consecutive slots ordered by
    ``tie_break``. Other columns are preserved, but ``shard`` and ``slot`` are overwritten.
    An empty input returns an empty result.
    """
    shard = shard_for_key(col(key), weights)
    num_partitions = int(records.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_buckets = math.ceil(num_partitions * _BUCKETS_PER_TASK / len(weights))
    sharded = records.select(
        struct("*").alias("record"),
        shard.alias("shard"),
        pmod(xxhash64(col(key).cast("string")), lit(1 << 32)).alias("draw"),
        struct(key, *tie_break).alias("order"),
        # A unique row id allows even exact duplicates to be split across tasks.
        monotonically_increasing_id().alias("arrival"),
    )
    # Each bucket (`lane`) is a hash range, so slots do not depend on the number of buckets.
    sharded = sharded.withColumn("lane", shiftright(col("draw") * num_buckets, 32))

    window = Window.partitionBy("shard").orderBy("lane")
    # At most `num_buckets` rows per shard, regardless of the input size.
    bucket_offsets = (
        sharded.groupBy("shard", "lane")
        .count()
        .select(
            "shard", "lane", (F.sum("count").over(window) - col("count")).alias("start")
        )
    )
    numbered = with_running_aggregates(
        sharded,
        ["shard", "lane"],
        ["draw", "order", "arrival"],
        place=running_sum(lit(1)),
    )
    slot = expr("start + place - 1")
    record = col("record").withField("shard", col("shard")).withField("slot", slot)
    with_offsets = numbered.join(broadcast(bucket_offsets), ["shard", "lane"])
    return with_offsets.select(record.alias("record")).select("record.*")


def shard_documents(
    spark: SparkSession, data_dir: str, num_shards: int = 8
) -> DataFrame:
    """Return each document's shard and slot by ``doc_id``, and its shard after adding one shard."""
    docs = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        (length(utf8()).cast("long") + 1).alias("size"),
        crc32(utf8()).alias("text_crc32"),
    )
    return assign_shards(
        docs, "doc_id", equal_weights(num_shards), ["size", "text_crc32"]
    ).select(
        *docs.columns,
        lit("key").alias("law"),
        "shard",
        "slot",
        shard_for_key(col("doc_id"), equal_weights(num_shards + 1)).alias(
            "grown_shard"
        ),
    )
