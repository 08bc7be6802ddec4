"""Mine frequent itemsets up to a maximum size using pattern growth.

Spark's FPGrowth has no size limit, and twenty copies of one 40-item order contain 2**40 frequent
itemsets. Here itemsets grow by one item per level, and a basket only combines extensions that were
frequent at the previous level. Items are ordered by ascending support and an itemset is extended
only by later items, so the best sellers, which are in the most baskets, have the fewest extensions.

Narrow baskets are stored as arrays of at most :data:`WIDE_BASKET_THRESHOLD` items. Wide baskets
keep one row per item and are probed for the candidates generated by narrow baskets. An itemset that
no narrow basket generates can only be frequent if both itemsets it is joined from are frequent in
the wide baskets alone. Only those are combined within a wide basket, in blocks distributed over
many tasks. The result is exact.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tillstar.operators.dense_ids import id_bits
from tillstar.operators.joins import lookup, lookup_all
from tillstar.operators.ordering import number_rows
from tillstar.operators.skew import aggregate_in_bounded_tasks, task_count
from tillstar.session import run_concurrently
from tillstar.storage.workspace import materialize

WIDE_BASKET_THRESHOLD = 500

# A prefix in more baskets than this is salted so that several tasks count its extensions.
BASKETS_PER_TASK = 100_000

# An extension is only a few numbers, so this many count as one row when sizing tasks.
_EXTENSIONS_PER_ROW = 4


def frequent_itemsets(
    rows: DataFrame,
    basket: str,
    item: str,
    min_baskets: int,
    max_size: int,
    wide_basket: int = WIDE_BASKET_THRESHOLD,
    baskets_per_task: int = BASKETS_PER_TASK,
) -> DataFrame:
    """Find all itemsets of 2 to ``max_size`` items that occur in at least ``min_baskets`` baskets.

    Returns the sorted ``items``, the number of ``baskets``, and the ``lift``: the itemset's
    relative support divided by the product of its items' relative supports.
    """
    if max_size < 2:
        raise ValueError("max_size must be at least 2")
    entries = rows.select(basket, item).toDF("basket", "item")
    basket_items = materialize(
        aggregate_in_bounded_tasks(
            entries, entries.columns, lambda part: part.distinct()
        )
    )
    supports = basket_items.groupBy("item").agg(count("*").alias("baskets"))
    frequent_items = supports.filter(col("baskets") >= min_baskets)
    items, basket_sizes = run_concurrently(
        rows.sparkSession,
        lambda: number_rows(frequent_items, ["baskets", "item"], "item_1"),
        lambda: materialize(basket_items.groupBy("basket").count()),
    )
    singletons = lookup(
        basket_items, items, ["item"], spread=["basket"], how="inner"
    ).drop("item")

    # At each level, there is one row per frequent itemset per basket that contains it.
    narrow, wide, wide_items = singletons, None, None
    wide_ids = basket_sizes.filter(col("count") > wide_basket).select("basket")
    if not wide_ids.isEmpty():
        narrow = lookup(singletons, wide_ids, ["basket"], ["item_1"], "left_anti")
        wide = lookup(singletons, wide_ids, ["basket"], ["item_1"], "left_semi")
        wide = materialize(wide)
        wide_items = wide.select("basket", "item_1")

    basket_count, occurrence_count = basket_sizes.selectExpr(
        "count(*)", "nvl(sum(count), 0)"
    ).first()
    levels = []
    for size in range(2, max_size + 1):
        item_columns = [f"item_{position}" for position in range(1, size + 1)]
        suffixes = _build_suffixes(
            narrow, occurrence_count, item_columns[:-1], baskets_per_task
        )
        if wide is None:
            counts = _count_extensions(
                suffixes,
                item_columns,
                lit(min_baskets),
                _estimate_counting_tasks(suffixes),
            )
        else:
            wide_supports = materialize(
                wide.groupBy(*item_columns[:-1]).agg(count("*").alias("holders"))
            )
            wide_frequent = wide_supports.filter(col("holders") >= min_baskets)
            wide_suffixes = _build_wide_suffixes(
                wide, wide_frequent, item_columns[:-1], wide_basket, baskets_per_task
            )
            counts, probe_matches = _count_with_wide_baskets(
                suffixes.unionByName(wide_suffixes),
                wide,
                wide_supports,
                wide_items,
                item_columns,
                min_baskets,
            )
        frequent = materialize(counts.filter(col("baskets") >= min_baskets))
        levels.append(_decode_with_lift(frequent, item_columns, items, basket_count))
        if size < max_size:
            narrow = _find_occurrences(suffixes, frequent, item_columns)
            occurrence_count = frequent.agg(F.sum("baskets")).first()[0] or 0
            if wide is not None:
                probe_matches = lookup(
                    probe_matches, frequent, item_columns, ["basket"], "inner"
                )
                wide = materialize(
                    _find_occurrences(
                        wide_suffixes, frequent, item_columns
                    ).unionByName(probe_matches)
                )
    return reduce(DataFrame.union, levels)


def _build_suffixes(
    occurrences: DataFrame, row_count: int, prefix: Sequence[str], baskets_per_task: int
) -> DataFrame:
    """Build each occurrence's suffix (``tail``): later items extending its parent in that basket."""
    *parent, last_item = prefix
    salt_buckets = ceil(col("baskets") / baskets_per_task).alias("pieces")
    num_tasks = task_count(occurrences.sparkSession, row_count)
    # A map-side collect_list would not reduce the shuffle size, so shuffle the raw rows instead.
    by_basket = occurrences.repartition(num_tasks, "basket").groupBy("basket", *parent)
    siblings = by_basket.agg(
        sort_array(collect_list(struct(last_item, salt_buckets))).alias("siblings")
    )
    sibling_arrays = materialize(
        siblings.filter("size(siblings) > 1").selectExpr(
            "basket",
            *parent,
            f"siblings.{last_item} AS ids",
            "siblings.pieces AS pieces",
        )
    )
    return sibling_arrays.selectExpr(
        "*", "explode(sequence(1, size(ids) - 1)) AS taken"
    ).selectExpr(
        "basket",
        *parent,
        f"ids[taken - 1] AS {last_item}",
        "pieces[taken - 1] AS pieces",
        "slice(ids, taken + 1, size(ids) - taken) AS tail",
    )


def _estimate_counting_tasks(suffixes: DataFrame) -> int:
    """Estimate tasks for the exploded suffixes. Spark would use their much smaller shuffle size."""
    extension_count = suffixes.agg(F.sum(F.size("tail"))).first()[0] or 0
    return task_count(suffixes.sparkSession, extension_count // _EXTENSIONS_PER_ROW)


def _count_extensions(
    suffixes: DataFrame,
    item_columns: Sequence[str],
    min_support: Column,
    num_tasks: int,
) -> DataFrame:
    """Count each prefix's extensions; those in fewer than ``min_support`` baskets may be pruned.

    Suffixes are shuffled by prefix as compact arrays and exploded only afterwards, so the many
    infrequent extensions are counted and pruned without being shuffled as individual rows.
    """
    *prefix, extension = item_columns
    salted = suffixes.withColumn("salt", pmod(xxhash64("basket"), col("pieces")))
    exploded = salted.repartition(num_tasks, *prefix, "salt").withColumn(
        extension, explode("tail")
    )
    # Each salt bucket of a hot prefix has only a partial count, so it cannot be pruned.
    threshold = when(col("pieces") == 1, min_support).otherwise(1)
    partial_counts = exploded.groupBy(*item_columns, "salt").agg(
        count("*").alias("baskets"), F.min(threshold).alias("needed")
    )
    return (
        partial_counts.filter("baskets >= needed")
        .groupBy(*item_columns)
        .agg(F.sum("baskets").alias("baskets"))
    )


def _find_occurrences(
    suffixes: DataFrame, frequent: DataFrame, item_columns: Sequence[str]
) -> DataFrame:
    """Return one row per frequent itemset per basket whose suffixes contain it.

    A prefix's few frequent extensions are summarised in a 64-bit mask. Prefiltering on it drops
    most of a suffix map-side, so only likely matches are shuffled for the exact join.
    """
    *prefix, extension = item_columns
    masks = frequent.groupBy(*prefix).agg(id_bits(extension).alias("mask"))
    candidates = (
        lookup(suffixes, masks, prefix, ["basket"], "inner")
        .withColumn(extension, explode("tail"))
        .filter(f"getbit(mask, int({extension} & 63)) = 1")
    )
    return lookup(
        candidates.select("basket", *item_columns),
        frequent,
        item_columns,
        ["basket"],
        "inner",
    )


def _build_wide_suffixes(
    wide: DataFrame,
    frequent: DataFrame,
    prefix: Sequence[str],
    block_size: int,
    baskets_per_task: int,
) -> DataFrame:
    """Build suffixes for the ``frequent`` itemsets in wide baskets; see :func:`_build_suffixes`.

    Each suffix is split into rows of bounded size: a basket's siblings are hashed into blocks of
    about ``block_size``, and the pairs of blocks are distributed across tasks.
    """
    *parent, last_item = prefix
    group_keys = ["basket", *parent]
    occurrences = materialize(
        lookup(wide, frequent.select(*prefix), prefix, ["basket"], "left_semi")
    )
    block_count = ceil(count("*") / max(block_size, 1))
    blocks_per_group = materialize(
        occurrences.groupBy(group_keys).agg(block_count.alias("blocks"))
    )
    salt_buckets = ceil(col("baskets") / baskets_per_task).alias("pieces")
    blocks = materialize(
        lookup(occurrences, blocks_per_group, group_keys, [last_item], "inner")
        .groupBy(
            *group_keys,
            "blocks",
            pmod(xxhash64(last_item), col("blocks")).alias("block"),
        )
        .agg(collect_list(struct(last_item, salt_buckets)).alias("heads"))
    )
    replicated = blocks.selectExpr(
        *group_keys,
        "block AS other",
        f"heads.{last_item} AS ids",
        "explode(sequence(0, blocks - 1)) AS block",
    )
    num_tasks = int(wide.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    block_pairs = blocks.join(replicated, [*group_keys, "block"]).repartition(
        num_tasks, *group_keys, "block", "other"
    )
    return (
        block_pairs.selectExpr(*group_keys, "ids", "inline(heads)")
        .selectExpr(
            *group_keys,
            last_item,
            "pieces",
            f"filter(ids, id -> id > {last_item}) AS tail",
        )
        .filter("size(tail) > 0")
    )


def _count_with_wide_baskets(
    suffixes: DataFrame,
    wide: DataFrame,
    wide_supports: DataFrame,
    wide_items: DataFrame,
    item_columns: Sequence[str],
    min_baskets: int,
) -> tuple[DataFrame, DataFrame]:
    """Return support counts over all baskets, and the wide-basket occurrences no suffix covers.

    An itemset is joined from its prefix and the sibling that ends in its extension. If either is
    infrequent in wide baskets, the itemset is in no wide suffix, so the few wide baskets that
    contain the rarer of the two are probed for the remaining item.
    """
    *prefix, extension = item_columns
    *parent, last_item = prefix
    with_support = lookup(suffixes, wide_supports, prefix, ["basket"])
    required_support = expr(f"{min_baskets} - nvl(holders, 0)")
    counts = _count_extensions(
        with_support, item_columns, required_support, _estimate_counting_tasks(suffixes)
    )
    sibling_supports = wide_supports.toDF(*parent, extension, "sibling_holders")
    candidates = lookup_all(
        materialize(counts),
        [(wide_supports, prefix), (sibling_supports, [*parent, extension])],
        spread=item_columns,
    )
    max_wide_support = expr("least(nvl(holders, 0), nvl(sibling_holders, 0))")
    to_probe = candidates.filter(
        (max_wide_support < min_baskets)
        & (col("baskets") + max_wide_support >= min_baskets)
    )
    item_pair = f"if(holders <= sibling_holders, array({last_item}, {extension}), array({extension}, {last_item}))"
    probe_keys = materialize(
        to_probe.selectExpr(
            *item_columns, f"{item_pair}[0] AS held", f"{item_pair}[1] AS sought"
        )
    )
    occurrences = wide.selectExpr("basket", *parent, f"{last_item} AS held")
    probes = materialize(
        lookup(probe_keys, occurrences, [*parent, "held"], ["sought"], "inner")
    )
    contents = wide_items.toDF("basket", "sought")
    matches = lookup(
        probes, contents, contents.columns, item_columns, "left_semi"
    ).select("basket", *item_columns)
    combined_counts = candidates.select(*item_columns, "baskets").union(
        matches.select(*item_columns, lit(1))
    )
    return (
        combined_counts.groupBy(*item_columns).agg(F.sum("baskets").alias("baskets")),
        matches,
    )


def _decode_with_lift(
    frequent: DataFrame,
    item_columns: Sequence[str],
    items: DataFrame,
    basket_count: int,
) -> DataFrame:
    """Map encoded item ids back to the original items and add the lift."""
    supports = items.select("item_1", "item", col("baskets") / basket_count)
    decoded = lookup_all(
        frequent,
        [
            (supports.toDF(column, f"{column}_name", f"{column}_share"), [column])
            for column in item_columns
        ],
        spread=item_columns,
    )
    expected_support = " * ".join(f"{column}_share" for column in item_columns)
    return decoded.select(
        sort_array(array(*(f"{column}_name" for column in item_columns))).alias(
            "items"
        ),
        "baskets",
        expr(f"baskets / {basket_count} / ({expected_support}) AS lift"),
    )
