"""Recommend products that a customer has not purchased but similar customers have.

Label propagation on the customer-product graph assigns each customer to a community (``taste``).
Products are ranked by popularity within each community and globally; ``shelf`` identifies the
ranking and ``place`` is the rank within it. A product's score is the higher of its community and
global purchase shares. The best unpurchased products are therefore at the top of those two
rankings, which gives an exact top-k without a customer-product or product-product cross join.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    lit,
    max_by,
    row_number,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from tillstar.models.evaluation import publish_model
from tillstar.operators.joins import lookup
from tillstar.operators.ordering import running_sum, with_running_aggregates
from tillstar.registry import query
from tillstar.session import run_concurrently
from tillstar.storage.store import Store
from tillstar.storage.workspace import materialize, new_folder
from tillstar.warehouse.lines import (
    is_known_customer,
    is_product,
    is_sale,
    read_shop_lines,
)

PROPAGATION_PASSES = 2

# Pseudo-count added to each community's purchase volume to down-weight very small communities.
VOLUME_PRIOR = 100

# Sentinel for the global ranking. Community labels are non-negative hashes, so it cannot collide.
GLOBAL_COMMUNITY = -1

_CUSTOMER_PRODUCT_KEY = ["customer_id", "stock_code"]
_CUSTOMER_COMMUNITY_KEY = ["customer_id", "shelf"]
_RANKS_PER_ROW = 4096

# Number of top ranks that fit in a single bigint bitmask.
_TOP_RANKS = 64


def taste_groups(purchases: DataFrame, passes: int = PROPAGATION_PASSES) -> DataFrame:
    """Assign each customer a community (``taste``) from materialized, distinct purchase pairs.

    Labels are initialised to the MinHash of each customer's products, which similar customers
    tend to share. They then propagate alternately to products and back to customers.
    """
    initial_label = F.min(shiftrightunsigned(xxhash64("stock_code"), 1))
    customers = materialize(
        purchases.groupBy("customer_id").agg(initial_label.alias("taste"))
    )
    for _ in range(passes):
        products = _propagate_labels(purchases, customers, "customer_id", "stock_code")
        customers = _propagate_labels(purchases, products, "stock_code", "customer_id")
    return customers


def generate_candidates(
    purchases: DataFrame, communities: DataFrame, top_k: int
) -> DataFrame:
    """Return each customer's ``top_k`` unpurchased products per ranking (community and global)."""
    community_ids = explode(array("taste", lit(GLOBAL_COMMUNITY))).alias("shelf")
    labelled = materialize(
        lookup(purchases, communities, ["customer_id"], spread=["stock_code"])
    )
    community_purchases = labelled.select(*_CUSTOMER_PRODUCT_KEY, community_ids)
    rankings = _rank_community_products(community_purchases)
    ranks = rankings.select("shelf", "stock_code", "place")
    unpurchased = _unpurchased_ranks(
        community_purchases,
        communities.select("customer_id", community_ids),
        ranks,
        top_k,
    )
    return materialize(
        lookup(unpurchased, rankings, ["shelf", "place"], ["customer_id"], how="inner")
    )


def select_top_candidates(candidates: DataFrame, top_k: int) -> DataFrame:
    """Keep the ``top_k`` per customer from :func:`generate_candidates`; ``position`` is 1-based."""
    score_window = Window.partitionBy("customer_id").orderBy(
        desc("score"), "stock_code"
    )
    return (
        candidates.groupBy(_CUSTOMER_PRODUCT_KEY)
        .agg(F.max("score").alias("score"))
        .withColumn("position", row_number().over(score_window))
        .filter(col("position") <= top_k)
        .select("customer_id", "position", "stock_code", "score")
    )


def recommend(
    lines: DataFrame,
    cutoff: date,
    target: str,
    top_k: int = 10,
    passes: int = PROPAGATION_PASSES,
) -> DataFrame:
    """Save and return recommendations trained on purchases up to ``cutoff``.

    Evaluation counts the recommendations purchased after the cutoff, with a best-seller baseline.
    """
    sales = lines.filter(is_sale() & is_known_customer() & is_product())
    pairs = materialize(
        sales.groupBy(_CUSTOMER_PRODUCT_KEY).agg(
            (F.min("full_date") <= lit(cutoff)).alias("by_cutoff")
        )
    )
    purchases = pairs.filter("by_cutoff").select(_CUSTOMER_PRODUCT_KEY)
    holdout = pairs.filter("NOT by_cutoff")
    communities = taste_groups(purchases, passes)
    candidates = generate_candidates(purchases, communities, top_k)

    store = Store(lines.sparkSession, target)
    store.save_results(
        recommendations=select_top_candidates(candidates, top_k),
        taste_groups=communities,
    )
    recommendations = store.read_named("recommendations")
    best_sellers = select_top_candidates(
        candidates.filter(col("shelf") == GLOBAL_COMMUNITY), top_k
    )
    count_actions = (
        df.join(holdout, _CUSTOMER_PRODUCT_KEY, "left_semi").count
        for df in (recommendations, best_sellers)
    )
    hits, best_seller_hits = run_concurrently(store.spark, *count_actions)
    model = {"passes": passes, "volume_prior": VOLUME_PRIOR}
    publish_model(store, model, {"hits": hits, "best_seller_hits": best_seller_hits})
    return recommendations


def _propagate_labels(
    purchases: DataFrame, labels: DataFrame, src_col: str, dst_col: str
) -> DataFrame:
    """Assign each destination its most common source label, volume-discounted so none dominates."""
    votes = (
        lookup(purchases, labels, [src_col], spread=[dst_col])
        .groupBy(dst_col, "taste")
        .count()
    )
    votes_with_volume = _with_volume(votes, "taste", spread=dst_col)
    sort_key = struct(expr("count / sqrt(volume)"), "taste")
    return materialize(
        votes_with_volume.groupBy(dst_col).agg(max_by("taste", sort_key).alias("taste"))
    )


def _rank_community_products(purchases: DataFrame) -> DataFrame:
    """Rank each community's products by buyer count, returning ``place`` and ``score``."""
    counts = _with_volume(
        purchases.groupBy("shelf", "stock_code").count(), "shelf", "stock_code"
    )
    order_by = [desc("count"), "stock_code"]
    ranked = with_running_aggregates(
        counts, ["shelf"], order_by, place=running_sum(lit(1))
    )
    return materialize(
        ranked.selectExpr("shelf", "place", "stock_code", "count / volume AS score")
    )


def _with_volume(counts: DataFrame, group_col: str, spread: str) -> DataFrame:
    counts = materialize(counts)
    volumes = counts.groupBy(group_col).agg(
        (F.sum("count") + VOLUME_PRIOR).alias("volume")
    )
    return lookup(counts, materialize(volumes), [group_col], spread=[spread])


def _unpurchased_ranks(
    purchases: DataFrame, memberships: DataFrame, ranks: DataFrame, top_k: int
) -> DataFrame:
    """Return at least the first ``top_k`` unpurchased ranks per customer and community.

    Most customers have enough within the top ranks, so a bitmask of those purchases is sufficient.
    Only the remaining customers have all their purchases joined to the full rankings.
    """

    def get_purchased_ranks(df: DataFrame, rank_lookup: DataFrame) -> DataFrame:
        matched = lookup(
            df, rank_lookup, ["shelf", "stock_code"], ["customer_id"], "inner"
        )
        return matched.select(*_CUSTOMER_COMMUNITY_KEY, "place")

    top_purchased = get_purchased_ranks(
        purchases, ranks.filter(col("place") <= _TOP_RANKS)
    )
    bits = top_purchased.selectExpr(
        *_CUSTOMER_COMMUNITY_KEY, "shiftleft(1L, int(place - 1)) AS bit"
    )
    bitmasks = bits.union(
        memberships.selectExpr(*_CUSTOMER_COMMUNITY_KEY, "0L")
    ).groupBy(_CUSTOMER_COMMUNITY_KEY)
    bitmasks = materialize(bitmasks.agg(bit_or("bit").alias("owned")))
    depth = f"bit_count(owned) + {top_k}"
    unpurchased_expr = (
        f"filter(sequence(1, {depth}), place -> getbit(owned, place - 1) = 0)"
    )
    unpurchased = bitmasks.filter(f"{depth} BETWEEN 1 AND {_TOP_RANKS}").selectExpr(
        *_CUSTOMER_COMMUNITY_KEY,
        f"explode(CAST(slice({unpurchased_expr}, 1, {top_k}) AS array<bigint>)) AS place",
    )
    overflow_keys = bitmasks.filter(f"{depth} > {_TOP_RANKS}").select(
        _CUSTOMER_COMMUNITY_KEY
    )
    if overflow_keys.isEmpty():
        return unpurchased
    overflow_purchases = materialize(
        lookup(
            purchases,
            overflow_keys,
            _CUSTOMER_COMMUNITY_KEY,
            ["stock_code"],
            "left_semi",
        )
    )
    purchased = materialize(get_purchased_ranks(overflow_purchases, ranks))
    return unpurchased.union(
        _candidate_ranks(purchased, top_k).join(
            purchased, purchased.columns, "left_anti"
        )
    )


def _candidate_ranks(purchased: DataFrame, top_k: int) -> DataFrame:
    """Generate enough top ranks per customer and community to include ``top_k`` unpurchased ones.

    If a customer purchased n of the top d ranks and n + top_k <= d, the first n + top_k ranks
    include ``top_k`` unpurchased ones. A reseller who has purchased nearly everything needs the
    full ranking, so the ranks are split into ranges and repartitioned to avoid skew.
    """
    counts_by_depth = {
        d: count_if(col("place") <= d) for d in (2 * top_k, 8 * top_k, 64 * top_k)
    }
    qualifying_counts = (when(n + top_k <= d, n) for d, n in counts_by_depth.items())
    depths = purchased.groupBy("customer_id", "shelf").agg(
        (coalesce(*qualifying_counts, count("*")) + top_k).alias("depth")
    )
    rank_ranges = depths.selectExpr(
        "*", f"explode(sequence(1L, depth, {_RANKS_PER_ROW})) AS start"
    )
    return rank_ranges.repartition("customer_id", "shelf", "start").selectExpr(
        "customer_id",
        "shelf",
        f"explode(sequence(start, least(depth, start + {_RANKS_PER_ROW} - 1))) AS place",
    )


@query
def recommend_products(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    cutoff: date = date(2011, 9, 10),
) -> DataFrame:
    """Recommend ten unpurchased products per customer for upsell campaigns."""
    target = target or new_folder(spark, "recommendations")
    return recommend(read_shop_lines(spark, data_dir), cutoff, target)
