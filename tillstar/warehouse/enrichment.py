"""Enrich dimensions with attributes that invoice lines do not provide.

Each lookup table is first deduplicated on its join key, so enrichment never adds or drops members
or changes their surrogate keys. Rerunning it with newer reference data only refreshes the values.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_distinct, isnotnull, when

from tillstar import conventions
from tillstar.functions.codes import normalize_spelling
from tillstar.operators.latest import keep_last
from tillstar.registry import query
from tillstar.sources.tables import current_catalog, read_table
from tillstar.storage.store import Revision, Store, Table
from tillstar.storage.workspace import new_folder
from tillstar.warehouse.dimensions import (
    calendar,
    geography_members,
    assign_surrogate_keys,
    product_members,
)
from tillstar.warehouse.lines import read_shop_lines
from tillstar.warehouse.schema import DIM_DATE, DIM_GEOGRAPHY, DIM_PRODUCT


def with_categories(
    dim_product: DataFrame, catalog: DataFrame, feed: DataFrame
) -> DataFrame:
    """Add ``category``, ``category_source`` and ``list_price``.

    The current catalog entry takes precedence. If it has no category, fall back to the latest
    marketplace event with a non-null category.
    """
    catalog_entries = current_catalog(catalog.drop("description")).selectExpr(
        "stock_code", "category AS catalog_category", "list_price"
    )
    events = feed.filter("category IS NOT NULL").selectExpr(
        "stock_code", "event_id", "category AS listed_category"
    )
    latest_listings = keep_last(events, ["stock_code"], ["event_id"]).drop("event_id")
    category_source = when(isnotnull("catalog_category"), "catalog").when(
        isnotnull("listed_category"), conventions.MARKETPLACE
    )
    return (
        dim_product.drop("list_price")
        .join(catalog_entries, "stock_code", "left")
        .join(latest_listings, "stock_code", "left")
        .withColumn("category", coalesce("catalog_category", "listed_category"))
        .withColumn("category_source", category_source)
        .drop("catalog_category", "listed_category")
    )


def with_regions(dim_geography: DataFrame, countries: DataFrame) -> DataFrame:
    """Add ``region``, ``iso_code`` and ``matched`` from each country's latest lookup entry.

    The lookup is maintained manually, so country names are normalized before joining. An existing
    shipping region takes precedence.
    """
    country_key = normalize_spelling(col("country"))
    entries = countries.select(
        country_key.alias("spelling"), "lookup_id", "iso_code", "sales_region"
    )
    return (
        dim_geography.drop("iso_code")
        .withColumn("spelling", country_key)
        .join(keep_last(entries, ["spelling"], ["lookup_id"]), "spelling", "left")
        .withColumn("region", coalesce("ship_region", "sales_region"))
        .withColumn("matched", isnotnull("lookup_id"))
        .drop("spelling", "lookup_id", "sales_region")
    )


def with_holidays(
    dim_date: DataFrame, holidays: DataFrame, home: str = conventions.HOME_COUNTRY
) -> DataFrame:
    """Add the home country's ``is_holiday`` and ``holiday_name``, and ``countries_on_holiday``."""
    is_home_country = col("country") == home
    holidays_by_date = holidays.groupBy(col("holiday_date").alias("full_date")).agg(
        F.max(is_home_country.cast("int")).alias("is_holiday"),
        F.min(when(is_home_country, col("holiday_name"))).alias("holiday_name"),
        count_distinct("country").alias("countries_on_holiday"),
    )
    return (
        dim_date.drop("is_holiday", *DIM_DATE.extras)
        .join(holidays_by_date, "full_date", "left")
        .fillna(0, ["is_holiday", "countries_on_holiday"])
    )


def update_dimension(store: Store, table: Table, enrich: Revision) -> None:
    """Overwrite a stored dimension with its enriched version in a single commit."""
    store.replace(table, enrich(store.read(table, extras=True)))
    store.commit()


def _enrich_dimension(
    table: Table, members: DataFrame, target: str | None, enrich: Revision
) -> DataFrame:
    """Enrich the dimension stored at ``target``, initializing it from ``members`` if missing."""
    store = Store(
        members.sparkSession, target or new_folder(members.sparkSession, table.name)
    )
    if not store.folders(table):
        store.append(table, assign_surrogate_keys(table, members))
        store.commit()
    update_dimension(store, table, enrich)
    return store.read(table, extras=True)


@query
def enrich_dim_product(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Enrich stored products with a category and list price from the catalog or marketplace."""
    enrich = partial(
        with_categories,
        catalog=read_table(spark, data_dir, "product_catalog"),
        feed=read_table(spark, data_dir, "marketplace_lines"),
    )
    enriched = _enrich_dimension(
        DIM_PRODUCT, product_members(read_shop_lines(spark, data_dir)), target, enrich
    )
    return enriched.select(
        "stock_code", "description", "category", "category_source", "list_price"
    )


@query
def enrich_dim_geography(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Enrich stored countries with a sales region and two-letter ISO code from the lookup table."""
    members = geography_members(read_shop_lines(spark, data_dir))
    enrich = partial(
        with_regions, countries=read_table(spark, data_dir, "country_lookup")
    )
    enriched = _enrich_dimension(DIM_GEOGRAPHY, members, target, enrich)
    return enriched.select(*DIM_GEOGRAPHY.columns, "matched")


@query
def enrich_dim_date(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    home: str = conventions.HOME_COUNTRY,
) -> DataFrame:
    """Flag the home country's public holidays in the stored date dimension."""
    holidays = read_table(spark, data_dir, "holiday_calendar")
    enrich = partial(with_holidays, holidays=holidays, home=home)
    enriched = _enrich_dimension(
        DIM_DATE, calendar(read_shop_lines(spark, data_dir)), target, enrich
    )
    return enriched.select("date_key", "full_date", "is_holiday", *DIM_DATE.extras)
