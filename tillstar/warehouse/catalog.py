"""Register the star schema's five tables and five KPI views for SQL access."""

import hashlib
from collections.abc import Mapping
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from tillstar.operators.joins import fits_broadcast
from tillstar.session import run_concurrently
from tillstar.storage.store import Store, Table, to_ddl
from tillstar.warehouse.schema import FACT_SALES, STAR_TABLES
from tillstar.warehouse.star import Star

# SQL equivalents of the functions in `analysis.kpis`. Each view aggregates the fact table by its
# integer keys before joining the dimensions, so hot keys cannot skew the joins.
KPI_VIEWS = {
    "vw_daily_revenue": """
        WITH days AS (
            SELECT date_key, source, count(DISTINCT invoice_no) AS total_orders,
                   sum(quantity) AS total_units_sold, sum(total_revenue) AS total_revenue
            FROM {fact_sales} WHERE is_return = 0 GROUP BY date_key, source)
        SELECT full_date, year, month, source, total_orders, total_units_sold, total_revenue
        FROM days JOIN {dim_date} USING (date_key)""",
    "vw_top_products": """
        WITH sold AS (
            SELECT product_key, sum(quantity) AS total_units_sold,
                   sum(total_revenue) AS total_revenue, count(DISTINCT invoice_no) AS total_orders
            FROM {fact_sales} WHERE is_return = 0 GROUP BY product_key)
        SELECT stock_code, description, category, total_units_sold, total_revenue, total_orders
        FROM sold JOIN {dim_product} USING (product_key)
        ORDER BY total_revenue DESC, stock_code""",
    "vw_revenue_by_country": """
        WITH markets AS (
            SELECT geography_key, int(date_key div 10000) AS year,
                   sum(total_revenue) AS total_revenue,
                   count(DISTINCT customer_key) AS unique_customers,
                   count(DISTINCT invoice_no) AS total_orders
            FROM {fact_sales} WHERE is_return = 0 GROUP BY ALL)
        SELECT country, region, year, total_revenue, unique_customers, total_orders
        FROM markets JOIN {dim_geography} USING (geography_key)""",
    "vw_return_rate": """
        WITH traded AS (
            SELECT product_key, count(*) AS line_count, count_if(is_return = 1) AS return_count
            FROM {fact_sales} GROUP BY product_key)
        SELECT stock_code, description, line_count - return_count AS sales_count, return_count,
               CAST((20000 * return_count + line_count) div (2 * line_count) * 0.01
                    AS decimal(5,2)) AS return_rate_pct
        FROM traded JOIN {dim_product} USING (product_key)""",
    "vw_monthly_trend": """
        WITH days AS (
            SELECT date_key, sum(total_revenue) AS revenue, sum(quantity) AS units
            FROM {fact_sales} WHERE is_return = 0 GROUP BY date_key)
        SELECT year, month, month_name, CAST(sum(revenue) AS decimal(22,2)) AS total_revenue,
               sum(units) AS total_units
        FROM days JOIN {dim_date} USING (date_key)
        GROUP BY ALL ORDER BY year, month""",
}


def register_session_views(star: Star) -> None:
    """Register the tables and KPI views as temporary views in the current session.

    Dimensions whose measured size is small enough get a broadcast hint, so ad hoc joins avoid
    shuffling the fact table and are not skewed by its hot keys.
    """
    spark = star[FACT_SALES].sparkSession

    def register_view(table: Table) -> None:
        df = star[table].select(*table.columns)
        should_broadcast = table is not FACT_SALES and fits_broadcast(df)
        (broadcast(df) if should_broadcast else df).createOrReplaceTempView(table.name)

    run_concurrently(spark, *(partial(register_view, table) for table in STAR_TABLES))
    table_refs = {table.name: table.name for table in STAR_TABLES}
    for view, statement in KPI_VIEWS.items():
        spark.sql(statement.format(**table_refs)).createOrReplaceTempView(view)


def run_sql(
    star: Star, statement: str, parameters: Mapping[str, Any] | None = None
) -> DataFrame:
    """Run SQL against the star schema. ``:name`` parameters are bound, not interpolated."""
    register_session_views(star)
    return star[FACT_SALES].sparkSession.sql(statement, args=dict(parameters or {}))


def default_database(store: Store) -> str:
    """Return a database name unique to the store, derived from a hash of its root path."""
    return f"retail_{hashlib.sha256(store.root.encode()).hexdigest()[:12]}"


def publish(store: Store, database: str, *others: Table) -> None:
    """Register the star tables and ``others`` in the catalog if absent, and refresh the KPI views.

    The tables are external and their partitions map directly to the committed folders, so
    logically deleted fact rows are purged first. Republish after a load to expose its rows.
    """
    spark = store.spark
    store.purge(FACT_SALES)
    store.commit()
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)}"
        f" LOCATION {_quote_literal(f'{store.root}/_database')}"
    )
    for table in (*STAR_TABLES, *others):
        _register_table(store, table, qualified_name(database, table.name))
    create_kpi_views(spark, database)


def create_kpi_views(
    spark: SparkSession, database: str, prefix: str = "", **overrides: str
) -> None:
    """Create or replace the KPI views. ``overrides`` maps table names to replacement subqueries."""
    table_refs = {
        table.name: qualified_name(database, table.name) for table in STAR_TABLES
    } | overrides
    for view, statement in KPI_VIEWS.items():
        definition = statement.format(**table_refs)
        spark.sql(
            f"CREATE OR REPLACE VIEW {qualified_name(database, prefix + view)} AS {definition}"
        )


def qualified_name(database: str, name: str) -> str:
    """Return the quoted, database-qualified name of a table or view."""
    return f"{_quote_identifier(database)}.{_quote_identifier(name)}"


def _register_table(store: Store, table: Table, name: str) -> None:
    spark = store.spark
    location = f"{store.root}/{table.name}"
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({to_ddl({**table.columns, **table.partition_columns})})"
        f" USING parquet PARTITIONED BY ({', '.join(table.partition_columns)})"
        f" LOCATION {_quote_literal(location)} TBLPROPERTIES ('tillstar.folder' = {_quote_literal(location)})"
    )
    if (
        spark.sql(f"SHOW TBLPROPERTIES {name} ('tillstar.folder')").first()["value"]
        != location
    ):
        raise ValueError(
            f"{name} already exists and belongs to other data than {location}"
        )

    registered = {row[0] for row in spark.sql(f"SHOW PARTITIONS {name}").collect()}
    committed = set(store.folders(table))
    if stale := registered - committed:
        spark.sql(
            f"ALTER TABLE {name} DROP {', '.join(map(_partition_spec, sorted(stale)))}"
        )
    if missing := committed - registered:
        spark.sql(
            f"ALTER TABLE {name} ADD {' '.join(map(_partition_spec, sorted(missing)))}"
        )


def _partition_spec(folder: str) -> str:
    pairs = (segment.split("=") for segment in folder.split("/"))
    return f"PARTITION ({', '.join(f'{column} = {_quote_literal(value)}' for column, value in pairs)})"


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
