"""Validate the star schema in Spark against the constraints a relational database would enforce."""

import logging
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, expr, isnotnull, lit, stack

from tillstar.errors import IntegrityError
from tillstar.functions.money import MAX_STORED_PRICE
from tillstar.operators.dense_ids import id_block, id_bit
from tillstar.operators.summaries import summary_rows
from tillstar.session import run_concurrently
from tillstar.storage.store import Table
from tillstar.warehouse.schema import (
    DIMENSIONS,
    FACT_SALES,
    PRIMARY_KEY,
    TEXT_LIMITS,
    required_columns,
)
from tillstar.warehouse.star import Star

logger = logging.getLogger(__name__)

# These two rules only log a warning. Overlong strings are harmless in Parquet, and a price at the
# limit may have been rounded down by less than a cent to fit.
TOO_LONG = "too_long"
AT_LIMIT = "at_limit"

# The fact table's unique keys. The last column of each is an integer id.
_FACT_KEYS = ((PRIMARY_KEY[FACT_SALES],), FACT_SALES.key)


def find_violations(star: Star) -> dict[tuple[str, str, str], int]:
    """Count violating rows by table, rule and column, omitting rules that pass.

    The rules are ``required``, ``too_long``, ``at_limit``, ``repeated`` and ``orphan``. The fact
    table is scanned once, and again for each foreign key with orphans, to count the orphan rows.
    """

    def run_check(check) -> list:
        return check(star).collect()

    checks = (
        partial(run_check, check)
        for check in (
            _check_dimension_columns,
            _check_natural_keys,
            _check_surrogate_keys_and_fact,
        )
    )
    results = run_concurrently(star[FACT_SALES].sparkSession, *checks)
    violations = {
        (row[0], row[1], row[2]): row[3] for rows in results for row in rows if row[3]
    }
    for table in DIMENSIONS:
        if (rule := (FACT_SALES.name, "orphan", PRIMARY_KEY[table])) in violations:
            violations[rule] = _count_orphan_rows(star, table)
    return violations


def validate(star: Star) -> None:
    """Raise ``IntegrityError`` on any violation, except for the two warning-only rules."""
    errors = []
    for (table, rule, column), count in sorted(find_violations(star).items()):
        if rule == TOO_LONG:
            limit = TEXT_LIMITS[column]
            logger.warning(
                "%s.%s: %d values exceed %d characters", table, column, count, limit
            )
        elif rule == AT_LIMIT:
            logger.warning(
                "%s.%s: %d values are held at the type's limit", table, column, count
            )
        else:
            errors.append(f"{table}.{column} breaks '{rule}' in {count} rows")
    if errors:
        raise IntegrityError("; ".join(errors))


def _count_orphan_rows(star: Star, table: Table) -> int:
    key = PRIMARY_KEY[table]
    key_counts = star[FACT_SALES].filter(isnotnull(key)).groupBy(key).count()
    return key_counts.join(star[table], key, "left_anti").agg(F.sum("count")).first()[0]


def _make_violation(table: Table, rule: str, column: str, count: Column) -> dict:
    return {"table": table.name, "rule": rule, "column": column, "rows": count}


def _column_rules(table: Table) -> list[tuple[str, str, str]]:
    """Return each rule with its column and the SQL predicate that matches violating rows."""
    rules = [("required", name, f"{name} IS NULL") for name in required_columns(table)]
    rules += [
        (TOO_LONG, name, f"length({name}) > {limit}")
        for name, limit in TEXT_LIMITS.items()
        if name in table.columns
    ]
    if table is FACT_SALES:
        rules.append((AT_LIMIT, "unit_price", f"abs(unit_price) = {MAX_STORED_PRICE}"))
    return rules


def _check_dimension_columns(star: Star) -> DataFrame:
    def count_violations(table: Table) -> DataFrame:
        violation_structs = ", ".join(
            f"struct('{table.name}', '{rule}', '{name}', count_if({predicate}))"
            for rule, name, predicate in _column_rules(table)
        )
        return star[table].selectExpr(f"inline(array({violation_structs}))")

    return reduce(DataFrame.union, map(count_violations, DIMENSIONS))


def _check_surrogate_keys_and_fact(star: Star) -> DataFrame:
    """Check all surrogate keys and the fact table's columns in one skew-resistant aggregation.

    Each fact row is unpivoted into one entry per check (``topic``): the id block and bit of each
    foreign key and each unique key, plus a bitmask of the column rules it violates. Partial
    aggregation then lets a task shuffle one row per 64 keys. Orphans are counted as distinct keys
    here, not as rows.
    """
    rules = _column_rules(FACT_SALES)
    violation_mask = " + ".join(
        f"if({rule[2]}, {1 << bit}L, 0L)" for bit, rule in enumerate(rules)
    )
    no_scope, no_bit = lit(""), expr("0L")
    foreign_keys = (PRIMARY_KEY[table] for table in DIMENSIONS)
    entries = [
        (no_scope, id_block(key).cast("long"), id_bit(key)) for key in foreign_keys
    ]
    entries += [
        (concat(no_scope, *key[:-1]), id_block(key[-1]), id_bit(key[-1]))
        for key in _FACT_KEYS
    ]
    entries.append((no_scope, expr(f"nullif({violation_mask}, 0L)"), no_bit))
    stack_args = (
        col for check_id, entry in enumerate(entries) for col in (lit(check_id), *entry)
    )
    fact_entries = star[FACT_SALES].select(
        stack(lit(len(entries)), *stack_args).alias("topic", "scope", "key", "bit"),
        lit(False).alias("is_member"),
    )
    dim_entries = (
        star[table].select(lit(check_id), *entries[check_id], lit(True))
        for check_id, table in enumerate(DIMENSIONS)
    )
    key_stats = (
        reduce(DataFrame.union, dim_entries, fact_entries)
        .filter("key IS NOT NULL")
        .groupBy("topic", "scope", "key")
        .agg(
            expr("count_if(is_member) AS members"),
            expr("count_if(NOT is_member) AS uses"),
            expr("bit_or(if(is_member, bit, 0L)) AS held"),
            expr("bit_or(if(is_member, 0L, bit)) AS used"),
        )
    )

    def sum_for_check(
        value_expr: str, check_id: int, predicate: str = "true"
    ) -> Column:
        return expr(
            f"sum({value_expr}) FILTER (WHERE topic = {check_id} AND {predicate})"
        )

    report = []
    for check_id, table in enumerate(DIMENSIONS):
        key = PRIMARY_KEY[table]
        report.append(
            _make_violation(
                table,
                "repeated",
                key,
                sum_for_check("members - bit_count(held)", check_id),
            )
        )
        report.append(
            _make_violation(
                FACT_SALES,
                "orphan",
                key,
                sum_for_check("bit_count(used & ~held)", check_id),
            )
        )
    for check_id, key in enumerate(_FACT_KEYS, start=len(DIMENSIONS)):
        duplicate_count = sum_for_check("uses - bit_count(used)", check_id)
        report.append(
            _make_violation(FACT_SALES, "repeated", "+".join(key), duplicate_count)
        )
    for bit, (rule, column, _) in enumerate(rules):
        count = sum_for_check("uses", len(entries) - 1, f"getbit(key, {bit}) = 1")
        report.append(_make_violation(FACT_SALES, rule, column, count))
    return summary_rows(key_stats, report)


def _check_natural_keys(star: Star) -> DataFrame:
    natural_keys = (
        star[table].selectExpr(
            f"'{table.name}' AS dimension",
            f"to_json(struct({', '.join(table.key)})) AS key",
        )
        for table in DIMENSIONS
    )
    key_counts = (
        reduce(DataFrame.union, natural_keys).groupBy("dimension", "key").count()
    )
    return summary_rows(
        key_counts,
        (
            _make_violation(
                table,
                "repeated",
                "+".join(table.key),
                expr(f"sum(count - 1) FILTER (WHERE dimension = '{table.name}')"),
            )
            for table in DIMENSIONS
        ),
    )
