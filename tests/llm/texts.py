"""Helpers for building small synthetic test corpora."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Names that collide with the operators' internal columns or require quoting.
CONFLICTING_COLUMN_NAMES = (
    "document",
    "row",
    "record",
    "place",
    "position",
    "count",
    "_salt",
    "a.b",
    "c`d",
)


def words(seed: int, count: int) -> list[str]:
    """Generate synthetic words, about a third of which are common stop words."""
    rng = random.Random(seed)
    syllables = "ta ne ri mo su ka lé pi do gu ba ve zo hi ju".split()

    def make_word() -> str:
        if rng.random() < 0.3:
            return rng.choice(["the", "of", "and", "to", "a", "in"])
        return "".join(rng.choices(syllables, k=rng.randint(2, 4)))

    return [make_word() for _ in range(count)]


def make_sentence(seed: int, count: int = 25) -> str:
    return " ".join(words(seed, count)).capitalize() + "."


def make_prose(seed: int, lines: int = 4) -> str:
    return "\n".join(make_sentence(1000 * seed + line) for line in range(lines))


def table(spark: SparkSession, rows, **column_types: str) -> DataFrame:
    """Create a DataFrame with at most two partitions from rows and per-column Arrow types."""
    arrow_table = pa.Table.from_pylist(
        [dict(zip(column_types, row)) for row in rows], pa.schema(column_types)
    )
    return spark.createDataFrame(arrow_table).coalesce(2)


def documents(spark: SparkSession, rows) -> DataFrame:
    return table(spark, rows, doc_id="int64", text="string")


def pages(spark: SparkSession, rows) -> DataFrame:
    return table(spark, rows, page_id="int64", url="string", html="string")


def read_input_rows(tables_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{tables_dir}/{table_name}.parquet").to_pylist()


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES))


def has_clashing_columns(row) -> bool:
    return all(row[name] == name for name in CONFLICTING_COLUMN_NAMES)
