"""Rank and count unique integer ids without shuffling the full rows.

Ids are aggregated into one bitmap per block of 64 consecutive ids. For mostly consecutive ids this
reduces the data 64-fold before any shuffle, and no block can become a hot key.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, bit_or, expr, shiftright

from tillstar.operators.ordering import running_sum, with_running_aggregates
from tillstar.storage.workspace import materialize

BLOCK_COLUMN = "id_block"


def id_block(id_column: str) -> Column:
    """Return an id's block number, the :data:`BLOCK_COLUMN` join key of a rank index."""
    return shiftright(id_column, 6)


def id_bit(id_column: str) -> Column:
    """Return the bit mask for an id within its block."""
    return expr(f"shiftleft(1L, int({id_column} & 63))")


def id_bits(id_column: str) -> Column:
    """Aggregate a block's ids into a bitmap with one bit set per distinct id."""
    return bit_or(id_bit(id_column))


def find_missing_ids(rows: DataFrame, table: DataFrame, id_column: str) -> DataFrame:
    """Return the distinct non-null ids in ``rows`` that are missing from ``table``."""

    def build_bitmaps(ids: DataFrame, alias: str) -> DataFrame:
        return ids.groupBy(id_block(id_column).alias(BLOCK_COLUMN)).agg(
            id_bits(id_column).alias(alias)
        )

    missing_bits = "used & ~nvl(held, 0L)"
    id_type = dict(rows.dtypes)[id_column]
    return (
        build_bitmaps(rows, "used")
        .join(build_bitmaps(table, "held"), BLOCK_COLUMN, "left")
        .filter(f"({missing_bits}) != 0")
        .selectExpr(
            BLOCK_COLUMN,
            f"explode(filter(sequence(0, 63), n -> getbit({missing_bits}, n) = 1)) AS n",
        )
        .selectExpr(
            f"CAST(shiftleft({BLOCK_COLUMN}, 6) + n AS {id_type}) AS {id_column}"
        )
    )


def build_rank_index(rows: DataFrame, id_column: str) -> DataFrame:
    """Build an index of each block's id bitmap and the cumulative id count through that block."""
    blocks = rows.groupBy(id_block(id_column).alias(BLOCK_COLUMN))
    return index_blocks(blocks.agg(id_bits(id_column).alias("id_bits")))


def index_blocks(blocks: DataFrame) -> DataFrame:
    """Build a rank index from ids already aggregated into per-block ``id_bits`` bitmaps."""
    cumulative_count = running_sum(bit_count("id_bits"))
    return materialize(
        with_running_aggregates(
            blocks, [], [BLOCK_COLUMN], ids_through_block=cumulative_count
        )
    )


def id_count(index: DataFrame) -> int:
    """Return the number of ids in an index built by :func:`build_rank_index`."""
    return index.agg(F.max("ids_through_block")).first()[0] or 0


def id_rank(id_column: str) -> Column:
    """Return the 1-based rank of a row's id. The rank index must already be joined to the rows."""
    remaining_bits = f"shiftrightunsigned(id_bits, int({id_column} & 63))"
    return expr(f"ids_through_block - bit_count({remaining_bits}) + 1")
