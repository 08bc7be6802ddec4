"""Batching helpers that limit Python worker memory by processing a few MB of text at a time."""

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

_MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

_WHITE_SPACE = re.compile(rb"\s|\Z")


def limit_arrow_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to 4 MB unless the session already configures a size."""
    if spark.conf.get(_MAX_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_KEY, "4m")


def blocks(
    texts: pa.Array, block_bytes: int = 1 << 20
) -> Iterator[tuple[int, list[bytes]]]:
    """Yield ``(start_index, texts)`` for consecutive blocks, without splitting any text.

    A block may exceed ``block_bytes``, but by less than the size of one text.
    """
    sizes = pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)
    block_ids = (np.cumsum(sizes) - sizes) // block_bytes
    starts = np.flatnonzero(np.diff(block_ids, prepend=-1)).tolist()
    for start, end in zip(starts, [*starts[1:], len(texts)]):
        yield start, texts[start:end].to_pylist()


def pieces(text: bytes, chunk_bytes: int = 1 << 20) -> Iterator[bytes]:
    """Split text at whitespace into chunks of roughly ``chunk_bytes``."""
    start = 0
    while start < len(text):
        end = _WHITE_SPACE.search(text, start + chunk_bytes).end()
        yield text[start:end]
        start = end
