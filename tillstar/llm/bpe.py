"""Byte-level BPE tokenization using vectorized merges.

Texts are pre-tokenized into words, and the vocabulary's merges are applied to the distinct words
(see ``merge_replay``). Each task encodes its own partition, one block at a time. This repeats
some work for common words but avoids shuffling every word occurrence.
"""

import base64
import hashlib
import os
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import islice
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, arrow_udf, col, sha2, size

from tillstar.errors import JobError
from tillstar.llm.batches import blocks, limit_arrow_batches
from tillstar.llm.corpus import read_corpus_table, utf8
from tillstar.llm.merge_replay import MergeTable, replay_merges

DEFAULT_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"

# Pre-tokenization regex used by the public byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_BLOCK_BYTES = 6 << 20
_WORDS_PER_BATCH = 1 << 18


@dataclass(frozen=True)
class Vocabulary:
    """A BPE vocabulary. Each token's rank is both its ID and its merge priority."""

    ranks: Mapping[bytes, int]
    pattern: str = SPLIT_PATTERN

    def __post_init__(self):
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes"
            )

    @cached_property
    def table(self) -> MergeTable:
        """The merge table that is sent to executors."""
        return MergeTable.of(self.ranks)


def load_vocabulary(
    path: str | None = None, pattern: str = SPLIT_PATTERN
) -> Vocabulary:
    """Read a local file of ``base64-token rank`` lines, by default from ``$TOKENIZER_DIR``."""
    if path is None:
        if "TOKENIZER_DIR" not in os.environ:
            raise JobError("Give the path of a ranks file, or set TOKENIZER_DIR")
        path = os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS_FILE)
    entries = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
    return Vocabulary(
        {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
    )


def _encode(texts: pa.Array, pattern: str, table: MergeTable) -> pa.ListArray:
    text_blocks = blocks(texts, _BLOCK_BYTES)
    return pa.concat_arrays(
        [_encode_block(block, pattern, table) for _, block in text_blocks]
    )


def _decode(id_lists: pa.ListArray, tokens: pa.BinaryArray) -> pa.BinaryArray:
    ids = id_lists.values
    valid_ids = pc.if_else(
        pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(tokens))), ids, None
    )
    texts = pc.binary_join(
        pa.ListArray.from_arrays(id_lists.offsets, tokens.take(valid_ids)), b""
    )
    return pc.if_else(id_lists.is_valid(), texts, None)


def _encode_block(
    texts: Sequence[bytes], pattern: str, table: MergeTable
) -> pa.ListArray:
    doc_words = [_pretokenize(text.decode(errors="replace"), pattern) for text in texts]
    words = pa.concat_arrays(doc_words).dictionary_encode()
    encoded = replay_merges(words.dictionary, table).take(words.indices)
    offsets = encoded.offsets.take(np.cumsum([0, *map(len, doc_words)]))
    return pa.ListArray.from_arrays(offsets, encoded.values)


def _pretokenize(text: str, pattern: str) -> pa.BinaryArray:
    splitter = regex.compile(pattern)
    if len(text) <= _WORDS_PER_BATCH:
        return pa.array(splitter.findall(text, concurrent=False), pa.binary())
    # Batch long texts: holding every word as a Python object takes many times the text's size.
    words = (match[0] for match in splitter.finditer(text))
    chunks = [pa.array([], pa.binary())]
    while batch := list(islice(words, _WORDS_PER_BATCH)):
        chunks.append(pa.array(batch, pa.binary()))
    return pa.concat_arrays(chunks)


def encode_texts(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize each row's full ``text``, adding or replacing the ``token_ids`` column.

    Null or empty text produces an empty array. Special tokens are encoded as ordinary text.
    Ties between merges in a word are broken leftmost first. No rows are shuffled, dropped or merged.
    """
    limit_arrow_batches(docs.sparkSession)
    pattern = vocabulary.pattern
    table = vocabulary.table

    @arrow_udf("array<int>")
    def encode_udf(texts: pa.Array) -> pa.Array:
        return _encode(texts, pattern, table)

    # Mark as nondeterministic so Spark doesn't encode again when another Python UDF reads the IDs.
    return docs.withColumn("token_ids", encode_udf.asNondeterministic()(utf8()))


def decode_token_ids(token_ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode token IDs to bytes. Return null if the array is null or any ID is null or unknown."""
    tokens = vocabulary.table.tokens

    @arrow_udf("binary")
    def decode_udf(id_lists: pa.Array) -> pa.Array:
        return _decode(id_lists, tokens)

    return decode_udf(token_ids)


def with_round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize like :func:`encode_texts`, also adding ``n_tokens`` and ``decoded_sha256``.

    ``decoded_sha256`` is the digest of the decoded token IDs. A single UDF encodes and decodes,
    because chaining two would use two Python workers per task.
    """
    limit_arrow_batches(docs.sparkSession)
    pattern = vocabulary.pattern
    table = vocabulary.table

    @arrow_udf("ids array<int>, digest string")
    def round_trip_udf(texts: pa.Array) -> pa.Array:
        ids = _encode(texts, pattern, table)
        digests = [
            hashlib.sha256(text.as_py()).hexdigest()
            for text in _decode(ids, table.tokens)
        ]
        return pa.StructArray.from_arrays(
            [ids, pa.array(digests, pa.string())], ["ids", "digest"]
        )

    result = round_trip_udf(utf8())
    return docs.withColumns(
        {
            "token_ids": result["ids"],
            "n_tokens": size(result["ids"]).cast("long"),
            "decoded_sha256": result["digest"],
        }
    )


def tokenize_documents(
    spark: SparkSession, data_dir: str, ranks: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token IDs and decoded text."""
    docs = read_corpus_table(spark, data_dir, "documents")
    ids_csv = array_join(col("token_ids").cast("array<string>"), ",")
    return with_round_trip(docs, load_vocabulary(ranks)).select(
        "doc_id", "n_tokens", sha2(ids_csv, 256).alias("ids_sha256"), "decoded_sha256"
    )
