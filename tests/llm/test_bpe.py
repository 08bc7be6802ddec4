"""Tests for byte-level BPE, using tiktoken as the reference implementation."""

import hashlib
import random
from itertools import product

import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql.functions import col

from tests.llm.texts import (
    documents,
    read_input_rows,
    has_clashing_columns,
    make_prose,
    with_conflicting_columns,
)
from tillstar.llm import bpe
from tillstar.llm.merge_replay import MergeTable, replay_merges


def build_tiktoken_encoding(vocabulary: bpe.Vocabulary) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "test",
        pat_str=vocabulary.pattern,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.load_vocabulary()


@pytest.mark.parametrize("seed", range(20))
def test_replay_matches_tiktoken_when_merge_creates_lower_rank_pair(seed):
    rng = random.Random(seed)
    multibyte_tokens = [
        bytes(letters) for size in (2, 3, 4) for letters in product(b"abc", repeat=size)
    ]
    tokens = [bytes([byte]) for byte in range(256)] + rng.sample(multibyte_tokens, 50)
    ranks = {token: rank for rank, token in enumerate(tokens)}
    words = ["".join(rng.choices("abc", k=rng.randint(1, 40))) for _ in range(300)]
    expected = build_tiktoken_encoding(bpe.Vocabulary(ranks)).encode_ordinary_batch(
        words, num_threads=1
    )
    assert (
        replay_merges(pa.array(words, pa.binary()), MergeTable.of(ranks)).to_pylist()
        == expected
    )


def test_edge_case_texts_match_tiktoken_and_round_trip(spark, vocabulary):
    rng = random.Random(1)
    characters = "ab 's\n\t\r\x00\x0b\x1c\x1f\x85\xa0 ​　﻿é́ß漢字😀٣½Ⅳ1.-"
    texts = [
        None,
        "",
        " ",
        "<|endoftext|>",
        "a" * 20_001,
        make_prose(1, 400) * 20,
        "twice",
        "twice",
    ]
    texts += ["".join(rng.choices(characters, k=40)) for _ in range(300)]
    docs = with_conflicting_columns(documents(spark, enumerate(texts)))
    rows = sorted(bpe.with_round_trip(docs, vocabulary).collect())
    encoding = build_tiktoken_encoding(vocabulary)
    assert [row.token_ids for row in rows] == [
        encoding.encode_ordinary(t or "") for t in texts
    ]
    assert [row.decoded_sha256 for row in rows] == [
        sha256(text or "") for text in texts
    ]
    assert all(map(has_clashing_columns, rows))
    assert bpe.with_round_trip(docs.limit(0), vocabulary).collect() == []
    assert (
        bpe.with_round_trip(docs.filter("text IS NULL"), vocabulary).first().token_ids
        == []
    )


def test_unknown_ids_decode_to_null(spark, vocabulary):
    known_id = vocabulary.ranks[b"a"]
    token_ids_df = spark.sql(
        f"SELECT explode(array(array({known_id}), array(), NULL, array({known_id}, -1),"
        " array(99999), array(NULL))) AS ids"
    )
    decoded = token_ids_df.select(
        bpe.decode_token_ids(col("ids"), vocabulary)
    ).collect()
    assert [row[0] for row in decoded] == [b"a", b"", None, None, None, None]


def test_vocabulary_must_cover_every_byte():
    with pytest.raises(ValueError):
        bpe.Vocabulary({b"a": 0})


def test_tokenize_documents_returns_expected_counts_and_hashes(
    spark, medium_tables, vocabulary
):
    expected = []
    encoding = build_tiktoken_encoding(vocabulary)
    for row in read_input_rows(medium_tables, "documents"):
        ids = encoding.encode_ordinary(row["text"])
        expected.append(
            (
                row["doc_id"],
                len(ids),
                sha256(",".join(map(str, ids))),
                sha256(row["text"]),
            )
        )
    assert sorted(bpe.tokenize_documents(spark, medium_tables).collect()) == expected


def test_round_trip_evaluates_single_python_udf(spark):
    byte_vocabulary = bpe.Vocabulary({bytes([byte]): byte for byte in range(256)})
    result_df = bpe.with_round_trip(documents(spark, [(1, "ab")]), byte_vocabulary)
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("EvalPython") == plan.count("round_trip(") == 1
    assert result_df.first().token_ids == [97, 98]
