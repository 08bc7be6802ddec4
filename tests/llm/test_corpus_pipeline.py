"""End-to-end pipeline tests on synthetic documents that exercise every stage."""

import hashlib

import pytest

import corpus_pipeline
from tests.llm.texts import (
    documents,
    has_clashing_columns,
    make_prose,
    make_sentence,
    table,
    with_conflicting_columns,
    words,
)

ITEM = make_sentence(77, 30)


def make_low_quality_text(seed: int) -> str:
    return " | ".join(words(seed, 80))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("corpus")
    rows = [
        *((n, make_prose(n) if n % 2 else make_low_quality_text(n)) for n in range(40)),
        (100, make_prose(1)),
        (101, f"{make_prose(101)}\n{make_prose(3).splitlines()[0][:-1]}"),
        (102, make_prose(5).replace("\n", " ")),
        (103, f"{make_prose(103)} {ITEM}"),
        (104, None),
        (105, ""),
        (None, make_prose(106)),
        *[(107, make_prose(107))] * 2,
    ]
    inputs = {
        "documents": with_conflicting_columns(documents(spark, rows)),
        "labels": table(
            spark, [(n, n % 2) for n in range(40)], doc_id="int64", quality="int32"
        ),
        "benchmark": table(spark, [(0, ITEM)], item_id="int64", text="string"),
    }
    for name, df in inputs.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def test_each_stage_produces_expected_output(spark, tables, target):
    result = corpus_pipeline.run(spark, tables, target).collect()
    expected = {n: make_prose(n) for n in [*range(1, 40, 2), 101, 107]} | {
        None: make_prose(106)
    }
    assert len(result) == len(expected)
    assert {row.doc_id: row.text for row in result} == expected
    assert all(
        row.decoded_sha256 == hashlib.sha256(row.text.encode()).hexdigest()
        for row in result
    )
    assert all(map(has_clashing_columns, result))

    input_df = spark.read.parquet(f"{tables}/documents.parquet")
    stage_dfs = [
        spark.read.parquet(f"{target}/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(df.dtypes == input_df.dtypes for df in stage_dfs)
    ids = [{row.doc_id for row in df.collect()} for df in [input_df, *stage_dfs]]
    dropped_ids = [before - after for before, after in zip(ids, ids[1:])]
    assert dropped_ids == [{*range(0, 40, 2), 104, 105}, {100}, {102}, {103}]


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_each_stage_handles_empty_input(spark, tables, target, stage):
    documents(spark, []).write.parquet(target)
    assert stage(spark, spark.read.parquet(target), tables).collect() == []
