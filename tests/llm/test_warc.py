"""Tests for reading and writing WARC files. The hand-written and corrupt archives are synthetic."""

import gzip
import hashlib
import io
import random
import tracemalloc
from collections import Counter
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import xxhash64

from tests.llm.texts import read_input_rows, pages, with_conflicting_columns
from tillstar.llm import warc
from tillstar.llm.warc_format import CHUNK_SCHEMA, read_chunks, write_record

THIRD_PARTY_WARC = (
    b"WARC/1.0\r\nwarc-type: warcinfo\r\nWARC-Record-ID: <urn:a>\r\n"
    b"Content-Length: 0\r\n\r\n\r\n\r\n"
    b"WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:b>\r\n"
    b"WARC-Target-URI: http://example.org/\r\n"
    b"Content-Type: application/http;\r\n msgtype=response\r\n"
    b"WARC-Payload-Digest: sha1:VL2MMHO4YXUKFWV63YHTWSBM3GXKSQ2N\r\nContent-Length: 24\r\n\r\n"
    b"HTTP/1.1 200 OK\r\n\r\nhello\r\n\r\n"
)


def sha1(text: str | None) -> str:
    return hashlib.sha1((text or "").encode()).hexdigest()


@pytest.mark.parametrize("pack", [bytes, gzip.compress])
def test_reads_third_party_archive_in_chunks_with_running_digests(pack):
    rows = list(read_chunks(io.BytesIO(pack(THIRD_PARTY_WARC)), chunk_bytes=2))
    assert [
        (row["record_id"], row["chunk_no"], row["data"], row["is_last"]) for row in rows
    ] == [
        ("<urn:a>", 0, b"", True),
        ("<urn:b>", 0, b"he", False),
        ("<urn:b>", 1, b"ll", False),
        ("<urn:b>", 2, b"o", True),
    ]
    assert [row["running_digest"] for row in rows] == list(
        map(sha1, ["", "he", "hell", "hello"])
    )


@pytest.mark.parametrize(
    "damaged",
    [
        THIRD_PARTY_WARC[:-6],
        THIRD_PARTY_WARC.replace(b"hello", b"jello"),
        THIRD_PARTY_WARC[:30],
        b"junk" + THIRD_PARTY_WARC,
    ],
)
def test_read_chunks_rejects_corrupt_archive(damaged):
    with pytest.raises(ValueError):
        list(read_chunks(io.BytesIO(damaged), 2))


@pytest.mark.parametrize("order", [[1, 3], [2, 1, 3], [1, 2], [1, 0]])
def test_write_record_rejects_missing_or_out_of_order_chunks(order):
    rows = list(read_chunks(io.BytesIO(THIRD_PARTY_WARC), 2))
    chunks = (rows[i] for i in order)
    with pytest.raises(ValueError):
        write_record(io.BytesIO(), next(chunks), chunks, level=1)


def test_large_payload_is_streamed_with_bounded_memory(tmp_path):
    num_chunks, data = 2000, bytes(warc.CHUNK_BYTES)
    record = dict.fromkeys(CHUNK_SCHEMA.names) | {
        "payload_bytes": num_chunks * len(data),
        "data": data,
    }
    chunks = (record | {"is_last": i == num_chunks - 1} for i in range(num_chunks))
    tracemalloc.start()
    with open(tmp_path / "huge.warc.gz", "wb") as sink:
        write_record(sink, next(chunks), chunks, level=1)
    with open(tmp_path / "huge.warc.gz", "rb") as source:
        assert (
            sum(row["data"] == data for row in read_chunks(source, len(data)))
            == num_chunks
        )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 4 << 20


def test_edge_case_pages_round_trip_with_correct_revisit_records(strained, target):
    large_html = "é" * 500
    small_html = "x" * 999
    warc_like_html = "\r\n\r\nWARC/1.1\r\n" * 20_000
    rows = [
        *((n, f"http://example.org/{n}", large_html) for n in range(20)),
        (19, "http://example.org/19", large_html),
        (None, None, large_html),
        *[(30, "http://example.org/a b\r\nWARC-Type: x", small_html)] * 2,
        (31, "", None),
        (32, "http://example.org/ü", warc_like_html),
    ]
    records_df = warc.build_page_records(
        with_conflicting_columns(pages(strained, rows))
    )
    shuffled_df = warc.chunk_records(records_df, chunk_bytes=333).orderBy(
        xxhash64("data", "chunk_no")
    )
    assert warc.write_archives(shuffled_df, target, archive_bytes=2000).count() > 3
    assert all(path.name.endswith(".warc.gz") for path in Path(target).iterdir())

    chunks_df = warc.read_archives(warc.list_archives(strained, target))
    assert chunks_df.select("record_id").distinct().count() == len(rows)
    assert Counter(row[:5] for row in warc.describe_captures(chunks_df).collect()) == {
        **{(n, 1000, sha1(large_html), "revisit", 19): 1 for n in [*range(20), None]},
        (19, 1000, sha1(large_html), "response", None): 1,
        (30, 999, sha1(small_html), "response", None): 2,
        (31, 0, sha1(None), "response", None): 1,
        (32, len(warc_like_html), sha1(warc_like_html), "response", None): 1,
    }


def test_task_retry_writes_each_record_exactly_once(spark, target):
    def fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("The executor is lost")

    rng = random.Random(1)
    pages_df = pages(
        spark, [(n, None, rng.randbytes(40_000).hex()) for n in range(200)]
    )
    chunks_df = warc.chunk_records(warc.build_page_records(pages_df)).coalesce(1)
    warc.write_archives(
        chunks_df.mapInArrow(fail_once, chunks_df.schema), target, True, 1 << 20
    )
    last_chunks_df = warc.read_archives(warc.list_archives(spark, target)).filter(
        "is_last"
    )
    assert sorted(
        row.page_id for row in last_chunks_df.select("page_id").collect()
    ) == list(range(200))


def test_empty_input_returns_empty_result(spark, target):
    archives_df = warc.write_archives(
        warc.chunk_records(warc.build_page_records(pages(spark, []))), target
    )
    assert warc.describe_captures(warc.read_archives(archives_df)).collect() == []


def test_archive_pages_round_trips_all_input_pages(spark, medium_tables):
    expected = [
        (
            row["page_id"],
            len(row["html"].encode()),
            sha1(row["html"]),
            "response",
            None,
            row["url"],
        )
        for row in read_input_rows(medium_tables, "pages")
    ]
    assert sorted(warc.archive_pages(spark, medium_tables).collect()) == expected
