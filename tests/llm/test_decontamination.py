"""Tests for benchmark decontamination, using synthetic items and edited copies of them."""

import random
import re

import numpy as np

from tests.llm.texts import (
    documents,
    read_input_rows,
    has_clashing_columns,
    make_prose,
    table,
    with_conflicting_columns,
    words,
)
from tillstar.llm import decontamination
from tillstar.llm.alignment import GAP, MATCH, MISMATCH, align
from tillstar.llm.words import folding_table, hash_words

ITEM, LONG_ITEM = words(901, 30), words(902, 400)
HANZI = "".join(chr(0x4E00 + 7 * n) for n in range(20))


def reference_alignment_score(item, passage) -> int:
    best_score, prev_row = 0, [0] * (len(passage) + 1)
    for item_word in item:
        row = [0]
        for i, passage_word in enumerate(passage):
            diagonal_score = prev_row[i] + (
                MATCH if item_word == passage_word else MISMATCH
            )
            row.append(max(0, diagonal_score, prev_row[i + 1] + GAP, row[-1] + GAP))
        best_score, prev_row = max(best_score, *row), row
    return best_score


def benchmark(spark):
    texts = [" ".join(ITEM), " ".join(LONG_ITEM), HANZI, None, "", "the of"]
    return table(
        spark, [*enumerate(texts), (0, texts[0])], item_id="int64", text="string"
    )


def embed_in_prose(item_words: list[str]) -> str:
    return f"{make_prose(1)} {' '.join(item_words)} {make_prose(2)}"


def test_alignment_matches_reference_smith_waterman():
    rng = np.random.default_rng(1)
    for _ in range(200):
        item, passage = (rng.integers(4, size=rng.integers(15)) for _ in range(2))
        score, start, end = align(item, passage) or (0, 0, 0)
        assert (
            score
            == reference_alignment_score(item, passage)
            == reference_alignment_score(item, passage[start:end])
        )


def test_word_hashes_match_iff_normalized_words_match():
    rng = random.Random(2)
    texts = [
        "".join(rng.choices("abAÉé1 ,—\xa0", k=rng.randint(0, 12))) for _ in range(400)
    ]
    hashed = hash_words([text.encode() for text in texts], folding_table())
    tokenized_texts = [re.findall(r"\w+", text.lower()) for text in texts]
    assert np.diff(hashed.bounds).tolist() == list(map(len, tokenized_texts))
    pairs = set(zip(sum(tokenized_texts, []), hashed.hashes))
    assert len(pairs) == len(dict(pairs)) == len(set(hashed.hashes))
    assert len(hashed.ngrams(3)[0]) == sum(
        max(len(tokens) - 2, 0) for tokens in tokenized_texts
    )


def test_matches_exact_and_edited_copies_but_not_clean_documents(spark):
    copies = {
        0: (0, embed_in_prose(ITEM)),
        1: (0, embed_in_prose([f"{word.upper()},\n" for word in ITEM])),
        2: (
            0,
            embed_in_prose(
                ["other" if i % 4 == 3 else word for i, word in enumerate(ITEM)]
            ),
        ),
        3: (
            0,
            embed_in_prose([*ITEM[:7], "so", "to", "speak", *ITEM[7:15], *ITEM[17:24]]),
        ),
        4: (0, embed_in_prose([*ITEM[15:], *ITEM[:15]])),
        5: (1, embed_in_prose(LONG_ITEM[200:220])),
        6: (1, make_prose(3, lines=3000) * 6 + " " + " ".join(LONG_ITEM)),
        7: (2, f"你好{HANZI[:9]}，{HANZI[9:]}再见"),
        None: (0, " ".join(ITEM)),
    }
    clean_texts = [
        None,
        "",
        "the of",
        embed_in_prose(ITEM[:7]),
        embed_in_prose(ITEM[::-1]),
        make_prose(4, 300),
    ]
    rows = [(n, text) for n, (_, text) in copies.items()] + list(
        enumerate(clean_texts, start=100)
    )
    matches = decontamination.find_benchmark_matches(
        documents(spark, rows), benchmark(spark)
    ).collect()
    assert len(matches) == len(copies)
    assert {row.document.doc_id: row.item_id for row in matches} == {
        n: c[0] for n, c in copies.items()
    }
    assert [row[2:] for row in matches if row.document.doc_id == 0] == [(1.0, 100, 130)]


def test_removes_documents_containing_high_frequency_item(strained):
    clean_rows = [
        (1, make_prose(5)),
        (1, make_prose(5)),
        (2, None),
        (None, make_prose(6)),
    ]
    docs = documents(
        strained, [*clean_rows, *((n // 2, embed_in_prose(ITEM)) for n in range(300))]
    )
    clean_df = decontamination.remove_contaminated_documents(
        with_conflicting_columns(docs), benchmark(strained)
    )
    rows = clean_df.collect()
    assert sorted((row[:2] for row in rows), key=str) == sorted(clean_rows, key=str)
    assert all(map(has_clashing_columns, rows))


def test_flags_frequently_repeated_edited_and_partial_copies(spark):
    edited = ["other" if i % 4 == 3 else word for i, word in enumerate(ITEM)]
    copies = [" ".join(edited), " ".join(LONG_ITEM[200:220])]
    rows = [
        (n, f"{make_prose(10 + n, 1)} {copies[n % 2]} {make_prose(500 + n, 1)}")
        for n in range(200)
    ]
    flags_df = decontamination.flag_contaminated(
        documents(spark, rows), benchmark(spark)
    )
    assert sorted(flags_df.select("doc_id", "item_id").collect()) == [
        (n, n % 2) for n in range(200)
    ]


def test_flags_many_copies_with_distinct_edits(either):
    def make_edited_copy(n: int) -> list[str]:
        source = LONG_ITEM[200:230] if n % 2 else ITEM
        return [f"edit{n}x{i}" if i % 4 == 3 else word for i, word in enumerate(source)]

    rows = [
        (
            n,
            f"{make_prose(10 + n, 1)} {' '.join(make_edited_copy(n))} {make_prose(500 + n, 1)}",
        )
        for n in range(400)
    ]
    flags_df = decontamination.flag_contaminated(
        documents(either, rows), benchmark(either)
    )
    matches = flags_df.filter("contaminated").select("doc_id", "item_id").collect()
    assert len(matches) == len(rows)
    assert sorted(matches) == [(n, n % 2) for n in range(400)]


def test_copies_retaining_only_common_seed_match_all_pairs_alignment(spark):
    rng = random.Random(3)
    prefix = ["which", "of", "these"]
    items = [prefix + words(700 + size, size) for size in (0, 1, 5, 12, 17, 24, 40, 45)]

    def make_edited_copy(item: list[str]) -> list[str]:
        edited = list(prefix)
        for i in range(3, rng.randint(len(item) // 2, len(item)), 2):
            edited += [
                f"edit{rng.getrandbits(30)}",
                *item[i + (rng.random() < 0.4) : i + 2],
            ]
        return edited

    texts = [
        [f"post{n}", *make_edited_copy(items[n % 8]), f"end{n}"] for n in range(400)
    ] + items
    expected = [
        (doc_id, item_id, score / (MATCH * len(item)))
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if (score := reference_alignment_score(item, text))
        >= MATCH * max(min(len(item) / 2, 13), min(len(item), 8))
    ]
    matches_df = decontamination.find_benchmark_matches(
        documents(spark, enumerate(map(" ".join, texts))),
        table(spark, enumerate(map(" ".join, items)), item_id="int64", text="string"),
    ).select("document.doc_id", "item_id", "similarity")
    assert sorted(matches_df.collect()) == expected


def test_shared_prefix_does_not_cause_candidate_pair_explosion(spark, monkeypatch):
    rows = [
        (n, f"Which of the following is {' '.join(words(n, 30))}") for n in range(60)
    ]
    pair_counts = []
    original_aligned = decontamination._aligned

    def count_and_align(pairs, criteria):
        pair_counts.append(pairs.count())
        return original_aligned(pairs, criteria)

    monkeypatch.setattr(decontamination, "_aligned", count_and_align)
    matches_df = decontamination.find_benchmark_matches(
        documents(spark, rows),
        table(spark, rows, item_id="int64", text="string"),
        # Simulate a very large corpus, where 60 occurrences are below the common-seed threshold.
        decontamination.MatchCriteria(common_rate=0.05),
    )
    assert sorted(matches_df.select("document.doc_id", "item_id").collect()) == [
        (n, n) for n in range(60)
    ]
    assert pair_counts[0] < 3 * len(rows)


def test_empty_benchmark_flags_nothing(spark):
    flags_df = decontamination.flag_contaminated(
        documents(spark, [(1, make_prose(1))]), benchmark(spark).limit(0)
    )
    assert flags_df.collect() == [(1, False, 0, None, 0.0)]


def test_query_flags_documents_containing_benchmark_items(spark, medium_tables):
    def normalize(text: str) -> str:
        return " ".join(re.findall(r"\w+", text.lower()))

    items = [
        normalize(row["text"]) for row in read_input_rows(medium_tables, "benchmark")
    ]
    texts = {
        row["doc_id"]: normalize(row["text"])
        for row in read_input_rows(medium_tables, "documents")
    }
    expected = [
        (doc_id, any(item in text for item in items)) for doc_id, text in texts.items()
    ]
    flags = decontamination.flag_contaminated_documents(spark, medium_tables).collect()
    assert sorted(row[:2] for row in flags) == expected
    assert any(flagged for _, flagged in expected)
