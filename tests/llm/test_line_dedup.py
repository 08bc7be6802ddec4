"""Tests for line deduplication, checked against brute-force comparison with all earlier lines."""

import math
import random

import pytest
from pyspark.sql.functions import lit

from tests.llm.texts import (
    documents,
    read_input_rows,
    has_clashing_columns,
    make_sentence,
    with_conflicting_columns,
)
from tillstar.llm import line_dedup


def is_within_edit_distance(left: str, right: str, max_edits: int) -> bool:
    if left == right or not max_edits or abs(len(left) - len(right)) > max_edits:
        return left == right
    prefix_len = next(
        (n for n, (a, b) in enumerate(zip(left, right)) if a != b),
        min(len(left), len(right)),
    )
    edit_offsets = ((1, 1), (1, 0), (0, 1))
    return any(
        is_within_edit_distance(
            left[prefix_len + a :], right[prefix_len + b :], max_edits - 1
        )
        for a, b in edit_offsets
    )


def reference_dedup(
    rows, max_edits: int = 1, min_chars: int = 10, min_words=math.inf
) -> list[tuple]:
    seen, result = {}, []
    for doc_id, text in sorted(rows):
        retained_lines, counts = [], [0, 0, 0]
        for line in text.split("\n"):
            is_exact_dup = line in seen
            is_near_dup = (
                not is_exact_dup
                and len(line) >= min_chars
                and any(
                    len(seen_line) >= min_chars
                    and is_within_edit_distance(line, seen_line, max_edits)
                    for seen_line in seen
                )
            )
            words = line.split(" ")
            is_near_dup |= (
                not is_exact_dup
                and len(words) >= min_words
                and any(
                    len(seen_words) >= min_words
                    and is_within_edit_distance(words, seen_words, 1)
                    for seen_words in seen.values()
                )
            )
            if line.strip():
                seen[line] = words
                counts = [
                    counts[0] + 1,
                    counts[1] + is_exact_dup,
                    counts[2] + is_near_dup,
                ]
            if not line.strip() or not (is_exact_dup or is_near_dup):
                retained_lines.append(line)
        result.append((doc_id, "\n".join(retained_lines), *counts))
    return result


def make_mutated_corpus(lengths) -> list[tuple[int, str]]:
    """Generate documents from synthetic lines of the given lengths, edited at varied positions."""
    rng, lines = random.Random(1), ["", "  "] * 5
    for length in lengths:
        variants = ["".join(rng.choices("aab é😀", k=length))]
        for _ in range(8):
            line = rng.choice(variants)
            pos = rng.choice([0, len(line), len(line) // 2, rng.randint(0, len(line))])
            variants.append(
                line[:pos]
                + rng.choice(["", "a", "é"])
                + line[pos + rng.randint(0, 1) :]
            )
        lines += variants
    rng.shuffle(lines)
    return [(n, "\n".join(lines[n::40])) for n in range(40)]


@pytest.mark.parametrize(
    ("max_edits", "min_chars", "lengths"),
    [(0, 10, range(20)), (1, 1, [*range(40), 143, 144, 145, 900]), (2, 6, range(25))],
)
def test_character_level_dedup_matches_brute_force(
    spark, max_edits, min_chars, lengths
):
    rows = make_mutated_corpus(lengths)
    deduped_df = line_dedup.dedup_lines(documents(spark, rows), max_edits, min_chars)
    assert sorted(deduped_df.collect()) == reference_dedup(rows, max_edits, min_chars)


@pytest.mark.parametrize(("max_edits", "min_words"), [(1, 10), (0, 1)])
def test_word_level_dedup_matches_brute_force(spark, max_edits, min_words):
    # Map each character of the synthetic corpus to a word, turning character edits into word edits.
    char_to_word = dict(zip("ab é😀", ["the", "barito", "of", "kalémo", "hijuzove"]))
    lengths = [*range(40), 143, 144, 145, 900]
    rows = [
        (
            n,
            "\n".join(
                " ".join(map(char_to_word.get, line)) for line in text.split("\n")
            ),
        )
        for n, text in make_mutated_corpus(lengths)
    ]
    first = make_sentence(1, 6)
    second = make_sentence(2, 6)
    rows.append((99, f"{first} {second}\n{second} {first}"))
    deduped_df = line_dedup.dedup_lines(
        documents(spark, rows), max_edits, min_edited_words=min_words
    )
    assert sorted(deduped_df.collect()) == reference_dedup(
        rows, max_edits, min_words=min_words
    )


def test_handles_edge_case_rows_and_hot_keys(strained):
    long_line = make_sentence(1, 300_000)
    line = make_sentence(2)
    rows = [
        (1, None),
        (2, " \n"),
        (3, f"{long_line}\n\n{line}\n{line}"),
        (4, f"{long_line[:777]}{long_line[778:]}\nYes."),
        (None, f"{line}\nYes!"),
        *[(5, "The same row, many times")] * 30,
        (5, "Another text under that id"),
        *((n, f"{line}\nPosted by guest {chr(0x4E00 + n)}") for n in range(10, 200)),
    ]
    docs = with_conflicting_columns(documents(strained, rows))
    docs = docs.withColumns({"n_chars": lit(0), "n_lines": lit("kept")})
    deduped_df = line_dedup.remove_duplicate_lines(docs)
    result = deduped_df.collect()
    assert deduped_df.columns == docs.columns
    assert sorted((row[:2] for row in result), key=str) == [
        (1, None),
        (10, f"Posted by guest {chr(0x4E00 + 10)}"),
        (2, " \n"),
        (3, f"{long_line}\n\n{line}"),
        (4, "Yes."),
        (5, "Another text under that id"),
        (5, "The same row, many times"),
        (None, "Yes!"),
    ]
    assert all(row.n_chars == (row.text and len(row.text)) for row in result)
    assert all(has_clashing_columns(row) and row.n_lines == "kept" for row in result)


def test_dedup_document_lines_matches_brute_force(spark, small_tables):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_input_rows(small_tables, "documents")
    ]
    assert sorted(
        line_dedup.dedup_document_lines(spark, small_tables).collect()
    ) == reference_dedup(rows, min_words=10)
