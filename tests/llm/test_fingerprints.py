"""Tests for prefix-hash fingerprints, checked against direct string comparison."""

import random
from os.path import commonprefix

from pyspark.sql.functions import expr

from tests.llm.texts import has_clashing_columns, table, with_conflicting_columns
from tillstar.llm.fingerprints import (
    PrefixHashes,
    longest_common_extensions,
    fingerprint_texts,
)


def test_spans_and_extensions_match_string_comparison():
    rng = random.Random(1)
    for _ in range(300):
        left_text, right_text = (
            "".join(rng.choices("aaaa\x00😀", k=rng.randint(0, 30))) for _ in range(2)
        )
        left = PrefixHashes(left_text)
        right = PrefixHashes(right_text)
        left_pos = rng.randint(0, len(left_text))
        right_pos = rng.randint(0, len(right_text))
        length = rng.randint(0, 5)
        forward_length = len(
            commonprefix([left_text[left_pos:], right_text[right_pos:]])
        )
        assert left.common_extension(left_pos, right, right_pos) == forward_length
        assert left.span_equals(left_pos, right, right_pos, length) == (
            length <= forward_length
        )
        backward_length = len(
            commonprefix([left_text[:left_pos][::-1], right_text[:right_pos][::-1]])
        )
        assert (
            left.common_extension(left_pos, right, right_pos, backwards=True)
            == backward_length
        )


def test_matches_long_passage_at_different_offsets():
    passage = "".join(random.Random(2).choices("abc", k=30_000))
    left = PrefixHashes(f"{'x' * 9000}{passage}!")
    right = PrefixHashes(f"y{passage}?")
    assert left.common_extension(9000, right, 1) == len(passage)


def test_no_collisions_on_adversarial_polynomial_hash_inputs():
    thue_morse = "".join("ab"[i.bit_count() % 2] for i in range(4096))
    texts = [
        "",
        "\x00",
        "\x00\x00",
        "ab",
        "ba",
        thue_morse,
        thue_morse.translate({97: 98, 98: 97}),
    ]
    assert len({PrefixHashes(text).digest() for text in texts}) == len(texts)


def test_compares_full_text_of_each_version(spark):
    long_text = "é" * 600_000
    pairs = [
        (None, ""),
        ("same", "same"),
        ("same", "same"),
        ("abc", None),
        ("aaa", "aaaa"),
        ("a red car", "a blue car"),
        (long_text + "x" + long_text, long_text + "y" + long_text),
    ]
    input_df = table(
        spark,
        [(n, *pair) for n, pair in enumerate(pairs)],
        n="int64",
        text="string",
        new="string",
    )
    rows = sorted(
        fingerprint_texts(with_conflicting_columns(input_df), ["new"]).collect()
    )
    assert [row.versus_new[1:] for row in rows] == [
        (0, 0, 1.0),
        (4, 0, 1.0),
        (4, 0, 1.0),
        (0, 0, 0.0),
        (3, 0, 0.75),
        (2, 4, 0.6),
        (600_000, 600_000, 1_200_000 / 1_200_001),
    ]
    assert [row.fingerprint == row.versus_new.fingerprint for row in rows] == [
        True
    ] * 3 + [False] * 4
    assert all(map(has_clashing_columns, rows))
    assert fingerprint_texts(input_df.limit(0)).collect() == []


def test_common_extensions_handle_valid_invalid_and_null_offsets(spark):
    input_df = table(
        spark,
        [("the cat sat", "a cat sang"), (None, "a")],
        one="string",
        other="string",
    )
    offsets = expr(
        "array(array(4, 2), array(0, 0), array(-1, 0), array(99, 0), array(NULL, 1), NULL)"
    )
    result = input_df.select(
        longest_common_extensions("one", "other", offsets)
    ).collect()
    assert [row[0] for row in result] == [[6, 0, 0, 0, 0, 0], [0] * 6]
