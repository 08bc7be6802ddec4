"""Document fingerprinting with polynomial prefix hashes (Karp and Rabin, 1987).

Prefix hashes allow constant-time comparison of any two spans across documents, and binary search
for the longest common extension from any pair of offsets. The final hash identifies the full
text. The hashes are not cryptographically secure.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf

from tillstar.llm.batches import limit_arrow_batches
from tillstar.llm.corpus import utf8

# Three independent hashes, each with its own base and prime modulus below 2**31, give 93 bits.
_PRIMES = (2_147_483_647, 2_147_483_629, 2_147_483_587)
_BASES = (1_103_515_249, 1_664_525_017, 742_938_289)

# Hash in fixed-size chunks so that one small table of powers works for any text length.
_CHUNK_SIZE = 1 << 13

_COMPARISON_TYPE = pa.struct(
    {
        "fingerprint": pa.string(),
        "common_prefix": pa.int64(),
        "common_suffix": pa.int64(),
        "likeness": pa.float64(),
    }
)

_POWERS = np.array(
    [
        [pow(base, n, prime) for n in range(_CHUNK_SIZE)]
        for base, prime in zip(_BASES, _PRIMES)
    ],
    np.uint64,
)


class PrefixHashes:
    """Prefix hashes: entry ``i`` sums ``(code point j + 1) * base ** j`` for ``j < i``, per prime."""

    def __init__(self, text: str):
        self.length = len(text)
        self._sums = np.zeros((len(_PRIMES), self.length + 1), np.uint32)
        for start in range(0, self.length, _CHUNK_SIZE):
            chunk = text[start : start + _CHUNK_SIZE].encode("utf-32-le")
            codes = np.frombuffer(chunk, np.uint32).astype(np.uint64) + 1
            for hash_index, (sums, prime) in enumerate(zip(self._sums, _PRIMES)):
                chunk_sums = _modulo(
                    _modulo(codes * _POWERS[hash_index, : len(codes)], prime).cumsum(),
                    prime,
                )
                if start:
                    chunk_sums = _modulo(
                        chunk_sums * _mod_pow(hash_index, start) + sums.item(start),
                        prime,
                    )
                sums[start + 1 : start + 1 + len(codes)] = chunk_sums

    def digest(self) -> str:
        """Return the length and hashes of the full text as 32 hex digits."""
        return "".join(
            f"{value:08x}" for value in (self.length, *self._sums[:, -1].tolist())
        )

    def span_equals(
        self, start: int, other: "PrefixHashes", other_start: int, length: int
    ) -> bool:
        """Return whether two code point spans are equal, or False if either is out of bounds."""
        max_length = min(self.length - start, other.length - other_start)
        return (
            min(start, other_start) >= 0
            and 0 <= length <= max_length
            and all(
                (
                    self._span(hash_index, start, length)
                    * _mod_pow(hash_index, other_start)
                    - other._span(hash_index, other_start, length)
                    * _mod_pow(hash_index, start)
                )
                % prime
                == 0
                for hash_index, prime in enumerate(_PRIMES)
            )
        )

    def common_extension(
        self,
        start: int,
        other: "PrefixHashes",
        other_start: int,
        backwards: bool = False,
    ) -> int:
        """Count consecutive matching code points from the two offsets, forwards or backwards."""
        low, high = 0, min(self.length, other.length)
        while low < high:
            middle = (low + high + 1) // 2
            shift = middle if backwards else 0
            if self.span_equals(start - shift, other, other_start - shift, middle):
                low = middle
            else:
                high = middle - 1
        return low

    def compare(self, other: "PrefixHashes") -> tuple[int, int, float]:
        """Return the common prefix length, non-overlapping common suffix length and similarity.

        Similarity is the fraction of the longer text covered by the prefix and suffix.
        """
        prefix = self.common_extension(0, other, 0)
        suffix = self.common_extension(self.length, other, other.length, backwards=True)
        suffix = min(suffix, min(self.length, other.length) - prefix)
        max_length = max(self.length, other.length)
        return prefix, suffix, (prefix + suffix) / max_length if max_length else 1.0

    def _span(self, hash_index: int, start: int, length: int) -> int:
        return self._sums.item(hash_index, start + length) - self._sums.item(
            hash_index, start
        )


def fingerprint_texts(
    docs: DataFrame, version_columns: Sequence[str] = ()
) -> DataFrame:
    """Add or replace ``fingerprint``, and ``versus_<name>`` for each of ``version_columns``.

    Each ``versus_<name>`` struct holds that text's ``fingerprint``, the ``common_prefix`` and
    ``common_suffix`` lengths it shares with ``text``, and ``likeness``, the fraction of the longer
    text they cover. Identical texts have equal fingerprints and a ``likeness`` of 1.

    Nulls are treated as empty strings. Each row is processed in full, without a shuffle.
    """
    limit_arrow_batches(docs.sparkSession)

    @arrow_udf(
        "array<struct<fingerprint string, common_prefix long, common_suffix long, likeness double>>"
    )
    def compare_with_first(rows: pa.Array) -> pa.Array:
        return pa.array(map(_compare_texts, rows), pa.list_(_COMPARISON_TYPE))

    comparisons = compare_with_first(array(*map(utf8, ["text", *version_columns])))
    comparison_columns = {
        f"versus_{name}": comparisons[index]
        for index, name in enumerate(version_columns, start=1)
    }
    return docs.withColumns(
        {"fingerprint": comparisons[0]["fingerprint"], **comparison_columns}
    )


def longest_common_extensions(text: str, other: str, offsets: Column) -> Column:
    """Return two text columns' longest common extension for each ``[start, other_start]`` pair.

    Offsets are zero-based code point positions. A null or out-of-bounds offset gives 0. Two spans
    are equal if the extension at their starts is at least their length. Texts are hashed once per
    row, regardless of the number of offset pairs.
    """

    @arrow_udf("array<long>")
    def extensions(
        texts: pa.Array, other_texts: pa.Array, offset_pairs: pa.Array
    ) -> pa.Array:
        lengths = []
        for left_text, right_text, pairs in zip(
            texts, other_texts, offset_pairs.to_pylist()
        ):
            left, right = _build_prefix_hashes(left_text), _build_prefix_hashes(
                right_text
            )
            starts = (
                pair if pair and None not in pair else (-1, -1) for pair in pairs or ()
            )
            lengths.append(
                [
                    left.common_extension(start, right, other_start)
                    for start, other_start in starts
                ]
            )
        return pa.array(lengths, pa.list_(pa.int64()))

    return extensions(utf8(text), utf8(other), offsets)


def _compare_texts(texts: pa.ListScalar) -> list[tuple]:
    hashes = map(_build_prefix_hashes, texts.values)
    reference = next(hashes)
    self_comparison = (reference.digest(), reference.length, 0, 1.0)
    return [
        self_comparison,
        *((other.digest(), *reference.compare(other)) for other in hashes),
    ]


def _build_prefix_hashes(text: pa.BinaryScalar) -> PrefixHashes:
    return PrefixHashes(text.as_py().decode(errors="replace"))


def _mod_pow(hash_index: int, exponent: int) -> int:
    if exponent < _CHUNK_SIZE:
        return _POWERS.item(hash_index, exponent)
    return pow(_BASES[hash_index], exponent, _PRIMES[hash_index])


def _modulo(values: np.ndarray, prime: int) -> np.ndarray:
    # In NumPy, floor division by a constant is several times faster than the modulo operator.
    return values - values // prime * prime
