"""Tokenize texts into arrays of word hashes, ignoring case, punctuation and whitespace."""

import unicodedata
from collections.abc import Sequence
from functools import cache
from typing import NamedTuple

import numpy as np

from tillstar.llm.batches import pieces

# Chinese and Japanese are written without spaces, so each character is treated as a word.
_CJK_RANGE = (0x2E80, 0xA000)

# All cased letters are in the first two Unicode planes, so higher code points are not folded.
_FOLDED_CODE_POINTS = 0x20000

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class WordHashes(NamedTuple):
    """Concatenated word hashes of a batch. Text ``i`` is ``hashes[bounds[i]:bounds[i + 1]]``."""

    hashes: np.ndarray
    bounds: np.ndarray

    def ngrams(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the position and hash of each ``size``-word n-gram that lies within one text."""
        count = max(len(self.hashes) - size + 1, 0)
        ngram_hashes = np.zeros(count, np.uint64)
        for offset in range(size):
            ngram_hashes = mix_hashes(
                ngram_hashes + self.hashes[offset : offset + count].view(np.uint64)
            )
        text_ends = self.bounds[1:].repeat(np.diff(self.bounds))[:count]
        positions = np.flatnonzero(np.arange(count) + size <= text_ends)
        return positions, ngram_hashes[positions].view(np.int64)

    def contexts(self, positions: np.ndarray, size: int) -> np.ndarray:
        """Hash the word before and after each n-gram at ``positions``, within the same text."""
        text_indices = np.searchsorted(self.bounds, positions, side="right") - 1
        hashes = self.hashes.view(np.uint64)
        ends = positions + size
        left_context = hashes[positions - 1] * (positions > self.bounds[text_indices])
        right_context = hashes.take(ends, mode="clip") * (
            ends < self.bounds[text_indices + 1]
        )
        return mix_hashes(mix_hashes(left_context) + right_context)


@cache
def folding_table() -> np.ndarray:
    """Return offsets that map each code point to its lowercase form, or to 0 for delimiters."""

    def fold_case(character: str) -> int:
        is_word_char = unicodedata.category(character)[0] in "LMN"
        return ord(character.lower()[0]) if is_word_char else 0

    folded = np.array([fold_case(chr(code)) for code in range(_FOLDED_CODE_POINTS)])
    return np.append(folded - np.arange(_FOLDED_CODE_POINTS), 0).astype(np.int32)


def hash_words(texts: Sequence[bytes], fold_offsets: np.ndarray) -> WordHashes:
    """Hash the alphanumeric tokens in UTF-8 texts, case-folded with :func:`folding_table`.

    Only the last text in a block from ``batches.blocks`` can be very long, so it is chunked.
    """
    chunks = pieces(texts[-1])
    words = _hash_batch([*texts[:-1], next(chunks, b"")], fold_offsets)
    remaining_hashes = (_hash_batch([chunk], fold_offsets).hashes for chunk in chunks)
    hashes = np.concatenate([words.hashes, *remaining_hashes])
    return WordHashes(hashes, np.append(words.bounds[:-1], len(hashes)))


def _hash_batch(texts: Sequence[bytes], fold_offsets: np.ndarray) -> WordHashes:
    decoded = [text.decode(errors="replace") for text in texts]
    codes = np.frombuffer(" ".join(["", *decoded]).encode("utf-32-le"), np.int32)
    codes = codes + fold_offsets.take(codes, mode="clip")
    is_word_char = codes != 0
    is_joinable = is_word_char & ((codes < _CJK_RANGE[0]) | (codes >= _CJK_RANGE[1]))
    starts = (
        np.flatnonzero(is_word_char[1:] & ~(is_joinable[1:] & is_joinable[:-1])) + 1
    )
    bounds = np.searchsorted(
        starts, np.cumsum([0, *(len(text) + 1 for text in decoded)])
    )
    if not len(starts):
        return WordHashes(np.empty(0, np.int64), bounds)
    # A word's hash is the sum of the hashes of its (offset, character) pairs.
    codes = codes[starts[0] :]
    is_word_char = is_word_char[starts[0] :]
    starts = starts - starts[0]
    char_offsets = np.arange(len(codes)) - starts.repeat(
        np.diff(starts, append=len(codes))
    )
    char_hashes = (
        mix_hashes((char_offsets << 21 | codes).view(np.uint64)) * is_word_char
    )
    return WordHashes(np.add.reduceat(char_hashes, starts).view(np.int64), bounds)


def hash_skipgrams(hashes: np.ndarray) -> np.ndarray:
    """Hash each word after the first paired with each of its two preceding words.

    The hash ignores the distance between the words. The second word has only one predecessor, so
    that pair is repeated.
    """
    words = hashes.view(np.uint64)
    previous = mix_hashes(words[:-1])
    predecessors = np.column_stack(
        [previous, np.concatenate([previous[:1], previous[:-1]])]
    )
    return mix_hashes(predecessors ^ words[1:, None]).view(np.int64)


def mix_hashes(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit values."""
    mixed = values * _MULTIPLIER
    mixed ^= mixed >> np.uint64(32)
    mixed *= _MULTIPLIER
    return mixed
