"""Vectorized application of a BPE vocabulary's merges to a batch of words.

The words' bytes are concatenated into a linked list of tokens, with an inverted index from each
mergeable pair to the positions where it occurs. Merges are replayed in rank order. Each is applied
at all its positions at once, and only the pairs adjacent to those positions are reindexed.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Sentinel that sorts after every valid rank.
_NO_MERGE = np.iinfo(np.int32).max


@dataclass(frozen=True)
class MergeTable:
    """An array-backed BPE vocabulary. A token's rank is both its id and its merge order.

    Attributes:
        tokens: The bytes of each token id, or null for an unused id.
        byte_ids: The token id of each single byte.
        pairs: Sorted, packed keys of the id pairs whose concatenated bytes form a token.
        merged: The merged token id for each pair.
    """

    tokens: pa.BinaryArray
    byte_ids: np.ndarray
    pairs: np.ndarray
    merged: np.ndarray

    @classmethod
    def of(cls, ranks: Mapping[bytes, int]) -> "MergeTable":
        """Build a merge table from a token-to-rank mapping."""
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        merges = sorted(
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        )
        pairs, merged = np.array([*merges, (np.iinfo(np.int64).max, _NO_MERGE)]).T
        return cls(
            pa.array(
                map(tokens_by_rank.get, range(max(tokens_by_rank) + 1)), pa.binary()
            ),
            np.array([ranks[bytes([byte])] for byte in range(256)], np.int32),
            pairs.copy(),
            merged.astype(np.int32),
        )

    def ranks_of(self, left: np.ndarray | int, right: np.ndarray | int) -> np.ndarray:
        """Return the merge rank of each id pair, or ``_NO_MERGE`` if it is not mergeable."""
        keys = np.int64(left) << 32 | right
        indices = self.pairs.searchsorted(keys)
        return np.where(self.pairs[indices] == keys, self.merged[indices], _NO_MERGE)


def replay_merges(words: pa.BinaryArray, table: MergeTable) -> pa.ListArray:
    """Encode non-empty words as token ids. Words already in the vocabulary skip merging."""
    chain = _TokenChain(words, table)
    while chain.index.ranks:
        chain.merge(*chain.index.pop_lowest())
    return chain.words()


class _PairIndex:
    """An inverted index from merge rank to pair positions. Entries may be stale."""

    def __init__(self):
        self.ranks: list[int] = []
        self._positions: dict[int, list[np.ndarray]] = {}

    def add(self, positions: np.ndarray, ranks: np.ndarray) -> None:
        mergeable = np.flatnonzero(ranks != _NO_MERGE)
        if not len(mergeable):
            return
        order = mergeable[ranks[mergeable].argsort()]
        positions, ranks = positions[order], ranks[order]
        starts = [0, *(np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist()]
        for rank, start, end in zip(
            ranks[starts].tolist(), starts, [*starts[1:], len(ranks)]
        ):
            if rank not in self._positions:
                self._positions[rank] = []
                heappush(self.ranks, rank)
            self._positions[rank].append(positions[start:end])

    def pop_lowest(self) -> tuple[int, np.ndarray]:
        rank = heappop(self.ranks)
        return rank, np.concatenate(self._positions.pop(rank))


class _TokenChain:
    """A linked list of all words' tokens. Tokens and pairs are indexed by starting byte offset."""

    def __init__(self, words: pa.BinaryArray, table: MergeTable):
        self._table = table
        lengths = pc.binary_length(words).to_numpy()
        self._bounds = np.concatenate([[0], lengths.cumsum()])
        num_bytes = self._bounds[-1]
        # Append a sentinel byte so that the last token has a successor.
        data = np.frombuffer(b"".join([*words.to_pylist(), b" "]), np.uint8)
        positions = np.arange(num_bytes + 1, dtype=np.int32)
        self._ids = table.byte_ids[data]
        self._after = positions + 1
        self._before = positions - 1
        self._starts_word = np.zeros(num_bytes + 1, bool)
        self._starts_word[self._bounds] = True
        self._ranks = table.ranks_of(table.byte_ids[:, None], table.byte_ids)[
            data[:-1], data[1:]
        ]

        vocab_ids = pc.index_in(words, table.tokens).fill_null(-1).to_numpy()
        is_token = vocab_ids >= 0
        self._ids[self._bounds[:-1][is_token]] = vocab_ids[is_token]
        self._alive = self._starts_word[:-1] | ~is_token.repeat(lengths)
        self._ranks[self._starts_word[1:] | is_token.repeat(lengths)] = _NO_MERGE
        self.index = _PairIndex()
        self.index.add(positions, self._ranks)

    def merge(self, rank: int, candidates: np.ndarray) -> None:
        """Merge the pairs of one rank, equivalent to merging them sequentially left to right."""
        matches = np.sort(candidates[self._ranks[candidates] == rank])
        if not len(matches):
            return
        # In a run of overlapping pairs, such as "aaaa", only every other pair is merged.
        overlaps = matches[1:] == self._after[matches[:-1]]
        left = (
            matches[_position_in_run(overlaps) % 2 == 0] if overlaps.any() else matches
        )
        prev_pos, prev_ranks, next_ranks = self._new_pairs(left, rank)
        if (preempts := np.minimum(prev_ranks, next_ranks) < rank).any():
            # A new lower-ranked pair takes priority, so defer later merges in the same word.
            word_idx = self._bounds.searchsorted(left, side="right")
            last_preempted_word = np.maximum.accumulate(
                np.where(preempts, word_idx, -1)
            )
            left = left[np.append(True, last_preempted_word[:-1] != word_idx[1:])]
            prev_pos, prev_ranks, next_ranks = self._new_pairs(left, rank)
            self.index.add(matches, self._ranks[matches])

        right = self._after[left]
        self._ids[left] = rank
        self._alive[right], self._ranks[right] = False, _NO_MERGE
        self._after[left] = next_pos = self._after[right]
        self._before[next_pos] = left
        has_prev = ~self._starts_word[left]
        self._ranks[left] = next_ranks
        self._ranks[prev_pos[has_prev]] = prev_ranks[has_prev]
        # With two adjacent merges, the first is also the second's predecessor; index it only once.
        updated = np.append(
            left, prev_pos[has_prev & (prev_pos != np.append(-1, left[:-1]))]
        )
        self.index.add(updated, self._ranks[updated])

    def words(self) -> pa.ListArray:
        """Return the current token ids of each word."""
        starts = np.flatnonzero(self._alive)
        offsets = starts.searchsorted(self._bounds).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, self._ids[starts])

    def _new_pairs(
        self, left: np.ndarray, token: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each sequential merge's predecessor and the ranks of the pairs on either side."""
        prev_pos = self._before[left]
        next_pos = self._after[self._after[left]]
        prev_ids = self._ids[prev_pos]
        adjacent = np.flatnonzero(left[1:] == next_pos[:-1])
        prev_pos[adjacent + 1], prev_ids[adjacent + 1] = left[adjacent], token
        prev_ranks = self._table.ranks_of(prev_ids, token)
        next_ranks = self._table.ranks_of(token, self._ids[next_pos])
        prev_ranks[self._starts_word[left]] = next_ranks[
            self._starts_word[next_pos]
        ] = _NO_MERGE
        return prev_pos, prev_ranks, next_ranks


def _position_in_run(continues_run: np.ndarray) -> np.ndarray:
    """Return each element's index in its run, given continuation flags for all but the first."""
    indices = np.arange(len(continues_run) + 1)
    return indices - np.maximum.accumulate(
        np.where(np.append(False, continues_run), 0, indices)
    )
