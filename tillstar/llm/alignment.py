"""Local alignment of two word sequences (Smith and Waterman, 1981)."""

from typing import NamedTuple

import numpy as np

MATCH = 2
MISMATCH = -1
GAP = -1


class Alignment(NamedTuple):
    """The best alignment's ``score`` and its word span, ``passage[start:end]``."""

    score: int
    start: int
    end: int


def align(
    item: np.ndarray, passage: np.ndarray, min_score: int = 1
) -> Alignment | None:
    """Return the best local alignment, or None if below ``min_score``. Uses linear memory."""
    if MATCH * np.isin(item, passage).sum() < min_score:
        return None
    score, item_end, end = _find_best_cell(item, passage)
    if score < min_score:
        return None
    _, _, length = _find_best_cell(item[:item_end][::-1], passage[:end][::-1])
    return Alignment(score, end - length, end)


def _find_best_cell(item: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return the scoring matrix's maximum and the row and column where it first occurs."""
    best = (0, 0, 0)
    row = np.zeros(len(passage) + 1, np.int64)
    gap_penalties = GAP * np.arange(len(row))
    for row_idx, word in enumerate(item, start=1):
        diagonal = row[:-1] + np.where(passage == word, MATCH, MISMATCH)
        row[1:] = np.maximum(np.maximum(diagonal, row[1:] + GAP), 0)
        # With a linear gap penalty, scoring horizontal gaps reduces to a cumulative maximum.
        row = np.maximum.accumulate(row - gap_penalties) + gap_penalties
        col_idx = int(row.argmax())
        if row[col_idx] > best[0]:
            best = (int(row[col_idx]), row_idx, col_idx)
    return best
