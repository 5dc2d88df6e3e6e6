"""Maximal repeats of short texts from the interval tree of an enhanced suffix array.

Suffixes in order, with the common prefix of each pair of neighbours, form a tree:
an interval of suffixes that share a prefix of some length, inside longer ones that
share less. One pass with a stack visits every interval. It is a maximal repeat if
its suffixes are not all preceded by the same character: else a longer repeat, one
step to the left, holds the same occurrences.
"""

from __future__ import annotations

import numpy as np

#: Left neighbour of a suffix: a byte, or one of these.
EDGE, DIVERSE = -1, -2


def suffix_table(texts: np.ndarray, lengths: np.ndarray, least: int) -> tuple[np.ndarray, ...]:
    """Suffixes of at least ``least`` bytes in order, with common prefix lengths.

    ``texts`` is a matrix with one zero-padded text in each row. Returns the row and
    offset of each suffix and its common prefix with the one before (0 for the first).
    """
    counts = np.maximum(lengths - least + 1, 0)
    row = np.repeat(np.arange(len(texts)), counts)
    offset = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    width = -(-texts.shape[1] // 8) * 8
    padded = np.zeros((len(texts), 2 * width), np.uint8)
    padded[:, : texts.shape[1]] = texts
    suffixes = np.lib.stride_tricks.sliding_window_view(padded, width, axis=1)[row, offset]
    keys = suffixes.view(">u8")
    left = lengths[row] - offset
    # The length comes last: it sets texts that end apart from zero bytes that go on.
    order = np.lexsort([left, *(keys[:, i] for i in reversed(range(keys.shape[1])))])
    row, offset, suffixes, left = row[order], offset[order], suffixes[order], left[order]
    common = np.zeros(len(row), np.int64)
    if len(row) > 1:
        differ = suffixes[1:] != suffixes[:-1]
        first = np.where(differ.any(axis=1), differ.argmax(axis=1), width)
        common[1:] = np.minimum(first, np.minimum(left[1:], left[:-1]))
    return row, offset, common


def maximal_repeats(
    common: np.ndarray, before: np.ndarray, value: np.ndarray, least: int
) -> list[tuple[int, int, int, int]]:
    """All maximal repeats of at least ``least`` bytes: (first, last + 1, length, lowest value).

    ``before`` is the byte to the left of each suffix or EDGE; ``value`` belongs to
    each suffix, and a repeat reports the lowest one of its occurrences.
    """
    out = []
    # Open intervals: shared length, first suffix, left neighbour so far, lowest value.
    stack: list[list[int]] = []
    lefts, values = before.tolist(), value.tolist()
    for at, shared in enumerate([*common.tolist()[1:], 0]):
        first, left, low = at, lefts[at], values[at]
        # A repeat that begins at the edge of a text cannot be extended to the left.
        left = DIVERSE if left == EDGE else left
        while stack and stack[-1][0] > shared:
            length, start, own, lowest = stack.pop()
            left = own if own == left else DIVERSE
            low = min(low, lowest)
            first = start
            if left == DIVERSE:
                out.append((start, at + 1, length, low))
        if shared < least:
            stack.clear()
        elif stack and stack[-1][0] == shared:
            top = stack[-1]
            top[2] = top[2] if top[2] == left else DIVERSE
            top[3] = min(top[3], low)
        else:
            stack.append([shared, first, left, low])
    return out
