"""Find maximal-scoring segments of a sequence and measure their statistical significance."""

from __future__ import annotations

import math
from collections.abc import Iterable
from typing import NamedTuple


class Segment(NamedTuple):
    """A half-open range [`start`, `end`) of items and the sum of their scores."""

    start: int
    end: int
    score: float


def find_maximal_segments(
    hits: Iterable[tuple[int, float]], miss_score: float
) -> list[Segment]:
    """Return all maximal-scoring segments in order, in linear time (Ruzzo and Tompa, 1999).

    These are the highest-scoring segment and, recursively, those to its left and right. `hits`
    holds (position, score) for each positive-scoring item, in ascending position order. All other
    items score `miss_score`, which must be <= 0.
    """
    # Each entry holds start, end, the cumulative score before and after the segment, and the index
    # of the last entry that started at a lower cumulative score.
    stack: list[tuple[int, int, float, float, int]] = []
    total, end = 0.0, 0
    for position, score in hits:
        start, low = position, total + (position - end) * miss_score
        total, end = low + score, position + 1
        lower_index = len(stack) - 1
        while True:
            while lower_index >= 0 and stack[lower_index][2] >= low:
                lower_index = stack[lower_index][4]
            if lower_index < 0 or stack[lower_index][3] >= total:
                break
            merge_index = lower_index
            start, _, low, _, lower_index = stack[merge_index]
            del stack[merge_index:]
        stack.append((start, end, low, total, lower_index))
    return [Segment(start, end, high - low) for start, end, low, high, _ in stack]


def compute_surprisal(normalized_scores: Iterable[float]) -> float:
    """Return the negative log p-value of the segment scores, or 0 if there are none.

    A normalized score is the negative log of the expected number of chance segments scoring at
    least as high, so the top score follows the standard Gumbel distribution. Multiple scores are
    combined with the sum statistic of Karlin and Altschul (1993), using the top k scores for the k
    that maximizes the surprisal.
    """
    max_surprisal, total = 0.0, 0.0
    for count, score in enumerate(sorted(normalized_scores, reverse=True), 1):
        total += score
        if count == 1:
            e_value = math.exp(-score)
            max_surprisal = (
                -math.log(-math.expm1(-e_value)) if e_value > 1e-12 else score
            )
        elif total > count:
            log_factorials = math.lgamma(count + 1) + math.lgamma(count)
            max_surprisal = max(
                max_surprisal, total - (count - 1) * math.log(total) + log_factorials
            )
    return max_surprisal
