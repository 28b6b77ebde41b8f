"""Edit distance threshold checks using banded alignment."""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

_INITIAL_BAND_MARGIN = 128
_MAX_CELLS_PER_BATCH = 1 << 20


def is_within_edit_distance(
    left: np.ndarray, right: np.ndarray, max_distance: int
) -> bool:
    """Return whether the Levenshtein distance between two sequences is at most `max_distance`.

    Near-duplicates align close to the diagonal, so the band starts narrow and doubles on failure.
    Returns False only after trying a band that covers every alignment within `max_distance`.
    """
    shorter, longer = _trim_common_affixes(*sorted((left, right), key=len))
    max_margin = (max_distance - (len(longer) - len(shorter))) // 2
    if max_margin < 0 or not len(shorter):
        return max_margin >= 0
    margin = min(_INITIAL_BAND_MARGIN, max_margin)
    while not _is_within_banded_distance(shorter, longer, margin, max_distance):
        if margin == max_margin:
            return False
        margin = min(2 * margin, max_margin)
    return True


def _trim_common_affixes(
    shorter: np.ndarray, longer: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Strip the common prefix and suffix, which does not change the edit distance."""
    for _ in range(2):
        prefix_length = np.append(shorter == longer[: len(shorter)], False).argmin()
        shorter = shorter[prefix_length:][::-1]
        longer = longer[prefix_length:][::-1]
    return shorter, longer


def _is_within_banded_distance(
    shorter: np.ndarray, longer: np.ndarray, margin: int, max_distance: int
) -> bool:
    """Check the distance using Myers' bit-parallel algorithm with Hyyrö's diagonal band (2003).

    The band covers the diagonals between the two corners of the DP matrix, plus `margin` on each
    side. Each column is stored as two bit vectors marking the vertical deltas of +1 and -1.
    """
    distance = len(longer) - len(shorter)
    width = distance + 2 * margin + 1
    band_mask = (1 << width) - 1
    final_diagonal_bit = 1 << (distance + margin)
    vertical_neg = (1 << margin) - 1
    vertical_pos = band_mask ^ vertical_neg
    padding = np.full(margin, -1, np.int64)
    windows = sliding_window_view(np.concatenate([padding, longer, padding]), width)
    batch_size = max(_MAX_CELLS_PER_BATCH // width, 1)
    for start in range(0, len(shorter), batch_size):
        is_equal = (
            windows[start : start + batch_size]
            == shorter[start : start + batch_size, None]
        )
        packed = np.packbits(is_equal, axis=1, bitorder="little")
        data, stride = packed.tobytes(), packed.shape[1]
        for offset in range(0, len(data), stride):
            matches = int.from_bytes(data[offset : offset + stride], "little")
            diagonal_zero = (
                (((matches & vertical_pos) + vertical_pos) ^ vertical_pos)
                | matches
                | vertical_neg
            ) & band_mask
            if not diagonal_zero & final_diagonal_bit:
                distance += 1
                if distance > max_distance:
                    return False
            horizontal_pos = vertical_neg | (band_mask ^ (diagonal_zero | vertical_pos))
            shifted = diagonal_zero >> 1
            vertical_pos = (diagonal_zero & vertical_pos) | (
                band_mask ^ (shifted | horizontal_pos)
            )
            vertical_neg = shifted & horizontal_pos
    return True
