"""Bit-parallel edit distance within a diagonal band (Myers 1999, Hyyro 2003)."""

from os.path import commonprefix


def is_within_edit_distance(left: str, right: str, max_edits: int) -> bool:
    """Return whether the Levenshtein distance, in code points, is at most ``max_edits``.

    Only the ``2 * max_edits + 1`` cells around the diagonal are stored for each column of the
    distance matrix, as bit vectors of deltas. Values never decrease along a diagonal, so the search
    exits early once the diagonal ending in the last cell exceeds ``max_edits``.
    """
    shorter, longer = sorted(_strip_common_affixes(left, right), key=len)
    distance = len(longer) - len(shorter)
    if distance > max_edits:
        return False
    band_mask = (1 << 2 * max_edits + 1) - 1
    final_diagonal_bit = 1 << max_edits - distance
    vertical_neg = (1 << max_edits) - 1
    vertical_pos = band_mask ^ vertical_neg
    # Maps each character to (bitmask of matching band rows, column of the mask's last update).
    match_masks: dict[str, tuple[int, int]] = {}

    def get_match_mask(char: str, column: int) -> int:
        mask, last_column = match_masks.get(char, (0, column))
        return mask >> column - last_column

    for column in range(-max_edits, len(longer)):
        if column + max_edits < len(shorter):
            next_char = shorter[column + max_edits]
            match_masks[next_char] = (
                get_match_mask(next_char, column) | 1 << 2 * max_edits,
                column,
            )
        if column < 0:
            continue
        matches = get_match_mask(longer[column], column)
        diagonal_zero = (
            (((matches & vertical_pos) + vertical_pos) ^ vertical_pos)
            | matches
            | vertical_neg
        ) & band_mask
        if not diagonal_zero & final_diagonal_bit:
            distance += 1
            if distance > max_edits:
                return False
        horizontal_pos = vertical_neg | ~(diagonal_zero | vertical_pos)
        horizontal_neg = diagonal_zero & vertical_pos
        vertical_pos = (
            horizontal_neg | ~(diagonal_zero >> 1 | horizontal_pos)
        ) & band_mask
        vertical_neg = diagonal_zero >> 1 & horizontal_pos
    return True


def _strip_common_affixes(left: str, right: str) -> list[str]:
    """Strip the common prefix and suffix, which do not affect the edit distance."""
    pair = [left, right]
    for _ in range(2):
        prefix_length = len(commonprefix(pair))
        pair = [text[prefix_length:][::-1] for text in pair]
    return pair
