"""Banded seed-and-extend alignment of a template with a text."""

from collections.abc import Sequence
from typing import NamedTuple

_MATCH, _MISMATCH, _GAP = 2, -1, -1


class Alignment(NamedTuple):
    """An alignment spanning ``text[start:end]``; bit ``i`` of ``matched`` is set if template item ``i`` matched."""

    score: int
    start: int
    end: int
    matched: int


def align_around(
    template: Sequence, text: Sequence, template_pos: int, text_pos: int, band: int
) -> Alignment:
    """Return the best alignment through the seed positions that stays within ``band`` items of their diagonal."""
    left_text = text[max(text_pos - template_pos - band, 0) : text_pos]
    right_text = text[text_pos : text_pos + len(template) - template_pos + band]
    left = _extend_alignment(
        template, range(template_pos - 1, -1, -1), left_text[::-1], band
    )
    right = _extend_alignment(
        template, range(template_pos, len(template)), right_text, band
    )
    return Alignment(
        left.score + right.score,
        text_pos - left.end,
        text_pos + right.end,
        left.matched | right.matched,
    )


def _extend_alignment(
    template: Sequence, positions: range, text: Sequence, band: int
) -> Alignment:
    """Return the best alignment of a prefix of the template's ``positions`` with a prefix of ``text``.

    Each dynamic programming row maps the number of text items consumed to the best score and its bitmask of
    matched template positions.
    """
    best = Alignment(0, 0, 0, 0)
    row = {j: (j * _GAP, 0) for j in range(min(band, len(text)) + 1)}
    for i, position in enumerate(positions, 1):
        prev_row, row = row, {}
        for j in range(max(i - band, 0), min(i + band, len(text)) + 1):
            candidates = [
                (cell[0] + _GAP, cell[1])
                for cell in (prev_row.get(j), row.get(j - 1))
                if cell
            ]
            if diagonal := prev_row.get(j - 1):
                is_match = template[position] == text[j - 1]
                candidates.append(
                    (
                        diagonal[0] + (_MATCH if is_match else _MISMATCH),
                        diagonal[1] | is_match << position,
                    )
                )
            score, match_mask = row[j] = max(candidates)
            if score > best.score:
                best = Alignment(score, 0, j, match_mask)
    return best
