"""The matching rule for benchmark overlaps, and spaced-seed masks guaranteed to detect them.

In a mask, ``#`` marks the tokens that the seed covers. A set of masks is lossless if, for every
placement of substitutions in a window, some mask avoids them all at some offset (Kucherov, Noé and
Roytberg, 2005).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations, product

# Limits on candidate masks for short items. A seed of MAX_MASK_TOKENS tokens is selective enough.
MAX_MASK_SPAN, MAX_MASK_TOKENS = 9, 6


@dataclass(frozen=True)
class OverlapRule:
    """Defines an overlap as ``window`` aligned tokens with at most ``substitutions`` mismatches.

    Positions past the end of either text count as mismatches. An item shorter than the window uses
    its own length as the window, and allows substitutions only while ``least_agreeing`` tokens
    still match. Items of that length or shorter must match exactly. Items with fewer than
    ``least_telling`` tokens match by chance, so their overlaps are reported but do not count as
    contamination.

    Raises ``ValueError`` unless ``masks`` detect every full-window overlap. Masks for short items
    are derived separately.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("####-##", "###-#--##")
    least_agreeing: int = 8
    least_telling: int = 4

    def __post_init__(self):
        if self.window > 32 or any(mask[0] + mask[-1] != "##" for mask in self.masks):
            raise ValueError(
                "Masks start and end with #, and a window has at most 32 tokens"
            )
        if (
            uncovered := _find_uncovered_substitutions(
                self.masks, self.window, self.substitutions
            )
        ) is not None:
            raise ValueError(
                f"The masks miss a window with substitutions at {uncovered}"
            )

    def needed(self, n_tokens: int) -> int:
        """Return the minimum number of matching tokens per window for an item of this length."""
        if n_tokens >= self.window:
            return self.window - self.substitutions
        min_matches = max(n_tokens - self.substitutions, self.least_agreeing, 1)
        return min(min_matches, n_tokens, self.needed(self.window))

    def masks_for(self, n_tokens: int) -> tuple[str, ...]:
        """Return lossless masks for an item of this length.

        A short item gets the single lossless candidate that covers the most tokens.
        """
        if n_tokens >= self.window:
            return self.masks
        interiors = (
            chars for n in range(MAX_MASK_SPAN - 1) for chars in product("#-", repeat=n)
        )
        candidates = ["#", *(f"#{''.join(chars)}#" for chars in interiors)]
        candidates = [mask for mask in candidates if mask.count("#") <= MAX_MASK_TOKENS]
        candidates.sort(key=lambda mask: -mask.count("#"))
        max_mismatches = n_tokens - self.needed(n_tokens)
        return next(
            (mask,)
            for mask in candidates
            if _find_uncovered_substitutions([mask], n_tokens, max_mismatches) is None
        )


def mask_offsets(mask: str) -> list[int]:
    """Return the token offsets that a mask covers."""
    return [offset for offset, char in enumerate(mask) if char == "#"]


def _find_uncovered_substitutions(
    masks: Sequence[str], window: int, substitutions: int
) -> tuple[int, ...] | None:
    """Return substitution positions that intersect every placement of every mask, or None."""
    placements = [
        {shift + offset for offset in mask_offsets(mask)}
        for mask in masks
        for shift in range(window - len(mask) + 1)
    ]
    for positions in combinations(range(window), substitutions):
        if not any(placement.isdisjoint(positions) for placement in placements):
            return positions
    return None
