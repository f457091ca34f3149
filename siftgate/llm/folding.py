"""Text normalization for matching that ignores case, punctuation and whitespace."""

from __future__ import annotations

import re
import sys
import unicodedata
from collections.abc import Callable

import numpy as np

_ACCENT = re.compile(r"[\u0300-\u036f]")
_UNKNOWN, _DROPPED, _SPACE = 0, 1, ord(" ")


def lower_letter(character: str) -> str:
    """Case-fold letters and digits, drop format characters and combining accents, and map the rest to a space."""
    category = unicodedata.category(character)
    if category == "Cf" or _ACCENT.match(character):
        return ""
    if category[0] not in "LMN":
        return " "
    folded = character.casefold()
    return folded if len(folded) == 1 else character.lower()[0]


def bare_letter(character: str) -> str:
    """Like `lower_letter`, but also strip accents and map full-width, bold or circled forms to the base letter."""
    base = _ACCENT.sub("", unicodedata.normalize("NFKD", character))
    return lower_letter(base if len(base) == 1 else character)


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


class TextNormalizer:
    """Maps each character to at most one character using `normalize_char`, then collapses and trims spaces.

    `normalize_char` is called once per distinct character, and its result is cached in a lookup table.
    """

    def __init__(self, normalize_char: Callable[[str], str]):
        self._rule = normalize_char
        self._table = np.zeros(sys.maxunicode + 1, "<u4")

    def __call__(self, text: str) -> str:
        codes = self._replaced(text)
        codes = codes[codes != _DROPPED]
        return (
            codes[_collapse_spaces_mask(codes)]
            .tobytes()
            .decode("utf-32-le")
            .rstrip(" ")
        )

    def origins(self, text: str) -> np.ndarray:
        """Return the offset in `text` of each character of the normalized text."""
        codes = self._replaced(text)
        positions = np.flatnonzero(codes != _DROPPED)
        return positions[_collapse_spaces_mask(codes[positions])]

    def _replaced(self, text: str) -> np.ndarray:
        source_codes = code_points(text)
        codes = self._table.take(source_codes)
        if codes.all():
            return codes
        for code in np.unique(source_codes[codes == _UNKNOWN]).tolist():
            self._table[code] = ord(self._rule(chr(code)) or chr(_DROPPED))
        return self._table.take(source_codes)


def _collapse_spaces_mask(codes: np.ndarray) -> np.ndarray:
    """Return a boolean mask that is False for leading and repeated spaces."""
    mask = codes != _SPACE
    mask[1:] |= mask[:-1].copy()
    return mask
