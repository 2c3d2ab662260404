"""Normalise text to lowercase letters and single spaces for language modelling."""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Sequence

import numpy as np

from saldo.llm.passages import map_passages

SPACE = ord(" ")
# Start-of-text padding that provides context for the first letters.
START = 2

_UNSEEN = 0
_char_fold_cache = np.zeros(sys.maxunicode + 1, np.uint32)


def spaced_words(texts: Sequence[str]) -> list[str]:
    """Normalise each text to space-separated words with a leading and a trailing space.

    Letters and combining marks are NFC-normalised and lowercased. Each run of other characters
    collapses to a single space.
    """
    return ["".join([" ", *parts]) for parts in map_passages(_extract_words, texts)]


def encode_letters(
    texts: Sequence[str], pad_length: int = 1
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of ``spaced_words(texts)`` and each text's start offset.

    Each encoded text begins with ``pad_length`` START markers.
    """
    codes = to_code_points((chr(START) * pad_length).join(["", *spaced_words(texts)]))
    return codes, np.flatnonzero(codes == START)[::pad_length]


def _extract_words(passages: Sequence[str]) -> list[str]:
    """Return the normalised words of each passage, with a space after every word."""
    padded = [f"  {unicodedata.normalize('NFC', passage)} " for passage in passages]
    raw_codes = to_code_points("".join(padded))
    codes = _char_fold_cache.take(raw_codes)
    if not codes.all():
        for code in np.unique(raw_codes[codes == _UNSEEN]).tolist():
            is_letter = unicodedata.category(chr(code))[0] in "LM"
            _char_fold_cache[code] = ord(chr(code).lower()[0]) if is_letter else SPACE
        codes = _char_fold_cache.take(raw_codes)
    codes[np.cumsum([0, *map(len, padded)])[:-1]] = START
    is_space = codes == SPACE
    is_space[1:] &= is_space[:-1]
    return from_code_points(codes[~is_space]).split(f"{chr(START)} ")[1:]


def has_letter(text: str) -> bool:
    """Return whether the text contains a letter in any script."""
    return any(map(str.isalpha, text))


def to_code_points(text: str) -> np.ndarray:
    """Convert a string to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def from_code_points(codes: np.ndarray) -> str:
    """Convert an array of Unicode code points to a string."""
    return codes.astype("<u4", copy=False).tobytes().decode("utf-32-le")
