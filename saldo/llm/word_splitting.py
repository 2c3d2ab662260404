"""Pre-tokenization: split texts into the words that a byte-level BPE tokenizer encodes separately.

The two common configurations are supported. Their patterns depend only on character class
transitions, so whole batches are split with vectorized operations instead of match by match.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Mapping, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
from tokenizers import Regex, normalizers

_CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
_UNSEEN, _OTHER, _LETTER, _NUMBER, _SPACE = range(5)
_CLASS_PATTERNS = {_LETTER: r"\p{L}", _NUMBER: r"\p{N}", _SPACE: r"\s"}
_char_class_cache = np.zeros(sys.maxunicode + 1, np.uint8)

# The tokenizer.json steps for the configuration that lowercases text and drops whitespace.
_NORMALIZER_STEPS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
    {
        "type": "Split",
        "pattern": {
            "Regex": "|".join(_CONTRACTIONS) + r"|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
]
# The steps for the configuration that keeps every character and attaches a space to the next word.
_BYTE_LEVEL_STEPS = [
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
]

# Latin, Cyrillic and common punctuation are already NFC, and lowercase identically in every
# Unicode version.
_NEEDS_NORMALIZER = re.compile(r"[^\x00-\u024f\u0400-\u045f\u2010-\u2027]")


class WordSplitter:
    """Applies the normalization and pre-tokenization rules of a parsed ``tokenizer.json``."""

    def __init__(self, config: Mapping[str, Any]) -> None:
        steps = _parse_steps(config["normalizer"]) + _parse_steps(
            config["pre_tokenizer"]
        )
        if steps not in (_NORMALIZER_STEPS, _BYTE_LEVEL_STEPS):
            raise ValueError(
                f"these normalising and splitting steps aren't supported: {steps}"
            )
        self._folds = steps == _NORMALIZER_STEPS

    def split(self, texts: Sequence[str]) -> tuple[pa.Array, np.ndarray]:
        """Return a flat array of UTF-8 encoded words and each text's end offset in that array."""
        if self._folds:
            texts = [_normalize_text(text) for text in texts]
        joined = "".join(texts)
        code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
        char_classes = _classify_chars(code_points)
        text_ends = np.cumsum([len(text) for text in texts], dtype=np.int64)
        is_text_boundary = np.zeros(len(code_points) + 1, bool)
        is_text_boundary[0] = is_text_boundary[text_ends] = True

        is_boundary = is_text_boundary.copy()
        is_boundary[1:-1] |= char_classes[1:] != char_classes[:-1]
        if self._folds:
            is_boundary[:-1] |= char_classes == _NUMBER
        else:
            prefix_spaces = np.flatnonzero(
                (char_classes == _SPACE) & is_boundary[1:] & ~is_text_boundary[1:]
            )
            is_boundary[prefix_spaces] = True
            is_boundary[prefix_spaces[code_points[prefix_spaces] == ord(" ")] + 1] = (
                False
            )
        _split_contractions(code_points, is_boundary, is_text_boundary)

        encoded = joined.encode()
        boundaries = np.flatnonzero(is_boundary)
        is_char_start = np.r_[np.frombuffer(encoded, np.uint8) & 0xC0 != 0x80, True]
        offsets = np.flatnonzero(is_char_start)[boundaries]
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(encoded)]
        words = pa.Array.from_buffers(pa.large_binary(), len(boundaries) - 1, buffers)
        starts = boundaries[:-1]
        if self._folds:
            is_word = char_classes[starts] != _SPACE
            words = words.filter(is_word)
            starts = starts[is_word]
        return words, np.searchsorted(starts, text_ends)


def _parse_steps(section: Mapping[str, Any] | None) -> list[dict[str, Any]]:
    steps = (
        (section.get("normalizers") or section.get("pretokenizers") or [section])
        if section
        else []
    )
    return [
        {key: value for key, value in step.items() if key != "trim_offsets"}
        for step in steps
    ]


def _normalize_text(text: str) -> str:
    if _NEEDS_NORMALIZER.search(text):
        return normalizers.Lowercase().normalize_str(
            normalizers.NFC().normalize_str(text)
        )
    return text.lower()


def _classify_chars(code_points: np.ndarray) -> np.ndarray:
    """Classify each character using the Unicode tables of the ``tokenizers`` library."""
    char_classes = _char_class_cache.take(code_points)
    if char_classes.all():
        return char_classes
    uncached = "".join(
        map(chr, np.unique(code_points[char_classes == _UNSEEN]).tolist())
    )
    class_by_char = dict.fromkeys(uncached, _OTHER)
    for char_class, pattern in _CLASS_PATTERNS.items():
        members = normalizers.Replace(Regex(f"[^{pattern}]+"), "").normalize_str(
            uncached
        )
        class_by_char |= dict.fromkeys(members, char_class)
    _char_class_cache[list(map(ord, class_by_char))] = list(class_by_char.values())
    return _char_class_cache.take(code_points)


def _split_contractions(
    code_points: np.ndarray, is_boundary: np.ndarray, is_text_boundary: np.ndarray
) -> None:
    """Update ``is_boundary`` in place so each contraction that starts at a boundary is one word."""
    apostrophes = np.flatnonzero((code_points == ord("'")) & is_boundary[:-1])
    for contraction in _CONTRACTIONS:
        positions = apostrophes
        for offset, letter in enumerate(contraction[1:], 1):
            positions = positions[~is_text_boundary[positions + offset]]
            positions = positions[code_points[positions + offset] == ord(letter)]
        is_boundary[positions + 1] = False
        is_boundary[positions + len(contraction)] = True
