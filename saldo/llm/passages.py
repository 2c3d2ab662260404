"""Process arbitrarily long texts in chunks called passages.

Vectorised code needs tens of bytes per character, so chunking bounds a task's working memory
regardless of text length. No characters are dropped and no words are split.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from typing import TypeVar

PASSAGE_CHARS = 1 << 20

_WORD_END = re.compile(r"(?<=\S)[ \t\r\n]")

Result = TypeVar("Result")


def split_passages(text: str) -> Iterator[str]:
    """Yield one or more passages, splitting at the first word end past ``PASSAGE_CHARS``."""
    start = 0
    while boundary := _WORD_END.search(text, start + PASSAGE_CHARS):
        yield text[start : boundary.start()]
        start = boundary.start()
    yield text[start:]


def map_passages(
    batch_fn: Callable[[list[str]], Sequence[Result]], texts: Sequence[str]
) -> list[list[Result]]:
    """Apply ``batch_fn`` to batches of passages and return the results grouped by input text."""
    results: list[list[Result]] = [[] for _ in texts]
    for text_indices, batch in _batch_passages(texts):
        for text_idx, result in zip(text_indices, batch_fn(batch), strict=True):
            results[text_idx].append(result)
    return results


def _batch_passages(texts: Sequence[str]) -> Iterator[tuple[list[int], list[str]]]:
    """Yield (text indices, passages) in batches of about ``PASSAGE_CHARS`` characters."""
    text_indices, batch, batch_chars = [], [], 0
    for text_idx, text in enumerate(texts):
        for passage in split_passages(text):
            text_indices.append(text_idx)
            batch.append(passage)
            batch_chars += len(passage)
            if batch_chars >= PASSAGE_CHARS:
                yield text_indices, batch
                text_indices, batch, batch_chars = [], [], 0
    if batch:
        yield text_indices, batch
