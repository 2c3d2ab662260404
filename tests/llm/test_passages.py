"""Test that processing text one passage at a time preserves results and bounds memory usage."""

import tracemalloc
from unittest.mock import patch

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from saldo.llm import passages
from saldo.llm.bpe import BpeCodec, get_tokenizer_path
from saldo.llm.letters import spaced_words
from saldo.llm.simhash import _simhash
from tests.llm.support import generate_text

FRAGMENTS = [
    *"ab  E\n\t\r.'s0é漢😀Σ\x02\x1c\x85\xa0\u0301\u180e\u3000",
    "'ll",
    "<|endoftext|>",
]
TEXTS = st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=60).map("".join))


def encoder(name):
    codec = BpeCodec.from_file(get_tokenizer_path(name))
    return lambda texts: codec.encode(texts).to_pylist()


@pytest.fixture(
    scope="module", params=["words", "simhash", "byte_bpe_50k", "word_bpe_49k"]
)
def work(request):
    if request.param == "words":
        return spaced_words
    if request.param == "simhash":
        return lambda texts: [_simhash(text, 4) for text in texts]
    return encoder(f"{request.param}.json")


def test_splits_passages_at_word_ends_without_losing_text():
    with patch.object(passages, "PASSAGE_CHARS", 3):
        assert list(passages.split_passages("a b  unbroken\n\nc ")) == [
            "a b",
            "  unbroken",
            "\n\nc",
            " ",
        ]
        assert list(passages.split_passages("")) == [""]


@settings(deadline=None, max_examples=60, database=None)
@given(texts=TEXTS, size=st.integers(1, 9))
def test_results_are_independent_of_passage_size(work, texts, size):
    texts = [*texts, generate_text(size, 12)]
    expected = work(texts)
    with patch.object(passages, "PASSAGE_CHARS", size):
        assert work(texts) == expected


def test_peak_memory_is_bounded_for_long_text(work):
    text = f"{generate_text(0, 500)}\n" * 200
    with patch.object(passages, "PASSAGE_CHARS", 10_000):
        tracemalloc.start()
        work([text])
        _, peak = tracemalloc.get_traced_memory()
        tracemalloc.stop()
    assert peak < 8 * len(text)
