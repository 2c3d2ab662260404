"""Test the merge automaton against reference BPE, and the codecs against the tokenizers library."""

import json
import random
import sys
from itertools import product
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from saldo.llm.bpe import BpeCodec, BpeColumns, serialize_token_ids, get_tokenizer_path
from saldo.llm.merge_automaton import WORD_END, MergeAutomaton
from tests.llm.support import documents, generate_text
from tests.support import as_multiset, get_executed_plan

FRAGMENTS = [
    *"aab eerlv\n\t!.''sd09é漢😀İΣ\x1c\x85\xa0",
    "'ll",
    "  ",
    "</w>",
    "<|endoftext|>",
]


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def both(request):
    path = get_tokenizer_path(request.param)
    return BpeCodec.from_file(path), Tokenizer.from_file(path)


def assert_same_as_library(tokenizer_pair, texts):
    codec, reference = tokenizer_pair
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    encoded = codec.encode(texts).to_pylist()

    assert encoded == [serialize_token_ids(*ids) for ids in expected]
    assert codec.decode(encoded).to_pylist() == [
        reference.decode(ids, False) for ids in expected
    ]


def reference_bpe_tokenize(word, merges):
    tokens = list(word)
    for left, right, merged in merges:
        n = 0
        while n < len(tokens):
            if tokens[n : n + 2] == [left, right]:
                tokens[n : n + 2] = [merged]
            n += 1
    return tokens


@pytest.mark.parametrize("seed", range(10))
def test_automaton_matches_reference_bpe(seed):
    rng = random.Random(seed)
    vocab = [b"\0", b"\1"]
    merges = []
    while len(merges) < 14:
        left, right = rng.choices(range(len(vocab)), k=2)
        if (merged := vocab[left] + vocab[right]) not in vocab and len(merged) < 6:
            merges.append((left, right, len(vocab)))
            vocab.append(merged)
    automaton = MergeAutomaton(dict(enumerate(vocab[:2])), merges)

    reachable = {
        n for n, word in enumerate(vocab) if reference_bpe_tokenize(word, merges) == [n]
    }
    assert automaton.labels == reachable
    pairs = list(product(automaton.labels, repeat=2))
    expected = [
        reference_bpe_tokenize(vocab[a] + vocab[b], merges) == [a, b] for a, b in pairs
    ]
    assert automaton.follows(*np.array(pairs).T).tolist() == expected

    words = [
        bytes(word) for size in range(1, 9) for word in product((0, 1), repeat=size)
    ]
    labels, ends = automaton.encode(
        np.frombuffer(WORD_END.join([*words, b""]), np.uint8)
    )
    paths = [path.tolist() for path in np.split(labels, ends[:-1])]
    assert paths == [reference_bpe_tokenize(word, merges) for word in words]


@settings(deadline=None, max_examples=150, database=None)
@given(
    st.lists(st.one_of(st.text(), st.lists(st.sampled_from(FRAGMENTS)).map("".join)))
)
def test_encode_and_decode_match_library_for_arbitrary_text(both, texts):
    assert_same_as_library(both, texts)


def test_unicode_pre_tokenization_and_normalization_match_library(both):
    code_points = [
        *range(0x500),
        *range(0x2000, 0x2070),
        *range(0x500, sys.maxunicode // 8, 37),
    ]
    characters = [chr(code) for code in code_points if not 0xD800 <= code < 0xE000]
    assert_same_as_library(both, [f"a{char}1{char}!" for char in characters])


def test_encodes_very_long_words_without_truncation(both):
    assert_same_as_library(
        both, ["a" * 100_001, generate_text(1, 20_000).replace(" ", ""), "=" * 30_001]
    )


@pytest.mark.parametrize("part", ["model", "pre_tokenizer"])
def test_rejects_unsupported_tokenizer_config(part):
    config = json.loads(
        Path(get_tokenizer_path("byte_bpe_50k.json")).read_text(encoding="utf-8")
    )
    config[part] |= {"dropout": 0.1, "add_prefix_space": True}
    with pytest.raises(ValueError, match="supported"):
        BpeCodec(json.dumps(config))


def test_edge_case_rows_round_trip_without_shuffle(spark):
    records = [
        (1, None),
        (2, ""),
        (None, " Ёж\r\n"),
        (3, generate_text(0, 200_000)),
        (4, "a"),
        (4, "a"),
    ]
    bpe = BpeColumns(spark, get_tokenizer_path("byte_bpe_50k.json"))
    encoded_df = documents(spark, records).withColumn("ids", bpe.encode("text"))

    decoded_df = encoded_df.select("doc_id", bpe.decode("ids"), "ids")

    assert as_multiset(decoded_df.drop("ids").collect()) == as_multiset(
        (n, text or "") for n, text in records
    )
    assert get_executed_plan(decoded_df).count("encode(") == 1
    assert "Exchange" not in get_executed_plan(decoded_df)
    assert documents(spark, []).select(bpe.decode(bpe.encode("text"))).collect() == []
