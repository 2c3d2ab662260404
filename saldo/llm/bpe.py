"""Byte-level BPE encoding and decoding of text columns with a compiled merge automaton.

Token ids are serialized as binary values of little-endian unsigned 32-bit integers, the format
that trainers read.
"""

from __future__ import annotations

import json
import os
import re
import struct
from collections.abc import Callable, Sequence
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from saldo.llm.merge_automaton import WORD_END, MergeAutomaton
from saldo.llm.passages import map_passages
from saldo.llm.tasks import make_text_udf
from saldo.llm.word_splitting import WordSplitter

ID_BYTES = 4

Encoder = Callable[[list[str]], pa.Array]
"""Encodes a batch of texts as serialized token ids inside a task."""

_UNSUPPORTED_MODEL_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_UNSUPPORTED_ADDED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")

# Vocabularies map printable bytes to themselves and the rest, in order, to U+0100 and up.
_PRINTABLE_BYTES = [
    byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
]
_NON_PRINTABLE_BYTES = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
_CHAR_TO_BYTE = {chr(b): b for b in _PRINTABLE_BYTES} | {
    chr(256 + n): b for n, b in enumerate(_NON_PRINTABLE_BYTES)
}


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def serialize_token_ids(*token_ids: int) -> bytes:
    """Serialize token ids as little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(token_ids)}I", *token_ids)


def token_count(token_ids: Column | str) -> Column:
    """Return the number of token ids in a binary value."""
    return (F.octet_length(token_ids) / ID_BYTES).cast("long")


class BpeColumns:
    """Column functions for the tokenizer in a ``tokenizer.json``.

    The file is compiled on the driver and its tables are broadcast (about 15 MB for 50,000
    merges). Each row is processed independently within its partition, so there is no shuffle,
    duplicate rows produce duplicate results and other columns are unaffected.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._codec = spark.sparkContext.broadcast(BpeCodec.from_file(path))

    def encode(self, text: Column | str) -> Column:
        """Encode text as token ids without truncation. Null and empty texts produce no tokens."""
        return make_text_udf(self._spark, self.encoder(), "binary")(text)

    def encoder(self, *suffix_ids: int) -> Encoder:
        """Return an encoder for use inside tasks that appends ``suffix_ids`` to every text."""
        codec = self._codec
        suffix = serialize_token_ids(*suffix_ids)

        def encode(texts: list[str]) -> pa.Array:
            return pc.binary_join_element_wise(codec.value.encode(texts), suffix, b"")

        return encode

    def decode(self, token_ids: Column | str) -> Column:
        """Decode token ids, including special tokens. Null or empty input gives an empty string."""
        codec = self._codec

        def decode(values: list[bytes]) -> pa.Array:
            return codec.value.decode(values)

        return make_text_udf(self._spark, decode, "string")(token_ids)


class BpeCodec:
    """Batch encoder and decoder for a single tokenizer.

    Added tokens are matched wherever they occur in a text. No tokens are inserted, and there is no
    truncation or padding. Files with options that would otherwise change the ids are rejected.
    """

    def __init__(self, tokenizer_json: str) -> None:
        config = json.loads(tokenizer_json)
        model = config["model"]
        added_tokens = config["added_tokens"]
        decoder_type = config["decoder"] and config["decoder"]["type"]
        unsupported = [name for name in _UNSUPPORTED_MODEL_OPTIONS if model.get(name)]
        unsupported += [
            name
            for name in _UNSUPPORTED_ADDED_TOKEN_OPTIONS
            if any(t[name] for t in added_tokens)
        ]
        unsupported += {model["type"], decoder_type} - {"BPE", "ByteLevel", None}
        if unsupported:
            raise ValueError(
                f"only plain byte-level BPE is supported, not {unsupported}"
            )

        self._splitter = WordSplitter(config)
        self._added = {token["content"]: token["id"] for token in added_tokens}
        longest_first = sorted(self._added, key=len, reverse=True)
        self._added_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

        vocab = model["vocab"]
        suffix = model.get("end_of_word_suffix")
        alphabet = {
            vocab[symbol]: bytes([byte]) for symbol, byte in _CHAR_TO_BYTE.items()
        }
        if suffix:
            alphabet |= {
                vocab[char + suffix]: alphabet[vocab[char]] + WORD_END
                for char in _CHAR_TO_BYTE
            }
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        self.automaton = MergeAutomaton(
            alphabet, [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs]
        )

        to_bytes = (
            (lambda token: bytes(map(_CHAR_TO_BYTE.get, token)))
            if decoder_type
            else str.encode
        )
        id_to_bytes = {
            i: to_bytes(token) for token, i in vocab.items() if token not in self._added
        }
        id_to_bytes |= {i: token.encode() for token, i in self._added.items()}
        self._labels = pa.array(
            map(id_to_bytes.get, range(max(id_to_bytes) + 2)), pa.large_binary()
        )
        self._between_labels = pa.scalar(
            b"" if decoder_type else b" ", pa.large_binary()
        )

    @staticmethod
    def from_file(path: str) -> BpeCodec:
        """Load a codec from a ``tokenizer.json`` file."""
        return _get_cached_codec(Path(path).read_text(encoding="utf-8"))

    def encode(self, texts: Sequence[str]) -> pa.Array:
        """Encode each text as serialized token ids."""
        split_texts = [self._added_pattern.split(text) for text in texts]
        plain_segments = [
            segment for segments in split_texts for segment in segments[::2]
        ]
        encoded = map(b"".join, map_passages(self._encode_plain, plain_segments))
        for segments in split_texts:
            segments[::2] = [next(encoded) for _ in segments[::2]]
            segments[1::2] = [
                serialize_token_ids(self._added[token]) for token in segments[1::2]
            ]
        return pa.array(map(b"".join, split_texts), pa.binary())

    def decode(self, values: Sequence[bytes]) -> pa.Array:
        """Decode serialized token ids to text.

        If the tokenizer defines a decoder, the tokens' bytes are concatenated. Otherwise their
        vocabulary strings are joined with spaces. Unknown ids are skipped, and invalid UTF-8 is
        replaced with U+FFFD.
        """
        token_ids = np.frombuffer(b"".join(values), "<u4")
        tokens = self._labels.take(np.minimum(token_ids, len(self._labels) - 1))
        offsets = np.cumsum([0, *map(len, values)]) // ID_BYTES
        unknown_idx = pc.indices_nonzero(tokens.is_null()).to_numpy().astype(np.int64)
        offsets -= np.searchsorted(unknown_idx, offsets)
        token_lists = pa.LargeListArray.from_arrays(offsets, tokens.drop_null())
        texts = pc.binary_join(token_lists, self._between_labels).to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())

    def _encode_plain(self, texts: Sequence[str]) -> list[bytes]:
        """Encode texts that contain no added tokens. Each distinct word is encoded once."""
        words, text_ends = self._splitter.split(texts)
        words = words.dictionary_encode()
        distinct_words = WORD_END.join(
            [*words.dictionary.to_numpy(zero_copy_only=False), b""]
        )
        tokens, word_ends = self.automaton.encode(
            np.frombuffer(distinct_words, np.uint8)
        )
        word_tokens = pa.LargeListArray.from_arrays(np.r_[0, word_ends], tokens).take(
            words.indices
        )
        token_ids = word_tokens.values.to_numpy().astype("<u4")
        return [
            chunk.tobytes()
            for chunk in np.split(token_ids, word_tokens.offsets.to_numpy()[text_ends])[
                :-1
            ]
        ]


_get_cached_codec = lru_cache(maxsize=2)(BpeCodec)
