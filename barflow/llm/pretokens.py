"""Tokenization with a pre-token cache, so a worker does not re-encode repeated words.

BPE tokenizers split text into pre-tokens and never merge across them. This module splits only at
guaranteed pre-token boundaries: at the start of whitespace, and between a letter and a punctuation
mark. Each segment, which may contain several pre-tokens, is passed to the underlying tokenizer, so
normalization and special token handling are unchanged.
"""

import codecs
import os
import string
import struct
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from barflow.llm.texts import (
    byte_classes,
    classify_bytes,
    split_at_offsets,
    dictionary_encode,
    flatten_bytes,
)

ID_TYPE = np.dtype("<u4")
CACHE_ENTRIES = 2**19
MAX_CACHED_LENGTH = 48
MAX_DEFINITION_BYTES = 64 * 2**20

_CONTROL, _SPACE, _WIDE, _VISIBLE, _MARK, _LETTER = range(6)
_CLASSES = byte_classes(
    _CONTROL,
    {
        _SPACE: string.whitespace,
        _WIDE: bytes(range(0x80, 0x100)),
        _VISIBLE: string.digits + string.punctuation,
        _MARK: ".,;:!?",
        _LETTER: string.ascii_letters,
    },
)
# In UTF-8, the second-to-last byte of every non-ASCII whitespace character is one of these.
_BEFORE_END_OF_WIDE_SPACE = byte_classes(0, {1: b"\x80\x81\x9a\xc2"})
# Recent Unicode versions agree on which code points below this one are letters.
_END_OF_SETTLED_LETTERS = "\u0800"
# Fragments that exercise different pre-tokenizer boundary rules when adjacent.
_PROBE_PARTS = (
    "a",
    "The",
    "é",
    "́",
    "12",
    ".",
    "?!",
    "'s",
    " ",
    "  ",
    "\n",
    "\t",
    "\xa0",
)


def tokenizer_path(filename: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to $TOKENIZER_DIR."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError("name the tokenizers' folder, or set TOKENIZER_DIR")
    return os.path.join(folder, filename)


@dataclass(frozen=True)
class SharedTokenizer:
    """A `tokenizers` JSON definition broadcast to workers. Only the driver needs the file."""

    definition: Broadcast
    # Broadcast as an empty dict. Each Python worker fills its own copy and reuses it across tasks.
    worker_state: Broadcast
    # False if the tokenizer merges across split points, in which case texts are encoded unsplit.
    separable: bool

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SharedTokenizer":
        if Path(path).stat().st_size > MAX_DEFINITION_BYTES:
            raise ValueError(f"{path} is too large to be sent to every worker")
        definition = Path(path).read_text(encoding="utf-8")
        broadcast = spark.sparkContext.broadcast
        return cls(
            broadcast(definition),
            broadcast({}),
            _is_separable(_load_tokenizer(definition)),
        )

    def split(self, texts: pa.Array) -> tuple[list[bytes], np.ndarray, np.ndarray]:
        """Return distinct pre-tokens, dictionary indices, and per-text offsets into the indices."""
        data, offsets = flatten_bytes(texts)
        splits = _cuts(data, offsets) if self.separable else np.unique(offsets)
        return *dictionary_encode(split_at_offsets(data, splits)), np.searchsorted(
            splits, offsets
        )

    def encode(self, pretokens: list[bytes]) -> list[bytes]:
        """Return each pre-token's IDs as `ID_TYPE` bytes, using the worker's bounded cache."""
        state = self.worker_state.value
        if not state:
            state.update(
                encoder=_make_encoder(_load_tokenizer(self.definition.value)), cache={}
            )
        encoder, cache = state["encoder"], state["cache"]
        if len(cache) > CACHE_ENTRIES:
            # Evict the newest entries, since frequent pre-tokens tend to be cached early.
            for _ in range(len(cache) - CACHE_ENTRIES * 3 // 4):
                cache.popitem()
        encoded = list(map(cache.get, pretokens))
        for index in [index for index, ids in enumerate(encoded) if ids is None]:
            pretoken = pretokens[index]
            encoded[index] = encoder(pretoken)
            if len(pretoken) <= MAX_CACHED_LENGTH:
                cache[pretoken] = encoded[index]
        return encoded

    def token_ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs and the n + 1 offsets that delimit the texts."""
        pretokens, indices, text_offsets = self.split(texts)
        data, byte_offsets = flatten_bytes(
            pa.array(self.encode(pretokens), pa.large_binary()).take(indices)
        )
        return data.view(ID_TYPE), byte_offsets[text_offsets] // ID_TYPE.itemsize


def _load_tokenizer(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _encode_ids(tokenizer: Tokenizer, text: bytes) -> bytes:
    ids = tokenizer.encode(text.decode(), add_special_tokens=False).ids
    return np.array(ids, ID_TYPE).tobytes()


def _make_encoder(tokenizer: Tokenizer) -> Callable[[bytes], bytes]:
    """Build an encoder equivalent to `_encode_ids`, with a fast path for byte-level tokenizers.

    These neither normalize nor split an alphabetic word, so it can be passed directly to the
    model. This skips offset tracking, which costs more than the BPE merges.
    """
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    preserves_bytes = (
        isinstance(pre_tokenizer, ByteLevel) and not pre_tokenizer.add_prefix_space
    )
    has_added_words = any(
        token.content.replace(" ", "a").isalpha() for token in added_tokens
    )
    if not preserves_bytes or has_added_words or tokenizer.normalizer is not None:
        return partial(_encode_ids, tokenizer)
    tokenize = tokenizer.model.tokenize
    symbols = _byte_symbols()

    def encode(pretoken: bytes) -> bytes:
        word = pretoken.decode().removeprefix(" ")
        if not word.isalpha() or not (
            word.isascii() or max(word) < _END_OF_SETTLED_LETTERS
        ):
            return _encode_ids(tokenizer, pretoken)
        tokens = tokenize(codecs.charmap_decode(pretoken, "strict", symbols)[0])
        return struct.pack(f"<{len(tokens)}I", *[token.id for token in tokens])

    return encode


def _byte_symbols() -> str:
    """Build the byte-to-Unicode table: keep printable bytes and remap the rest in order."""
    alphabet = set(ByteLevel.alphabet())
    substitutes = iter(sorted(symbol for symbol in alphabet if ord(symbol) > 0xFF))
    return "".join(
        ch if ch in alphabet else next(substitutes) for ch in map(chr, range(0x100))
    )


def _cuts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    classes = classify_bytes(data, _CLASSES)
    is_visible = classes >= _VISIBLE
    is_visible[1:] |= (classes[1:] == _WIDE) & (
        classify_bytes(data, _BEFORE_END_OF_WIDE_SPACE)[:-1] == 0
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_visible[:-1] & (classes[1:] == _SPACE) | (
        classes[:-1] == _LETTER
    ) & (classes[1:] == _MARK)
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


def _is_separable(tokenizer: Tokenizer) -> bool:
    """Check whether splitting preserves the token IDs of a probe text covering boundary cases."""
    added_samples = [
        f"a {token.content} a"
        for token in tokenizer.get_added_tokens_decoder().values()
    ]
    probe = "".join(
        [*map("".join, product(_PROBE_PARTS, repeat=3)), *added_samples]
    ).encode()
    data, offsets = flatten_bytes(pa.array([probe]))
    parts = split_at_offsets(data, _cuts(data, offsets)).to_pylist()
    return b"".join(_encode_ids(tokenizer, part) for part in parts) == _encode_ids(
        tokenizer, probe
    )
