"""Encode texts with a ``tokenizers`` vocabulary, tokenizing each distinct word only once."""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from placelink.files import StoragePath
from placelink.llm.batches import to_binary_array, sizes_to_bounds, to_ragged_bytes

# Token ids are serialized in binary columns as little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

# Each Python worker caches the token ids of this many short words, using about 25 MB.
MAX_CACHED_WORDS = 500_000
_MAX_CACHED_WORD_BYTES = 32

# Latin, Greek and Cyrillic letters, which every recent Unicode version classifies as letters.
_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x530))))


def default_tokenizer() -> str:
    """Return the URI of the byte-level BPE vocabulary in the local ``TOKENIZER_DIR`` folder."""
    return "file:" + os.path.abspath(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )


class Encoder:
    """Executor-side equivalent of ``Tokenizer.encode(text, add_special_tokens=False)``.

    The tokenizer's JSON is broadcast, so executors need no access to the file. Special token
    strings are encoded as ordinary text, so a document cannot inject a boundary token.
    """

    def __init__(self, spark: SparkSession, tokenizer: str | None = None):
        tokenizer_json = StoragePath(
            spark, tokenizer or default_tokenizer()
        ).read_text()
        self.largest_id = max(_load_tokenizer(tokenizer_json).get_vocab().values())
        self._words_are_independent = _encodes_word_by_word(json.loads(tokenizer_json))
        # A Python worker reuses a broadcast value across tasks, including anything it adds to it.
        self._state = spark.sparkContext.broadcast({"definition": tokenizer_json})

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of each text, followed by ``end_id``, as a ragged array."""
        data, text_bounds = to_ragged_bytes(texts)
        is_split_point = np.zeros(len(data) + 1, bool)
        if self._words_are_independent:
            is_split_point[1:-2] = _find_safe_split_points(data, text_bounds)
        is_split_point[text_bounds] = True
        split_points = np.flatnonzero(is_split_point)
        words = to_binary_array(data, split_points).dictionary_encode()
        ids, bounds = to_ragged_bytes(
            self._ids_of(words.dictionary).take(words.indices)
        )
        bounds = bounds[np.searchsorted(split_points, text_bounds)] // ID_TYPE.itemsize
        return np.insert(ids.view(ID_TYPE), bounds[1:], end_id), sizes_to_bounds(
            np.diff(bounds) + 1
        )

    def _ids_of(self, words: pa.Array) -> pa.Array:
        state = self._state.value
        if "memo" not in state:
            tokenizer = _load_tokenizer(state["definition"])
            state["memo"] = _WordCache(
                _build_word_encoder(tokenizer, self._words_are_independent)
            )
        return state["memo"].ids_of(words)


class _WordCache:
    """Token id cache for the first words seen, using flat arrays to avoid per-object overhead."""

    def __init__(self, encode: Callable[[str], list[int]]):
        self._encode = encode
        # A sentinel entry (the empty word, with the maximum hash) keeps every search in bounds.
        self._hashes = np.array([2**64 - 1], np.uint64)
        self._rows = np.zeros(1, np.int32)
        self._words = self._ids = pa.array([b""])

    def ids_of(self, words: pa.Array) -> pa.Array:
        """Return the token ids of each word as a binary value. The words must be distinct."""
        word_bytes = words.to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )
        rows = self._rows[np.searchsorted(self._hashes, hashes)]
        is_miss = pc.not_equal(self._words.take(rows), words)
        miss_indices = np.flatnonzero(is_miss.to_numpy(zero_copy_only=False))
        encoded = (
            self._encode(word.decode(errors="replace"))
            for word in word_bytes[miss_indices]
        )
        new_ids = pa.array([array("I", ids).tobytes() for ids in encoded], pa.binary())
        if len(self._words) < MAX_CACHED_WORDS:
            self._remember(hashes[miss_indices], words.take(miss_indices), new_ids)
        return pc.replace_with_mask(self._ids.take(rows), is_miss, new_ids)

    def _remember(self, hashes: np.ndarray, words: pa.Array, ids: pa.Array) -> None:
        cacheable = np.flatnonzero(
            pc.binary_length(words).to_numpy() <= _MAX_CACHED_WORD_BYTES
        )
        cacheable = cacheable[np.argsort(hashes[cacheable])]
        insert_at = np.searchsorted(self._hashes, hashes[cacheable])
        self._hashes = np.insert(self._hashes, insert_at, hashes[cacheable])
        self._rows = np.insert(
            self._rows, insert_at, len(self._words) + np.arange(len(cacheable))
        )
        self._words = pa.concat_arrays([self._words, words.take(cacheable)])
        self._ids = pa.concat_arrays([self._ids, ids.take(cacheable)])


def _build_word_encoder(
    tokenizer: Tokenizer, is_byte_level: bool
) -> Callable[[str], list[int]]:
    """Build a word encoder. If byte-level, it skips pre-tokenization for letter-only words."""

    def encode_generic(word: str) -> list[int]:
        return tokenizer.encode(word, add_special_tokens=False).ids

    if not is_byte_level:
        return encode_generic
    pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
    tokenize = tokenizer.model.tokenize
    byte_level_table = {
        ord(character): pre_tokenize(character)[0][0] for character in f" {_LETTERS}"
    }
    is_alphabetic = re.compile(f" ?[{_LETTERS}]+").fullmatch

    def encode(word: str) -> list[int]:
        if is_alphabetic(word):
            return [token.id for token in tokenize(word.translate(byte_level_table))]
        return encode_generic(word)

    return encode


def _load_tokenizer(tokenizer_json: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _encodes_word_by_word(config: dict) -> bool:
    """Return whether pre-tokenization depends only on the standard byte-level regex."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config.get("normalizer")
        and all(token["special"] for token in config.get("added_tokens", []))
    )


def _find_safe_split_points(data: np.ndarray, text_bounds: np.ndarray) -> np.ndarray:
    """Return a mask of the interior bytes where the byte-level regex always starts a token.

    These are a space or line feed next to a visible ASCII character of the same text, a visible
    character after a line feed, and a digit or punctuation mark after a letter.
    """
    is_visible = (data > ord(" ")) & (data <= ord("~"))
    is_letter = (data | 0x20 >= ord("a")) & (data | 0x20 <= ord("z"))
    is_line_feed = data == ord("\n")
    is_visible_in_text = np.append(is_visible, False)
    is_visible_in_text[text_bounds] = False
    prev, curr = slice(None, -2), slice(1, -1)
    at_whitespace = (is_line_feed | (data == ord(" ")))[curr] & (
        is_visible[prev] | is_visible_in_text[2:-1]
    )
    return at_whitespace | is_visible[curr] & (
        is_line_feed[prev] | is_letter[prev] & ~is_letter[curr]
    )
