"""Encode documents as token ids with any tokenizer saved in the `tokenizers` JSON format."""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8
from tokenizers import Tokenizer

from rookery.llm.batches import slice_by_bytes

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_ENCODED_BYTES = 4 << 20
_REMEMBERED_WORDS = 500_000
_WORDS_PER_CALL = 5_000

_BYTE_VALUES = np.arange(256)
_IS_LETTER = ((_BYTE_VALUES | 0x20) >= ord("a")) & ((_BYTE_VALUES | 0x20) <= ord("z"))
_IS_OTHER_ASCII = (_BYTE_VALUES < 0x80) & ~_IS_LETTER
# In UTF-8, non-ASCII whitespace starts with one of these four lead bytes.
_IS_NON_SPACE_START = (_BYTE_VALUES > 0x20) & ~np.isin(
    _BYTE_VALUES, [0xC2, 0xE1, 0xE2, 0xE3]
)


def read_tokenizer(path: str | None = None) -> str:
    """Read a tokenizer definition from a local file.

    Defaults to `DEFAULT_TOKENIZER` in `$TOKENIZER_DIR`. The definition is serialized with the
    tasks, so executors do not need access to the file.
    """
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    return file.read_text(encoding="utf-8")


def sanitized_text() -> Column:
    """Return the `text` column with nulls as empty strings and invalid UTF-8 replaced."""
    return make_valid_utf8(coalesce(col("text"), lit("")))


class Encoder:
    """Batch encoder matching `Tokenizer.encode(text, add_special_tokens=False)`, untruncated.

    Plain byte-level tokenizers encode each word independently. For these, each distinct word is
    encoded once and cached, which is several times faster.
    """

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(definition)
        self._by_words = _is_word_level_cacheable(config)
        self._special = [token["content"].encode() for token in config["added_tokens"]]
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._forget()

    def encode(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the flattened token ids and per-text token counts for each chunk of `texts`."""
        for chunk in slice_by_bytes(texts, _ENCODED_BYTES):
            data = texts[chunk].cast(pa.binary()).to_pylist()
            skip_cache = [
                not self._by_words or any(x in text for x in self._special)
                for text in data
            ]
            ids, counts = self._encode_words(
                [b"" if skip else text for skip, text in zip(skip_cache, data)]
            )
            if any(skip_cache):
                ids_per_text = np.split(ids, np.cumsum(counts)[:-1])
                for row in np.flatnonzero(skip_cache):
                    ids_per_text[row] = self._ids([data[row].decode()])
                ids = np.concatenate(ids_per_text)
                counts = np.array([len(x) for x in ids_per_text])
            yield ids, counts

    def _encode_words(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        data = b"".join(texts)
        text_offsets = np.cumsum([0, *map(len, texts)])
        word_offsets = _find_word_boundaries(
            np.frombuffer(data, np.uint8), text_offsets
        )
        buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(data)]
        words = pa.Array.from_buffers(pa.large_string(), len(word_offsets) - 1, buffers)
        dict_encoded = words.dictionary_encode()
        ids = self._look_up(dict_encoded.dictionary).take(dict_encoded.indices)
        counts = np.diff(
            ids.offsets.to_numpy()[word_offsets.searchsorted(text_offsets)]
        )
        return ids.flatten().to_numpy(), counts

    def _look_up(self, words: pa.Array) -> pa.Array:
        if len(self._words) > _REMEMBERED_WORDS:
            self._forget()
        indices = pc.index_in(words, self._words).fill_null(-1).to_numpy().copy()
        uncached = words.filter(indices < 0)
        indices[indices < 0] = len(self._words) + np.arange(len(uncached))
        chunks = (
            uncached[i : i + _WORDS_PER_CALL]
            for i in range(0, len(uncached), _WORDS_PER_CALL)
        )
        self._word_ids = pa.concat_arrays(
            [self._word_ids, *map(self._encode_each, chunks)]
        )
        self._words = pa.concat_arrays([self._words, uncached])
        return self._word_ids.take(indices)

    def _encode_each(self, words: pa.Array) -> pa.Array:
        word_list = words.to_pylist()
        ids = self._ids(
            [word_list[i : i + 64] for i in range(0, len(word_list), 64)],
            pretokenized=True,
        )
        byte_ends = np.cumsum(pc.binary_length(words).to_numpy())
        token_ends = np.cumsum(self._token_bytes[ids]).searchsorted(byte_ends, "right")
        return pa.LargeListArray.from_arrays(np.append(0, token_ends), ids)

    def _ids(self, inputs: list, pretokenized: bool = False) -> np.ndarray:
        encodings = self._tokenizer.encode_batch_fast(
            inputs, pretokenized, add_special_tokens=False
        )
        return np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.uint32
        )

    def _forget(self) -> None:
        self._words = pa.array([], pa.large_string())
        self._word_ids = pa.array([], pa.large_list(pa.uint32()))


def _is_word_level_cacheable(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and model.get("type") == "BPE"
        and not any(
            map(
                model.get,
                ["dropout", "continuing_subword_prefix", "end_of_word_suffix"],
            )
        )
    )


def _find_word_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets where the byte-level regex splits regardless of wider context."""
    left, right = data[:-1], data[1:]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[text_offsets] = True
    before_non_space = _IS_NON_SPACE_START[right] & ~is_boundary[1:-1]
    line_break = (left == ord("\n")) & before_non_space
    is_boundary[1:-1] |= _IS_LETTER[left] & _IS_OTHER_ASCII[right] | line_break
    is_boundary[:-2] |= (left == ord(" ")) & before_non_space | line_break
    return np.flatnonzero(is_boundary)
