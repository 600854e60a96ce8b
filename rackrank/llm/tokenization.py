"""Tokenize text inside Spark tasks."""

from __future__ import annotations

import hashlib
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from rackrank.errors import InputError
from rackrank.llm.arrays import from_binary, lengths_to_offsets, to_binary

TOKEN_ID = np.dtype("<u4")
STANDARD_FILE = "word_bpe_49k.json"
MAX_FILE_BYTES = 64 << 20
# Larger slices contain more occurrences of each word, which share a single lookup.
TOKENIZER_SLICE_BYTES = 3 << 20
REMEMBERED_BYTES = 32 << 20
WORDS_PER_CALL = 1024
SPACING_PROBE = " One two  3\tfour's,\nfive.\r\n\nÉté\vsix\f(7) - "

_encoders: dict[str, Encoder] = {}


class Vocabulary:
    """A `tokenizers` library file, read on the driver and broadcast to the executors.

    The path defaults to `STANDARD_FILE` in the TOKENIZER_DIR folder. `version` identifies the file
    by name and content hash.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        if path is None and "TOKENIZER_DIR" not in os.environ:
            raise InputError(
                "Give a tokenizer file, or set TOKENIZER_DIR to the folder with the standard one."
            )
        file = Path(path or Path(os.environ["TOKENIZER_DIR"], STANDARD_FILE))
        if file.stat().st_size > MAX_FILE_BYTES:
            raise InputError(f"{file} is too large for a tokenizer file.")
        content = file.read_bytes()
        self.version = f"{file.stem}@{hashlib.sha256(content).hexdigest()[:12]}"
        self._content = spark.sparkContext.broadcast(content)

    def encode(
        self, texts: pa.Array, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets, appending `end_id` to each text if given."""
        if self.version not in _encoders:
            _encoders.clear()
            _encoders[self.version] = Encoder(
                Tokenizer.from_buffer(self._content.value)
            )
        token_ids, offsets = _encoders[self.version].encode(texts)
        if end_id is None:
            return token_ids, offsets
        return np.insert(token_ids, offsets[1:], end_id), offsets + np.arange(
            len(offsets)
        )


class Encoder:
    """Produces the same ids as running the tokenizer on whole texts, without adding special tokens.

    A tokenizer that discards whitespace encodes words independently. In that case, each distinct
    word is encoded once and kept in a size-bounded cache for the lifetime of the worker.
    """

    def __init__(self, tokenizer: Tokenizer):
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        self._by_word = self._ids(SPACING_PROBE) == [
            token_id for word in SPACING_PROBE.split() for token_id in self._ids(word)
        ]
        self._known = pa.record_batch(
            {"word": pa.array([], pa.string()), "ids": pa.array([], pa.binary())}
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets."""
        if not self._by_word:
            encoded_texts = [
                np.array(self._ids(text), TOKEN_ID).tobytes()
                for text in texts.to_pylist()
            ]
            return from_binary(pa.array(encoded_texts, pa.binary()), TOKEN_ID)
        words = pc.ascii_split_whitespace(texts)
        dict_encoded = words.flatten().dictionary_encode()
        token_ids, word_offsets = from_binary(
            self._look_up(dict_encoded.dictionary).take(dict_encoded.indices), TOKEN_ID
        )
        return token_ids, word_offsets[words.offsets.to_numpy()]

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return the packed token ids of distinct words, encoding and caching any cache misses."""
        word_indices = pc.index_in(self._known["word"], words).fill_null(-1).to_numpy()
        hit_indices = np.flatnonzero(word_indices >= 0)
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices[hit_indices]] = hit_indices
        uncached_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known) + np.arange(
            len(uncached_words)
        )
        new_batches = [
            self._encode_words(uncached_words[start : start + WORDS_PER_CALL])
            for start in range(0, len(uncached_words), WORDS_PER_CALL)
        ]
        cache = pa.concat_batches([self._known, *new_batches])
        # Frequent words tend to be cached early, so evict the newer half when the cache is full.
        self._known = (
            cache if cache.nbytes <= REMEMBERED_BYTES else cache[: len(cache) // 2]
        )
        return cache["ids"].take(cache_indices)

    def _encode_words(self, words: pa.Array) -> pa.RecordBatch:
        encoding = self._tokenizer.encode(
            words.to_pylist(), is_pretokenized=True, add_special_tokens=False
        )
        lengths = np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(words)
        )
        return pa.record_batch(
            {
                "word": words,
                "ids": to_binary(
                    np.array(encoding.ids, TOKEN_ID), lengths_to_offsets(lengths)
                ),
            }
        )
