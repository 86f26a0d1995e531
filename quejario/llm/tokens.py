"""Text tokenization using a Hugging Face `tokenizers` definition file."""

from __future__ import annotations

import json
import os
import string
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from pyspark.sql import SparkSession

from quejario.llm.arrays import text_chunks
from quejario.llm.tasks import Batches
from quejario.storage import files

DEFAULT_FILE = "byte_bpe_50k.json"

_CHUNK_BYTES = 8 << 20
_REMEMBERED_WORDS = 400_000
_TEXTS_PER_BATCH = 4096

# UTF-8 lead bytes of all whitespace characters. Some other characters also match.
_WHITESPACE_LEAD_BYTES = [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]

# A run of Latin or Cyrillic letters, which the byte-level pre-tokenizer never splits.
_PLAIN_WORD = "^ ?[A-Za-zÀ-ÖØ-öø-žА-я]+$"

# Byte-level models map printable bytes to themselves and the rest, in order, to U+0100 onwards.
_UNPRINTABLE = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_CODEPOINT = [
    0x100 + _UNPRINTABLE.index(b) if b in _UNPRINTABLE else b for b in range(256)
]


class Tokenizer:
    """Tokenizer for use in Spark tasks. Its definition is read once and broadcast to executors.

    `path` is a local path or a URI, and defaults to `$TOKENIZER_DIR/byte_bpe_50k.json`.
    """

    def __init__(self, spark: SparkSession, path: str | None = None) -> None:
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
        uri = path if ":" in path else f"file:{os.path.abspath(path)}"
        definition = files.read_text_file(spark, uri)
        if definition is None:
            raise FileNotFoundError(path)
        self._definition = spark.sparkContext.broadcast(definition)

    @property
    def highest_id(self) -> int:
        return _get_encoder(self._definition.value).highest_id

    def encode(
        self, batches: Batches, end_id: int
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        """Tokenize each `text`, appending `end_id`. Yield (rows, token ids, offsets) per chunk."""
        encoder = _get_encoder(self._definition.value)
        for batch in batches:
            for chunk in text_chunks(batch["text"], _CHUNK_BYTES):
                ids, bounds = encoder.encode(batch["text"][chunk])
                terminated_ids = np.insert(
                    ids.astype("<u4", copy=False), bounds[1:], end_id
                )
                yield batch[chunk], terminated_ids, bounds + np.arange(len(bounds))


class Encoder:
    """Encoder with a per-word cache. Output matches `tokenizers` without special tokens.

    A byte-level tokenizer never merges across the whitespace before a word, or between a word and
    its trailing punctuation. Texts are therefore split at those boundaries, and token ids are
    cached for a bounded number of words. Other tokenizer types fall back to encoding whole texts.
    """

    def __init__(self, definition: str) -> None:
        # Disable parallelism by default, since each Spark task has a single core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizers.Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.highest_id = max(self._tokenizer.get_vocab().values())
        self._starts_word = _word_start_mask(json.loads(definition))
        self._words = pa.array([], pa.string())
        self._word_ids = self._encode_whole(self._words)

    def encode(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of `texts` as a ragged array of (values, offsets)."""
        if self._starts_word is None:
            ids = self._encode_whole(texts)
            return ids.flatten().to_numpy(), ids.offsets.to_numpy()
        words, text_bounds = self._cut(texts)
        n_cached = len(self._words)
        coded = pa.concat_arrays([self._words, words]).dictionary_encode()
        word_ids = pa.concat_arrays(
            [self._word_ids, self._encode_words(coded.dictionary[n_cached:])]
        )
        self._words = coded.dictionary[:_REMEMBERED_WORDS]
        self._word_ids = word_ids[:_REMEMBERED_WORDS]
        ids = word_ids.take(coded.indices[n_cached:])
        return ids.flatten().to_numpy(), ids.offsets.to_numpy()[text_bounds]

    def _cut(self, texts: pa.StringArray) -> tuple[pa.StringArray, np.ndarray]:
        """Split texts into words, keeping leading spaces. Return the words and per-text offsets."""
        _, offsets, content = texts.buffers()
        bounds = np.frombuffer(offsets, np.int32)[
            texts.offset : texts.offset + len(texts) + 1
        ]
        data = np.frombuffer(content, np.uint8)[bounds[0] : bounds[-1]]
        bounds = bounds - bounds[0]
        is_split = np.zeros(len(data) + 1, bool)
        is_split[bounds] = True
        sep_pos = 1 + np.flatnonzero(data[1:-1] <= ord("."))
        sep = data[sep_pos]
        before_word = self._starts_word[data[sep_pos + 1]] & ~is_split[sep_pos + 1]
        newline_pos = sep_pos[before_word & (sep == ord("\n"))]
        punct_pos = sep_pos[(sep == ord(".")) | (sep == ord(","))]
        is_split[sep_pos[before_word & (sep == ord(" "))]] = True
        is_split[
            punct_pos[np.isin(data[punct_pos - 1], list(string.ascii_letters.encode()))]
        ] = True
        is_split[newline_pos] = is_split[newline_pos + 1] = True
        splits = np.flatnonzero(is_split).astype(np.int32)
        words = pa.StringArray.from_buffers(
            len(splits) - 1, pa.py_buffer(splits), pa.py_buffer(data)
        )
        return words, np.searchsorted(splits, bounds)

    def _encode_words(self, words: pa.StringArray) -> pa.ListArray:
        """Encode words. Letter-only words skip pre-tokenization, which is three times as fast."""
        is_plain = pc.match_substring_regex(words, _PLAIN_WORD).to_numpy(
            zero_copy_only=False
        )
        tokenize = self._tokenizer.model.tokenize
        ids, bounds = [], [0]
        for word in (
            words.filter(is_plain).cast(pa.binary()).to_numpy(zero_copy_only=False)
        ):
            byte_level_word = word.decode("latin-1").translate(_BYTE_TO_CODEPOINT)
            ids += [token.id for token in tokenize(byte_level_word)]
            bounds.append(len(ids))
        plain_ids = pa.ListArray.from_arrays(bounds, pa.array(ids, pa.uint32()))
        encoded = pa.concat_arrays(
            [self._encode_whole(words.filter(~is_plain)), plain_ids]
        )
        return encoded.take(np.argsort(np.argsort(is_plain, kind="stable")))

    def _encode_whole(self, texts: pa.StringArray) -> pa.ListArray:
        parts = [pa.array([], pa.list_(pa.uint32()))]
        for start in range(0, len(texts), _TEXTS_PER_BATCH):
            batch = (
                texts[start : start + _TEXTS_PER_BATCH]
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            encoded = self._tokenizer.encode_batch_fast(batch, add_special_tokens=False)
            parts.append(
                pa.array([encoding.ids for encoding in encoded], parts[0].type)
            )
        return pa.concat_arrays(parts)


_get_encoder = lru_cache(maxsize=1)(Encoder)


def _word_start_mask(definition: dict) -> np.ndarray | None:
    """Return a mask of the bytes that always start a word after whitespace.

    Returns None if splitting texts is unsafe for this tokenizer.
    """
    pre_tokenizer = definition["pre_tokenizer"] or {}
    added = definition["added_tokens"]
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    spans_splits = any(
        token["rstrip"] or set(" \n.,") & set(token["content"]) for token in added
    )
    alters_text = definition["normalizer"] or pre_tokenizer.get("add_prefix_space")
    if not is_byte_level or alters_text or spans_splits:
        return None
    mask = np.ones(256, bool)
    mask[_WHITESPACE_LEAD_BYTES + [token["content"].encode()[0] for token in added]] = (
        False
    )
    return mask
