"""Vectorised helpers for ragged arrays, tokenization and hashing.

A ragged array is a flat array with `bounds`: row i is `flat[bounds[i]:bounds[i + 1]]`.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

CHUNK_BYTES = 2 << 20


class TokenizedTexts(NamedTuple):
    """A batch of tokenized texts, stored as a ragged array of vocabulary indices."""

    vocabulary: pa.StringArray
    codes: np.ndarray
    bounds: np.ndarray


def split_words(texts: pa.StringArray) -> TokenizedTexts:
    """Tokenize on whitespace. A blank text yields a single empty token."""
    word_lists = pc.utf8_split_whitespace(pc.utf8_trim_whitespace(texts))
    encoded = word_lists.flatten().dictionary_encode()
    return TokenizedTexts(
        encoded.dictionary, encoded.indices.to_numpy(), word_lists.offsets.to_numpy()
    )


def text_chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Split a batch into slices of about `chunk_bytes` to limit memory use, keeping texts whole."""
    starts = sizes_to_bounds(pc.binary_length(texts).to_numpy())[:-1]
    return iter_slices(run_bounds(starts // chunk_bytes))


def iter_slices(bounds: np.ndarray) -> Iterator[slice]:
    return (slice(start, stop) for start, stop in pairwise(bounds.tolist()))


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the bounds of each run of consecutive equal values."""
    if not len(values):
        return np.zeros(1, np.int64)
    return np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1], [True]]))


def row_numbers(bounds: np.ndarray) -> np.ndarray:
    """Return the row index of each element in a ragged array."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + size)` for each start and size."""
    bounds = sizes_to_bounds(sizes)
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])


def binary_rows(flat: np.ndarray, bounds: np.ndarray) -> pa.BinaryArray:
    """Convert a ragged array to an Arrow binary array with one value per row."""
    offsets = pa.array(bounds.astype(np.int64) * flat.itemsize, pa.int32()).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(flat))
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, offsets, data])


def hash_strings(strings: pa.StringArray) -> np.ndarray:
    encoded = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(strings))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective hash of unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def lowest_reachable(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node in 0..num_nodes-1 with the smallest node ID in its connected component."""
    labels = np.arange(num_nodes)
    while len(src):
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(next_labels := labels[labels], labels):
            labels = next_labels
        is_unmerged = labels[src] != labels[dst]
        src = labels[src[is_unmerged]]
        dst = labels[dst[is_unmerged]]
    return labels
