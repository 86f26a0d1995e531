"""Word shingle sets, their MinHash signatures and their exact Jaccard similarity."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quejario.llm import arrays

_WORD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHINGLES_PER_BATCH = 256
_CELLS_PER_BATCH = 1 << 22


class ShingleSets:
    """The 64-bit hashes of every `width`-word shingle in a batch of texts.

    Words are split on whitespace and lowercased. A text with fewer than `width` words, including
    an empty text, has a single shingle containing all of its words.
    """

    def __init__(self, texts: pa.StringArray, width: int) -> None:
        chunks = [
            _hash_shingles(texts[chunk], width) for chunk in arrays.text_chunks(texts)
        ]
        self._hashes = np.concatenate([hashes for hashes, _ in chunks])
        self._bounds = arrays.sizes_to_bounds(
            np.concatenate([sizes for _, sizes in chunks])
        )

    def tokens(self, n_hashes: int) -> np.ndarray:
        """Return a MinHash signature of `n_hashes` values for each set.

        Two signatures match at a position with probability equal to the sets' Jaccard similarity.
        """
        multipliers = arrays.splitmix64(
            np.arange(1, n_hashes + 1, dtype=np.uint64)
        ) | np.uint64(1)
        min_hashes = np.full((len(self._bounds) - 1, n_hashes), 2**64 - 1, np.uint64)
        for signature, span in zip(min_hashes, arrays.iter_slices(self._bounds)):
            hashes = self._hashes[span, None]
            for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
                permuted = hashes[start : start + _SHINGLES_PER_BATCH] * multipliers
                np.minimum(signature, permuted.min(axis=0), out=signature)
        return arrays.splitmix64(min_hashes)

    def similarities(self, left: slice, right: slice) -> np.ndarray:
        """Return the Jaccard similarity matrix of two slices. `right` must not precede `left`."""
        bounds = self._bounds[left.start : right.stop + 1]
        n_sets = len(bounds) - 1
        _, columns = np.unique(
            self._hashes[bounds[0] : bounds[-1]], return_inverse=True
        )
        cells = np.sort(columns * n_sets + arrays.row_numbers(bounds))
        columns, rows = np.divmod(cells[arrays.run_bounds(cells)[:-1]], n_sets)
        sizes = np.bincount(rows, minlength=n_sets)

        # Compute intersection sizes as a binary matrix product over shingles in multiple sets.
        is_shared = np.bincount(columns) > 1
        keep_mask = is_shared[columns]
        rows = rows[keep_mask]
        columns = np.cumsum(is_shared)[columns[keep_mask]] - 1
        lhs = slice(left.stop - left.start)
        rhs = slice(right.start - left.start, n_sets)
        intersections = np.zeros((len(sizes[lhs]), len(sizes[rhs])))
        n_shared = int(is_shared.sum())
        step = max(1, _CELLS_PER_BATCH // n_sets)
        for start in range(0, n_shared, step):
            span = slice(*np.searchsorted(columns, [start, start + step]))
            matrix = np.zeros((n_sets, min(step, n_shared - start)), np.float32)
            matrix[rows[span], columns[span] - start] = 1
            intersections += matrix[lhs] @ matrix[rhs].T
        if left == right:
            np.fill_diagonal(intersections, sizes)
        return intersections / (sizes[lhs, None] + sizes[rhs] - intersections)


def _hash_shingles(texts: pa.StringArray, width: int) -> tuple[np.ndarray, np.ndarray]:
    words = arrays.split_words(texts)
    word_hashes = arrays.hash_strings(pc.utf8_lower(words.vocabulary))[words.codes]
    word_counts = np.diff(words.bounds)
    starts = arrays.sizes_to_bounds(np.maximum(word_counts, width))
    padded = np.zeros(starts[-1], np.uint64)
    padded[arrays.concat_ranges(starts[:-1], word_counts)] = word_hashes
    window_hashes = np.zeros(len(padded) - width + 1, np.uint64)
    for shift in range(width):
        window_hashes *= _WORD_MULTIPLIER
        window_hashes += padded[shift : shift + len(window_hashes)]
    sizes = np.maximum(word_counts - width + 1, 1)
    return (
        arrays.splitmix64(window_hashes[arrays.concat_ranges(starts[:-1], sizes)]),
        sizes,
    )
