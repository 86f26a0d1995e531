"""Term extraction for text classification: lowercase words and their prefix stems."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quejario.llm import arrays

STEM_LENGTHS = (4, 5, 6)

_WORD_SEPARATOR = r"[^\p{L}\p{M}\p{N}]+"


class TermCounts(NamedTuple):
    """Sparse document-term matrix in COO format, sorted by row.

    `counts[i]` is the frequency of the term `terms[columns[i]]` in text `rows[i]`.
    """

    terms: pa.StringArray
    rows: np.ndarray
    columns: np.ndarray
    counts: np.ndarray


def count_terms(
    texts: pa.StringArray, terms: pa.StringArray | None = None
) -> TermCounts:
    """Count `terms` in each text, or all terms if None. Stems end in `*`, as in `insul*`."""
    words = arrays.split_words(texts)
    word_ids, extracted_terms = _extract_terms(words.vocabulary)
    terms = extracted_terms.unique() if terms is None else terms
    term_ids = pc.index_in(extracted_terms, value_set=terms).fill_null(-1).to_numpy()
    word_ids = word_ids[term_ids >= 0]
    term_ids = term_ids[term_ids >= 0]
    term_ids = term_ids[np.argsort(word_ids, kind="stable")]
    sizes = np.bincount(word_ids, minlength=len(words.vocabulary))

    positions = np.flatnonzero(sizes[words.codes])
    codes = words.codes[positions]
    cell_keys = np.repeat(
        arrays.row_numbers(words.bounds)[positions] << 32, sizes[codes]
    )
    cell_keys |= term_ids[
        arrays.concat_ranges(arrays.sizes_to_bounds(sizes)[codes], sizes[codes])
    ]
    cell_keys.sort()
    runs = arrays.run_bounds(cell_keys)
    cell_keys = cell_keys[runs[:-1]]
    return TermCounts(terms, cell_keys >> 32, cell_keys & 0xFFFFFFFF, np.diff(runs))


def _extract_terms(vocabulary: pa.StringArray) -> tuple[np.ndarray, pa.StringArray]:
    """Extract terms from whitespace-free strings. Return (indices into `vocabulary`, terms)."""
    lowered = pc.utf8_lower(vocabulary)
    is_alnum = pc.utf8_is_alnum(lowered).to_numpy(zero_copy_only=False)
    parts = pc.split_pattern_regex(lowered.filter(~is_alnum), _WORD_SEPARATOR)
    words = pa.concat_arrays([lowered.filter(is_alnum), parts.flatten()])
    split_vocab_indices = np.flatnonzero(~is_alnum)[
        parts.value_parent_indices().to_numpy()
    ]
    vocab_indices = np.concatenate([np.flatnonzero(is_alnum), split_vocab_indices])

    lengths = pc.utf8_length(words).to_numpy()
    terms = [words.filter(lengths > 0)] + [
        pc.utf8_replace_slice(
            words.filter(lengths >= stem_len), stem_len, 2**31 - 1, "*"
        )
        for stem_len in STEM_LENGTHS
    ]
    term_vocab_indices = [
        vocab_indices[lengths >= min_len] for min_len in (1, *STEM_LENGTHS)
    ]
    return np.concatenate(term_vocab_indices), pa.concat_arrays(terms)
