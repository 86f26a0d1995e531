"""Spherical-cap filters from random product codes (Becker, Ducas, Gama and Laarhoven, 2016)."""

from __future__ import annotations

import math
from dataclasses import dataclass, replace
from functools import lru_cache

import numpy as np

from quejario.llm import arrays

BLOCKS = 3

# Shorter vectors are zero-padded: in low dimensions, small caps separate even similar vectors.
_MIN_BLOCK_WIDTH = 22
_FILTERS_PER_VECTOR = 2
_ROTATIONS = 2
_TRIAL_PAIRS = 2048
_SCORES_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class CapFilters:
    """Filter directions for fixed-dimension unit vectors, from `codes` independent product codes.

    Each code rotates the space and splits it into `BLOCKS` blocks, each with `words` random
    codewords. Every combination of one codeword per block is a filter direction, so a code defines
    `words ** BLOCKS` filters without storing them. A vector passes a filter if their inner product
    is at least `height`.
    """

    block_width: int
    words: int
    height: float
    codes: int

    @classmethod
    @lru_cache(maxsize=16)
    def design(
        cls, dimensions: int, n_directions: int, cosine: float, recall: float
    ) -> CapFilters:
        """Choose enough codes for vectors at `cosine` to share a filter with probability `recall`.

        The per-code collision probability is independent of the data because each code is randomly
        rotated. It is estimated from random pairs.
        """
        block_width = max(_MIN_BLOCK_WIDTH, math.ceil(dimensions / BLOCKS))
        n_words = max(16, math.ceil(n_directions ** (1 / BLOCKS)))
        height = _cap_height(
            BLOCKS * block_width, _FILTERS_PER_VECTOR / n_words**BLOCKS
        )
        single_code = cls(block_width, n_words, height, codes=1)
        n_codes = math.log(1 - recall) / math.log(1 - single_code._meeting_rate(cosine))
        return replace(single_code, codes=math.ceil(n_codes))

    def passed(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return (row indices, filter ids) for every filter that each unit vector passes."""
        rows, filters = [], []
        step = max(1, _SCORES_PER_BATCH // (BLOCKS * max(self.words, self.block_width)))
        for code in range(self.codes):
            for start in range(0, len(vectors), step):
                indices, words = self._list_decode(
                    self.scores(vectors[start : start + step], code)
                )
                rows.append(indices + start)
                filters.append(words * self.codes + code)
        return np.concatenate(rows), np.concatenate(filters)

    def scores(self, vectors: np.ndarray, code: int) -> np.ndarray:
        """Return each codeword's inner product contribution, indexed by (block, row, codeword)."""
        rng = np.random.default_rng([code, self.block_width, self.words])
        width = BLOCKS * self.block_width
        rotated = np.pad(vectors, [(0, 0), (0, width - vectors.shape[1])])
        for _ in range(_ROTATIONS):
            # Random sign flips and a Hartley transform avoid building a rotation matrix.
            spectrum = np.fft.fft(
                rotated * rng.choice([-1.0, 1.0], width), norm="ortho"
            )
            rotated = spectrum.real - spectrum.imag
        codebook = rng.standard_normal((BLOCKS, self.block_width, self.words))
        codebook /= np.linalg.norm(codebook, axis=1, keepdims=True) * math.sqrt(BLOCKS)
        return rotated.reshape(len(vectors), BLOCKS, -1).transpose(1, 0, 2) @ codebook

    def _list_decode(self, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Enumerate directions block by block, pruning prefixes that cannot reach `height`."""
        max_scores = scores.max(axis=2)
        slack = max_scores.sum(axis=0) - self.height
        rows = np.flatnonzero(slack >= 0)
        slack = slack[rows]
        directions = np.zeros(len(rows), np.int64)
        for block in range(BLOCKS):
            remaining_slack = (
                scores[block, rows] + (slack - max_scores[block, rows])[:, None]
            )
            prefix, word = np.nonzero(remaining_slack >= 0)
            rows = rows[prefix]
            slack = remaining_slack[prefix, word]
            directions = directions[prefix] * self.words + word
        return rows, directions

    def _meeting_rate(self, cosine: float) -> float:
        rng = np.random.default_rng(0)
        base, noise = rng.standard_normal((2, _TRIAL_PAIRS, BLOCKS * self.block_width))
        base = normalize_rows(base)
        noise = normalize_rows(
            noise - base * np.sum(noise * base, axis=1, keepdims=True)
        )
        perturbed = cosine * base + math.sqrt(1 - cosine**2) * noise
        matches = [self.passed(vectors) for vectors in (base, perturbed)]
        collisions = np.intersect1d(
            *[filters * _TRIAL_PAIRS + rows for rows, filters in matches]
        )
        n_colliding_pairs = (
            len(arrays.run_bounds(np.sort(collisions % _TRIAL_PAIRS))) - 1
        )
        if not n_colliding_pairs:
            raise ValueError(f"a cosine of {cosine} is too low for cap filters")
        return n_colliding_pairs / (_TRIAL_PAIRS + 1)


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """Scale finite, non-zero rows to unit L2 norm, without overflow or underflow."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _cap_height(dimensions: int, area_fraction: float) -> float:
    """Return the inner product threshold of a cap covering `area_fraction` of the unit sphere."""
    heights = np.linspace(1, -1, 200_001)
    area = np.cumsum((1 - heights**2) ** ((dimensions - 3) / 2))
    return float(heights[np.searchsorted(area, area_fraction * area[-1])])
