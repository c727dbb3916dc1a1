"""Vectorized word splitting and word and n-gram hashing, without allocating a Python object per word.

Words are delimited by ASCII whitespace, which can be detected byte by byte in UTF-8.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from cupel.llm.arrays import (
    sizes_to_offsets,
    to_ragged_bytes,
    is_run_start,
    concat_ranges,
    hash_uint64,
    ragged_indices,
)

SPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# The mask at index n keeps the first n bytes of a little-endian 64-bit integer.
_BYTE_PREFIX_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of texts split into words. Word `w` is `data[starts[w]:ends[w]]`.

    Text `t` spans words `bounds[t]` to `bounds[t + 1]` and bytes `text_bounds[t]` to `text_bounds[t + 1]`.
    """

    data: np.ndarray
    text_bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, lower_case: bool = False) -> TokenizedTexts:
        """Split texts into words, treating null as empty. `lower_case` affects ASCII letters only."""
        data, text_bounds = to_ragged_bytes(texts)
        if lower_case:
            data = data | (
                ((data >= ord("A")) & (data <= ord("Z"))).view(np.uint8)
                * np.uint8(0x20)
            )
        in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[text_bounds] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        return cls(
            data, text_bounds, starts, ends, np.searchsorted(starts, text_bounds)
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over the full word in 8-byte chunks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        windows = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        lengths = self.ends - self.starts
        hashes = hash_uint64(
            windows[self.starts] & _BYTE_PREFIX_MASKS[np.minimum(lengths, 8)]
        )

        long_words = np.flatnonzero(lengths > 8)
        extra_chunk_counts = (lengths[long_words] - 1) // 8
        long_word_idx, chunk_idx = ragged_indices(extra_chunk_counts)
        word_idx = long_words[long_word_idx]
        offset = (chunk_idx + 1) * 8
        chunks = (
            windows[self.starts[word_idx] + offset]
            & _BYTE_PREFIX_MASKS[np.minimum(lengths[word_idx] - offset, 8)]
        )
        chunk_hashes = hash_uint64(chunks + hash_uint64(offset.view(np.uint64)))
        hashes[long_words] += np.add.reduceat(
            chunk_hashes, sizes_to_offsets(extra_chunk_counts)[:-1]
        )
        return hash_uint64(hashes + lengths.view(np.uint64))


def hash_ngrams(word_hashes: np.ndarray, ngram_size: int, seed: int = 0) -> np.ndarray:
    """Hash every window of `ngram_size` consecutive words. Different seeds give independent hashes."""
    num_ngrams = max(len(word_hashes) - ngram_size + 1, 0)
    acc = np.zeros(num_ngrams, np.uint64)
    for i, factor in enumerate(
        hash_uint64(
            np.arange(1, ngram_size + 1, dtype=np.uint64) + np.uint64(seed << 32)
        )
        | 1
    ):
        acc += word_hashes[i : i + num_ngrams] * factor
    return hash_uint64(acc)


def iter_shingle_sets(texts: pa.Array, ngram_size: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct hashes of each text's lowercased word n-grams.

    A text with fewer than `ngram_size` words yields a single shingle of all its words. A text without words has none.
    """
    words = TokenizedTexts.of(texts, lower_case=True)
    counts = words.counts
    # Pad short texts with zeros, which don't contribute to the hash.
    padded_offsets = sizes_to_offsets(
        np.where(counts > 0, np.maximum(counts, ngram_size), 0)
    )
    padded = np.zeros(padded_offsets[-1], np.uint64)
    padded[concat_ranges(padded_offsets[:-1], counts)] = words.hashes()
    shingles = hash_ngrams(padded, ngram_size)
    for start, end in pairwise(padded_offsets.tolist()):
        sorted_shingles = np.sort(shingles[start : max(end - ngram_size + 1, start)])
        yield sorted_shingles[is_run_start(sorted_shingles)]
