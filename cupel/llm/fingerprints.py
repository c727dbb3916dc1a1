"""Document fingerprints that keep every shingle hash below a fixed fraction of the hash range.

Unlike a fixed-length signature, such a sketch (FracMinHash; Irber et al., 2022) grows with its text, and all
sketches sample the same shingles. The union of two sketches is therefore the sketch of both texts, and containment
can detect a short text within a much longer one. Only sketches built with the same parameters are comparable.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_join,
    array_union,
    coalesce,
    concat,
    lit,
    lower,
    lpad,
    size,
    sort_array,
    transform,
    try_divide,
)

from cupel.llm.arrays import as_lists, sizes_to_offsets
from cupel.llm.frames import map_sub_batches
from cupel.llm.words import iter_shingle_sets


def shingle_sketch(
    text: Column, fraction: float = 0.25, shingle_words: int = 5
) -> Column:
    """Return the sorted, distinct 63-bit hashes of a text's lowercased shingles below `fraction` of the hash range.

    A text shorter than a shingle counts as one shingle. Null and blank texts give an empty sketch; short texts may too.
    """
    if not 0 < fraction <= 1:
        raise ValueError("fraction must be above 0 and at most 1")
    threshold = np.uint64(fraction * 2**63)

    def compute_sketches(texts: pa.Array) -> pa.Array:
        hashes_63bit = (
            shingles >> 1 for shingles in iter_shingle_sets(texts, shingle_words)
        )
        sketches = [hashes[: hashes.searchsorted(threshold)] for hashes in hashes_63bit]
        return as_lists(
            np.concatenate(sketches).view(np.int64),
            sizes_to_offsets([len(hashes) for hashes in sketches]),
        )

    return map_sub_batches(compute_sketches, "array<bigint>", text)


def merge(*sketches: Column) -> Column:
    """Merge the sketches of several texts into their sorted union."""
    return sort_array(array_distinct(concat(*sketches)))


def containment(query: Column, reference: Column) -> Column:
    """Estimate the fraction of shingles in `query` that are also in `reference`. Returns null if `query` is empty."""
    return try_divide(size(array_intersect(query, reference)), size(query))


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Estimate the Jaccard similarity of two texts from their sketches. Equal sketches give 1, even if empty."""
    similarity = try_divide(
        size(array_intersect(left, right)), size(array_union(left, right))
    )
    return coalesce(similarity, lit(1.0))


def sketch_to_hex(hashes: Column) -> Column:
    """Encode a sketch as a single string with 16 hexadecimal digits per hash."""
    return lower(
        array_join(transform(hashes, lambda value: lpad(F.hex(value), 16, "0")), "")
    )
