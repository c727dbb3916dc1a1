"""Group near-duplicate documents using circulant MinHash, LSH banding and exact Jaccard similarity.

Signatures follow C-MinHash (Li and Li, ICML 2022): an initial permutation is applied to the shingles, and circular
shifts of a second one give all coordinates. Documents that match on a band of coordinates share a bucket.

Buckets are never expanded into all candidate pairs:

1. Documents with identical shingle sets are linked up front, and only one of them is bucketed.
2. Each document is compared with the most frequent leader (smallest id) of its buckets. This merges a group of near
   duplicates of any size with one comparison per member.
3. A bucket that still holds several groups is split into blocks, and tasks compare two blocks at a time. The bucket's
   largest group is not compared with itself, and a task returns a spanning forest, so nothing is capped or dropped.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    coalesce,
    col,
    equal_null,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    max_by,
    mode,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from cupel.llm.arrays import (
    as_lists,
    sizes_to_offsets,
    iter_sub_batches,
    list_sizes,
    is_run_start,
    hash_uint64,
)
from cupel.llm.frames import map_spooled_sub_batches
from cupel.llm.words import iter_shingle_sets
from cupel.operators.components import connected_components
from cupel.operators.joins import join_skewed, build_key_filter
from cupel.operators.skew import compute_sample_stride
from cupel.session import materialize

# The size of both permutations. Shingle collisions can only add candidates.
_PERMUTATION_SIZE = 2**20

# Batch sizes for MinHashing shingles and for multiplying incidence matrix columns.
_SHINGLE_BATCH_SIZE = 256
_COLUMN_BATCH_SIZE = 2_048

# Target block size in shingles. Each document adds a fixed overhead, which also bounds the documents per block.
_BLOCK_LOAD = 2**19
_DOCUMENT_LOAD = 2**10


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for linking documents whose shingle sets have a Jaccard similarity of at least `min_percent`.

    A shingle is a lower-cased n-gram of `shingle_words` words. A pair with similarity s shares no bucket with
    probability (1 - s ** band_size) ** bands. With the defaults, this false negative rate is 1 in 80,000 at the
    threshold and 1 in 100 million at 0.85.
    """

    shingle_words: int = 5
    min_percent: int = 80
    bands: int = 48
    band_size: int = 7
    seed: int = 0

    def is_met(
        self, intersection_size: Column | np.ndarray, total_size: Column | np.ndarray
    ) -> Column | np.ndarray:
        """Check whether two sets meet the Jaccard threshold, given their intersection size and summed sizes."""
        return (
            intersection_size * 100
            >= (total_size - intersection_size) * self.min_percent
        )


DEFAULT_SIMILARITY = SimilarityConfig()


class CirculantMinHash:
    """C-MinHash, where signature coordinate k is the minimum over a set of the second permutation shifted by k."""

    def __init__(self, num_hashes: int, seed: int) -> None:
        rng = np.random.RandomState(seed)
        self._scatter, second_perm = (
            rng.permutation(_PERMUTATION_SIZE).astype(np.int32) for _ in range(2)
        )
        # A position's values under all shifts are adjacent in memory, so each shingle costs one contiguous read.
        self._under_shifts = sliding_window_view(
            np.concatenate([second_perm, second_perm[: num_hashes - 1]]), num_hashes
        )

    def sign(self, shingles: np.ndarray) -> np.ndarray:
        """Compute the MinHash signature of a set of shingle hashes."""
        positions = self._scatter[shingles % _PERMUTATION_SIZE]
        signature = np.full(self._under_shifts.shape[1], _PERMUTATION_SIZE, np.int32)
        for start in range(0, len(positions), _SHINGLE_BATCH_SIZE):
            values = self._under_shifts[positions[start : start + _SHINGLE_BATCH_SIZE]]
            np.minimum(signature, values.min(axis=0), out=signature)
        return signature


def near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = DEFAULT_SIMILARITY,
    block_load: int = _BLOCK_LOAD,
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles`, `component_id` (its connected component's smallest id) and `kept`.

    A text shorter than a shingle counts as one shingle. Rows with a null or blank text, or without an id, are never
    linked and are kept. Rows that share an id are one document, linked through any of its texts. Other columns are
    ignored. Sets are compared in full, as 64-bit hashes of their shingles.
    """
    texts = docs.select(col("doc_id").cast("bigint"), "text")
    signatures = materialize(_compute_signatures(texts, similarity))
    eligible = signatures.filter(isnotnull("doc_id") & (col("n_shingles") > 0))
    exact_duplicates = materialize(
        _find_exact_duplicates(eligible.select("doc_id", "digest"))
    )
    members = materialize(
        _bucket_members(
            eligible.join(exact_duplicates, ["doc_id", "digest"], "left_anti")
        )
    )
    shingle_sets = materialize(
        _compute_shingle_sets(
            members.select("doc_id").distinct(), texts, similarity.shingle_words
        )
    )

    groups = materialize(
        connected_components(_find_leader_edges(members, shingle_sets, similarity))
    )
    tiles = _assign_tiles(materialize(_with_component(members, groups)), block_load)
    edges = groups.union(exact_duplicates.select("doc_id", "original")).union(
        _find_tile_edges(tiles, shingle_sets, similarity)
    )
    labelled = _with_component(
        signatures.select("doc_id", "n_shingles"),
        connected_components(edges.toDF("src", "dst")),
    )
    return labelled.withColumn("kept", equal_null("doc_id", "component_id"))


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = DEFAULT_SIMILARITY
) -> DataFrame:
    """Keep the document with the smallest id in each group, with all its columns. Repeated rows are deduplicated."""
    duplicate_ids = (
        near_duplicate_groups(docs, similarity).filter("NOT kept").select("doc_id")
    )
    return docs.join(duplicate_ids, "doc_id", "left_anti").dropDuplicates(
        ["doc_id", "text"]
    )


def _compute_signatures(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute the size, 128-bit `digest` and per-band LSH buckets of each row's shingle set."""

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        minhash = CirculantMinHash(
            similarity.bands * similarity.band_size, similarity.seed
        )
        for batch in iter_sub_batches(batches):
            shingle_sets = list(
                iter_shingle_sets(batch["text"], similarity.shingle_words)
            )
            signatures = np.array(
                [minhash.sign(shingles) for shingles in shingle_sets], np.uint64
            )
            buckets = hash_uint64(np.arange(1, similarity.bands + 1, dtype=np.uint64))
            for coordinates in signatures.reshape(
                len(shingle_sets), similarity.band_size, similarity.bands
            ).swapaxes(0, 1):
                buckets = hash_uint64(buckets + coordinates)
            columns = {
                "doc_id": batch["doc_id"],
                "n_shingles": pa.array(map(len, shingle_sets), pa.int64()),
                "digest": pa.array(
                    map(xxhash.xxh3_128_digest, shingle_sets), pa.binary()
                ),
                "buckets": as_lists(
                    buckets.view(np.int64).ravel(),
                    np.arange(len(shingle_sets) + 1) * similarity.bands,
                ),
            }
            yield pa.record_batch(columns)

    return texts.mapInArrow(
        hash_partition,
        "doc_id bigint, n_shingles bigint, digest binary, buckets array<bigint>",
    )


def _find_exact_duplicates(digests: DataFrame) -> DataFrame:
    """Find documents with the same shingle set as an `original` with a smaller id."""
    originals = _find_shared_keys(digests, "digest", "original")
    matched = join_skewed(
        digests,
        originals,
        ["digest"],
        spread_by=["doc_id"],
        stride=compute_sample_stride(digests),
    )
    return matched.filter("doc_id != original")


def _bucket_members(originals: DataFrame) -> DataFrame:
    """Return one row per document and shared `bucket`, with the bucket's smallest id as `leader`."""
    entries = originals.select(
        "doc_id", "n_shingles", explode("buckets").alias("bucket")
    )
    return join_skewed(
        entries,
        _find_shared_keys(entries, "bucket", "leader"),
        ["bucket"],
        spread_by=["doc_id"],
    )


def _find_shared_keys(df: DataFrame, key: str, min_id_column: str) -> DataFrame:
    """Find the values of `key` shared by multiple documents, with their smallest id in `min_id_column`."""
    id_ranges = df.groupBy(key).agg(
        F.min("doc_id").alias(min_id_column), F.max("doc_id").alias("greatest")
    )
    return id_ranges.filter(col(min_id_column) != col("greatest")).drop("greatest")


def _compute_shingle_sets(
    ids: DataFrame, texts: DataFrame, shingle_words: int
) -> DataFrame:
    """Compute the full `shingles` for the given ids. Recomputing is cheaper than storing them for every document."""

    def shingle_batch(batch: pa.Array) -> pa.Array:
        shingle_sets = list(iter_shingle_sets(batch, shingle_words))
        return as_lists(
            np.concatenate(shingle_sets).view(np.int64),
            sizes_to_offsets([len(shingles) for shingles in shingle_sets]),
        )

    selected_texts = texts.transform(build_key_filter(ids)).join(
        ids, "doc_id", "left_semi"
    )
    shingles = map_spooled_sub_batches(shingle_batch, "array<bigint>", col("text"))
    return selected_texts.select("doc_id", shingles.alias("shingles")).distinct()


def _find_leader_edges(
    members: DataFrame, shingle_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    most_frequent_leader = mode("leader", deterministic=True).alias("leader")
    assignments = materialize(
        members.filter("doc_id != leader").groupBy("doc_id").agg(most_frequent_leader)
    )
    member_sets = assignments.join(shingle_sets, "doc_id")
    leader_sets = shingle_sets.toDF("leader", "leading")
    pairs = join_skewed(
        member_sets,
        leader_sets,
        ["leader"],
        spread_by=["doc_id"],
        stride=compute_sample_stride(assignments),
    )
    intersection_size = size(array_intersect("shingles", "leading")).cast("bigint")
    matches = pairs.filter(
        similarity.is_met(intersection_size, size("shingles") + size("leading"))
    )
    return matches.select(col("doc_id").alias("src"), col("leader").alias("dst"))


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    labelled = df.join(components.toDF("doc_id", "component_id"), "doc_id", "left")
    return labelled.withColumn("component_id", coalesce("component_id", "doc_id"))


def _assign_tiles(members: DataFrame, block_load: int) -> DataFrame:
    """Assign each member of a multi-component bucket to every `tile` (pair of blocks) it must be compared in.

    A bucket's first blocks hold its minor components, and the remaining blocks hold its largest (`main`) component.
    """
    component_stats = members.groupBy("bucket", "component_id").agg(
        F.sum(col("n_shingles") + _DOCUMENT_LOAD).alias("load"),
        F.sum(xxhash64("doc_id").cast("decimal(20,0)")).alias("roll"),
    )
    bucket_stats = component_stats.groupBy("bucket").agg(
        max_by("component_id", struct("load", "component_id")).alias("main"),
        ceil((F.sum("load") - F.max("load")) / block_load).alias("stray_blocks"),
        ceil(F.max("load") / block_load).alias("main_blocks"),
        F.sum("roll").alias("roll"),
    )
    # The same documents often collide in several bands, so deduplicate buckets by membership checksum (`roll`).
    mixed_buckets = bucket_stats.filter("stray_blocks > 0").groupBy(
        "roll", "main", "stray_blocks", "main_blocks"
    )
    candidates = join_skewed(
        members,
        mixed_buckets.agg(F.min("bucket").alias("bucket")),
        ["bucket"],
        spread_by=["doc_id"],
    )

    is_minor = col("component_id") != col("main")
    minor_blocks = col("stray_blocks")
    main_blocks = col("main_blocks")
    doc_hash = xxhash64("doc_id")
    block = when(is_minor, pmod(doc_hash, minor_blocks)).otherwise(
        minor_blocks + pmod(doc_hash, main_blocks)
    )
    partner_blocks = sequence(
        lit(0), when(is_minor, minor_blocks + main_blocks).otherwise(minor_blocks) - 1
    )
    tile = xxhash64("bucket", least(block, "partner"), greatest(block, "partner"))
    return candidates.withColumn("partner", explode(partner_blocks)).select(
        tile.alias("tile"), "doc_id", "component_id"
    )


def _find_tile_edges(
    tiles: DataFrame, shingle_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    def find_edges(tile: pa.Table) -> pa.Table:
        shingles = tile["shingles"].combine_chunks()
        components = tile["component_id"].to_numpy()
        sizes = list_sizes(shingles).astype(np.int64)
        adjacency = similarity.is_met(
            _intersection_sizes(shingles.flatten().to_numpy(), sizes),
            sizes[:, None] + sizes,
        )
        roots = components[_label_components(adjacency)]
        return pa.table({"src": components, "dst": roots}).filter(components != roots)

    return (
        tiles.distinct()
        .join(shingle_sets, "doc_id")
        .groupBy("tile")
        .applyInArrow(find_edges, "src bigint, dst bigint")
    )


def _intersection_sizes(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute exact pairwise intersection sizes as the shared shingles' incidence matrix times its transpose."""
    order = np.argsort(shingles)
    run_starts = is_run_start(shingles[order])
    is_shared = ~(run_starts & np.append(run_starts[1:], True))
    rows = np.repeat(np.arange(len(sizes)), sizes)[order[is_shared]]
    columns = np.cumsum(run_starts[is_shared]) - 1
    intersections = np.zeros((len(sizes), len(sizes)), np.int64)
    for start in range(0, columns.max(initial=-1) + 1, _COLUMN_BATCH_SIZE):
        batch = slice(*np.searchsorted(columns, [start, start + _COLUMN_BATCH_SIZE]))
        incidence = np.zeros((len(sizes), columns[batch][-1] - start + 1), np.float32)
        incidence[rows[batch], columns[batch] - start] = 1
        intersections += (incidence @ incidence.T).astype(np.int64)
    np.fill_diagonal(intersections, sizes)
    return intersections


def _label_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each row of a symmetric, reflexive adjacency matrix with the smallest index in its component."""
    roots = np.arange(len(adjacency))
    while not np.array_equal(
        next_roots := np.where(adjacency, roots, len(roots)).min(axis=1), roots
    ):
        roots = next_roots[next_roots]
    return roots
