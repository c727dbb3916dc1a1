"""Deduplicate passages across documents using fixed-block anchors. The document with the lowest id keeps its copy.

Each document is split into blocks of half the minimum repeat length, so every repeat contains a full block of the
earlier document. Matching then runs in two shuffle exchanges:

1. Probing. The blocks are the anchors, and every block-sized sliding window probes them using a short hash.
2. Extending. Each hit is extended left and right into every window of the minimum repeat length. Extensions are
   matched by a long hash, and those found in an earlier document are merged into maximal repeats.

Occurrences are never compared pairwise, so the cost per copy does not depend on how many documents share a passage.
Both exchanges pre-aggregate within each sub-batch and shuffle each hash for only one document per sub-batch. Even
a passage that appears in a third of the corpus therefore does not skew its shard.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    isnotnull,
    lit,
    map_from_entries,
    octet_length,
    struct,
)

from cupel.llm.arrays import (
    as_binary,
    as_lists,
    sizes_to_offsets,
    to_ragged_bytes,
    iter_sub_batches,
    list_sizes,
    is_run_start,
    concat_ranges,
    row_sums,
    hash_uint64,
    spool_batches,
)
from cupel.llm.frames import nest_columns, map_spooled_sub_batches, unnest_columns
from cupel.llm.words import TokenizedTexts, hash_ngrams
from cupel.operators.decoding import with_column_computed_once
from cupel.session import materialize

# Bytes of input text per shard and per sub-batch. Hashes are combined within a sub-batch before the shuffle.
_SHARD_BYTES = 8 * 2**20
_SUB_BATCH_BYTES = 4 * 2**20

# A probe key is a 31-bit hash plus a low bit that flags anchors. A false positive only costs an extension.
# The shard is derived from different hash bits than the key, so keys stay equally selective at any scale.
_PROBE_DTYPE = np.dtype([("key", "<u4"), ("doc_id", "<i8"), ("start", "<i4")])

# `version` distinguishes different texts that share an id.
_EXTENSION_DTYPE = np.dtype(
    [("key", "<u8"), ("doc_id", "<i8"), ("start", "<i4"), ("version", "<i4")]
)

_SHUFFLE_BLOCK_SCHEMA = "shard bigint, records binary"
_SPANS_TYPE = "array<struct<start int, end int>>"
_REMOVAL_RESULT_TYPE = "struct<text string, n_words bigint, n_removed bigint>"

# Per sub-batch: (records, sharding hashes, mask of records matched locally, mask of records to shuffle).
_Candidates = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]


def remove_repeats(
    docs: DataFrame, min_words: int = 50, shard_bytes: int = _SHARD_BYTES
) -> DataFrame:
    """Remove from `text` every span of at least `min_words` words that occurs in a document with a lower `doc_id`.

    Adds `n_words`, `n_removed` and `repeats`, the maximal removed ranges of word positions (`start`, `end`). Words
    are removed with their trailing whitespace; everything else is preserved. Matching is exact, ignores whitespace
    between words, and runs against the original input. The false match rate per window is 1 in 10 ** 13.

    Null text stays null and has zero words. Rows sharing an id are not deduplicated against each other, and rows
    with a null id are excluded from matching. `docs` is read more than once, so it should be a scan or materialized.
    """
    if min_words < 1:
        raise ValueError("min_words must be at least 1")
    block_size = (min_words + 1) // 2
    # Number of windows of length `min_words` that contain a given block.
    n_windows = min_words - block_size + 1
    texts = docs.select(col("doc_id").cast("bigint"), "text").filter(
        isnotnull("doc_id")
    )
    text_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    shards = max(
        math.ceil(text_bytes / shard_bytes),
        int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    probe_exchange = _ShuffleExchange(
        _PROBE_DTYPE,
        shards,
        lambda batch: _generate_probes(batch, block_size),
        _find_hits,
        reach=n_windows,
    )
    extension_exchange = _ShuffleExchange(
        _EXTENSION_DTYPE,
        shards,
        lambda batch: _generate_extensions(batch, n_windows, min_words),
        _find_repeats,
        reach=min_words,
    )
    hits = materialize(probe_exchange.spans_of(texts))

    # Both joins use the same projection and join key, so the texts are shuffled only once.
    rows = nest_columns(docs)
    doc_id = col("row.doc_id").cast("bigint")
    version = F.hash("row.text")
    rows_with_hits = rows.join(hits, doc_id == hits["doc_id"], "left").withColumn(
        "version", version
    )
    doc_repeats = (
        extension_exchange.spans_of(rows_with_hits, _filter_with_hits)
        .groupBy(col("doc_id").alias("owner"))
        .agg(
            map_from_entries(collect_list(struct("version", "spans"))).alias(
                "by_version"
            )
        )
    )
    repeats = coalesce(col("by_version")[version], array())
    deduped = map_spooled_sub_batches(
        _remove_spans, _REMOVAL_RESULT_TYPE, col("row.text"), repeats
    )
    results = with_column_computed_once(
        rows.join(doc_repeats, doc_id == col("owner"), "left"), "cut", deduped
    )
    return unnest_columns(
        results,
        **{name: col("cut")[name] for name in ("text", "n_words", "n_removed")},
        repeats=repeats,
    )


def _generate_probes(batch: pa.RecordBatch, block_size: int) -> _Candidates:
    """Generate a probe per sliding window. Windows shared by documents in the sub-batch count as hits locally."""
    words = TokenizedTexts.of(batch["text"])
    counts = np.maximum(words.counts - block_size + 1, 0)
    positions = concat_ranges(words.bounds[:-1], counts)
    hashes = hash_ngrams(words.hashes(), block_size)[positions]
    probes = np.empty(len(positions), _PROBE_DTYPE)
    probes["doc_id"] = np.repeat(batch["doc_id"].to_numpy(), counts)
    probes["start"] = positions - np.repeat(words.bounds[:-1], counts)

    groups = _KeyGroups(hashes)
    is_duplicate = groups.is_above_least(probes["doc_id"])
    probes["key"] = (hashes.astype(np.uint32) << 1) | groups.any_of(
        probes["start"] % block_size == 0
    )
    return probes, hashes >> 32, groups.any_of(is_duplicate), ~is_duplicate


def _find_hits(probes: np.ndarray) -> np.ndarray:
    """Return a mask of windows that match an anchor and occur in multiple documents, including the anchors."""
    groups = _KeyGroups(probes["key"] >> 1)
    return groups.any_of(probes["key"] & 1 == 1) & groups.any_of(
        groups.is_above_least(probes["doc_id"])
    )


def _filter_with_hits(batch: pa.RecordBatch) -> pa.RecordBatch:
    texts = batch.drop_columns("row").append_column("text", batch["row"].field("text"))
    return texts.filter(batch["spans"].is_valid())


def _generate_extensions(
    batch: pa.RecordBatch, n_windows: int, min_words: int
) -> _Candidates:
    """Generate every `min_words` window containing a hit. Repeats of a lower id in the sub-batch resolve locally."""
    words = TokenizedTexts.of(batch["text"])
    row_idx, starts, ends = _unpack_spans(batch["spans"])
    starts = np.maximum(starts - n_windows + 1, 0)
    counts = np.maximum(
        np.minimum(ends - n_windows, words.counts[row_idx] - min_words) + 1 - starts, 0
    )
    positions = concat_ranges(words.bounds[row_idx] + starts, counts)
    row_idx = np.repeat(row_idx, counts)

    word_hashes = words.hashes()
    extensions = np.empty(len(positions), _EXTENSION_DTYPE)
    extensions["key"] = hash_ngrams(word_hashes, min_words)[positions]
    extensions["doc_id"], extensions["version"] = (
        batch["doc_id"].to_numpy()[row_idx],
        batch["version"].to_numpy()[row_idx],
    )
    extensions["start"] = positions - words.bounds[row_idx]
    is_duplicate = _find_repeats(extensions)
    return (
        extensions,
        hash_ngrams(word_hashes, min_words, seed=1)[positions],
        is_duplicate,
        ~is_duplicate,
    )


def _find_repeats(extensions: np.ndarray) -> np.ndarray:
    return _KeyGroups(extensions["key"]).is_above_least(extensions["doc_id"])


def _remove_spans(texts: pa.Array, repeats: pa.Array) -> pa.Array:
    words = TokenizedTexts.of(texts)
    row_idx, starts, ends = _unpack_spans(repeats)
    byte_starts = words.starts[words.bounds[row_idx] + starts]
    next_word_starts = np.append(words.starts, len(words.data))[
        words.bounds[row_idx] + ends
    ]
    byte_lengths = (
        np.minimum(next_word_starts, words.text_bounds[row_idx + 1]) - byte_starts
    )
    span_offsets = sizes_to_offsets(list_sizes(repeats))
    new_offsets = words.text_bounds - sizes_to_offsets(byte_lengths)[span_offsets]
    deduped = as_binary(
        np.delete(words.data, concat_ranges(byte_starts, byte_lengths)), new_offsets
    ).view(pa.string())
    columns = {
        "text": pc.if_else(texts.is_valid(), deduped, None),
        "n_words": words.counts,
        "n_removed": row_sums(ends - starts, span_offsets),
    }
    return pa.record_batch(columns).to_struct_array()


class _KeyGroups:
    """Groups records by key and evaluates group-level predicates for each record."""

    def __init__(self, keys: np.ndarray) -> None:
        order = np.argsort(keys)
        is_group_start = is_run_start(keys[order])
        # Most keys are unique, so skip single-record groups.
        has_duplicates = ~(is_group_start & np.roll(is_group_start, -1))
        self._members = order[has_duplicates]
        self._firsts = np.flatnonzero(is_group_start[has_duplicates])
        self._groups = np.cumsum(is_group_start[has_duplicates]) - 1

    def any_of(self, flags: np.ndarray) -> np.ndarray:
        """Return, for each record, whether any record with the same key is flagged."""
        result = flags.copy()
        result[self._members] = np.logical_or.reduceat(
            flags[self._members], self._firsts
        )[self._groups]
        return result

    def is_above_least(self, values: np.ndarray) -> np.ndarray:
        """Return, for each record, whether its value exceeds the minimum for its key."""
        result = np.zeros(len(values), bool)
        values = values[self._members]
        result[self._members] = (
            values > np.minimum.reduceat(values, self._firsts)[self._groups]
        )
        return result


@dataclass(frozen=True)
class _ShuffleExchange:
    """Hash-partitions the candidates from `offer`, selects matches with `mark`, and groups them by document.

    There is one record per word, so records are shuffled in binary blocks, one per sender and shard, not as rows.
    """

    record: np.dtype
    shards: int
    offer: Callable[[pa.RecordBatch], _Candidates]
    mark: Callable[[np.ndarray], np.ndarray]
    reach: int

    def spans_of(
        self,
        df: DataFrame,
        prepare: Callable[[pa.RecordBatch], pa.RecordBatch] | None = None,
    ) -> DataFrame:
        """Return the merged `spans` of each document with matches, where each match covers `reach` positions."""

        def emit_candidates(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in iter_sub_batches(
                spool_batches(map(prepare, batches) if prepare else batches),
                _SUB_BATCH_BYTES,
            ):
                records, hashes, is_matched, needs_shuffle = self.offer(batch)
                yield _pack_shuffle_blocks(
                    records[needs_shuffle], hashes[needs_shuffle] % self.shards
                )
                if len(matched := records[is_matched]):
                    # Local matches pass through unfiltered, using an out-of-range shard id salted per sub-batch.
                    matched["key"] = 0
                    yield _pack_shuffle_blocks(
                        matched,
                        np.full(
                            len(matched), self.shards + hash(matched[0].item()) % 2**32
                        ),
                    )

        def match_shard(blocks: pa.Table) -> pa.Table:
            records = _unpack_shuffle_blocks(blocks, self.record)
            matched = (
                records[self.mark(records)]
                if blocks["shard"][0].as_py() < self.shards
                else records
            )
            matched["key"] = 0
            return pa.table(
                _pack_shuffle_blocks(
                    matched,
                    hash_uint64(matched["doc_id"].astype(np.uint64)) % self.shards,
                )
            )

        doc_keys = [name for name in self.record.names if name not in ("key", "start")]
        schema = df.select(
            *doc_keys, lit(None).cast(_SPANS_TYPE).alias("spans")
        ).schema.toNullable()
        matches = (
            df.mapInArrow(emit_candidates, _SHUFFLE_BLOCK_SCHEMA)
            .groupBy("shard")
            .applyInArrow(match_shard, _SHUFFLE_BLOCK_SCHEMA)
        )
        return matches.groupBy("shard").applyInArrow(
            lambda blocks: _merge_spans(
                _unpack_shuffle_blocks(blocks, self.record), doc_keys, self.reach
            ),
            schema,
        )


def _merge_spans(
    matches: np.ndarray, doc_keys: list[str], span_length: int
) -> pa.Table:
    """Merge each document's matches that start at most `span_length` positions apart."""
    matches = matches[np.lexsort([matches[name] for name in ("start", *doc_keys)])]
    starts = matches["start"]
    is_new_doc = np.logical_or.reduce(
        [is_run_start(matches[name]) for name in doc_keys]
    )
    is_new_span = is_new_doc | (np.diff(starts, prepend=0) > span_length)
    spans = pa.StructArray.from_arrays(
        [starts[is_new_span], starts[np.roll(is_new_span, -1)] + span_length],
        ["start", "end"],
    )
    offsets = np.append(np.flatnonzero(is_new_doc[is_new_span]), len(spans))
    return pa.table(
        {
            **{name: matches[name][is_new_doc] for name in doc_keys},
            "spans": as_lists(spans, offsets),
        }
    )


def _unpack_spans(spans: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Flatten per-document span lists into arrays of row indices, starts and ends."""
    starts, ends = (field.to_numpy() for field in spans.flatten().flatten())
    return np.repeat(np.arange(len(spans)), list_sizes(spans)), starts, ends


def _pack_shuffle_blocks(records: np.ndarray, shard_ids: np.ndarray) -> pa.RecordBatch:
    """Serialize records into one row per shard, transposed into byte planes for much better compression."""
    order = np.argsort(
        shard_ids.astype(np.min_scalar_type(shard_ids.max(initial=0))), kind="stable"
    )
    shard_ids = shard_ids[order].astype(np.int64)
    starts = np.flatnonzero(is_run_start(shard_ids))
    planes = (
        records.view(np.uint8)
        .reshape(len(records), records.itemsize)
        .take(order, axis=0)
        .T
    )
    segments = (as_binary(plane, np.append(starts, len(records))) for plane in planes)
    return pa.record_batch(
        {
            "shard": shard_ids[starts],
            "records": pc.binary_join_element_wise(*segments, b""),
        }
    )


def _unpack_shuffle_blocks(blocks: pa.Table, dtype: np.dtype) -> np.ndarray:
    data, offsets = to_ragged_bytes(blocks["records"].combine_chunks())
    counts = np.diff(offsets) // dtype.itemsize
    positions = concat_ranges(offsets[:-1], counts)
    strides = np.repeat(counts, counts)
    planes = np.empty((dtype.itemsize, len(positions)), np.uint8)
    for plane in planes:
        plane[:] = data.take(positions)
        positions += strides
    return np.ascontiguousarray(planes.T).view(dtype).ravel()
