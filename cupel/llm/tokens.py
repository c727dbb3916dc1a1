"""Tokenize full texts with a pretrained tokenizer and split them into chunks that fit the sequence length."""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct
from pyspark.sql.types import StructType
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from cupel.llm.arrays import (
    as_binary,
    sizes_to_offsets,
    to_ragged_bytes,
    iter_sub_batches,
    concat_ranges,
    row_sums,
    spool_batches,
    ragged_indices,
)
from cupel.llm.frames import nest_columns, unnest_columns

_PIECE_SCHEMA = "piece int, start bigint, length bigint, token_ids binary"

# A task clears its encoding cache when the cached words exceed this many bytes.
_REMEMBERED_BYTES = 12 * 2**20

_PLAIN_WORD = "^ ?[A-Za-zÀ-ÖØ-öø-ÿ]+$"

# A byte-level vocabulary maps visible bytes to their Latin-1 characters and the rest to code points from 256 up.
_IS_INVISIBLE = np.array(
    [not chr(byte).isprintable() or byte == 0x20 for byte in range(256)]
)
_BYTE_TO_UNICODE = np.where(
    _IS_INVISIBLE, 255 + np.cumsum(_IS_INVISIBLE), np.arange(256)
).astype("<u2")


def tokenized_pieces(
    docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int
) -> DataFrame:
    """Replace each row's `text` with its token ids plus `end_id`, split into chunks of at most `capacity` tokens.

    Only documents that exceed `capacity` are split, and only the first chunk may be partial. Each output row has the
    other input columns, the zero-based chunk index `piece`, the token offset `start`, the `length`, and `token_ids`
    as little-endian 32-bit integers. Null text is treated as empty and yields only `end_id`. Rows are not
    deduplicated.
    """
    tokenizer_json = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )
    passthrough_cols = [
        col("row")[name].alias(name) for name in docs.columns if name != "text"
    ]
    nested_df = nest_columns(docs).select(
        struct(*passthrough_cols).alias("row"), "row.text"
    )

    def tokenize_and_chunk(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = CachingEncoder(tokenizer_json.value)
        for batch in iter_sub_batches(spool_batches(batches)):
            ids, counts = encoder.encode(batch["text"])
            ids = np.insert(ids, np.cumsum(counts), end_id)
            doc_idx, chunk_idx = ragged_indices(counts // capacity + 1)
            first_length = counts[doc_idx] % capacity + 1
            lengths = np.where(chunk_idx == 0, first_length, capacity)
            columns = {
                "row": batch["row"].take(doc_idx),
                "piece": chunk_idx.astype(np.int32),
                "start": np.maximum(first_length + (chunk_idx - 1) * capacity, 0),
                "length": lengths,
                "token_ids": as_binary(ids, sizes_to_offsets(lengths)),
            }
            yield pa.record_batch(columns)

    chunk_schema = StructType.fromDDL(_PIECE_SCHEMA)
    chunks_df = nested_df.mapInArrow(
        tokenize_and_chunk, StructType([nested_df.schema["row"], *chunk_schema])
    )
    return unnest_columns(chunks_df, **{name: col(name) for name in chunk_schema.names})


class CachingEncoder:
    """Tokenizer wrapper that returns the same token ids but caches the encoding of each distinct word.

    A byte-level tokenizer never merges a word with the whitespace or punctuation that follows it, so text can be
    split at those boundaries and encoded segment by segment. Other tokenizer types receive whole texts.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._splits_words = _splits_words(self._tokenizer)
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        if self._known.nbytes > _REMEMBERED_BYTES:
            self._forget()
        data, text_offsets = to_ragged_bytes(texts)
        is_boundary = (
            _word_breaks(data) if self._splits_words else np.zeros(len(data) + 1, bool)
        )
        is_boundary[text_offsets] = True
        segment_offsets = np.flatnonzero(is_boundary)
        segments = pc.dictionary_encode(as_binary(data, segment_offsets))
        cache_idx = self._entries_of(segments.dictionary)[segments.indices.to_numpy()]
        counts = self._counts[cache_idx]
        ids = self._ids[
            concat_ranges(sizes_to_offsets(self._counts)[cache_idx], counts)
        ]
        return ids, row_sums(counts, np.searchsorted(segment_offsets, text_offsets))

    def _forget(self) -> None:
        self._known, self._counts, self._ids = (
            pa.array([], pa.binary()),
            np.empty(0, np.int64),
            np.empty(0, "<u4"),
        )

    def _entries_of(self, segments: pa.Array) -> np.ndarray:
        """Return the cache index of each segment, encoding and caching any misses. Segments must be distinct."""
        matches = pc.fill_null(pc.index_in(self._known, segments), -1).to_numpy()
        cache_idx = np.full(len(segments), -1)
        cache_idx[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        misses = segments.filter(cache_idx < 0)
        cache_idx[cache_idx < 0] = len(self._known) + np.arange(len(misses))
        encoded = self._ask_tokenizer(misses)
        self._known = pa.concat_arrays([self._known, misses])
        self._counts = np.append(self._counts, np.fromiter(map(len, encoded), np.int64))
        self._ids = np.append(
            self._ids, np.fromiter(chain.from_iterable(encoded), "<u4")
        )
        return cache_idx

    def _ask_tokenizer(self, segments: pa.Array) -> list[list[int]]:
        """Encode each segment. Plain words skip pre-tokenization and go straight to the model, which is 3x as fast."""
        tokenizer = self._tokenizer
        tokenize_word = self._tokenizer.model.tokenize
        data, offsets = to_ragged_bytes(segments)
        byte_level_text = _BYTE_TO_UNICODE[data].tobytes().decode("utf-16-le")
        word_mask = pc.match_substring_regex(
            segments.view(pa.string()), _PLAIN_WORD
        ).to_numpy(zero_copy_only=False)
        return [
            (
                [token.id for token in tokenize_word(byte_level_text[start:end])]
                if is_word
                else tokenizer.encode(
                    data[start:end].tobytes().decode(errors="replace"),
                    add_special_tokens=False,
                ).ids
            )
            for is_word, (start, end) in zip(
                word_mask & self._splits_words, pairwise(offsets.tolist()), strict=True
            )
        ]


def _splits_words(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and tokenizer.normalizer is None
        and all(
            re.fullmatch(r"<[\w|/]+>", tok.content) and not (tok.lstrip or tok.rstrip)
            for tok in added_tokens
        )
    )


def _word_breaks(data: np.ndarray) -> np.ndarray:
    """Return a mask of the byte offsets, including the end, where a byte-level tokenizer is guaranteed to split.

    How a whitespace run is split depends on what follows it, and a non-ASCII character may be whitespace, so
    boundaries are only marked next to recognized characters.
    """
    is_letter = ((data | 0x20) >= ord("a")) & ((data | 0x20) <= ord("z"))
    # In UTF-8, accented Latin-1 letters have the lead byte C3, shared only with the multiplication and division signs.
    accented = np.flatnonzero((data[:-1] == 0xC3) & ((data[1:] | 0x20) != 0xB7))
    is_letter[accented] = is_letter[accented + 1] = True
    is_visible = is_letter | ((data > 0x20) & (data < 0x7F))
    is_space = (data == ord(" ")) | (data == ord("\n"))
    is_punct = (data == ord(".")) | (data == ord(","))

    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = (is_visible[:-1] & is_space[1:]) | (
        is_letter[:-1] & is_punct[1:]
    )
    is_boundary[2:-1] |= is_visible[:-2] & (data[1:-1] == ord("\n")) & is_letter[2:]
    return is_boundary
