"""Pack document pieces into as few fixed-length training sequences as possible.

The packing plan is computed from the length histogram; see `patterns`. It reserves a numbered slot for every piece
of each length, so a piece's rank within its length determines its sequence. Distributed packing is therefore as
efficient as packing all pieces on a single machine.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    ceil,
    col,
    collect_list,
    concat,
    desc,
    expr,
    least,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
)

from cupel.llm.frames import nest_columns, stored, unnest_columns
from cupel.llm.patterns import Pattern, plan_sequences
from cupel.operators.ordered import OrderedGroups
from cupel.operators.skew import compute_sample_stride
from cupel.session import materialize

# Maximum number of length buckets in the plan. For longer sequences, lengths round up to multiples of a few tokens.
_MAX_LENGTHS = 1_024

_PLACEMENT_COLUMNS = (
    "units",
    "first_rank",
    "end_rank",
    "first_sequence",
    "per_sequence",
)


def pack_pieces(
    pieces: DataFrame, capacity: int, order: Sequence[str] = ("doc_id", "piece")
) -> DataFrame:
    """Assign each row a `sequence_id` and an `offset` for its `length` tokens. Pieces are contiguous from offset 0.

    Lengths must be between 1 and `capacity`. Every row gets its own slot, including duplicates. Equal-length pieces
    are sorted by the `order` columns, nulls first, so results are deterministic. Other columns are shuffled once.
    """
    unit = math.ceil(capacity / _MAX_LENGTHS)
    units_per_sequence = capacity // unit
    rows = stored(
        nest_columns(pieces).withColumn("row_id", monotonically_increasing_id()),
        "pieces",
    )
    length = col("row.length").cast("bigint")
    units = when(
        length.between(1, capacity), least(ceil(length / unit), lit(units_per_sequence))
    )
    sort_key = struct(*(col("row")[name].alias(name) for name in order))
    sizes = materialize(
        rows.select(
            "row_id",
            sort_key.alias("position"),
            length.alias("length"),
            units.alias("units"),
        )
    )

    counts = dict(sizes.groupBy("units").count().collect())
    if None in counts:
        raise ValueError(f"{counts[None]} pieces have no length from 1 to {capacity}")
    histogram = np.array(
        [counts.get(size, 0) for size in range(units_per_sequence + 1)]
    )
    # Safe to broadcast: the plan has only a few patterns per length, regardless of the number of pieces.
    placements = broadcast(
        pieces.sparkSession.createDataFrame(
            _build_placements(plan_sequences(histogram))
        )
    )

    by_length = OrderedGroups.of(
        sizes, ["units"], ["position", "row_id"], compute_sample_stride(sizes)
    )
    ranked = by_length.running_sum("rank", lit(1)).rows()
    matched = ranked.join(placements, "units").filter(
        "first_rank <= rank AND rank < end_rank"
    )
    sequence_id = expr("first_sequence + (rank - first_rank) div per_sequence")
    offset = F.sum("length").over(
        Window.partitionBy(sequence_id).orderBy(desc("units"), "rank")
    ) - col("length")
    assignments = matched.select(
        "row_id", sequence_id.alias("sequence_id"), offset.alias("offset")
    )
    return unnest_columns(
        rows.join(assignments, "row_id"),
        sequence_id=col("sequence_id"),
        offset=col("offset"),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with its concatenated `token_ids` and ordered `doc_ids` and `offsets`."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "token_ids"))).alias(
        "pieces"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(pieces)
        .select(
            "sequence_id",
            aggregate(
                "pieces.token_ids", lit(b""), lambda acc, ids: concat(acc, ids)
            ).alias("token_ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


def _build_placements(plan: Counter[Pattern]) -> pa.Table:
    """Build a lookup table with the range of piece ranks assigned to each (pattern, length) pair."""
    rows = []
    assigned_counts = Counter()
    first_sequence = 0
    for pattern, count in sorted(plan.items(), reverse=True):
        for units, per_sequence in Counter(pattern).items():
            first_rank = assigned_counts[units] + 1
            assigned_counts[units] += count * per_sequence
            rows.append(
                (
                    units,
                    first_rank,
                    assigned_counts[units] + 1,
                    first_sequence,
                    per_sequence,
                )
            )
        first_sequence += count
    return pa.table(
        list(np.array(rows, np.int64).reshape(-1, len(_PLACEMENT_COLUMNS)).T),
        names=_PLACEMENT_COLUMNS,
    )
