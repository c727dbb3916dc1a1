"""Mix sources to target weights using only DataFrame functions.

Each source gets a word budget. Full epochs over the source fill most of it. For the remainder, its documents are
ordered by hash and selected until their cumulative size meets the budget exactly.

Hashes are uniform, so their leading bits partition a source into even ranges without sampling. Cumulative sums over
the ranges identify the cutoff range, where the budget ends. Earlier ranges are selected in full and later ones are
skipped, so only the cutoff range's documents are shuffled and sorted. No task ever holds an entire source.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    call_function,
    ceil,
    coalesce,
    col,
    explode,
    get,
    greatest,
    isnull,
    least,
    lit,
    regexp_count,
    sequence,
    shiftright,
    split,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from cupel.llm.frames import (
    MAX_BROADCAST_BYTES,
    nest_columns,
    join_lookup,
    unnest_columns,
)
from cupel.llm.words import SPACE_PATTERN, WORD_PATTERN
from cupel.operators.decoding import with_column_computed_once
from cupel.operators.dedup import last_per_key
from cupel.operators.ordered import OrderedGroups, number_rows
from cupel.session import materialize

# Adds a `weight` column to a DataFrame with one row per `source`.
Weighting = Callable[[DataFrame], DataFrame]

_WORD_END = rf"(?<!\A)(?<!{SPACE_PATTERN})(?={SPACE_PATTERN})"


def weights_by_name(
    weights: Mapping[str | None, float], default: float = 0.0
) -> Weighting:
    """Assign weights by source name, using `default` for unlisted sources."""
    cases = [
        when(col("source").eqNullSafe(name), float(weight))
        for name, weight in weights.items()
    ]
    return lambda sources: sources.withColumn(
        "weight", coalesce(*cases, lit(float(default)))
    )


def round_robin_weights(weights: Sequence[float]) -> Weighting:
    """Assign weights round-robin to the sources, sorted by name in code point order with nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        numbered = number_rows(
            sources.withColumn("is_null", isnull("source")),
            "turn",
            ["is_null", "source"],
        )
        weight_idx = ((col("turn") - 1) % len(weights)).cast("int")
        return numbered.select(
            *sources.columns,
            get(lit([*map(float, weights)]), weight_idx).alias("weight"),
        )

    return assign_weights


def plan_mix(
    docs: DataFrame,
    weighting: Weighting,
    budget_ratio: float = 1.0,
    max_epochs: float = 4.0,
    seed: int = 0,
    range_bits: int | None = None,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Add each row's `size` in words, its source's `source_size` and `target`, and the words `taken` from it.

    A budget of `budget_ratio` times the corpus size is split across sources by weight. Targets are capped at
    `max_epochs` times the source size, and the excess is redistributed by weight. The words taken from a source,
    including repeats, sum to its rounded target.

    Null texts have size 0, and null is a valid source. Sources without a positive weight contribute nothing. Every
    row counts, including duplicates and rows without an id. The result depends only on the rows and the `seed`.

    Each source is split into 2 ** `range_bits` hash ranges. The default is about the square root of the row count,
    which keeps both ranges per source and documents per range low. `docs` is read more than once. It is fully
    shuffled, with salting, only if the source lookup table exceeds `max_broadcast_bytes`.
    """
    range_bits = range_bits or docs.count().bit_length() // 2 + 1
    keyed = nest_columns(docs).select(
        "row",
        # Wrap the source in a struct to make the join key null-safe.
        struct("row.source").alias("origin"),
        xxhash64(lit(seed), "row.doc_id", "row.text").alias("key"),
    )
    keyed = keyed.withColumn("range", shiftright("key", 64 - range_bits))
    word_count = zeroifnull(regexp_count("row.text", lit(WORD_PATTERN))).cast("bigint")
    ranges = materialize(
        keyed.groupBy("origin", "range").agg(F.sum(word_count).alias("size"))
    )
    sources = materialize(
        ranges.groupBy("origin", "origin.source").agg(
            F.sum("size").alias("source_size")
        )
    )
    targets = _with_targets(materialize(weighting(sources)), budget_ratio, max_epochs)
    with_cutoffs = join_lookup(
        keyed, _compute_cutoffs(ranges, targets), "origin", "key", max_broadcast_bytes
    )
    return unnest_columns(
        _with_last_epoch(with_column_computed_once(with_cutoffs, "size", word_count)),
        **{name: col(name) for name in ("size", "source_size", "target")},
        taken=col("whole_epochs") * col("size") + col("in_last_epoch"),
    )


def apply_mix_plan(plan: DataFrame) -> DataFrame:
    """Expand a plan into one row per selected document copy, numbered from 0 in `epoch`.

    The one copy per source that crosses the budget has its `text` truncated after the last word that fits.
    """
    size = col("row.size")
    taken = col("row.taken")
    text = col("row.text")
    epochs = sequence(lit(0), ceil(taken / size).cast("int") - 1)
    copies = nest_columns(plan.filter("taken > 0")).withColumn("epoch", explode(epochs))
    words_left = taken - col("epoch") * size
    truncated = array_join(
        F.slice(split(text, _WORD_END), 1, words_left.cast("int")), ""
    )
    return unnest_columns(
        copies,
        text=when(words_left < size, truncated).otherwise(text),
        epoch=col("epoch"),
    )


def _with_targets(
    sources: DataFrame, budget_ratio: float, max_epochs: float
) -> DataFrame:
    """Allocate the budget in one pass, regardless of how many sources reach their cap.

    Sources reach their cap in order of size per weight. Assuming that only the sources before a given one are capped
    gives a lower bound on the words per unit of weight, which is exact for the first uncapped source.
    """
    size = col("source_size")
    weight = col("weight")
    weighted = sources.filter(weight > 0).withColumn("fills_at", size / weight)
    sums = OrderedGroups.of(weighted, (), ["fills_at", "origin"])
    sums = (
        sums.running_sum("size_so_far", size)
        .running_sum("weight_so_far", weight)
        .total("all_weight", weight)
    )
    budget = budget_ratio * (sources.agg(F.sum(size)).first()[0] or 0)
    words_left = budget - max_epochs * (col("size_so_far") - size)
    weight_left = col("all_weight") - col("weight_so_far") + weight
    words_per_weight = (
        sums.rows().agg(F.max(words_left / weight_left)).first()[0] or 0.0
    )
    target = when(
        weight > 0, least(size * float(max_epochs), weight * words_per_weight)
    ).otherwise(0.0)
    return sources.select("origin", size, target.alias("target"))


def _compute_cutoffs(ranges: DataFrame, targets: DataFrame) -> DataFrame:
    """Compute each source's `whole_epochs`, the `cut_range` where its budget ends, and that range's `words_left`."""
    budget = F.round("target").cast("bigint")
    source_size = greatest("source_size", lit(1))
    candidates = ranges.join(targets, "origin").select(
        *targets.columns,
        call_function("div", budget, source_size).alias("whole_epochs"),
        col("range").alias("cut_range"),
        (budget % source_size - _cumulative_size_before("range")).alias("words_left"),
    )
    return last_per_key(candidates.filter("words_left >= 0"), ["origin"], "cut_range")


def _with_last_epoch(df: DataFrame) -> DataFrame:
    """Add `in_last_epoch`, each row's word count in the partial epoch. Only cutoff ranges need a running sum."""
    size = col("size")
    words_left = col("words_left") - _cumulative_size_before("key", "row.doc_id")
    size_or_zero = when(col("range") < col("cut_range"), size).otherwise(0)
    clamped_size = greatest(lit(0), least(size, words_left))
    outside_cutoff = df.filter("range != cut_range").withColumn(
        "in_last_epoch", size_or_zero
    )
    return outside_cutoff.unionByName(
        df.filter("range = cut_range").withColumn("in_last_epoch", clamped_size)
    )


def _cumulative_size_before(*order_by: str) -> Column:
    window = (
        Window.partitionBy("origin")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum("size").over(window) - col("size")
