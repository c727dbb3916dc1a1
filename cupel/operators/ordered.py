"""Skew-tolerant window functions over ordered groups of any size.

A standard window sorts an entire group in one task. Here, a skewed group is range-partitioned into blocks at sampled
boundaries. Each block is windowed independently, and one summary row per block propagates results between blocks.
Small groups and inputs without skew use a standard window.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    count,
    from_json,
    get,
    isnotnull,
    lag,
    least,
    lit,
    max_by,
    row_number,
    sort_array,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import ArrayType

from cupel.functions import documents
from cupel.operators.skew import is_heavy_key, key_hash, sample_heavy_keys
from cupel.session import materialize

_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)
_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by `keys` and ordered by `order`. Chained calculations share one shuffle.

    Example:
        OrderedGroups.of(steps, ["session_id"], ["seq"]).previous("last_type", F.col("event_type")).rows()
    """

    blocked: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    has_cuts: bool

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        stride: int | None = None,
    ) -> OrderedGroups:
        """Detect skewed groups and split them into blocks. If `keys` is empty, all rows form one group.

        `order` is ascending and must uniquely identify rows within a group. `df` is read more than once, so it
        should be a scan or be materialized. For `stride`, see `sample_heavy_keys`.
        """
        sort_cols = (key_hash(keys).alias("_group"), *order)
        sort_key = struct(*sort_cols)
        heavy_keys = sample_heavy_keys(
            df, keys, documents.object_text(*sort_cols), stride
        )
        bounds = [bound for samples in heavy_keys.values() for bound in samples]
        block = lit(None).cast("int")
        if bounds:
            bounds_type = ArrayType(df.select(sort_key).schema[0].dataType)
            sorted_bounds = sort_array(
                from_json(lit(f"[{','.join(bounds)}]"), bounds_type)
            )
            block = when(
                is_heavy_key(keys, heavy_keys),
                count_below(sorted_bounds, len(bounds), sort_key),
            )
        return cls(df.withColumn("_block", block), keys, order, bool(bounds))

    def previous(self, name: str, value: Column) -> OrderedGroups:
        """Add the previous row's `value` (lag), or null for the first row of a group."""
        is_first_in_block = row_number().over(self._within_block) == 1
        return self._add(
            name,
            local=lag(value).over(self._within_block),
            summary=max_by(value, struct(*self.order)),
            carry=lag("_summary").over(self._across_blocks),
            combine=lambda local, carry: when(is_first_in_block, carry).otherwise(
                local
            ),
        )

    def running_sum(self, name: str, value: Column) -> OrderedGroups:
        """Add the cumulative sum of a non-null `value`, including the current row."""
        return self._add(
            name,
            local=F.sum(value).over(self._within_block.rowsBetween(*_CUMULATIVE_FRAME)),
            summary=F.sum(value),
            carry=F.sum("_summary").over(
                self._across_blocks.rowsBetween(*_PRECEDING_FRAME)
            ),
            combine=lambda local, carry: local + zeroifnull(carry),
        )

    def running_min(self, name: str, value: Column) -> OrderedGroups:
        """Add the cumulative minimum of `value`, including the current row and ignoring nulls."""
        return self._add(
            name,
            local=F.min(value).over(self._within_block.rowsBetween(*_CUMULATIVE_FRAME)),
            summary=F.min(value),
            carry=F.min("_summary").over(
                self._across_blocks.rowsBetween(*_PRECEDING_FRAME)
            ),
            combine=least,
        )

    def total(self, name: str, value: Column) -> OrderedGroups:
        """Add the group total of a non-null `value` to each row."""
        return self._add(
            name,
            local=F.sum(value).over(self._within_block.rowsBetween(*_UNBOUNDED_FRAME)),
            summary=F.sum(value),
            carry=F.sum("_summary").over(
                self._across_blocks.rowsBetween(*_UNBOUNDED_FRAME)
            ),
            combine=lambda local, carry: coalesce(carry, local),
        )

    def rows(self) -> DataFrame:
        """Return the DataFrame with all computed columns."""
        return self.blocked.drop("_block")

    @property
    def _within_block(self) -> WindowSpec:
        # If no group was split, partition by the keys alone so a later join or aggregation can reuse the partitioning.
        partition_cols = (
            self.keys if self.keys and not self.has_cuts else (*self.keys, "_block")
        )
        return Window.partitionBy(*partition_cols).orderBy(*self.order)

    @property
    def _across_blocks(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy("_block")

    def _add(
        self,
        name: str,
        local: Column,
        summary: Column,
        carry: Column,
        combine: Callable[[Column, Column], Column],
    ) -> OrderedGroups:
        """Add a column combining the block-local result with `carry`, a window expression over the block summaries."""
        if not self.has_cuts:
            return replace(self, blocked=self.blocked.withColumn(name, local))
        block_id = struct(*self.keys, "_block")
        # Safe to broadcast: one row per block of a skewed group, at most twice the size of the bounded sample.
        carry_df = (
            self.blocked.filter(isnotnull("_block"))
            .groupBy(*self.keys, "_block")
            .agg(summary.alias("_summary"))
            .select(block_id.alias("_carried_to"), carry.alias("_carry"))
        )
        joined_df = self.blocked.join(
            broadcast(carry_df), block_id == col("_carried_to"), "left"
        )
        combined_df = joined_df.withColumn(name, combine(local, col("_carry")))
        return replace(self, blocked=combined_df.drop("_carried_to", "_carry"))


def number_rows(df: DataFrame, name: str, order: Sequence[str]) -> DataFrame:
    """Assign global row numbers starting at 1 without moving all rows to a single partition."""
    return OrderedGroups.of(df, (), order).running_sum(name, lit(1)).rows()


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
    *extra_aggs: Column,
) -> DataFrame:
    """Compute each group's `row_count` and named percentiles, using the nearest rank ceil(row_count * percent / 100).

    Values are aggregated into a histogram before sorting. `extra_aggs` are evaluated over that histogram, where
    each row holds a distinct value of `value_col` and its number of `occurrences`.
    """
    histogram = materialize(
        df.groupBy(*keys, value_col).agg(count("*").alias("occurrences"))
    )
    occurrences = col("occurrences")
    ranked = (
        OrderedGroups.of(histogram, keys, [value_col])
        .running_sum("_rank", occurrences)
        .total("_size", occurrences)
    )
    percentile_aggs = (
        F.min(when(col("_rank") * 100 >= col("_size") * percent, col(value_col))).alias(
            name
        )
        for name, percent in percentiles.items()
    )
    return (
        ranked.rows()
        .groupBy(*keys)
        .agg(F.sum(occurrences).alias("row_count"), *percentile_aggs, *extra_aggs)
    )


def count_below(sorted_values: Column, size: int, value: Column) -> Column:
    """Count the elements of `sorted_values` that are less than `value`, using binary search."""
    strides = lit([1 << bit for bit in reversed(range(size.bit_length()))])

    def advance_index(index: Column, stride: Column) -> Column:
        return when(
            get(sorted_values, index + stride - 1) < value, index + stride
        ).otherwise(index)

    return aggregate(strides, lit(0), advance_index)
