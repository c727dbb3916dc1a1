"""Join helpers for skewed keys, null keys, and joining a small batch to a very large table."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    equal_null,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from cupel.operators.skew import is_heavy_key, key_hash, sample_heavy_keys
from cupel.session import materialize

# Keys are broadcast as 64-bit hashes, so this limit is about 100 MB regardless of key length.
MAX_BROADCAST_KEYS = 2_000_000


def join_skewed(
    skewed_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
    stride: int | None = None,
) -> DataFrame:
    """Join `skewed_df`, whose keys may be arbitrarily skewed, to `lookup_df`, which has few rows per key.

    Rows with skewed keys are salted by their `spread_by` columns, and only the matching lookup rows are replicated.
    Adaptive query execution cannot do this when one side is aggregated on the join key, which is the usual case here.
    `skewed_df` is read twice, so it should be a scan or be materialized. `how` must not preserve unmatched rows
    from `lookup_df`. For `stride`, see `sample_heavy_keys`.
    """
    heavy_keys = sample_heavy_keys(skewed_df, keys, stride=stride)
    if not heavy_keys:
        return skewed_df.join(lookup_df, list(keys), how)
    num_salts = salt_count(keys, heavy_keys)
    salted_df = skewed_df.withColumn(
        "_salt", pmod(xxhash64(*spread_by), num_salts).cast("int")
    )
    replicated_df = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on `keys` using null-safe equality, keeping the left side's key columns."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    join_condition = reduce(
        and_, (equal_null(key, alias) for key, alias in right_aliases.items())
    )
    return left.join(right.withColumnsRenamed(right_aliases), join_condition, how).drop(
        *right_aliases.values()
    )


def build_key_filter(
    keys_df: DataFrame, max_keys: int = MAX_BROADCAST_KEYS
) -> Callable[[DataFrame], DataFrame]:
    """Build a semi-join filter that prunes a large table at scan time, before a join on all columns of `keys_df`.

    The filter keeps every matching row but allows false positives, so the join is still required. If there are
    too many keys to broadcast, the filter is a no-op and the join shuffles the table.
    """
    hash_col = key_hash(keys_df.columns)
    hashes_df = materialize(keys_df.select(hash_col.alias("_wanted")).distinct())
    if hashes_df.count() > max_keys:
        return lambda df: df
    return lambda df: df.join(
        broadcast(hashes_df), hash_col == col("_wanted"), "left_semi"
    )


def salt_count(keys: Sequence[str], heavy_keys: Mapping[int, Sequence]) -> Column:
    """Return each key's salt bucket count: about one per sampled row, so replication scales with the key's skew.

    Counts are rounded down to powers of two, so only a few set lookups are needed for any number of skewed keys.
    """
    hashes_by_count = defaultdict(list)
    for key, samples in heavy_keys.items():
        hashes_by_count[1 << (len(samples).bit_length() - 1)].append(key)
    return coalesce(
        *(
            when(is_heavy_key(keys, hashes), count)
            for count, hashes in hashes_by_count.items()
        ),
        lit(1),
    )
