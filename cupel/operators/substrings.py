"""Multi-pattern substring search using equi-joins instead of a cross join."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    left,
    lit,
    sequence,
    substring,
    when,
)

from cupel.functions.text import non_empty
from cupel.operators.joins import join_skewed
from cupel.session import materialize

# Fragments are looked up by prefix, using the largest of these byte widths that fits the fragment.
_PREFIX_WIDTHS = (8, 4, 2, 1)

# A prefix row holds at most 8 bytes plus a length, so this limit keeps the broadcast under roughly 100 MB.
MAX_BROADCAST_PREFIXES = 2_000_000


def find_first_substring_matches(
    texts: DataFrame,
    fragments: DataFrame,
    max_broadcast_prefixes: int = MAX_BROADCAST_PREFIXES,
) -> DataFrame:
    """Return the lexicographically smallest `text` containing each distinct non-empty `fragment`, if there is one.

    Sliding windows over each text are joined to the fragment prefixes. A prefix match only determines which
    substring lengths to extract at that position; those candidates are then matched exactly against the full
    fragments. The cost per text therefore depends only on its length, not on how many fragments share a prefix.
    """
    # In UTF-8, byte and character substring matches are equivalent, and slicing bytes avoids counting characters.
    texts = texts.select(col("text").cast("binary"))
    fragments = (
        fragments.filter(non_empty("fragment"))
        .select(col("fragment").cast("binary"))
        .distinct()
    )
    length = F.length("fragment")
    width = coalesce(
        *(when(length >= candidate, candidate) for candidate in _PREFIX_WIDTHS)
    )
    prefixes = materialize(
        fragments.select(
            left("fragment", width).alias("head"), length.alias("length")
        ).distinct()
    )

    candidate_dfs = [
        _extract_candidate_substrings(
            texts,
            prefixes.filter(F.length("head") == width),
            width,
            broadcast=count <= max_broadcast_prefixes,
        )
        for width, count in prefixes.groupBy(F.length("head")).count().collect()
    ]
    empty_df = texts.select(col("text").alias("fragment"), "text").filter(lit(False))
    min_texts = (
        reduce(DataFrame.unionByName, candidate_dfs, empty_df)
        .groupBy("fragment")
        .agg(F.min("text").alias("text"))
    )
    matches = min_texts.join(fragments, "fragment", "left_semi")
    return matches.select(col("fragment").cast("string"), col("text").cast("string"))


def _extract_candidate_substrings(
    texts: DataFrame, prefixes: DataFrame, width: int, broadcast: bool
) -> DataFrame:
    """Extract the substrings of each text that have the same prefix and length as a fragment."""
    start_positions = explode(sequence(lit(1), F.length("text") - width + 1))
    windows = (
        texts.filter(F.length("text") >= width)
        .select("text", start_positions.alias("start"))
        .withColumn("head", substring("text", col("start"), width))
    )
    matches = (
        windows.join(F.broadcast(prefixes), "head")
        if broadcast
        else join_skewed(windows, prefixes, ["head"], ["text"])
    )
    in_bounds = matches.filter(col("start") + col("length") - 1 <= F.length("text"))
    return in_bounds.select(
        substring("text", col("start"), col("length")).alias("fragment"), "text"
    )
