"""Allow or block pages using an arbitrarily large list of canonical URL rules.

A canonical URL is the lowercased host plus the path, without scheme, query or fragment. A rule matches its host and
all subdomains, and matches paths by prefix, so each page has only a few candidate rules. A blocked Bloom filter
eliminates most candidates during the scan, and an exact join removes the false positives.
"""

from __future__ import annotations

import math
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    expr,
    flatten,
    isnotnull,
    least,
    left,
    lit,
    max_by,
    pmod,
    regexp_extract,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    xxhash64,
)

from cupel.llm.arrays import as_lists, sizes_to_offsets, list_sizes
from cupel.llm.frames import (
    MAX_BROADCAST_BYTES,
    nest_columns,
    estimate_broadcast_bytes,
    unnest_columns,
)
from cupel.operators.decoding import with_column_computed_once
from cupel.operators.joins import join_skewed
from cupel.session import materialize

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"

# A block is eight words (one cache line), and each key sets one bit per word.
# 16 bits per key give a false positive rate of 0.1%.
_BLOCK_WORDS = 8
_BITS_PER_KEY = 16


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first `://` to the next `/`, `?` or `#`. Empty if absent."""
    return translate(_extract_url_part(url, 1), ascii_uppercase, ascii_lowercase)


def extract_path(url: Column) -> Column:
    """Extract the path, from the end of the host to the next `?` or `#`. Empty if absent."""
    return _extract_url_part(url, 2)


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    max_filter_bytes: int = 64 * 2**20,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Add the `host` and `path` of each row's `url`, the longest matching `rule`, and that rule's `verdict`.

    `rules` has a `host`, a `path` that is empty or starts with a slash, and a `verdict`. Ties on length go to the
    block rule, then to the longer host. A null path is treated as empty, and rules without a host or verdict are
    ignored. If no rule matches, e.g. for a null URL or one without `://`, the verdict is `default`. A row's verdict
    depends only on its URL.

    If the rule list outgrows `max_filter_bytes`, the only effect is more false positives in the join. Pages are
    shuffled only if the matched rules exceed `max_broadcast_bytes`, and then only pages with a Bloom filter hit.
    """
    rules_df = materialize(_entries(rules))
    parsed = nest_columns(pages).withColumns(
        {"host": extract_host(col("row.url")), "path": extract_path(col("row.url"))}
    )
    probed = with_column_computed_once(parsed, "keys", _candidate_rule_keys(rules_df))
    probed = probed.withColumn(
        "passes",
        BloomFilter(rules_df.select("rule"), max_filter_bytes).passes(col("keys")),
    )
    hits = F.filter("keys", lambda _key, i: col("passes")[i])
    page_hits = probed.select("row", "host", "path", hits.alias("hits"))
    has_hits = size("hits") > 0

    # Pages with the same Bloom filter hits share one decision, so a hot host is deduplicated to a single row.
    candidates = materialize(
        page_hits.filter(has_hits)
        .select("hits")
        .distinct()
        .withColumn("rule", explode("hits"))
    )
    matches = join_skewed(
        candidates, rules_df.hint("shuffle_hash"), ["rule"], spread_by=["hits"]
    )
    priority = struct(F.length("rule"), col("verdict") == BLOCK, "labels", "verdict")
    best_matches = matches.groupBy("hits").agg(
        max_by(struct("rule", "verdict"), priority).alias("winner")
    )
    decisions = materialize(best_matches.select("hits", "winner.*"))

    if estimate_broadcast_bytes(decisions) <= max_broadcast_bytes:
        joined = page_hits.join(broadcast(decisions), "hits", "left")
    else:
        joined = join_skewed(
            page_hits.filter(has_hits),
            decisions,
            ["hits"],
            spread_by=["row.url"],
            how="left",
        )
        joined = joined.unionByName(
            page_hits.filter(~has_hits), allowMissingColumns=True
        )
    verdict = coalesce("verdict", lit(default))
    return unnest_columns(
        joined, host=col("host"), path=col("path"), rule=col("rule"), verdict=verdict
    )


class BloomFilter:
    """Blocked Bloom filter (Putze, Sanders and Singler, 2007) over a one-column DataFrame. A probe reads one block."""

    def __init__(self, keys: DataFrame, max_bytes: int) -> None:
        target_blocks = math.ceil(keys.count() * _BITS_PER_KEY / (64 * _BLOCK_WORDS))
        self._blocks = max(1, min(target_blocks, max_bytes // (8 * _BLOCK_WORDS)))
        word_aggs = (
            expr(f"bit_or(shiftleft(1L, int(bits >> {6 * word} & 63)))")
            for word in range(_BLOCK_WORDS)
        )
        positions = keys.select(self._place(keys[0]).alias("place")).select("place.*")
        blocks, *word_columns = (
            positions.groupBy("block").agg(*word_aggs).toArrow().columns
        )
        bitset = np.zeros((self._blocks, _BLOCK_WORDS), np.int64)
        bitset[blocks.to_numpy()] = np.column_stack(
            [word.to_numpy() for word in word_columns]
        )
        self._table = keys.sparkSession.sparkContext.broadcast(bitset)

    def passes(self, keys: Column) -> Column:
        """Test each key in an array for membership. False positives are possible; false negatives are not."""
        bitset = self._table

        @arrow_udf("array<boolean>")
        def probe(positions: pa.Array) -> pa.Array:
            blocks, bits = (field.to_numpy() for field in positions.flatten().flatten())
            shifts = (bits[:, None] >> 6 * np.arange(_BLOCK_WORDS)) & 63
            return as_lists(
                ((bitset.value[blocks] >> shifts) & 1).all(axis=1),
                sizes_to_offsets(list_sizes(positions)),
            )

        return probe(transform(keys, self._place))

    def _place(self, key: Column) -> Column:
        """Return the key's block index and a hash that encodes a 6-bit position for each word in the block."""
        block = pmod(xxhash64(key), lit(self._blocks))
        return struct(block.alias("block"), xxhash64(lit(1), key).alias("bits"))


def _extract_url_part(url: Column, group: int) -> Column:
    return coalesce(regexp_extract(url, _HOST_AND_PATH, group), lit(""))


def _entries(rules: DataFrame) -> DataFrame:
    host = translate("host", ascii_uppercase, ascii_lowercase)
    path = coalesce("path", lit(""))
    return (
        rules.filter((host != "") & isnotnull("verdict"))
        .select(
            concat(host, path).alias("rule"),
            size(split(host, r"\.")).alias("labels"),
            F.length(path).alias("path_length"),
            "verdict",
        )
        .distinct()
    )


def _candidate_rule_keys(rules_df: DataFrame) -> Column:
    """Build candidate join keys from a page's `host` and `path`, one per domain depth and path length in the rules."""
    max_labels, path_lengths = rules_df.agg(
        F.max("labels"), sort_array(collect_set("path_length"))
    ).first()
    depths = sequence(lit(1), least(size(split("host", r"\.")), lit(max_labels or 1)))
    lengths = F.filter(
        lit(path_lengths).cast("array<int>"), lambda length: length <= F.length("path")
    )

    def build_keys_at_depth(depth: Column) -> Column:
        domain = call_function("substring_index", col("host"), lit("."), -depth)
        return transform(lengths, lambda length: concat(domain, left("path", length)))

    return flatten(transform(depths, build_keys_at_depth))
