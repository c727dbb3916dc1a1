"""Small synthetic corpora and pure Python reference implementations of the operators."""

import random
import re
from collections import defaultdict
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql.functions import lit

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "One\x0bTWO",
    "É\u00a0é \U0001f600",
    "nul\x00 nul",
    "x" * 70_000,
]

_SYLLABLES = (
    "ba",
    "den",
    "ké",
    "lo",
    "mi",
    "nor",
    "pu",
    "ras",
    "ti",
    "vel",
    "wo",
    "zu",
)
_ASCII_LOWERCASE_TABLE = str.maketrans(ascii_uppercase, ascii_lowercase)


def prose(seed, count, syllables=_SYLLABLES):
    """Generate a text of `count` synthetic words, deterministic for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(count)
    )


def documents(spark, rows, *conflicting_columns, num_partitions=3):
    """Build a DataFrame from (doc_id, text) pairs, with extra columns named in `conflicting_columns`."""
    ids, texts = zip(*rows, strict=True) if rows else ((), ())
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    return add_conflicting_columns(
        spark.createDataFrame(table).coalesce(num_partitions), *conflicting_columns
    )


def add_conflicting_columns(df, *column_names):
    """Add string columns whose names collide with an operator's own, plus one with a dot in its name."""
    return (
        df.withColumns({name: lit("mine") for name in (*column_names, "a.b")})
        if column_names
        else df
    )


def split_words(text, lower_case=False):
    return re.findall(
        r"[^\x20\x09-\x0D]+",
        (text or "").translate(_ASCII_LOWERCASE_TABLE if lower_case else {}),
    )


def get_shingles(text, shingle_size):
    words = split_words(text, lower_case=True)
    return {
        tuple(words[start : start + shingle_size])
        for start in range(max(len(words) - shingle_size + 1, bool(words)))
    }


def find_near_duplicate_components(rows, shingle_size):
    """Map each doc_id to the smallest ID in its connected component, using all-pairs Jaccard similarity."""
    shingle_sets = [
        (doc_id, get_shingles(text, shingle_size))
        for doc_id, text in rows
        if doc_id is not None
    ]
    component_by_id = {doc_id: doc_id for doc_id, _ in rows}
    for position, (left_id, left_shingles) in enumerate(shingle_sets):
        for right_id, right_shingles in shingle_sets[:position]:
            if left_shingles and 100 * len(left_shingles & right_shingles) >= 80 * len(
                left_shingles | right_shingles
            ):
                min_label, max_label = sorted(
                    (component_by_id[left_id], component_by_id[right_id])
                )
                component_by_id = {
                    doc_id: min_label if label == max_label else label
                    for doc_id, label in component_by_id.items()
                }
    return component_by_id


def find_repeated_positions(rows, window_size):
    """Return each row's word positions covered by a window that also occurs in a document with a smaller ID."""
    windows_per_doc = [
        list(
            zip(
                *(split_words(text)[offset:] for offset in range(window_size)),
                strict=False,
            )
        )
        for _, text in rows
    ]
    doc_ids_by_window = defaultdict(set)
    for (doc_id, _), windows in zip(rows, windows_per_doc, strict=True):
        for window in windows if doc_id is not None else ():
            doc_ids_by_window[window].add(doc_id)
    return [
        {
            start + offset
            for start, window in enumerate(windows)
            if doc_id is not None and min(doc_ids_by_window[window]) < doc_id
            for offset in range(window_size)
        }
        for (doc_id, _), windows in zip(rows, windows_per_doc, strict=True)
    ]
