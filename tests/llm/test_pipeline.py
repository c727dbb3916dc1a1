"""Test the pipeline end to end on a synthetic corpus, and each stage on edge-case rows."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    prose,
    add_conflicting_columns,
    split_words,
)

SCHEMA = pa.schema(
    {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    }
)
CLEAN, JUNK = range(60), range(60, 100)
COPY, NEAR_COPY, QUOTING, ALL_QUOTES = range(100, 104)
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    *[(9, prose(0, 5_000)), (None, prose(1, 70))] * 2,
]


def to_arrow_table(rows):
    full_rows = [
        (doc_id, text, None, [None, "web", "books"][(doc_id or 0) % 3], None)
        for doc_id, text in rows
    ]
    return pa.Table.from_pylist(
        [dict(zip(SCHEMA.names, row, strict=True)) for row in full_rows], SCHEMA
    )


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    rows = [(doc_id, prose(doc_id, 100 + 10 * doc_id)) for doc_id in CLEAN]
    rows += [(doc_id, prose(doc_id, 100).replace(" ", "### ")) for doc_id in JUNK]
    rows += [(COPY, prose(5, 150)), (NEAR_COPY, prose(6, 165))]
    rows += [
        (QUOTING, f"{prose(300, 40)} {prose(7, 51)} {prose(301, 40)}"),
        (ALL_QUOTES, prose(8, 60)),
    ]
    folder = tmp_path_factory.mktemp("corpus")
    pq.write_table(to_arrow_table(rows), folder / "documents.parquet")
    labels = {"doc_id": [*CLEAN, *JUNK], "quality": [1] * len(CLEAN) + [0] * len(JUNK)}
    pq.write_table(pa.table(labels), folder / "labels.parquet")
    return folder


def test_each_stage_consumes_previous_stage_output(
    spark, data_dir, tmp_path, tokenizer_path, monkeypatch
):
    packed = corpus_pipeline.run(spark, str(data_dir), str(tmp_path)).collect()
    tables = [
        pq.read_table(tmp_path / f"{name}.parquet")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(table.column_names == SCHEMA.names for table in tables)
    filtered, deduped, trimmed, mixed = (
        [(row["doc_id"], row["text"]) for row in table.to_pylist()] for table in tables
    )

    assert sorted(dict(filtered)) == [*CLEAN, COPY, NEAR_COPY, QUOTING, ALL_QUOTES]
    assert sorted(dict(deduped)) == [*CLEAN, QUOTING, ALL_QUOTES]
    assert sorted(trimmed) == [
        *sorted(filtered)[: len(CLEAN)],
        (QUOTING, f"{prose(300, 40)} {prose(301, 40)}"),
    ]
    words_before, words_after = (
        sum(len(split_words(text)) for _, text in rows) for rows in (trimmed, mixed)
    )
    assert words_after == pytest.approx(1.5 * words_before, abs=2)
    assert tables[-1]["n_chars"].to_pylist() == [len(text) for _, text in mixed]

    tokenizer = Tokenizer.from_file(tokenizer_path)
    expected = Counter(
        (doc_id, token)
        for doc_id, text in mixed
        for token in [*tokenizer.encode(text).ids, 2]
    )
    assert (
        Counter(
            (row.doc_id, token)
            for row in packed
            for token in np.frombuffer(row.token_ids, "<u4")
        )
        == expected
    )

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(name, None) for name, _ in corpus_pipeline.STAGES]
    )
    assert corpus_pipeline.run(spark, str(data_dir), str(tmp_path)).count() == len(
        packed
    )


@pytest.mark.parametrize("rows", [[], EDGE_CASE_ROWS], ids=len)
def test_every_stage_handles_edge_case_rows_and_empty_input(spark, data_dir, rows):
    docs = add_conflicting_columns(
        spark.createDataFrame(to_arrow_table(rows)).coalesce(2),
        "row",
        "score",
        "size",
        "length",
        "kept",
    )

    def count_output_ids(stage):
        return Counter(
            row.doc_id for row in stage(spark, docs, str(data_dir)).collect()
        )

    with ThreadPoolExecutor() as pool:
        filtered, deduped, trimmed, mixed, packed = pool.map(
            count_output_ids, dict(corpus_pipeline.STAGES).values()
        )
    input_counts = Counter(doc_id for doc_id, _ in rows)
    assert filtered == trimmed == input_counts <= packed
    assert deduped == Counter(set(input_counts))
    assert set(mixed) <= {doc_id for doc_id, text in rows if split_words(text)}
    assert bool(mixed) == bool(rows)
