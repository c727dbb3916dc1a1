"""Test that tasks with large outputs consume all input before yielding, to avoid deadlocking with Spark."""

from functools import wraps

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from cupel.llm.arrays import spool_batches
from cupel.llm.near_duplicates import drop_near_duplicates
from cupel.llm.repeats import remove_repeats
from cupel.llm.tokens import tokenized_pieces
from tests.llm.corpus import documents, prose
from tests.support import create_large_data_session, collect_sorted_values


def assert_no_output_while_input_pending(func):
    @wraps(func)
    def wrapper(batches):
        for output_batch in func(batches):
            if next(iter(batches), None) is not None:
                raise RuntimeError("the task answered while input was waiting")
            yield output_batch

    return wrapper


@pytest.fixture
def docs(spark):
    """Return twelve documents that differ only in their last word, sent to Python in Arrow batches of two."""
    settings = {
        "spark.sql.shuffle.partitions": 1,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 2,
    }
    rows = [(doc_id, f"{prose(0, 60)} end{doc_id}") for doc_id in range(12)]
    return documents(create_large_data_session(spark, **settings), rows).coalesce(1)


@pytest.fixture
def watched_tasks(docs, monkeypatch):
    df_class = type(docs)
    original = df_class.mapInArrow
    monkeypatch.setattr(
        df_class,
        "mapInArrow",
        lambda df, func, schema: original(
            df, assert_no_output_while_input_pending(func), schema
        ),
    )


@pytest.fixture
def watched_functions(monkeypatch):
    original = arrow_udf
    monkeypatch.setattr(
        F,
        "arrow_udf",
        lambda func, return_type: original(
            assert_no_output_while_input_pending(func), return_type
        ),
    )


def test_remove_repeats_consumes_all_input_before_yielding(
    docs, watched_tasks, watched_functions
):
    assert collect_sorted_values(remove_repeats(docs), "n_removed") == [0, *[60] * 11]


def test_shingling_consumes_all_input_before_yielding(docs, watched_functions):
    assert collect_sorted_values(drop_near_duplicates(docs), "doc_id") == [0]


def test_tokenization_consumes_all_input_before_yielding(
    docs, watched_tasks, tokenizer_path
):
    assert collect_sorted_values(
        tokenized_pieces(docs, tokenizer_path, 1_024, 2), "doc_id"
    ) == [*range(12)]


@pytest.mark.parametrize("memory_bytes", [1, 2**20])
def test_spooled_batches_round_trip_through_memory_and_disk(
    memory_bytes, tmp_path, monkeypatch
):
    monkeypatch.setenv("SPARK_LOCAL_DIRS", str(tmp_path))
    batch = pa.record_batch(
        {"text": ["é", None, "", "a b"], "spans": [[1], None, [], [2, 3]]}
    )
    batches = [batch[:0], batch, batch[1:]]
    assert list(spool_batches(batches, memory_bytes)) == batches
    assert list(spool_batches([], memory_bytes)) == []
    assert list(tmp_path.iterdir()) == []
