"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, octet_length, struct

from cupel.llm.arrays import SUB_BATCH_BYTES, sub_batch_slices, spool_batches
from cupel.operators.joins import join_skewed
from cupel.session import materialize, new_scratch_path

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

# The default broadcast size limit, and the assumed per-row overhead of a broadcast.
MAX_BROADCAST_BYTES = 32 * 2**20
_ROW_BYTES = 128


def use_small_batches(spark: SparkSession) -> SparkSession:
    """Limit Arrow batches sent to Python to a few megabytes, unless the session already configures a size.

    The JVM and the Python worker each hold several off-heap copies of a batch, which can reach 64 MiB by default.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, 2 * SUB_BATCH_BYTES)
    return spark


def nest_columns(df: DataFrame) -> DataFrame:
    """Nest all input columns in a `row` struct to avoid name collisions with intermediate columns."""
    return df.select(struct("*").alias("row"))


def unnest_columns(df: DataFrame, **results: Column) -> DataFrame:
    """Flatten the `row` struct and append the result columns, replacing input columns of the same name."""
    names = [
        name for name in df.schema["row"].dataType.names if name.lower() not in results
    ]
    input_cols = (col("row")[name].alias(name) for name in names)
    return df.select(
        *input_cols, *(value.alias(name) for name, value in results.items())
    )


def map_sub_batches(
    func: Callable[..., pa.Array],
    result_type: str,
    text: Column,
    *other_cols: Column,
    max_bytes: int = SUB_BATCH_BYTES,
) -> Column:
    """Apply `func` as an Arrow UDF to a text column and any others, in sub-batches of about `max_bytes` of text."""

    def apply(*columns: pa.Array) -> pa.Array:
        slices = sub_batch_slices(columns[0], max_bytes)
        return pa.concat_arrays(
            [func(*(column[row_slice] for column in columns)) for row_slice in slices]
        )

    return arrow_udf(apply, result_type)(text, *other_cols)


def map_spooled_sub_batches(
    func: Callable[..., pa.Array], result_type: str, text: Column, *other_cols: Column
) -> Column:
    """Like `map_sub_batches`, for results about as large as the input text. See `spool_batches`."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in spool_batches(map(pa.RecordBatch.from_struct_array, batches)):
            for row_slice in sub_batch_slices(batch.column(0)):
                yield func(*batch[row_slice].columns)

    return arrow_udf(apply, result_type)(struct(text, *other_cols))


def estimate_broadcast_bytes(df: DataFrame) -> int:
    """Estimate the broadcast size of a DataFrame in bytes."""
    return (
        df.agg(F.sum(octet_length(struct("*").cast("string")) + _ROW_BYTES)).first()[0]
        or 0
    )


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    salt_col: str,
    max_broadcast_bytes: int,
) -> DataFrame:
    """Left-join a wide DataFrame to a lookup table with one row per `key`.

    The lookup table is broadcast if it fits, avoiding a shuffle. Otherwise the rows are shuffled with hot keys salted.
    """
    lookup_df = materialize(lookup_df)
    if estimate_broadcast_bytes(lookup_df) <= max_broadcast_bytes:
        return df.join(broadcast(lookup_df), key, "left")
    return join_skewed(df, lookup_df, [key], [salt_col], "left")


def stored(df: DataFrame, label: str) -> DataFrame:
    """Materialize a wide DataFrame as Parquet in shared storage. Unlike a checkpoint, it is compressed and columnar."""
    path = new_scratch_path(df.sparkSession, label)
    df.write.option("parquet.block.size", 32 * 2**20).parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)
