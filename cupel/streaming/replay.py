"""Replay a topic extract to a streaming consumer in arrival order."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, format_string, monotonically_increasing_id

from cupel.locations import Location
from cupel.sources.tables import repartition_small_input
from cupel.sources.topics import stream_parquet

# Upper bound on the average batch size, in compressed bytes of the extract.
BATCH_BYTES_SETTING = "spark.cupel.replay.batchBytes"
_DEFAULT_BYTES_PER_CORE = 128 * 2**20

# Target size range for a batch's files, in compressed bytes. Each file is written by one task and parsed by one task.
_MIN_FILE_BYTES = 2**20
_MAX_FILE_BYTES = 16 * 2**20


def replay(
    extract: Location,
    schema: str,
    consume: Callable[[DataFrame], None],
    staging_dir: Location,
    order_column: str = "seq",
    min_batches: int = 1,
) -> None:
    """Replay the whole extract through `consume`, which must drain a stream from its checkpoint.

    Extract files are unordered, so they cannot be batched by file. An extract that fits in one batch is streamed in
    place. A larger one is first range-partitioned by `order_column` into `staging_dir`, and the ranges are released
    one at a time. After a failure, repeating the call resumes from the range that was in progress.
    """
    spark = extract.spark
    default_bytes = _DEFAULT_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    batch_bytes = int(spark.conf.get(BATCH_BYTES_SETTING, str(default_bytes)))
    extract_bytes = extract.size()
    num_batches = max(min_batches, math.ceil(extract_bytes / batch_bytes))
    if num_batches == 1 and not staging_dir.exists():
        consume(
            repartition_small_input(
                stream_parquet(spark, extract.path, schema), extract_bytes
            )
        )
        return

    df = spark.read.schema(schema).parquet(extract.path)
    files_per_batch = _file_count(
        extract_bytes // num_batches, spark.sparkContext.defaultParallelism
    )
    waiting_dir = staging_dir.write_once(
        "waiting",
        lambda output_dir: _write_ranges(
            df, order_column, num_batches, files_per_batch, output_dir
        ),
    )
    released_dir = staging_dir / "released"
    released_dir.make_folder()
    stream_df = repartition_small_input(
        stream_parquet(spark, released_dir.path, schema), extract_bytes // num_batches
    )
    if released_dir.glob("range=*"):
        consume(stream_df)
    for name in waiting_dir.glob("range=*"):
        (waiting_dir / name).move_to(released_dir / name)
        consume(stream_df)


def _file_count(batch_bytes: int, num_cores: int) -> int:
    """Return the files per batch: enough per core to stay under the maximum size, or fewer to avoid small files."""
    files_per_core = math.ceil(batch_bytes / (num_cores * _MAX_FILE_BYTES))
    return max(1, min(files_per_core * num_cores, batch_bytes // _MIN_FILE_BYTES))


def _write_ranges(
    df: DataFrame,
    order_column: str,
    num_ranges: int,
    files_per_range: int,
    output_dir: Location,
) -> None:
    positioned_df = df.withColumn("position", col(order_column).cast("double"))
    boundaries = positioned_df.approxQuantile(
        "position", [i / num_ranges for i in range(1, num_ranges)], 0.1 / num_ranges
    )
    if not boundaries:
        df.write.parquet((output_dir / "range=0").path)
        return
    bucketizer = Bucketizer(
        splits=[-math.inf, *sorted(set(boundaries)), math.inf],
        inputCol="position",
        outputCol="range",
    )
    # Assign rows round-robin to their range's files. Shuffling by range alone could send a whole batch to one task.
    file_id = col("range").cast("int") * files_per_range + (
        monotonically_increasing_id() % files_per_range
    ).cast("int")
    repartitioned_df = (
        bucketizer.transform(positioned_df)
        .withColumn("file", file_id)
        .repartitionById(num_ranges * files_per_range, "file")
    )
    output_df = repartitioned_df.withColumn("range", format_string("%06.0f", "range"))
    output_df.drop("position", "file").write.partitionBy("range").parquet(
        output_dir.path
    )
