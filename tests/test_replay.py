"""Test how replay splits an extract into batches."""

import random

import pyarrow.parquet as pq
import pytest

from cupel.locations import Location
from cupel.sources.tables import SCHEMAS
from cupel.streaming.replay import replay
from tests.support import record, create_session, write_table


@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_batches_are_evenly_partitioned_across_tasks(spark, tmp_path, adaptive):
    # Use random bytes so the synthetic payloads are incompressible.
    rng = random.Random(0)
    write_table(
        tmp_path / "log.parquet",
        "raw_log",
        [record(seq, rng.randbytes(5_000)) for seq in range(2_000)],
    )
    root = Location(
        create_session(spark, {"spark.sql.adaptive.enabled": adaptive}), str(tmp_path)
    )
    replay(
        root / "log.parquet",
        SCHEMAS["raw_log"],
        lambda stream: None,
        root / "replay",
        min_batches=2,
    )

    batches = [
        [
            pq.ParquetFile(file).read(["seq"])["seq"].to_pylist()
            for file in batch_dir.glob("*.parquet")
        ]
        for batch_dir in sorted((tmp_path / "replay/released").glob("range=*"))
    ]
    first_seqs, second_seqs = (
        sorted(seq for file_seqs in batch for seq in file_seqs) for batch in batches
    )
    assert first_seqs + second_seqs == [*range(2_000)]
    for batch in batches:
        assert len(batch) == min(4, spark.sparkContext.defaultParallelism)
        assert max(map(len, batch)) - min(map(len, batch)) <= 1
