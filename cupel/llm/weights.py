"""Convert model weights to and from a DataFrame so they can be stored anywhere Spark can write."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession


def weights_to_dataframe(
    spark: SparkSession, arrays: Mapping[str, np.ndarray]
) -> DataFrame:
    """Return one row per array with its `name`, `shape` and flattened `weights`. All arrays must share a dtype."""
    columns = {
        "name": list(arrays),
        "shape": [list(array.shape) for array in arrays.values()],
        "weights": [array.ravel() for array in arrays.values()],
    }
    return spark.createDataFrame(pa.table(columns)).coalesce(1)


def weights_from_dataframe(df: DataFrame) -> dict[str, np.ndarray]:
    """Restore the arrays passed to `weights_to_dataframe`, keyed by name."""
    rows = zip(*df.select("name", "shape", "weights").toArrow().columns, strict=True)
    return {
        name.as_py(): np.array(weights.values).reshape(shape.as_py())
        for name, shape, weights in rows
    }
