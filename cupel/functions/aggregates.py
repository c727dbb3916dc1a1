"""Aggregate functions over pre-aggregated counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when


def sum_if(condition: Column, count_col: str) -> Column:
    """Sum `count_col` over the rows matching `condition`, giving 0 if none match. This is a weighted `count_if`."""
    return F.sum(when(condition, col(count_col)).otherwise(0))
