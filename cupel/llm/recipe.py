"""Configuration shared by the predefined queries and the corpus pipeline: tables, thresholds and weights."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from cupel.llm.frames import use_small_batches
from cupel.llm.mixing import plan_mix, round_robin_weights
from cupel.llm.quality import quality_score, train_quality_model
from cupel.llm.tokens import tokenized_pieces
from cupel.locations import Location
from cupel.sources.tables import repartition_small_input, table_path

# Minimum score for a high-quality document, and the (fold, number of folds) of labels held out for validation.
MIN_QUALITY = 0.7
QUALITY_HOLDOUT = (2, 4)

SOURCE_WEIGHTS = (5, 2, 1)
MIX_SHARE = 1.5
MAX_EPOCHS = 2

TOKENIZER_FILE = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 1_024
END_OF_DOCUMENT = 2


def read_corpus_table(
    spark: SparkSession, data_dir: str, table_name: str, *columns: str
) -> DataFrame:
    """Read the given columns of a table, or all by default. Repartition small tables by the first column."""
    path = table_path(data_dir, table_name)
    df = use_small_batches(spark).read.parquet(path).select(*columns or ["*"])
    return repartition_small_input(df, Location(spark, path).size(), df.columns[0])


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether the CRC32 of `doc_id` assigns a row to `fold`. Rows with a null id belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def train_and_score_quality(docs: DataFrame, data_dir: str) -> Column:
    """Train a quality model on the labels in `data_dir`, excluding the holdout, and return the score of `text`."""
    labels = read_corpus_table(
        docs.sparkSession, data_dir, "labels", "doc_id", "quality"
    )
    return quality_score(
        col("text"),
        train_quality_model(docs, labels.filter(~in_fold(*QUALITY_HOLDOUT))),
    )


def plan_training_mix(docs: DataFrame) -> DataFrame:
    """Annotate each document with the number of words it contributes to the training mix."""
    return plan_mix(docs, round_robin_weights(SOURCE_WEIGHTS), MIX_SHARE, MAX_EPOCHS)


def build_training_pieces(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize documents into pieces. `tokenizer_dir` defaults to the `TOKENIZER_DIR` environment variable."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return tokenized_pieces(docs, path, SEQUENCE_TOKENS, END_OF_DOCUMENT)
