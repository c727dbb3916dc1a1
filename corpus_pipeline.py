"""From raw documents to packed training sequences: filter, deduplicate twice, mix and pack.

Every stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the data directory. Each stage's output is written to
Parquet and read back by the next stage, so upstream stages are never recomputed.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from cupel.llm import recipe
from cupel.llm.mixing import apply_mix_plan
from cupel.llm.near_duplicates import drop_near_duplicates
from cupel.llm.packing import pack_pieces
from cupel.llm.repeats import remove_repeats
from cupel.locations import Location
from cupel.session import build_session, new_scratch_path

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

# Shorter repeats are mostly idioms and stock phrases.
MIN_REPEAT_WORDS = 50


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. Null text is scored as an empty string."""
    return docs.select(*DOCUMENT_COLUMNS).filter(
        recipe.train_and_score_quality(docs, sf_dir) >= recipe.MIN_QUALITY
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id per near-duplicate cluster (80% word 5-gram overlap). Null and blank texts are all kept."""
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove long passages that also appear in an earlier document, and drop documents that lose all their words."""
    deduped = remove_repeats(
        docs.select(*DOCUMENT_COLUMNS).drop("n_chars"), MIN_REPEAT_WORDS
    )
    return _to_documents(deduped.filter("n_removed = 0 OR n_removed < n_words"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target share. Copies keep their id; texts with no words are dropped."""
    return _to_documents(
        apply_mix_plan(recipe.plan_training_mix(docs.select(*DOCUMENT_COLUMNS)))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document piece's token ids and position in a packed sequence. Null text is treated as empty."""
    return pack_pieces(
        recipe.build_training_pieces(docs.select("doc_id", "source", "text")),
        recipe.SEQUENCE_TOKENS,
    )


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("repeated_passages", cut_repeated_passages),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return the packed pieces.

    Each stage writes to a directory named after it under `output`, which defaults to a new shared scratch path.
    Passing the output directory of a failed run resumes it after the last completed stage.
    """
    root = Location(spark, output or new_scratch_path(spark, "corpus"))
    docs = recipe.read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        table = root / f"{name}.parquet"
        if not table.exists():
            with root.pending() as staging_dir:
                stage(spark, docs, sf_dir).write.parquet(staging_dir.path)
                staging_dir.move_to(table)
        docs = recipe.read_corpus_table(spark, root.path, name)
    return docs


def main() -> None:
    """Run the pipeline on the directories given on the command line."""
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="folder for the result of each stage")
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.data, args.output)


def _to_documents(df: DataFrame) -> DataFrame:
    return df.withColumn("n_chars", length("text").cast("bigint")).select(
        *DOCUMENT_COLUMNS
    )


if __name__ == "__main__":
    main()
