"""Predefined queries that each apply one operator to a full table in a data directory."""

from __future__ import annotations

from datetime import UTC, datetime
from importlib import resources

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, regexp_replace, sha2, trim

from cupel.llm import recipe, warc
from cupel.llm.language_model import score_documents, train_language_model
from cupel.llm.near_duplicates import SimilarityConfig, near_duplicate_groups
from cupel.llm.neighbours import build_index, nearest_neighbours
from cupel.llm.packing import pack_pieces
from cupel.llm.recipe import in_fold, read_corpus_table
from cupel.llm.repeats import remove_repeats
from cupel.llm.urls import ALLOW, BLOCK, apply_url_rules
from cupel.llm.words import SPACE_PATTERN
from cupel.session import new_scratch_path

SEARCH_RELAXATION = 3.0

# Crawl URL filter rules as (host, path, verdict).
URL_RULES = (
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality and flag the documents held out from training."""
    docs = read_corpus_table(spark, data_dir, "documents", "doc_id", "text")
    held_out = in_fold(*recipe.QUALITY_HOLDOUT)
    score = recipe.train_and_score_quality(docs, data_dir)
    scored = docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn(
        "predicted", (col("score") >= recipe.MIN_QUALITY).cast("int")
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for each vector whose id is divisible by 20, excluding itself."""
    vectors = read_corpus_table(spark, data_dir, "embeddings", "vec_id", "embedding")
    return nearest_neighbours(
        build_index(vectors), vectors.filter("vec_id % 20 = 0"), 20, SEARCH_RELAXATION
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents linked, directly or transitively, by at least 80% word bigram similarity."""
    docs = read_corpus_table(spark, data_dir, "documents", "doc_id", "text")
    return near_duplicate_groups(
        docs, SimilarityConfig(shingle_words=2, min_percent=80)
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into training sequences and return each piece's placement and token id checksum."""
    docs = read_corpus_table(spark, data_dir, "documents", "doc_id", "text")
    pieces = recipe.build_training_pieces(docs, tokenizer_dir)
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("token_ids")).drop("token_ids"),
        recipe.SEQUENCE_TOKENS,
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every 13-word span that occurs in an earlier document and return a digest of the remaining words."""
    deduped = remove_repeats(
        read_corpus_table(spark, data_dir, "documents", "doc_id", "text"), min_words=13
    )
    # Skip single spaces: they are by far the most common separator and are already normalized.
    normalized = trim(
        regexp_replace(
            coalesce("text", lit("")), rf"{SPACE_PATTERN}{{2,}}|[\x09-\x0D]", " "
        )
    )
    return deduped.select(
        "doc_id", "n_words", "n_removed", sha2(normalized, 256).alias("kept_sha256")
    )


def web_archive_records(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the pages to WARC archives with deduplicated payloads, then read back and return the records."""
    archive_dir = output or new_scratch_path(spark, "web-archive")
    pages = read_corpus_table(spark, data_dir, "pages", "page_id", "url", "html")
    warc.write_archives(pages, archive_dir, captured_at=datetime.now(UTC))
    archived = warc.records_to_pages(
        warc.read_archives(spark, archive_dir, strict=True)
    )
    return archived.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words to sample from each document so that every source meets its training mix target."""
    docs = read_corpus_table(spark, data_dir, "documents", "doc_id", "text", "source")
    return recipe.plan_training_mix(docs).select(
        "doc_id", "size", "source_size", "target", "taken"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language model on 80% of the documents, then score all documents with it and a unigram baseline."""
    docs = read_corpus_table(spark, data_dir, "documents", "doc_id", "text").withColumn(
        "held_out", in_fold(1, 5)
    )
    model = train_language_model(docs.filter("NOT held_out"))
    train_tokens = lit(model.vocabulary.tokens).cast("bigint").alias("train_tokens")
    return score_documents(docs, model).select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page according to the longest crawl rule that matches its URL."""
    rules = pa.table(
        list(zip(*URL_RULES, strict=True)), names=["host", "path", "verdict"]
    )
    pages = read_corpus_table(spark, data_dir, "pages", "page_id", "url")
    return apply_url_rules(pages, spark.createDataFrame(rules)).drop("url")


def equivalent_sql(name: str) -> str:
    """Return the DuckDB SQL equivalent of the named query. Not every query has one."""
    return (resources.files("cupel.llm") / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )
