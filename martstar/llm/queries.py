"""Corpus operators applied to a folder of Parquet tables, one row per document."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martstar.llm.class_model import score_texts
from martstar.llm.common import fresh_folder, let_workers_import, row_key
from martstar.llm.decontamination import contamination_report
from martstar.llm.language import identify_language
from martstar.llm.mixing import plan_mix, word_count
from martstar.llm.near_duplicates import near_duplicate_groups
from martstar.llm.periodic_runs import collapse_runs
from martstar.llm.quality_model import score_quality
from martstar.llm.quality_rules import judge
from martstar.llm.repeated_passages import remove_repeated_passages
from martstar.llm.token_alignment import rate_links
from martstar.llm.token_counts import count_tokens
from martstar.llm.token_store import read_tokens, write_tokens
from martstar.sources.fs import join_path


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    let_workers_import(spark)
    return spark.read.parquet(join_path(source_dir, f"{name}.parquet"))


def benchmark_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words of each document that lie in passages of the benchmark, and which items they come from."""
    report = contamination_report(_table(spark, source_dir, "documents"), _table(spark, source_dir, "benchmark"))
    names = F.array_sort(F.transform("items", lambda item: item.cast("string")))
    return report.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(names, ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def distribution_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Text counts of each document and whether the quality rules keep it."""
    return judge(_table(spark, source_dir, "documents"))


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    docs = _table(spark, source_dir, "documents").select(
        "doc_id", "source", word_count(F.col("text")).alias("size"), row_key("doc_id", "text").alias("key"))
    return plan_mix(docs).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("repeats")).alias("taken"), "repeats")


def token_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store all documents as token ids, read the files back, and digest what they hold."""
    path = fresh_folder(spark, "tokens")
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    write_tokens(_table(spark, source_dir, "documents"), path, tokenizer_file)
    return read_tokens(spark, path, digest=True)


def near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to, by sets of four-word shingles."""
    groups = near_duplicate_groups(_table(spark, source_dir, "documents"), shingle=4)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def _held_out(parts: int, part: int) -> Column:
    """Whether a document belongs to the share that models don't learn from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == part, F.lit(False))


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """How likely each document is of good quality, learned from four fifths of the labels."""
    labels = _table(spark, source_dir, "labels").where(~_held_out(5, 0))
    scored = score_quality(_table(spark, source_dir, "documents"), labels)
    return scored.select("doc_id", _held_out(5, 0).alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of each document, learned from two thirds of the marked ones."""
    docs = _table(spark, source_dir, "documents")
    found = identify_language(docs, docs.where(~_held_out(3, 1)))
    return found.select("doc_id", _held_out(3, 1).alias("held_out"), "lang_pred", "score")


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of each document repeats earlier ones, and a digest of what is left."""
    left = remove_repeated_passages(_table(spark, source_dir, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def class_model_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """The probability of each document under a class bigram model of nine tenths of them."""
    docs = _table(spark, source_dir, "documents")
    scored = score_texts(docs, docs.where(~_held_out(10, 0)))
    return scored.select("doc_id", _held_out(10, 0).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")


def periodic_runs(docs: DataFrame) -> DataFrame:
    """The longest run of repeated words in each document, and digests of all runs and of the text without them."""
    let_workers_import(docs.sparkSession)
    lines = F.transform("runs", lambda run: F.format_string("%d,%d,%d\n", run.start, run.length, run.period))
    longest = F.array_min(F.transform("runs", lambda run: F.struct(
        (-run.length).alias("shorter"), run.start.alias("start"), run.period.alias("period"))))
    return collapse_runs(docs).withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "longest.start", (-F.col("longest.shorter")).alias("length"),
        "longest.period", F.expr("-1000 * longest.shorter DIV longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"))


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many tokens each document has, and whether it is too long for a context of 4,096."""
    counts = count_tokens(_table(spark, source_dir, "documents"), _tokenizer("piece_bpe_32k.model"))
    return counts.withColumn("over_limit", F.col("n_tokens") > 4096)


def token_alignment(spark: SparkSession, source_dir: str) -> DataFrame:
    """How the tokens of two tokenizers cover each other in each document, and how common those links are."""
    return rate_links(_table(spark, source_dir, "documents"), _tokenizer("byte_bpe_50k.json"),
                      _tokenizer("piece_bpe_32k.model")).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256", "n_overlaps")
