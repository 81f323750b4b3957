"""Turn raw documents into token files ready for training.

Each stage takes all documents that the one before it kept:

1. quality rules reject documents that are too short, repetitive or unlike their language;
2. of each group of near copies one document stays;
3. documents that contain passages of the benchmark go;
4. sources are mixed by weight, some documents more than once;
5. what is left is tokenized and stored.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from martstar.llm.common import fresh_folder, let_workers_import
from martstar.llm.decontamination import without_benchmark
from martstar.llm.mixing import mix_documents
from martstar.llm.near_duplicates import without_near_duplicates
from martstar.llm.quality_rules import without_rejected
from martstar.llm.token_store import read_tokens, write_tokens
from martstar.sources.fs import join_path


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return without_rejected(docs)


def near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return without_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return without_benchmark(docs, spark.read.parquet(join_path(sf_dir, "benchmark.parquet")))


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return mix_documents(docs)


def token_output(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Stores the token files and returns one row per stored document, read back from them."""
    path = fresh_folder(spark, "tokens")
    write_tokens(docs, path, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return read_tokens(spark, path, digest=True)


STAGES = [
    ("quality rules", quality_rules),
    ("near copies", near_copies),
    ("decontamination", decontamination),
    ("source mixing", source_mixing),
    ("token output", token_output),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``. Each stage's result is stored in the shared
    folder, so a lost executor never sends the work back to an earlier stage."""
    let_workers_import(spark)
    docs = spark.read.parquet(join_path(sf_dir, "documents.parquet"))
    for name, stage in STAGES:
        path = fresh_folder(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
