"""Turns a table of documents into token files for training: rules, near duplicates, benchmark passages, mix, ids.

Each stage takes what the one before kept, and its result is written before the next stage reads it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import quality_rules
from tessera.llm.decontamination import CONTAMINATED, find_passages
from tessera.llm.near_duplicates import keep_one_of_each_group
from tessera.llm.source_mix import mixed_documents
from tessera.llm.token_files import read_token_ids, write_token_ids
from tessera.session import scratch_path
from tessera.sources.tables import read_table


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality_rules.good_documents(docs, quality_rules.trusted_documents(spark, sf_dir))


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return keep_one_of_each_group(docs)


def clean_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that aren't contaminated by the benchmark."""
    found = find_passages(docs, read_table(spark, sf_dir, "benchmark"))
    return found.where(f"not ({CONTAMINATED})").select(docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as their source's weight asks for."""
    return mixed_documents(docs)


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Writes the documents as token files and lists what these hold."""
    path = scratch_path(spark, "corpus") + "/token-ids"
    write_token_ids(docs, path, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=2)
    return read_token_ids(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


STAGES = [
    ("quality rules", good_documents),
    ("near duplicates", distinct_documents),
    ("benchmark passages", clean_documents),
    ("source mix", mixed),
    ("token files", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents of ``sf_dir``; each result is written under the checkpoint folder."""
    docs, folder = read_table(spark, sf_dir, "documents"), scratch_path(spark, "pipeline")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
