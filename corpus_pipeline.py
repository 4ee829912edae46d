"""The corpus pipeline: from raw documents to token ids for training.

Each stage takes what the one before it kept.  ``run`` writes every stage's result
as Parquet on shared storage and reads it back, so that a stage that fails can be
repeated without those before it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tasteflow.config import fresh_state_dir
from tasteflow.llm import decontamination, language_id, mixing, simhash, token_store
from tasteflow.llm.common import read_table

#: Small, as the workers of all stages share an executor's memory.
CACHE_WORDS = 50_000

#: Writers hold a whole row group of texts in memory.
ROW_GROUP_BYTES = 16 << 20


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents written in a language that the corpus lets tell."""
    return language_id.keep_identified(docs)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every near-duplicate group."""
    return simhash.drop_near_duplicates(docs)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold a passage of the benchmark."""
    return decontamination.drop_leaking(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents until every source has its target share."""
    return mixing.repeat_to_mix(docs)


def write_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the mix to a token store and return each document's ids as stored."""
    store = fresh_state_dir(spark, "token-store")
    token_store.write_tokens(docs, f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json", store, cache_words=CACHE_WORDS)
    return token_store.read_tokens(spark, store)


STAGES = [
    ("identify language", identify_language),
    ("remove near-duplicates", remove_near_duplicates),
    ("remove benchmark leaks", remove_benchmark_leaks),
    ("mix sources", mix_sources),
    ("write token ids", write_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; returns the token ids."""
    docs, folder = read_table(spark, sf_dir, "documents"), fresh_state_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, sf_dir).write.option("parquet.block.size", ROW_GROUP_BYTES).parquet(path)
        docs = spark.read.parquet(path)
    return docs
