"""Corpus jobs over a folder of tables: each takes a session and the folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tasteflow.config import fresh_state_dir
from tasteflow.llm import (
    decontamination,
    html_text,
    language_id,
    line_dedup,
    mixing,
    personal_data,
    quality,
    simhash,
    token_counts,
    token_store,
    topk_search,
    whitening,
)
from tasteflow.llm.common import read_table


def _in_fold(modulus: int, remainder: int):
    """Whether a document belongs to the held-out fold, by the CRC-32 of its id's digits."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % modulus == remainder


def predict_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language and posterior probability of every document, learned from three quarters of them."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang", _in_fold(4, 2).alias("held_out"))
    model = language_id.fit_language_model(docs.where("not held_out"))
    found = docs.select("doc_id", "held_out", language_id.identify_language(spark, model, F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def find_document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: pattern matches per kind, their digest, and all spans with those of the tagger."""

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    found = read_table(spark, folder, "documents").select("doc_id", personal_data.find_personal_data(spark, F.col("text")).alias("found"))
    base = F.filter("found", lambda s: s.base)
    kinds = F.transform(base, lambda s: s.kind)
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("bigint").alias(f"n_{kind}") for kind in personal_data.PATTERN_KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"), F.size("found").alias("n_spans"))


def mask_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its personal data and secrets replaced by their kinds."""
    docs = read_table(spark, folder, "documents")
    return docs.select("doc_id", personal_data.mask_personal_data(spark, F.col("text")).alias("text"), "lang", "source")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best inner-product matches of every fiftieth vector id, over all vectors."""
    return topk_search.exact_top_k(read_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def find_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark passage, with the item and the words it covers."""
    return decontamination.find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the source mix takes of every document, beside its source's target."""
    mix = mixing.mix_sources(read_table(spark, folder, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def drop_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Line counts and digest of every document without the lines found in ten documents or more."""
    kept = line_dedup.drop_frequent_lines(read_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))


def score_document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from the labels of four fifths of the ids."""
    held_out = _in_fold(5, 0)
    docs = read_table(spark, folder, "documents")
    model = quality.fit_quality_model(docs, read_table(spark, folder, "labels").where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), quality.score_quality(spark, model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", F.when(F.col("score") >= 0.3, 1).otherwise(0))


def write_token_ids(spark: SparkSession, folder: str, tokenizer_folder: str | None = None) -> DataFrame:
    """Place, length and checksum of every document's ids, read back from a new token store."""
    tokenizer = f"{tokenizer_folder or os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    store = fresh_state_dir(spark, "token-store")
    token_store.write_tokens(read_table(spark, folder, "documents"), tokenizer, store)
    tokens = token_store.read_tokens(spark, store)
    return tokens.select("doc_id", "start", (F.length("ids") / 4).cast("bigint").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def count_document_tokens(spark: SparkSession, folder: str, tokenizer_folder: str | None = None, limit: int = 4096) -> DataFrame:
    """Exact token count of every document, and whether it exceeds a context of ``limit`` tokens."""
    model = f"{tokenizer_folder or os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"
    docs = read_table(spark, folder, "documents")
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint")
    counted = docs.select("doc_id", size.alias("n_bytes"), token_counts.count_tokens(spark, F.col("text"), model).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def whiten_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """All vectors on the four leading principal components, scaled to variance 1."""
    return whitening.whiten(read_table(spark, folder, "embeddings"))


def extract_page_text(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page and its length."""
    pages = read_table(spark, folder, "pages").select("page_id", "url", html_text.extract_text(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("bigint"))


def cut_documents(spark: SparkSession, folder: str, tokenizer_folder: str | None = None, budget: int = 512) -> DataFrame:
    """Every document cut to the longest prefix within ``budget`` tokens."""
    model = f"{tokenizer_folder or os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"
    docs = read_table(spark, folder, "documents")
    return docs.select("doc_id", token_counts.truncate_to_budget(spark, F.col("text"), model, budget).alias("text"), "lang", "source")
