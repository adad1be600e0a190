"""Runners of the corpus operators over the tables in a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citeflow.llm import (embedding_dedup, filter_audit, lm_scoring, mixing, piece_tokens, quality_rules, secret_scan, sharding,
                          simhash, substring_dedup, toxicity, url_filter)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document, learned from six sevenths of them."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    return lm_scoring.trained_scores(spark, _table(spark, data_dir, "documents"), held_out)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(spark, _table(spark, data_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                        F.col("component").alias("component_id"))


def piece_token_digests(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    model_path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = piece_tokens.encode_texts(spark, _table(spark, data_dir, "documents"), model_path)
    return piece_tokens.decode_ids(spark, encoded, model_path).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def repeated_passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of earlier ones."""
    kept = substring_dedup.remove_repeats(spark, _table(spark, data_dir, "documents"))
    return kept.select(F.col("id").alias("doc_id"), "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document go into a mix with set source weights."""
    mixed = mixing.mix_sources(spark, _table(spark, data_dir, "documents"))
    return mixed.select(F.col("id").alias("doc_id"), "size", "source_size", "target",
                        (F.col("copies") * F.col("size")).alias("taken"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard of eight, with as many documents in each."""
    rows = _table(spark, data_dir, "documents").select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"))
    return sharding.assign_shards(spark, rows, 8, "doc_id").select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets found in every document, by place; a source is an owner, its part in one language a repository."""
    found = secret_scan.scan_secrets(spark, _table(spark, data_dir, "documents"), F.concat_ws("/", "source", "lang"),
                                     F.col("source"))
    kinds = F.array(*map(F.lit, secret_scan.KINDS))
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(kinds, s["kind"] + 1), s["start"], s["end"])), ",")
    number = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        F.col("id").alias("doc_id"), number(0).alias("n_assign"), number(1).alias("n_access"), number(2).alias("n_hex"),
        F.sha2(written(F.filter("spans", lambda s: s["kind"] < 3)), 256).alias("base_sha256"),
        written(F.col("spans")).alias("spans"),
        F.size(F.filter("spans", lambda s: s["live"])).cast("long").alias("n_live"))


URL_RULES = [("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"),
             ("allow", "com", "/fr/"), ("block", "com", "/de/")]


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's url is allowed, by rule or by its host's reputation."""
    return url_filter.judge_pages(spark, _table(spark, data_dir, "pages"), URL_RULES).withColumnRenamed("id", "page_id")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of every document and whether it is kept."""
    judged = quality_rules.judge_documents(spark, _table(spark, data_dir, "documents"))
    return judged.select(F.col("id").alias("doc_id"), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "distance")


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and group of every embedding; the first of each group is kept."""
    found = embedding_dedup.similar_vectors(spark, _table(spark, data_dir, "embeddings"))
    return found.select(F.col("id").alias("vec_id"), "n_links", F.col("component").alias("component_id"),
                        (F.col("id") == F.col("component")).alias("kept"))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each of five filters removes from every source, in every order in which they could run."""
    sets = filter_audit.failed_sets(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))
    return filter_audit.filter_steps(spark, sets)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How toxic every document is, learned from the labels of four fifths of them."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    labels = _table(spark, data_dir, "labels").where(~held_out)
    scored = toxicity.score_toxicity(spark, _table(spark, data_dir, "documents"), labels).withColumnRenamed("id", "doc_id")
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
