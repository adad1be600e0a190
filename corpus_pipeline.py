"""Prepares a table of documents for training a language model.

    from corpus_pipeline import run
    tokens = run(spark, "/data/corpus")      # reads /data/corpus/documents.parquet

The stages run in the order of ``STAGES``.  Each gets all that the one before it
kept, and its result is written to the shared work folder and read again.  All
but the last return the columns of ``documents``.

Null texts count as empty: the quality rules reject them, like other short texts.
Rows that are equal in every column are near duplicates, and the first by id
stays; of several rows with its id and text, one does.  Texts are worked on
whole.  An empty table passes through every stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citeflow.llm import mixing, piece_tokens, quality_rules, secret_scan, simhash
from citeflow.session import stage


def _chosen(docs: DataFrame, rows: DataFrame, how: str) -> DataFrame:
    """Joins ``docs`` with ``rows`` (id, key and others) by id and the text's hash."""
    mark = F.struct(*rows.columns).alias("_chosen")
    return docs.join(rows.select(mark), F.col("doc_id").eqNullSafe(F.col("_chosen.id")) & (
        F.xxhash64("text") == F.col("_chosen.key")), how)


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules reject go."""
    judged = quality_rules.judge_documents(spark, docs)
    return _chosen(docs, judged.where("not kept").select("id", "key"), "left_anti")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate group stays."""
    groups = simhash.near_duplicates(spark, docs)
    first = groups.groupBy("group").agg(F.min(F.struct(F.col("id").isNull(), "id", "key")).alias("first"))
    kept = _chosen(docs, first.select("first.id", "first.key"), "inner")
    return kept.dropDuplicates(["_chosen"]).select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Secrets are masked; the rest of their texts, and all other texts, stay."""
    masked = secret_scan.mask_secrets(spark, docs, F.concat_ws("/", "source", "lang"), F.col("source"))
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document appears as often as the mix of sources takes it."""
    copies = mixing.mix_sources(spark, docs).groupBy("id", "key").agg(F.sum("copies").alias("copies"))
    taken = _chosen(docs, copies.where("copies > 0"), "inner").dropDuplicates(["_chosen"])
    return taken.select(*docs.columns, F.explode(F.sequence(F.lit(1), F.col("_chosen.copies"))).alias("_copy")).drop("_copy")


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and the text that they decode to."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = piece_tokens.encode_texts(spark, docs, model, ("doc_id", "lang", "source"))
    return piece_tokens.decode_ids(spark, encoded, model)


STAGES = [
    ("quality rules", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("source mix", mix_sources),
    ("piece tokens", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, step in STAGES:
        docs = stage(spark, step(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
