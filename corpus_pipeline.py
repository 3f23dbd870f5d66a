"""Turns raw documents into the encoded mix that a language model is trained on.

Toxic documents go, of equal and of nearly equal texts one stays, sources are mixed to
their weights, and the texts are encoded.  Each stage is written before the next.

``doc_id`` is unique when documents come in; mixing repeats whole documents.  Null texts count
as empty, and empty texts are equal to each other.  Other columns are kept until the texts are
encoded, whatever their names.  An empty table gives empty results.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskline.llm.exact_duplicates import exact_duplicate_groups
from riskline.llm.mixing import mixture
from riskline.llm.near_duplicates import near_duplicate_groups
from riskline.llm.staging import staged
from riskline.llm.subwords import encode_texts
from riskline.llm.toxicity import toxicity_scores


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents whose ids are not among the dropped ones."""
    return docs.join(dropped.select("doc_id").hint("shuffle_hash"), "doc_id", "left_anti").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity classifier, fitted to the labelled ones, accepts."""
    scores = toxicity_scores(docs, docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return _without(docs, scores.where("score >= 0.5"))


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return _without(docs, exact_duplicate_groups(docs).where("not kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of nearly equal texts."""
    return _without(docs, near_duplicate_groups(docs).where("not kept"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Each document as often as the mix of sources takes it."""
    copies = mixture(docs).where("copies > 0").select("doc_id", "copies")
    # The documents' own columns stay inside a struct, where no name can clash.
    taken = docs.select("doc_id", F.struct("*").alias("document")).join(copies.hint("shuffle_hash"), "doc_id")
    return taken.select("document", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("document.*")


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every text, and what they decode to."""
    return encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("drop_toxic", drop_toxic),
    ("drop_copies", drop_copies),
    ("drop_near_copies", drop_near_copies),
    ("mix_sources", mix_sources),
    ("encode", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages in turn over the documents table."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, tables_dir), name)
    return docs
