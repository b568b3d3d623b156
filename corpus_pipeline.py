"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame that is
written as Parquet and read again as the next stage's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.llm import boilerplate, language, near, packing, personal
from recordflow.llm.common import read_table, stored, tokenizer_json


def _documents(docs: DataFrame, like: DataFrame) -> DataFrame:
    """``docs`` with the columns of ``like``; ``n_chars`` follows the text."""
    if "n_chars" in like.columns:
        docs = docs.withColumn("n_chars", F.length("text").cast(like.schema["n_chars"].dataType))
    return docs.select(*like.columns)


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without any language: null texts and texts without a letter."""
    names, model = language.train(docs)
    if not names:  # Nothing to learn from: no document can be judged.
        return docs
    unknown = language.identify(docs, names, model).where(F.col("lang_pred") == "und")
    return docs.join(unknown.select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def without_site_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove the lines that a source repeats on many of its pages."""
    return _documents(boilerplate.drop_site_lines(docs), docs)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each class of near-duplicates."""
    return near.keep_one(docs).select(*docs.columns)


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind."""
    return _documents(personal.redact(docs), docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the documents' tokens in training sequences."""
    return packing.pack_documents(docs, tokenizer_json())


STAGES = [
    ("language", known_language),
    ("site lines", without_site_lines),
    ("near-duplicates", one_of_each),
    ("personal data", without_personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` below ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
