"""The corpus jobs over stored tables: each takes ``(spark, root)`` and returns a DataFrame.

``root`` holds the input tables as ``<root>/<table>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.llm import (
    boilerplate,
    bpe,
    language,
    near,
    neighbours,
    packing,
    personal,
    phrases,
    repeats,
    toxicity,
    vectors,
)
from recordflow.llm.common import is_held_out, read_table, tokenizer_json


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Place every document's tokens in training sequences of 2048; one row per piece."""
    return packing.pack_documents(read_table(spark, root, "documents"), tokenizer_json())


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Token counts and digests of every text's encoding and of the text it decodes to."""
    return bpe.encoding_digests(read_table(spark, root, "documents"), tokenizer_json())


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is toxic, learnt from the labels outside the held-out fold."""
    docs = read_table(spark, root, "documents")
    found = toxicity.score(docs, read_table(spark, root, "labels"))
    return found.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score",
                        (F.col("score") >= 0.7).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of each document, learnt from the labelled texts outside the held-out fold."""
    docs = read_table(spark, root, "documents")
    found = language.identify(docs, *language.train(docs))
    return found.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def pages_without_site_lines(spark: SparkSession, root: str) -> DataFrame:
    """Documents without the lines that their source repeats on more than 8% of its pages."""
    return boilerplate.drop_site_lines(read_table(spark, root, "documents"))


def near_duplicate_classes(spark: SparkSession, root: str) -> DataFrame:
    """Each document's class of near-duplicates, named by its smallest document."""
    return near.duplicate_classes(read_table(spark, root, "documents"))


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in each document: strict spans by kind and all selected spans."""
    found = personal.find_personal_data(read_table(spark, root, "documents"))
    return found.select("doc_id", *(f"n_{k}" for k in personal.KINDS), F.sha2("base", 256).alias("base_sha256"), "spans")


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without the 200-byte passages that recur in the corpus."""
    cut = repeats.remove_repeats(read_table(spark, root, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five vectors nearest to every fiftieth one, by integer inner product."""
    return vectors.nearest(read_table(spark, root, "embeddings"), F.col("vec_id") % 50 == 0)


def approximate_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The twenty nearest vectors found for every twentieth one, by inner product.

    The trees leave out a side already at a fifth of the sure distance, which
    still finds 99 of 100 true neighbours among vectors of 64 random components.
    """
    return neighbours.nearest(read_table(spark, root, "embeddings"), F.col("vec_id") % 20 == 0, 20, relax=5.0)


def corpus_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together most."""
    return phrases.mine_phrases(read_table(spark, root, "documents"))
