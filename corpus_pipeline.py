"""Turns raw documents into token ids for training.

Each stage takes ``(spark, docs, sf_dir)``, works on all rows that the one before kept, and returns a DataFrame.
All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopcast.llm import byte_codec, decontamination, languages, private_data, similar_texts
from shopcast.llm.corpus import documents, tokenizer_file
from shopcast.llm.members import without
from shopcast.session import materialize
from shopcast.sources.tables import table


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are in none of the labelled languages, and those without letters."""
    model = languages.fit(docs)
    return docs.filter(~languages.language(F.col("text"), model, spark).rejected)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of similar texts keep the document with the smallest id."""
    others = similar_texts.link(docs).filter("doc_id != component_id").select("doc_id")
    return without(docs, materialize(others, "similar-to-another"))


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    found = decontamination.find_overlaps(docs, table(spark, sf_dir, "benchmark")).select(F.col("doc_id").alias("id")).distinct()
    return docs.join(found, docs.doc_id.eqNullSafe(found.id), "left_anti")


def mask_private_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind."""
    masked = docs.withColumn("text", private_data.masked(F.col("text")))
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """(doc_id, token_ids, n_tokens) of each text."""
    return byte_codec.encode(docs, tokenizer_file(byte_codec.RANKS)).withColumn("n_tokens", F.size("token_ids").cast("long"))


STAGES = [
    ("known languages", keep_known_languages),
    ("one of similar texts", keep_one_of_similar),
    ("no benchmark items", drop_benchmark_copies),
    ("no private data", mask_private_data),
    ("token ids", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; each stage's result is written to the shared folder and read again."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
