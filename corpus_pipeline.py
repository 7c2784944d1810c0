"""From raw documents to packed training sequences, in stages.

Each stage takes (spark, docs, tables_dir) and returns the documents that it keeps, changed
where that is its work. Stages are written as Parquet, and the next one reads them from there.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm import decontaminate, jobs, language, packing, pseudonyms, simhash
from tickwise.session import new_work_dir


def known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose text has a recognizable language; without labels to learn from, all that have a letter."""
    model = jobs.learned_languages(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language.language_of(F.col("text"), model)
    return docs.where(found["lang_pred"] != language.UNKNOWN)


def without_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-copies."""
    return simhash.drop_near_copies(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return decontaminate.drop_leaks(docs, jobs.read(spark, tables_dir, "benchmark"))


def with_pseudonyms(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with personal data replaced by pseudonyms."""
    return pseudonyms.pseudonymize(docs, jobs.pseudonym_key(spark)).withColumn("n_chars", F.length("text").cast("long"))


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The token ids of all documents in pieces, and each piece's place in a training sequence."""
    return packing.packed_corpus(docs, jobs.ranks_path())


STAGES = [
    ("language", known_languages),
    ("near_copies", without_near_copies),
    ("decontamination", without_benchmark),
    ("pseudonyms", with_pseudonyms),
    ("packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over ``documents``; what lies between them is kept in the checkpoint folder."""
    docs, folder = jobs.read(spark, tables_dir, "documents"), new_work_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(os.path.join(folder, name))
        docs = spark.read.parquet(os.path.join(folder, name))
    return docs
