"""Jobs over a folder of corpus tables: each takes (spark, tables_dir) and returns a DataFrame.

The vocabulary is read from the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm import decontaminate, jaccard_join, language, middle, packing, pseudonyms, quality, runs, shards, simhash, token_totals, url_filter, vector_search
from tickwise.llm.storage import stored
from tickwise.session import new_work_dir
from tickwise.sources.tables import table_path

VOCABULARY = "byte_bpe_50k"
KEY_SETTING = "spark.tickwise.pseudonymKey"
URL_RULES = [("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("com/fr/", "allow"), ("com/de/", "block")]


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def ranks_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], f"{VOCABULARY}.tiktoken")


def held_out(key: Column) -> Column:
    """A fifth of all rows, never learned from."""
    return F.crc32(key.cast("string")) % 5 == 0


def pseudonym_key(spark: SparkSession) -> str:
    """The secret of the pseudonyms; set it in production, as the default protects nothing."""
    return spark.conf.get(KEY_SETTING, "development")


def pseudonymous_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its personal data replaced."""
    return pseudonyms.pseudonymize(read(spark, tables_dir, "documents"), pseudonym_key(spark))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document's tokens lie in sequences of 1024, with a checksum of its ids."""
    pieces = packing.tokenized_pieces(read(spark, tables_dir, "documents"), ranks_path())
    named = pieces.select(F.monotonically_increasing_id().alias("key"), "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    named = stored(named)
    return named.join(packing.pack(named), "key").drop("key")


def token_totals_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents and tokens by source and language, through a ledger of changes."""
    docs, ledger = read(spark, tables_dir, "documents"), new_work_dir(spark, "token-ledger")
    counts = docs.select("source", "lang", F.lit(VOCABULARY).alias("tokenizer"), token_totals.token_count(F.col("text"), ranks_path()).alias("tokens"))
    token_totals.commit(token_totals.inserted(counts), ledger, "documents")
    return token_totals.totals(spark, ledger)


def judged_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page with the URL rule that decides on it."""
    rules = spark.createDataFrame(URL_RULES, "rule string, verdict string")
    return url_filter.judge_urls(read(spark, tables_dir, "pages").select("page_id", "url"), rules).drop("url")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one, among all others."""
    vectors = read(spark, tables_dir, "embeddings").select("vec_id", vector_search.integer_vector(F.col("embedding")).alias("vector"))
    return vector_search.nearest_vectors(vectors, vectors.where(F.col("vec_id") % 100 == 0))


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in eight shuffled shards."""
    text = F.coalesce("text", F.lit(""))
    return shards.shuffled_shards(read(spark, tables_dir, "documents"), 8).select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"),
    )


def learned_languages(docs: DataFrame) -> language.LanguageModel:
    return language.fit_languages(docs.where(~held_out(F.col("doc_id"))))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from the labelled ones outside the held-out fifth."""
    docs = read(spark, tables_dir, "documents")
    found = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), language.language_of(F.col("text"), learned_languages(docs)).alias("found"))
    return found.select("doc_id", "held_out", "found.*")


def leaked_benchmark_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that contains an item of the benchmark, with the item."""
    return decontaminate.benchmark_leaks(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality of every document, learned from labels outside the held-out fifth."""
    docs, labels = read(spark, tables_dir, "documents"), read(spark, tables_dir, "labels")
    rows = stored(docs.select("doc_id", quality.statistics_of(F.col("text")).alias("statistics")))
    labelled = rows.join(labels.select("doc_id", F.col("quality").alias("label")), "doc_id")
    fold = F.crc32(F.col("doc_id").cast("string")) % 5
    model = quality.fit_quality(labelled.where(fold > 1), labelled.where(fold == 1))
    scored = rows.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), quality.quality_of(F.col("statistics"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def near_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint and the group of near-copies that it belongs to."""
    found = simhash.near_copies(read(spark, tables_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def similar_document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's number of shingles and the group of documents that share most of theirs."""
    return jaccard_join.similar_groups(read(spark, tables_dir, "documents"))


def collapsed_documents(docs: DataFrame) -> DataFrame:
    """Every document's repeated stretches: how many, the longest one, and digests of all of them and of the text without repeats."""
    found = runs.collapse_runs(docs)
    longest = F.array_sort("runs", lambda a, b: F.when(a.length != b.length, F.sign(b.length - a.length)).when(
        a.start != b.start, F.sign(a.start - b.start)).otherwise(F.sign(a.period - b.period)).cast("int"))
    line = lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n"))
    return found.withColumn("longest", F.get(longest, F.lit(0))).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "longest.start", "longest.length", "longest.period",
        F.floor(1000 * F.col("longest.length") / F.col("longest.period")).alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), ""), 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"))


def middle_filled_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document as a fill-in-the-middle training text, with digests that show it can be restored."""
    return middle.restored_digests(middle.fill_in_middle(read(spark, tables_dir, "documents")))
