"""Token totals of a growing corpus, kept up to date by changes alone.

Every batch of changes is reduced to signed sums per source, language and tokenizer version
and added to a ledger, a folder of Parquet files. The totals are the ledger's sums, so no
document is counted twice or read again. A batch may be written any number of times, after a
crash for instance: one complete attempt counts.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm.storage import stored
from tickwise.llm.tokens import encoder

GROUP = ["source", "lang", "tokenizer"]
LEDGER_SCHEMA = "batch string, attempt string, sums long, source string, lang string, tokenizer string, documents long, tokens long"


def token_count(text: Column, ranks_path: str) -> Column:
    """Tokens of a text column; 0 for null and empty texts."""

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encode = encoder(ranks_path)
        for texts in batches:
            yield pd.Series([len(encode(t)) if t else 0 for t in texts], dtype="int64")

    return count(text)


def _signed(counts: DataFrame, sign: int, documents: int) -> DataFrame:
    return counts.select(*GROUP, F.lit(documents).cast("long").alias("documents"), (sign * F.col("tokens")).cast("long").alias("tokens"))


def inserted(counts: DataFrame) -> DataFrame:
    """Changes for new documents; ``counts`` has a row (source, lang, tokenizer, tokens) for each."""
    return _signed(counts, 1, 1)


def deleted(counts: DataFrame) -> DataFrame:
    """Changes for documents that are gone, given as they were counted."""
    return _signed(counts, -1, -1)


def revised(before: DataFrame, after: DataFrame) -> DataFrame:
    """Changes for documents that were counted anew, or moved to another group."""
    return deleted(before).union(inserted(after))


def commit(changes: DataFrame, ledger: str, batch: str) -> None:
    """Add a batch of changes to the ledger. Committing one batch again changes nothing.

    The batch id stands for its changes: another attempt must bring the same ones. Null
    groups are groups of their own.
    """
    sums = stored(changes.groupBy(*GROUP).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")))
    attempt = uuid.uuid4().hex
    marks = [F.lit(batch).alias("batch"), F.lit(attempt).alias("attempt"), F.lit(sums.count()).cast("long").alias("sums")]
    sums.select(*marks, *GROUP, "documents", "tokens").write.parquet(os.path.join(ledger, attempt))


def totals(spark: SparkSession, ledger: str) -> DataFrame:
    """``source, lang, tokenizer, documents, tokens`` over all committed batches.

    Attempts that broke off, and all but one attempt of a batch, are left out.
    """
    rows = spark.read.schema(LEDGER_SCHEMA).option("recursiveFileLookup", True).parquet(ledger)
    whole = rows.groupBy("batch", "attempt").agg(F.count("*").alias("found"), F.max("sums").alias("sums")).where("found = sums")
    chosen = whole.groupBy("batch").agg(F.min("attempt").alias("attempt"))
    kept = rows.join(chosen, ["batch", "attempt"], "left_semi")
    return kept.groupBy(*GROUP).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")).where("documents <> 0 or tokens <> 0")
