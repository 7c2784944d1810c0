"""A random order of a whole corpus, cut into shards of equal length.

The first pass scatters the records over buckets by a seeded hash, so that each bucket is a
uniform sample and fits in memory. The second shuffles every bucket as a Fisher-Yates shuffle
does. The buckets one after the other are then in a uniformly random order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def shuffled_shards(
    docs: DataFrame, shards: int = 8, key: str = "doc_id", text: str = "text", seed: int = 7, bucket_bytes: int = 16 << 20
) -> DataFrame:
    """``docs`` with ``shard`` (0 to ``shards`` - 1) and ``slot``, its place there, from 0 without gaps.

    The shards' row counts differ by one at most. Columns named ``shard`` or ``slot`` are
    replaced. Rows with a null key are scattered by their text. Buckets hold about
    ``bucket_bytes`` of text, whatever the corpus's size.
    """
    docs = docs.drop("shard", "slot")
    size = docs.agg(F.count("*"), F.coalesce(F.sum(F.octet_length(text) + 64), F.lit(0))).first()
    rows, buckets = size[0], max(1, -(-size[1] // bucket_bytes))
    mixed = F.xxhash64(F.lit(seed), F.col(key), F.when(F.col(key).isNull(), F.col(text)))
    scattered = docs.select(F.pmod(mixed, F.lit(buckets)).alias("bucket"), F.struct(mixed.alias("order"), F.struct(*docs.columns).alias("row")).alias("record"))
    order = lambda a, b: F.when(a["order"] < b["order"], -1).when(a["order"] > b["order"], 1).otherwise(0)
    shuffled = scattered.groupBy("bucket").agg(F.shuffle(F.array_sort(F.collect_list("record"), order), seed).alias("records"))
    lengths = scattered.groupBy("bucket").count()
    before = lengths.select("bucket", (F.sum("count").over(Window.orderBy("bucket")) - F.col("count")).alias("before"))
    placed = shuffled.join(before, "bucket").select("before", F.posexplode("records").alias("at", "record"))
    place = F.col("before") + F.col("at")
    cut = placed.select("record.row.*", place.alias("slot"), F.expr(f"cast((before + at) * {shards} div {max(1, rows)} as int)").alias("shard"))
    first = F.expr(f"(shard * {rows}L + {shards - 1}) div {shards}")
    return cut.select(*docs.columns, "shard", (F.col("slot") - first).alias("slot"))


def write_shards(shuffled: DataFrame, folder: str) -> None:
    """Write the result of ``shuffled_shards`` to a new folder, one subfolder for each shard."""
    shuffled.write.partitionBy("shard").parquet(folder)
