"""Message topics: Kafka, or a folder of Parquet message files with the same columns.

Both transports give the same frame: ``msg_partition, msg_offset, msg_ts, msg_key,
msg_value``. A Kafka topic is read with Spark's Kafka source (the deployment adds the
``spark-sql-kafka-0-10`` package); a file topic is a folder of Parquet files that a
producer appends to, read with the file source. Both can be read as a stream or as a
batch, and written from a batch or from each micro-batch.
"""

from __future__ import annotations

import json
import os
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.schemas import MESSAGE_SCHEMA

EARLIEST = "earliest"
LATEST = "latest"


@dataclass
class Topic:
    """Where messages live.

    format: "kafka" or "files". For Kafka, ``options`` are the source/sink options
    (``kafka.bootstrap.servers``, ``subscribe`` or ``topic``...). For files, ``path`` is
    the folder (or one Parquet file) holding the messages.
    """

    format: str = "files"
    path: str | None = None
    options: dict = field(default_factory=dict)


def _kafka_columns(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("partition").cast("int").alias("msg_partition"),
        F.col("offset").cast("long").alias("msg_offset"),
        F.col("timestamp").cast("timestamp_ntz").alias("msg_ts"),
        F.col("key").alias("msg_key"),
        F.col("value").alias("msg_value"),
    )


def _file_location(spark: SparkSession, path: str) -> tuple[str, dict]:
    """A folder to list and how: all files below it, or only ``path`` when that is one file."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        return os.path.dirname(path.rstrip("/")), {"pathGlobFilter": os.path.basename(path.rstrip("/"))}
    return path, {"recursiveFileLookup": "true"}


def end_offsets(spark: SparkSession, topic: Topic) -> dict[int, int]:
    """The last offset of each partition of a file topic now (a small aggregate)."""
    rows = read_topic(spark, topic).groupBy("msg_partition").agg(F.max("msg_offset").alias("o")).collect()
    return {int(r["msg_partition"]): int(r["o"]) for r in rows}


def start_offsets(spark: SparkSession, topic: Topic, checkpoint: str | None) -> dict[int, int]:
    """The last offsets to skip for a query that starts at the latest message.

    They are fixed when the query first starts and kept beside its checkpoint, so that a
    restart still reads what arrived while it was down.
    """
    if checkpoint is None:
        return end_offsets(spark, topic)
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(checkpoint.rstrip("/") + "-start", "offsets.json")
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        draft = path.suffix(f".{uuid.uuid4().hex}")
        out = fs.create(draft)
        out.write(bytearray(json.dumps(end_offsets(spark, topic)), "utf-8"))
        out.close()
        fs.rename(draft, path)
    text = spark.read.text(path.toString(), wholetext=True).first()[0]
    return {int(k): v for k, v in json.loads(text).items()}


def _after(df: DataFrame, offsets: dict[int, int]) -> DataFrame:
    if not offsets:
        return df
    m = F.create_map(*[x for k, v in offsets.items() for x in (F.lit(k), F.lit(v))])
    return df.filter(F.col("msg_offset") > F.coalesce(F.element_at(m, F.col("msg_partition")), F.lit(-1)))


def read_topic(spark: SparkSession, topic: Topic) -> DataFrame:
    """All messages of a topic now, as a batch frame (from the earliest offset)."""
    if topic.format == "kafka":
        df = spark.read.format("kafka").option("startingOffsets", EARLIEST).options(**topic.options).load()
        return _kafka_columns(df)
    folder, extra = _file_location(spark, topic.path)
    return spark.read.schema(MESSAGE_SCHEMA).options(**extra).parquet(folder).select(*MESSAGE_SCHEMA.fieldNames())


def read_topic_stream(spark: SparkSession, topic: Topic, starting: str | dict = LATEST,
                      max_per_trigger: int | None = None, min_partitions: int | None = None,
                      checkpoint: str | None = None) -> DataFrame:
    """Subscribe to a topic as a stream of raw messages; bytes are untouched.

    ``starting`` is "latest" (default: only messages added after the query starts),
    "earliest", or a {partition: offset} map of the last offsets already seen. A
    restarted query resumes from its checkpoint instead; for a file topic that starts at the
    latest message, name the query's ``checkpoint``, so that its start is kept. ``max_per_trigger`` bounds a
    micro-batch (offsets for Kafka, files for a file topic). ``min_partitions`` spreads
    each micro-batch over at least that many tasks: Kafka splits offset ranges without a
    shuffle; a file topic is repartitioned round-robin.
    """
    if topic.format == "kafka":
        reader = spark.readStream.format("kafka").options(**topic.options)
        if isinstance(starting, str):
            reader = reader.option("startingOffsets", starting)
        if max_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", str(max_per_trigger))
        if min_partitions:
            reader = reader.option("minPartitions", str(min_partitions))
        return _kafka_columns(reader.load())
    folder, extra = _file_location(spark, topic.path)
    reader = spark.readStream.schema(MESSAGE_SCHEMA).options(**extra)
    if max_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_per_trigger))
    df = reader.parquet(folder).select(*MESSAGE_SCHEMA.fieldNames())
    if starting == LATEST:
        df = _after(df, start_offsets(spark, topic, checkpoint))
    elif isinstance(starting, dict):
        df = _after(df, {int(k): int(v) for k, v in starting.items()})
    return df.repartition(min_partitions) if min_partitions else df


def write_topic(messages: DataFrame, topic: Topic) -> None:
    """Append unkeyed or keyed messages (columns ``key``, ``value``) to a topic from a batch.

    Appending never replaces messages already in the topic; a failure raises.
    """
    if topic.format == "kafka":
        messages.select("key", "value").write.format("kafka").options(**topic.options).mode("append").save()
        return
    file_messages(messages).write.mode("append").parquet(topic.path)


def file_messages(messages: DataFrame) -> DataFrame:
    """Shape (key, value) rows as messages of a file topic, as ``read_topic`` reads them.

    A message's partition is that of the writing task. Offsets are the write time in
    milliseconds times 2**22 plus the row's number, so that they rise from write to write.
    """
    row = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    return messages.select(
        F.spark_partition_id().alias("msg_partition"),
        (F.unix_millis(F.current_timestamp()) * F.lit(1 << 22) + row).alias("msg_offset"),
        F.localtimestamp().alias("msg_ts"),
        F.col("key").cast("binary").alias("msg_key"),
        F.col("value").cast("binary").alias("msg_value"),
    )


def read_written(spark: SparkSession, topic: Topic) -> DataFrame:
    """All messages of a topic as its producers gave them: ``key`` and ``value`` (text)."""
    return read_topic(spark, topic).select(F.col("msg_key").alias("key"), F.col("msg_value").cast("string").alias("value"))
