"""The scoring service and other Structured Streaming jobs over message topics.

Scoring is stateless: each valid tick is decoded, scored with the forest (broadcast to
the executors once) and turned into a four-field prediction record, all in
one shuffle-free plan. Progress lives in a checkpoint location, so a restarted query
resumes from its stored offsets. Table sinks write each micro-batch into its own
``batch_id`` partition with dynamic partition overwrite, so a batch that is replayed
after a failure replaces its rows instead of adding them twice. Any sink failure, or a
missing model, raises and fails the batch, which is then replayed on restart.
"""

from __future__ import annotations

import signal
import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickwise.functions.numeric import is_finite
from tickwise.operators import forest as M
from tickwise.sources import messages as MSG
from tickwise.sources import topics as TP

BATCH_ID = "batch_id"


# ---------------------------------------------------------------------------
# Building blocks

def score_stream(messages: DataFrame, forest: DataFrame, version: str | None = None,
                 keep: list[str] | None = None) -> DataFrame:
    """One prediction record per valid tick message; features come from the message itself.

    Invalid messages are skipped (see :func:`tickwise.sources.messages.split_valid_ticks`);
    repeated, late and out-of-order messages are each scored. Works on a stream or a table.
    """
    ticks = MSG.valid_ticks(messages)
    scored = M.predict(ticks, forest, version=version)
    return MSG.prediction_records(scored, keep=keep)


@dataclass(frozen=True)
class CatalogTable:
    """A table of the session's catalog (``schema.name``), usable wherever a job takes a table's path.

    It is made by the first batch, as Parquet partitioned by ``batch_id``, unless it exists.
    """

    name: str


def write_batch_table(df: DataFrame, path: str | CatalogTable, batch_id: int) -> None:
    """Write one micro-batch into ``path`` under its own batch partition, replacing a replay."""
    if isinstance(path, CatalogTable):
        spark, fields = df.sparkSession, ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema)
        spark.sql(f"CREATE TABLE IF NOT EXISTS {path.name} ({fields}, {BATCH_ID} BIGINT) USING parquet PARTITIONED BY ({BATCH_ID})")
        columns = [c for c in spark.table(path.name).columns if c != BATCH_ID]
        spark.sql(f"INSERT OVERWRITE {path.name} PARTITION ({BATCH_ID} = {int(batch_id)}) SELECT * FROM {{rows}}", rows=df.select(*columns))
        return
    (df.withColumn(BATCH_ID, F.lit(int(batch_id)).cast("long"))
       .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(BATCH_ID).parquet(path))


def read_batch_table(spark: SparkSession, path: str | CatalogTable, schema: str | None = None) -> DataFrame:
    """Rows of a table written by :func:`write_batch_table` (batch column dropped)."""
    if isinstance(path, CatalogTable):
        spark.catalog.refreshTable(path.name)  # the stream writes in a session of its own
        return spark.table(path.name).drop(BATCH_ID)
    reader = spark.read
    if schema:
        reader = reader.schema(f"{schema}, {BATCH_ID} BIGINT")
    return reader.parquet(path).drop(BATCH_ID)


def _start(writer, checkpoint: str, available_now: bool, every: str | None = None) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif every:
        writer = writer.trigger(processingTime=every)
    return writer.start()


def run_until_stopped(query: StreamingQuery) -> None:
    """Wait for a query, and end it cleanly on Ctrl-C or on SIGTERM, which containers send.

    The running micro-batch is finished and committed first. What arrives later is read after a
    restart on the same checkpoint. Call this in the main thread, as only that gets signals.
    """
    asked = []
    before = {s: signal.signal(s, lambda number, frame: asked.append(number)) for s in (signal.SIGTERM, signal.SIGINT)}
    try:
        while not asked and not query.awaitTermination(1):
            pass
        running = query.lastProgress
        while query.isActive and query.status["isTriggerActive"] and query.lastProgress == running:
            time.sleep(0.05)
        query.stop()
    finally:
        for number, handler in before.items():
            signal.signal(number, handler)
    if query.exception() is not None:
        raise query.exception()


def drain(query: StreamingQuery) -> None:
    """Wait for an available-now query to finish and re-raise its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# ---------------------------------------------------------------------------
# Services

def run_scoring(spark: SparkSession, source: TP.Topic, forest: DataFrame, sink: TP.Topic, checkpoint: str,
                starting: str | dict = TP.LATEST, version: str | None = None, available_now: bool = False,
                max_per_trigger: int | None = None, min_partitions: int | None = None) -> StreamingQuery:
    """Score the tick topic into the prediction topic as compact unkeyed JSON values.

    The model is checked before the query starts; a missing or malformed model raises.
    A replayed batch replaces its messages in a file topic. With ``available_now`` the query drains what is
    there and stops; otherwise it runs until stopped (see :func:`run_until_stopped`).
    """
    stream = TP.read_topic_stream(spark, source, starting, max_per_trigger, min_partitions, checkpoint)
    out = MSG.encode_predictions(score_stream(stream, forest, version)).select(
        F.lit(None).cast("binary").alias("key"), "value")
    if sink.format == "kafka":
        writer = out.writeStream.format("kafka").options(**sink.options)
    else:
        writer = out.writeStream.foreachBatch(lambda df, bid: write_batch_table(TP.file_messages(df), sink.path, bid))
    return _start(writer, checkpoint, available_now)


def run_scoring_to_table(spark: SparkSession, source: TP.Topic, forest: DataFrame, table: str, checkpoint: str,
                         starting: str | dict = TP.LATEST, version: str | None = None, available_now: bool = False,
                         max_per_trigger: int | None = None, min_partitions: int | None = None, every: str | None = None) -> StreamingQuery:
    """The scoring service writing prediction records to a table, once per micro-batch.

    Restarting on the same checkpoint resumes from the stored offsets; a batch that was
    written but not committed is written again into its own partition, not added twice.
    """
    stream = TP.read_topic_stream(spark, source, starting, max_per_trigger, min_partitions, checkpoint)
    preds = score_stream(stream, forest, version)
    writer = preds.writeStream.foreachBatch(lambda df, bid: write_batch_table(df, table, bid))
    return _start(writer, checkpoint, available_now, every)


def assign_version(ticks: DataFrame, model_versions: list[tuple[str, object]], time_col: str = "msg_ts") -> DataFrame:
    """Adds model_version: the version with the greatest trained_at <= the message time,
    or the earliest version when none qualifies. ``model_versions`` is oldest first."""
    if not model_versions:
        raise M.ForestError("no model version is published")
    pick = F.lit(model_versions[0][0])
    for name, trained_at in model_versions:
        pick = F.when(F.col(time_col) >= F.lit(str(trained_at)).cast("timestamp_ntz"), F.lit(name)).otherwise(pick)
    return ticks.withColumn("model_version", pick)


def score_with_latest_model(spark: SparkSession, source: TP.Topic, models: Callable[[], DataFrame], table: str,
                            checkpoint: str, starting: str | dict = TP.LATEST, available_now: bool = False,
                            max_per_trigger: int | None = None, min_partitions: int | None = None) -> StreamingQuery:
    """Score each tick with the model version current when it arrived, without restarts.

    ``models`` returns the published forest versions (only completely written ones,
    for example :class:`PublishedModels`). Before each micro-batch its ``stamp``, which names
    what is published now, is compared with the last one; only when it differs are the models
    read again and sent to the executors. Without a ``stamp`` they are read for every batch.
    """
    state: dict = {"stamp": None, "versions": None, "scorer": None}

    def handle(batch: DataFrame, batch_id: int) -> None:
        stamp = models.stamp() if hasattr(models, "stamp") else None
        if stamp is None or stamp != state["stamp"]:
            current = models()
            vs = M.versions(current)
            if vs != state["versions"]:
                state["versions"], state["scorer"] = vs, M.Scorer(current, all_versions=True)
            state["stamp"] = stamp
        ticks = assign_version(MSG.valid_ticks(batch), state["versions"])
        scored = state["scorer"].predict(ticks, version_col="model_version")
        out = scored.select("timestamp", "stock_symbol", F.col("prediction").alias("predicted_price"),
                            F.col("close").alias("actual_price"), "model_version")
        write_batch_table(out, table, batch_id)

    stream = TP.read_topic_stream(spark, source, starting, max_per_trigger, min_partitions, checkpoint)
    return _start(stream.writeStream.foreachBatch(handle), checkpoint, available_now)


class PublishedModels:
    """A model loader over a registry folder: the newest committed save of each version under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def stamp(self) -> tuple[str, ...]:
        """The committed saves, from a listing of the folder; no model is read."""
        return tuple(M.committed_versions(self.spark, self.path))

    def __call__(self) -> DataFrame:
        found = self.stamp()
        if not found:
            raise M.ForestError(f"no model published under {self.path}")
        saved = self.spark.read.parquet(*found).withColumn("_save", F.element_at(F.split(F.col("_metadata.file_path"), "/"), -2))
        newest = saved.groupBy("model_version").agg(F.max("_save").alias("_save"))
        return saved.join(newest, ["model_version", "_save"], "left_semi").drop("_save")


def score_to_topic_and_table(spark: SparkSession, source: TP.Topic, forest: DataFrame, sink: TP.Topic, table: str,
                             checkpoint: str, starting: str | dict = TP.LATEST, version: str | None = None,
                             available_now: bool = False, max_per_trigger: int | None = None, min_partitions: int | None = None,
                             keep: list[str] | None = None) -> StreamingQuery:
    """Score each micro-batch once and write it to the prediction topic and an archive table.

    ``keep`` names message columns that the archive holds beside the prediction.
    If either write fails, the batch fails and is replayed, so it commits only when both
    sinks hold it. A replay replaces its rows in the table and in a file topic; a Kafka topic
    may then hold them twice.
    """
    stream = TP.read_topic_stream(spark, source, starting, max_per_trigger, min_partitions, checkpoint)
    preds = score_stream(stream, forest, version, keep)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            encoded = MSG.encode_predictions(batch).select(F.lit(None).cast("binary").alias("key"), "value")
            if sink.format == "kafka":
                TP.write_topic(encoded, sink)
            else:
                write_batch_table(TP.file_messages(encoded), sink.path, batch_id)
            write_batch_table(batch, table, batch_id)
        finally:
            batch.unpersist()

    return _start(preds.writeStream.foreachBatch(handle), checkpoint, available_now)


def prediction_counts(spark: SparkSession, source: TP.Topic, forest: DataFrame, table: str, counts_table: str,
                      checkpoint: str, starting: str | dict = TP.LATEST, available_now: bool = False,
                      max_per_trigger: int | None = None, min_partitions: int | None = None) -> StreamingQuery:
    """Score into ``table`` and record (batch_id, predictions) for each batch that wrote any.

    The write itself counts its rows, so a batch is neither kept nor computed twice.
    """
    stream = TP.read_topic_stream(spark, source, starting, max_per_trigger, min_partitions, checkpoint)
    preds = score_stream(stream, forest)

    def handle(batch: DataFrame, batch_id: int) -> None:
        written = Observation()
        write_batch_table(batch.observe(written, F.count(F.lit(1)).alias("predictions")), table, batch_id)
        counted = [(written.get["predictions"],)] if written.get.get("predictions") else []
        write_batch_table(batch.sparkSession.createDataFrame(counted, "predictions long"), counts_table, batch_id)

    return _start(preds.writeStream.foreachBatch(handle), checkpoint, available_now)


def preview_predictions(spark: SparkSession, source: TP.Topic, forest: DataFrame, preview_table: str, checkpoint: str,
                        rows: int = 20, starting: str | dict = TP.LATEST, available_now: bool = False,
                        max_per_trigger: int | None = None, min_partitions: int | None = None) -> StreamingQuery:
    """Print the first ``rows`` predictions of each micro-batch for an operator, and keep them."""
    stream = TP.read_topic_stream(spark, source, starting, max_per_trigger, min_partitions, checkpoint)
    preds = score_stream(stream, forest)

    def handle(batch: DataFrame, batch_id: int) -> None:
        head = batch.limit(rows).persist()
        try:
            head.show(rows, truncate=False)
            write_batch_table(head, preview_table, batch_id)
        finally:
            head.unpersist()

    return _start(preds.writeStream.foreachBatch(handle), checkpoint, available_now)


def land_tick_stream(spark: SparkSession, source: TP.Topic, landed: str, quarantine: str, checkpoint: str,
                     starting: str | dict = TP.LATEST, available_now: bool = False,
                     max_per_trigger: int | None = None, min_partitions: int | None = None) -> StreamingQuery:
    """Land valid ticks as a typed table and quarantine the rest with raw bytes and reason.

    Each message goes to exactly one table, once: both writes are per-batch idempotent
    and the checkpoint holds the offsets.
    """
    stream = TP.read_topic_stream(spark, source, starting, max_per_trigger, min_partitions, checkpoint)
    checked = MSG.split_valid_ticks(stream)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            good = batch.filter(F.col("reason").isNull()).drop("reason", "msg_key", "msg_value")
            bad = batch.filter(F.col("reason").isNotNull()).select("msg_partition", "msg_offset", "msg_value", "reason")
            write_batch_table(good, landed, batch_id)
            write_batch_table(bad, quarantine, batch_id)
        finally:
            batch.unpersist()

    return _start(checked.writeStream.foreachBatch(handle), checkpoint, available_now)


def append_predictions(spark: SparkSession, source: TP.Topic, table: str, checkpoint: str,
                       starting: str | dict = TP.EARLIEST, available_now: bool = False,
                       max_per_trigger: int | None = None, min_partitions: int | None = None) -> StreamingQuery:
    """Decode the prediction topic and append the four fields to a table, batch by batch.

    A replayed batch replaces its own rows; predictions the topic holds twice stay twice.
    """
    stream = TP.read_topic_stream(spark, source, starting, max_per_trigger, min_partitions, checkpoint)
    decoded = MSG.decode_predictions(stream).select("timestamp", "stock_symbol", "predicted_price", "actual_price")
    writer = decoded.writeStream.foreachBatch(lambda df, bid: write_batch_table(df, table, bid))
    return _start(writer, checkpoint, available_now)


def keep_current_forecasts(spark: SparkSession, source: TP.Topic, name: str, path: str, checkpoint: str,
                           starting: str | dict = TP.EARLIEST, available_now: bool = False,
                           max_per_trigger: int | None = None, min_partitions: int | None = None) -> StreamingQuery:
    """Keep the catalog table ``name`` at each symbol's newest published forecast.

    The forecast with the latest stated time wins, whenever it arrives; of equal times, the
    last to arrive. Messages without a time, symbol or finite forecast are left out. The newest
    forecasts are the stream's state, one row per symbol, so a replayed or late batch changes
    nothing. Batches write to two folders under ``path`` in turn and then point the table to
    the new one, so readers never see a half-written table and have a batch's time to finish.
    Other sessions that have read the table before see the change after ``REFRESH TABLE``.
    """
    fields = "stock_symbol STRING, timestamp TIMESTAMP_NTZ, predicted_price DOUBLE, actual_price DOUBLE, msg_ts TIMESTAMP_NTZ"
    folder = lambda batch_id: f"{path.rstrip('/')}/{batch_id % 2}"
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({fields}) USING parquet LOCATION '{folder(0)}'")
    stream = TP.read_topic_stream(spark, source, starting, max_per_trigger, min_partitions, checkpoint)
    timed = MSG.decode_predictions(stream).withColumn("time", MSG.stated_time(F.col("timestamp"))).filter(
        F.col("time").isNotNull() & F.col("stock_symbol").isNotNull() & is_finite(F.col("predicted_price")))
    newest = F.max(F.struct("time", "msg_ts", "msg_partition", "msg_offset", "predicted_price", "actual_price"))
    current = timed.groupBy("stock_symbol").agg(newest.alias("f")).select(
        "stock_symbol", F.col("f.time").alias("timestamp"), "f.predicted_price", "f.actual_price", "f.msg_ts")

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(folder(batch_id))
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{folder(batch_id)}'")

    return _start(current.writeStream.outputMode("complete").foreachBatch(handle), checkpoint, available_now)


def consume_predictions(spark: SparkSession, source: TP.Topic, path: str, checkpoint: str,
                        available_now: bool = True, min_partitions: int | None = None) -> StreamingQuery:
    """The consumer: decode the prediction topic from the earliest offset into a Parquet folder.

    The checkpoint replaces a consumer group: a rerun resumes after the last message read.
    """
    stream = TP.read_topic_stream(spark, source, TP.EARLIEST, None, min_partitions)
    decoded = MSG.decode_predictions(stream).select(
        "msg_partition", "msg_offset", "timestamp", "stock_symbol", "predicted_price", "actual_price")
    return _start(decoded.writeStream.format("parquet").option("path", path), checkpoint, available_now)


def land_raw(spark: SparkSession, source: TP.Topic, path: str, checkpoint: str,
             starting: str | dict = TP.LATEST, available_now: bool = False,
             min_partitions: int | None = None) -> StreamingQuery:
    """Copy raw messages of a topic, untouched, into a Parquet folder (exactly once)."""
    stream = TP.read_topic_stream(spark, source, starting, None, min_partitions, checkpoint)
    return _start(stream.writeStream.format("parquet").option("path", path), checkpoint, available_now)
