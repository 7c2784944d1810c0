"""Jobs that run the streaming services over the topic dumps of a tables folder.

Each job reads its topic as a stream from the earliest offset, drains it with an
available-now trigger into sinks under a fresh folder of the session's checkpoint
folder, and returns what the sink holds as a DataFrame.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.operators import bars as B
from tickwise.operators import forest as M
from tickwise.operators import indicators as I
from tickwise.operators import synthetic as G
from tickwise.plans import model_jobs
from tickwise.session import new_work_dir
from tickwise.sources import messages as MSG
from tickwise.sources import topics as TP
from tickwise.sources.tables import read_bars, read_forest, read_messages, table_path
from tickwise.streaming import scoring as SC

PREDICTION_COLUMNS = "timestamp STRING, stock_symbol STRING, predicted_price DOUBLE, actual_price DOUBLE"


def _cores(spark: SparkSession) -> int:
    """Tasks per micro-batch: the cluster's default parallelism."""
    return spark.sparkContext.defaultParallelism


def _ticks(tables_dir: str) -> TP.Topic:
    return TP.Topic("files", table_path(tables_dir, "tick_messages"))


def _predictions_topic(tables_dir: str) -> TP.Topic:
    return TP.Topic("files", table_path(tables_dir, "prediction_messages"))


def read_tick_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw tick messages read as a stream from the earliest offset, bytes untouched."""
    work = new_work_dir(spark, "read-ticks")
    out = os.path.join(work, "raw")
    SC.drain(SC.land_raw(spark, _ticks(tables_dir), out, os.path.join(work, "ck"), TP.EARLIEST, available_now=True,
                            min_partitions=_cores(spark)))
    return spark.read.parquet(out).select("msg_partition", "msg_offset", "msg_ts", "msg_value")


def decode_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every tick message decoded into the 14 typed fields (bad messages as nulls)."""
    dec = MSG.decode_ticks(read_messages(spark, tables_dir, "tick_messages"))
    return dec.drop("msg_ts", "msg_key", "msg_value")


def split_valid_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every tick message decoded, with the reason it is rejected (null when valid)."""
    dec = MSG.split_valid_ticks(read_messages(spark, tables_dir, "tick_messages"))
    return dec.drop("msg_ts", "msg_key", "msg_value")


def run_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predictions the scoring service writes to its output topic, decoded."""
    work = new_work_dir(spark, "scoring")
    sink = TP.Topic("files", os.path.join(work, "predictions"))
    forest = read_forest(spark, tables_dir)
    SC.drain(SC.run_scoring(spark, _ticks(tables_dir), forest, sink, os.path.join(work, "ck"), TP.EARLIEST,
                            available_now=True, min_partitions=_cores(spark)))
    return MSG.decode_predictions(TP.read_topic(spark, sink)).select(
        "timestamp", "stock_symbol", "predicted_price", "actual_price")


def score_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stateless stream scoring of the tick topic into a table sink."""
    work = new_work_dir(spark, "score-stream")
    table = os.path.join(work, "predictions")
    SC.drain(SC.run_scoring_to_table(spark, _ticks(tables_dir), read_forest(spark, tables_dir), table,
                                     os.path.join(work, "ck"), TP.EARLIEST, available_now=True,
                            min_partitions=_cores(spark)))
    return SC.read_batch_table(spark, table, PREDICTION_COLUMNS)


def score_with_latest_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream scoring where each tick uses the forest version current at its arrival."""
    work = new_work_dir(spark, "latest-model")
    table = os.path.join(work, "predictions")

    def models() -> DataFrame:
        # Re-read for every micro-batch, so a version added to the table takes effect.
        return read_forest(spark, tables_dir)

    SC.drain(SC.score_with_latest_model(spark, _ticks(tables_dir), models, table, os.path.join(work, "ck"),
                                        TP.EARLIEST, available_now=True,
                            min_partitions=_cores(spark)))
    return SC.read_batch_table(spark, table, PREDICTION_COLUMNS + ", model_version STRING")


def score_to_topic_and_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The archive table of the two-sink scoring service."""
    work = new_work_dir(spark, "two-sinks")
    table = os.path.join(work, "archive")
    SC.drain(SC.score_to_topic_and_table(spark, _ticks(tables_dir), read_forest(spark, tables_dir),
                                         TP.Topic("files", os.path.join(work, "topic")), table, os.path.join(work, "ck"),
                                         TP.EARLIEST, available_now=True,
                            min_partitions=_cores(spark)))
    return SC.read_batch_table(spark, table, PREDICTION_COLUMNS)


def prediction_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predictions written by each micro-batch of the scoring stream."""
    work = new_work_dir(spark, "counts")
    counts = os.path.join(work, "counts")
    SC.drain(SC.prediction_counts(spark, _ticks(tables_dir), read_forest(spark, tables_dir),
                                  os.path.join(work, "predictions"), counts, os.path.join(work, "ck"),
                                  TP.EARLIEST, available_now=True,
                            min_partitions=_cores(spark)))
    return spark.read.parquet(counts).select(F.col("batch_id").cast("long").alias("batch_id"), "predictions")


def preview_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 20 predictions of each micro-batch, as printed for an operator."""
    work = new_work_dir(spark, "preview")
    table = os.path.join(work, "preview")
    SC.drain(SC.preview_predictions(spark, _ticks(tables_dir), read_forest(spark, tables_dir), table,
                                    os.path.join(work, "ck"), starting=TP.EARLIEST, available_now=True,
                            min_partitions=_cores(spark)))
    return spark.read.parquet(table)


def land_tick_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed table of valid ticks (rejected ones go to a quarantine table beside it)."""
    work = new_work_dir(spark, "landing")
    landed = os.path.join(work, "landed")
    SC.drain(SC.land_tick_stream(spark, _ticks(tables_dir), landed, os.path.join(work, "quarantine"),
                                 os.path.join(work, "ck"), TP.EARLIEST, available_now=True,
                            min_partitions=_cores(spark)))
    cols = ["msg_partition", "msg_offset", "msg_ts", "timestamp", "stock_symbol", *MSG.TICK_FIELDS[2:]]
    return spark.read.parquet(landed).select(*cols)


def read_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The consumer: every prediction message from the earliest offset, decoded."""
    work = new_work_dir(spark, "consumer")
    out = os.path.join(work, "decoded")
    SC.drain(SC.consume_predictions(spark, _predictions_topic(tables_dir), out, os.path.join(work, "ck"),
                                    min_partitions=_cores(spark)))
    return spark.read.parquet(out).select(
        "msg_partition", "msg_offset", "timestamp", "stock_symbol", "predicted_price", "actual_price")


def append_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded predictions appended batch by batch to a table, replay-safe."""
    work = new_work_dir(spark, "append")
    table = os.path.join(work, "table")
    SC.drain(SC.append_predictions(spark, _predictions_topic(tables_dir), table, os.path.join(work, "ck"),
                                   TP.EARLIEST, available_now=True,
                            min_partitions=_cores(spark)))
    return SC.read_batch_table(spark, table, PREDICTION_COLUMNS)


def encode_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded prediction messages packed again into one JSON value each."""
    dec = MSG.decode_predictions(read_messages(spark, tables_dir, "prediction_messages"))
    return MSG.encode_predictions(dec)


def write_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scored tick predictions appended to an output topic folder, read back as messages."""
    work = new_work_dir(spark, "write-predictions")
    topic = TP.Topic("files", os.path.join(work, "topic"))
    preds = SC.score_stream(read_messages(spark, tables_dir, "tick_messages"), read_forest(spark, tables_dir))
    encoded = MSG.encode_predictions(preds).select(F.lit(None).cast("binary").alias("key"), "value")
    TP.write_topic(encoded, topic)
    return TP.read_written(spark, topic)


def publish_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The producer: every clean bar with indicators as an unkeyed JSON tick message."""
    work = new_work_dir(spark, "publish")
    topic = TP.Topic("files", os.path.join(work, "topic"))
    bars = I.add_indicators(B.usable_bars(read_bars(spark, tables_dir)), I.SeriesSpec(distinct=True))
    TP.write_topic(MSG.encode_ticks(bars), topic)
    return TP.read_written(spark, topic)


def publish_synthetic_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Synthetic bars for every symbol of the bars, published as tick messages."""
    work = new_work_dir(spark, "publish-synthetic")
    topic = TP.Topic("files", os.path.join(work, "topic"))
    symbols = read_bars(spark, tables_dir).select("stock_symbol").distinct()
    TP.write_topic(MSG.encode_ticks(G.synthetic_bars(symbols)), topic)
    return TP.read_written(spark, topic)


def current_forecasts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The table of each symbol's newest published forecast, kept by a stream over the prediction topic."""
    work = new_work_dir(spark, "current")
    name = f"current_forecasts_{uuid.uuid4().hex}"
    SC.drain(SC.keep_current_forecasts(spark, _predictions_topic(tables_dir), name, os.path.join(work, "table"),
                                       os.path.join(work, "ck"), available_now=True, min_partitions=_cores(spark)))
    return spark.table(name)


def train_and_serve(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Train on the bars, save the forest at ``model_path``, and score the tick stream with what is saved there.

    Returns the service's archive: a prediction with its message's position for each valid tick.
    """
    work = new_work_dir(spark, "train-and-serve")
    model_path, archive = model_path or os.path.join(work, "model"), os.path.join(work, "archive")
    model_jobs.train_and_evaluate(spark, tables_dir, model_path)
    SC.drain(SC.score_to_topic_and_table(
        spark, _ticks(tables_dir), M.read_saved_forest(spark, model_path), TP.Topic("files", os.path.join(work, "predictions")),
        archive, os.path.join(work, "ck"), TP.EARLIEST, available_now=True, min_partitions=_cores(spark),
        keep=["msg_partition", "msg_offset"]))
    return SC.read_batch_table(spark, archive, "msg_partition INT, msg_offset BIGINT, " + PREDICTION_COLUMNS)
