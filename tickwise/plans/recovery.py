"""Jobs that turn what the live service left behind into complete history."""

from __future__ import annotations

import os
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.functions.numeric import all_finite
from tickwise.operators import bars as B
from tickwise.operators import dataset as D
from tickwise.operators import forest as M
from tickwise.operators import indicators as I
from tickwise.schemas import FEATURES
from tickwise.session import new_work_dir
from tickwise.sources import messages as MSG
from tickwise.sources import topics as TP
from tickwise.sources.tables import read_bars, read_forest, read_messages
from tickwise.streaming import scoring as SC

ARRIVAL = ["msg_ts", "msg_partition", "msg_offset"]


def minute_bars(ticks: DataFrame) -> DataFrame:
    """One-minute bars, in the columns of a bar table, from valid ticks with their messages.

    Re-sent messages count once. Late ticks count in the minute of their own time, and ticks
    without a readable time are left out. Minutes without ticks have no bar.
    """
    prices = ["open", "high", "low", "close", "volume", "bid_price", "ask_price", "market_sentiment"]
    once = ticks.groupBy("msg_value", "timestamp", "stock_symbol", *prices).agg(F.min(F.struct(*ARRIVAL)).alias("arrival"))
    timed = once.withColumn("time", MSG.stated_time(F.col("timestamp"))).filter("time is not null")
    order = F.struct("time", "arrival")
    last = [F.max_by(c, order).alias(c) for c in ("close", "bid_price", "ask_price", "market_sentiment")]
    bars = timed.groupBy("stock_symbol", F.date_trunc("minute", "time").cast("timestamp_ntz").alias("timestamp")).agg(
        F.min_by("open", order).alias("open"), F.max("high").alias("high"), F.min("low").alias("low"), F.sum("volume").alias("volume"), *last
    )
    return bars.select("timestamp", "stock_symbol", *prices)


def missed_ticks(ticks: DataFrame, predictions: DataFrame) -> DataFrame:
    """Valid ticks for which no prediction has the same time text, symbol text and close."""
    served = predictions.select("timestamp", "stock_symbol", F.col("actual_price").alias("close")).distinct()
    return ticks.join(served, ["timestamp", "stock_symbol", "close"], "left_anti")


def bars_from_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The live ticks as minute bars, to train on the latest days."""
    return minute_bars(MSG.valid_ticks(read_messages(spark, tables_dir, "tick_messages")))


def backfill_missed_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score the ticks that an outage left without a prediction, and publish the predictions."""
    ticks = MSG.valid_ticks(read_messages(spark, tables_dir, "tick_messages"))
    published = MSG.decode_predictions(read_messages(spark, tables_dir, "prediction_messages"))
    scored = M.predict(missed_ticks(ticks, published), read_forest(spark, tables_dir))
    records = MSG.prediction_records(scored, keep=["msg_partition", "msg_offset"])
    work = new_work_dir(spark, "backfill")
    records.write.parquet(os.path.join(work, "records"))  # scored once, for the topic and for the caller
    records = spark.read.schema(records.schema).parquet(os.path.join(work, "records"))
    encoded = MSG.encode_predictions(records).select(F.lit(None).cast("binary").alias("key"), "value")
    TP.write_topic(encoded, TP.Topic("files", os.path.join(work, "predictions")))
    return records


def continued_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored bars, as delivered, and after them the live ones, told apart by ``live``.

    A minute that the history holds already is no live one.
    """
    history = B.usable_bars(read_bars(spark, tables_dir))
    live = bars_from_ticks(spark, tables_dir).join(history.select("stock_symbol", "timestamp"), ["stock_symbol", "timestamp"], "left_anti")
    return history.withColumn("live", F.lit(False)).unionByName(live.withColumn("live", F.lit(True)))


def retrain_and_promote(spark: SparkSession, tables_dir: str, registry: str | None = None, **settings) -> DataFrame:
    """Fit a forest on the history and the live days, and publish it if it beats the serving one.

    Both forecast the same holdout. ``registry`` is a folder of models that the scoring service
    follows (:func:`tickwise.streaming.scoring.PublishedModels`); an empty one first gets the stored
    versions. A better forest is added as a new version, and earlier ones stay. ``settings`` go to
    the fit. Returns one row: train_rows, test_rows, serving_mae, new_mae, naive_mae, promoted.
    """
    registry = registry or new_work_dir(spark, "models")
    if not M.committed_versions(spark, registry):
        M.save_forest(read_forest(spark, tables_dir), registry)
    serving = SC.PublishedModels(spark, registry)()
    table = D.labelled_training_table(continued_bars(spark, tables_dir).drop("live"), I.SeriesSpec(distinct=True)).where("usable").persist()
    try:
        train, test = table.where("is_train"), table.where("not is_train")
        train_rows, fitted = train.count(), None
        scored = M.predict(test, serving, output="serving")
        if train_rows:
            version = f"trained-{time.time_ns():020d}"
            fitted = M.fit_forest(train, order=["stock_symbol", "timestamp"], **settings)
            trained_at = spark.sql("SELECT localtimestamp()").first()[0]  # one time for all uses of the forest
            fitted = fitted.withColumns({"model_version": F.lit(version), "trained_at": F.lit(trained_at).cast("timestamp_ntz")})
            scored = M.predict(scored, fitted, output="new")
        else:
            scored = scored.withColumn("new", F.lit(None).cast("double"))
        error = lambda c: F.avg(F.abs(F.col("label") - F.col(c)))
        found = scored.agg(F.count(F.lit(1)).alias("rows"), error("serving").alias("serving"), error("new").alias("new"), error("close").alias("naive")).first()
    finally:
        table.unpersist()
    promoted = found.new is not None and found.new < found.serving
    if promoted:
        M.save_forest(fitted, registry)
    fields = "train_rows bigint, test_rows bigint, serving_mae double, new_mae double, naive_mae double, promoted boolean"
    return spark.createDataFrame([(train_rows, found.rows, found.serving, found.new, found.naive, promoted)], fields)


def forecast_live_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast the close after each live minute from prices alone.

    The live bars continue the stored series, so their indicators look back into the history,
    and those inside the messages are not used. The forecast is null where a feature is missing.
    """
    current = I.add_indicators(continued_bars(spark, tables_dir), I.SeriesSpec(distinct=True)).filter("live")
    scored = M.predict(current, read_forest(spark, tables_dir))
    return scored.select("stock_symbol", "timestamp", "close", F.when(all_finite(FEATURES), F.col("prediction")).alias("forecast"))
