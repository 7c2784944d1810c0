"""Jobs that train, save, load and apply the next-close forest, and measure its error."""

from __future__ import annotations

import os
import time
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwise.functions.numeric import all_finite
from tickwise.operators import bars as B
from tickwise.operators import dataset as D
from tickwise.operators import forest as M
from tickwise.operators import indicators as I
from tickwise.operators import metrics as E
from tickwise.operators import synthetic as G
from tickwise.schemas import FEATURES, FOREST_SCHEMA
from tickwise.session import new_work_dir
from tickwise.sources import messages as MSG
from tickwise.sources.tables import read_bars, read_forest, read_messages

KEY = ["stock_symbol", "timestamp"]
FITS_AT_ONCE = 3


def _training_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.labelled_training_table(B.usable_bars(read_bars(spark, tables_dir)), I.SeriesSpec(distinct=True))


def _holdout(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _training_table(spark, tables_dir)
    return t.filter(~F.col("is_train") & F.col("usable"))


def holdout_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each usable test bar with its next-close label and the latest forest's forecast."""
    scored = M.predict(_holdout(spark, tables_dir), read_forest(spark, tables_dir))
    return scored.select(*KEY, "close", "label", "prediction")


def mean_absolute_error(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holdout mean absolute error of the latest forest."""
    return E.mean_absolute_error(holdout_predictions(spark, tables_dir))


def relative_mae(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holdout error as a percentage of the mean label (a ratio of means)."""
    return E.relative_mae(holdout_predictions(spark, tables_dir))


def feature_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the latest forest's holdout error changes when one feature carries no information."""
    return M.without_features(_holdout(spark, tables_dir), read_forest(spark, tables_dir))


def holdout_error_by_symbol(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol: holdout rows, mae and relative mae of the latest forest."""
    errs = E.forecast_errors(holdout_predictions(spark, tables_dir), by=["stock_symbol"])
    return errs.select("stock_symbol", "rows", "mae", "relative_mae")


def naive_forecast_error(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Error of 'next close = this close' on the holdout, per symbol and overall (symbol null)."""
    errs = E.forecast_errors(_holdout(spark, tables_dir), forecast="close", by=["stock_symbol"], total=True)
    return errs.select("stock_symbol", "rows", "mae", "relative_mae")


def backtest_forecasts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol, what 1 becomes by holding the stock only after forecasts above the close, and by always holding it.

    Bars with a close or label of 0 or less take no part, and trading costs nothing. Products
    are sums of logarithms, so a long series is added up by partial aggregates.
    """
    close, label, forecast = F.col("close"), F.col("label"), F.col("prediction")
    held, growth = forecast > close, F.log(label / close)
    value = lambda steps: F.exp(F.coalesce(F.sum(steps), F.lit(0.0)))
    hit = (held & (label > close)) | ((forecast < close) & (label < close))
    return holdout_predictions(spark, tables_dir).filter((close > 0) & (label > 0)).groupBy("stock_symbol").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(held).alias("long_rows"), F.count_if(hit).alias("hits"),
        value(F.when(held, growth)).alias("strategy_value"), value(growth).alias("hold_value"))


def synthetic_naive_error(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Error of 'next close = this close' on the holdout that ``train_on_synthetic_bars`` reports on."""
    table = G.synthetic_training_table(read_bars(spark, tables_dir).select("stock_symbol").distinct())
    errs = E.forecast_errors(table.filter(~F.col("is_train")), forecast="close")
    return errs.select(F.col("rows").alias("test_rows"), "mae", "relative_mae")


def compare_model_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holdout error of every saved forest version, to judge a switch of versions."""
    forest = read_forest(spark, tables_dir)
    vs = M.versions(forest)
    names = F.array(*[F.lit(v) for v, _ in vs])
    rows = _holdout(spark, tables_dir).withColumn("model_version", F.explode(names))
    scored = M.predict(rows, forest, version_col="model_version")
    errs = E.forecast_errors(scored, by=["model_version"])
    trained = forest.groupBy("model_version").agg(F.max("trained_at").alias("trained_at"))
    return errs.join(F.broadcast(trained), "model_version").select(
        "model_version", "trained_at", "rows", "mae", "relative_mae")


def backfill_bar_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prediction records for every bar of the history whose features are complete."""
    ind = I.add_indicators(B.usable_bars(read_bars(spark, tables_dir)), I.SeriesSpec(distinct=True)).filter(all_finite(FEATURES))
    scored = M.predict(ind, read_forest(spark, tables_dir))
    return scored.select(*KEY, F.col("prediction").alias("predicted_price"), F.col("close").alias("actual_price"))


def forecast_next_close(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol, the forest's forecast of the close after its latest bar."""
    ind = I.add_indicators(B.usable_bars(read_bars(spark, tables_dir)), I.SeriesSpec(distinct=True))
    latest = ind.groupBy("stock_symbol").agg(F.max("timestamp").alias("timestamp"))
    last = ind.join(latest, ["stock_symbol", "timestamp"], "left_semi").dropDuplicates(["stock_symbol"])
    scored = M.predict(last, read_forest(spark, tables_dir))
    forecast = F.when(all_finite(FEATURES), F.col("prediction"))
    return scored.select("stock_symbol", "timestamp", "close", forecast.alias("forecast"))


def predict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest forest's forecast for every valid tick message."""
    ticks = MSG.valid_ticks(read_messages(spark, tables_dir, "tick_messages"))
    return M.predict(ticks, read_forest(spark, tables_dir)).select("msg_partition", "msg_offset", "prediction")


def prediction_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Four-field prediction records for every valid tick message, keyed by message."""
    ticks = MSG.valid_ticks(read_messages(spark, tables_dir, "tick_messages"))
    scored = M.predict(ticks, read_forest(spark, tables_dir))
    return MSG.prediction_records(scored, keep=["msg_partition", "msg_offset"])


def load_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per saved forest version: trees, nodes, leaves and max depth. A malformed or missing one raises."""
    forest = read_forest(spark, tables_dir)
    for version, _ in M.versions(forest) or [(None, None)]:
        M.load_forest(forest, version)
    return M.forest_stats(forest).select("model_version", "trees", "nodes", "leaves", "max_depth")


def _fit(train: DataFrame, **settings) -> DataFrame:
    return M.fit_forest(train, order=KEY, **settings)


def fit_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A 100-tree, depth-10 forest fitted on the usable training rows, one row per tree."""
    train = _training_table(spark, tables_dir).filter(F.col("is_train") & F.col("usable"))
    return _fit(train)


def train_model(table: DataFrame, model_path: str, **settings) -> DataFrame:
    """Fit a forest on the training rows of a labelled table and save it at ``model_path``.

    The model replaces the one saved there before and has a version name of its own. Returns
    one row: training and test rows, and the saved model's mean absolute and relative error
    on the test rows. Rows that are not ``usable`` take no part. ``settings`` go to the fit.

    The table is kept in a folder of its own until the end. Unlike a cached one, which keeps a
    partition for each shuffle partition, it is read again in as many tasks as its size needs.
    """
    spark, folder = table.sparkSession, new_work_dir(table.sparkSession, "training-table")
    path = os.path.join(folder, "rows")
    try:
        (table.filter(F.col("usable")) if "usable" in table.columns else table).write.parquet(path)
        table = spark.read.schema(table.schema).parquet(path)
        train = table.filter(F.col("is_train"))
        fitted = _fit(train, **settings)
        version = f"trained-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        M.save_forest(fitted.withColumn("model_version", F.lit(version)).withColumn("trained_at", F.localtimestamp()), model_path)
        scored = M.predict(table.filter(~F.col("is_train")), M.read_saved_forest(spark, model_path))
        errors = E.relative_mae(scored).first()
        result = [(train.count(), errors["rows"], errors["mae"], errors["relative_mae"])]
    finally:
        M.remove_folder(spark, folder)
    return spark.createDataFrame(result, "train_rows bigint, test_rows bigint, mae double, relative_mae double")


def train_and_evaluate(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """The training job: label, split 80/20 in time order, fit, save at ``model_path``, score the holdout."""
    return train_model(_training_table(spark, tables_dir), model_path or new_work_dir(spark, "model"))


def train_on_synthetic_bars(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Train and evaluate the forest on 10,000 synthetic minute bars per symbol of the bars."""
    symbols = read_bars(spark, tables_dir).select("stock_symbol").distinct()
    return train_model(G.synthetic_training_table(symbols), model_path or new_work_dir(spark, "model"))


def walk_forward(table: DataFrame, **settings) -> DataFrame:
    """Per day of a labelled table, the error of a forest that was fitted on all earlier days.

    Returns day, train_rows, test_rows, mae, relative_mae and naive_mae (of 'next close = this
    close'). The first day has nothing to learn from and is left out. Each day has a distributed
    fit of its own, ``FITS_AT_ONCE`` of them at a time, so that one fit's tasks fill the cores that
    another leaves idle. Then all days are scored in one pass, every row by its own day's forest.
    ``settings`` go to the fits.
    """
    rows = table.filter(F.col("usable")).withColumn("day", F.to_date("timestamp")).persist()
    sizes = rows.groupBy("day").agg(F.count(F.lit(1)).alias("n"))
    days = [r["day"] for r in sizes.orderBy("day").collect()]
    forests = table.sparkSession.createDataFrame([], FOREST_SCHEMA)
    with ThreadPoolExecutor(FITS_AT_ONCE) as pool:
        fits = pool.map(lambda day: _fit(rows.filter(F.col("day") < F.lit(day)), **settings), days[1:])
        for day, fitted in zip(days[1:], fits):
            forests = forests.unionByName(fitted.withColumn("model_version", F.lit(str(day))), allowMissingColumns=True)
    tested = rows.filter(F.col("day").isin(days[1:])).withColumn("model_version", F.col("day").cast("string"))
    scored = M.predict(tested, forests, version_col="model_version")
    naive = F.avg(F.abs(F.col("label") - F.col("close"))).alias("naive_mae")
    errs = scored.groupBy("day").agg(*E.error_columns(), naive).withColumnRenamed("rows", "test_rows")
    before = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)  # one row per day
    learned = sizes.select("day", F.sum("n").over(before).alias("train_rows"))
    return errs.join(learned, "day").select("day", "train_rows", "test_rows", "mae", "relative_mae", "naive_mae")


def walk_forward_evaluation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How stable daily retraining is: each day's error of the forest trained on the days before."""
    return walk_forward(_training_table(spark, tables_dir))
