"""The daily update: a stored indicator table that grows by the new days' bars alone."""

from __future__ import annotations

import datetime
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.operators import bars as B
from tickwise.operators import carried as C
from tickwise.operators import indicators as I
from tickwise.schemas import BAR_SCHEMA, SYMBOL
from tickwise.session import new_work_dir
from tickwise.sources.tables import read_bars

DISTINCT = I.SeriesSpec(distinct=True)
STATE_SCHEMA = f"{SYMBOL} STRING, {C.STATE_FIELDS}, first_day DATE, day DATE"
INDICATOR_SCHEMA = ", ".join([f"{f.name} {f.dataType.simpleString()}" for f in BAR_SCHEMA.fields] + [f"{c} DOUBLE" for c in ("returns", "volatility", "rsi", "ma_5")] + ["day DATE"])


def _states(spark: SparkSession, store: str) -> DataFrame | None:
    """All stored states (``first_day`` and ``day`` are the days of the run that left them)."""
    path = os.path.join(store, "state")
    location = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    if not location.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(location):
        return None
    return spark.read.schema(STATE_SCHEMA).parquet(path)


def add_days(bars: DataFrame, store: str, first: datetime.date, last: datetime.date | None = None) -> None:
    """Add the indicators of the bars from day ``first`` to day ``last`` to the tables under ``store``.

    ``store/indicators`` has a folder for each day, and ``store/state`` the state of every series after
    each run. Only bars of these days are read. Days must come in order. Running them again replaces
    what they left, so nothing is added twice; days that were added together are run again together.
    After a change to an earlier day, run the later ones again too.
    """
    spark, last = bars.sparkSession, last or first
    states, before = _states(spark, store), None
    if states is not None:
        runs = states.select("first_day", "day").distinct().orderBy("day").collect()  # one row per run
        for run in runs:
            if run.day >= first and run.first_day <= last and (run.first_day, run.day) != (first, last):
                raise ValueError(f"{run.first_day} to {run.day} were added in one run; run them again together")
            before = run.day if run.day < first else before
    new = bars.where((F.col("timestamp") >= F.lit(first).cast("timestamp_ntz")) & (F.col("timestamp") < F.lit(last + datetime.timedelta(1)).cast("timestamp_ntz")))
    state = states.where(F.col("day") == F.lit(before)).drop("first_day", "day") if before else C.no_state(new)
    rows, after = C.extend_indicators(B.usable_bars(new), state, DISTINCT)
    put = lambda df: df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day")
    put(rows.withColumn("day", F.to_date("timestamp"))).parquet(os.path.join(store, "indicators"))
    # The state comes last: a run that breaks off before it is simply done again.
    put(after.withColumns({"first_day": F.lit(first), "day": F.lit(last)}).coalesce(1)).parquet(os.path.join(store, "state"))


def stored_indicators(spark: SparkSession, store: str) -> DataFrame:
    """The stored indicator table, all days."""
    return spark.read.schema(INDICATOR_SCHEMA).parquet(os.path.join(store, "indicators")).drop("day")


def stored_state(spark: SparkSession, store: str) -> DataFrame:
    """The state of every series after the last day."""
    states = _states(spark, store)
    latest = states.agg(F.max("day")).first()[0]
    return states.where(F.col("day") == F.lit(latest)).drop("first_day", "day")


def extend_indicators_daily(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Add the bars to the stored indicator table day by day, and return the state after the last day."""
    bars, store = read_bars(spark, tables_dir), store or new_work_dir(spark, "daily-indicators")
    for (day,) in bars.select(F.to_date("timestamp").alias("day")).distinct().orderBy("day").collect():
        add_days(bars, store, day)
    return stored_state(spark, store)
