"""Indicators of new bars from what earlier bars left behind, without reading those again.

A series leaves one row: how many bars it has, its first close, the time of its last bar, and
its last closes, as many as the indicators look back. Bars that follow in time are numbered on from
there, and the last closes stand before them in the indicator windows, so every indicator comes out
as it would over the whole series.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.operators import indicators as I
from tickwise.operators import series as S

STATE_FIELDS = "bars BIGINT, first_close DOUBLE, last_timestamp TIMESTAMP_NTZ, last_closes ARRAY<DOUBLE>"


def _last(closes: Column, spec: I.SeriesSpec) -> Column:
    return F.slice(closes, F.greatest(F.size(closes) - spec.lookback + 1, F.lit(1)), spec.lookback)


def _advanced(state: DataFrame, numbered: DataFrame, spec: I.SeriesSpec) -> DataFrame:
    """The state after the numbered bars; series without new bars keep theirs."""
    key, time, price = spec.symbol, spec.order[0], F.col(spec.price)
    # The count and the first bar come from all rows, the closes from the few last ones.
    at_end = F.when(F.col(S.RN) > F.col(S.N) - spec.lookback, F.struct(S.RN, price.alias("close")))
    new = numbered.groupBy(key).agg(
        F.max(S.N).alias("_bars"), F.min_by(price, S.RN).alias("_first"), F.max(time).alias("_time"), F.array_sort(F.collect_list(at_end)).alias("_closes"))
    closes = F.concat(F.coalesce("last_closes", F.array().cast("array<double>")), F.coalesce("_closes.close", F.array().cast("array<double>")))
    return state.join(new, key, "full").select(
        key, F.coalesce("_bars", "bars").alias("bars"), F.coalesce("first_close", "_first").alias("first_close"),
        F.coalesce("_time", "last_timestamp").alias("last_timestamp"), _last(closes, spec).alias("last_closes"))


def no_state(bars: DataFrame, spec: I.SeriesSpec = I.DEFAULT_SPEC) -> DataFrame:
    """The state before any bar: no rows."""
    kind = bars.schema[spec.symbol].dataType.simpleString()
    return bars.sparkSession.createDataFrame([], f"{spec.symbol} {kind}, {STATE_FIELDS}")


def extend_indicators(bars: DataFrame, state: DataFrame, spec: I.SeriesSpec = I.DEFAULT_SPEC) -> tuple[DataFrame, DataFrame]:
    """New bars with returns, volatility, rsi and ma_5, and the state after them.

    ``bars`` are clean and later than all bars behind ``state``, which has a row for each series
    so far: its key, bars, first_close, last_timestamp and last_closes (oldest first). A bar that
    isn't later than its series' last one raises.
    """
    key, time = spec.symbol, spec.order[0]
    late = F.when(F.col(time) <= F.col("last_timestamp"), F.raise_error(F.concat(F.lit("a bar isn't later than the stored ones of "), F.col(key))))
    numbered = S.number_series(bars, key, spec.order, spec.layout, spec.distinct, state)
    first = numbered.groupBy(key).agg(F.min(time).alias(time)).join(state, key)  # one row per series
    carried = first.select(key, time, F.coalesce(late.cast("long"), F.col("bars")).alias("bars"), "last_closes")
    carried = carried.select(key, F.col("bars"), F.size("last_closes").alias("_size"), F.posexplode("last_closes").alias("_at", spec.price))
    carried = carried.select(key, spec.price, (F.col("bars") - F.col("_size") + F.col("_at") + 1).alias(S.RN), (F.col("bars") + 1).alias(S.N), F.lit(True).alias("_carried"))
    both = numbered.withColumn("_carried", F.lit(False)).unionByName(carried, allowMissingColumns=True)
    framed = S.frame_numbered(both, key, spec.lookback, 0, spec.layout)
    found = I.with_indicators(I.with_changes(framed, spec), spec)
    rows = S.unframe(found.select(*bars.columns, "returns", "volatility", "rsi", "ma_5", "_carried", *S.HELPERS))
    return rows.where("not _carried").drop("_carried"), _advanced(state, numbered, spec)
