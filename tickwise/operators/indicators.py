"""Per-symbol technical indicators over ordered bar series.

Every function takes clean bars (see :func:`tickwise.operators.bars.clean_bars`) and
returns one row per bar with its columns plus the indicator columns. A series is the
rows of one exact symbol in time order; positions count bars, not minutes, and no
indicator looks at a later row.

The formulas are the forecaster's own and are kept as they are:

- returns divide the change by the *current* close (null when that close is 0);
- the first ``n - 1`` bars take the series' first close as moving average and 0 as
  volatility (a sample standard deviation of closes, not of returns);
- RSI uses plain trailing means of gains and losses (no Wilder smoothing), 0 during the
  warm-up, and ``100 - 100 / (1 + gain / (loss + 1e-10))``, so flat windows give 0.

All indicators of a bar come from one framed layout (see :mod:`tickwise.operators.series`):
one exchange, one sort, and two window passes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.functions.numeric import floor_fraction
from tickwise.operators import series as S
from tickwise.schemas import CLOSE, SYMBOL, TIME

RSI_EPSILON = 1e-10


class SeriesSpec:
    """Column names and window sizes of a bar series."""

    def __init__(self, symbol: str = SYMBOL, order: str | list[str] = TIME, price: str = CLOSE,
                 ma_window: int = 5, vol_window: int = 5, rsi_period: int = 14,
                 layout: S.SeriesLayout = S.DEFAULT_LAYOUT, distinct: bool = False):
        self.symbol = symbol
        self.order = [order] if isinstance(order, str) else list(order)
        self.price = price
        self.ma_window = ma_window
        self.vol_window = vol_window
        self.rsi_period = rsi_period
        self.layout = layout
        # True when the input may still hold repeated deliveries: rows identical in every
        # column are then kept once while the series are numbered, with no extra shuffle.
        self.distinct = distinct

    @property
    def lookback(self) -> int:
        return max(self.ma_window - 1, self.vol_window - 1, self.rsi_period, 1)


DEFAULT_SPEC = SeriesSpec()


def frame(bars: DataFrame, spec: SeriesSpec = DEFAULT_SPEC, lookahead: int = 1) -> DataFrame:
    """Number and frame the bar series for the indicator windows."""
    return S.frame_series(bars, spec.symbol, spec.order, spec.lookback, lookahead, spec.layout, spec.distinct)


def with_changes(framed: DataFrame, spec: SeriesSpec = DEFAULT_SPEC) -> DataFrame:
    """prev_close, change, gain and loss on a framed series."""
    w = S.window(spec.symbol)
    price = F.col(spec.price)
    prev = F.when(F.col(S.RN) == 1, price).otherwise(F.lag(price, 1).over(w))
    change = F.col("prev_close")
    return (
        framed.withColumn("prev_close", prev)
        .withColumn("change", price - change)
        .withColumn("gain", F.greatest(F.col("change"), F.lit(0.0)))
        .withColumn("loss", F.greatest(-F.col("change"), F.lit(0.0)))
    )


def with_indicators(changed: DataFrame, spec: SeriesSpec = DEFAULT_SPEC) -> DataFrame:
    """returns, ma_5, volatility, avg_gain, avg_loss and rsi on a framed series with changes."""
    w = S.window(spec.symbol)
    rn = F.col(S.RN)
    price = F.col(spec.price)
    ma_n, vol_n, p = spec.ma_window, spec.vol_window, spec.rsi_period
    first_close = F.first(price).over(w.rowsBetween(-(ma_n - 1), 0))
    ma = F.when(rn >= ma_n, F.avg(price).over(w.rowsBetween(-(ma_n - 1), 0))).otherwise(first_close)
    vol = F.when(rn >= vol_n, F.stddev_samp(price).over(w.rowsBetween(-(vol_n - 1), 0))).otherwise(F.lit(0.0))
    avg_gain = F.when(rn >= p, F.avg("gain").over(w.rowsBetween(-(p - 1), 0))).otherwise(F.lit(0.0))
    avg_loss = F.when(rn >= p, F.avg("loss").over(w.rowsBetween(-(p - 1), 0))).otherwise(F.lit(0.0))
    return (
        changed.withColumn("returns", F.try_divide(F.col("change"), price))
        .withColumn("ma_5", ma)
        .withColumn("volatility", vol)
        .withColumn("avg_gain", avg_gain)
        .withColumn("avg_loss", avg_loss)
        .withColumn(
            "rsi",
            F.lit(100.0) - F.lit(100.0) / (F.lit(1.0) + F.col("avg_gain") / (F.col("avg_loss") + F.lit(RSI_EPSILON))),
        )
    )


def with_label_and_split(framed: DataFrame, spec: SeriesSpec = DEFAULT_SPEC, fraction: float = 0.8) -> DataFrame:
    """label (next close; the last bar its own close; null for one-bar series) and is_train."""
    w = S.window(spec.symbol)
    rn, n, price = F.col(S.RN), F.col(S.N), F.col(spec.price)
    label = F.when(rn < n, F.lead(price, 1).over(w)).when(n > 1, price)
    return framed.withColumn("label", label).withColumn("is_train", rn <= floor_fraction(n, fraction))


def _run(bars: DataFrame, spec: SeriesSpec, columns: list[str], lookahead: int = 0) -> DataFrame:
    framed = with_indicators(with_changes(frame(bars, spec, lookahead), spec), spec)
    keep = list(bars.columns) + [c for c in columns if c not in bars.columns]
    return S.unframe(framed.select(*keep, *S.HELPERS))


def previous_close(bars: DataFrame, spec: SeriesSpec = DEFAULT_SPEC) -> DataFrame:
    """Adds prev_close: the close of the previous bar of the symbol; the first bar its own close."""
    return _run(bars, spec, ["prev_close"])


def price_change(bars: DataFrame, spec: SeriesSpec = DEFAULT_SPEC) -> DataFrame:
    """Adds change = close - prev_close (0 on the first bar)."""
    return _run(bars, spec, ["change"])


def gain_loss(bars: DataFrame, spec: SeriesSpec = DEFAULT_SPEC) -> DataFrame:
    """Adds change, gain = max(change, 0) and loss = max(-change, 0)."""
    return _run(bars, spec, ["change", "gain", "loss"])


def returns(bars: DataFrame, spec: SeriesSpec = DEFAULT_SPEC) -> DataFrame:
    """Adds returns = change / current close; null for a zero close."""
    return _run(bars, spec, ["returns"])


def moving_average(bars: DataFrame, spec: SeriesSpec = DEFAULT_SPEC) -> DataFrame:
    """Adds ma_5: trailing mean of ``spec.ma_window`` closes; earlier bars take the first close."""
    return _run(bars, spec, ["ma_5"])


def volatility(bars: DataFrame, spec: SeriesSpec = DEFAULT_SPEC) -> DataFrame:
    """Adds volatility: trailing sample standard deviation of ``spec.vol_window`` closes; 0 before."""
    return _run(bars, spec, ["volatility"])


def average_gain_loss(bars: DataFrame, spec: SeriesSpec = DEFAULT_SPEC) -> DataFrame:
    """Adds avg_gain and avg_loss: plain trailing means over ``spec.rsi_period`` bars; 0 before."""
    return _run(bars, spec, ["avg_gain", "avg_loss"])


def rsi(bars: DataFrame, spec: SeriesSpec = DEFAULT_SPEC) -> DataFrame:
    """Adds rsi in [0, 100): 0 during warm-up and on windows without gains."""
    return _run(bars, spec, ["rsi"])


def add_indicators(bars: DataFrame, spec: SeriesSpec = DEFAULT_SPEC) -> DataFrame:
    """Adds returns, volatility, rsi and ma_5 to every bar in one pass over the series."""
    return _run(bars, spec, ["returns", "volatility", "rsi", "ma_5"])


def compound_prices(bars: DataFrame, spec: SeriesSpec = DEFAULT_SPEC, start: float = 100.0,
                    log_return: str | None = None) -> DataFrame:
    """Rebuild a price path by a running product from ``start``.

    With ``log_return`` naming a column, that column is compounded; otherwise the log
    return ln(close / previous close) is derived (null when either close is 0 or below)
    and added as ``log_return``. price_index = start * exp(r_2 + ... + r_n); a null adds
    nothing and row 1 is exactly ``start``.

    Steps are summed inside time chunks, and a table of keys x chunks carries the sums and the
    last price over to the next chunk, so the bars are shuffled once and no task sums a whole series.
    """
    key = spec.symbol
    order = F.struct(*spec.order) if len(spec.order) > 1 else F.col(spec.order[0])
    w, chunks_of_key = Window.partitionBy(key, S.CHUNK).orderBy(*spec.order), Window.partitionBy(key).orderBy(S.CHUNK)
    upto = (Window.unboundedPreceding, 0)
    given = F.col(log_return or spec.price)

    def step(now, before, at):
        """The log return of a row that is the ``at``-th of its window; null for the first."""
        return F.when(at > 1, now) if log_return else F.when((now > 0) & (before > 0), F.log(now / before))

    local = S.by_chunk(bars, key, spec.order[0], spec.layout, spec.distinct).withColumn("_at", F.row_number().over(w))
    local = local.withColumn("_step", step(given, F.lag(given).over(w), F.col("_at")))
    chunks = local.groupBy(key, S.CHUNK).agg(
        F.coalesce(F.sum("_step"), F.lit(0.0)).alias("_total"), F.min_by(given, order).alias("_first"), F.max_by(given, order).alias("_last"))
    entry = step(F.col("_first"), F.lag("_last").over(chunks_of_key), F.row_number().over(chunks_of_key))
    chunks = chunks.withColumn("_entry", entry).withColumn("_gain", F.col("_total") + F.coalesce("_entry", F.lit(0.0)))
    before = F.sum("_gain").over(chunks_of_key.rowsBetween(*upto)) - F.col("_total")
    summed = local.withColumn("_sum", F.coalesce(F.sum("_step").over(w.rowsBetween(*upto)), F.lit(0.0)))
    joined = S.join_on_key(summed, chunks.select(key, S.CHUNK, "_entry", before.alias("_before")), key, S.CHUNK)
    if not log_return:
        joined = joined.withColumn("log_return", F.when(F.col("_at") == 1, F.col("_entry")).otherwise(F.col("_step")))
    index = F.lit(float(start)) * F.exp(F.col("_before") + F.col("_sum"))
    return joined.withColumn("price_index", index).select(*bars.columns, *([] if log_return else ["log_return"]), "price_index")


__all__ = [
    "SeriesSpec", "frame", "with_changes", "with_indicators", "with_label_and_split",
    "previous_close", "price_change", "gain_loss", "returns", "moving_average", "volatility",
    "average_gain_loss", "rsi", "add_indicators", "compound_prices", "Window",
]
