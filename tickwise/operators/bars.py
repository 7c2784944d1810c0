"""Bar feed cleaning and quality checks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.functions.numeric import is_finite
from tickwise.schemas import BAR_COLUMNS, SYMBOL, TIME


def clean_bars(bars: DataFrame, price: str = "close") -> DataFrame:
    """Usable bars: a finite close, and repeated deliveries of a bar counted once.

    Rows identical in every column are one bar (null equals null, NaN equals NaN).
    Everything else is kept as delivered: zero or negative closes, nulls and NaN in
    other columns, inverted ranges, gaps and late rows. Deduplication hashes on all
    columns, so a hot symbol is spread over every task.
    """
    return bars.filter(is_finite(F.col(price))).dropDuplicates()


def usable_bars(bars: DataFrame, price: str = "close") -> DataFrame:
    """Bars with a finite close, repeated deliveries not yet removed.

    Series jobs take these with ``SeriesSpec(distinct=True)``, which removes repeats
    inside the partitioning that numbers the series; the result equals using
    :func:`clean_bars` and saves one full shuffle.
    """
    return bars.filter(is_finite(F.col(price)))


def bar_quality_report(bars: DataFrame, symbol: str = SYMBOL, time: str = TIME) -> DataFrame:
    """Per symbol: delivered rows, repeated deliveries, unusable and zero closes, inverted ranges.

    First groups identical rows (all columns) to count copies, then aggregates per
    symbol with a map-side partial aggregate, so a hot symbol does not gather in one task.
    """
    cols = [c for c in bars.columns]
    distinct = bars.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    close, high, low = F.col("close"), F.col("high"), F.col("low")
    bad = ~is_finite(close)
    inverted = is_finite(high) & is_finite(low) & (high < low)
    return distinct.groupBy(symbol).agg(
        F.sum("_copies").cast("long").alias("delivered"),
        (F.sum("_copies") - F.count(F.lit(1))).cast("long").alias("repeated"),
        F.count(F.when(bad, 1)).cast("long").alias("bad_close"),
        F.count(F.when(close == 0, 1)).cast("long").alias("zero_close"),
        F.count(F.when(inverted, 1)).cast("long").alias("inverted"),
        F.count(F.when(~bad, 1)).cast("long").alias("clean"),
        F.min(time).alias("first_ts"),
        F.max(time).alias("last_ts"),
    )


def read_bars(spark, path: str) -> DataFrame:
    """Read a bar table and give it the declared bar schema (column order and types)."""
    df = spark.read.parquet(path)
    from tickwise.schemas import BAR_SCHEMA
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in BAR_SCHEMA.fields])


__all__ = ["clean_bars", "bar_quality_report", "read_bars", "BAR_COLUMNS"]
