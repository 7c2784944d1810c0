"""Labelled training tables: next-close labels, time-ordered splits and feature vectors."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.functions.numeric import all_finite
from tickwise.operators import indicators as I
from tickwise.operators import series as S
from tickwise.schemas import FEATURES


def next_close_label(bars: DataFrame, spec: I.SeriesSpec = I.DEFAULT_SPEC) -> DataFrame:
    """Adds label: the next bar's close of the symbol.

    The last bar of a series keeps its own close (a forward fill); a one-bar series
    gets a null label. Labels are attached before any split, so the last training bar's
    label is the first test bar's close.
    """
    framed = I.frame(bars, spec, lookahead=1)
    out = I.with_label_and_split(framed, spec)
    return S.unframe(out.select(*bars.columns, "label", *S.HELPERS))


def chronological_split(bars: DataFrame, spec: I.SeriesSpec = I.DEFAULT_SPEC, fraction: float = 0.8) -> DataFrame:
    """Adds is_train: true for the first floor(fraction * n) bars of each series, never random."""
    framed = I.frame(bars, spec, lookahead=0)
    out = I.with_label_and_split(framed, spec, fraction)
    return S.unframe(out.select(*bars.columns, "is_train", *S.HELPERS))


def usable(features: list[str] = FEATURES, label: str = "label"):
    """True when the label is present and every feature is a finite number."""
    return F.col(label).isNotNull() & all_finite(features)


def labelled_training_table(bars: DataFrame, spec: I.SeriesSpec = I.DEFAULT_SPEC, fraction: float = 0.8) -> DataFrame:
    """Indicators, the 11 features, next-close label, train flag and a usable flag per clean bar.

    One framed pass computes indicators (which only look back), the label (one row
    ahead) and the split on the whole clean series; rows are set aside only afterwards.
    """
    framed = I.frame(bars, spec, lookahead=1)
    out = I.with_label_and_split(I.with_indicators(I.with_changes(framed, spec), spec), spec, fraction)
    out = out.withColumn("usable", usable())
    cols = [spec.symbol, *spec.order, *FEATURES, spec.price, "label", "is_train", "usable"]
    return S.unframe(out.select(*cols, *S.HELPERS))


def fill_gaps(bars: DataFrame, spec: I.SeriesSpec = I.DEFAULT_SPEC) -> DataFrame:
    """One bar per minute: clean bars with ``filled`` false, and added ones with ``filled`` true.

    Between two bars of a series that are more than a minute apart, each missing minute gets a bar
    with the earlier close as all four prices, no volume, and the earlier quotes and sentiment.
    Nothing is added before a series or after it.
    """
    time, price = spec.order[0], F.col(spec.price)
    framed = I.frame(bars, spec, lookahead=1)
    pause = (F.lead(time).over(S.window(spec.symbol)) - F.col(time)).cast("interval second").cast("decimal(18, 6)")
    missing = F.coalesce(F.greatest(F.ceil(pause / 60) - 1, F.lit(0)), F.lit(0)).cast("int")
    kept = S.unframe(framed.withColumn("_missing", missing).select(*bars.columns, "_missing", *S.HELPERS))
    rows = kept.withColumn("_minute", F.explode(F.sequence(F.lit(0), "_missing"))).withColumn("filled", F.col("_minute") > 0)
    added = {c: F.when(F.col("filled"), price).otherwise(F.col(c)) for c in ("open", "high", "low")}
    added["volume"] = F.when(F.col("filled"), F.lit(0.0)).otherwise(F.col("volume"))
    added[time] = F.col(time) + F.make_dt_interval(mins=F.col("_minute"))
    return rows.withColumns(added).select(*bars.columns, "filled")


def assemble_features(df: DataFrame, features: list[str] = FEATURES, keep: list[str] | None = None,
                      as_vector: bool = False) -> DataFrame:
    """Rows whose features are all finite, with them packed in model order into ``features``.

    The list order is the forest's feature_index order. ``as_vector`` gives an MLlib
    vector instead of an array<double>.
    """
    keep = keep if keep is not None else [c for c in df.columns if c not in features]
    packed = F.array(*[F.col(c).cast("double") for c in features])
    out = df.filter(all_finite(features)).select(*keep, packed.alias("features"))
    if as_vector:
        out = out.withColumn("features", array_to_vector("features"))
    return out
