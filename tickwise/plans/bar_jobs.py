"""Jobs over the bar table: cleaning, quality, indicators, labels and splits."""

from pyspark.sql import DataFrame, SparkSession

from tickwise.operators import bars as B
from tickwise.operators import dataset as D
from tickwise.operators import indicators as I
from tickwise.schemas import BAR_COLUMNS, FEATURES
from tickwise.sources.tables import read_bars

KEY = ["stock_symbol", "timestamp"]


# Series jobs read bars with a finite close and drop repeated deliveries while numbering
# each symbol's series, in the same shuffle (see SeriesSpec.distinct).
SPEC = I.SeriesSpec(distinct=True)


def _usable(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.usable_bars(read_bars(spark, tables_dir))


def clean_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct bars with a finite close."""
    return B.clean_bars(read_bars(spark, tables_dir)).select(*BAR_COLUMNS)


def bar_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-symbol delivery and quality counts of the bar feed."""
    return B.bar_quality_report(read_bars(spark, tables_dir))


def previous_close(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.previous_close(_usable(spark, tables_dir), SPEC).select(*KEY, "close", "prev_close")


def price_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.price_change(_usable(spark, tables_dir), SPEC).select(*KEY, "close", "change")


def returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.returns(_usable(spark, tables_dir), SPEC).select(*KEY, "close", "returns")


def moving_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.moving_average(_usable(spark, tables_dir), SPEC).select(*KEY, "close", "ma_5")


def volatility(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.volatility(_usable(spark, tables_dir), SPEC).select(*KEY, "close", "volatility")


def gain_loss(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.gain_loss(_usable(spark, tables_dir), SPEC).select(*KEY, "change", "gain", "loss")


def average_gain_loss(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.average_gain_loss(_usable(spark, tables_dir), SPEC).select(*KEY, "avg_gain", "avg_loss")


def rsi(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.rsi(_usable(spark, tables_dir), SPEC).select(*KEY, "rsi")


def add_indicators(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every clean bar with returns, volatility, rsi and ma_5."""
    return I.add_indicators(_usable(spark, tables_dir), SPEC).select(*BAR_COLUMNS, "returns", "volatility", "rsi", "ma_5")


def compound_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A rebased price index per symbol from the bars' log returns."""
    return I.compound_prices(_usable(spark, tables_dir), SPEC).select(*KEY, "log_return", "price_index")


def next_close_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.next_close_label(_usable(spark, tables_dir), SPEC).select(*KEY, "close", "label")


def chronological_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.chronological_split(_usable(spark, tables_dir), SPEC).select(*KEY, "is_train")


def fill_bar_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every series with one bar per minute, as the indicators count bars and not minutes."""
    return D.fill_gaps(_usable(spark, tables_dir), SPEC).select(*BAR_COLUMNS, "filled")


def labelled_training_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Features, label, split and usable flag for every clean bar."""
    return D.labelled_training_table(_usable(spark, tables_dir), SPEC).select(
        *KEY, *FEATURES, "close", "label", "is_train", "usable")


def assemble_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 11 model features of each clean bar with all of them finite, as one array."""
    ind = I.add_indicators(_usable(spark, tables_dir), SPEC)
    return D.assemble_features(ind, keep=KEY)
