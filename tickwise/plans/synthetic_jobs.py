"""Jobs that build synthetic minute bars for every symbol of the bar table."""

from pyspark.sql import DataFrame, SparkSession

from tickwise.operators import synthetic as G
from tickwise.sources.tables import read_bars

STEPS = 10000
START = "2025-01-01 00:00:00"
SEED = 42


def _symbols(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_bars(spark, tables_dir).select("stock_symbol").distinct()


def time_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """10,000 minute steps from 2025-01-01 for every symbol of the bars."""
    return G.time_grid(_symbols(spark, tables_dir), STEPS, START)


def gbm_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A seeded geometric Brownian close path from 100 for every symbol."""
    grid = G.time_grid(_symbols(spark, tables_dir), STEPS, START)
    return G.gbm_prices(grid, STEPS, seed=SEED).select("stock_symbol", "step", "timestamp", "close")


def derive_ohlc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open, high and low of each synthetic bar."""
    prices = G.gbm_prices(G.time_grid(_symbols(spark, tables_dir), STEPS, START), STEPS, seed=SEED)
    return G.derive_ohlc(prices, STEPS, SEED).select("stock_symbol", "step", "open", "high", "low", "close")


def derive_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bid and ask quotes around each synthetic close."""
    prices = G.gbm_prices(G.time_grid(_symbols(spark, tables_dir), STEPS, START), STEPS, seed=SEED)
    return G.derive_quotes(prices, SEED).select("stock_symbol", "step", "close", "bid_price", "ask_price")


def derive_volume_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole-number volume and a sentiment score for each synthetic bar."""
    grid = G.time_grid(_symbols(spark, tables_dir), STEPS, START)
    return G.derive_volume_sentiment(grid, SEED).select("stock_symbol", "step", "volume", "market_sentiment")


def synthetic_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The full 14-column synthetic bar table with indicators."""
    return G.synthetic_bars(_symbols(spark, tables_dir), STEPS, START, seed=SEED)


def synthetic_training_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Synthetic bars with next-close label and first-8000-steps training flag."""
    return G.synthetic_training_table(_symbols(spark, tables_dir), STEPS, START, seed=SEED)
