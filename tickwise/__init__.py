"""tickwise: per-symbol market time series, next-close forecasting and tick-stream scoring on Spark.

The library is a set of DataFrame -> DataFrame functions. Batch tables and
Structured Streaming frames go through the same decoding and scoring code.
"""

__version__ = "0.1.0"
