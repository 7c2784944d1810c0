"""Intermediate results that survive a lost executor."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tickwise.session import checkpoint_root


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the session's shared checkpoint folder."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()
