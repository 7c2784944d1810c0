"""The indicator table that grows day by day equals one computed over the whole history."""

import datetime

import pytest
from pyspark.sql import functions as F

from tests.compare import diff_rows
from tests.conftest import data_dir
from tickwise.operators import bars as B
from tickwise.operators import carried as C
from tickwise.operators import indicators as I
from tickwise.operators import series as S
from tickwise.plans import daily
from tickwise.sources.tables import read_bars


def rows(df, *columns):
    return [tuple(r) for r in df.select(*columns).collect()]


def expected_state(bars):
    """Per symbol, the state from its sorted bars in plain Python."""
    series = {}
    for r in B.clean_bars(bars).select("stock_symbol", "timestamp", "close").collect():
        series.setdefault(r.stock_symbol, []).append((r.timestamp, r.close))
    out = []
    for symbol, found in series.items():
        found.sort()
        out.append((symbol, len(found), found[0][1], found[-1][0], [c for _, c in found[-14:]]))
    return out


@pytest.fixture(scope="module")
def bars(spark):
    return read_bars(spark, data_dir("sf0.001")).where("timestamp < '2026-02-06'").cache()


STATE = ["stock_symbol", "bars", "first_close", "last_timestamp", "last_closes"]


def test_days_added_singly_together_and_again(spark, bars, tmp_path):
    whole = I.add_indicators(B.clean_bars(bars))
    want = rows(whole, *whole.columns)
    day = lambda n: datetime.date(2026, 2, n)
    singly, together = str(tmp_path / "singly"), str(tmp_path / "together")
    for n in (2, 3, 4, 4, 5, 5):  # two days are run again
        daily.add_days(bars, singly, day(n))
    daily.add_days(bars, together, day(2), day(4))
    daily.add_days(bars, together, day(5))
    for store in (singly, together):
        assert diff_rows(rows(daily.stored_indicators(spark, store), *whole.columns), want, rel=1e-12, abs_=1e-12) == []
        assert sorted(rows(daily.stored_state(spark, store), *STATE)) == sorted(expected_state(bars))
    with pytest.raises(ValueError, match="together"):
        daily.add_days(bars, together, day(3))


def test_a_day_reads_no_earlier_bars(spark, bars, tmp_path):
    """The second day's run gets a table in which the first day's bars are gone."""
    store = str(tmp_path / "store")
    daily.add_days(bars, store, datetime.date(2026, 2, 2))
    daily.add_days(bars.where("timestamp >= '2026-02-03'"), store, datetime.date(2026, 2, 3))
    whole = I.add_indicators(B.clean_bars(bars.where("timestamp < '2026-02-04'")))
    assert diff_rows(rows(daily.stored_indicators(spark, store), *whole.columns), rows(whole, *whole.columns), rel=1e-12, abs_=1e-12) == []


def test_series_cut_into_small_buckets(spark, bars):
    """Carried closes reach new bars across the border of a bucket."""
    spec = I.SeriesSpec(layout=S.SeriesLayout(bucket_rows=20))
    clean = B.clean_bars(bars)
    _, state = C.extend_indicators(clean.where("timestamp < '2026-02-03'"), C.no_state(clean), spec)
    found, _ = C.extend_indicators(clean.where("timestamp >= '2026-02-03'"), state, spec)
    whole = I.add_indicators(clean).where("timestamp >= '2026-02-03'")
    assert diff_rows(rows(found, *whole.columns), rows(whole, *whole.columns), rel=1e-12, abs_=1e-12) == []


def test_late_bars_are_refused(spark, bars):
    clean = B.clean_bars(bars)
    _, state = C.extend_indicators(clean, C.no_state(clean))
    with pytest.raises(Exception, match="isn't later"):
        C.extend_indicators(clean.where(F.col("timestamp") < "2026-02-03"), state)[0].collect()
