"""Reports on the live service, on small inputs made up for the tests and against check SQL."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tickwise.operators import series as S
from tickwise.plans import model_jobs, recovery
from tickwise.sources import topics as TP
from tickwise.streaming import scoring as SC
NOON = datetime(2026, 2, 12, 12)


def test_next_event_is_strictly_later_and_crosses_chunks(spark):
    at = lambda minutes: NOON + timedelta(minutes=minutes)
    rows = spark.createDataFrame([("A", at(0), 1), ("A", at(0.5), 2), ("A", at(90), 3), ("B", at(0), 4), ("A", at(0), 5)], "s string, t timestamp_ntz, n int")
    events = spark.createDataFrame([("A", at(0), 10.0), ("A", at(0.9), 11.0), ("A", at(90), 12.0), ("C", at(1), 13.0)], "s string, t timestamp_ntz, v double")
    found = S.with_next_event(rows, events, "s", "t", "v")
    assert found.columns == ["s", "t", "n", "v"]
    assert {r["n"]: r["v"] for r in found.collect()} == {1: 11.0, 2: 11.0, 3: None, 4: None, 5: 11.0}
    assert {r["v"] for r in S.with_next_event(rows.filter("n = 2"), events.filter("v = 12"), "s", "t", "v").collect()} == {12.0}


def _prediction(offset: int, symbol: str, time: str, price: float) -> tuple:
    value = f'{{"timestamp":"{time}","stock_symbol":"{symbol}","predicted_price":{price},"actual_price":1.0}}'
    return 0, offset, NOON + timedelta(seconds=offset), None, bytearray(value.encode())


def test_current_forecasts_survive_restarts_and_late_messages(spark, tmp_path):
    topic = TP.Topic("files", str(tmp_path / "topic"))

    def run(*messages):
        if messages:
            spark.createDataFrame(list(messages), "msg_partition int, msg_offset long, msg_ts timestamp_ntz, msg_key binary, msg_value binary").coalesce(1).write.mode("append").parquet(topic.path)
        SC.drain(SC.keep_current_forecasts(spark, topic, "newest_forecasts", str(tmp_path / "table"), str(tmp_path / "ck"), available_now=True))
        return {r["stock_symbol"]: r["predicted_price"] for r in spark.table("newest_forecasts").collect()}

    assert run(_prediction(1, "A", "2026-02-12 10:00:00", 5.0), _prediction(2, "A", "2026-02-12 09:00:00", 4.0)) == {"A": 5.0}
    assert run(_prediction(3, "A", "2026-02-12 09:30:00", 3.0), _prediction(4, "B", "2026-02-12T08:00:00", 7.0)) == {"A": 5.0, "B": 7.0}
    assert run(_prediction(5, "A", "2026-02-12 10:00:00", 6.0), _prediction(6, "B", "soon", 8.0)) == {"A": 6.0, "B": 7.0}
    assert run() == {"A": 6.0, "B": 7.0}
    spark.sql("DROP TABLE newest_forecasts")


def test_live_bars_continue_the_history(spark):
    tables = data_dir("odd")
    bars = recovery.bars_from_ticks(spark, tables).select("stock_symbol", "timestamp", "close")
    found = recovery.forecast_live_bars(spark, tables)
    assert found.columns == ["stock_symbol", "timestamp", "close", "forecast"]
    assert found.select(*bars.columns).exceptAll(bars).count() == 0 and found.count() == bars.count()
    assert found.filter(F.col("forecast").isNotNull()).count() > 0


def test_walk_forward_learns_from_earlier_days_only(spark):
    rows = [("A", NOON + timedelta(days=d, minutes=m), *[float(m)] * 11, 10.0 * d, 10.0 * d, False, True) for d in range(3) for m in range(20)]
    kinds = ", ".join(f"{c} double" for c in [*model_jobs.FEATURES, "close", "label"])
    table = spark.createDataFrame(rows, f"stock_symbol string, timestamp timestamp_ntz, {kinds}, is_train boolean, usable boolean")
    found = sorted(map(tuple, model_jobs.walk_forward(table, trees=2, depth=2).drop("day", "relative_mae").collect()))
    assert [r[:2] for r in found] == [(20, 20), (40, 20)] and [r[3] for r in found] == [0.0, 0.0]
    assert found[0][2] == 10.0 and 10.0 <= found[1][2] <= 20.0
