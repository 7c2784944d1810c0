-- Clean bars, and a flat bar for every minute that a series leaves out.
WITH clean AS (
  SELECT DISTINCT timestamp, stock_symbol, open, high, low, close, volume, bid_price, ask_price, market_sentiment
  FROM bars WHERE isfinite(close)
), s AS (
  SELECT *, lead(timestamp) OVER (PARTITION BY stock_symbol ORDER BY timestamp) AS next FROM clean
), added AS (
  SELECT s.* REPLACE (timestamp + to_minutes(m.m) AS timestamp)
  FROM s, LATERAL (SELECT unnest(range(1, 1 + greatest(0, CAST(ceil(epoch(next - timestamp) / 60) AS BIGINT) - 1))) AS m) m
  WHERE next IS NOT NULL
)
SELECT timestamp, stock_symbol, open, high, low, close, volume, bid_price, ask_price, market_sentiment, false AS filled FROM clean
UNION ALL
SELECT timestamp, stock_symbol, close, close, close, close, 0.0::DOUBLE, bid_price, ask_price, market_sentiment, true FROM added
