-- What each series leaves behind: its length, first close, last time and last 14 closes.
WITH clean AS (
  SELECT DISTINCT timestamp, stock_symbol, open, high, low, close, volume, bid_price, ask_price, market_sentiment
  FROM bars WHERE isfinite(close)
)
SELECT stock_symbol, count(*) AS bars, arg_min(close, timestamp) AS first_close, max(timestamp) AS last_timestamp,
       list(close ORDER BY timestamp)[-14:] AS last_closes
FROM clean GROUP BY stock_symbol
