-- Per-symbol delivery and quality counts of the bar feed.
WITH d AS (
  SELECT timestamp, stock_symbol, open, high, low, close, volume, bid_price, ask_price, market_sentiment, count(*) AS copies
  FROM bars GROUP BY ALL
)
SELECT stock_symbol,
       sum(copies)::BIGINT AS delivered,
       (sum(copies) - count(*))::BIGINT AS repeated,
       count(*) FILTER (WHERE NOT coalesce(isfinite(close), false)) AS bad_close,
       count(*) FILTER (WHERE close = 0) AS zero_close,
       count(*) FILTER (WHERE isfinite(high) AND isfinite(low) AND high < low) AS inverted,
       count(*) FILTER (WHERE coalesce(isfinite(close), false)) AS clean,
       min(timestamp) AS first_ts, max(timestamp) AS last_ts
FROM d GROUP BY stock_symbol
