-- Clean bars with returns, volatility, rsi and ma_5.
WITH clean AS (
  SELECT DISTINCT timestamp, stock_symbol, open, high, low, close, volume, bid_price, ask_price, market_sentiment
  FROM bars WHERE isfinite(close)
), s AS (
  SELECT *, row_number() OVER (PARTITION BY stock_symbol ORDER BY timestamp) AS rn,
         count(*) OVER (PARTITION BY stock_symbol) AS n
  FROM clean
), c AS (
  SELECT *, close - CASE WHEN rn = 1 THEN close ELSE lag(close) OVER (PARTITION BY stock_symbol ORDER BY timestamp) END AS change
  FROM s
), g AS (
  SELECT *, greatest(change, 0.0::DOUBLE) AS gain, greatest(-change, 0.0::DOUBLE) AS loss FROM c
), ind AS (
  SELECT *,
    CASE WHEN close = 0 THEN NULL ELSE change / close END AS returns,
    CASE WHEN rn >= 5 THEN avg(close) OVER w5 ELSE first_value(close) OVER wall END AS ma_5,
    CASE WHEN rn >= 5 THEN stddev_samp(close) OVER w5 ELSE 0.0::DOUBLE END AS volatility,
    CASE WHEN rn >= 14 THEN avg(gain) OVER w14 ELSE 0.0::DOUBLE END AS avg_gain,
    CASE WHEN rn >= 14 THEN avg(loss) OVER w14 ELSE 0.0::DOUBLE END AS avg_loss,
    CASE WHEN rn < n THEN lead(close) OVER wall WHEN n > 1 THEN close END AS label,
    CASE WHEN rn = 1 THEN close ELSE lag(close) OVER wall END AS prev_close
  FROM g
  WINDOW wall AS (PARTITION BY stock_symbol ORDER BY timestamp),
         w5 AS (PARTITION BY stock_symbol ORDER BY timestamp ROWS BETWEEN 4 PRECEDING AND CURRENT ROW),
         w14 AS (PARTITION BY stock_symbol ORDER BY timestamp ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)
), r AS (
  SELECT *, 100.0::DOUBLE - 100.0::DOUBLE / (1.0::DOUBLE + avg_gain / (avg_loss + 1e-10)) AS rsi,
         rn <= (n * 4) // 5 AS is_train
  FROM ind
)
SELECT timestamp, stock_symbol, open, high, low, close, volume, bid_price, ask_price, market_sentiment, returns, volatility, rsi, ma_5 FROM r
