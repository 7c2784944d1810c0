-- Open, high and low of synthetic bars.
WITH sym AS (SELECT DISTINCT stock_symbol FROM bars),
grid AS (
  SELECT stock_symbol, t.step::BIGINT AS step, TIMESTAMP '2025-01-01 00:00:00' + t.step * INTERVAL 1 MINUTE AS timestamp
  FROM sym CROSS JOIN range(0, 10000) AS t(step)
), u AS (
  SELECT *,
    (('0x' || substr(md5(concat_ws('|', '42', 'z1', stock_symbol, step)), 1, 13))::BIGINT + 0.5::DOUBLE) / 4503599627370496::DOUBLE AS u_z1,
    (('0x' || substr(md5(concat_ws('|', '42', 'z2', stock_symbol, step)), 1, 13))::BIGINT + 0.5::DOUBLE) / 4503599627370496::DOUBLE AS u_z2,
    (('0x' || substr(md5(concat_ws('|', '42', 'open', stock_symbol, step)), 1, 13))::BIGINT + 0.5::DOUBLE) / 4503599627370496::DOUBLE AS u_open,
    (('0x' || substr(md5(concat_ws('|', '42', 'high', stock_symbol, step)), 1, 13))::BIGINT + 0.5::DOUBLE) / 4503599627370496::DOUBLE AS u_high,
    (('0x' || substr(md5(concat_ws('|', '42', 'low', stock_symbol, step)), 1, 13))::BIGINT + 0.5::DOUBLE) / 4503599627370496::DOUBLE AS u_low,
    (('0x' || substr(md5(concat_ws('|', '42', 'bid', stock_symbol, step)), 1, 13))::BIGINT + 0.5::DOUBLE) / 4503599627370496::DOUBLE AS u_bid,
    (('0x' || substr(md5(concat_ws('|', '42', 'ask', stock_symbol, step)), 1, 13))::BIGINT + 0.5::DOUBLE) / 4503599627370496::DOUBLE AS u_ask,
    (('0x' || substr(md5(concat_ws('|', '42', 'volume', stock_symbol, step)), 1, 13))::BIGINT + 0.5::DOUBLE) / 4503599627370496::DOUBLE AS u_volume,
    (('0x' || substr(md5(concat_ws('|', '42', 'sentiment', stock_symbol, step)), 1, 13))::BIGINT + 0.5::DOUBLE) / 4503599627370496::DOUBLE AS u_sentiment
  FROM grid
), p AS (
  SELECT *, 100.0::DOUBLE * exp(coalesce(sum(CASE WHEN step > 0 THEN
      (0.0001::DOUBLE - 0.5::DOUBLE * 0.01::DOUBLE * 0.01::DOUBLE) + 0.01::DOUBLE * sqrt(-2.0::DOUBLE * ln(u_z1)) * cos(2.0::DOUBLE * pi() * u_z2) END)
      OVER (PARTITION BY stock_symbol ORDER BY step ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0.0::DOUBLE)) AS close
  FROM u
), o AS (
  SELECT *, CASE WHEN step = 0 THEN close ELSE lag(close) OVER (PARTITION BY stock_symbol ORDER BY step) * (0.99::DOUBLE + 0.02::DOUBLE * u_open) END AS open
  FROM p
), b AS (
  SELECT *, greatest(open, close) * (1.0::DOUBLE + 0.02::DOUBLE * u_high) AS high,
            least(open, close) * (0.98::DOUBLE + 0.02::DOUBLE * u_low) AS low,
            close * (0.98::DOUBLE + 0.01::DOUBLE * u_bid) AS bid_price,
            close * (1.01::DOUBLE + 0.01::DOUBLE * u_ask) AS ask_price,
            (1000 + floor(19000.0::DOUBLE * u_volume))::DOUBLE AS volume,
            2.0::DOUBLE * u_sentiment - 1.0::DOUBLE AS market_sentiment,
            step + 1 AS rn, 10000 AS n
  FROM o
), c AS (
  SELECT *, close - CASE WHEN rn = 1 THEN close ELSE lag(close) OVER (PARTITION BY stock_symbol ORDER BY step) END AS change FROM b
), g AS (
  SELECT *, greatest(change, 0.0::DOUBLE) AS gain, greatest(-change, 0.0::DOUBLE) AS loss FROM c
), ind AS (
  SELECT *,
    CASE WHEN close = 0 THEN NULL ELSE change / close END AS returns,
    CASE WHEN rn >= 5 THEN avg(close) OVER w5 ELSE first_value(close) OVER wall END AS ma_5,
    CASE WHEN rn >= 5 THEN stddev_samp(close) OVER w5 ELSE 0.0::DOUBLE END AS volatility,
    CASE WHEN rn >= 14 THEN avg(gain) OVER w14 ELSE 0.0::DOUBLE END AS avg_gain,
    CASE WHEN rn >= 14 THEN avg(loss) OVER w14 ELSE 0.0::DOUBLE END AS avg_loss,
    CASE WHEN rn < n THEN lead(close) OVER wall WHEN n > 1 THEN close END AS label
  FROM g
  WINDOW wall AS (PARTITION BY stock_symbol ORDER BY step),
         w5 AS (PARTITION BY stock_symbol ORDER BY step ROWS BETWEEN 4 PRECEDING AND CURRENT ROW),
         w14 AS (PARTITION BY stock_symbol ORDER BY step ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)
), r AS (
  SELECT *, 100.0::DOUBLE - 100.0::DOUBLE / (1.0::DOUBLE + avg_gain / (avg_loss + 1e-10)) AS rsi, rn <= 8000 AS is_train FROM ind
)
SELECT stock_symbol, step, open, high, low, close FROM b
