-- Hourly error of the published predictions against the next close by time.
WITH p AS (
WITH m AS (SELECT msg_partition, msg_offset, try(decode(msg_value)) AS j FROM prediction_messages),
o AS (SELECT *, j IS NOT NULL AND coalesce(json_valid(j), false) AND json_type(j) = 'OBJECT' AS ok FROM m)
SELECT msg_partition, msg_offset,
       CASE WHEN ok AND json_type(j, '$."timestamp"') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE') THEN j->>'$."timestamp"' END AS timestamp,
       CASE WHEN ok AND json_type(j, '$."stock_symbol"') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE') THEN j->>'$."stock_symbol"' END AS stock_symbol,
       CASE WHEN ok AND json_type(j, '$."predicted_price"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(j->>'$."predicted_price"' AS DOUBLE) END AS predicted_price,
       CASE WHEN ok AND json_type(j, '$."actual_price"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(j->>'$."actual_price"' AS DOUBLE) END AS actual_price
FROM o
), ticks AS (
WITH m AS (SELECT msg_partition, msg_offset, msg_ts, try(decode(msg_value)) AS j FROM tick_messages),
v AS (
  SELECT msg_partition, msg_offset, msg_ts,
         j->>'$."timestamp"' AS timestamp,
         j->>'$."stock_symbol"' AS stock_symbol,
         TRY_CAST(j->>'$."open"' AS DOUBLE) AS open,
         TRY_CAST(j->>'$."high"' AS DOUBLE) AS high,
         TRY_CAST(j->>'$."low"' AS DOUBLE) AS low,
         TRY_CAST(j->>'$."close"' AS DOUBLE) AS close,
         TRY_CAST(j->>'$."volume"' AS DOUBLE) AS volume,
         TRY_CAST(j->>'$."returns"' AS DOUBLE) AS returns,
         TRY_CAST(j->>'$."volatility"' AS DOUBLE) AS volatility,
         TRY_CAST(j->>'$."bid_price"' AS DOUBLE) AS bid_price,
         TRY_CAST(j->>'$."ask_price"' AS DOUBLE) AS ask_price,
         TRY_CAST(j->>'$."rsi"' AS DOUBLE) AS rsi,
         TRY_CAST(j->>'$."ma_5"' AS DOUBLE) AS ma_5,
         TRY_CAST(j->>'$."market_sentiment"' AS DOUBLE) AS market_sentiment
  FROM m
  WHERE j IS NOT NULL AND coalesce(json_valid(j), false) AND json_type(j) = 'OBJECT' AND
        coalesce(json_type(j, '$."open"') IN ('BIGINT', 'UBIGINT', 'DOUBLE'), false) AND coalesce(isfinite(TRY_CAST(j->>'$."open"' AS DOUBLE)), false) AND
        coalesce(json_type(j, '$."high"') IN ('BIGINT', 'UBIGINT', 'DOUBLE'), false) AND coalesce(isfinite(TRY_CAST(j->>'$."high"' AS DOUBLE)), false) AND
        coalesce(json_type(j, '$."low"') IN ('BIGINT', 'UBIGINT', 'DOUBLE'), false) AND coalesce(isfinite(TRY_CAST(j->>'$."low"' AS DOUBLE)), false) AND
        coalesce(json_type(j, '$."close"') IN ('BIGINT', 'UBIGINT', 'DOUBLE'), false) AND coalesce(isfinite(TRY_CAST(j->>'$."close"' AS DOUBLE)), false) AND
        coalesce(json_type(j, '$."volume"') IN ('BIGINT', 'UBIGINT', 'DOUBLE'), false) AND coalesce(isfinite(TRY_CAST(j->>'$."volume"' AS DOUBLE)), false) AND
        coalesce(json_type(j, '$."returns"') IN ('BIGINT', 'UBIGINT', 'DOUBLE'), false) AND coalesce(isfinite(TRY_CAST(j->>'$."returns"' AS DOUBLE)), false) AND
        coalesce(json_type(j, '$."volatility"') IN ('BIGINT', 'UBIGINT', 'DOUBLE'), false) AND coalesce(isfinite(TRY_CAST(j->>'$."volatility"' AS DOUBLE)), false) AND
        coalesce(json_type(j, '$."bid_price"') IN ('BIGINT', 'UBIGINT', 'DOUBLE'), false) AND coalesce(isfinite(TRY_CAST(j->>'$."bid_price"' AS DOUBLE)), false) AND
        coalesce(json_type(j, '$."ask_price"') IN ('BIGINT', 'UBIGINT', 'DOUBLE'), false) AND coalesce(isfinite(TRY_CAST(j->>'$."ask_price"' AS DOUBLE)), false) AND
        coalesce(json_type(j, '$."rsi"') IN ('BIGINT', 'UBIGINT', 'DOUBLE'), false) AND coalesce(isfinite(TRY_CAST(j->>'$."rsi"' AS DOUBLE)), false) AND
        coalesce(json_type(j, '$."ma_5"') IN ('BIGINT', 'UBIGINT', 'DOUBLE'), false) AND coalesce(isfinite(TRY_CAST(j->>'$."ma_5"' AS DOUBLE)), false) AND
        coalesce(json_type(j, '$."market_sentiment"') IN ('BIGINT', 'UBIGINT', 'DOUBLE'), false) AND coalesce(isfinite(TRY_CAST(j->>'$."market_sentiment"' AS DOUBLE)), false) AND
        coalesce(json_type(j, '$."timestamp"') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE'), false) AND
        coalesce(json_type(j, '$."stock_symbol"') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE'), false)
)
SELECT msg_partition, msg_offset, msg_ts, timestamp, stock_symbol, open, high, low, close, volume, returns, volatility, bid_price, ask_price, rsi, ma_5, market_sentiment FROM v
), closes AS (
  SELECT stock_symbol, time, arg_min(close, (msg_ts, msg_partition, msg_offset)) AS next_close
  FROM (SELECT *, CASE WHEN regexp_full_match(timestamp, '\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(\.\d{1,6})?') THEN TRY_CAST(timestamp AS TIMESTAMP) END AS time FROM ticks) WHERE time IS NOT NULL GROUP BY ALL
), once AS (
  SELECT m.msg_value, p.timestamp, p.stock_symbol, p.predicted_price, p.actual_price, min(m.msg_ts) AS msg_ts
  FROM p JOIN prediction_messages m USING (msg_partition, msg_offset) GROUP BY ALL
), timed AS (
  SELECT *, CASE WHEN regexp_full_match(timestamp, '\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(\.\d{1,6})?') THEN TRY_CAST(timestamp AS TIMESTAMP) END AS time FROM once
  WHERE stock_symbol IS NOT NULL AND isfinite(predicted_price) AND isfinite(actual_price)
), matched AS (
  SELECT t.*, c.next_close
  FROM timed t ASOF JOIN closes c ON t.stock_symbol = c.stock_symbol AND t.time < c.time
)
SELECT stock_symbol, date_trunc('hour', msg_ts) AS hour, count(*) AS rows, avg(abs(next_close - predicted_price)) AS mae,
       CASE WHEN avg(next_close) <> 0 THEN 100.0::DOUBLE * avg(abs(next_close - predicted_price)) / avg(next_close) END AS relative_mae,
       avg(abs(next_close - actual_price)) AS naive_mae
FROM matched GROUP BY ALL
