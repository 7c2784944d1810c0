-- Each symbol's newest published forecast.
WITH p AS (
WITH m AS (SELECT msg_partition, msg_offset, try(decode(msg_value)) AS j FROM prediction_messages),
o AS (SELECT *, j IS NOT NULL AND coalesce(json_valid(j), false) AND json_type(j) = 'OBJECT' AS ok FROM m)
SELECT msg_partition, msg_offset,
       CASE WHEN ok AND json_type(j, '$."timestamp"') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE') THEN j->>'$."timestamp"' END AS timestamp,
       CASE WHEN ok AND json_type(j, '$."stock_symbol"') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE') THEN j->>'$."stock_symbol"' END AS stock_symbol,
       CASE WHEN ok AND json_type(j, '$."predicted_price"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(j->>'$."predicted_price"' AS DOUBLE) END AS predicted_price,
       CASE WHEN ok AND json_type(j, '$."actual_price"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(j->>'$."actual_price"' AS DOUBLE) END AS actual_price
FROM o
), t AS (
  SELECT p.*, m.msg_ts, CASE WHEN regexp_full_match(timestamp, '\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(\.\d{1,6})?') THEN TRY_CAST(timestamp AS TIMESTAMP) END AS time
  FROM p JOIN prediction_messages m USING (msg_partition, msg_offset)
)
SELECT stock_symbol, time AS timestamp, predicted_price, actual_price, msg_ts
FROM t WHERE time IS NOT NULL AND stock_symbol IS NOT NULL AND isfinite(predicted_price)
QUALIFY row_number() OVER (PARTITION BY stock_symbol ORDER BY time DESC, msg_ts DESC, msg_partition DESC, msg_offset DESC) = 1
