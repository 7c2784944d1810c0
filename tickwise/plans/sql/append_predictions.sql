-- Decoded predictions appended to a table, one row per message.
WITH d AS (
WITH m AS (SELECT msg_partition, msg_offset, try(decode(msg_value)) AS j FROM prediction_messages),
o AS (SELECT *, j IS NOT NULL AND coalesce(json_valid(j), false) AND json_type(j) = 'OBJECT' AS ok FROM m)
SELECT msg_partition, msg_offset,
       CASE WHEN ok AND json_type(j, '$."timestamp"') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE') THEN j->>'$."timestamp"' END AS timestamp,
       CASE WHEN ok AND json_type(j, '$."stock_symbol"') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE') THEN j->>'$."stock_symbol"' END AS stock_symbol,
       CASE WHEN ok AND json_type(j, '$."predicted_price"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(j->>'$."predicted_price"' AS DOUBLE) END AS predicted_price,
       CASE WHEN ok AND json_type(j, '$."actual_price"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(j->>'$."actual_price"' AS DOUBLE) END AS actual_price
FROM o
)
SELECT timestamp, stock_symbol, predicted_price, actual_price FROM d
