-- Latest forest's forecast for every bar with complete features.
WITH RECURSIVE clean AS (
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
),
mv AS (SELECT model_version FROM forest_trees GROUP BY model_version ORDER BY max(trained_at) DESC, model_version DESC LIMIT 1),
model AS (SELECT f.* FROM forest_trees f JOIN mv USING (model_version)),
x AS (SELECT row_number() OVER () AS id, *, [open, high, low, volume, returns, volatility, bid_price, ask_price, rsi, ma_5, market_sentiment] AS f FROM r WHERE coalesce(isfinite(open) AND isfinite(high) AND isfinite(low) AND isfinite(volume) AND isfinite(returns) AND isfinite(volatility) AND isfinite(bid_price) AND isfinite(ask_price) AND isfinite(rsi) AND isfinite(ma_5) AND isfinite(market_sentiment), false)),
walk(id, tree_id, node) AS (
  SELECT x.id, model.tree_id, 0 FROM x CROSS JOIN model
  UNION ALL
  SELECT w.id, w.tree_id,
         CASE WHEN x.f[model.feature_index[w.node + 1] + 1] <= model.threshold[w.node + 1]
              THEN model.left_child[w.node + 1] ELSE model.right_child[w.node + 1] END
  FROM walk w JOIN model ON model.tree_id = w.tree_id JOIN x ON x.id = w.id
  WHERE model.left_child[w.node + 1] <> -1
),
scored AS (
  SELECT w.id, avg(model.prediction[w.node + 1]) AS prediction
  FROM walk w JOIN model ON model.tree_id = w.tree_id
  WHERE model.left_child[w.node + 1] = -1
  GROUP BY w.id
)
SELECT x.stock_symbol, x.timestamp, scored.prediction AS predicted_price, x.close AS actual_price FROM x JOIN scored USING (id)
