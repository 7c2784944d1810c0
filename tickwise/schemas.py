"""Column names, feature order and wire schemas shared by every module."""

from pyspark.sql import types as T

SYMBOL = "stock_symbol"
TIME = "timestamp"
CLOSE = "close"

# Columns of a stored bar, in table order.
BAR_COLUMNS = [
    "timestamp", "stock_symbol", "open", "high", "low", "close",
    "volume", "bid_price", "ask_price", "market_sentiment",
]

# The model's inputs, in the fixed order a forest's feature_index refers to (0 to 10).
FEATURES = [
    "open", "high", "low", "volume", "returns", "volatility",
    "bid_price", "ask_price", "rsi", "ma_5", "market_sentiment",
]

# Fields of a tick message on the wire, in message order.
TICK_TEXT_FIELDS = ["timestamp", "stock_symbol"]
TICK_NUMBER_FIELDS = [
    "open", "high", "low", "close", "volume", "returns", "volatility",
    "bid_price", "ask_price", "rsi", "ma_5", "market_sentiment",
]
TICK_FIELDS = TICK_TEXT_FIELDS + TICK_NUMBER_FIELDS

# A bar row with its indicators: the 14 tick fields in the table order of an indicator table.
INDICATOR_BAR_COLUMNS = BAR_COLUMNS + ["returns", "volatility", "rsi", "ma_5"]
SYNTHETIC_BAR_COLUMNS = [
    "timestamp", "stock_symbol", "open", "high", "low", "close", "volume",
    "returns", "volatility", "bid_price", "ask_price", "rsi", "ma_5", "market_sentiment",
]

PREDICTION_TEXT_FIELDS = ["timestamp", "stock_symbol"]
PREDICTION_NUMBER_FIELDS = ["predicted_price", "actual_price"]
PREDICTION_FIELDS = PREDICTION_TEXT_FIELDS + PREDICTION_NUMBER_FIELDS

BAR_SCHEMA = T.StructType([
    T.StructField("timestamp", T.TimestampNTZType()),
    T.StructField("stock_symbol", T.StringType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.DoubleType()),
    T.StructField("bid_price", T.DoubleType()),
    T.StructField("ask_price", T.DoubleType()),
    T.StructField("market_sentiment", T.DoubleType()),
])

# Raw messages of a topic, as a topic dump or a file topic stores them.
MESSAGE_SCHEMA = T.StructType([
    T.StructField("msg_partition", T.IntegerType()),
    T.StructField("msg_offset", T.LongType()),
    T.StructField("msg_ts", T.TimestampNTZType()),
    T.StructField("msg_key", T.BinaryType()),
    T.StructField("msg_value", T.BinaryType()),
])

PREDICTION_SCHEMA = T.StructType([
    T.StructField("timestamp", T.StringType()),
    T.StructField("stock_symbol", T.StringType()),
    T.StructField("predicted_price", T.DoubleType()),
    T.StructField("actual_price", T.DoubleType()),
])

# One tree per row; node i of a tree is element i of each list.
FOREST_SCHEMA = T.StructType([
    T.StructField("model_version", T.StringType()),
    T.StructField("trained_at", T.TimestampNTZType()),
    T.StructField("tree_id", T.IntegerType()),
    T.StructField("left_child", T.ArrayType(T.IntegerType())),
    T.StructField("right_child", T.ArrayType(T.IntegerType())),
    T.StructField("feature_index", T.ArrayType(T.IntegerType())),
    T.StructField("threshold", T.ArrayType(T.DoubleType())),
    T.StructField("prediction", T.ArrayType(T.DoubleType())),
])
TREE_COLUMNS = ["tree_id", "left_child", "right_child", "feature_index", "threshold", "prediction"]
