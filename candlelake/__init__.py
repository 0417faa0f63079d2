"""candlelake: a Spark-native lakehouse for one-minute candle ("kline") market data.

Landed JSONL envelopes are flattened into typed bronze rows, reduced to one final
candle per key (silver), rolled up into OHLCV bars (gold) and checked for quality,
all with the DataFrame and Structured Streaming APIs.
"""

__version__ = "0.1.0"
