"""Explicit schemas of every input and output.

Inputs are always read with these schemas; nothing is inferred.
"""

from pyspark.sql import types as T

TICKER_FRAMES = T.StructType([
    T.StructField("frame_seq", T.LongType()),
    T.StructField("session_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("frame", T.BinaryType()),
])

TICK_RECORDS = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

CATALOG_SNAPSHOTS = T.StructType([
    T.StructField("snapshot_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

FEED_SESSIONS = T.StructType([
    T.StructField("session_id", T.LongType()),
    T.StructField("feed_id", T.LongType()),
    T.StructField("opened_at", T.TimestampType()),
    T.StructField("closed_at", T.TimestampType()),
    T.StructField("close_reason", T.StringType()),
    T.StructField("request", T.StringType()),
])

WINDOW_PARTIALS = T.StructType([
    T.StructField("partial_id", T.LongType()),
    T.StructField("task", T.IntegerType()),
    T.StructField("code", T.StringType()),
    T.StructField("start_ts", T.LongType()),
    T.StructField("end_ts", T.LongType()),
    T.StructField("n", T.DoubleType()),
    T.StructField("price_sum", T.DoubleType()),
    T.StructField("flushed_at", T.TimestampType()),
])

CACHE_WRITES = T.StructType([
    T.StructField("write_id", T.LongType()),
    T.StructField("written_at", T.TimestampType()),
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("ttl_seconds", T.LongType()),
])

TABLES = {
    "ticker_frames": TICKER_FRAMES,
    "tick_records": TICK_RECORDS,
    "catalog_snapshots": CATALOG_SNAPSHOTS,
    "feed_sessions": FEED_SESSIONS,
    "window_partials": WINDOW_PARTIALS,
    "cache_writes": CACHE_WRITES,
}

# A typed tick: the five fields both the producer and the consumer keep.
TICK = T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("code", T.StringType()),
    T.StructField("timestamp", T.LongType()),
    T.StructField("trade_price", T.DoubleType()),
    T.StructField("trade_volume", T.DoubleType()),
])

WINDOW_RESULT = T.StructType([
    T.StructField("code", T.StringType()),
    T.StructField("avg_price", T.DoubleType()),
    T.StructField("start_ts", T.LongType()),
    T.StructField("end_ts", T.LongType()),
])
