"""Tables that later loads revise: the result cache, price candles and market status.

Each load changes only the parts of a table that its rows fall in, and loading the
same rows again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.operators import candles, kvcache, market_frames
from tickwise.operators.ranges import merge_ranges, number_ranges, outside_ranges
from tickwise.sinks.parts import PartTable

DAY_MS = 86_400_000
#: The last day that a date can name, 9999-12-31, in days since the epoch.
LAST_DAY = 2_932_896
WRITES = "writes"


def utc_day(ms: Column) -> Column:
    """The UTC date of epoch milliseconds as text; times that no date can name share one value."""
    day = F.floor(ms / F.lit(DAY_MS))
    return F.when(day.between(0, LAST_DAY), F.date_from_unix_date(day.cast("int")).cast("string")).otherwise(F.lit("other"))


def _parts(rows: DataFrame) -> list[str]:
    """The parts that a load touches: a few days, or at most the table's number of buckets."""
    return [r.part for r in rows.select("part").distinct().collect()]


def apply_cache_writes(spark: SparkSession, writes: DataFrame, table_dir: str, buckets: int = 64) -> None:
    """Upsert a slice of the write log into the cache table.

    The table remembers which write ids it has applied, so slices may come in any
    order, overlap or be repeated. Keys are dealt into ``buckets``, which must stay the
    same for a table, and only buckets with new writes are rewritten.
    """
    table = PartTable(spark, table_dir)
    applied = table.applied()
    named = writes.withColumn("kind", F.lit(WRITES))
    fresh = named if applied is None else outside_ranges(named, applied, ["kind"], "write_id")
    part = F.pmod(F.xxhash64("key"), F.lit(buckets)).cast("string")
    changed = kvcache.cache_state(fresh).withColumn("part", part).persist()
    try:
        touched = _parts(changed)
        if not touched:
            return
        old = table.rows(touched)
        merged = changed if old is None else kvcache.merge_cache_states(old.unionByName(changed)).withColumn("part", part)
        ranges = number_ranges(fresh, ["kind"], "write_id")
        table.replace(merged, touched, ranges if applied is None else merge_ranges(applied.unionByName(ranges), ["kind"]))
    finally:
        changed.unpersist()


def read_cache_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """key, value, written_at, expires_at, writes of every key ever written."""
    rows = PartTable(spark, table_dir).rows()
    if rows is None:
        rows = kvcache.cache_state(spark.createDataFrame([], "key string, value string, written_at timestamp, ttl_seconds long, write_id long"))
    return rows.select("key", "value", "written_at", "expires_at", "writes")


def load_candles(spark: SparkSession, ticks: DataFrame, table_dir: str, length_ms: int = candles.ONE_MINUTE) -> None:
    """Add typed ticks to the candle table, partitioned by the UTC date of the candle.

    Trades are kept beside the candles, so that a trade sent again is known. Of the days
    that the ticks fall in, only candles with a trade among them are worked out anew.
    """
    start = lambda: F.col("timestamp") - F.col("timestamp") % F.lit(length_ms)
    loaded = candles.trades(ticks).withColumn("part", utc_day(start())).persist()
    try:
        touched = _parts(loaded)
        if not touched:
            return
        known, table = PartTable(spark, f"{table_dir}/trades"), PartTable(spark, f"{table_dir}/candles")
        old = known.rows(touched)
        merged = loaded if old is None else candles.merge_trades(old.unionByName(loaded)).withColumn("part", utc_day(start()))
        known.replace(merged, touched)
        keys = loaded.select("code", start().alias("start_ts")).distinct()
        again = known.rows(touched).withColumn("start_ts", start()).join(keys, ["code", "start_ts"], "left_semi")
        rows = candles.candles(again, length_ms).withColumn("part", utc_day(F.col("start_ts")))
        before = table.rows(touched)
        table.replace(rows if before is None else before.join(keys, ["code", "start_ts"], "left_anti").unionByName(rows), touched)
    finally:
        loaded.unpersist()


def read_candles(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every candle: code, start_ts, open, high, low, close, volume, turnover, trades."""
    rows = PartTable(spark, f"{table_dir}/candles").rows()
    if rows is None:
        rows = candles.candles(spark.createDataFrame([], "code string, timestamp long, trade_price double, trade_volume double, position struct<topic:string>"))
    return rows.drop("part")


def load_status_points(spark: SparkSession, frames: DataFrame, table_dir: str) -> None:
    """Add what landed frames say about the markets' status, by the UTC date of the frame's own time."""
    points = market_frames.status_points(frames).withColumn("part", utc_day(F.col("timestamp"))).persist()
    try:
        touched = _parts(points)
        if touched:
            table = PartTable(spark, table_dir)
            old = table.rows(touched)
            merged = points if old is None else market_frames.merge_status_points(old.unionByName(points)).withColumn("part", utc_day(F.col("timestamp")))
            table.replace(merged, touched)
    finally:
        points.unpersist()


def read_status_history(spark: SparkSession, table_dir: str) -> DataFrame:
    """The history of every market's status from all frames loaded so far."""
    rows = PartTable(spark, table_dir).rows()
    if rows is None:
        rows = spark.createDataFrame([], "code string, timestamp long, market_state string, is_trading_suspended boolean, market_warning string, delisting_date string")
    return market_frames.status_history(rows)
