"""What the raw ticker frames say about a market beyond its price: who traded, and the market's status."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.functions.json_fields import json_string_or_null
from tickwise.operators.candles import ONE_MINUTE
from tickwise.operators.frames import parse_frames
from tickwise.operators.windows import ONE_HOUR, window_start

STATUS = ["market_state", "is_trading_suspended", "market_warning", "delisting_date"]


def _integer(v: Column) -> Column:
    return F.when(F.schema_of_variant(v) == "BIGINT", v.try_cast("bigint"))


def _boolean(v: Column) -> Column:
    return F.when(F.schema_of_variant(v) == "BOOLEAN", v.try_cast("boolean"))


def order_flow(frames: DataFrame, length_ms: int = ONE_MINUTE) -> DataFrame:
    """code, start_ts, volume and turnover of each side, trades, for every market and period with a trade.

    A frame may repeat the market's last trade: frames equal in market, trade time,
    price, volume and side are one trade.
    """
    parsed = parse_frames(frames, ("type", "code", "trade_price", "trade_volume"), {"side": ("ask_bid", json_string_or_null), "traded_at": ("trade_timestamp", _integer)})
    good = parsed.filter(F.col("reason").isNull() & (F.col("type") == "ticker") & (F.col("trade_price") > 0) & (F.col("trade_volume") > 0)
                         & F.col("side").isin("ASK", "BID") & (F.col("traded_at") > 0))
    traded = good.select("code", "traded_at", "trade_price", "trade_volume", "side").distinct()
    total = lambda side, value: F.coalesce(F.sum(F.when(F.col("side") == side, value)), F.lit(0.0))
    volume, turnover = F.col("trade_volume"), F.col("trade_price") * F.col("trade_volume")
    return traded.groupBy("code", window_start(F.col("traded_at"), length_ms).alias("start_ts")).agg(
        total("ASK", volume).alias("ask_volume"), total("BID", volume).alias("bid_volume"),
        total("ASK", turnover).alias("ask_turnover"), total("BID", turnover).alias("bid_turnover"), F.count("*").alias("trades"))


def status_points(frames: DataFrame) -> DataFrame:
    """code, timestamp, frame_seq and the status that frames report, one row per market and time."""
    fields = {name: (name, _boolean if name == "is_trading_suspended" else json_string_or_null) for name in STATUS}
    held = {f"has_{name}": (name, lambda v: v.isNotNull()) for name in STATUS}
    parsed = parse_frames(frames, ("type", "code", "timestamp"), fields | held)
    good = F.col("reason").isNull() & (F.col("type") == "ticker") & (F.col("timestamp") > 0)
    for name in held:
        good &= F.col(name)
    first = F.min_by(F.struct(*STATUS), "frame_seq")
    return parsed.filter(good).groupBy("code", "timestamp").agg(F.min("frame_seq").alias("frame_seq"), first.alias("s")).select("code", "timestamp", "frame_seq", "s.*")


def merge_status_points(rows: DataFrame) -> DataFrame:
    """Of the status points of separate loads, the one with the smallest frame_seq per market and time."""
    return rows.groupBy("code", "timestamp").agg(F.min("frame_seq").alias("frame_seq"), F.min_by(F.struct(*STATUS), "frame_seq").alias("s")).select("code", "timestamp", "frame_seq", "s.*")


def _changes(rows: DataFrame, *by: str) -> DataFrame:
    """Rows whose status is not that of the row before."""
    order = Window.partitionBy("code", *by).orderBy("timestamp")
    status = F.struct(*STATUS)
    return rows.withColumn("_change", F.lag("timestamp").over(order).isNull() | ~status.eqNullSafe(F.lag(status).over(order))).filter("_change").drop("_change")


def status_history(points: DataFrame) -> DataFrame:
    """code, valid_from, valid_until and status of every unbroken run of equal status.

    Changes are found within each hour first, so a market with very many frames is
    spread over many tasks and only its changes meet.
    """
    hourly = _changes(points.withColumn("_hour", window_start(F.col("timestamp"), ONE_HOUR)), "_hour").drop("_hour")
    until = F.lead("timestamp").over(Window.partitionBy("code").orderBy("timestamp"))
    return _changes(hourly).select("code", F.col("timestamp").alias("valid_from"), until.alias("valid_until"), *STATUS)
