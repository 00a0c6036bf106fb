"""How far frame arrival lags the tick's own timestamp, per market.

Used to choose the lateness limit of an event-time stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F



def ticker_lags(parsed_frames: DataFrame) -> DataFrame:
    """code, lag_ms for each accepted ticker frame (one per frame_seq)."""
    return (parsed_frames.filter(F.col("reason").isNull() & (F.col("type") == "ticker"))
            .select("frame_seq", "code", (F.col("received_ms") - F.col("timestamp")).alias("lag_ms"))
            .distinct().drop("frame_seq"))


def lag_stats(lags: DataFrame, late_after_ms: int = 10_000) -> DataFrame:
    """Exact count, min, max, mean and number of lags above the limit, per code.

    The mean adds the lags exactly as decimals and divides once, so it does
    not depend on the order of addition.
    """
    return lags.groupBy("code").agg(
        F.count(F.lit(1)).alias("ticks"),
        F.min("lag_ms").alias("min_lag_ms"),
        F.max("lag_ms").alias("max_lag_ms"),
        (F.sum(F.col("lag_ms").cast("decimal(38,0)")).cast("double") / F.count(F.lit(1))).alias("mean_lag_ms"),
        F.count_if(F.col("lag_ms") > late_after_ms).alias("late_ticks"),
    )


def lag_quantiles(lags: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of lag per code.

    ``percentile_approx`` keeps a mergeable sketch per code, so a market with a
    large share of the frames is summarised map-side; rank error is at most
    ``1 / accuracy`` of the code's count.
    """
    q = F.percentile_approx("lag_ms", [0.5, 0.9, 0.99], accuracy)
    return (lags.groupBy("code").agg(F.count(F.lit(1)).alias("ticks"), q.alias("_q"))
            .select("code", "ticks",
                    F.col("_q")[0].cast("bigint").alias("p50_lag_ms"),
                    F.col("_q")[1].cast("bigint").alias("p90_lag_ms"),
                    F.col("_q")[2].cast("bigint").alias("p99_lag_ms")))
