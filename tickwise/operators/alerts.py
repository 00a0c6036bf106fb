"""Alerts on window mean prices.

A market's window mean is compared with its previous window that held ticks;
an alert is raised when the move reaches a threshold in percent. After the
window aggregation there is one row per market and window, so the per-market
ordering runs over window counts, not ticks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def price_move_alerts(results: DataFrame, threshold_pct: float = 1.0) -> DataFrame:
    """code, start_ts, end_ts, avg_price, prev_avg_price, change_pct, direction for each alert."""
    order = Window.partitionBy("code").orderBy("start_ts")
    with_prev = results.withColumn("prev_avg_price", F.lag("avg_price").over(order))
    change = F.try_divide((F.col("avg_price") - F.col("prev_avg_price")) * F.lit(100.0), F.col("prev_avg_price"))
    return (with_prev.withColumn("change_pct", change)
            .filter(F.col("change_pct").isNotNull() & (F.abs(F.col("change_pct")) >= F.lit(threshold_pct)))
            .select("code", "start_ts", "end_ts", "avg_price", "prev_avg_price", "change_pct",
                    F.when(F.col("change_pct") > 0, F.lit("up")).otherwise(F.lit("down")).alias("direction")))
