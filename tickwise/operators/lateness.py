"""Which ticks an event-time watermark would drop as late.

Ticks are taken in arrival order (arrival_ms, then partition, offset and
topic). A tick's watermark is the greatest payload timestamp among the ticks
strictly before it, minus the allowed delay; it is late when its event-time
window ends at or before that watermark.

The watermark is a running maximum over one global order, computed by
``tickwise.operators.ordered.max_before`` without moving all ticks into one
task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.operators.ordered import max_before

ORDER = ["arrival_ms", "partition", "offset", "topic"]


def late_ticks(ticks: DataFrame, delay_ms: int = 0, window_ms: int = 10_000,
               partitions: int | None = None) -> DataFrame:
    """topic, partition, offset, code, timestamp, arrival_ms, watermark_ms of every late tick."""
    seen = max_before(ticks.select("topic", "partition", "offset", "code", "timestamp", "arrival_ms"),
                      ORDER, "timestamp", "_max_before", partitions=partitions)
    watermark = F.col("_max_before") - F.lit(delay_ms)
    window_end = F.col("timestamp") - F.pmod(F.col("timestamp"), F.lit(window_ms)) + F.lit(window_ms)
    return (seen.filter(F.col("_max_before").isNotNull() & (window_end <= watermark))
            .select("topic", "partition", "offset", "code", "timestamp", "arrival_ms",
                    watermark.alias("watermark_ms")))
