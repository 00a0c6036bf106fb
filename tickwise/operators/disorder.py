"""How far records of the topic arrive behind earlier offsets of the same partition.

A stream that reads the topic in offset order and uses arrival time as its
clock drops nothing only if its allowed lateness covers this disorder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.operators.ordered import max_before


def arrival_disorder(ticks: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """topic, partition, records, behind_records, max_behind_ms, p99_behind_ms per topic partition.

    A record is behind when an earlier offset of its partition arrived later;
    behind_ms is that gap (0 otherwise).
    """
    seen = max_before(ticks.select("topic", "partition", "offset", "arrival_ms"), ["offset"], "arrival_ms",
                      "_latest_before", group_cols=["topic", "partition"])
    behind = F.greatest(F.coalesce(F.col("_latest_before") - F.col("arrival_ms"), F.lit(0)), F.lit(0))
    return (seen.withColumn("behind_ms", behind)
            .groupBy("topic", "partition")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.count_if(F.col("behind_ms") > 0).alias("behind_records"),
                 F.max("behind_ms").alias("max_behind_ms"),
                 F.percentile_approx("behind_ms", 0.99, accuracy).cast("bigint").alias("p99_behind_ms")))
