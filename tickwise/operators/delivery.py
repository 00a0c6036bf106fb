"""Ticks that should have been published against those the topic holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.functions.json_fields import TICK_FIELDS


def delivery_audit(expected: DataFrame, published: DataFrame) -> DataFrame:
    """code, epoch_hour, expected, published, lost, surplus.

    Both sides are compared as multisets: of ticks with the same five values, as many
    are lost as the topic has too few, and surplus as it has too many.
    """
    sides = expected.select(*TICK_FIELDS, F.lit(1).alias("e"), F.lit(0).alias("p")).unionByName(published.select(*TICK_FIELDS, F.lit(0).alias("e"), F.lit(1).alias("p")))
    contents = sides.groupBy(*TICK_FIELDS).agg(F.sum("e").alias("e"), F.sum("p").alias("p"))
    hour = F.expr("timestamp div 3600000 - IF(timestamp % 3600000 < 0, 1, 0)")
    return contents.groupBy("code", hour.alias("epoch_hour")).agg(
        F.sum("e").alias("expected"), F.sum("p").alias("published"),
        F.sum(F.greatest(F.col("e") - F.col("p"), F.lit(0))).alias("lost"), F.sum(F.greatest(F.col("p") - F.col("e"), F.lit(0))).alias("surplus"))
