"""Which numbers of a sequence have been handled, kept as ranges.

Topic offsets and write ids mostly come without gaps, so a few ranges stand for
billions of them, and a gap is simply where no range is. Numbers are compared in
blocks, which spreads one long sequence over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 1 << 20


def number_ranges(rows: DataFrame, by: Sequence[str], number: str) -> DataFrame:
    """``by`` columns, ``first`` and ``last`` of every unbroken run of numbers in ``rows``."""
    numbers = rows.select(*by, F.col(number).cast("long").alias("first")).distinct().withColumn("block", F.floor(F.col("first") / BLOCK))
    place = F.row_number().over(Window.partitionBy(*by, "block").orderBy("first"))
    runs = numbers.withColumn("run", F.col("first") - place).groupBy(*by, "block", "run").agg(F.min("first").alias("first"), F.max("first").alias("last"))
    return merge_ranges(runs.select(*by, "first", "last"), by)


def merge_ranges(ranges: DataFrame, by: Sequence[str]) -> DataFrame:
    """The same numbers in as few ranges as possible; ranges may overlap or touch."""
    order = Window.partitionBy(*by).orderBy("first", "last")
    before = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    joined = ranges.withColumn("new", (F.col("first") > before + 1).cast("int")).withColumn("run", F.sum("new").over(order))
    return joined.groupBy(*by, F.coalesce("run", F.lit(0)).alias("run")).agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("run")


def outside_ranges(rows: DataFrame, ranges: DataFrame, by: Sequence[str], number: str) -> DataFrame:
    """The ``rows`` whose number lies in none of the ranges."""
    block = lambda column: F.floor(F.col(column) / BLOCK)
    cut = ranges.select(*(F.col(c).alias(f"_{c}") for c in by), F.col("first").alias("_first"), F.col("last").alias("_last"),
                        F.explode(F.sequence(block("first"), block("last"))).alias("_block"))
    same = (block(number) == F.col("_block")) & F.col(number).between(F.col("_first"), F.col("_last"))
    for c in by:
        same &= F.col(c) == F.col(f"_{c}")
    return rows.join(cut, same, "left_anti")
