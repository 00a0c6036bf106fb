"""The tick topic landed as a partitioned table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickwise.plans.jobs import land_ticks, read_landed
from tickwise.session import new_work_dir
from tickwise.sources.tables import read_table


def tick_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the whole topic into a fresh table under the shared folder and read it back.

    ``land_ticks`` remembers the offsets it has landed, so running it again,
    or with an overlapping load, adds nothing.
    """
    folder = new_work_dir(spark, "tick-landing")
    land_ticks(spark, read_table(spark, tables_dir, "tick_records"),
               f"{folder}/ticks", f"{folder}/rejects", f"{folder}/offsets")
    return read_landed(spark, f"{folder}/ticks")
