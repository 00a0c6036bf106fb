"""Tables whose touched parts are replaced together.

A load writes the parts that it changes into a folder of its own. A small list says
which folder holds each part now, and which numbers (offsets or write ids) have been
applied. The list is written last, so readers see a load whole or not at all, and a
load that was stopped is repeated from the state before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.sinks.files import newest_version, write_version

LIST = "part string, load long, kind string, first long, last long"


class PartTable:
    """The current state of the table at ``root``; every row belongs to one value of its column ``part``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark, self.root = spark, root
        self.number, self.listed = newest_version(spark, f"{root}/list")
        self.loads: dict[str, int] = {} if self.listed is None else {r.part: r.load for r in self.listed.filter("part IS NOT NULL").collect()}

    def rows(self, parts: list[str] | None = None) -> DataFrame | None:
        """Rows of all parts, or of those given that exist; None when there are none."""
        paths = [f"{self.root}/load={load}/part={part}" for part, load in self.loads.items() if parts is None or part in parts]
        # basePath keeps the part as a column; the load is not one of the table's own
        return self.spark.read.option("basePath", self.root).parquet(*paths).drop("load").withColumn("part", F.col("part").cast("string")) if paths else None

    def applied(self) -> DataFrame | None:
        """``kind``, ``first`` and ``last`` of the ranges of numbers applied so far."""
        return None if self.listed is None else self.listed.filter("part IS NULL").select("kind", "first", "last")

    def replace(self, rows: DataFrame, touched: list[str], applied: DataFrame | None = None) -> None:
        """Put ``rows`` in place of the ``touched`` parts; parts without rows are gone afterwards."""
        number, loads = self.number + 1, {p: n for p, n in self.loads.items() if p not in touched}
        if touched:
            folder = f"{self.root}/load={number}"
            rows.hint("rebalance", "part").write.mode("overwrite").partitionBy("part").parquet(folder)
            loads |= {str(r.part): number for r in self.spark.read.parquet(folder).select("part").distinct().collect()}
        entries = self.spark.createDataFrame([(p, n, None, None, None) for p, n in loads.items()], LIST)
        if applied is not None:
            entries = entries.unionByName(applied, allowMissingColumns=True)
        write_version(entries, f"{self.root}/list", number)
        self.__init__(self.spark, self.root)
