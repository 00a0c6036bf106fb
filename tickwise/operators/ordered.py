"""Running maxima over one global order, without funnelling rows through one task.

``max_before`` gives each row the greatest value among the rows strictly
before it in an order, optionally restarting for every group. A window over
an unpartitioned order would move every row into one task; instead:

1. rows are range-partitioned by the order (boundaries sampled from the data,
   so partitions stay balanced whatever the distribution) and checkpointed, so
   every later pass sees the same partitions in the same order;
2. one aggregate row per (range partition, group) gives that slice's maximum;
   these rows are few (about partitions + groups) and are folded, in order,
   into the maximum carried into each slice;
3. each partition is then scanned once, in order, on Arrow batches, carrying
   the running maximum per group with NumPy.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

PART = "_range_part"


def _carry_in(summary_rows, group_cols):
    """For each (partition, group): the maximum over earlier partitions of the same group."""
    carried, running = {}, {}
    for row in sorted(summary_rows, key=lambda r: r[PART]):
        g = tuple(row[c] for c in group_cols)
        if g in running:
            carried[(row[PART], g)] = running[g]
        running[g] = row["_m"] if g not in running else max(running[g], row["_m"])
    return carried


def _scan(carried, group_cols, value_col, out_col):
    """Per partition: rows arrive sorted by group then order, so each group is a contiguous run."""
    none = np.iinfo(np.int64).min

    def run(batches):
        running = {}
        for pdf in batches:
            if pdf.empty:
                yield pdf.assign(**{out_col: pd.Series([], dtype="Int64")})
                continue
            part = int(pdf[PART].iloc[0])
            n = len(pdf)
            values = pdf[value_col].to_numpy(dtype=np.int64)
            starts = np.zeros(n, dtype=bool)
            starts[0] = True
            for c in group_cols:
                col = pdf[c].to_numpy()
                starts[1:] |= col[1:] != col[:-1]
            segment = np.cumsum(starts) - 1
            first_rows = np.flatnonzero(starts)
            last_rows = np.append(first_rows[1:] - 1, n - 1)
            keys = [tuple(pdf[c].iloc[i] for c in group_cols) for i in first_rows]
            seeds = np.array([running.get(g, carried.get((part, g), none)) for g in keys], dtype=np.int64)
            cum = pd.Series(values).groupby(segment).cummax().to_numpy()
            prior = np.empty(n, dtype=np.int64)
            prior[1:] = cum[:-1]
            seed = seeds[segment]
            prior[starts] = none
            prior = np.maximum(prior, seed)
            has = prior != none
            for g, s, last in zip(keys, seeds, last_rows):
                running[g] = max(int(s), int(cum[last])) if s != none else int(cum[last])
            col = pd.array(np.where(has, prior, 0), dtype="Int64")
            col[~has] = pd.NA
            yield pdf.assign(**{out_col: col})
    return run


def max_before(df: DataFrame, order_cols: list[str], value_col: str, out_col: str,
               group_cols: list[str] | None = None, partitions: int | None = None) -> DataFrame:
    """``df`` plus ``out_col``: the greatest ``value_col`` (a BIGINT) among earlier rows.

    Rows are ordered by ``group_cols`` then ``order_cols``; the maximum restarts
    for every group; the first row of a group gets null. Needs
    ``spark.checkpoint.dir``.
    """
    group_cols = list(group_cols or [])
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = group_cols + list(order_cols)
    staged = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
              .withColumn(PART, F.spark_partition_id())
              .checkpoint(eager=True))
    summary = (staged.groupBy(PART, *group_cols).agg(F.max(value_col).alias("_m"))
               .collect())
    carried = _carry_in([r.asDict() for r in summary], group_cols)
    schema = T.StructType(staged.schema.fields + [T.StructField(out_col, T.LongType())])
    return staged.mapInPandas(_scan(carried, group_cols, value_col, out_col), schema).drop(PART)
