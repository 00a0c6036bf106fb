"""The expiring result cache, reconstructed from its write log.

Writes to a key take effect in write_id order; each replaces the value and
restarts the lifetime. A key is live while ``as_of < written_at + ttl``
(forever when ttl_seconds is null); at the exact expiry instant it is gone.

Every question here is answered with per-key aggregates (``max_by`` over
write_id), which combine map-side, so a key written very often costs no more
than any other.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WRITE = ("value", "written_at", "ttl_seconds", "write_id")


def expires_at(written_at: Column, ttl_seconds: Column) -> Column:
    return F.when(ttl_seconds.isNotNull(), F.timestamp_add("SECOND", ttl_seconds, written_at))


def live_snapshot(writes: DataFrame, as_of) -> DataFrame:
    """key, value, written_at, expires_at of every key live at ``as_of``."""
    at = F.lit(as_of).cast("timestamp")
    current = (writes.filter(F.col("written_at") <= at)
               .groupBy("key").agg(F.max_by(F.struct(*WRITE), F.col("write_id")).alias("w")))
    exp = expires_at(F.col("w.written_at"), F.col("w.ttl_seconds"))
    return (current.select("key", F.col("w.value").alias("value"), F.col("w.written_at").alias("written_at"),
                           exp.alias("expires_at"))
            .filter(F.col("expires_at").isNull() | (at < F.col("expires_at"))))


def cache_state(writes: DataFrame) -> DataFrame:
    """key, value, written_at, expires_at, writes, last_write_id after applying every write."""
    agg = writes.groupBy("key").agg(F.max_by(F.struct(*WRITE), F.col("write_id")).alias("w"),
                                    F.count(F.lit(1)).alias("writes"))
    return agg.select("key", F.col("w.value").alias("value"), F.col("w.written_at").alias("written_at"),
                      expires_at(F.col("w.written_at"), F.col("w.ttl_seconds")).alias("expires_at"),
                      "writes", F.col("w.write_id").alias("last_write_id"))


def merge_cache_states(states: DataFrame) -> DataFrame:
    """One row per key from the states of separate slices of the write log, in whatever order they were applied."""
    newest = F.max_by(F.struct("value", "written_at", "expires_at"), "last_write_id")
    merged = states.groupBy("key").agg(newest.alias("w"), F.sum("writes").alias("writes"), F.max("last_write_id").alias("last_write_id"))
    return merged.select("key", "w.*", "writes", "last_write_id")


def _epoch_us(t: dt.datetime) -> int:
    """Microseconds since the epoch; a naive datetime is taken as UTC."""
    if t.tzinfo is None:
        t = t.replace(tzinfo=dt.timezone.utc)
    delta = t - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def live_key_counts(writes: DataFrame, start: dt.datetime, end: dt.datetime,
                    step_seconds: int = 60) -> DataFrame:
    """as_of, live_keys for every ``step_seconds`` instant from ``start`` to ``end`` inclusive.

    1. Each write is assigned the first instant at or after it (index ``k``).
    2. Per key and index, the write with the largest write_id: at most one row
       per key and instant, whatever the number of writes.
    3. A running ``max_by`` over those rows gives each key's current write
       from each index on; the key is live from that index until the next
       change or the first instant at or past the expiry.
    4. +1 / -1 at the ends of each live span, summed per instant, and a
       running sum over the instants.
    """
    t0, t1 = _epoch_us(start), _epoch_us(end)
    step = step_seconds * 1_000_000
    last = (t1 - t0) // step
    # Index of the first instant at or after a time in microseconds (ceiling division).
    def first_at_or_after(us: Column) -> Column:
        return F.ceil((us - F.lit(t0)) / F.lit(step)).cast("bigint")

    w = (writes.select("key", "write_id", "written_at", "ttl_seconds",
                       first_at_or_after(F.unix_micros("written_at")).alias("_k"))
         .withColumn("_k", F.greatest(F.col("_k"), F.lit(0)))
         .filter(F.col("_k") <= last))
    per_index = w.groupBy("key", "_k").agg(
        F.max_by(F.struct("write_id", "written_at", "ttl_seconds"), F.col("write_id")).alias("_w"))
    by_key = Window.partitionBy("key").orderBy("_k")
    current = (per_index
               .withColumn("_cur", F.max_by(F.col("_w"), F.col("_w.write_id")).over(
                   by_key.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
               .withColumn("_next", F.lead("_k").over(by_key)))
    exp_us = F.unix_micros(F.col("_cur.written_at")) + F.col("_cur.ttl_seconds") * F.lit(1_000_000)
    dead_from = F.when(F.col("_cur.ttl_seconds").isNull(), F.lit(last + 1)).otherwise(first_at_or_after(exp_us))
    span_end = F.least(F.coalesce(F.col("_next"), F.lit(last + 1)), F.greatest(dead_from, F.col("_k")))
    spans = current.select(F.col("_k").alias("begin"), span_end.alias("end")).filter(F.col("end") > F.col("begin"))
    deltas = (spans.select(F.col("begin").alias("i"), F.lit(1).alias("d"))
              .unionByName(spans.filter(F.col("end") <= last).select(F.col("end").alias("i"), F.lit(-1).alias("d")))
              .groupBy("i").agg(F.sum("d").alias("d")))
    spark = writes.sparkSession
    instants = spark.range(0, last + 1).withColumnRenamed("id", "i")
    counts = (instants.join(deltas, "i", "left")
              .withColumn("live_keys", F.sum(F.coalesce(F.col("d"), F.lit(0)))
                          .over(Window.orderBy("i").rowsBetween(Window.unboundedPreceding, Window.currentRow))))
    return counts.select(F.timestamp_micros(F.lit(t0) + F.col("i") * F.lit(step)).alias("as_of"),
                         F.col("live_keys").cast("bigint").alias("live_keys"))
