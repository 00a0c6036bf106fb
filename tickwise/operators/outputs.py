"""The two published forms of a window result: a log line and an expiring cache entry."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.functions.jvm_text import jvm_double_text

DEFAULT_TTL_SECONDS = 60


def window_key(code: Column, start_ts: Column, end_ts: Column) -> Column:
    """``code:start_ms:end_ms``; the key names the window, so rewriting it is idempotent."""
    return F.concat_ws(":", code, start_ts.cast("string"), end_ts.cast("string"))


def log_lines(results: DataFrame) -> DataFrame:
    """code, start_ts, line = code:start:end:avg with the mean last, in the JVM's double text."""
    return results.select("code", "start_ts", F.concat_ws(
        ":", window_key(F.col("code"), F.col("start_ts"), F.col("end_ts")),
        jvm_double_text(F.col("avg_price"))).alias("line"))


def cache_entries(results: DataFrame, ttl_seconds: int = DEFAULT_TTL_SECONDS, *more: str) -> DataFrame:
    """key, value, ttl_seconds and any ``more`` columns: one set-with-expiry per window result."""
    return results.select(window_key(F.col("code"), F.col("start_ts"), F.col("end_ts")).alias("key"),
                          jvm_double_text(F.col("avg_price")).alias("value"),
                          F.lit(ttl_seconds).cast("bigint").alias("ttl_seconds"), *more)


def unpublished(results: DataFrame, writes: DataFrame) -> DataFrame:
    """The window results whose cache key was never written, however long ago an entry may have expired."""
    keyed = results.withColumn("key", window_key(F.col("code"), F.col("start_ts"), F.col("end_ts")))
    return keyed.join(writes.select("key"), "key", "left_anti").drop("key")


def dark_periods(windows: DataFrame, lifetime_ms: int = DEFAULT_TTL_SECONDS * 1000) -> DataFrame:
    """code, dark_from_ms, dark_until_ms, resumed: when no mean of a market was readable in the cache.

    A window's mean is readable from its end for ``lifetime_ms``. Lifetimes that touch
    or overlap cover one period; what lies between two such periods is dark, and so is
    the time from a market's last lifetime to the newest window of all markets.
    """
    ends = windows.select("code", "end_ts").distinct()
    newest = ends.select(F.max("end_ts")).scalar()
    following = F.lead("end_ts").over(Window.partitionBy("code").orderBy("end_ts"))
    spans = ends.withColumn("next", following).select(
        "code", (F.col("end_ts") + F.lit(lifetime_ms)).alias("dark_from_ms"), F.coalesce("next", newest).alias("dark_until_ms"), F.col("next").isNotNull().alias("resumed"))
    return spans.filter(F.col("dark_until_ms") > F.col("dark_from_ms"))
