"""Queries over the cache write log and the flushed window partials."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tickwise.operators import kvcache, outputs, windows
from tickwise.plans.ticks import window_average
from tickwise.plans.tables import apply_cache_writes, read_cache_table
from tickwise.session import new_work_dir
from tickwise.sources.tables import read_table

# The six hours the landed tables cover, in UTC.
DATA_START = dt.datetime(2026, 3, 1, 21, 0, 0, tzinfo=dt.timezone.utc)
DATA_END = dt.datetime(2026, 3, 2, 3, 0, 0, tzinfo=dt.timezone.utc)
DEFAULT_AS_OF = dt.datetime(2026, 3, 2, 0, 0, 0, tzinfo=dt.timezone.utc)


def _writes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "cache_writes")


def kv_live_snapshot(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """What a cache reader sees at ``as_of``."""
    return kvcache.live_snapshot(_writes(spark, tables_dir), as_of)


def kv_cache_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole write log applied to a new cache table: final value, expiry and write count per key."""
    table = f"{new_work_dir(spark, 'cache-table')}/cache"
    apply_cache_writes(spark, _writes(spark, tables_dir), table)
    return read_cache_table(spark, table)


def kv_live_key_counts(spark: SparkSession, tables_dir: str, start: dt.datetime = DATA_START,
                       end: dt.datetime = DATA_END) -> DataFrame:
    """Live keys at every minute of the covered hours."""
    return kvcache.live_key_counts(_writes(spark, tables_dir), start, end, 60)


def partial_state_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final window means from the partial accumulators flushed by parallel tasks."""
    return windows.merge_window_partials(read_table(spark, tables_dir, "window_partials"))


def missing_window_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Window means that never reached the result cache."""
    return outputs.unpublished(window_average(spark, tables_dir), _writes(spark, tables_dir))
