import datetime as dt
import json
import os

import pytest

import brute
import fake_kv
from tickwise.operators import ticks
from tickwise.plans import ticks as PT
from tickwise.schemas import TABLES
from tickwise.sources.kafka import resume_offsets, to_kafka_records
from tickwise.sources.tables import read_table


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_reading_resumes_behind_the_first_unbroken_range(spark):
    ranges = spark.createDataFrame([("t", 0, 0, 9), ("t", 0, 12, 20), ("t", 1, 5, 5), ("t", -1, 3, 400)], "topic string, partition int, first long, last long")
    assert json.loads(resume_offsets(ranges)) == {"t": {"0": 10, "1": 6}}


def test_impossible_timestamps_are_reported_and_the_others_counted(spark, scratch_dir):
    times = [2 ** 63 - 1, -2 ** 63, -1, 5, 2 ** 63 - 10_001]
    text = '{{"type":"ticker","code":"KRW-A","timestamp":{},"trade_price":2,"trade_volume":1}}'
    rows = [(b"k", text.format(t).encode(), "t", 0, i, dt.datetime(2026, 3, 1), 0) for i, t in enumerate(times)]
    spark.createDataFrame(rows, TABLES["tick_records"]).write.parquet(f"{scratch_dir}/tick_records.parquet")
    assert _rows(PT.ticks_without_window(spark, scratch_dir), ["offset"]) == [(0,), (1,)]
    assert _rows(PT.event_time_window_average(spark, scratch_dir), ["start_ts"]) == [(-10_000,), (0,), ((2 ** 63 - 10_001) // 10_000 * 10_000,)]
