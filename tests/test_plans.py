"""Physical plan checks: the hot paths stay in the JVM, read only what they use, and parse once."""

import contextlib
import io
import re

import pytest

from conftest import tables
from tickwise.plans import cache, frames, ticks


def plan_text(df, mode="formatted"):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()


@pytest.mark.parametrize("query", [ticks.window_average, ticks.sliding_window_average, ticks.code_average_price,
                                   ticks.window_log_lines, frames.ticker_ingest, frames.frames_to_window_average,
                                   frames.feed_session_summary, cache.partial_state_merge, cache.kv_live_key_counts])
def test_no_python_in_hot_paths(spark, query):
    text = plan_text(query(spark, tables("sf0.001")))
    assert not re.search(r"BatchEvalPython|ArrowEvalPython|PythonUDF|MapInPandas|FlatMapGroupsInPandas", text)


def test_window_job_parses_once_and_reads_only_used_columns(spark):
    text = plan_text(ticks.window_average(spark, tables("sf0.001")))
    assert text.count("from_json(") == 1
    schema = re.search(r"ReadSchema: (struct<[^\n]*>)", text).group(1)
    assert "key" not in schema and "timestampType" not in schema
    assert "HashAggregate" in text and "SortAggregate" not in text


@pytest.mark.parametrize("query", [ticks.window_average, ticks.window_log_lines, ticks.event_time_window_average, ticks.kv_write_records])
def test_short_windows_move_rows_once(spark, query):
    text = plan_text(query(spark, tables("sf0.001")), "simple")
    assert text.count("Exchange") == 1 and "Sort" not in text


def test_long_windows_combine_before_each_shuffle(spark):
    text = plan_text(ticks.hourly_window_average(spark, tables("sf0.001")), "simple")
    assert text.count("Exchange") == 2
    assert re.search(r"HashAggregate\(keys=\[[^\]]*\], functions=\[partial_", text)


def test_rerun_range_filter_reaches_the_scan(spark):
    import datetime as dt
    from pyspark.sql import functions as F
    from tickwise.operators import ticks as TK
    from tickwise.sources.tables import read_table
    lo = dt.datetime(2026, 3, 1, 22, tzinfo=dt.timezone.utc)
    records = read_table(spark, tables("sf0.001"), "tick_records").filter(F.col("timestamp") >= F.lit(lo))
    text = plan_text(TK.wire_ticks(records))
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThanOrEqual\(timestamp", text)
