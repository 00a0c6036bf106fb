"""Queries over the landed tick topic (``tick_records``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.functions.json_fields import MISSING_FIELD, TICK_FIELDS
from tickwise.operators import candles, copies, disorder, lateness, outputs, recovery, ticks, windows
from tickwise.operators.alerts import price_move_alerts
from tickwise.plans.tables import load_candles, read_candles
from tickwise.session import new_work_dir
from tickwise.sources.tables import read_table


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "tick_records")


def _ticks(spark: SparkSession, tables_dir: str, fields=TICK_FIELDS) -> DataFrame:
    return ticks.wire_ticks(_records(spark, tables_dir), fields)


PRICED = ("code", "trade_price")


def wire_tick_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed ticks of the topic, one per offset, coerced as the consumer reads them."""
    return _ticks(spark, tables_dir)


def tick_record_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine of topic records that are not ticks, with the reason."""
    return ticks.rejected_records(ticks.parse_records(_records(spark, tables_dir)))


def price_round_half_up(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every tick price with its exact half-up rounding to three places."""
    return ticks.with_rounded_price(_ticks(spark, tables_dir, ("trade_price",)))


def tick_display_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The display JSON of every tick (price under ``tradePrice``)."""
    return ticks.display_json(_ticks(spark, tables_dir))


def code_average_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each market's mean price over the whole topic."""
    return windows.keyed_means(_ticks(spark, tables_dir, PRICED))


def _short_window_sums(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Partial states per market and ten seconds of arrival."""
    parsed = ticks.parse_records(_records(spark, tables_dir), PRICED)
    return windows.sums_of_landed(ticks.accepted_rows(parsed, PRICED), "arrival_ms", windows.TEN_SECONDS)


def window_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean price per market and 10 s arrival window."""
    return windows.means_of_sums(_short_window_sums(spark, tables_dir), windows.TEN_SECONDS)


def hourly_window_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean price per market and one-hour arrival window."""
    return windows.tumbling_means(_ticks(spark, tables_dir, PRICED), "arrival_ms", windows.ONE_HOUR)


def sliding_window_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean price per market over 30 s arrival windows starting every 10 s."""
    return windows.means_of_buckets(_short_window_sums(spark, tables_dir), 30_000, windows.TEN_SECONDS)


def event_time_window_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean price per market over 10 s windows of the payload timestamp (replayable).

    Ticks whose window has no bounds in 64 bits are left to ``ticks_without_window``.
    """
    fields = PRICED + ("timestamp",)
    rows = ticks.accepted_rows(ticks.parse_records(_records(spark, tables_dir), fields), fields)
    placed = rows.filter(windows.fits(F.col("timestamp"), windows.TEN_SECONDS))
    return windows.means_of_sums(windows.sums_of_landed(placed, "timestamp", windows.TEN_SECONDS), windows.TEN_SECONDS)


def ticks_without_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ticks whose own timestamp is so far off that no 10 s window can hold it."""
    return _ticks(spark, tables_dir, ("code", "timestamp")).filter(~windows.fits(F.col("timestamp"), windows.TEN_SECONDS))


def window_log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log line printed for every 10 s window result."""
    return outputs.log_lines(window_average(spark, tables_dir))


def kv_write_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The expiring cache write issued for every 10 s window result."""
    return outputs.cache_entries(window_average(spark, tables_dir))


def repeated_tick_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ticks the producer sent more than once (same key and value at other offsets)."""
    return copies.repeated_records(_records(spark, tables_dir))


def event_time_late_ticks(spark: SparkSession, tables_dir: str, delay_ms: int = 0) -> DataFrame:
    """Ticks an event-time watermark with the given delay would drop as late."""
    return lateness.late_ticks(_ticks(spark, tables_dir, ("code", "timestamp")), delay_ms=delay_ms)


def window_price_alert(spark: SparkSession, tables_dir: str, threshold_pct: float = 1.0) -> DataFrame:
    """Markets whose 10 s mean price moved at least ``threshold_pct`` percent from their previous window."""
    return price_move_alerts(window_average(spark, tables_dir), threshold_pct)


def topic_arrival_disorder(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic partition, how far records arrive behind earlier offsets (to size stream lateness)."""
    return disorder.arrival_disorder(_ticks(spark, tables_dir, ()))


def market_candles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-minute price candles per market, from a new candle table that the topic is loaded into."""
    folder = new_work_dir(spark, "market-candles")
    load_candles(spark, _ticks(spark, tables_dir), folder)
    return read_candles(spark, folder)


def market_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the one-minute price returns of every two markets go together."""
    return candles.correlations(candles.candles(candles.trades(_ticks(spark, tables_dir))))


def market_dark_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When the result cache held no mean for a market."""
    ticked = _ticks(spark, tables_dir, ("code",))
    start = windows.window_start(F.col("arrival_ms"), windows.TEN_SECONDS)
    return outputs.dark_periods(ticked.select("code", (start + F.lit(windows.TEN_SECONDS)).alias("end_ts")))


def quarantine_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Windows whose mean changes when records with a misnamed price are counted as well."""
    parsed = ticks.parse_records(_records(spark, tables_dir), PRICED)
    recovered = recovery.recoverable(ticks.rejected_records(parsed.filter(F.col("reason") == MISSING_FIELD), "arrival_ms"))
    return recovery.corrected_windows(windows.sums_of_landed(ticks.accepted_rows(parsed, PRICED), "arrival_ms", windows.TEN_SECONDS), recovered)
