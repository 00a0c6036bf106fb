"""Queries over the landed ticker frames, feed sessions and catalog responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickwise.functions.json_fields import TICK_FIELDS
from tickwise.operators import catalog, copies, delivery, frames, lag, market_frames, sessions, ticks, windows
from tickwise.plans.tables import load_status_points, read_status_history
from tickwise.session import new_work_dir
from tickwise.sources.tables import read_table


def _parsed(spark: SparkSession, tables_dir: str, fields=TICK_FIELDS) -> DataFrame:
    return frames.parse_frames(read_table(spark, tables_dir, "ticker_frames"), fields)


LAG_FIELDS = ("type", "code", "timestamp")
SUMMARY_FIELDS = ("type", "code")


def _session_context(spark: SparkSession, tables_dir: str, prefix: str = catalog.DEFAULT_PREFIX):
    snapshots = read_table(spark, tables_dir, "catalog_snapshots")
    feed = read_table(spark, tables_dir, "feed_sessions")
    markets = catalog.catalog_markets(snapshots, prefix)
    return feed, sessions.session_snapshots(feed, snapshots), markets


def frame_tick_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five tick fields and stream_type of every accepted frame."""
    return frames.frame_ticks(_parsed(spark, tables_dir))


def frame_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine of frames that are not ticks, with the reason and decoded text."""
    return frames.frame_rejects(_parsed(spark, tables_dir))


def resent_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frame contents the exchange sent under more than one frame_seq."""
    return copies.resent_frames(read_table(spark, tables_dir, "ticker_frames"))


def arrival_lag_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact arrival-lag statistics per market."""
    return lag.lag_stats(lag.ticker_lags(_parsed(spark, tables_dir, LAG_FIELDS)))


def arrival_lag_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate arrival-lag percentiles per market."""
    return lag.lag_quantiles(lag.ticker_lags(_parsed(spark, tables_dir, LAG_FIELDS)))


def feed_session_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-session frame, reject and tick counts, codes requested and seen, and the gap before."""
    return sessions.session_summary(read_table(spark, tables_dir, "feed_sessions"),
                                    _parsed(spark, tables_dir, SUMMARY_FIELDS))


def ticker_ingest(spark: SparkSession, tables_dir: str, prefix: str = catalog.DEFAULT_PREFIX) -> DataFrame:
    """Keyed five-field tick records of the subscribed real-time frames."""
    _, snaps, markets = _session_context(spark, tables_dir, prefix)
    return sessions.ingest_records(sessions.subscribed_ticks(_parsed(spark, tables_dir), snaps, markets))


def unlisted_tick_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Real-time ticker frames per session and code that the session's catalog does not list."""
    _, snaps, markets = _session_context(spark, tables_dir)
    return sessions.unlisted_codes(_parsed(spark, tables_dir, SUMMARY_FIELDS), snaps, markets)


def session_subscription_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes a session requested that its catalog lacks, and the reverse."""
    feed, snaps, markets = _session_context(spark, tables_dir)
    return sessions.subscription_audit(feed, snaps, markets)


def frames_to_window_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """End to end: subscribed frames to 10 s mean prices by frame arrival."""
    _, snaps, markets = _session_context(spark, tables_dir)
    subscribed = sessions.subscribed_rows(_parsed(spark, tables_dir), snaps, markets)
    return windows.means_of_sums(windows.sums_of_landed(subscribed, "received_ms", windows.TEN_SECONDS), windows.TEN_SECONDS)


def session_catalog_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The catalog snapshot in force for every feed session."""
    snapshots, feed = (read_table(spark, tables_dir, name) for name in ("catalog_snapshots", "feed_sessions"))
    found = feed.select("session_id", "opened_at").join(sessions.session_snapshots(feed, snapshots), "session_id")
    return found.join(snapshots.select("snapshot_id", "fetched_at"), "snapshot_id", "left").select("session_id", "opened_at", "snapshot_id", "fetched_at")


def ingest_delivery_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per market and hour, ticks that should have been published but are not in the topic, and the reverse."""
    _, snaps, markets = _session_context(spark, tables_dir)
    expected = sessions.subscribed_ticks(_parsed(spark, tables_dir), snaps, markets)
    return delivery.delivery_audit(expected, ticks.wire_ticks(read_table(spark, tables_dir, "tick_records")))


def market_order_flow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Volume and turnover per market, minute and side of the order book."""
    return market_frames.order_flow(read_table(spark, tables_dir, "ticker_frames"))


def market_status_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History of every market's status, from a new table that the frames are loaded into."""
    folder = new_work_dir(spark, "market-status")
    load_status_points(spark, read_table(spark, tables_dir, "ticker_frames"), folder)
    return read_status_history(spark, folder)
