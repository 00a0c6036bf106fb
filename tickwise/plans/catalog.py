"""Queries over the saved catalog responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickwise.operators import catalog
from tickwise.sources.tables import read_table


def _snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "catalog_snapshots")


def catalog_markets(spark: SparkSession, tables_dir: str, prefix: str = catalog.DEFAULT_PREFIX) -> DataFrame:
    """Kept markets per good snapshot, first listing wins."""
    return catalog.catalog_markets(_snapshots(spark, tables_dir), prefix).drop("fetched_at")


def catalog_skipped_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshots left out, with the reason (error status or a body that is not a JSON array)."""
    return catalog.skipped_snapshots(_snapshots(spark, tables_dir))


def catalog_subscription(spark: SparkSession, tables_dir: str, ticket: str | None = None) -> DataFrame:
    """The subscription request of every good snapshot; fails when the newest response is an error."""
    snapshots = _snapshots(spark, tables_dir)
    catalog.require_latest_good(snapshots)
    return catalog.catalog_subscriptions(snapshots, catalog.catalog_markets(snapshots), ticket)


def catalog_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Markets listed, delisted or renamed between consecutive good snapshots."""
    snapshots = _snapshots(spark, tables_dir)
    return catalog.catalog_changes(snapshots, catalog.catalog_markets(snapshots))


def market_dimension_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per market across all snapshots: latest names, first and last listing, still listed."""
    snapshots = _snapshots(spark, tables_dir)
    return catalog.market_dimension(snapshots, catalog.catalog_markets(snapshots))
