"""Raw feed inputs saved as files: ticker messages and catalog responses.

Ticker messages land as text files with one message per line; catalog
responses land as one file per fetch. Both become the same columns as the
landed tables, so every job runs on them unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwise.sinks.files import newest_version, write_version

#: Lines that a numbered file can hold.
LINES = 1 << 32


def feed_lines(spark: SparkSession, path: str, streaming: bool = False) -> DataFrame:
    """Lines of text files with the file and the piece of it that each comes from."""
    meta = [F.col(f"_metadata.{name}").alias(name) for name in ("file_path", "file_block_start", "file_modification_time")]
    return (spark.readStream if streaming else spark.read).format("text").load(path).select("value", *meta)


def numbered_frames(lines: DataFrame, register_dir: str, session_id: int | None = None) -> DataFrame:
    """frame_seq, session_id, received_at, frame for every one of the ``feed_lines``.

    ``frame_seq`` is made of the file's number and the line's place in it. The files'
    numbers are kept at ``register_dir``, so reading a file again gives the same
    numbers, and no two lines share one, identical messages included. Large files are
    read in pieces; the lines of the pieces before give a piece its first number.
    ``received_at`` is the file's modification time (the landing clock).
    """
    spark, piece = lines.sparkSession, ["file_path", "file_block_start"]
    placed = lines.withColumn("row", F.monotonically_increasing_id())
    pieces = placed.groupBy(*piece, "file_modification_time").agg(F.min("row").alias("first"), F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("file_path").orderBy("file_block_start")) - F.col("n")
    starts = pieces.select(*piece, (before - F.col("first")).alias("shift"))
    files = _register(spark, pieces.select("file_path", "file_modification_time").distinct(), register_dir)
    numbered = placed.join(starts, piece).join(files, "file_path")
    return numbered.select((F.col("number") * F.lit(LINES) + F.col("row") + F.col("shift")).alias("frame_seq"), F.lit(session_id).cast("bigint").alias("session_id"),
                           F.col("file_modification_time").alias("received_at"), F.col("value").cast("binary").alias("frame"))


def _register(spark: SparkSession, files: DataFrame, register_dir: str) -> DataFrame:
    """file_path and number of every file seen so far; new ones are added in the order they were saved."""
    version, known = newest_version(spark, register_dir)
    new = files if known is None else files.join(known, "file_path", "left_anti")
    last = 0 if known is None else known.agg(F.max("number")).first()[0] or 0
    place = F.row_number().over(Window.orderBy("file_modification_time", "file_path"))
    named = new.select("file_path", (place + F.lit(last)).cast("bigint").alias("number"))
    if known is None or named.head(1):
        write_version(named if known is None else known.unionByName(named), register_dir, version + 1)
    return newest_version(spark, register_dir)[1]


def read_feed_lines(spark: SparkSession, path: str, register_dir: str, session_id: int | None = None) -> DataFrame:
    """Frames from text files of one message per line."""
    return numbered_frames(feed_lines(spark, path), register_dir, session_id)


def read_catalog_responses(spark: SparkSession, path: str, status: int = 200) -> DataFrame:
    """Saved catalog responses, one file each: snapshot_id, fetched_at, status, body.

    ``fetched_at`` is the file's modification time. ``snapshot_id`` orders snapshots
    by it: epoch milliseconds and three more digits, which number the files that were
    saved in the same millisecond.
    """
    files = spark.read.text(path, wholetext=True).select("value", "_metadata")
    fetched = F.col("_metadata.file_modification_time")
    place = F.row_number().over(Window.partitionBy(F.unix_millis(fetched)).orderBy("_metadata.file_path")) - 1
    return files.select((F.unix_millis(fetched) * 1000 + place).alias("snapshot_id"), fetched.alias("fetched_at"),
                        F.lit(status).cast("int").alias("status"), F.col("value").alias("body"))
