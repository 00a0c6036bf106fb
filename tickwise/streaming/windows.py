"""Window means over the tick topic as a stream.

Windows by arrival time never drop a tick and are the work of ``arrival``. This
module holds their outputs, and windows by other clocks: the tick's own timestamp,
or the time of processing. There the watermark trails the greatest clock seen by the
allowed lateness, and a window is emitted once, in append mode, when the
watermark passes its end. A record arriving after its window closed is
dropped, as Spark's window aggregation does.

Two chained aggregations do the work. The first keeps one state row per
record (topic, partition, offset) and window, so a record read again at an
offset already seen counts once, and lateness is judged by the window's end
rather than by the record's own time. The second sums the records of each
closed window.

A watermark only moves when rows arrive, so an idle topic would hold its last
windows back. Heartbeat rows fix that: they carry only a clock value, join
the same aggregation under a null market, and are dropped after it by their
zero count. A live deployment uses ``rate_heartbeats`` (the wall clock, which
is the arrival clock of a live topic); a replay of landed history uses
``file_heartbeats`` and writes a heartbeat past the end of the data.

Results go through ``foreachBatch``: each micro-batch's rows are written once
to a batch folder, and its log lines and cache entries are derived from
those written rows, so the outputs agree and a replayed batch rewrites the
same folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickwise.functions.rounding import round_price
from tickwise.operators import outputs, ticks
from tickwise.operators.windows import mean_price, price_state
from tickwise.schemas import WINDOW_RESULT
from tickwise.sinks.files import existing_table, write_batch_table, write_batch_text
from tickwise.sinks.kv import write_cache_entries
from tickwise.streaming.arrival import HEARTBEAT_TOPIC, start_arrival_stream

HEARTBEAT_SCHEMA = T.StructType([T.StructField("clock_ms", T.LongType())])
#: Clocks that Spark's timestamps can hold (years 1 to 9999), in epoch milliseconds.
CLOCK_RANGE_MS = (-62_135_596_800_000, 253_402_300_799_999)


def rate_heartbeats(spark: SparkSession, rows_per_second: int = 1) -> DataFrame:
    """Wall-clock heartbeats for a live topic."""
    return (spark.readStream.format("rate").option("rowsPerSecond", str(rows_per_second)).load()
            .select(F.unix_millis("timestamp").alias("clock_ms")))


def file_heartbeats(spark: SparkSession, folder: str) -> DataFrame:
    """Heartbeats read from Parquet files of ``clock_ms`` dropped into ``folder``."""
    return spark.readStream.schema(HEARTBEAT_SCHEMA).parquet(folder)


def write_heartbeat(spark: SparkSession, folder: str, clock_ms: int, name: str) -> None:
    spark.createDataFrame([(int(clock_ms),)], HEARTBEAT_SCHEMA).coalesce(1) \
        .write.mode("overwrite").parquet(f"{folder}/{name}")


def _with_clock_reason(parsed: DataFrame, clock: str) -> DataFrame:
    """Parsed records; one whose own time is no possible timestamp is rejected when that time is the clock."""
    if clock != "event":
        return parsed
    outside = F.col("reason").isNull() & ~F.col("timestamp").between(*CLOCK_RANGE_MS)
    return parsed.withColumn("reason", F.when(outside, F.lit("timestamp_out_of_range")).otherwise(F.col("reason")))


def stream_rejects(records: DataFrame, clock: str = "arrival") -> DataFrame:
    """topic, partition, offset, reason, value_text of the records that the window stream leaves out.

    A stream without state, to be written by a query of its own beside the window stream.
    """
    parsed = _with_clock_reason(ticks.parse_records(records), clock)
    return parsed.filter(F.col("reason").isNotNull()).select(*ticks.RECORD_KEY, "reason", "value_text")


def stream_window_means(records: DataFrame, heartbeats: DataFrame | None, length_ms: int,
                        slide_ms: int | None = None, lateness_ms: int = 60_000,
                        clock: str = "event") -> DataFrame:
    """Streaming code, avg_price, start_ts, end_ts from raw topic records.

    ``clock`` is ``"event"`` (payload timestamp) or ``"processing"`` (the micro-batch's own time, as a wall-clock window
    would see it; windows are then only as fine as the trigger interval).
    Records that ``stream_rejects`` reports have no part in any window.
    """
    slide_ms = slide_ms or length_ms
    parsed = _with_clock_reason(ticks.parse_records(records), clock).filter(F.col("reason").isNull())
    clock_col = {"event": F.col("timestamp"),
                 "processing": F.unix_millis(F.current_timestamp())}[clock]
    data = parsed.select("topic", "partition", "offset", "code", "trade_price", clock_col.alias("clock_ms"))
    if heartbeats is not None:
        beats = heartbeats.select(F.lit(HEARTBEAT_TOPIC).alias("topic"), F.lit(-1).alias("partition"),
                                  F.col("clock_ms").alias("offset"), F.lit(None).cast("string").alias("code"),
                                  F.lit(None).cast("double").alias("trade_price"), "clock_ms")
        data = data.unionByName(beats)
    timed = data.withColumn("t", F.timestamp_millis("clock_ms")).withWatermark("t", f"{lateness_ms} milliseconds")
    # Stage 1: one state row per record and window. A record seen again at the
    # same offset lands on the same rows; a record is dropped only for windows
    # that have already closed.
    per_record = (timed.groupBy("topic", "partition", "offset", "code",
                                F.window("t", f"{length_ms} milliseconds", f"{slide_ms} milliseconds"))
                  .agg(F.first("trade_price").alias("trade_price")))
    # Stage 2: records of a closed window, summed. window_time is the window's
    # last instant; the slide-long bucket holding it identifies the window.
    ends = F.window(F.window_time("window"), f"{slide_ms} milliseconds")
    sums = per_record.groupBy("code", ends.alias("bucket")).agg(*price_state(F.col("trade_price")))
    end_ts = F.unix_millis("bucket.end")
    means = (sums.filter(F.col("n") > 0)
             .select("code", mean_price().alias("_mean"), (end_ts - F.lit(length_ms)).alias("start_ts"),
                     end_ts.alias("end_ts")))
    return means.select("code", round_price(F.col("_mean")).alias("avg_price"), "start_ts", "end_ts")


def publish_batch(out_dir: str, ttl_seconds: int = outputs.DEFAULT_TTL_SECONDS, kv_client_factory=None,
                  echo: bool = False):
    """A ``foreachBatch`` function writing results, log lines and cache entries of one micro-batch.

    The log is the text folder; with ``echo`` every line is printed on the driver's
    console as well, one task's lines at a time.
    """
    def publish(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        path = write_batch_table(batch, f"{out_dir}/results", batch_id)
        written = spark.read.parquet(path)
        lines = outputs.log_lines(written)
        write_batch_text(lines, f"{out_dir}/log_lines", batch_id)
        if echo:
            for row in lines.select("line").toLocalIterator():
                print(row.line)
        entries_path = write_batch_table(outputs.cache_entries(written, ttl_seconds), f"{out_dir}/cache_entries",
                                         batch_id)
        if kv_client_factory is not None:
            write_cache_entries(spark.read.parquet(entries_path), kv_client_factory)
    return publish


def start_window_stream(records: DataFrame, heartbeats: DataFrame | None, out_dir: str, checkpoint_dir: str,
                        length_ms: int = 10_000, slide_ms: int | None = None, lateness_ms: int = 60_000,
                        clock: str = "arrival", trigger: dict | None = None, ttl_seconds: int = 60,
                        kv_client_factory=None, echo: bool = False, pace: str = "slowest"):
    """Start the stream; offsets and open-window state live in ``checkpoint_dir``.

    Windows by arrival never drop a tick; see ``arrival`` for what ``pace`` means.
    The other clocks drop ticks whose window has closed.
    """
    trigger = trigger or {"processingTime": "1 second"}
    publish = publish_batch(out_dir, ttl_seconds, kv_client_factory, echo)
    if clock == "arrival":
        return start_arrival_stream(records, heartbeats, out_dir, checkpoint_dir, publish, length_ms, slide_ms or length_ms, lateness_ms, pace, trigger)
    means = stream_window_means(records, heartbeats, length_ms, slide_ms, lateness_ms, clock)
    writer = means.writeStream.outputMode("append").option("checkpointLocation", checkpoint_dir).foreachBatch(publish)
    return writer.trigger(**trigger).start()


def read_stream_results(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every window the stream has emitted so far (all micro-batch folders)."""
    found = existing_table(spark, f"{out_dir}/results", WINDOW_RESULT)
    return spark.createDataFrame([], WINDOW_RESULT) if found is None else found.select(*WINDOW_RESULT.fieldNames())
