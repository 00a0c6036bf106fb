"""Window means by arrival time as a stream that never drops a tick.

The clock is what has been read of the topic, not the wall clock. A topic's
partitions are read at different speeds, and after a stop some are far behind.
By default the slowest one sets the pace: of each partition in a micro-batch the
newest arrival counts, and the smallest of these is the time. A window closes once
that time is past its end by the allowed lateness. Only a micro-batch that holds
heartbeats and no records at all shows that the topic is idle; then the heartbeats'
wall clock closes the last windows.

A record that arrives for a window already closed counts in the oldest window
still open, as it would for a consumer that goes by the time at which it reads.

Between micro-batches only sums are kept: one row for each market and slide of a
window still open, the offset ranges read so far, and the time up to which windows
have closed. Each micro-batch writes them into folders of its own and reads those of
the one before it, so a repeated micro-batch starts from the same state and replaces
its own outputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.functions.json_fields import keep_last_of_repeated_keys
from tickwise.operators import ticks
from tickwise.operators.ranges import merge_ranges, number_ranges, outside_ranges
from tickwise.operators.windows import merge_sums, means_of_buckets, window_sums
from tickwise.schemas import TICK_RECORDS
from tickwise.sinks.files import delete_folder, write_batch_table

HEARTBEAT_TOPIC = "__heartbeat__"
PACES = ("slowest", "greatest")
CLOSED = "closed_until long"
#: Micro-batches whose state stays on disk.
KEPT_STATES = 3


def with_heartbeats(records: DataFrame, heartbeats: DataFrame | None) -> DataFrame:
    """Topic records, with heartbeats as records of a topic of their own."""
    names = [f.name for f in TICK_RECORDS.fields]
    records = records.select(*names)
    if heartbeats is None:
        return records
    own = {"topic": F.lit(HEARTBEAT_TOPIC), "partition": F.lit(-1), "offset": F.col("clock_ms"), "timestamp": F.timestamp_millis("clock_ms")}
    return records.unionByName(heartbeats.select(*(own.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in TICK_RECORDS.fields)))


def read_until(parsed: DataFrame, beats: DataFrame, pace: str) -> int | None:
    """The time in ms up to which a micro-batch has read the topic."""
    newest = parsed.groupBy("topic", "partition").agg(F.max("arrival_ms").alias("ms"))
    read = newest.agg((F.min if pace == "slowest" else F.max)("ms")).first()[0]
    return beats.agg(F.max("offset")).first()[0] if read is None else read


def window_batches(out_dir: str, publish, length_ms: int, slide_ms: int, lateness_ms: int, pace: str = "slowest"):
    """A ``foreachBatch`` function that adds a micro-batch to the open windows and publishes those that close."""
    if pace not in PACES:
        raise ValueError(f"pace must be one of {PACES}")
    if length_ms % slide_ms:
        raise ValueError("window length must be a multiple of the slide")
    made: list[list[str]] = []

    def each(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        state = f"{out_dir}/state"
        earlier = lambda name: spark.read.parquet(f"{state}/{name}/batch_id={batch_id - 1}") if batch_id else None
        parsed = ticks.parse_records(batch.filter(F.col("topic") != HEARTBEAT_TOPIC), ("code", "trade_price")).persist()
        try:
            clock = read_until(parsed, batch.filter(F.col("topic") == HEARTBEAT_TOPIC), pace)
            before = earlier("closed").first().closed_until if batch_id else None
            reached = None if clock is None else (clock - lateness_ms) // slide_ms * slide_ms
            closed = max((t for t in (before, reached) if t is not None), default=None)

            seen, fresh = earlier("offsets"), parsed
            ranges = number_ranges(parsed, ticks.RECORD_KEY[:2], "offset")
            if seen is not None:
                fresh = outside_ranges(parsed, seen, ticks.RECORD_KEY[:2], "offset")
                ranges = merge_ranges(seen.unionByName(ranges), ticks.RECORD_KEY[:2])
            write_batch_table(ticks.rejected_records(fresh), f"{out_dir}/rejects", batch_id)
            sums = window_sums(ticks.accepted_ticks(fresh, ("code", "trade_price")), "arrival_ms", slide_ms)
            if before is not None:  # late ones count in the oldest slide that an open window still covers
                oldest = before - length_ms + slide_ms
                sums = sums.withColumn("start_ts", F.greatest("start_ts", F.lit(oldest))).unionByName(earlier("open").filter(F.col("start_ts") >= oldest))
            tables = {"offsets": ranges, "open": merge_sums(sums), "closed": spark.createDataFrame([(closed,)], CLOSED)}
            made.append([write_batch_table(table, f"{state}/{name}", batch_id) for name, table in tables.items()])
        finally:
            parsed.unpersist()
        if closed != before:
            means = means_of_buckets(spark.read.parquet(f"{state}/open/batch_id={batch_id}"), length_ms, slide_ms)
            publish(means.filter((F.col("end_ts") <= closed) & (F.lit(before is None) | (F.col("end_ts") > F.lit(before)))), batch_id)
        if len(made) > KEPT_STATES:
            for folder in made.pop(0):
                delete_folder(spark, folder)

    return each


def start_arrival_stream(records: DataFrame, heartbeats: DataFrame | None, out_dir: str, checkpoint_dir: str, publish,
                         length_ms: int, slide_ms: int, lateness_ms: int, pace: str, trigger: dict):
    """Start the stream; ``publish`` gets the rows of each micro-batch's closed windows and its number."""
    keep_last_of_repeated_keys()
    each = window_batches(out_dir, publish, length_ms, slide_ms, lateness_ms, pace)
    writer = with_heartbeats(records, heartbeats).writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(each)
    return writer.trigger(**trigger).start()
