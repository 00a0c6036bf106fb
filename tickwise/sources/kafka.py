"""The tick topic read from, or written to, a Kafka broker.

The Kafka connector jar must be on the classpath; the options are plain
Structured Streaming options, so the returned frames have the same columns as
the landed ``tick_records`` table (key, value, topic, partition, offset,
timestamp, timestampType).
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Header that carries a record's frame number.
FRAME_SEQ = "frame_seq"


def kafka_source_options(brokers: str, topic: str, group_id: str | None = None,
                         starting_offsets: str = "latest",
                         max_offsets_per_trigger: int | None = None) -> dict[str, str]:
    """Options of the tick topic source.

    ``latest`` applies only to the first start of a query; later starts
    resume from the offsets in the query's checkpoint.
    """
    options = {
        "kafka.bootstrap.servers": brokers,
        "subscribe": topic,
        "startingOffsets": starting_offsets,
        "failOnDataLoss": "true",
        "includeHeaders": "true",
    }
    if group_id:
        options["kafka.group.id"] = group_id
    if max_offsets_per_trigger:
        options["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    return options


def read_tick_topic(spark: SparkSession, brokers: str, topic: str, **kwargs) -> DataFrame:
    """Stream of raw tick records from the broker."""
    return (spark.readStream.format("kafka")
            .options(**kafka_source_options(brokers, topic, **kwargs)).load())


def kafka_sink_options(brokers: str, topic: str) -> dict[str, str]:
    return {"kafka.bootstrap.servers": brokers, "topic": topic}


def resume_offsets(ranges: DataFrame) -> str:
    """Starting offsets, as the broker source takes them, behind the first unbroken range of each partition landed.

    ``ranges``: topic, partition, first, last. What was landed beyond a gap is read again and skipped by its offset.
    """
    starts: dict[str, dict[str, int]] = {}
    for row in ranges.filter("partition >= 0").groupBy("topic", "partition").agg(F.min("last").alias("last")).collect():
        starts.setdefault(row.topic, {})[str(row.partition)] = row.last + 1
    return json.dumps(starts)


def to_kafka_records(records: DataFrame) -> DataFrame:
    """Key and value as UTF-8 text, with frame_seq as a header."""
    sent = F.struct(F.lit(FRAME_SEQ).alias("key"), F.col("frame_seq").cast("string").cast("binary").alias("value"))
    return records.select(F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"), F.array(sent).alias("headers"))


def write_tick_topic(records: DataFrame, brokers: str, topic: str) -> None:
    """Publish keyed tick records in one batch write."""
    (to_kafka_records(records).write.format("kafka")
     .options(**kafka_sink_options(brokers, topic)).save())


def topic_sender(brokers: str, topic: str) -> Callable[[DataFrame], None]:
    """A function that publishes records to the topic."""
    return lambda records: write_tick_topic(records, brokers, topic)


def with_frame_seq(records: DataFrame) -> DataFrame:
    """Records read from the topic, with the frame_seq that was sent along instead of their headers; null without one."""
    found = F.filter("headers", lambda h: h["key"] == FRAME_SEQ)
    return records.withColumn("frame_seq", F.get(found, F.lit(0))["value"].cast("string").try_cast("bigint")).drop("headers")


def first_sent(records: DataFrame) -> DataFrame:
    """Of records with the same frame_seq only the first one in the topic; records without one all stay."""
    numbered = records.filter("frame_seq IS NOT NULL")
    place = F.dense_rank().over(Window.partitionBy("topic", "frame_seq").orderBy("partition", "offset"))
    return records.filter("frame_seq IS NULL").unionByName(numbered.withColumn("_place", place).filter("_place = 1").drop("_place"))
