"""Content sent more than once under different sequence numbers or offsets.

Content is compared by its bytes. Groups are keyed by the SHA-256 digest and
the length of the bytes, so the shuffle carries 40 bytes per row instead of
the content itself; a collision of SHA-256 is not a practical concern.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.operators.ticks import decode_utf8, epoch_ms


def resent_frames(frames: DataFrame) -> DataFrame:
    """first_seq, copies, first_received_at, last_received_at, bytes for content held by 2+ frame_seq."""
    per_seq = (frames.select("frame_seq", "received_at",
                             F.sha2(F.col("frame"), 256).alias("_digest"),
                             F.octet_length("frame").cast("bigint").alias("bytes"))
               .distinct())
    return (per_seq.groupBy("_digest", "bytes")
            .agg(F.min("frame_seq").alias("first_seq"), F.count(F.lit(1)).alias("copies"),
                 F.min("received_at").alias("first_received_at"),
                 F.max("received_at").alias("last_received_at"))
            .filter(F.col("copies") >= 2)
            .select("first_seq", "copies", "first_received_at", "last_received_at", "bytes"))


def repeated_records(records: DataFrame) -> DataFrame:
    """Records with identical topic, partition, key and value at two or more offsets.

    Keys are short market codes and are grouped as they are; values are
    grouped by digest and length.
    """
    per_offset = (records.select("topic", "partition", "offset", "key",
                                 epoch_ms(F.col("timestamp")).alias("arrival_ms"),
                                 F.sha2(F.col("value"), 256).alias("_vd"), F.octet_length("value").alias("_vl"))
                  .distinct())
    return (per_offset.groupBy("topic", "partition", "key", "_vd", "_vl")
            .agg(F.min("offset").alias("first_offset"), F.count(F.lit(1)).alias("copies"),
                 F.min("arrival_ms").alias("first_arrival_ms"), F.max("arrival_ms").alias("last_arrival_ms"))
            .filter(F.col("copies") >= 2)
            .select("topic", "partition", "first_offset", "copies", decode_utf8(F.col("key")).alias("code"),
                    "first_arrival_ms", "last_arrival_ms"))
