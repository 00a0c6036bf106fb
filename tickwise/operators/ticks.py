"""Tick records from the message topic: decoding, validation and typed ticks.

A record is one (topic, partition, offset); rows landed twice at the same
offset are copies and count once. Records re-sent by the producer at a new
offset are separate records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.functions import json_fields as J

RECORD_KEY = ["topic", "partition", "offset"]


def epoch_ms(ts: Column) -> Column:
    """A timestamp as epoch milliseconds, truncated."""
    return F.unix_millis(ts)


def utc_date(ms: Column) -> Column:
    """The UTC calendar date of epoch milliseconds, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(ms / F.lit(86_400_000)).cast("int"))


def utc_hour(ms: Column) -> Column:
    """The UTC hour (0 to 23) of epoch milliseconds, whatever the session time zone."""
    return F.pmod(F.floor(ms / F.lit(3_600_000)), F.lit(24)).cast("int")


def decode_utf8(b: Column) -> Column:
    """Bytes as UTF-8 text; each invalid byte sequence becomes U+FFFD."""
    return F.make_valid_utf8(b.cast("string"))


def parse_records(records: DataFrame, fields=J.TICK_FIELDS) -> DataFrame:
    """Every record with its reject reason (null when accepted) and its five coerced fields.

    Output: topic, partition, offset, arrival_ms, value_text, reason,
    and the tick fields named in ``fields`` (all five by default). Copies at
    one offset are not removed here.

    The JSON is parsed once per record: reason and fields are produced by one
    generator, which also keeps later filters on ``reason`` from being pushed
    down into (and repeating) the parse.
    """
    parsed = records.select(
        "topic", "partition", "offset",
        epoch_ms(F.col("timestamp")).alias("arrival_ms"),
        decode_utf8(F.col("value")).alias("value_text"),
    ).withColumn("_p", J.parse_fields(F.col("value_text")))
    return parsed.select("topic", "partition", "offset", "arrival_ms", "value_text",
                         J.read_once(F.col("value_text"), F.col("_p"), fields=fields))


def accepted_rows(parsed: DataFrame, fields=J.TICK_FIELDS) -> DataFrame:
    """Accepted records as landed, copies included: topic, partition, offset, arrival_ms and the tick fields."""
    return parsed.filter(F.col("reason").isNull()).select(*RECORD_KEY, "arrival_ms", *fields)


def accepted_ticks(parsed: DataFrame, fields=J.TICK_FIELDS) -> DataFrame:
    """The same records, one per offset.

    Rows repeating an offset are copies, equal in every column, so a
    ``distinct`` over the row removes them; it runs as a hash aggregate that
    drops copies map-side.
    """
    return accepted_rows(parsed, fields).distinct()


def rejected_records(parsed: DataFrame, *more: str) -> DataFrame:
    """Quarantine rows: topic, partition, offset, reason, value_text and any ``more`` columns; one per offset."""
    return (parsed.filter(F.col("reason").isNotNull())
            .select(*RECORD_KEY, "reason", "value_text", *more)
            .distinct())


def wire_ticks(records: DataFrame, fields=J.TICK_FIELDS) -> DataFrame:
    """Typed ticks of the topic, coerced as the consumer reads them; only ``fields`` are kept."""
    return accepted_ticks(parse_records(records, fields), fields)


def fail_on_reject(parsed: DataFrame) -> DataFrame:
    """Strict mode: the first rejected record fails the run with its offset and reason."""
    message = F.concat(F.lit("rejected tick record "), F.col("topic"), F.lit("/"),
                       F.col("partition").cast("string"), F.lit("@"), F.col("offset").cast("string"),
                       F.lit(": "), F.col("reason"))
    return parsed.withColumn("reason", F.when(F.col("reason").isNotNull(), F.raise_error(message)))


def with_rounded_price(ticks: DataFrame) -> DataFrame:
    """Each tick's price and its value rounded half-up to three places."""
    from tickwise.functions.rounding import round_price
    return ticks.select(*RECORD_KEY, "trade_price", round_price(F.col("trade_price")).alias("rounded"))


def display_json(ticks: DataFrame) -> DataFrame:
    """The display form of a tick: like the wire JSON, but the price is named ``tradePrice``."""
    return ticks.select(*RECORD_KEY, J.tick_json(F.col("type"), F.col("code"), F.col("timestamp"),
                                                 F.col("trade_price"), F.col("trade_volume"),
                                                 price_name="tradePrice").alias("display"))
