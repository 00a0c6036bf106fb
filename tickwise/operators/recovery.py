"""Records that were rejected only because their price has the name of the display form."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.functions import json_fields as J
from tickwise.functions.rounding import round_price
from tickwise.operators.windows import TEN_SECONDS, mean_price, merge_sums, window_sums

OTHER_NAME = "tradePrice"


def recoverable(rejects: DataFrame) -> DataFrame:
    """topic, partition, offset, arrival_ms, code and trade_price of the rejected records that can be read after all.

    ``rejects`` has topic, partition, offset, arrival_ms and value_text. A record counts
    when it has ``tradePrice``, lacks ``trade_price`` and has all other fields.
    """
    fields = (*J.TICK_FIELDS, OTHER_NAME)
    parsed = rejects.withColumn("_p", J.parse_fields(F.col("value_text"), fields))
    there = lambda name: F.col("_p").getField(name).isNotNull()
    whole = ~there("trade_price")
    for name in fields:
        if name != "trade_price":
            whole &= there(name)
    # one generator, so that the filter does not repeat the parse
    read = F.struct(whole.alias("whole"), J.as_text(F.col("_p").getField("code")).alias("code"), J.as_double(F.col("_p").getField(OTHER_NAME)).alias("trade_price"))
    rows = parsed.select("topic", "partition", "offset", "arrival_ms", F.inline(F.array(read)))
    return rows.filter("whole").drop("whole").distinct()


def corrected_windows(sums: DataFrame, recovered: DataFrame, length_ms: int = TEN_SECONDS) -> DataFrame:
    """code, start_ts, end_ts, recovered, old_avg_price, avg_price of the windows that recovered records fall in.

    ``sums`` are the windows' stored partial states, without the recovered records.
    """
    added = window_sums(recovered, "arrival_ms", length_ms)
    touched = sums.join(added.select("code", "start_ts"), ["code", "start_ts"], "left_semi")
    rounded = lambda df, name: df.select("code", "start_ts", mean_price().alias("_mean")).select("code", "start_ts", round_price(F.col("_mean")).alias(name))
    new = rounded(merge_sums(touched.unionByName(added)), "avg_price")
    counted = added.select("code", "start_ts", F.col("n").alias("recovered"))
    joined = new.join(counted, ["code", "start_ts"]).join(rounded(touched, "old_avg_price"), ["code", "start_ts"], "left")
    return joined.select("code", "start_ts", (F.col("start_ts") + F.lit(length_ms)).alias("end_ts"), "recovered", "old_avg_price", "avg_price")
