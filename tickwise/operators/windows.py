"""Per-market mean price over time windows.

The mean is unweighted (volume is no weight) and every tick counts, copies
re-sent at new offsets included. Sums and counts are combined map-side before
the shuffle, so a market holding a large share of the ticks costs no more
than any other; partial states are merged by adding counts and sums, never by
averaging means.

Windows are ``[start, start + length)`` with ``start`` a multiple of the slide
since the epoch, computed in integer milliseconds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.functions.rounding import round_price

TEN_SECONDS = 10_000
ONE_HOUR = 3_600_000


def window_start(t_ms: Column, slide_ms: int) -> Column:
    """Start of the slide-aligned window holding ``t_ms`` (rounded toward negative infinity)."""
    return t_ms - F.pmod(t_ms, F.lit(slide_ms))


# Order-independent sums: decimal addition is exact. Prices from LARGE up have fewer than seven
# decimal places and are summed apart, so neither sum can overflow below ten billion ticks.
EXACT, EXACT_LARGE, LARGE = "decimal(38,18)", "decimal(38,6)", 1e10


def exact_parts(price: Column) -> tuple[Column, Column]:
    """A price as a decimal in the column for its size, zero in the other; the large one is null beyond 1e22."""
    small = F.abs(price) < LARGE
    return (F.when(small, price.try_cast(EXACT)).when(price.isNotNull(), F.lit(0).cast(EXACT)),
            F.when(small, F.lit(0).cast(EXACT_LARGE)).when(F.abs(price) < 1e22, price.try_cast(EXACT_LARGE)))


def mean_price() -> Column:
    """The mean of a group's prices from the columns of its partial state.

    One price is its own mean (exact). Otherwise the exact decimal sums are
    divided once, so the result does not depend on how rows were split or
    ordered across tasks; only a group holding a price of 1e22 or more uses
    the double sum.
    """
    n = F.col("n")
    return (F.when(n == 1, F.col("single"))
            .when(F.col("odd") > 0, F.col("price_sum") / n)
            .otherwise((F.col("exact_sum").cast("double") + F.col("large_sum").cast("double")) / n))


def means_of_sums(sums: DataFrame, length_ms: int) -> DataFrame:
    """code, avg_price, start_ts, end_ts: the mean of each partial state, rounded half-up to three places."""
    means = (sums.filter(F.col("n") > 0)
             .select("code", "start_ts", mean_price().alias("_mean")))
    return means.select("code", round_price(F.col("_mean")).alias("avg_price"), "start_ts",
                        (F.col("start_ts") + F.lit(length_ms)).alias("end_ts"))


def price_state(price: Column) -> list[Column]:
    """Aggregates of the mergeable partial state of a group of prices (null prices are not counted)."""
    exact, large = exact_parts(price)
    return [F.count(price).alias("n"), F.sum(exact).alias("exact_sum"), F.sum(large).alias("large_sum"),
            F.sum(price).alias("price_sum"), F.count_if(price.isNotNull() & large.isNull()).alias("odd"),
            F.min(price).alias("single")]


def merge_state() -> list[Column]:
    """Aggregates merging partial states: counts and sums add, the single price is the minimum."""
    return [F.sum("n").alias("n"), F.sum("exact_sum").alias("exact_sum"), F.sum("large_sum").alias("large_sum"),
            F.sum("price_sum").alias("price_sum"), F.sum("odd").alias("odd"), F.min("single").alias("single")]


def window_sums(ticks: DataFrame, time_col: str, slide_ms: int) -> DataFrame:
    """The mergeable partial state per code and slide bucket."""
    return (ticks.groupBy(F.col("code"), window_start(F.col(time_col), slide_ms).alias("start_ts"))
            .agg(*price_state(F.col("trade_price"))))


def sums_of_landed(rows: DataFrame, time_col: str, slide_ms: int) -> DataFrame:
    """The same for rows with copies, which are equal in every column and count once.

    For short windows only: rows move once, to the task of their market and window, where
    copies are removed and prices summed. A busy market is spread by its many windows.
    """
    placed = rows.withColumn("start_ts", window_start(F.col(time_col), slide_ms)).repartition("code", "start_ts").distinct()
    return placed.groupBy("code", "start_ts").agg(*price_state(F.col("trade_price")))


def merge_sums(partials: DataFrame, keys=("code", "start_ts")) -> DataFrame:
    """Merge partial states by adding counts and sums."""
    return partials.groupBy(*keys).agg(*merge_state())


def fits(t_ms: Column, length_ms: int) -> Column:
    """Whether the bounds of a time's windows are numbers of 64 bits."""
    return t_ms.between(-2 ** 63 + length_ms, 2 ** 63 - 1 - length_ms)


def tumbling_means(ticks: DataFrame, time_col: str, length_ms: int = TEN_SECONDS) -> DataFrame:
    """code, avg_price, start_ts, end_ts for every tumbling window holding at least one tick."""
    return means_of_sums(window_sums(ticks, time_col, length_ms), length_ms)


def sliding_means(ticks: DataFrame, time_col: str, length_ms: int = 30_000,
                  slide_ms: int = TEN_SECONDS) -> DataFrame:
    """Means over overlapping windows: each tick lies in ``length / slide`` windows.

    Ticks are first reduced to one partial state per code and slide bucket;
    only those states are fanned out to the windows covering them.
    """
    if length_ms % slide_ms:
        raise ValueError("window length must be a multiple of the slide")
    return means_of_buckets(window_sums(ticks, time_col, slide_ms), length_ms, slide_ms)


def means_of_buckets(per_bucket: DataFrame, length_ms: int, slide_ms: int) -> DataFrame:
    """Means of the windows that cover partial states of one slide each."""
    k = length_ms // slide_ms
    if k == 1:
        return means_of_sums(per_bucket, length_ms)
    fanned = (per_bucket
              .withColumn("_i", F.explode(F.sequence(F.lit(0), F.lit(k - 1))))
              .select("code", (F.col("start_ts") - F.col("_i") * F.lit(slide_ms)).alias("start_ts"),
                      "n", "exact_sum", "large_sum", "price_sum", "odd", "single"))
    return means_of_sums(merge_sums(fanned), length_ms)


def keyed_means(ticks: DataFrame) -> DataFrame:
    """Each code's mean price over all its ticks, with no window bounds."""
    sums = ticks.groupBy("code").agg(*price_state(F.col("trade_price")))
    return sums.select("code", mean_price().alias("_mean")).select("code", round_price(F.col("_mean")).alias("avg_price"))


def merge_window_partials(partials: DataFrame) -> DataFrame:
    """Final window means from flushed partial accumulators.

    ``partials``: partial_id, code, start_ts, end_ts, n, price_sum. Rows with
    the same partial_id are copies, equal in every column, and count once.
    Copies are removed by a hash aggregate over the partial's columns
    (spread by partial_id, combined map-side); the merge then adds counts
    and sums with partial aggregation, so a window with very many partials
    is reduced before it moves.
    """
    keys = ["code", "start_ts", "end_ts"]
    one_each = partials.select("partial_id", *keys, "n", "price_sum").distinct()
    exact, large = exact_parts(F.col("price_sum"))
    totals = (one_each.groupBy(*keys)
              .agg(F.sum("n").alias("n"), F.sum(exact).alias("exact_sum"), F.sum(large).alias("large_sum"),
                   F.sum("price_sum").alias("price_sum"), F.count_if(large.isNull()).alias("odd"))
              .withColumn("single", F.col("price_sum"))  # of one tick: the other partials are empty
              .filter(F.col("n") > 0))
    return (totals.select(*keys, F.col("n").cast("bigint").alias("n"), mean_price().alias("_mean"))
            .select(*keys, "n", round_price(F.col("_mean")).alias("avg_price")))
