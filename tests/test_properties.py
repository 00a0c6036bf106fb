"""Properties over generated inputs: round trips, splits and repartitioning change nothing."""

import datetime as dt
import json
import random

from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

import brute
from tickwise.functions.json_fields import tick_json
from tickwise.operators import ticks as TK
from tickwise.operators import windows as W
from tickwise.schemas import TICK, WINDOW_PARTIALS

# Made-up ticks: odd codes (quotes, backslashes, non-ASCII, control characters), any finite doubles.
TEXT = st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=12)
TICKS = st.lists(st.tuples(TEXT, TEXT, st.integers(-2 ** 62, 2 ** 62),
                           st.floats(allow_nan=False, allow_infinity=False),
                           st.floats(allow_nan=False, allow_infinity=False)), min_size=1, max_size=40)


@settings(max_examples=8, deadline=None)
@given(TICKS)
def test_wire_json_round_trip(spark, rows):
    df = spark.createDataFrame(rows, TICK)
    wire = df.select(tick_json(F.col("type"), F.col("code"), F.col("timestamp"), F.col("trade_price"),
                               F.col("trade_volume")).alias("v"))
    records = wire.select(F.lit("t").alias("topic"), F.lit(0).alias("partition"),
                          F.monotonically_increasing_id().alias("offset"), F.col("v").cast("binary").alias("value"),
                          F.timestamp_millis(F.lit(0)).alias("timestamp"))
    got = sorted((r.type, r.code, r.timestamp, r.trade_price, r.trade_volume)
                 for r in TK.wire_ticks(records).collect())
    assert got == sorted(rows)
    for r in wire.collect():
        assert list(json.loads(r.v)) == ["type", "code", "timestamp", "trade_price", "trade_volume"]


PRICES = st.lists(st.tuples(st.sampled_from(["KRW-A", "KRW-B", "krw-a", "null"]),
                            st.integers(0, 59_999),
                            st.one_of(st.floats(1e-8, 2e8), st.integers(0, 10 ** 6).map(lambda k: k / 1000 + 0.0005))),
                  min_size=1, max_size=120)


@settings(max_examples=8, deadline=None)
@given(PRICES, st.integers(0, 2 ** 31))
def test_partials_in_any_split_merge_to_the_same_means(spark, rows, seed):
    rng = random.Random(seed)
    groups = {}
    for code, t, p in rows:
        groups.setdefault((code, t - t % 10_000), []).append(p)
    partials, pid = [], 0
    at = dt.datetime(2026, 3, 1, 21, 0)
    for (code, start), prices in groups.items():
        cuts = sorted(rng.sample(range(len(prices) + 1), min(2, len(prices) + 1)))
        pieces = [prices[:cuts[0]], prices[cuts[0]:cuts[-1]], prices[cuts[-1]:]]
        for piece in pieces:
            partials.append((pid, rng.randrange(4), code, start, start + 10_000, float(len(piece)), float(sum(piece)), at))
            if rng.random() < 0.3:
                partials.append(partials[-1])
            pid += 1
    got = {(r.code, r.start_ts): r for r in W.merge_window_partials(spark.createDataFrame(partials, WINDOW_PARTIALS)).collect()}
    assert set(got) == set(groups)
    for k, prices in groups.items():
        assert got[k].n == len(prices)
        # Partial sums were added in a different order; the allowance covers it.
        assert brute.mean_matches(got[k].avg_price, prices), (k, got[k].avg_price)


@settings(max_examples=6, deadline=None)
@given(PRICES, st.integers(1, 9))
def test_repartitioning_changes_no_mean(spark, rows, parts):
    df = spark.createDataFrame([(c, t, p) for c, t, p in rows], "code string, arrival_ms bigint, trade_price double")
    a = {(r.code, r.start_ts): r.avg_price for r in W.tumbling_means(df, "arrival_ms").collect()}
    b = {(r.code, r.start_ts): r.avg_price for r in W.tumbling_means(df.repartition(parts), "arrival_ms").collect()}
    groups = {}
    for code, t, p in rows:
        groups.setdefault((code, t - t % 10_000), []).append(p)
    assert set(a) == set(b) == set(groups)
    for k, prices in groups.items():
        assert brute.mean_matches(a[k], prices) and brute.mean_matches(b[k], prices)
    s = {(r.code, r.start_ts): r.avg_price for r in W.sliding_means(df.repartition(parts), "arrival_ms").collect()}
    slid = {}
    for code, t, p in rows:
        for i in range(3):
            slid.setdefault((code, t - t % 10_000 - i * 10_000), []).append(p)
    assert set(s) == set(slid)
    for k, prices in slid.items():
        assert brute.mean_matches(s[k], prices)


ORDERED = st.lists(st.tuples(st.integers(0, 3), st.integers(0, 50), st.integers(-10 ** 6, 10 ** 6)),
                   min_size=1, max_size=300, unique_by=lambda r: (r[0], r[1]))


@settings(max_examples=8, deadline=None)
@given(ORDERED, st.integers(1, 7), st.booleans())
def test_max_before_matches_a_sequential_scan(spark, rows, parts, grouped):
    from tickwise.operators.ordered import max_before
    df = spark.createDataFrame(rows, "g int, o int, v bigint")
    order_cols = ["o"] if grouped else ["o", "g"]
    got = {(r.g, r.o): r.m for r in max_before(df, order_cols, "v", "m", ["g"] if grouped else None, parts).collect()}
    want, running = {}, {}
    order = sorted(rows, key=lambda r: (r[0], r[1]) if grouped else (r[1], r[0]))
    for g, o, v in order:
        key = g if grouped else None
        want[(g, o)] = running.get(key)
        running[key] = v if key not in running else max(running[key], v)
    assert got == want
