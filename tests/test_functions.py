import math
import random

from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

import brute
from tickwise.functions import json_fields
from tickwise.functions.jvm_text import jvm_double_text
from tickwise.functions.rounding import round_price
from tickwise.operators import ticks as TK
from tickwise.operators import windows


def _round_all(spark, values):
    df = spark.createDataFrame([(float(v),) for v in values], "x double")
    return [r.y for r in df.select(round_price(F.col("x")).alias("y")).collect()]


def test_rounding_hand_cases(spark):
    cases = {1.0005: 1.0, -1.0005: -1.0, 2.0005: 2.001, 0.0625: 0.063, -0.0625: -0.063, 0.0005: 0.001,
             1.9324999999999999: 1.932, 1.9325: 1.933, 0.0004: 0.0, 150000000.0: 150000000.0, -0.0004: 0.0}
    got = _round_all(spark, list(cases))
    for (x, want), g in zip(cases.items(), got):
        assert g == want, (x, g, want)
        assert math.copysign(1.0, g) == math.copysign(1.0, want) or g != 0


@settings(max_examples=5, deadline=None)
@given(st.lists(st.one_of(
    st.floats(min_value=-1e13, max_value=1e13, allow_nan=False),
    st.integers(min_value=-10 ** 9, max_value=10 ** 9).map(lambda k: (k + 0.5) / 1000.0),
    st.integers(min_value=0, max_value=2 ** 40).map(lambda k: k / 2048.0)), min_size=200, max_size=400))
def test_rounding_matches_exact_decimal(spark, values):
    for x, g in zip(values, _round_all(spark, values)):
        assert g == brute.round_half_up(x), (x, g)


def test_rounding_near_ties_large_sample(spark):
    import random
    rng = random.Random(7)
    values = [(rng.randrange(0, 10 ** 9) + 0.5) / 1000.0 * rng.choice([1, -1]) for _ in range(20000)]
    values += [rng.uniform(1e-8, 2e8) for _ in range(20000)]
    values += [math.nextafter(v, math.inf) for v in values[:5000]] + [math.nextafter(v, -math.inf) for v in values[:5000]]
    for x, g in zip(values, _round_all(spark, values)):
        assert g == brute.round_half_up(x), (x, g)


def test_jvm_double_text(spark):
    values = [10.667, 100.0, 0.0, -0.0, 1.5e8, 5.0e-4, 9999999.999, 1e7, 12345678.901, 0.001, 0.1, 1e-3,
              123.456, -2.5, 1.0e-10, 6543210.0, 10000000.5, 150095000.0, 1e21, 987654321098.765]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r.t for r in df.select(jvm_double_text(F.col("x")).alias("t")).collect()]
    for v, g in zip(values, got):
        assert g == brute.jvm_double_text(v), (v, g)


# Made-up tick texts for the test, each changing one thing in a valid tick.
PARSE_CASES = [
    ('{"type":"ticker","code":"KRW-A","timestamp":5,"trade_price":1.5,"trade_volume":2,"extra":[1,{"x":2}]}', None),
    ('{"type":"ticker","code":"KRW-A","timestamp":5,"trade_price":"2.5","trade_volume":2}', None),
    ('{"type":"ticker","code":"KRW-A","timestamp":5,"trade_price":1.5E8,"trade_volume":2}', None),
    ('{"type":"ticker","code":"KRW-A","timestamp":5,"trade_price":null,"trade_volume":2}', None),
    ('{"type":"ticker","code":"KRW-A","timestamp":5,"trade_price":"abc","trade_volume":2}', None),
    ('{"type":"ticker","code":"KRW-A","timestamp":5,"trade_price":true,"trade_volume":false}', None),
    ('{"type":"ticker","code":"KRW-A","timestamp":12.9,"trade_price":1,"trade_volume":2}', None),
    ('{"type":"ticker","code":"KRW-A","timestamp":"12","trade_price":1,"trade_volume":2}', None),
    ('{"type":"ticker","code":"KRW-A","timestamp":"12.9","trade_price":1,"trade_volume":2}', None),
    ('{"type":"ticker","code":7,"timestamp":1,"trade_price":1,"trade_volume":2}', None),
    ('{"type":"ticker","code":null,"timestamp":1,"trade_price":1,"trade_volume":2}', None),
    ('{"type":"ticker","code":{"a":1},"timestamp":1,"trade_price":1,"trade_volume":2}', None),
    ('{"type":true,"code":[1],"timestamp":null,"trade_price":[],"trade_volume":{}}', None),
    ('{"type":"ticker","code":"KRW-A","timestamp":1,"trade_price":1,"trade_volume":2,"trade_price":3}', None),
    ('{"type":"ticker","code":"KRW-A","timestamp":1,"tradePrice":1,"trade_volume":2}', "missing_field"),
    ('{"type":"ticker","code":"KRW-A","timestamp":1,"trade_price":1}', "missing_field"),
    ('{"type":"ticker","code":"KRW-A","timestamp":1,"trade_price":NaN,"trade_volume":2}', "not_json"),
    ('{"type":"ticker","code":"KRW-A","timestamp":1,"trade_price":Infinity,"trade_volume":2}', "not_json"),
    ('{"type":"ticker","code":"KRW-A","timesta', "not_json"),
    ('{bad', "not_json"),
    ('', "not_json"),
    ('[{"type":"ticker","code":"KRW-A","timestamp":1,"trade_price":1,"trade_volume":2}]', "not_object"),
    ('42', "not_object"),
    ('"text"', "not_object"),
    ('{\n  "type" : "ticker",\n  "code" : "KRW-A",\n  "timestamp" : 1,\n  "trade_price" : 1,\n  "trade_volume" : 2\n}', None),
    ('{"type":"ticker","code":" krw-a ","timestamp":-7,"trade_price":" 12 ","trade_volume":"1e3"}', None),
]


def test_parse_hand_cases(spark):
    df = spark.createDataFrame([(i, t.encode()) for i, (t, _) in enumerate(PARSE_CASES)], "offset bigint, value binary")
    records = df.select(F.lit("t").alias("topic"), F.lit(0).alias("partition"), "offset", F.col("value"),
                        F.col("value").alias("key"), F.timestamp_millis(F.lit(1000)).alias("timestamp"))
    got = {r.offset: r for r in TK.parse_records(records).collect()}
    for i, (text, want_reason) in enumerate(PARSE_CASES):
        reason, fields = brute.read_tick(text)
        assert reason == want_reason, (text, reason)
        g = got[i]
        assert g.reason == reason, (text, g.reason)
        if fields:
            for k in brute.FIELDS:
                assert getattr(g, k) == fields[k], (text, k, getattr(g, k), fields[k])


def test_invalid_utf8_becomes_replacement(spark):
    raw = b'{"type":"ticker","code":"KRW-\xff\xe2\x82","timestamp":1,"trade_price":1,"trade_volume":2}'
    df = spark.createDataFrame([(raw,)], "b binary")
    text = df.select(TK.decode_utf8(F.col("b")).alias("t")).first().t
    assert text == raw.decode("utf-8", "replace")


def test_non_finite_values_pass_through(spark):
    values = [float("nan"), float("inf"), float("-inf")]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    rows = df.select(jvm_double_text(F.col("x")).alias("t"), round_price(F.col("x")).alias("r")).collect()
    assert [r.t for r in rows] == ["NaN", "Infinity", "-Infinity"]
    assert math.isnan(rows[0].r) and rows[1].r == float("inf") and rows[2].r == float("-inf")


def test_large_means_and_their_text(spark):
    prices = [("a", 9e19), ("a", 9e19), ("b", 0.0014999999999999998), ("c", 1e300), ("c", 1e300), ("d", 1e10), ("d", 2.5)]
    found = windows.keyed_means(spark.createDataFrame(prices, "code string, trade_price double"))
    assert {r.code: r.avg_price for r in found.collect()} == {"a": 9e19, "b": 0.001, "c": 1e300, "d": 5000000001.25}
    partials = spark.createDataFrame([(1, "b", 0, 10, 1.0, 0.0014999999999999998), (2, "b", 0, 10, 0.0, 0.0), (3, "a", 0, 10, 2.0, 1.8e20)],
                                     "partial_id long, code string, start_ts long, end_ts long, n double, price_sum double")
    assert {r.code: r.avg_price for r in windows.merge_window_partials(partials).collect()} == {"a": 9e19, "b": 0.001}
    pick = random.Random(5)
    values = [2.0 ** 60, 2e23, 1e15, 2.8287938480615901e17, *(pick.uniform(1, 10) * 10 ** pick.randint(13, 19) for _ in range(500))]
    texts = spark.createDataFrame([(v,) for v in values], "x double").select("x", jvm_double_text(F.col("x")).alias("t")).collect()
    digits = lambda text: text.lower().split("e")[0].replace(".", "").rstrip("0")
    assert [r for r in texts if float(r.t) != r.x or len(digits(r.t)) != len(digits("%r" % r.x))] == []


def test_single_quoted_text_is_not_json(spark):
    # Made-up tick for the test.
    tick = '{"type":"ticker","code":"KRW-A","timestamp":1,"trade_price":1,"trade_volume":1}'
    rows = spark.createDataFrame([(0, tick), (1, tick.replace('"', "'"))], "i int, v string").withColumn("p", json_fields.parse_fields(F.col("v")))
    found = {r.i: r.reason for r in rows.select("i", json_fields.reject_reason(F.col("v"), F.col("p")).alias("reason")).collect()}
    assert found == {0: None, 1: "not_json"}
