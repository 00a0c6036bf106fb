"""Streaming runs over small landed folders built by the tests."""

import datetime as dt
import json

from pyspark.sql import Window
from pyspark.sql import functions as F

from conftest import tables
from tickwise.schemas import TICK_RECORDS
from tickwise.sources.tables import read_table, stream_table
from tickwise.streaming import windows as SW

T = 1_700_000_000_000  # a window boundary, epoch ms


def _tick(code, price, ts=0):
    # Made-up tick values for the test.
    return json.dumps({"type": "ticker", "code": code, "timestamp": ts, "trade_price": price, "trade_volume": 1})


def _land(spark, folder, i, rows):
    df = spark.createDataFrame(
        [(r["code"].encode(), r["value"].encode(), "ticks", r.get("partition", 0), r["offset"],
          dt.datetime.fromtimestamp(r["arrival"] / 1000, dt.timezone.utc), 0) for r in rows], TICK_RECORDS)
    df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/landing-{i:05d}")


def _run(spark, landing, beats, out, ck, clock="arrival", lateness=0, length=10_000, slide=None):
    q = SW.start_window_stream(stream_table(spark, f"{landing}/*", "tick_records", 1),
                               SW.file_heartbeats(spark, f"{beats}/*"), out, ck, length, slide, lateness, clock,
                               trigger={"availableNow": True})
    q.awaitTermination()


FIXTURE = [  # code, arrival offset, price; offsets 0 and 1 are two copies sent at different offsets
    ("KRW-AAA", 0, 10.0), ("KRW-AAA", 0, 10.0), ("KRW-AAA", 9999, 12.0), ("KRW-AAA", 10000, 100.0),
    ("KRW-AAA", 30000, 0.0004), ("KRW-BBB", 5000, 150000000.0)]
EXPECTED = ["KRW-AAA:1700000000000:1700000010000:10.667", "KRW-AAA:1700000010000:1700000020000:100.0",
            "KRW-AAA:1700000030000:1700000040000:0.0", "KRW-BBB:1700000000000:1700000010000:1.5E8"]


def test_stream_flushes_idle_windows_and_survives_restart(spark, scratch_dir):
    landing, beats = f"{scratch_dir}/landing", f"{scratch_dir}/beats"
    out, ck = f"{scratch_dir}/out", f"{scratch_dir}/ck"
    rows = [dict(code=c, value=_tick(c, p, ts=0), offset=i, arrival=T + a) for i, (c, a, p) in enumerate(FIXTURE)]
    SW.write_heartbeat(spark, beats, 0, "beat-0")
    _land(spark, landing, 0, rows[:3])
    _land(spark, landing, 1, rows[:3])  # the same offsets landed again count once
    _run(spark, landing, beats, out, ck, lateness=10_000)
    _land(spark, landing, 2, rows[3:])
    _run(spark, landing, beats, out, ck, lateness=10_000)
    # Input is now idle; a heartbeat past the last window closes it.
    for name in ("beat-1", "beat-2"):
        SW.write_heartbeat(spark, beats, T + 60_000, name)
        _run(spark, landing, beats, out, ck, lateness=10_000)
    lines = sorted(r.value for r in spark.read.text(f"{out}/log_lines").collect())
    assert lines == EXPECTED
    keys = sorted((r.key, r.value, r.ttl_seconds) for r in spark.read.parquet(f"{out}/cache_entries").collect())
    assert keys == sorted((l.rsplit(":", 1)[0], l.rsplit(":", 1)[1], 60) for l in EXPECTED)
    results = SW.read_stream_results(spark, out)
    assert results.count() == 4


def test_event_time_stream_drops_ticks_behind_the_watermark(spark, scratch_dir):
    landing, beats = f"{scratch_dir}/landing", f"{scratch_dir}/beats"
    out, ck = f"{scratch_dir}/out", f"{scratch_dir}/ck"
    SW.write_heartbeat(spark, beats, 0, "beat-0")
    batches = [[(1000, 10.0), (9999, 20.0)], [(15000, 30.0)], [(2000, 999.0), (11000, 50.0)], [(25000, 70.0)]]
    offset = 0
    for i, batch in enumerate(batches):
        rows = []
        for ts, price in batch:
            rows.append(dict(code="KRW-A", value=_tick("KRW-A", price, ts=ts), offset=offset, arrival=T + offset))
            offset += 1
        _land(spark, landing, i, rows)
        _run(spark, landing, beats, out, ck, clock="event", lateness=0)
    for name in ("beat-1", "beat-2"):
        SW.write_heartbeat(spark, beats, 100_000, name)
        _run(spark, landing, beats, out, ck, clock="event", lateness=0)
    got = sorted((r.start_ts, r.avg_price) for r in SW.read_stream_results(spark, out).collect())
    assert got == [(0, 15.0), (10000, 40.0), (20000, 70.0)]


def test_sliding_stream_equals_batch_on_replayed_table(spark, scratch_dir):
    src = read_table(spark, tables("sf0.001"), "tick_records")
    landing, beats = f"{scratch_dir}/landing", f"{scratch_dir}/beats"
    out, ck = f"{scratch_dir}/out", f"{scratch_dir}/ck"
    ordered = src.withColumn("_i", F.monotonically_increasing_id())
    n = ordered.count()
    cuts = [0, n // 3, 2 * n // 3, n]
    ranked = ordered.withColumn("_r", F.row_number().over(Window.orderBy("_i")) - 1)
    for i in range(3):
        (ranked.filter((F.col("_r") >= cuts[i]) & (F.col("_r") < cuts[i + 1])).drop("_i", "_r")
         .coalesce(1).write.mode("overwrite").parquet(f"{landing}/landing-{i:05d}"))
    span = src.agg(F.min(F.unix_millis("timestamp")).alias("lo"), F.max(F.unix_millis("timestamp")).alias("hi")).first()
    lateness = span.hi - span.lo + 1
    SW.write_heartbeat(spark, beats, 0, "beat-0")
    _run(spark, landing, beats, out, ck, lateness=lateness, length=30_000, slide=10_000)
    for name in ("beat-1", "beat-2"):
        SW.write_heartbeat(spark, beats, span.hi + lateness + 40_000, name)
        _run(spark, landing, beats, out, ck, lateness=lateness, length=30_000, slide=10_000)
    from tickwise.plans import ticks as PT
    cols = ["code", "avg_price", "start_ts", "end_ts"]
    got = sorted(tuple(r) for r in SW.read_stream_results(spark, out).select(*cols).collect())
    want = sorted(tuple(r) for r in PT.sliding_window_average(spark, tables("sf0.001")).select(*cols).collect())
    assert got == want


def test_backlog_of_a_stop_is_read_before_the_wall_clock_closes_windows(spark, scratch_dir):
    import time
    landing, out = f"{scratch_dir}/landing", f"{scratch_dir}/out"
    start = (int(time.time()) - 600) // 10 * 10_000
    run = lambda: SW.start_window_stream(stream_table(spark, f"{landing}/*", "tick_records", 1), SW.rate_heartbeats(spark),
                                         out, f"{scratch_dir}/ck")
    _land(spark, landing, 0, [dict(code="KRW-A", value=_tick("KRW-A", 1.0), offset=0, arrival=start)])
    first = run()
    first.stop()
    for i in range(1, 5):  # landed while the stream is stopped, read one file per batch
        _land(spark, landing, i, [dict(code="KRW-A", value=_tick("KRW-A", 1.0 + i), offset=i, arrival=start + 100_000 * i)])
    query = run()
    until = time.time() + 60
    try:
        while time.time() < until and SW.read_stream_results(spark, out).count() < 5:
            time.sleep(1)
    finally:
        query.stop()
    got = sorted((r.start_ts - start, r.avg_price) for r in SW.read_stream_results(spark, out).collect())
    assert got == [(100_000 * i, 1.0 + i) for i in range(5)]


def test_impossible_event_time_is_reported_and_does_not_stop_the_stream(spark, scratch_dir):
    landing, beats, out, ck = (f"{scratch_dir}/{n}" for n in ("landing", "beats", "out", "ck"))
    SW.write_heartbeat(spark, beats, 0, "beat-0")
    _land(spark, landing, 0, [dict(code="KRW-A", value=_tick("KRW-A", 1.0, ts), offset=i, arrival=T) for i, ts in enumerate([10 ** 16, 5000])])
    _run(spark, landing, beats, out, ck, clock="event")
    for name in ("beat-1", "beat-2"):
        SW.write_heartbeat(spark, beats, 100_000, name)
        _run(spark, landing, beats, out, ck, clock="event")
    assert [(r.start_ts, r.avg_price) for r in SW.read_stream_results(spark, out).collect()] == [(0, 1.0)]
    rejects = SW.stream_rejects(spark.read.schema(TICK_RECORDS).parquet(f"{landing}/*"), "event").collect()
    assert [(r.offset, r.reason) for r in rejects] == [(0, "timestamp_out_of_range")]


def test_processing_clock_flushes_an_idle_window(spark, scratch_dir):
    import time
    landing, beats = f"{scratch_dir}/landing", f"{scratch_dir}/beats"
    out, ck = f"{scratch_dir}/out", f"{scratch_dir}/ck"
    SW.write_heartbeat(spark, beats, 0, "beat-0")
    rows = [dict(code="KRW-A", value=_tick("KRW-A", p), offset=i, arrival=T) for i, p in enumerate([1.0, 2.0])]
    _land(spark, landing, 0, rows)
    _run(spark, landing, beats, out, ck, clock="processing", lateness=0)
    # Nothing else arrives; wall-clock heartbeats past the window close it.
    later = int(time.time() * 1000) + 60_000
    for name in ("beat-1", "beat-2"):
        SW.write_heartbeat(spark, beats, later, name)
        _run(spark, landing, beats, out, ck, clock="processing", lateness=0)
    got = [(r.code, r.avg_price, r.end_ts - r.start_ts) for r in SW.read_stream_results(spark, out).collect()]
    assert got == [("KRW-A", 1.5, 10_000)]


def test_slow_partition_of_a_live_topic_loses_nothing(spark, scratch_dir):
    import time
    landing, out = f"{scratch_dir}/landing", f"{scratch_dir}/out"
    now = int(time.time()) // 10 * 10_000
    behind = now - 600_000
    for i in range(8):  # one file per micro-batch: partition 0 is live, partition 1 catches up on ten minutes
        _land(spark, landing, i, [dict(code="KRW-A", value=_tick("KRW-A", 1.0), offset=i, arrival=now + i),
                                  dict(code="KRW-B", value=_tick("KRW-B", 1.0 + i), partition=1, offset=i, arrival=behind + 70_000 * i)])
    query = SW.start_window_stream(stream_table(spark, f"{landing}/*", "tick_records", 1), SW.rate_heartbeats(spark), out, f"{scratch_dir}/ck", lateness_ms=1000)
    until = time.time() + 90
    try:
        while time.time() < until and (query.lastProgress is None or SW.read_stream_results(spark, out).count() < 9):
            time.sleep(1)
    finally:
        query.stop()
    got = sorted((r.code, r.start_ts, r.avg_price) for r in SW.read_stream_results(spark, out).collect())
    assert got == [("KRW-A", now, 1.0)] + [("KRW-B", (behind + 70_000 * i) // 10_000 * 10_000, 1.0 + i) for i in range(8)]


def test_windows_are_emitted_while_reading_and_late_ticks_count_in_the_oldest_open_one(spark, scratch_dir):
    landing, beats, out, ck = (f"{scratch_dir}/{n}" for n in ("landing", "beats", "out", "ck"))
    SW.write_heartbeat(spark, beats, 0, "beat-0")
    arrivals = [(1_000, 10.0), (25_000, 20.0), (2_000, 40.0), (26_000, 30.0)]
    emitted = []
    for i, (arrival, price) in enumerate(arrivals):
        _land(spark, landing, i, [dict(code="KRW-A", value=_tick("KRW-A", price), offset=i, arrival=T + arrival)])
        _run(spark, landing, beats, out, ck, lateness=5_000)
        emitted.append(SW.read_stream_results(spark, out).count())
    assert emitted == [0, 1, 1, 1]
    SW.write_heartbeat(spark, beats, T + 60_000, "beat-1")
    _run(spark, landing, beats, out, ck, lateness=5_000)
    # the tick that came 23 s late counts in the window from 20 s on, the oldest one open by then
    assert sorted((r.start_ts - T, r.avg_price) for r in SW.read_stream_results(spark, out).collect()) == [(0, 10.0), (20_000, 30.0)]
