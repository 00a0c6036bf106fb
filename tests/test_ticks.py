import json
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

import brute
from conftest import tables
from tickwise.plans import ticks as PT

SCALES = ["sf0.001", "odd"]


def _records(sf):
    return pq.read_table(f"{tables(sf)}/tick_records.parquet").to_pylist()


def brute_ticks(sf):
    """Accepted ticks and rejects per (topic, partition, offset), first copy only."""
    seen, accepted, rejected = set(), {}, {}
    for r in _records(sf):
        k = (r["topic"], r["partition"], r["offset"])
        if k in seen:
            continue
        seen.add(k)
        text = r["value"].decode("utf-8", "replace")
        reason, f = brute.read_tick(text)
        arrival = _ms(r["timestamp"])
        if reason:
            rejected[k] = (reason, text)
        else:
            f["arrival_ms"] = arrival
            accepted[k] = f
    return accepted, rejected


def _ms(ts):
    import datetime as dt
    delta = ts - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * 1000 + delta.microseconds // 1000


def brute_windows(ticks, time_key, length, slide=None):
    slide = slide or length
    groups = defaultdict(list)
    for t in ticks.values():
        s0 = t[time_key] - t[time_key] % slide
        for i in range(length // slide):
            groups[(t["code"], s0 - i * slide)].append(t["trade_price"])
    return groups


def check_means(rows, groups, length):
    got = {(r.code, r.start_ts): r for r in rows}
    assert set(got) == set(groups)
    for k, prices in groups.items():
        r = got[k]
        assert r.end_ts == k[1] + length
        assert brute.mean_matches(r.avg_price, prices), (k, r.avg_price, prices)


@pytest.mark.parametrize("sf", SCALES)
def test_wire_parse_and_rejects_cover_every_record(spark, sf):
    accepted, rejected = brute_ticks(sf)
    got = {(r.topic, r.partition, r.offset): r for r in PT.wire_tick_parse(spark, tables(sf)).collect()}
    rej = {(r.topic, r.partition, r.offset): r for r in PT.tick_record_rejects(spark, tables(sf)).collect()}
    assert set(got) == set(accepted) and set(rej) == set(rejected)
    assert not set(got) & set(rej)
    for k, f in accepted.items():
        for name in brute.FIELDS + ("arrival_ms",):
            assert getattr(got[k], name) == f[name], (k, name)
    for k, (reason, text) in rejected.items():
        assert (rej[k].reason, rej[k].value_text) == (reason, text)


@pytest.mark.parametrize("sf", SCALES)
def test_window_averages(spark, sf):
    accepted, _ = brute_ticks(sf)
    check_means(PT.window_average(spark, tables(sf)).collect(), brute_windows(accepted, "arrival_ms", 10_000), 10_000)
    check_means(PT.hourly_window_average(spark, tables(sf)).collect(),
                brute_windows(accepted, "arrival_ms", 3_600_000), 3_600_000)
    check_means(PT.sliding_window_average(spark, tables(sf)).collect(),
                brute_windows(accepted, "arrival_ms", 30_000, 10_000), 30_000)
    check_means(PT.event_time_window_average(spark, tables(sf)).collect(),
                brute_windows(accepted, "timestamp", 10_000), 10_000)


@pytest.mark.parametrize("sf", SCALES)
def test_code_average(spark, sf):
    accepted, _ = brute_ticks(sf)
    groups = defaultdict(list)
    for t in accepted.values():
        groups[t["code"]].append(t["trade_price"])
    got = {r.code: r.avg_price for r in PT.code_average_price(spark, tables(sf)).collect()}
    assert set(got) == set(groups)
    for code, prices in groups.items():
        assert brute.mean_matches(got[code], prices), code


def test_log_lines_and_cache_entries_agree_with_results(spark):
    results = {(r.code, r.start_ts): r for r in PT.window_average(spark, tables("sf0.001")).collect()}
    lines = {(r.code, r.start_ts): r.line for r in PT.window_log_lines(spark, tables("sf0.001")).collect()}
    entries = {r.key: r for r in PT.kv_write_records(spark, tables("sf0.001")).collect()}
    assert set(lines) == set(results) and len(entries) == len(results)
    for k, r in results.items():
        text = brute.jvm_double_text(r.avg_price)
        key = f"{r.code}:{r.start_ts}:{r.end_ts}"
        assert lines[k] == f"{key}:{text}"
        assert entries[key].value == text and entries[key].ttl_seconds == 60


def test_price_rounding_and_display(spark):
    accepted, _ = brute_ticks("sf0.001")
    rounded = {(r.topic, r.partition, r.offset): r for r in PT.price_round_half_up(spark, tables("sf0.001")).collect()}
    assert set(rounded) == set(accepted)
    for k, f in accepted.items():
        assert rounded[k].trade_price == f["trade_price"]
        assert rounded[k].rounded == brute.round_half_up(f["trade_price"])
    display = {(r.topic, r.partition, r.offset): r.display for r in PT.tick_display_json(spark, tables("sf0.001")).collect()}
    for k, f in accepted.items():
        obj = json.loads(display[k])
        assert list(obj) == ["type", "code", "timestamp", "tradePrice", "trade_volume"]
        assert obj["tradePrice"] == f["trade_price"] and obj["code"] == f["code"]
        assert brute.read_tick(display[k])[0] == "missing_field"


@pytest.mark.parametrize("sf", SCALES)
def test_repeated_records(spark, sf):
    by_offset = {}
    for r in _records(sf):
        by_offset[(r["topic"], r["partition"], r["offset"])] = r
    groups = defaultdict(list)
    for (t, p, o), r in by_offset.items():
        groups[(t, p, r["key"], r["value"])].append((o, _ms(r["timestamp"])))
    want = {}
    for (t, p, key, _), items in groups.items():
        if len(items) >= 2:
            want[(t, p, min(o for o, _ in items))] = (len(items), key.decode("utf-8", "replace"),
                                                       min(a for _, a in items), max(a for _, a in items))
    got = {(r.topic, r.partition, r.first_offset): (r.copies, r.code, r.first_arrival_ms, r.last_arrival_ms)
           for r in PT.repeated_tick_records(spark, tables(sf)).collect()}
    assert got == want


@pytest.mark.parametrize("sf,delay", [("sf0.001", 0), ("odd", 0), ("odd", 60_000)])
def test_late_ticks(spark, sf, delay):
    accepted, _ = brute_ticks(sf)
    order = sorted(accepted.items(), key=lambda kv: (kv[1]["arrival_ms"], kv[0][1], kv[0][2], kv[0][0]))
    want, running = {}, None
    for k, t in order:
        if running is not None:
            wm = running - delay
            if t["timestamp"] - t["timestamp"] % 10_000 + 10_000 <= wm:
                want[k] = wm
        running = t["timestamp"] if running is None else max(running, t["timestamp"])
    got = {(r.topic, r.partition, r.offset): r.watermark_ms
           for r in PT.event_time_late_ticks(spark, tables(sf), delay_ms=delay).collect()}
    assert got == want


def test_price_alerts_follow_previous_window(spark):
    results = sorted(PT.window_average(spark, tables("sf0.001")).collect(), key=lambda r: (r.code, r.start_ts))
    want = set()
    for a, b in zip(results, results[1:]):
        if a.code == b.code and a.avg_price != 0:
            if abs((b.avg_price - a.avg_price) * 100.0 / a.avg_price) >= 1.0:
                want.add((b.code, b.start_ts))
    got = {(r.code, r.start_ts) for r in PT.window_price_alert(spark, tables("sf0.001")).collect()}
    assert got == want


@pytest.mark.parametrize("sf", SCALES)
def test_topic_arrival_disorder(spark, sf):
    accepted, _ = brute_ticks(sf)
    per = defaultdict(list)
    for (t, p, o), f in accepted.items():
        per[(t, p)].append((o, f["arrival_ms"]))
    want = {}
    for k, items in per.items():
        latest, behind = None, []
        for _, a in sorted(items):
            behind.append(max(0, latest - a) if latest is not None else 0)
            latest = a if latest is None else max(latest, a)
        want[k] = (len(items), sum(1 for b in behind if b > 0), max(behind))
    got = {(r.topic, r.partition): r for r in PT.topic_arrival_disorder(spark, tables(sf)).collect()}
    assert {k: (r.records, r.behind_records, r.max_behind_ms) for k, r in got.items()} == want
