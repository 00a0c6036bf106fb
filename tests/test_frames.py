import datetime as dt
import json
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

import brute
from conftest import tables
from test_ticks import _ms, brute_windows, check_means
from tickwise.plans import frames as PF

SCALES = ["sf0.001", "odd"]


def _first_rows(sf):
    seen, rows = set(), []
    for r in pq.read_table(f"{tables(sf)}/ticker_frames.parquet").to_pylist():
        if r["frame_seq"] not in seen:
            seen.add(r["frame_seq"])
            rows.append(r)
    return rows


def brute_frames(sf):
    out = {}
    for r in _first_rows(sf):
        text = r["frame"].decode("utf-8", "replace")
        reason, f = brute.read_tick(text)
        out[r["frame_seq"]] = dict(session_id=r["session_id"], received_at=r["received_at"],
                                   received_ms=_ms(r["received_at"]), text=text, reason=reason, f=f)
    return out


def brute_catalog(sf):
    """Good snapshots in fetched_at order and their kept markets {market: (pos, korean, english)}."""
    snaps = sorted(pq.read_table(f"{tables(sf)}/catalog_snapshots.parquet").to_pylist(), key=lambda r: r["fetched_at"])
    good = []
    for s in snaps:
        if s["status"] != 200:
            continue
        try:
            arr = brute.parse_json(s["body"])
        except ValueError:
            continue
        if not isinstance(arr, list):
            continue
        kept = {}
        for pos, e in enumerate(arr):
            m = e.get("market") if isinstance(e, dict) else None
            if isinstance(m, str) and m.startswith("KRW") and m not in kept:
                kept[m] = (pos, e.get("korean_name"), e.get("english_name"))
        good.append((s["snapshot_id"], s["fetched_at"], kept))
    return good


def session_markets(sf):
    good = brute_catalog(sf)
    out = {}
    for s in pq.read_table(f"{tables(sf)}/feed_sessions.parquet").to_pylist():
        before = [g for g in good if g[1] <= s["opened_at"]]
        out[s["session_id"]] = set(before[-1][2]) if before else set()
    return out


@pytest.mark.parametrize("sf", SCALES)
def test_frame_parse_and_rejects_partition_frames(spark, sf):
    want = brute_frames(sf)
    got = {r.frame_seq: r for r in PF.frame_tick_parse(spark, tables(sf)).collect()}
    rej = {r.frame_seq: r for r in PF.frame_rejects(spark, tables(sf)).collect()}
    assert set(got) | set(rej) == set(want) and not set(got) & set(rej)
    for seq, w in want.items():
        if w["reason"]:
            assert (rej[seq].reason, rej[seq].frame_text) == (w["reason"], w["text"])
        else:
            g = got[seq]
            assert g.received_ms == w["received_ms"] and g.session_id == w["session_id"]
            for k in brute.FIELDS + ("stream_type",):
                assert getattr(g, k) == w["f"][k], (seq, k)


def _realtime(want):
    return {s: w for s, w in want.items() if w["reason"] is None and w["f"]["type"] == "ticker"
            and w["f"]["stream_type"] == "REALTIME"}


@pytest.mark.parametrize("sf", SCALES)
def test_ingest_and_unlisted_cover_realtime_frames(spark, sf):
    want = brute_frames(sf)
    markets = session_markets(sf)
    rt = _realtime(want)
    kept = {s: w for s, w in rt.items() if w["f"]["code"] in markets.get(w["session_id"], set())}
    got = {r.frame_seq: r for r in PF.ticker_ingest(spark, tables(sf)).collect()}
    assert set(got) == set(kept)
    for seq, r in got.items():
        f = kept[seq]["f"]
        assert r.key == f["code"]
        assert list(json.loads(r.value)) == list(brute.FIELDS)
        reason, back = brute.read_tick(r.value)
        assert reason is None and all(back[k] == f[k] for k in brute.FIELDS)
    unlisted = defaultdict(int)
    for s, w in rt.items():
        if s not in kept:
            unlisted[(w["session_id"], w["f"]["code"])] += 1
    got_u = {(r.session_id, r.code): r.frames for r in PF.unlisted_tick_codes(spark, tables(sf)).collect()}
    assert got_u == dict(unlisted)
    assert sum(got_u.values()) + len(got) == len(rt)


@pytest.mark.parametrize("sf", SCALES)
def test_frames_to_window_average(spark, sf):
    want = brute_frames(sf)
    markets = session_markets(sf)
    ticks = {s: dict(w["f"], received_ms=w["received_ms"]) for s, w in _realtime(want).items()
             if w["f"]["code"] in markets.get(w["session_id"], set())}
    check_means(PF.frames_to_window_average(spark, tables(sf)).collect(),
                brute_windows(ticks, "received_ms", 10_000), 10_000)


@pytest.mark.parametrize("sf", SCALES)
def test_lag_stats_and_quantiles(spark, sf):
    lags = defaultdict(list)
    for w in brute_frames(sf).values():
        if w["reason"] is None and w["f"]["type"] == "ticker":
            lags[w["f"]["code"]].append(w["received_ms"] - w["f"]["timestamp"])
    stats = {r.code: r for r in PF.arrival_lag_stats(spark, tables(sf)).collect()}
    assert set(stats) == set(lags)
    for code, v in lags.items():
        r = stats[code]
        assert (r.ticks, r.min_lag_ms, r.max_lag_ms) == (len(v), min(v), max(v))
        assert r.late_ticks == sum(1 for x in v if x > 10_000)
        assert r.mean_lag_ms == pytest.approx(sum(v) / len(v), rel=1e-15, abs=1e-9)
    quant = {r.code: r for r in PF.arrival_lag_quantiles(spark, tables(sf)).collect()}
    assert set(quant) == set(lags)
    for code, v in lags.items():
        n = len(v)
        for q, val in ((0.5, quant[code].p50_lag_ms), (0.9, quant[code].p90_lag_ms), (0.99, quant[code].p99_lag_ms)):
            assert sum(1 for x in v if x <= val) >= q * n - 0.01 * n
            assert sum(1 for x in v if x < val) <= q * n + 0.01 * n


@pytest.mark.parametrize("sf", SCALES)
def test_session_summary(spark, sf):
    want = brute_frames(sf)
    sessions = pq.read_table(f"{tables(sf)}/feed_sessions.parquet").to_pylist()
    got = {r.session_id: r for r in PF.feed_session_summary(spark, tables(sf)).collect()}
    assert set(got) == {s["session_id"] for s in sessions}
    for s in sessions:
        mine = [w for w in want.values() if w["session_id"] == s["session_id"]]
        ok = [w for w in mine if w["reason"] is None and w["f"]["type"] == "ticker"]
        rt = [w for w in ok if w["f"]["stream_type"] == "REALTIME"]
        r = got[s["session_id"]]
        assert r.frames == len(mine) and r.rejected == sum(1 for w in mine if w["reason"])
        assert r.realtime_ticks == len(rt)
        assert r.snapshot_ticks == sum(1 for w in ok if w["f"]["stream_type"] == "SNAPSHOT")
        assert r.codes_seen == len({w["f"]["code"] for w in rt})
        assert r.codes_requested == len(set(json.loads(s["request"])[1]["codes"]))
        earlier = [o for o in sessions if o["feed_id"] == s["feed_id"] and o["opened_at"] < s["opened_at"]]
        if earlier:
            prev = max(earlier, key=lambda o: o["opened_at"])
            gap = None if prev["closed_at"] is None else \
                int((s["opened_at"] - prev["closed_at"]) / dt.timedelta(milliseconds=1))
            assert r.gap_before_ms == gap
        else:
            assert r.gap_before_ms is None
