"""Minute runs, late messages and the stream's statistics compared with a
plain-Python replay of the log in arrival order."""

import collections
import datetime as dt
import re

import pyarrow.parquet as pq

from crowdline.plans import ordered
from tests.conftest import data_dir
from tests.plain_decoder import decode


def _valid(root):
    seen = {}
    for r in pq.read_table(f"{root}/messages.parquet").to_pylist():
        seen.setdefault((r["topic"], r["partition"], r["offset"]), r)
    out = []
    for (topic, part, off), r in seen.items():
        d = decode(r["topic"], r["value"])
        if d is None:
            continue
        m = re.fullmatch(rb"cam-([0-9]+)", r["key"]) if r["key"] is not None else None
        out.append(dict(topic=topic, partition=part, offset=off, ts=r["timestamp"],
                        cam=int(m.group(1)) if m else None, time=d[0], counts=d[1]))
    return out


def _zone(key):
    m = re.fullmatch(r"zone_?([0-9]+)", key)
    return int(m.group(1)) if m else None


def _minute(t):
    return t.replace(second=0)


def test_minute_runs_match_replay(spark):
    root = data_dir("odd")
    expect, sizes = {}, collections.Counter()
    by_cam = collections.defaultdict(list)
    for m in _valid(root):
        if m["cam"] is not None:
            by_cam[m["cam"]].append(m)
    for cam, ms in by_cam.items():
        prev = start = None
        for m in sorted(ms, key=lambda m: m["offset"]):
            if _minute(m["time"]) != prev:
                start = m["offset"]
            prev = _minute(m["time"])
            sizes[(cam, start)] += 1
            for k, v in m["counts"].items():
                expect.setdefault((cam, start, _zone(k)), (prev, []))[1].append(v)
    got = {(r.camera_id, r.run_start, r.id_zone): r for r in ordered.minute_runs(spark, root).collect()}
    assert got.keys() == expect.keys()
    for key, (minute, vals) in expect.items():
        r = got[key]
        assert r.minute.replace(tzinfo=None) == minute and r.n_messages == sizes[key[:2]]
        assert (r.min, r.max, r.total) == (min(vals), max(vals), sum(vals))
        assert abs(r.mean - sum(vals) / len(vals)) < 1e-9


def _replay(root, lateness_s):
    msgs = sorted(_valid(root), key=lambda m: (m["ts"], m["partition"], m["offset"]))
    late, kept, high = {}, [], None
    gap = dt.timedelta(seconds=lateness_s)
    for m in msgs:
        end = _minute(m["time"]) + dt.timedelta(minutes=1)
        if high is not None and end <= high - gap:
            late[(m["topic"], m["partition"], m["offset"])] = high - gap
        else:
            kept.append(m)
        high = m["time"] if high is None else max(high, m["time"])
    stats = {}
    for m in kept:
        if _minute(m["time"]) + dt.timedelta(minutes=1) <= high - gap:
            for k, v in m["counts"].items():
                stats.setdefault((m["cam"], _minute(m["time"]), _zone(k)), []).append(v)
    return late, stats


def test_late_messages_and_stream_statistics_match_replay(spark):
    root = data_dir("odd")
    for lateness in (0, 40):
        late, stats = _replay(root, lateness)
        got_late = {(r.topic, r.partition, r.offset): r.watermark.replace(tzinfo=None)
                    for r in ordered.late_messages(spark, root, lateness).collect()}
        assert got_late == late
        got = {(r.camera_id, r.time.replace(tzinfo=None), r.id_zone): (r.min, r.max, r.total)
               for r in ordered.stream_rule_minute_stats(spark, root, lateness).collect()}
        assert got == {k: (min(v), max(v), sum(v)) for k, v in stats.items()}


def _doc(ms):
    return [{"time": m["time"].strftime("%Y-%m-%d %H:%M:%S"), **m["counts"]}
            for m in sorted(ms, key=lambda m: (m["offset"], m["partition"], m["topic"]))]


def test_archive_documents_match_replay(spark):
    import json
    root = data_dir("odd")
    groups = collections.defaultdict(list)
    for m in _valid(root):
        groups[(m["cam"], _minute(m["time"]))].append(m)
    got = {(r.camera_id, r.minute.replace(tzinfo=None)): r for r in ordered.archive_documents(spark, root).collect()}
    assert got.keys() == groups.keys()
    for key, ms in groups.items():
        r = got[key]
        doc = json.loads(r.document)
        assert doc == _doc(ms) and r.n_readings == len(ms)
        ordered_ms = sorted(ms, key=lambda m: (m["offset"], m["partition"], m["topic"]))
        assert [list(d)[1:] for d in doc] == [list(m["counts"]) for m in ordered_ms]
        assert r.name == "data_" + key[1].strftime("%Y-%m-%d_%H-%M-%S") + ".json"


def test_run_documents_match_replay(spark):
    import json
    root = data_dir("odd")
    runs = collections.defaultdict(list)
    by_cam = collections.defaultdict(list)
    for m in _valid(root):
        if m["cam"] is not None:
            by_cam[m["cam"]].append(m)
    for cam, ms in by_cam.items():
        prev = start = None
        for m in sorted(ms, key=lambda m: m["offset"]):
            if _minute(m["time"]) != prev:
                start = m["offset"]
            prev = _minute(m["time"])
            runs[(cam, start)].append(m)
    got = {(r.camera_id, r.run_start): r for r in ordered.run_documents(spark, root).collect()}
    assert got.keys() == runs.keys()
    for key, ms in runs.items():
        assert json.loads(got[key].document) == _doc(ms) and got[key].n_messages == len(ms)
