"""Bursts found per time bucket and stitched equal a plain per-key walk,
including bursts that cross bucket edges and one key holding most rows."""

import datetime as dt
import random


from dutyworks.operators.sessions import sessionize


def walk(rows, gap):
    out, last, n = {}, {}, {}
    for key, ts, seq in sorted(rows, key=lambda r: (r[0], r[1], r[2])):
        if key not in last or (ts - last[key]).total_seconds() >= gap:
            n[key] = n.get(key, 0) + 1
        last[key] = ts
        out[seq] = n[key]
    return out


def test_sessions_match_walk(spark):
    rng = random.Random(7)
    start = dt.datetime(2025, 1, 1, 23, 58)
    rows = []
    for seq in range(1, 3001):
        # Made-up request times: key 1 holds most rows, bursts straddle minutes and midnight.
        key = 1 if rng.random() < 0.7 else rng.randint(2, 30)
        rows.append((key, start + dt.timedelta(seconds=rng.randint(0, 900), microseconds=rng.randint(0, 999)), seq))
    rows.append((1, rows[0][1], 99999))
    df = spark.createDataFrame(rows, "k bigint, ts timestamp_ntz, seq bigint")
    for bucket in ("minute", "hour"):
        got = {r.seq: r.s for r in sessionize(df, "k", "ts", "seq", 10, bucket, out="s").collect()}
        assert got == walk(rows, 10)
