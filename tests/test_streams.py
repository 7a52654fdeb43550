from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from thinfile.operators.throttle import throttle
from thinfile.streaming import jobs as J


def _rows(df, cols=None):
    cols = cols or df.columns
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=str)


def test_stream_resumes_from_checkpoint_without_double_counting(spark, sf, tmp_path):
    out = str(tmp_path / "consent")
    first = J.stream_consent_state(spark, sf, out_dir=out)
    again = J.stream_consent_state(spark, sf, out_dir=out)
    assert _rows(first) == _rows(again)


def test_throttle_rules(spark):
    base = dt.datetime(2025, 1, 1, 12, 0, 0)
    times = [0, 10, 20, 30, 40, 50, 55, 700]
    df = spark.createDataFrame([(i, "b", base + dt.timedelta(seconds=s)) for i, s in enumerate(times)], "attempt_id long, borrower_id string, ts timestamp")
    got = {(r.attempt_id, r.mode): r for r in throttle(df).collect()}
    assert [got[(i, "sliding")].allowed for i in range(8)] == [True, True, True, False, False, False, False, True]
    assert got[(3, "sliding")].retry_after == 570
    assert [got[(i, "anchored")].allowed for i in range(8)] == [True, True, True, True, True, False, False, True]
    assert got[(5, "anchored")].retry_after == 10
    assert got[(7, "sliding")].ts == df.where("attempt_id = 7").first().ts


def plain_throttle(attempts):
    """Decisions by looking back over all earlier attempts of a borrower."""
    out, accepted, opened = set(), {}, {}
    for at, i, who in sorted((ts.timestamp(), i, who) for i, who, ts in attempts):
        near = [a for a in accepted.get(who, []) if at - 600 < a]
        if len(near) < 3:
            accepted.setdefault(who, []).append(at)
        out.add((i, "sliding", len(near) < 3, None if len(near) < 3 else math.ceil(min(near) + 600 - at)))
        if who not in opened or at - opened[who][0] >= 60:
            opened[who] = (at, 0)
        start, n = opened[who]
        opened[who] = (start, n + 1)
        out.add((i, "anchored", n < 5, None if n < 5 else math.ceil(start + 60 - at)))
    return out


def test_throttle_equals_plain_replay_in_any_order_and_batching(spark, tmp_path):
    rnd = random.Random(3)
    base = dt.datetime(2025, 1, 1)
    gaps = [0, 1, 5, 20, 59, 60, 61, 300, 599, 600, 601, 1300]
    attempts, at = [], dict.fromkeys("abc", 0)
    for i in range(900):
        who = rnd.choice("aaaabc")
        at[who] += rnd.choice(gaps)
        attempts.append((i, who, base + dt.timedelta(seconds=at[who])))
    rnd.shuffle(attempts)
    schema = "attempt_id long, borrower_id string, ts timestamp"
    path, out = str(tmp_path / "kyc_attempts.parquet"), str(tmp_path / "out")
    columns = ["attempt_id", "mode", "allowed", "retry_after"]
    for part in (attempts[:400], attempts[400:]):
        spark.createDataFrame(part, schema).coalesce(2).write.mode("append").parquet(path)
        streamed = J.stream_throttle(spark, str(tmp_path), out_dir=out)
    expected = plain_throttle(attempts)
    assert {tuple(r) for r in streamed.select(*columns).collect()} == expected
    assert _rows(J.throttle_audit(spark, str(tmp_path))) == _rows(J.stream_throttle(spark, str(tmp_path), out_dir=out))
