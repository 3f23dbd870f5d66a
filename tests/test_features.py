"""Event-time features against brute-force computations, across bucket edges."""

from __future__ import annotations

import datetime as dt
import random

from riskline.operators import features

SCHEMA = ("transaction_id STRING, event_time TIMESTAMP, user_id STRING, device_id STRING, country STRING, "
          "merchant_id STRING, amount DOUBLE, currency STRING, payment_status STRING, is_international BOOLEAN, "
          "arrival_time TIMESTAMP")


def _payments(seed: int = 7, n: int = 400):
    rng = random.Random(seed)
    start = dt.datetime(2024, 1, 1)
    rows = []
    t = 0.0
    for i in range(n):
        # one heavy user, a few light ones, bursts and long quiet gaps, repeated instants
        user = "hot" if rng.random() < 0.6 else rng.choice(["a", "b", "c", ""])
        t += rng.choice([0, 0.5, 20, 61, 299, 300, 301, 900, 1799, 1800, 4000])
        status = rng.choice(["failed", "failed", "failed", "success", "FAILED", None, "pending"])
        amount = rng.choice([None, 10.0, 250.0, 999.0, -3.0])
        country = rng.choice([None, "VN", "vn", " VN", "JP"])
        device = rng.choice([None, "d1", "d2", "d_99"])
        ts = start + dt.timedelta(seconds=t)
        rows.append((f"t{i:04d}", ts, user, device, country, "m", amount, "USD", status, None, ts))
    return rows


def _brute(rows):
    out = {}
    by_user = {}
    for r in rows:
        by_user.setdefault(r[2], []).append(r)
    for user, rs in by_user.items():
        rs.sort(key=lambda r: (r[1], r[0]))
        seen_c, seen_d, streak = set(), set(), 0
        for r in rs:
            t = r[1]
            w5 = [x for x in rs if t - dt.timedelta(minutes=5) <= x[1] <= t]
            w30 = [x[6] for x in rs if t - dt.timedelta(minutes=30) <= x[1] <= t and x[6] is not None]
            streak = streak + 1 if r[8] == "failed" else 0
            out[r[0]] = {
                "tx_count_5m": len(w5),
                "failed_count_5m": sum(1 for x in w5 if x[8] == "failed"),
                "avg_amount_30m": (sum(w30) / len(w30)) if w30 else None,
                "is_new_country": r[4] is not None and r[4] not in seen_c,
                "is_new_device": r[3] is not None and r[3] not in seen_d,
                "failure_streak": streak,
            }
            if r[4] is not None:
                seen_c.add(r[4])
            if r[3] is not None:
                seen_d.add(r[3])
    return out


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return abs(a - b) < 1e-9 * max(1.0, abs(b))


def test_event_time_features_match_brute_force_for_any_bucket(spark):
    rows = _payments()
    want = _brute(rows)
    df = spark.createDataFrame(rows, SCHEMA)
    for bucket in (60, 100, 300):
        got = features.with_failure_streaks(
            features.with_event_time_features(df, bucket_seconds=bucket), bucket_seconds=bucket
        ).collect()
        assert len(got) == len(rows)
        for r in got:
            w = want[r["transaction_id"]]
            for name in ("tx_count_5m", "failed_count_5m", "is_new_country", "is_new_device", "failure_streak"):
                assert r[name] == w[name], (bucket, r["transaction_id"], name, r[name], w[name])
            assert _close(r["avg_amount_30m"], w["avg_amount_30m"]), (bucket, r["transaction_id"])


def test_streak_runs_across_many_buckets(spark):
    start = dt.datetime(2024, 1, 1)
    rows = [(f"f{i:03d}", start + dt.timedelta(minutes=45 * i), "u", None, None, "m", 1.0, "USD", "failed", None,
             start) for i in range(12)]
    rows.append(("ok", start + dt.timedelta(minutes=45 * 12), "u", None, None, "m", 1.0, "USD", "success", None, start))
    rows.append(("f_after", start + dt.timedelta(minutes=45 * 13), "u", None, None, "m", 1.0, "USD", "failed", None,
                 start))
    got = {r["transaction_id"]: r["failure_streak"]
           for r in features.with_failure_streaks(spark.createDataFrame(rows, SCHEMA), bucket_seconds=3600).collect()}
    assert [got[f"f{i:03d}"] for i in range(12)] == list(range(1, 13))
    assert got["ok"] == 0 and got["f_after"] == 1


def test_micro_batch_features_include_the_payment_itself(spark):
    start = dt.datetime(2024, 1, 1, 10)
    rows = [(f"t{i}", start + dt.timedelta(seconds=60 * i), "u", None, "VN", "m", a, "USD", s, False,
             start + dt.timedelta(seconds=60 * i))
            for i, (a, s) in enumerate([(10.0, "failed"), (10.0, "failed"), (10.0, "success"), (10.0, "failed"),
                                        (10.0, "success"), (600.0, "success"), (10.0, "success"), (40.0, "success")])]
    got = features.feature_projection(
        features.with_batch_features(features.with_micro_batch(spark.createDataFrame(rows, SCHEMA)))
    ).collect()
    assert {(r["avg_amount_30m"], r["tx_count_5m"], r["failed_count_5m"]) for r in got} == {(87.5, 8, 3)}


def test_rolling_features_shuffle_payments_once(spark, capsys):
    features.with_rolling_features(spark.createDataFrame(_payments(n=5), SCHEMA)).explain()
    assert capsys.readouterr().out.count("Exchange") == 1


def test_event_time_features_move_payments_once(spark, capsys):
    features.with_event_time_features(spark.createDataFrame(_payments(n=5), SCHEMA)).explain()
    # The payments, and the first uses of countries and of devices.
    assert capsys.readouterr().out.count("Exchange") == 3


def test_open_streak_goes_on_until_the_first_other_payment(spark):
    start = dt.datetime(2024, 1, 1)
    statuses = ["failed", "failed", "success", "failed"]
    rows = [(f"{user}{i}", start + dt.timedelta(minutes=2 * i), user, None, None, "m", 1.0, "USD", s, None, start)
            for user in "ab" for i, s in enumerate(statuses)]
    streaks = spark.createDataFrame([("a", 3)], "user_id STRING, streak BIGINT")
    got = features.with_failure_streaks(spark.createDataFrame(rows, SCHEMA), open_streaks=streaks)
    assert {r["transaction_id"]: r["failure_streak"] for r in got.collect()} == {
        "a0": 4, "a1": 5, "a2": 0, "a3": 1, "b0": 1, "b1": 2, "b2": 0, "b3": 1}
