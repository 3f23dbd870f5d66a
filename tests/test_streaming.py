"""Streams: admission with watermark and dedup, restarts, replays, event-time features."""

from __future__ import annotations

import datetime as dt
import json
import os
import uuid

import pytest

from riskline.operators import features
from riskline.session import work_folder
from riskline.sources import tables
from riskline.streaming import event_time
from riskline.streaming.seen import SeenKeys

RECORD_SCHEMA = ("key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP, "
                 "timestampType INT")


def _body(tid, ts, user="u1", amount=10.0, status="success", country="VN"):
    # A made-up payment body in the wire format.
    return json.dumps({"transaction_id": tid, "event_time": ts.isoformat() + "+00:00", "user_id": user,
                       "device_id": "d1", "country": country, "merchant_id": "m1", "amount": amount,
                       "currency": "USD", "payment_status": status, "is_international": "false"}).encode()


def _write_batches(spark, batches, folder=None, first=0):
    """One Parquet file per micro-batch, modification times in batch order."""
    folder = folder or work_folder(spark, "stream-test-input")
    local = folder[len("file:"):] if folder.startswith("file:") else folder
    offset = first * 100
    for i, batch in enumerate(batches, start=first):
        rows = []
        latest = max(ts for _, ts, _ in batch)
        for tid, ts, extra in batch:
            fields = {k: v for k, v in extra.items() if k != "arrival"}
            arrival = extra.get("arrival", latest + dt.timedelta(seconds=1))
            rows.append((None, _body(tid, ts, **fields), "payments_raw", 0, offset, arrival, 1))
            offset += 1
        path = f"{folder}/batch={i:03d}"
        spark.createDataFrame(rows, RECORD_SCHEMA).coalesce(1).write.parquet(path)
        for name in os.listdir(f"{local}/batch={i:03d}"):
            full = f"{local}/batch={i:03d}/{name}"
            os.utime(full, (1_600_000_000 + i, 1_600_000_000 + i))
    return folder


@pytest.fixture(scope="module")
def stream_spark(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    session.conf.set("spark.sql.session.timeZone", "UTC")
    return session


T = dt.datetime(2024, 1, 1, 10, 0)
DEDUP_BATCHES = [
    [("a", T, {}), ("a", T, {}), ("b", T + dt.timedelta(minutes=1), {})],
    [("c", T + dt.timedelta(hours=1), {})],
    [("d", T + dt.timedelta(hours=2), {})],
    [("late", T + dt.timedelta(minutes=5), {}), ("e", T + dt.timedelta(hours=2, minutes=1), {})],
    [("a", T + dt.timedelta(hours=2, minutes=2), {})],
]


def _ids(rows):
    return sorted(r["transaction_id"] for r in rows.select("transaction_id").collect())


def test_seen_keys_are_told_once_without_reading_old_ones(stream_spark):
    path = work_folder(stream_spark, "seen-test")
    seen = SeenKeys(path, "k STRING")

    def keys(*values):
        return stream_spark.createDataFrame([(v,) for v in values], "k STRING")

    def told(rows):
        return sorted(r["k"] for r in rows.collect())

    assert told(seen.first_time(keys("a", "a", "b"), 0)) == ["a", "b"]
    assert told(seen.first_time(keys("a", "a", "b"), 0)) == ["a", "b"]  # a replay
    assert told(seen.first_time(keys("b", "c"), 1)) == ["c"]
    assert told(seen.unseen(keys("c", "d", "d"))) == ["d"]
    # Deliberately broken, made up for this test: whoever read the first answer again would fail.
    folder = f"{path}/new/batch=0"
    with open(f"{folder[len('file:'):] if folder.startswith('file:') else folder}/part-broken.parquet", "wb") as file:
        file.write(b"not parquet")
    assert told(seen.first_time(keys("a", "d"), 2)) == ["d"]


def test_new_keys_bring_what_they_came_with(stream_spark):
    seen = SeenKeys(work_folder(stream_spark, "seen-about-test"), "k STRING", "at INT")
    first = stream_spark.createDataFrame([("a", 1), ("b", 2)], "k STRING, at INT")
    later = stream_spark.createDataFrame([("b", 3), ("c", 4)], "k STRING, at INT")
    assert sorted(tuple(r) for r in seen.first_time(first, 0).collect()) == [("a", 1), ("b", 2)]
    assert [tuple(r) for r in seen.unseen(later).collect()] == [("c", 4)]
    assert [tuple(r) for r in seen.first_time(later, 1).collect()] == [("c", 4)]
