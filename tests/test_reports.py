"""Audits and table-level operators on small hand-built rows."""

from __future__ import annotations

import datetime as dt

import pytest

from riskline.operators import lifecycle, monitoring, scoring
from riskline.schemas import PROFILE_SCHEMA, SCORED_SCHEMA


def _scored(tid, score, band, reasons):
    return (tid, dt.datetime(2024, 1, 1), "u", None, None, "m", 1.0, "USD", "success", False, score, band, reasons)


def test_consistency_violations(spark):
    # Stored rows with made-up scores and reason lists, some deliberately inconsistent.
    rows = [
        _scored("ok", 45, "medium", '["high_velocity_transactions", "failed_payment_burst"]'),
        _scored("ok_empty", 0, "low", "[]"),
        _scored("capped", 100, "critical", '["amount_spike_vs_user_baseline", "high_velocity_transactions", '
                                           '"failed_payment_burst", "new_country_with_nontrivial_amount", '
                                           '"new_device_with_nontrivial_amount", "international_payment_risk"]'),
        _scored("score_off", 50, "medium", '["high_velocity_transactions"]'),
        _scored("band_off", 25, "medium", '["high_velocity_transactions"]'),
        _scored("unknown", 0, "low", '["made_up_rule"]'),
        _scored("repeated", 50, "medium", '["high_velocity_transactions", "high_velocity_transactions"]'),
        _scored("order", 45, "medium", '["failed_payment_burst", "high_velocity_transactions"]'),
        _scored("both_amount", 50, "medium", '["amount_spike_vs_user_baseline", "high_transaction_amount"]'),
        _scored("not_json", 0, "low", "high_velocity_transactions"),
        _scored("old_rules", 110, "critical", '["high_velocity_transactions"]'),
    ]
    got = {r["transaction_id"]: r for r in scoring.consistency_violations(spark.createDataFrame(rows, SCORED_SCHEMA)).collect()}
    assert set(got) == {"score_off", "band_off", "unknown", "repeated", "order", "both_amount", "not_json", "old_rules"}
    assert got["score_off"]["expected_score"] == 25
    assert got["band_off"]["expected_band"] == "low"
    assert got["unknown"]["expected_score"] == 0
    assert got["old_rules"]["expected_score"] == 25 and got["old_rules"]["expected_band"] == "critical"


def test_upsert_replaces_whole_dates(spark):
    def p(day, user, n, created):
        return (dt.date(2024, 1, day), user, n, 1.0, 1.0, 0, 0, None, dt.datetime(2024, 2, created))

    existing = spark.createDataFrame([p(1, "a", 1, 1), p(1, "a", 2, 2), p(2, "a", 1, 1), p(2, "b", 1, 1)], PROFILE_SCHEMA)
    new = spark.createDataFrame([p(2, "c", 5, 3)], PROFILE_SCHEMA)
    got = sorted((r["profile_date"].day, r["user_id"], r["total_transactions"])
                 for r in lifecycle.upserted_profiles(existing, new).collect())
    assert got == [(1, "a", 1), (1, "a", 2), (2, "c", 5)]
    newest = sorted((r["profile_date"].day, r["user_id"], r["total_transactions"])
                    for r in lifecycle.current_profiles(existing).collect())
    assert newest == [(1, "a", 2), (2, "a", 1), (2, "b", 1)]


def test_scored_dedup_keeps_highest_score(spark):
    rows = [_scored("x", 10, "low", "[]"), _scored("x", 10, "low", "[]"), _scored("x", 45, "medium", "[]"),
            _scored("y", 0, "low", "[]")]
    got = sorted((r["transaction_id"], r["risk_score"])
                 for r in lifecycle.dedup_scored(spark.createDataFrame(rows, SCORED_SCHEMA)).collect())
    assert got == [("x", 45), ("y", 0)]


def test_attack_hours_are_compared_with_the_other_hours(spark):
    # Made-up alerts per hour; every hour also has a payment without an alert.
    hours = {"steady": [3, 3, 3, 3], "attacked": [0, 1, 0, 9], "quiet": [2, 0, 0], "new": [3], "twice": [0, 5]}
    rows = [
        ("t", dt.datetime(2024, 1, 1, hour, 5), "u", None, None, merchant, 1.0, "USD", "success", False, score, "low", "[]")
        for merchant, counts in hours.items() for hour, alerts in enumerate(counts) for score in [0] + [80] * alerts
    ]
    got = {r["merchant_id"]: r for r in monitoring.merchant_attack_windows(spark.createDataFrame(rows, SCORED_SCHEMA)).collect()}
    assert set(got) == {"attacked", "new", "twice"}
    attacked = got["attacked"]
    assert (attacked["hour"].hour, attacked["payments"], attacked["alerts"]) == (3, 10, 9)
    assert attacked["usual_alerts"] == pytest.approx(1 / 3) and attacked["alert_spread"] == pytest.approx(3 ** -0.5)
    assert got["new"]["usual_alerts"] == got["new"]["alert_spread"] == got["twice"]["alert_spread"] == 0


def _typed(spark, rows):
    schema = ("partition INT, offset LONG, timestamp TIMESTAMP, transaction_id STRING, user_id STRING, event_time TIMESTAMP")
    return spark.createDataFrame([(0, i, *row) for i, row in enumerate(rows)], schema)
