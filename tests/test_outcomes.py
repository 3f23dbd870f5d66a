"""Thresholds, rules, cases, devices, linked accounts and history on small hand-built tables."""

from __future__ import annotations

import datetime as dt

import pytest

from riskline.operators import accounts
from riskline.operators.features import with_batch_features
from riskline.operators.scoring import score_with_features
from riskline.schemas import SCORED_SCHEMA

DAY = dt.datetime(2024, 3, 1, 12)
HOUR = dt.timedelta(hours=1)


def scored(spark, rows):
    """Scored rows from (id, user, device, hours after the first day's noon, amount, score, reasons)."""
    return spark.createDataFrame(
        [(tid, DAY + hours * HOUR, user, device, "VN", "m", amount, "USD", "success", False, score, "low", reasons)
         for tid, user, device, hours, amount, score, reasons in rows], SCORED_SCHEMA).repartition(3)


def decided(spark, rows):
    return spark.createDataFrame([(tid, outcome, "analyst", DAY + days * 24 * HOUR) for tid, outcome, days in rows],
                                 "transaction_id string, outcome string, source string, decided_at timestamp")


def as_dict(rows, key):
    return {r[key]: tuple(v for k, v in r.asDict().items() if k != key) for r in rows.collect()}


@pytest.fixture
def payments(spark):
    a, b = "high_transaction_amount", "failed_payment_burst"
    rows = [("p1", "u", "d", 0, 10.0, 80, f'["{a}"]'), ("p1", "u", "d", 1, 30.0, 90, f'["{b}"]'), ("p2", "u", "d", 2, None, 50, f'["{a}"]'),
            ("p3", "u", "d", 3, 5.0, 50, f'["{a}"] junk'), ("p4", "u", "d", 4, 7.0, 20, "[]"), ("open", "u", "d", 5, 1.0, 99, f'["{a}"]')]
    decisions = [("p1", "legitimate", 1), ("p1", "fraud", 2), ("p2", "fraud", 1), ("p2", "legitimate", 1), ("p3", "Fraud", 1),
                 ("p4", "fraud", 1), ("unknown", "fraud", 1)]
    return scored(spark, rows + rows[:2]), decided(spark, decisions + decisions[:1])


def test_device_churn(spark):
    rows = [("a", "u", "d1", 0, 1.0, 80, ""), ("b", "u", "d2", 1, 1.0, 80, ""), ("b", "u", "d1", 1, 1.0, 80, ""), ("c", "u", "d1", 30, 1.0, 90, ""),
            ("d", "u", "d3", 31, 1.0, 10, ""), ("e", "u", None, 60, 1.0, 90, ""), ("f", "v", "d1", 60, 1.0, 90, "")]
    found = {(r["user_id"], r["event_date"].day): tuple(r)[2:] for r in accounts.device_churn(scored(spark, rows * 2)).collect()}
    assert found == {("u", 1): (2, 0, 2, 1), ("u", 2): (1, 2, 0, 0), ("v", 4): (1, 0, 1, 0)}


def test_linked_accounts_in_a_long_chain_and_on_one_busy_device(spark):
    chain = [(f"t{i}{side}", f"u{i:03d}", f"d{i + side}", i, 1.0, 75 if i == 7 else 0, "") for i in range(60) for side in (0, 1)]
    busy = [(f"x{i}", f"x{i:04d}", "shared", 0, 1.0, 0, "") for i in range(1500)]
    alone = [("y", "y", "own", 0, 1.0, 99, ""), ("z1", "z1", None, 0, 1.0, 0, ""), ("z2", "z2", "", 0, 1.0, 0, ""), ("z3", "z3", "", 0, 1.0, 0, "")]
    found = as_dict(accounts.linked_accounts(scored(spark, chain + busy + alone)), "user_id")
    assert found == {f"u{i:03d}": ("u000", 60, 61, 2) for i in range(60)} | {f"x{i:04d}": ("x0000", 1500, 1, 0) for i in range(1500)}
