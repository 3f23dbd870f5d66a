"""The seven rules, the score cap, the bands and the reasons at every boundary."""

from __future__ import annotations

import json

from hypothesis import given, settings
from hypothesis import strategies as st

from riskline.functions.rules import DEFAULT_RULES
from riskline.operators.scoring import score_features

SCHEMA = ("transaction_id STRING, amount DOUBLE, avg_amount_30m DOUBLE, tx_count_5m BIGINT, failed_count_5m BIGINT, "
          "is_new_country BOOLEAN, is_new_device BOOLEAN, is_international BOOLEAN")

CODES = [r.code for r in DEFAULT_RULES]

# amount, mean, count, failed, flags (new country, new device, international), score, band, rules fired (1-based)
CASES = [
    (3000, 500, 7, 4, "TTT", 100, "critical", [1, 3, 4, 5, 6, 7]),
    (30, 40, 1, 0, "FFF", 0, "low", []),
    (300, 100, 1, 0, "FFF", 0, "low", []),
    (300.01, 100, 1, 0, "FFF", 30, "low", [1]),
    (2000, 0, 1, 0, "FFF", 20, "low", [2]),
    (1999.99, 1000, 5, 2, "FFF", 0, "low", []),
    (2000, 100, 1, 0, "FFF", 30, "low", [1]),
    (10, 10, 6, 3, "FFF", 45, "medium", [3, 4]),
    (299.99, 299.99, 1, 0, "TTT", 0, "low", []),
    (300, 300, 1, 0, "TTT", 25, "low", [5, 6]),
    (500, 500, 1, 0, "TTT", 35, "low", [5, 6, 7]),
    (2000, 2000, 3, 3, "FFF", 40, "medium", [2, 4]),
    (300, 300, 6, 3, "TTF", 70, "high", [3, 4, 5, 6]),
    (400, 100, 6, 3, "FFF", 75, "high", [1, 3, 4]),
    (500, 500, 6, 3, "TTT", 80, "high", [3, 4, 5, 6, 7]),
    (400, 100, 6, 3, "FTF", 85, "critical", [1, 3, 4, 6]),
    (None, 100, 6, 3, "TTT", 45, "medium", [3, 4]),
]


def _row(i, amount, mean, count, failed, flags):
    return (f"t{i}", None if amount is None else float(amount), float(mean), count, failed,
            flags[0] == "T", flags[1] == "T", flags[2] == "T")


def test_rule_table(spark):
    rows = [_row(i, *c[:5]) for i, c in enumerate(CASES)]
    got = {r["transaction_id"]: r for r in score_features(spark.createDataFrame(rows, SCHEMA)).collect()}
    for i, (*_, score, band, fired) in enumerate(CASES):
        r = got[f"t{i}"]
        assert r["risk_score"] == score, (i, r)
        assert r["risk_band"] == band, (i, r)
        assert r["risk_reasons"] == json.dumps([CODES[k - 1] for k in fired]), (i, r)


def test_nan_and_null_inputs_never_fire_amount_rules(spark):
    rows = [("nan", float("nan"), 100.0, 1, 0, True, True, True), ("nullmean", 5000.0, None, 1, 0, False, False, False),
            ("nullflags", 5000.0, 10.0, None, None, None, None, None)]
    got = {r["transaction_id"]: r for r in score_features(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got["nan"]["risk_score"] == 0 and got["nan"]["risk_reasons"] == "[]"
    assert got["nullmean"]["risk_reasons"] == '["high_transaction_amount"]'
    assert got["nullflags"]["risk_reasons"] == '["amount_spike_vs_user_baseline"]'


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(
    st.one_of(st.none(), st.floats(-100, 5000, allow_nan=False)), st.floats(0, 3000, allow_nan=False),
    st.integers(0, 10), st.integers(0, 10), st.booleans(), st.booleans(), st.booleans()), min_size=1, max_size=20))
def test_score_is_capped_sum_of_reasons(spark, rows):
    points = {r.code: r.points for r in DEFAULT_RULES}
    data = [(f"t{i}", *r) for i, r in enumerate(rows)]
    for r in score_features(spark.createDataFrame(data, SCHEMA)).collect():
        codes = json.loads(r["risk_reasons"])
        assert 0 <= r["risk_score"] <= 100
        assert r["risk_score"] == min(100, sum(points[c] for c in codes))
        assert not ({"amount_spike_vs_user_baseline", "high_transaction_amount"} <= set(codes))
        assert codes == [c for c in CODES if c in codes]


def test_scoring_plan_has_no_python_udf(spark):
    df = score_features(spark.createDataFrame([_row(0, *CASES[0][:5])], SCHEMA))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan
