"""The additive risk rules as data, and the column expressions that apply them.

A rule is a code, a number of points and a condition over the feature
columns.  Scoring a table is one projection: every condition becomes a boolean
column, the points of the fired rules are summed and capped, the band follows
from the capped score, and the reasons are the fired codes in rule order.
Because the rules are data, a caller can swap in another rule set without
touching the scorer.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    code: str
    points: int
    condition: Callable[[Mapping[str, Column]], Column]


# Thresholds of the default rule set.
SPIKE_FACTOR = 3
HIGH_AMOUNT = 2000
VELOCITY_COUNT = 6
FAILED_BURST_COUNT = 3
NONTRIVIAL_AMOUNT = 300
INTERNATIONAL_AMOUNT = 500

# Score limits and band floors: critical from 85, high from 70, medium from 40, else low.
MIN_SCORE = 0
MAX_SCORE = 100
BAND_FLOORS = (("critical", 85), ("high", 70), ("medium", 40))
LOWEST_BAND = "low"
BANDS = ("low", "medium", "high", "critical")

# Scores at or above this raise an alert.  A high band starts lower (70), so a
# high score is not necessarily an alert.
ALERT_THRESHOLD = 75


def _spike(c: Mapping[str, Column]) -> Column:
    return (c["avg_amount_30m"] > 0) & (c["amount"] > c["avg_amount_30m"] * SPIKE_FACTOR)


def _high_amount(c: Mapping[str, Column]) -> Column:
    # Only when the spike rule does not fire: the two amount rules exclude each other.
    return ~F.coalesce(_spike(c), F.lit(False)) & (c["amount"] >= HIGH_AMOUNT)


# The seven default rules, in the order their codes are reported.
DEFAULT_RULES: tuple[Rule, ...] = (
    Rule("amount_spike_vs_user_baseline", 30, _spike),
    Rule("high_transaction_amount", 20, _high_amount),
    Rule("high_velocity_transactions", 25, lambda c: c["tx_count_5m"] >= VELOCITY_COUNT),
    Rule("failed_payment_burst", 20, lambda c: c["failed_count_5m"] >= FAILED_BURST_COUNT),
    Rule("new_country_with_nontrivial_amount", 15, lambda c: c["is_new_country"] & (c["amount"] >= NONTRIVIAL_AMOUNT)),
    Rule("new_device_with_nontrivial_amount", 10, lambda c: c["is_new_device"] & (c["amount"] >= NONTRIVIAL_AMOUNT)),
    Rule("international_payment_risk", 10, lambda c: c["is_international"] & (c["amount"] >= INTERNATIONAL_AMOUNT)),
)

AMOUNT_RULE_CODES = ("amount_spike_vs_user_baseline", "high_transaction_amount")


def _no_nan(col: Column) -> Column:
    """NaN compares as larger than every number in Spark; treat it as missing."""
    return F.when(~F.isnan(col), col)


def feature_inputs(features: Mapping[str, Column] | None = None) -> dict[str, Column]:
    """The feature columns as rule inputs, with NaN turned into null."""
    cols = {
        "amount": F.col("amount"),
        "avg_amount_30m": F.col("avg_amount_30m"),
        "tx_count_5m": F.col("tx_count_5m"),
        "failed_count_5m": F.col("failed_count_5m"),
        "is_new_country": F.col("is_new_country"),
        "is_new_device": F.col("is_new_device"),
        "is_international": F.col("is_international"),
    }
    if features:
        cols.update(features)
    for name in ("amount", "avg_amount_30m"):
        cols[name] = _no_nan(cols[name].cast("double"))
    return cols


def fired(rule: Rule, inputs: Mapping[str, Column]) -> Column:
    """Whether a rule fires; a null input makes its condition false."""
    return F.coalesce(rule.condition(inputs), F.lit(False))


def fired_column(rule: Rule) -> str:
    return f"_fired_{rule.code}"


def band_of(score: Column) -> Column:
    """The risk band of a score."""
    expr = None
    for band, floor in BAND_FLOORS:
        expr = F.when(score >= floor, F.lit(band)) if expr is None else expr.when(score >= floor, F.lit(band))
    return expr.otherwise(F.lit(LOWEST_BAND))


def capped_score(total: Column) -> Column:
    """Round half to even and clamp into the score range."""
    return F.greatest(F.lit(MIN_SCORE), F.least(F.lit(MAX_SCORE), F.bround(total, 0))).cast("long")


def reasons_json(codes: Column) -> Column:
    """An array of codes as JSON list text with ", " between items; ``[]`` when empty.

    Codes never contain quotes or backslashes, so quoting each is enough.
    """
    quoted = F.transform(codes, lambda code: F.concat(F.lit('"'), code, F.lit('"')))
    return F.concat(F.lit("["), F.array_join(quoted, ", "), F.lit("]"))


def verdict_columns(rules: Sequence[Rule] = DEFAULT_RULES, inputs: Mapping[str, Column] | None = None,
                    keep_fired: bool = False) -> dict[str, Column]:
    """Columns for ``withColumns``: score, band and reasons (plus one flag per rule if asked).

    Built from the flags of each rule so that Catalyst evaluates every
    condition once per row inside one whole-stage-codegen projection.
    """
    cols = feature_inputs(inputs)
    flags = {rule.code: fired(rule, cols) for rule in rules}
    total = sum((F.when(flags[r.code], F.lit(r.points)).otherwise(F.lit(0)) for r in rules), F.lit(0))
    score = capped_score(total)
    codes = F.filter(F.array(*[F.when(flags[r.code], F.lit(r.code)) for r in rules]), lambda c: c.isNotNull())
    out = {
        "risk_score": score,
        "risk_band": band_of(score),
        "risk_reasons": reasons_json(codes),
    }
    if keep_fired:
        out.update({fired_column(r): flags[r.code] for r in rules})
    return out
