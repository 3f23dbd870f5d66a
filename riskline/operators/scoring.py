"""Scoring feature rows and reports over scores.

Scoring is a single projection over the feature columns (see
``riskline.functions.rules``); it adds no shuffle and stays inside whole-stage
code generation.  Reports over scores aggregate into one row first and
unpivot afterwards, so "every rule" or "every band" costs one pass and no join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskline.functions.parsing import STRICT_JSON
from riskline.functions.rules import (
    ALERT_THRESHOLD,
    AMOUNT_RULE_CODES,
    BANDS,
    DEFAULT_RULES,
    MAX_SCORE,
    Rule,
    band_of,
    fired_column,
    verdict_columns,
)
from riskline.schemas import SCORED_COLUMNS


def score_features(features: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES, keep_fired: bool = False) -> DataFrame:
    """Add ``risk_score``, ``risk_band`` and ``risk_reasons`` to feature rows."""
    return features.withColumns(verdict_columns(rules, keep_fired=keep_fired))


def project_scored(df: DataFrame) -> DataFrame:
    """The 13 stored columns, in order."""
    return df.select(*SCORED_COLUMNS)


def fraud_alerts(scored: DataFrame, threshold: int = ALERT_THRESHOLD) -> DataFrame:
    """Scored rows at or above the alert threshold."""
    return scored.filter(F.col("risk_score") >= threshold)


def score_with_features(featured: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES,
                        keep: Sequence[str] = ()) -> DataFrame:
    """Stored columns (plus ``keep``) of payments that already carry their seven features.

    A null international flag is scored as false but stored as null.
    """
    scored = featured.withColumn("_intl", F.coalesce(F.col("is_international"), F.lit(False)))
    verdict = verdict_columns(rules, inputs={"is_international": F.col("_intl")})
    return scored.withColumns(verdict).select(*SCORED_COLUMNS, *keep)


def rule_hit_counts(featured: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES) -> DataFrame:
    """For every rule, its points and how many rows it fired on (zero included)."""
    scored = featured.withColumn("_intl", F.coalesce(F.col("is_international"), F.lit(False)))
    flags = verdict_columns(rules, inputs={"is_international": F.col("_intl")}, keep_fired=True)
    flags = {k: v for k, v in flags.items() if k.startswith("_fired_")}
    counts = scored.select(*[F.count_if(v).alias(k) for k, v in flags.items()])
    pairs = ", ".join(f"'{r.code}', CAST({r.points} AS BIGINT), `{fired_column(r)}`" for r in rules)
    return counts.selectExpr(f"stack({len(rules)}, {pairs}) AS (rule_code, points, hits)")


def band_counts(scored: DataFrame, threshold: int = ALERT_THRESHOLD) -> DataFrame:
    """Payments and alerts per band, all four bands listed (zero where empty)."""
    aggs = []
    for band in BANDS:
        in_band = F.col("risk_band") == F.lit(band)
        aggs.append(F.count_if(in_band).alias(f"p_{band}"))
        aggs.append(F.count_if(in_band & (F.col("risk_score") >= threshold)).alias(f"a_{band}"))
    pairs = ", ".join(f"'{b}', `p_{b}`, `a_{b}`" for b in BANDS)
    return scored.select(*aggs).selectExpr(f"stack({len(BANDS)}, {pairs}) AS (risk_band, payments, alerts)")


def consistency_violations(scored: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES) -> DataFrame:
    """Stored rows whose score, band or reasons break the rules' laws.

    The expected score is the capped sum of the points of the stored codes
    (unknown codes are worth nothing); the expected band follows the stored
    score.  A row is listed when its score or band differs from these, or its
    reasons are not a JSON list of strings, hold an unknown or repeated code,
    are out of rule order, or hold both amount codes.
    """
    points = F.create_map(*[x for r in rules for x in (F.lit(r.code), F.lit(r.points))])
    ranks = F.create_map(*[x for i, r in enumerate(rules) for x in (F.lit(r.code), F.lit(i))])
    codes = F.from_json(F.col("risk_reasons"), T.ArrayType(T.StringType()), STRICT_JSON)
    # from_json reads a bare string or number as a one-item list of text; only
    # a text starting with "[" is a list.
    is_list = F.coalesce(F.ltrim(F.col("risk_reasons")).startswith("["), F.lit(False)) & codes.isNotNull()
    code_points = F.transform(codes, lambda c: F.coalesce(F.element_at(points, c), F.lit(0)))
    total = F.aggregate(code_points, F.lit(0).cast("long"), lambda acc, x: acc + x)
    expected_score = F.least(F.lit(MAX_SCORE).cast("long"), total)
    rank_list = F.transform(codes, lambda c: F.element_at(ranks, c))
    known = F.forall(codes, lambda c: F.map_contains_key(points, c) & c.isNotNull())
    repeated = F.size(F.array_distinct(codes)) != F.size(codes)
    in_order = F.forall(
        F.sequence(F.lit(1), F.greatest(F.size(codes) - 1, F.lit(1))),
        lambda i: (F.size(codes) < 2) | (F.element_at(rank_list, i) < F.element_at(rank_list, i + 1)),
    )
    both_amount = F.array_contains(codes, AMOUNT_RULE_CODES[0]) & F.array_contains(codes, AMOUNT_RULE_CODES[1])
    df = scored.select(
        "transaction_id",
        "event_time",
        "risk_score",
        "risk_band",
        "risk_reasons",
        F.when(is_list, expected_score).alias("expected_score"),
        band_of(F.col("risk_score")).alias("expected_band"),
        is_list.alias("_is_list"),
        F.when(is_list, known & ~repeated & in_order & ~both_amount).alias("_codes_ok"),
    )
    broken = (
        ~F.col("_is_list")
        | ~F.coalesce(F.col("_codes_ok"), F.lit(False))
        | ~F.col("risk_score").eqNullSafe(F.col("expected_score"))
        | ~F.col("risk_band").eqNullSafe(F.col("expected_band"))
    )
    return df.filter(broken).drop("_is_list", "_codes_ok")


def scope_comparison(batch_scored: DataFrame, event_time_scored: DataFrame, threshold: int = ALERT_THRESHOLD) -> DataFrame:
    """Each payment's micro-batch score beside its event-time score."""
    b = batch_scored.select("transaction_id", "user_id", F.col("risk_score").alias("batch_score"))
    e = event_time_scored.select("transaction_id", F.col("risk_score").alias("event_time_score"))
    return b.join(e, "transaction_id", "inner").select(
        "transaction_id",
        "user_id",
        "batch_score",
        "event_time_score",
        (F.col("batch_score") - F.col("event_time_score")).alias("score_gap"),
        (F.col("batch_score") >= threshold).alias("batch_alert"),
        (F.col("event_time_score") >= threshold).alias("event_time_alert"),
    )

