"""Every job with a DuckDB formulation returns the same rows as that formulation."""

from __future__ import annotations

import pytest

from riskline.plans import duckdb_sql as sql
from riskline.plans import jobs
from tests.frames import assert_same_rows, duck_rows, spark_rows

NIGHT = sql.NIGHTLY_AS_OF.replace(" ", "T").replace("+00", "Z")
MON = sql.MONITORING_AS_OF.replace(" ", "T").replace("+00", "Z")

CASES = [
    ("normalize_payments", jobs.normalize_payments, {}, sql.NORMALIZE_PAYMENTS_SQL),
    ("valid_payments", jobs.valid_payments, {}, sql.VALID_PAYMENTS_SQL),
    ("dedup_payments", jobs.dedup_payments, {}, sql.DEDUP_PAYMENTS_SQL),
    ("duplicate_deliveries", jobs.duplicate_deliveries, {}, sql.DUPLICATE_DELIVERIES_SQL),
    ("quarantine_rejected_messages", jobs.quarantine_rejected_messages, {}, sql.QUARANTINE_REJECTED_MESSAGES_SQL),
    ("payment_flags", jobs.payment_flags, {}, sql.PAYMENT_FLAGS_SQL),
    ("user_batch_stats", jobs.user_batch_stats, {}, sql.USER_BATCH_STATS_SQL),
    ("batch_features", jobs.batch_features, {}, sql.BATCH_FEATURES_SQL),
    ("risk_score_rules", jobs.risk_score_rules, {}, sql.RISK_SCORE_RULES_SQL),
    ("batch_rescoring", jobs.batch_rescoring, {}, sql.BATCH_RESCORING_SQL),
    ("rule_hit_counts", jobs.rule_hit_counts, {}, sql.RULE_HIT_COUNTS_SQL),
    ("scored_band_counts", jobs.scored_band_counts, {}, sql.SCORED_BAND_COUNTS_SQL),
    ("rolling_velocity", jobs.rolling_velocity, {}, sql.ROLLING_VELOCITY_SQL),
    ("rolling_baseline", jobs.rolling_baseline, {}, sql.ROLLING_BASELINE_SQL),
    ("first_seen_flags", jobs.first_seen_flags, {}, sql.FIRST_SEEN_FLAGS_SQL),
    ("failure_streaks", jobs.failure_streaks, {}, sql.FAILURE_STREAKS_SQL),
    ("event_time_scoring", jobs.event_time_scoring, {}, sql.EVENT_TIME_SCORING_SQL),
    ("event_time_alerts", jobs.event_time_alerts, {}, sql.EVENT_TIME_ALERTS_SQL),
    ("late_payments", jobs.late_payments, {}, sql.LATE_PAYMENTS_SQL),
    ("ingest_quality_daily", jobs.ingest_quality_daily, {}, sql.INGEST_QUALITY_DAILY_SQL),
    ("recent_transactions", jobs.recent_transactions, {"as_of": MON}, sql.RECENT_TRANSACTIONS_SQL),
    ("latest_transactions", jobs.latest_transactions, {"as_of": MON}, sql.LATEST_TRANSACTIONS_SQL),
    ("risk_kpis", jobs.risk_kpis, {"as_of": MON}, sql.RISK_KPIS_SQL),
    ("risk_kpis_uncapped", jobs.risk_kpis_uncapped, {"as_of": MON}, sql.RISK_KPIS_UNCAPPED_SQL),
    ("band_distribution", jobs.band_distribution, {"as_of": MON}, sql.BAND_DISTRIBUTION_SQL),
    ("country_risk", jobs.country_risk, {"as_of": MON}, sql.COUNTRY_RISK_SQL),
    ("top_risk_countries", jobs.top_risk_countries, {"as_of": MON}, sql.TOP_RISK_COUNTRIES_SQL),
    ("recent_high_risk", jobs.recent_high_risk, {"as_of": MON}, sql.RECENT_HIGH_RISK_SQL),
    ("daily_risk_summary", jobs.daily_risk_summary, {}, sql.DAILY_RISK_SUMMARY_SQL),
    ("alerts_from_scored", jobs.alerts_from_scored, {}, sql.ALERTS_FROM_SCORED_SQL),
    ("archive_candidates", jobs.archive_candidates, {"as_of": NIGHT}, sql.ARCHIVE_CANDIDATES_SQL),
    ("archive_manifest", jobs.archive_manifest, {"as_of": NIGHT}, sql.ARCHIVE_MANIFEST_SQL),
    ("daily_profiles_rollup", jobs.daily_profiles_rollup, {"as_of": NIGHT}, sql.DAILY_PROFILES_ROLLUP_SQL),
    ("affected_dates", jobs.affected_dates, {"as_of": NIGHT}, sql.AFFECTED_DATES_SQL),
    ("rebuild_profiles_from_archive", jobs.rebuild_profiles_from_archive, {"as_of": NIGHT},
     sql.REBUILD_PROFILES_FROM_ARCHIVE_SQL),
    ("verify_archive", jobs.verify_archive, {"as_of": NIGHT}, sql.VERIFY_ARCHIVE_SQL),
    ("mirror_archive", jobs.mirror_archive, {"as_of": NIGHT}, sql.MIRROR_ARCHIVE_SQL),
    ("merchant_risk_daily", jobs.merchant_risk_daily, {}, sql.MERCHANT_RISK_DAILY_SQL),
    ("shared_devices", jobs.shared_devices, {}, sql.SHARED_DEVICES_SQL),
    ("user_risk_trend", jobs.user_risk_trend, {}, sql.USER_RISK_TREND_SQL),
    ("scope_comparison", jobs.scope_comparison, {}, sql.SCOPE_COMPARISON_SQL),
    ("merchant_attack_windows", jobs.merchant_attack_windows, {}, sql.MERCHANT_ATTACK_WINDOWS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,kwargs,query", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, scale, name, job, kwargs, query):
    from tests.conftest import tables_dir
    import os

    folder = tables_dir(scale) if scale != "odd" else os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    got = spark_rows(job(spark, folder, **kwargs))
    want = duck_rows(query, folder)
    assert_same_rows(got, want)


@pytest.mark.parametrize("cap", [1, 37, 500, 2999])
def test_row_cap_cuts_like_order_by_limit(spark, cap):
    from tests.conftest import tables_dir

    folder = tables_dir("sf0.01")
    df = jobs.latest_transactions(spark, folder, as_of=MON, hours=24 * 20, cap=cap)
    got = sorted((r["event_time"], r["transaction_id"]) for r in df.collect())
    want = duck_rows(f"""
        SELECT event_time, transaction_id FROM scored_transactions
        WHERE event_time >= TIMESTAMPTZ '{sql.MONITORING_AS_OF}' - INTERVAL 480 HOUR
        ORDER BY event_time DESC, transaction_id ASC LIMIT {cap}""", folder)
    assert got == sorted(want)
