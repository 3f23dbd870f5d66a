"""Nightly lifecycle on a small hand-built hot table: archive, profiles, verification, expiry, re-runs."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import functions as F

from riskline.operators import lifecycle, monitoring
from riskline.plans import jobs
from riskline.schemas import PROFILE_COLUMNS, SCORED_SCHEMA
from riskline.session import work_folder
from riskline.sources import tables

AS_OF = "2024-03-01T02:00:00Z"


def _hot_rows():
    def row(tid, user, ts, amount, country, score):
        band = "critical" if score >= 85 else "high" if score >= 70 else "medium" if score >= 40 else "low"
        return (tid, ts, user, None, country, "m", amount, "USD", "success", False, score, band, "[]")

    return [
        row("a", "u1", dt.datetime(2024, 1, 30, 0, 0, 0), 100.0, "VN", 0),
        row("b", "u1", dt.datetime(2024, 1, 30, 12, 0, 0), 500.0, "JP", 75),
        row("c", "u1", dt.datetime(2024, 1, 30, 13, 0, 0), None, "JP", 70),
        row("d", "u2", dt.datetime(2024, 1, 31, 23, 59, 59, 999999), 10.0, None, 0),
        row("e", "u2", dt.datetime(2024, 2, 1, 0, 0, 0), 20.0, "SG", 0),
    ]


def _setup(spark):
    db = f"lifecycle_{uuid.uuid4().hex[:8]}"
    root = work_folder(spark, "lifecycle-test")
    hot, _, profiles = tables.create_risk_tables(spark, db, root)
    tables.write_scored(spark.createDataFrame(_hot_rows(), SCORED_SCHEMA), hot)
    seed = spark.createDataFrame(
        [(dt.date(2024, 1, 30), "u9", 1, 1.0, 1.0, 0, 0, "VN", dt.datetime(2024, 2, 1)),
         (dt.date(2024, 1, 15), "u9", 1, 1.0, 1.0, 0, 0, "VN", dt.datetime(2024, 2, 1))],
        "profile_date DATE, user_id STRING, total_transactions BIGINT, total_amount DOUBLE, avg_amount DOUBLE, "
        "max_risk_score BIGINT, fraud_alert_count BIGINT, countries_used STRING, created_at TIMESTAMP",
    )
    tables.write_profiles(seed, profiles)
    return hot, profiles, f"{root}/archive"


def _snapshot(spark, hot, profiles, archive):
    return (
        sorted(tuple(r) for r in spark.table(hot).collect()),
        sorted(tuple(r) for r in spark.table(profiles).collect()),
        sorted(tuple(r) for r in tables.read_archive(spark, archive).collect()),
    )


def test_nightly_run_and_rerun(spark):
    hot, profiles, archive = _setup(spark)
    result = {r["event_date"]: r for r in jobs.nightly_lifecycle(spark, hot, archive, profiles, AS_OF).collect()}
    assert set(result) == {dt.date(2024, 1, 30), dt.date(2024, 1, 31)}
    assert result[dt.date(2024, 1, 30)]["rows_archived"] == 3
    assert result[dt.date(2024, 1, 30)]["expired"] is True
    assert result[dt.date(2024, 1, 31)]["expired"] is False

    arch = tables.read_archive(spark, archive)
    days = {(r["year"], r["month"], r["day"]): r["n"]
            for r in arch.groupBy("year", "month", "day").agg(F.count("*").alias("n")).collect()}
    assert days == {("2024", "01", "30"): 3, ("2024", "01", "31"): 1}

    prof = {(r["profile_date"], r["user_id"]): r for r in spark.table(profiles).collect()}
    assert (dt.date(2024, 1, 30), "u9") not in prof and (dt.date(2024, 1, 15), "u9") in prof
    p1 = prof[(dt.date(2024, 1, 30), "u1")]
    assert (p1["total_transactions"], p1["total_amount"], p1["avg_amount"], p1["max_risk_score"],
            p1["fraud_alert_count"], p1["countries_used"]) == (3, 600.0, 300.0, 75, 1, "JP,VN")
    p2 = prof[(dt.date(2024, 1, 31), "u2")]
    assert (p2["total_transactions"], p2["total_amount"], p2["countries_used"]) == (1, 10.0, None)

    remaining = {r["transaction_id"] for r in spark.table(hot).collect()}
    assert remaining == {"d", "e"}

    before = _snapshot(spark, hot, profiles, archive)
    jobs.nightly_lifecycle(spark, hot, archive, profiles, AS_OF).collect()
    assert _snapshot(spark, hot, profiles, archive) == before


def test_late_payment_joins_an_expired_day(spark):
    hot, profiles, archive = _setup(spark)
    jobs.nightly_lifecycle(spark, hot, archive, profiles, AS_OF).collect()
    day = (F.col("year") == "2024") & (F.col("month") == "01") & (F.col("day") == "30")
    old = tables.read_archive(spark, archive).where(day).select(*SCORED_SCHEMA.fieldNames()).collect()
    late = spark.createDataFrame([old[0].asDict() | {"transaction_id": "late"}], SCORED_SCHEMA)
    tables.write_scored(late, hot)
    jobs.nightly_lifecycle(spark, hot, archive, profiles, AS_OF).collect()
    ids = [r["transaction_id"] for r in tables.read_archive(spark, archive).where(day).collect()]
    assert sorted(ids) == sorted([r["transaction_id"] for r in old] + ["late"])
    counts = spark.table(profiles).where("profile_date = '2024-01-30'").agg(F.sum("total_transactions")).first()
    assert counts[0] == len(old) + 1


def test_late_payment_joins_a_day_that_only_the_archive_holds(spark):
    hot, profiles, archive = _setup(spark)
    rows = lifecycle.with_archive_partitions(spark.createDataFrame(_hot_rows()[:3], SCORED_SCHEMA))
    tables.write_archive(rows, archive)
    late = spark.createDataFrame([("late", *_hot_rows()[0][1:])], SCORED_SCHEMA)
    tables.write_scored(late, hot)  # the only row of its day in the hot table
    for _ in range(2):
        balance = {r["event_date"]: r for r in jobs.nightly_balance(spark, hot, archive, profiles, AS_OF).collect()}
        day = balance[dt.date(2024, 1, 30)]
        assert (day["archive_rows"], day["hot_rows_left"]) == (4, 0)
    ids = [r["transaction_id"] for r in tables.read_archive(spark, archive).collect()]
    assert sorted(ids) == ["a", "b", "c", "d", "late"]


def test_repair_empties_a_day_whose_rows_all_lose(spark):
    hot, _, _ = _setup(spark)
    first, second, *_ = _hot_rows()
    lost = (second[0], first[1] + dt.timedelta(days=300), *second[2:10], 10, "low", "[]")
    tables.append_rows(spark.createDataFrame([lost], SCORED_SCHEMA), hot, "run-again")
    rows = jobs.repair_scored_table(spark, hot).collect()
    assert sorted((r["transaction_id"], r["risk_score"]) for r in rows) == [("a", 0), ("b", 75), ("c", 70), ("d", 0), ("e", 0)]


def test_rebuilt_alerts_leave_no_stale_day(spark):
    hot, _, _ = _setup(spark)
    alerts = hot.replace(tables.SCORED_TABLE, tables.ALERTS_TABLE)
    rows = spark.createDataFrame(_hot_rows(), SCORED_SCHEMA)
    tables.write_alerts(rows, alerts)
    tables.write_alerts(rows.where("transaction_id = 'b'"), alerts)
    assert [r["transaction_id"] for r in spark.table(alerts).collect()] == ["b"]


def test_snapshot_report(spark):
    report = monitoring.snapshot_report(spark.createDataFrame(_hot_rows(), SCORED_SCHEMA)).collect()
    found = {(r["section"], r["rank"]): (r["label"], r["value"]) for r in report}
    assert found == {
        ("kpi", 1): ("transactions", 5.0), ("kpi", 2): ("high_risk", 1.0), ("kpi", 3): ("high_risk_pct", 20.0),
        ("kpi", 4): ("avg_risk_score", 29.0), ("band", 1): ("high", 2.0), ("band", 2): ("low", 3.0),
        ("country", 1): ("JP", 72.5), ("country", 2): ("SG", 0.0), ("country", 3): ("VN", 0.0), ("high_risk", 1): ("b", None),
    }
    payment = next(r for r in report if r["section"] == "high_risk")
    assert (payment["user_id"], payment["amount"], payment["risk_score"]) == ("u1", 500.0, 75)


def test_archive_without_candidates_leaves_the_archive_alone(spark):
    hot, _, archive = _setup(spark)
    scored = tables.read_scored(spark, hot)
    assert jobs.archive_transactions(spark, scored, archive, AS_OF) == 4
    before = sorted(tuple(r) for r in tables.read_archive(spark, archive).collect())
    assert jobs.archive_transactions(spark, scored, archive, "2024-01-15T02:00:00Z") == 0
    assert sorted(tuple(r) for r in tables.read_archive(spark, archive).collect()) == before


def test_upsert_with_empty_rollup_writes_nothing(spark):
    _, profiles, _ = _setup(spark)
    before = sorted(tuple(r) for r in spark.table(profiles).collect())
    empty = spark.createDataFrame([], spark.table(profiles).select(*PROFILE_COLUMNS).schema)
    assert jobs.upsert_profiles(spark, empty, profiles) == 0
    assert sorted(tuple(r) for r in spark.table(profiles).collect()) == before


def test_monitoring_numbers(spark):
    rows = spark.createDataFrame(_hot_rows(), SCORED_SCHEMA)
    kpis = monitoring.risk_kpis(rows).collect()[0]
    assert (kpis["transactions"], kpis["high_risk"], kpis["high_risk_pct"], kpis["avg_risk_score"]) == (5, 1, 20.0, 29.0)
    bands = {r["risk_band"]: r["rows"] for r in monitoring.band_distribution(rows).collect()}
    assert bands == {"low": 3, "high": 2}
    countries = {r["country"]: r["avg_risk_score"] for r in monitoring.country_risk(rows).collect()}
    assert countries == {"JP": 72.5, "SG": 0.0, "VN": 0.0}
    empty = monitoring.risk_kpis(rows.limit(0)).collect()[0]
    assert (empty["transactions"], empty["high_risk"], empty["high_risk_pct"], empty["avg_risk_score"]) == (0, 0, 0.0, None)


def test_latest_rows_cap_cuts_by_time_then_id(spark):
    rows = spark.createDataFrame(_hot_rows(), SCORED_SCHEMA)
    recent = monitoring.recent_transactions(rows, "2024-02-01T06:00:00Z", hours=24 * 10)
    got = [r["transaction_id"] for r in monitoring.latest_transactions(recent, cap=2).collect()]
    assert sorted(got) == ["d", "e"]
    assert monitoring.latest_transactions(recent, cap=100).count() == 5
    verified = lifecycle.verify_archive(rows, rows.limit(0).select("*", F.lit("2024").alias("year"),
                                                                   F.lit("01").alias("month"), F.lit("30").alias("day")),
                                        dt.date(2024, 2, 1)).collect()
    assert {r["event_date"]: r["complete"] for r in verified} == {dt.date(2024, 1, 30): False, dt.date(2024, 1, 31): False}
