"""Physical-plan properties the jobs rely on for large inputs."""

from __future__ import annotations

import uuid

from riskline.operators import ingest, monitoring
from riskline.plans import jobs
from riskline.plans.catalog import SCORED_TRANSACTIONS, load
from riskline.session import work_folder
from riskline.sources import tables


def _executed(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_batch_scoring_runs_without_python(spark, small_dir):
    plan = _executed(jobs.batch_scored(spark, small_dir))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "FlatMapGroupsInPandas" not in plan


def test_each_body_is_parsed_once(spark, small_dir):
    records = load(spark, small_dir, "payment_messages")
    assert _optimized(ingest.typed_valid_payments(records)).count("from_json") == 1
    assert _optimized(ingest.rejected_messages(records)).count("from_json") == 1


def test_dedup_keeps_one_row_per_id_before_the_shuffle(spark, small_dir):
    records = load(spark, small_dir, "payment_messages")
    plan = _executed(ingest.payments_from_records(records))
    lines = plan.splitlines()
    partial = [i for i, line in enumerate(lines) if "WindowGroupLimit" in line and "Partial" in line]
    exchange = [i for i, line in enumerate(lines) if "Exchange hashpartitioning(transaction_id" in line]
    assert partial and exchange and min(partial) > min(exchange)  # printed below the exchange, so it runs first


def test_recent_rows_prune_hot_table_days(spark, small_dir):
    db = f"plans_{uuid.uuid4().hex[:8]}"
    hot, _, _ = tables.create_risk_tables(spark, db, work_folder(spark, "plans-test"))
    tables.write_scored(load(spark, small_dir, SCORED_TRANSACTIONS), hot)
    recent = monitoring.recent_transactions(tables.read_scored(spark, hot), "2026-12-17T22:00:00Z")
    plan = _executed(recent)
    assert "PartitionFilters: [isnotnull(event_date" in plan and "event_date#" in plan
    assert "PushedFilters: [IsNotNull(event_time), GreaterThanOrEqual(event_time" in plan


def test_records_are_not_shuffled_to_meet_their_watermark(spark, small_dir):
    for job in (jobs.late_payments, jobs.ingest_quality_daily):
        plan = _executed(job(spark, small_dir))
        assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan and "ShuffledHashJoin" not in plan


def test_staged_payments_are_written_compactly(spark, small_dir):
    staged = jobs.dedup_payments(spark, small_dir).inputFiles()
    assert staged and all(name.endswith(".zstd.parquet") for name in staged)
