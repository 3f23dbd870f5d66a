"""Batch jobs and reports over the risk tables.

Each function takes a session and the folder holding the input tables and
returns a DataFrame.  Jobs whose purpose is a write (rescoring, ingest,
alerts, replay, mirror) write to the tables or folders the caller names, or
to a fresh location under the shared checkpoint folder, and return what they
wrote as read back from storage.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskline.functions.rules import DEFAULT_RULES
from riskline.functions.timeutil import as_utc, utc_date
from riskline.operators import arrival, features, ingest, lifecycle, monitoring, scoring
from riskline.plans.catalog import (
    ARCHIVED_TRANSACTIONS,
    PAYMENT_MESSAGES,
    SCORED_TRANSACTIONS,
    USER_DAILY_PROFILES,
    load,
    scratch_database,
    table_path,
)
from riskline.schemas import ARCHIVE_PARTITIONS, PROFILE_COLUMNS, SCORED_COLUMNS
from riskline.session import checkpoint_root, small_task_session, work_folder
from riskline.sources import tables, topic


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topic records, spread over all cores when the table has fewer splits than that.

    Parsing JSON bodies is the heaviest step per record; a table written as a
    few large row groups would otherwise be parsed by a few tasks.  Large
    multi-file tables already have more splits than cores and are read as is.
    """
    records = load(spark, tables_dir, PAYMENT_MESSAGES)
    cores = spark.sparkContext.defaultParallelism
    if records.rdd.getNumPartitions() < cores:
        records = records.repartition(cores)
    return records


# Staged payment tables already written in this process, by input table and its files.
_STAGED: dict[tuple[str, str], str] = {}


def _input_signature(spark: SparkSession, path: str) -> str:
    """Names, sizes and modification times of a table's files, via the Hadoop file system."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hadoop_path):
        return ""
    files = fs.listFiles(hadoop_path, True)
    parts = []
    while files.hasNext():
        status = files.next()
        parts.append(f"{status.getPath().getName()}:{status.getLen()}:{status.getModificationTime()}")
    return "|".join(sorted(parts))


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path)


def _staged(spark: SparkSession, tables_dir: str, kind: str, build) -> DataFrame:
    """Write ``build()`` once per input table state as Parquet in the shared folder and read it back."""
    source = table_path(tables_dir, PAYMENT_MESSAGES)
    key = (f"{kind}:{source}", _input_signature(spark, source))
    path = _STAGED.get(key)
    if path is None or not _exists(spark, path):
        path = work_folder(spark, f"{kind}-stage")
        build().write.parquet(path)
        _STAGED[key] = path
    return spark.read.parquet(path)


def stage_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every topic record's position, broker time and typed payment fields, parsed once.

    Reports that need a record's fate read the parsed records more than once
    (the per-micro-batch watermarks, then the records themselves); staging
    parses each JSON body a single time and lets every branch read only the
    columns it needs.
    """
    return _staged(spark, tables_dir, "records",
                   lambda: ingest.normalize_payments(ingest.parse_payments(_records(spark, tables_dir))))


def stage_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The deduplicated typed payments, written once as a Parquet table in the shared folder.

    Every feature computation reads its payments two to four times (the rows
    themselves and their per-user aggregates); staging them lets every branch
    read only the columns it needs and cuts the lineage, so a lost executor
    never forces a re-parse.  Both staged tables are reused while the topic
    table's files are unchanged.
    """
    return _staged(spark, tables_dir, "payments", lambda: ingest.dedup_payments(
        ingest.valid_payments(stage_records(small_task_session(spark), tables_dir))))


def _payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stage_payments(spark, tables_dir)


def _scored(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, SCORED_TRANSACTIONS)


# ---------------------------------------------------------------------------
# Ingest


def parse_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every topic record's position, broker time and ten payment fields as text."""
    return ingest.parse_payments(_records(spark, tables_dir))


def normalize_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every parsed record with typed event time, amount and international flag."""
    return ingest.normalize_payments(parse_payments(spark, tables_dir))


def valid_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed records that carry an id, a user and a usable event time."""
    return ingest.valid_payments(normalize_payments(spark, tables_dir))


def dedup_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per payment id: the first arrival over the whole topic."""
    return _payments(spark, tables_dir)


def duplicate_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payment ids delivered more than once, and whether the copies agree."""
    return ingest.duplicate_deliveries(_records(spark, tables_dir))


def quarantine_rejected_messages(spark: SparkSession, tables_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Write every record that cannot become a payment, with its reason, to the quarantine table."""
    path = quarantine_path or work_folder(spark, "quarantine")
    rejected = ingest.rejected_messages(_records(spark, tables_dir))
    (
        rejected.withColumn("received_date", utc_date(F.col("timestamp")))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("received_date")
        .parquet(path)
    )
    return spark.read.parquet(path).select("partition", "offset", "timestamp", "value", "reason")


def ingest_payments(spark: SparkSession, tables_dir: str, payments_path: str | None = None,
                    quarantine_path: str | None = None) -> DataFrame:
    """The ingest job: typed first-arrival payments by event date, rejects to quarantine.

    Both writes replace only the dates they cover, so a re-run over the same
    records leaves the same tables.
    """
    records = _records(spark, tables_dir)
    out = payments_path or work_folder(spark, "payments")
    (
        ingest.payments_from_records(records)
        .withColumn("event_date", utc_date(F.col("event_time")))
        .hint("rebalance", "event_date")
        .sortWithinPartitions("event_date", "user_id")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("event_date")
        .parquet(out)
    )
    quarantine_rejected_messages(spark, tables_dir, quarantine_path or work_folder(spark, "quarantine"))
    return spark.read.parquet(out).select(*ingest.DEDUP_COLUMNS)


def late_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid records the stream drops for arriving behind its watermark."""
    return arrival.late_payments(ingest.valid_payments(stage_records(spark, tables_dir)))


def ingest_quality_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily counts of records by fate: rejected, late, repeated, admitted."""
    return arrival.ingest_quality_daily(stage_records(spark, tables_dir))


def approx_lateness_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily quantiles of broker time minus event time, to choose the watermark delay."""
    return arrival.lateness_quantiles(ingest.valid_payments(stage_records(spark, tables_dir)))


def replay_scored_to_topic(spark: SparkSession, tables_dir: str, target_path: str | None = None) -> DataFrame:
    """Encode stored payments in the wire format and write them out for replay."""
    path = target_path or work_folder(spark, "replay")
    messages = topic.encode_payments(_scored(spark, tables_dir))
    messages.write.mode("overwrite").parquet(path)
    topic.publish_messages(spark.read.parquet(path), format="text", path=path + "_text")
    return spark.read.parquet(path)


# ---------------------------------------------------------------------------
# Features and scoring in micro-batch scope


def _batch_featured(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.with_batch_features(features.with_micro_batch(_payments(spark, tables_dir)))


def payment_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Country, device and derived international flags of each payment."""
    return features.payment_flags(_payments(spark, tables_dir))


def user_batch_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user and micro-batch: mean amount, payment count, failure count."""
    return features.user_batch_stats(features.with_micro_batch(_payments(spark, tables_dir)))


def batch_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The seven scoring inputs of every payment, in micro-batch scope."""
    return features.feature_projection(_batch_featured(spark, tables_dir))


def risk_score_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score, band and reasons of every feature row."""
    return scoring.score_features(batch_features(spark, tables_dir)).select(
        "transaction_id", "risk_score", "risk_band", "risk_reasons"
    )


def batch_scored(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every payment scored with micro-batch features (not written)."""
    return scoring.score_with_features(_batch_featured(spark, tables_dir))


def batch_rescoring(spark: SparkSession, tables_dir: str, database: str | None = None) -> DataFrame:
    """Re-score the whole topic and write the scored and alerts tables.

    Alerts are taken from the scored table once it is written.  Both writes replace only
    the days the topic covers, so running twice leaves the same tables.
    """
    db = database or scratch_database(spark, "rescoring")[0]
    days = tables.write_scored(batch_scored(spark, tables_dir), f"{db}.{tables.SCORED_TABLE}")
    written = tables.read_scored(spark, f"{db}.{tables.SCORED_TABLE}").where(F.col("event_date").isin(sorted(days)))
    tables.write_alerts(scoring.fraud_alerts(written), f"{db}.{tables.ALERTS_TABLE}", days)
    return spark.table(f"{db}.{tables.SCORED_TABLE}").select(*SCORED_COLUMNS)


def rule_hit_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many re-scored payments each rule fired on."""
    featured = _batch_featured(small_task_session(spark), tables_dir)
    return scoring.rule_hit_counts(featured, DEFAULT_RULES)


def scored_band_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Re-scored payments and alerts per band."""
    return scoring.band_counts(batch_scored(spark, tables_dir))


# ---------------------------------------------------------------------------
# Event-time features and scoring


def rolling_velocity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per payment, the user's payment and failure counts over the five minutes up to it."""
    rolled = features.with_rolling_features(_payments(spark, tables_dir))
    return rolled.select("transaction_id", "user_id", "event_time", "tx_count_5m", "failed_count_5m")


def rolling_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per payment, the user's mean amount over the thirty minutes up to it."""
    rolled = features.with_rolling_features(_payments(spark, tables_dir))
    return rolled.select("transaction_id", "user_id", "event_time", "avg_amount_30m")


def first_seen_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each payment is the user's first with its country and with its device."""
    flagged = features.with_first_seen_flags(_payments(spark, tables_dir))
    return flagged.select("transaction_id", "user_id", "is_new_country", "is_new_device")


def failure_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per payment, the user's current run of consecutive failed payments."""
    return features.with_failure_streaks(_payments(spark, tables_dir)).select(
        "transaction_id", "user_id", "failure_streak"
    )


def event_time_scored(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every payment scored with event-time features."""
    payments = _payments(small_task_session(spark), tables_dir)
    return scoring.score_with_features(features.with_event_time_features(payments))


def event_time_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every payment scored with rolling windows and first-seen flags."""
    return event_time_scored(spark, tables_dir)


def event_time_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments that reach the alert threshold under event-time features."""
    return scoring.fraud_alerts(event_time_scored(spark, tables_dir))


def scope_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each payment's micro-batch score beside its event-time score.

    Both scorings start from the same staged payment table.
    """
    payments = _payments(spark, tables_dir)
    batch = scoring.score_with_features(features.with_batch_features(features.with_micro_batch(payments)))
    event = scoring.score_with_features(features.with_event_time_features(payments))
    return scoring.scope_comparison(batch, event)


# ---------------------------------------------------------------------------
# Monitoring


def recent_transactions(spark: SparkSession, tables_dir: str, as_of: dt.datetime | str | None = None,
                        hours: float = monitoring.LOOKBACK_HOURS) -> DataFrame:
    """Scored rows of the look-back window."""
    return monitoring.recent_transactions(_scored(spark, tables_dir), as_of or _now(), hours)


def latest_transactions(spark: SparkSession, tables_dir: str, as_of: dt.datetime | str | None = None,
                        hours: float = monitoring.LOOKBACK_HOURS, cap: int | None = monitoring.ROW_CAP) -> DataFrame:
    """The newest rows of the look-back window, up to the cap."""
    return monitoring.latest_transactions(recent_transactions(spark, tables_dir, as_of, hours), cap)


def risk_kpis(spark: SparkSession, tables_dir: str, as_of: dt.datetime | str | None = None) -> DataFrame:
    """Transactions, high-risk count, high-risk rate and mean score of the capped view."""
    return monitoring.risk_kpis(latest_transactions(spark, tables_dir, as_of))


def risk_kpis_uncapped(spark: SparkSession, tables_dir: str, as_of: dt.datetime | str | None = None) -> DataFrame:
    """The same numbers over every row of the look-back window."""
    return monitoring.risk_kpis(recent_transactions(spark, tables_dir, as_of))


def band_distribution(spark: SparkSession, tables_dir: str, as_of: dt.datetime | str | None = None) -> DataFrame:
    """Rows per risk band in the capped view."""
    return monitoring.band_distribution(latest_transactions(spark, tables_dir, as_of))


def country_risk(spark: SparkSession, tables_dir: str, as_of: dt.datetime | str | None = None) -> DataFrame:
    """Mean score per country in the capped view."""
    return monitoring.country_risk(latest_transactions(spark, tables_dir, as_of))


def top_risk_countries(spark: SparkSession, tables_dir: str, as_of: dt.datetime | str | None = None) -> DataFrame:
    """The ten countries with the highest mean score in the capped view."""
    return monitoring.top_risk_countries(latest_transactions(spark, tables_dir, as_of))


def recent_high_risk(spark: SparkSession, tables_dir: str, as_of: dt.datetime | str | None = None) -> DataFrame:
    """The hundred newest high-risk payments of the capped view."""
    return monitoring.recent_high_risk(latest_transactions(spark, tables_dir, as_of))


def monitoring_report(spark: SparkSession, tables_dir: str, as_of: dt.datetime | str | None = None) -> DataFrame:
    """The whole monitoring snapshot of the hot table as one long table."""
    return live_report(_scored(spark, tables_dir), as_of)


def live_report(scored: DataFrame, as_of: dt.datetime | str | None = None) -> DataFrame:
    """KPIs, bands, top countries and the newest high-risk payments of a scored table.

    All come from one checkpointed snapshot of the newest rows of the look-back window.
    """
    checkpoint_root(scored.sparkSession)  # the snapshot is checkpointed to the shared folder
    recent = monitoring.recent_transactions(scored, as_of or _now())
    return monitoring.snapshot_report(monitoring.latest_transactions(recent).checkpoint(eager=True))


# ---------------------------------------------------------------------------
# The hot scored table


def daily_risk_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day of the hot table: payments, alerts, distinct users and mean score."""
    return monitoring.daily_risk_summary(_scored(spark, tables_dir))


def merchant_risk_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per merchant and day of the hot table: payments, alerts, mean score, failed and international shares."""
    return monitoring.merchant_risk_daily(_scored(spark, tables_dir))


def merchant_attack_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merchant-hours of the hot table with alerts far above the merchant's usual hourly level."""
    return monitoring.merchant_attack_windows(_scored(spark, tables_dir))


def shared_devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Devices in the hot table used by two or more users, with their payments and alerts."""
    return monitoring.shared_devices(_scored(spark, tables_dir))


def alerts_from_scored(spark: SparkSession, tables_dir: str, database: str | None = None) -> DataFrame:
    """Rebuild the alerts table (partitioned by event date) from the hot table."""
    db = database or scratch_database(spark, "alerts")[0]
    alerts_table = f"{db}.{tables.ALERTS_TABLE}"
    tables.write_alerts(scoring.fraud_alerts(_scored(spark, tables_dir)), alerts_table)
    return spark.table(alerts_table).select(*SCORED_COLUMNS)


def scored_consistency_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored rows whose score, band and reasons disagree with the rules."""
    return scoring.consistency_violations(_scored(spark, tables_dir))


def current_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The profile table cleaned to the newest row per user and day."""
    return lifecycle.current_profiles(load(spark, tables_dir, USER_DAILY_PROFILES))


def user_risk_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user and day of the profile table: alerts against the user's trailing 7-day mean."""
    return lifecycle.user_risk_trend(load(spark, tables_dir, USER_DAILY_PROFILES))


def repair_scored_table(spark: SparkSession, table: str) -> DataFrame:
    """Rewrite the days of a hot table that hold repeated ids, one row per id.

    Only days holding a repeated id are read back and rewritten; the rest of the table is
    untouched.  A day whose rows all lose to copies on other days ends up empty.
    """
    old = tables.day_parts(spark, table)
    hot = tables.read_scored(spark, table)
    days = [r["event_date"] for r in lifecycle.days_with_repeated_ids(hot).collect()]  # one row per day
    affected = hot.where(F.col("event_date").isin(days))
    tables.replace_days(lifecycle.dedup_scored(affected), table, old=old, emptied=days)
    return spark.table(table).select(*SCORED_COLUMNS)


def add_missing_payments(spark: SparkSession, scored: DataFrame, database: str) -> DataFrame:
    """Add the scored payments that the hot table lacks, and their alerts; returns those added.

    Meant for payments that a stream dropped as late.  Rows in the table stay as they are, so a
    second run adds nothing.
    """
    checkpoint_root(spark)  # checkpoint() below writes to the shared folder
    hot, alerts = f"{database}.{tables.SCORED_TABLE}", f"{database}.{tables.ALERTS_TABLE}"
    missing = scored.join(spark.table(hot).select("transaction_id"), "transaction_id", "left_anti").select(*SCORED_COLUMNS).checkpoint(eager=True)
    writer = f"late-{uuid.uuid4().hex[:12]}"
    # Alerts first: the hot table tells what is still missing if a run stops in between.
    known = spark.table(alerts).select("transaction_id")
    new_alerts = scoring.fraud_alerts(missing).join(known, "transaction_id", "left_anti").checkpoint(eager=True)
    tables.append_rows(new_alerts, alerts, writer, tables.ALERTS_CLUSTER)
    tables.append_rows(missing, hot, writer)
    return missing


# ---------------------------------------------------------------------------
# Lifecycle


def archive_candidates(spark: SparkSession, tables_dir: str, as_of: dt.datetime | str | None = None) -> DataFrame:
    """Hot-table rows old enough to archive."""
    return lifecycle.archive_candidates(_scored(spark, tables_dir), as_of or _now())


def archive_manifest(spark: SparkSession, tables_dir: str, as_of: dt.datetime | str | None = None) -> DataFrame:
    """Rows the archive run writes per day."""
    rows = lifecycle.with_archive_partitions(archive_candidates(spark, tables_dir, as_of))
    return lifecycle.archive_manifest(rows)


def daily_profiles_rollup(spark: SparkSession, tables_dir: str, as_of: dt.datetime | str | None = None) -> DataFrame:
    """One profile per user and day of the archive candidates."""
    as_of = as_of or _now()
    return lifecycle.daily_profiles(archive_candidates(spark, tables_dir, as_of), as_of)


def affected_dates(spark: SparkSession, tables_dir: str, as_of: dt.datetime | str | None = None) -> DataFrame:
    """The profile dates the nightly upsert replaces."""
    return lifecycle.affected_dates(daily_profiles_rollup(spark, tables_dir, as_of))


def rebuild_profiles_from_archive(spark: SparkSession, tables_dir: str, as_of: dt.datetime | str | None = None) -> DataFrame:
    """Daily user profiles for every archived day, from the data lake."""
    archive = load(spark, tables_dir, ARCHIVED_TRANSACTIONS)
    return lifecycle.daily_profiles(archive, as_of or _now())


def verify_archive(spark: SparkSession, tables_dir: str, as_of: dt.datetime | str | None = None) -> DataFrame:
    """Per hot day before the archive cutoff: whether the archive holds all of it."""
    cutoff = lifecycle.archive_cutoff(as_of or _now())
    return lifecycle.verify_archive(_scored(spark, tables_dir), load(spark, tables_dir, ARCHIVED_TRANSACTIONS), cutoff)


def mirror_archive(spark: SparkSession, tables_dir: str, as_of: dt.datetime | str | None = None,
                   archive_path: str | None = None, mirror_path: str | None = None) -> DataFrame:
    """Archive this run's days, then write the same day directories to a mirror location."""
    rows = lifecycle.with_archive_partitions(archive_candidates(spark, tables_dir, as_of)).persist()
    try:
        tables.write_archive(rows, archive_path or work_folder(spark, "archive"))
        mirror = mirror_path or work_folder(spark, "mirror")
        tables.write_archive(rows, mirror)
    finally:
        rows.unpersist()
    return tables.read_archive(spark, mirror)


def archive_transactions(spark: SparkSession, scored: DataFrame, archive_path: str,
                         as_of: dt.datetime | str | None = None) -> int:
    """Archive hot rows older than the cutoff into ``archive_path``; returns rows archived.

    Each day with candidates is replaced whole; other archived days are kept.
    With no candidates the archive is left untouched.
    """
    rows = lifecycle.with_archive_partitions(lifecycle.archive_candidates(scored, as_of or _now()))
    rows = rows.persist()
    try:
        manifest = lifecycle.archive_manifest(rows).collect()
        total = sum(r["rows"] for r in manifest)
        if total:
            tables.write_archive(rows, archive_path)
    finally:
        rows.unpersist()
    return total


def upsert_profiles(spark: SparkSession, new_profiles: DataFrame, profiles_table: str) -> int:
    """Replace whole profile dates with ``new_profiles``; nothing is written when it is empty.

    Returns the number of rows written.
    """
    checkpoint_root(spark)  # checkpoint() below writes to the shared folder
    staged = new_profiles.select(*PROFILE_COLUMNS).checkpoint(eager=True)
    written = staged.count()
    if written:
        tables.write_profiles(staged, profiles_table)
    return written


def expire_partitions(spark: SparkSession, hot_table: str, archive: DataFrame, as_of: dt.datetime | str | None = None,
                      retention_days: int = lifecycle.RETENTION_DAYS) -> DataFrame:
    """Drop hot days past retention that the archive holds in full; returns them with row counts.

    Verification reads only days before the cutoff.  The list of days is
    checkpointed before the drop so the returned rows describe what was
    removed, not the table after removal.
    """
    checkpoint_root(spark)  # checkpoint() below writes to the shared folder
    as_of = as_of or _now()
    old = tables.day_parts(spark, hot_table)  # what a stream adds from now on is not verified and stays
    hot = tables.read_scored(spark, hot_table)
    verified = lifecycle.verify_archive(hot, archive, lifecycle.archive_cutoff(as_of))
    due = lifecycle.expirable_days(verified, as_of, retention_days).checkpoint(eager=True)
    days = [r["event_date"] for r in due.select("event_date").collect()]
    tables.drop_days(spark, hot_table, days, old)
    return due


def _archived_days_filter(days: list[dt.date]):
    """A partition filter on the archive's directory columns for the given days."""
    cond = F.lit(False)
    for d in days:
        cond = cond | (
            (F.col("year") == f"{d.year:04d}") & (F.col("month") == f"{d.month:02d}") & (F.col("day") == f"{d.day:02d}")
        )
    return cond


def _with_archived_rows(spark: SparkSession, rows: DataFrame, archive_path: str) -> DataFrame:
    """The rows to archive, with the archived payments that their days in the hot table lack.

    Writing replaces whole archive days, and the hot table may hold only a late payment of a day.
    """
    key = [*ARCHIVE_PARTITIONS, "transaction_id"]
    days = rows.select(F.make_date(*(F.col(c).cast("int") for c in ARCHIVE_PARTITIONS)).alias("day")).distinct()
    days = sorted(r["day"] for r in days.collect())  # one row per day
    held = tables.read_archive(spark, archive_path).where(_archived_days_filter(days))
    held = held.join(rows.select(*key), key, "left_anti").select(*rows.columns)
    return rows.unionByName(held.checkpoint(eager=True))  # the write replaces the files read here


def nightly_lifecycle(spark: SparkSession, hot_table: str, archive_path: str, profiles_table: str,
                      as_of: dt.datetime | str | None = None, retention_days: int = lifecycle.RETENTION_DAYS) -> DataFrame:
    """The nightly run: archive, upsert profiles, verify, expire.

    Returns one row per day archived this run with its row count, the
    profiles written for it and whether it left the hot table.  Profiles,
    verification and expiry are skipped when nothing was archived, and a
    second run with the same ``as_of`` changes no table.

    The hot table is read for the candidate days only (partition pruning),
    once for the per-day manifest and once for the archive write; profiles
    are rolled up from the archive days just written, so they describe
    exactly what the archive holds.
    """
    checkpoint_root(spark)  # checkpoint() below writes to the shared folder
    as_of = as_utc(as_of or _now())
    hot = tables.read_scored(spark, hot_table)
    rows = _with_archived_rows(spark, lifecycle.with_archive_partitions(lifecycle.archive_candidates(hot, as_of)), archive_path)
    manifest = lifecycle.archive_manifest(rows).select(
        F.make_date(F.col("year").cast("int"), F.col("month").cast("int"), F.col("day").cast("int")).alias("event_date"),
        F.col("rows").alias("rows_archived"),
    ).checkpoint(eager=True)
    days = [r["event_date"] for r in manifest.select("event_date").collect()]
    if not days:
        return manifest.select(
            "event_date", "rows_archived", F.lit(0).cast("long").alias("profiles_written"), F.lit(False).alias("expired")
        )
    tables.write_archive(rows, archive_path)
    written = tables.read_archive(spark, archive_path).filter(_archived_days_filter(days))
    upsert_profiles(spark, lifecycle.daily_profiles(written.select(*SCORED_COLUMNS), as_of), profiles_table)
    per_day_profiles = (
        spark.table(profiles_table)
        .filter(F.col("profile_date").isin(days))
        .groupBy(F.col("profile_date").alias("event_date"))
        .agg(F.count(F.lit(1)).alias("profiles_written"))
    )
    expired = expire_partitions(spark, hot_table, tables.read_archive(spark, archive_path), as_of, retention_days)
    return (
        manifest.join(per_day_profiles, "event_date", "left")
        .join(expired.select("event_date", F.lit(True).alias("expired")), "event_date", "left")
        .select(
            "event_date",
            "rows_archived",
            F.coalesce(F.col("profiles_written"), F.lit(0)).cast("long").alias("profiles_written"),
            F.coalesce(F.col("expired"), F.lit(False)).alias("expired"),
        )
    )


def nightly_balance(spark: SparkSession, hot_table: str, archive_path: str, profiles_table: str,
                    as_of: dt.datetime | str | None = None) -> DataFrame:
    """The nightly run, with a row for each day that the hot table held before it or the archive holds after it.

    ``stored_rows`` and ``streamed_rows`` are the hot rows before the run that batch runs and streams
    wrote; ``archive_rows`` and ``hot_rows_left`` are those after it.
    """
    checkpoint_root(spark)  # checkpoint() below writes to the shared folder
    stored = F.startswith(F.col(tables.WRITER), F.lit(tables.BATCH_RUN))
    before = spark.table(hot_table).groupBy("event_date").agg(
        F.count_if(stored).alias("stored_rows"), F.count_if(~stored).alias("streamed_rows")).checkpoint(eager=True)
    run = nightly_lifecycle(spark, hot_table, archive_path, profiles_table, as_of).checkpoint(eager=True)
    left = spark.table(hot_table).groupBy("event_date").agg(F.count("*").alias("hot_rows_left"))
    day = F.make_date(*(F.col(c).cast("int") for c in ARCHIVE_PARTITIONS)).alias("event_date")
    archived = tables.read_archive(spark, archive_path).groupBy(day).agg(F.count("*").alias("archive_rows"))
    days = before.join(archived, "event_date", "full").join(left, "event_date", "left").join(run, "event_date", "left")
    counts = ("stored_rows", "streamed_rows", "archive_rows", "profiles_written", "hot_rows_left")
    return days.select("event_date", *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts),
                       F.coalesce("expired", F.lit(False)).alias("expired"))


def create_risk_tables(spark: SparkSession, tables_dir: str, database: str | None = None,
                       root: str | None = None) -> DataFrame:
    """Declare the scored, alerts and profile tables and load the hot table into them.

    Lists each declared table with its partition column, sort keys and row
    count after the first load of ``scored_transactions`` and its alerts.
    """
    db = database or scratch_database(spark, "tables")[0]
    if database:
        tables.create_risk_tables(spark, db, root)
    scored = _scored(spark, tables_dir)
    tables.write_scored(scored, f"{db}.{tables.SCORED_TABLE}")
    tables.write_alerts(scoring.fraud_alerts(scored), f"{db}.{tables.ALERTS_TABLE}")
    layout = (
        (tables.SCORED_TABLE, "event_date", tables.SCORED_CLUSTER),
        (tables.ALERTS_TABLE, "event_date", tables.ALERTS_CLUSTER),
        (tables.PROFILES_TABLE, "profile_date", tables.PROFILES_CLUSTER),
    )
    listed = None
    for name, partition_col, cluster in layout:
        row = spark.table(f"{db}.{name}").agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(f"{db}.{name}").alias("table"),
            F.lit(partition_col).alias("partitioned_by"),
            F.lit(",".join(cluster)).alias("clustered_by"),
            "rows",
        )
        listed = row if listed is None else listed.unionByName(row)
    return listed
