"""Data lifecycle: what to archive, daily profiles, archive checks and table repair.

All selections by date filter on the partition column when the input has
one (``event_date`` for the hot table, ``year``/``month``/``day`` for the
archive) so whole days are pruned at planning time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskline.functions.rules import ALERT_THRESHOLD
from riskline.functions.timeutil import cutoff_date, ts_literal, utc_date
from riskline.schemas import ARCHIVE_PARTITIONS, PROFILE_COLUMNS, SCORED_COLUMNS
from riskline.sources.tables import archive_day

ARCHIVE_AFTER_DAYS = 29
RETENTION_DAYS = 30


def archive_cutoff(as_of: dt.datetime | str, days: int = ARCHIVE_AFTER_DAYS) -> dt.date:
    """Rows whose UTC date is strictly before this date are archived."""
    return cutoff_date(as_of, days)


def _before_date(df: DataFrame, date: dt.date) -> DataFrame:
    cond = utc_date(F.col("event_time")) < F.lit(date)
    if "event_date" in df.columns:
        cond = (F.col("event_date") < F.lit(date)) & cond
    return df.filter(cond)


def archive_candidates(scored: DataFrame, as_of: dt.datetime | str, days: int = ARCHIVE_AFTER_DAYS) -> DataFrame:
    """Hot-table rows whose UTC date is strictly before the archive cutoff; copies kept."""
    return _before_date(scored, archive_cutoff(as_of, days)).select(*SCORED_COLUMNS)


def with_archive_partitions(rows: DataFrame) -> DataFrame:
    """Scored rows with zero-padded ``year``, ``month`` and ``day`` of their UTC date."""
    day = utc_date(F.col("event_time"))
    return rows.select(
        *SCORED_COLUMNS,
        F.date_format(day, "yyyy").alias("year"),
        F.date_format(day, "MM").alias("month"),
        F.date_format(day, "dd").alias("day"),
    )


def archive_manifest(archive_rows: DataFrame) -> DataFrame:
    """Rows per archived day directory."""
    return archive_rows.groupBy(*ARCHIVE_PARTITIONS).agg(F.count(F.lit(1)).alias("rows"))


def countries_used(country) -> F.Column:
    """Distinct non-null countries, sorted by code point and comma-joined; null if none."""
    seen = F.collect_set(country)
    return F.when(F.size(seen) > 0, F.array_join(F.array_sort(seen), ","))


def daily_profiles(rows: DataFrame, as_of: dt.datetime | str, threshold: int = ALERT_THRESHOLD) -> DataFrame:
    """One profile per (UTC date, user): counts, amounts, top score, alerts and countries.

    ``created_at`` is ``as_of``, so re-running with the same ``as_of`` writes
    identical rows.  Every aggregate combines partially before the shuffle,
    so a user with a huge day costs no more than a small one.
    """
    return rows.groupBy(utc_date(F.col("event_time")).alias("profile_date"), "user_id").agg(
        F.count(F.lit(1)).alias("total_transactions"),
        F.sum("amount").alias("total_amount"),
        F.avg("amount").alias("avg_amount"),
        F.max("risk_score").alias("max_risk_score"),
        F.count_if(F.col("risk_score") >= threshold).alias("fraud_alert_count"),
        countries_used(F.col("country")).alias("countries_used"),
        ts_literal(as_of).alias("created_at"),
    )


def affected_dates(profiles: DataFrame) -> DataFrame:
    """The profile dates an upsert of ``profiles`` replaces."""
    return profiles.select("profile_date").distinct()


def upserted_profiles(existing: DataFrame, new_profiles: DataFrame) -> DataFrame:
    """The profile table after replacing whole dates with ``new_profiles``.

    Not a keyed merge: every existing row on a date the roll-up covers goes.
    The date set is small (one row per day) and joined anti, so the existing
    table is only scanned, never shuffled on its users.
    """
    dates = affected_dates(new_profiles)
    kept = existing.join(dates, "profile_date", "left_anti")
    return kept.select(*PROFILE_COLUMNS).unionByName(new_profiles.select(*PROFILE_COLUMNS))


def current_profiles(profiles: DataFrame) -> DataFrame:
    """One row per (date, user): the most recently written."""
    # Ties on the write time are broken on the counts so the choice is repeatable.
    newest = Window.partitionBy("profile_date", "user_id").orderBy(
        F.col("created_at").desc(), F.col("total_transactions").desc(), F.col("fraud_alert_count").desc(),
        F.col("max_risk_score").desc(),
    )
    return (
        profiles.withColumn("_rank", F.row_number().over(newest))
        .filter(F.col("_rank") == 1)
        .select(*PROFILE_COLUMNS)
    )


def user_risk_trend(profiles: DataFrame, days: int = 7) -> DataFrame:
    """Per user and profile date: alerts, top score, the mean alerts of the previous ``days`` days and the change.

    Built on the cleaned profile table (newest row per user and day).  The
    trailing mean covers profile dates in ``[d - days, d - 1]`` and is null
    when the user has none; a user's window holds one row per day, so even
    the heaviest user adds only as many rows as it has days.
    """
    prior = Window.partitionBy("user_id").orderBy(F.unix_date(F.col("profile_date"))).rangeBetween(-days, -1)
    trailing = F.avg("fraud_alert_count").over(prior)
    return current_profiles(profiles).select(
        "user_id",
        "profile_date",
        "fraud_alert_count",
        "max_risk_score",
        trailing.alias("trailing_avg_alerts"),
        (F.col("fraud_alert_count") - trailing).alias("alert_change"),
    )


def verify_archive(hot: DataFrame, archive: DataFrame, cutoff: dt.date) -> DataFrame:
    """Per hot-table day before ``cutoff``: rows in the hot table and the archive, and ids missing.

    A day is complete when no hot id is missing from the archived day and the
    archive holds at least as many rows.  Ids are compared on (day, id), a
    key with no hot spot.
    """
    hot_days = _before_date(hot, cutoff).select(utc_date(F.col("event_time")).alias("event_date"), "transaction_id")
    arch = archive_day(archive.filter(
        F.make_date(F.col("year").cast("int"), F.col("month").cast("int"), F.col("day").cast("int")) < F.lit(cutoff)
    )).select(F.col("archive_date").alias("event_date"), "transaction_id")
    hot_counts = hot_days.groupBy("event_date").agg(F.count(F.lit(1)).alias("hot_rows"))
    arch_counts = arch.groupBy("event_date").agg(F.count(F.lit(1)).alias("archived_rows"))
    missing = (
        hot_days.distinct()
        .join(arch.distinct(), ["event_date", "transaction_id"], "left_anti")
        .groupBy("event_date")
        .agg(F.count(F.lit(1)).alias("missing_ids"))
    )
    return (
        hot_counts.join(arch_counts, "event_date", "left")
        .join(missing, "event_date", "left")
        .select(
            "event_date",
            "hot_rows",
            F.coalesce(F.col("archived_rows"), F.lit(0)).alias("archived_rows"),
            F.coalesce(F.col("missing_ids"), F.lit(0)).alias("missing_ids"),
        )
        .withColumn("complete", (F.col("missing_ids") == 0) & (F.col("archived_rows") >= F.col("hot_rows")))
    )


def expirable_days(verified: DataFrame, as_of: dt.datetime | str, retention_days: int = RETENTION_DAYS) -> DataFrame:
    """Days past retention that the archive holds in full, with their row counts."""
    due = cutoff_date(as_of, retention_days)
    return verified.filter((F.col("event_date") < F.lit(due)) & F.col("complete")).select(
        "event_date", F.col("hot_rows").alias("rows_removed")
    )


def dedup_scored(scored: DataFrame) -> DataFrame:
    """One stored row per transaction id: the highest score wins, exact copies collapse."""
    best = Window.partitionBy("transaction_id").orderBy(F.col("risk_score").desc())
    return (
        scored.withColumn("_rank", F.row_number().over(best))
        .filter(F.col("_rank") == 1)
        .select(*SCORED_COLUMNS)
    )


def days_with_repeated_ids(scored: DataFrame) -> DataFrame:
    """UTC days holding a row of a transaction id stored more than once."""
    repeated = scored.groupBy("transaction_id").agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1)
    return (
        scored.join(repeated.select("transaction_id"), "transaction_id", "left_semi")
        .select(utc_date(F.col("event_time")).alias("event_date"))
        .distinct()
    )
