"""The monitoring view: recent scored rows and the numbers shown about them.

``recent_transactions`` filters on event time and, when the table has it, on
the ``event_date`` partition column too, so only the last day or two of
partitions are read.  ``latest_transactions`` keeps the newest rows up to a
cap; rather than send every task's top rows to one task, it first counts
rows per second of event time (a small aggregate, at most one row per
second of the look-back) to find the second where the cap is reached, then
keeps only rows from that second on and orders just those.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskline.functions.rules import ALERT_THRESHOLD
from riskline.functions.timeutil import floor_time, lookback_start, ts_literal, utc_date
from riskline.schemas import MONITORING_COLUMNS

LOOKBACK_HOURS = 6
ROW_CAP = 50_000
HIGH_RISK = ALERT_THRESHOLD
TOP_COUNTRIES = 10
RECENT_HIGH_RISK_ROWS = 100


def recent_transactions(scored: DataFrame, as_of: dt.datetime | str, hours: float = LOOKBACK_HOURS) -> DataFrame:
    """Monitoring columns of rows with event time at or after ``as_of - hours`` (whole seconds).

    There is no upper bound: rows after ``as_of`` are included.
    """
    start = lookback_start(as_of, hours)
    cond = F.col("event_time") >= ts_literal(start)
    if "event_date" in scored.columns:
        cond = (F.col("event_date") >= F.lit(start.date())) & cond
    return scored.filter(cond).select(*MONITORING_COLUMNS)


def newest_first(df: DataFrame) -> list:
    return [F.col("event_time").desc(), F.col("transaction_id").asc()]


def latest_transactions(recent: DataFrame, cap: int | None = ROW_CAP) -> DataFrame:
    """The ``cap`` newest rows (ties by id), or all rows when ``cap`` is None."""
    if cap is None:
        return recent
    per_second = recent.groupBy(floor_time(F.col("event_time"), 1).alias("_second")).agg(F.count(F.lit(1)).alias("_n"))
    newer = Window.orderBy(F.col("_second").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    reached = per_second.withColumn("_upto", F.sum("_n").over(newer)).filter(F.col("_upto") >= cap)
    # Rows older than the second where the cap is reached can never be kept.
    floor_second = reached.select(F.max("_second")).scalar()
    kept = recent.filter(F.coalesce(F.col("event_time") >= floor_second, F.lit(True)))
    return kept.orderBy(*newest_first(kept)).limit(cap)


def risk_kpis(rows: DataFrame, high_risk: int = HIGH_RISK) -> DataFrame:
    """Row count, high-risk count, high-risk percentage (0 when empty) and mean score."""
    agg = rows.agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count_if(F.col("risk_score") >= high_risk).alias("high_risk"),
        F.avg("risk_score").alias("avg_risk_score"),
    )
    pct = F.coalesce(F.try_divide(F.col("high_risk") * F.lit(100.0), F.col("transactions")), F.lit(0.0))
    return agg.select("transactions", "high_risk", pct.alias("high_risk_pct"), "avg_risk_score")


def band_distribution(rows: DataFrame) -> DataFrame:
    """Rows per risk band present."""
    return rows.groupBy("risk_band").agg(F.count(F.lit(1)).alias("rows"))


def country_risk(rows: DataFrame) -> DataFrame:
    """Mean score per non-null country, values compared exactly."""
    return rows.filter(F.col("country").isNotNull()).groupBy("country").agg(F.avg("risk_score").alias("avg_risk_score"))


def top_risk_countries(rows: DataFrame, k: int = TOP_COUNTRIES) -> DataFrame:
    """The ``k`` countries with the highest mean score, ranked from 1 (ties by country)."""
    ranked = country_risk(rows).orderBy(F.col("avg_risk_score").desc(), F.col("country").asc()).limit(k)
    order = Window.orderBy(F.col("avg_risk_score").desc(), F.col("country").asc())
    return ranked.select(F.row_number().over(order).cast("int").alias("rank"), "country", "avg_risk_score")


def recent_high_risk(rows: DataFrame, high_risk: int = HIGH_RISK, k: int = RECENT_HIGH_RISK_ROWS) -> DataFrame:
    """The ``k`` newest rows scoring at least ``high_risk``."""
    hot = rows.filter(F.col("risk_score") >= high_risk)
    return hot.orderBy(*newest_first(hot), F.col("risk_score").desc()).limit(k).select(*MONITORING_COLUMNS)


def daily_risk_summary(scored: DataFrame, threshold: int = ALERT_THRESHOLD) -> DataFrame:
    """Per UTC day: payments, alerts, distinct users and mean score."""
    return scored.groupBy(utc_date(F.col("event_time")).alias("event_date")).agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count_if(F.col("risk_score") >= threshold).alias("alerts"),
        F.count_distinct("user_id").alias("users"),
        F.avg("risk_score").alias("avg_risk_score"),
    )


def snapshot_report(snapshot: DataFrame) -> DataFrame:
    """The four monitoring results as one table: ``section, rank, label, value`` and a payment's columns.

    ``kpi`` rows carry the numbers of ``risk_kpis``, ``band`` rows the payments per band, ``country``
    rows the mean score of the top countries.  ``high_risk`` rows are payments, newest first, labelled
    with their id; only they fill the payment columns.
    """
    payment = [c for c in MONITORING_COLUMNS if c != "transaction_id"]
    kpis = risk_kpis(snapshot)
    numbers = F.array(*(F.struct(F.lit(c).alias("label"), F.col(c).cast("double").alias("value")) for c in kpis.columns))
    by_label, newest = Window.orderBy("label"), Window.orderBy(*newest_first(snapshot), F.col("risk_score").desc())
    bands = band_distribution(snapshot).select(F.col("risk_band").alias("label"), F.col("rows").cast("double").alias("value"))
    sections = {
        "kpi": kpis.select(F.posexplode(numbers).alias("place", "kpi")).select((F.col("place") + 1).alias("rank"), "kpi.*"),
        "band": bands.withColumn("rank", F.row_number().over(by_label)),
        "country": top_risk_countries(snapshot).select("rank", F.col("country").alias("label"), F.col("avg_risk_score").alias("value")),
        "high_risk": recent_high_risk(snapshot).select(F.row_number().over(newest).alias("rank"),
                                                       F.col("transaction_id").alias("label"), *payment),
    }
    report = None
    for name, rows in sections.items():
        rows = rows.withColumn("section", F.lit(name))
        report = rows if report is None else report.unionByName(rows, allowMissingColumns=True)
    return report.select("section", "rank", "label", "value", *payment)


def merchant_risk_daily(scored: DataFrame, threshold: int = ALERT_THRESHOLD) -> DataFrame:
    """Per merchant and UTC day: payments, alerts, mean score, and shares of failed and international payments.

    Merchants are heavily skewed; every aggregate combines partially before
    the shuffle, so a merchant with most of the traffic costs one row per
    task, not one task.
    """
    return scored.groupBy("merchant_id", utc_date(F.col("event_time")).alias("event_date")).agg(
        F.count(F.lit(1)).alias("payments"),
        F.count_if(F.col("risk_score") >= threshold).alias("alerts"),
        F.avg("risk_score").alias("avg_risk_score"),
        F.avg(F.coalesce(F.col("payment_status") == F.lit("failed"), F.lit(False)).cast("double")).alias("failed_share"),
        F.avg(F.coalesce(F.col("is_international"), F.lit(False)).cast("double")).alias("international_share"),
    )


def shared_devices(scored: DataFrame, threshold: int = ALERT_THRESHOLD, min_users: int = 2) -> DataFrame:
    """Devices used by at least ``min_users`` distinct users, with their payments and alerts.

    Distinct users are counted through a (device, user) pre-aggregation, so
    a device with millions of payments sends one row per user to the final
    count instead of every payment.
    """
    per_user = (
        scored.filter(F.col("device_id").isNotNull())
        .groupBy("device_id", "user_id")
        .agg(F.count(F.lit(1)).alias("_payments"), F.count_if(F.col("risk_score") >= threshold).alias("_alerts"))
    )
    return (
        per_user.groupBy("device_id")
        .agg(
            F.count(F.lit(1)).alias("users"),
            F.sum("_payments").alias("payments"),
            F.sum("_alerts").alias("alerts"),
        )
        .filter(F.col("users") >= min_users)
    )


def merchant_attack_windows(scored: DataFrame, threshold: int = ALERT_THRESHOLD, sigmas: float = 3.0,
                            min_alerts: int = 3) -> DataFrame:
    """Merchant-hours whose alert count is far above the merchant's usual hourly level.

    Alerts are counted per (merchant, UTC hour) with a partial aggregation,
    so a merchant with most of the traffic still sends one row per hour and
    task.  The usual level is the mean and standard deviation of the alerts in
    the merchant's other hours with payments, so that an attack does not hide
    in its own average; both are 0 where there is nothing to take them from.
    An hour is listed when it has at least ``min_alerts`` alerts and more than
    ``sigmas`` deviations above the mean.
    """
    hourly = scored.groupBy("merchant_id", floor_time(F.col("event_time"), 3600).alias("hour")).agg(
        F.count(F.lit(1)).alias("payments"),
        F.count_if(F.col("risk_score") >= threshold).alias("alerts"),
    )
    merchant = Window.partitionBy("merchant_id")
    alerts = F.col("alerts")
    others = F.count(F.lit(1)).over(merchant) - 1
    total = F.sum(alerts).over(merchant) - alerts
    squares = F.sum(alerts * alerts).over(merchant) - alerts * alerts
    # Whole numbers until the last division, so equal hours have exactly no spread.
    variance = F.when(others > 1, (others * squares - total * total) / (others * (others - 1))).otherwise(F.lit(0.0))
    return (
        hourly.withColumn("usual_alerts", F.when(others > 0, total / others).otherwise(F.lit(0.0)))
        .withColumn("alert_spread", F.sqrt(variance))
        .filter((F.col("alerts") >= min_alerts) & (F.col("alerts") > F.col("usual_alerts") + sigmas * F.col("alert_spread")))
        .select("merchant_id", "hour", "payments", "alerts", "usual_alerts", "alert_spread")
    )
