"""Users and their devices over time: new devices, and accounts linked by shared ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskline.functions.rules import ALERT_THRESHOLD
from riskline.functions.timeutil import utc_date
from riskline.session import checkpoint_root


def device_churn(history: DataFrame, threshold: int = ALERT_THRESHOLD) -> DataFrame:
    """Per user and day, the devices first seen that day and the alerts on them, that day and later.

    ``history`` may hold rows more than once; nothing is counted twice.
    """
    device = ["user_id", "device_id"]
    rows = history.where(F.col("device_id").isNotNull())
    seen = rows.groupBy(*device).agg(utc_date(F.min("event_time")).alias("event_date"))
    alerts = rows.where(F.col("risk_score") >= threshold).select(*device, "transaction_id", utc_date(F.col("event_time")).alias("day")).distinct()
    # Two new devices may share a payment id, which counts once on the day and once later.
    alerts = alerts.join(seen, device).select("user_id", "event_date", "transaction_id", (F.col("day") > F.col("event_date")).alias("later")).distinct()
    alerts = alerts.groupBy("user_id", "event_date").agg(F.count_if(~F.col("later")).alias("that_day"), F.count_if("later").alias("later"))
    earlier = Window.partitionBy("user_id").orderBy("event_date").rowsBetween(Window.unboundedPreceding, -1)
    days = seen.groupBy("user_id", "event_date").agg(F.count("*").alias("new_devices"))
    days = days.withColumn("known_devices", F.coalesce(F.sum("new_devices").over(earlier), F.lit(0)))
    return days.join(alerts, ["user_id", "event_date"], "left").select(
        "user_id", "event_date", "new_devices", "known_devices",
        F.coalesce("that_day", F.lit(0)).alias("alerts_that_day"), F.coalesce("later", F.lit(0)).alias("alerts_later"))


def connected(links: DataFrame) -> DataFrame:
    """The group of every name that has a link: ``name, group`` (the smallest name reachable).

    ``links`` has two text columns.  Each round moves a name's larger neighbours, and then the name
    and its smaller ones, to the smallest name near it, so long chains shrink by half.  Rounds are
    checkpointed to the shared folder; a name with very many links is only met in joins on it and
    in minimum aggregations, which spread.
    """
    checkpoint_root(links.sparkSession)
    links, state = links.toDF("a", "b").where("a != b").distinct(), None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        stars = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        least = stars.groupBy("a").agg(F.min("b").alias("low"))
        stars = stars.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
        links = stars.where("a != b").distinct().checkpoint(eager=True)
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return links.select(F.col("a").alias("name"), F.col("b").alias("group")).union(links.select("b", "b").distinct())
        state = now


def linked_accounts(scored: DataFrame, threshold: int = ALERT_THRESHOLD) -> DataFrame:
    """Users connected through shared devices, directly or through others, with their group's size and alerts."""
    used = scored.where("device_id != ''").select("user_id", "device_id").distinct()
    # One link per user of a device, to its smallest user, so a device with many users needs no pairs.
    owner = used.groupBy("device_id").agg(F.min("user_id").alias("owner"))
    groups = connected(used.join(owner, "device_id").select("user_id", "owner")).select(F.col("name").alias("user_id"), F.col("group").alias("group_id"))
    devices = used.join(groups, "user_id").select("group_id", "device_id").distinct().groupBy("group_id").agg(F.count("*").alias("group_devices"))
    alerts = scored.where(F.col("risk_score") >= threshold).join(groups, "user_id").select("group_id", "transaction_id").distinct()
    alerts = alerts.groupBy("group_id").agg(F.count("*").alias("group_alerts"))
    totals = groups.groupBy("group_id").agg(F.count("*").alias("group_users")).join(devices, "group_id").join(alerts, "group_id", "left")
    return groups.join(totals, "group_id").select("user_id", "group_id", "group_users", "group_devices",
                                                  F.coalesce("group_alerts", F.lit(0)).alias("group_alerts"))
