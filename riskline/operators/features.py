"""Per-payment scoring inputs.

Two feature scopes exist:

* **micro-batch** (what the streaming scorer computes): aggregates over all of
  a user's payments that arrived in the same micro-batch, the payment itself
  included.  The micro-batch of a payment is the trigger interval holding its
  arrival time, so batch and stream agree.
* **event time**: rolling counts and means over the five and thirty minutes
  up to each payment, first-seen flags and failure streaks.

Per-user work is never given to one task per user.  Micro-batch aggregates
are a partial (map-side) aggregation joined back on (user, micro-batch);
rolling windows are cut at multiples of their own length into two parts, each a
direct sum over at most that stretch of a user's rows;
first-seen flags come from a partial aggregation whose winners join the
payments on their way to the rolling windows; failure streaks are counted per user-minute
and carried across minutes through a small per-minute summary.  A user
holding a third of all rows is therefore spread over as many tasks as it has
active half hours, and adaptive execution splits any join partition that is
still too large.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskline.functions.timeutil import MICROS_PER_SECOND, floor_time

HOME_COUNTRY = "VN"
NEW_DEVICE_SUFFIX = "99"
FAILED_STATUS = "failed"

# One micro-batch per hour of arrival unless the caller says otherwise.
DEFAULT_TRIGGER_SECONDS = 3600
VELOCITY_SECONDS = 5 * 60
BASELINE_SECONDS = 30 * 60
# Event-time work is done per (user, bucket); runs and windows cross buckets.
DEFAULT_BUCKET_SECONDS = 60
# What marks say whose payment they are of.
MARKED = ("transaction_id", "user_id", "event_time")


def is_failed(status: Column) -> Column:
    """Only the exact status "failed" counts as a failure; null is not one."""
    return F.coalesce(status == F.lit(FAILED_STATUS), F.lit(False))


def flag_new_country(country: Column, home: str = HOME_COUNTRY) -> Column:
    """True unless the country is exactly the home country; null counts as new."""
    return ~country.eqNullSafe(F.lit(home))


def flag_new_device(device_id: Column, suffix: str = NEW_DEVICE_SUFFIX) -> Column:
    """True when the device id ends in the suffix; null is false."""
    return F.coalesce(device_id, F.lit("")).endswith(suffix)


def flag_international(country: Column, home: str = HOME_COUNTRY) -> Column:
    """International when the country is not the home country; null when unknown."""
    return country != F.lit(home)


def payment_flags(payments: DataFrame, home: str = HOME_COUNTRY, device_suffix: str = NEW_DEVICE_SUFFIX) -> DataFrame:
    """The country, device and derived international flags of each payment."""
    return payments.select(
        "transaction_id",
        flag_new_country(F.col("country"), home).alias("is_new_country"),
        flag_new_device(F.col("device_id"), device_suffix).alias("is_new_device"),
        flag_international(F.col("country"), home).alias("derived_international"),
    )


def micro_batch_of(arrival_time: Column, trigger_seconds: int = DEFAULT_TRIGGER_SECONDS) -> Column:
    """Start of the micro-batch (trigger interval) a record arrived in."""
    return floor_time(arrival_time, trigger_seconds)


def user_batch_stats(payments: DataFrame, batch_col: str = "micro_batch") -> DataFrame:
    """Per user and micro-batch: mean non-null amount, payment count and failure count.

    The column names keep the names the scoring rules read; no five- or
    thirty-minute frame applies in this scope.
    """
    return payments.groupBy("user_id", batch_col).agg(
        F.avg("amount").alias("avg_amount_30m"),
        F.count(F.lit(1)).alias("tx_count_5m"),
        F.count_if(is_failed(F.col("payment_status"))).alias("failed_count_5m"),
    )


def with_micro_batch(payments: DataFrame, trigger_seconds: int = DEFAULT_TRIGGER_SECONDS) -> DataFrame:
    return payments.withColumn("micro_batch", micro_batch_of(F.col("arrival_time"), trigger_seconds))


def with_batch_features(payments: DataFrame, batch_col: str = "micro_batch", home: str = HOME_COUNTRY,
                        device_suffix: str = NEW_DEVICE_SUFFIX) -> DataFrame:
    """Payments with the seven scoring inputs in micro-batch scope.

    The per-(user, batch) aggregate is computed with map-side combining and
    joined back on (user, batch); adaptive execution broadcasts it when it is
    measured small and splits skewed partitions otherwise.
    """
    stats = user_batch_stats(payments, batch_col)
    return (
        payments.join(stats, ["user_id", batch_col], "left")
        .withColumn("is_new_country", flag_new_country(F.col("country"), home))
        .withColumn("is_new_device", flag_new_device(F.col("device_id"), device_suffix))
    )


def feature_projection(df: DataFrame) -> DataFrame:
    """The seven scoring inputs keyed by payment id; a null international flag reads as false."""
    return df.select(
        "transaction_id",
        "amount",
        "avg_amount_30m",
        F.col("tx_count_5m").cast("long").alias("tx_count_5m"),
        F.col("failed_count_5m").cast("long").alias("failed_count_5m"),
        "is_new_country",
        "is_new_device",
        F.coalesce(F.col("is_international"), F.lit(False)).alias("is_international"),
    )


# ---------------------------------------------------------------------------
# Event-time features


def with_rolling_features(payments: DataFrame, velocity_seconds: int = VELOCITY_SECONDS,
                          baseline_seconds: int = BASELINE_SECONDS, marks: DataFrame | None = None) -> DataFrame:
    """Payments with per-user rolling features by event time.

    ``tx_count_5m`` and ``failed_count_5m`` count the user's payments in
    ``[t - velocity, t]``; ``avg_amount_30m`` is the mean non-null amount in
    ``[t - baseline, t]``.  Both ends are inclusive at microsecond precision
    and the payment itself counts.

    Time is cut into blocks as long as the window.  The window up to ``t`` is then
    the part of ``t``'s block up to ``t`` and the part of the block before it from
    ``t`` minus the length on.  A copy of each payment, moved on by one length and
    holding only its amount and status, brings the earlier block's rows beside the
    later one's.  Payments are shuffled once, whole, with a copy for the next baseline
    block; copies for velocity blocks are made where they are needed.  The
    largest group is a user's rows of one block.  All sums are direct (no
    differences of prefix sums), so doubles keep full precision.

    ``marks`` are further features that only few payments have: the columns ``MARKED`` name the payment, and it
    takes the largest value of each other column, or null.  They go where the payments go, so no join moves those again.
    """
    own, earlier_v, earlier_b, mark = 0, 1, 2, 3
    micros = F.unix_micros(F.col("event_time"))
    velocity, baseline = velocity_seconds * MICROS_PER_SECOND, baseline_seconds * MICROS_PER_SECOND
    block = F.floor(micros / F.lit(baseline))
    summed_up = ("user_id", "event_time", "amount", "payment_status")
    light = [F.col(f.name) if f.name in summed_up else F.lit(None).cast(f.dataType).alias(f.name) for f in payments.schema]
    rows = payments.select(F.inline(F.array(
        F.struct(F.lit(own).alias("_from"), block.alias("_b"), *payments.columns),
        F.struct(F.lit(earlier_b).alias("_from"), (block + 1).alias("_b"), *light))))
    marked = [name for name in marks.columns if name not in MARKED] if marks is not None else []
    if marked:
        told = marks.select(F.lit(mark).alias("_from"), block.alias("_b"), *MARKED, *marked)
        rows = rows.unionByName(told, allowMissingColumns=True)
    rows = rows.repartition("user_id", "_b")

    # Velocity blocks that lie within baseline blocks need no shuffle and no sorting of their own.
    nested = baseline_seconds % velocity_seconds == 0
    is_own = F.col("_from") == own
    here = (F.col("_from") != mark) & (F.floor((micros + velocity) / F.lit(baseline)) == F.col("_b")) if nested else is_own
    variants = [
        F.struct(F.col("_from").alias("_kind"), (micros + F.when(F.col("_from") == earlier_b, baseline).otherwise(0)).alias("_us"),
                 F.when(is_own, F.struct(*payments.columns)).alias("_payment")),
        F.when(here, F.struct(F.lit(earlier_v).alias("_kind"), (micros + velocity).alias("_us"),
                              F.lit(None).cast(payments.schema).alias("_payment"))),
    ]
    rows = rows.select(
        F.col("user_id").alias("_user"), "_b", F.col("amount").alias("_amount"),
        is_failed(F.col("payment_status")).alias("_failed"), *(["transaction_id", *marked] if marked else []),
        F.inline(F.array(*variants)),
    ).where("_kind IS NOT NULL").withColumn("_v", F.floor(F.col("_us") / F.lit(velocity)))

    by_baseline = Window.partitionBy("_user", "_b")
    by_velocity = Window.partitionBy("_user", "_b", "_v") if nested else Window.partitionBy("_user", "_v")
    # Frames grow from the start of their ordering, which Spark computes in one pass.
    grown = (Window.unboundedPreceding, Window.currentRow)

    def both_parts(total, window, value, earlier):
        """Aggregate a value over the window's rows in its own block and in the one before."""
        order = [F.col("_v"), F.col("_us")] if nested else [F.col("_us")]
        upto = window.orderBy(*order).rangeBetween(*grown)
        since = window.orderBy(*[c.desc() for c in order]).rangeBetween(*grown)
        parts = [total(F.when(F.col("_kind") == kind, value)).over(frame) for kind, frame in ((own, upto), (earlier, since))]
        return F.coalesce(parts[0], F.lit(0)) + F.coalesce(parts[1], F.lit(0))

    summed = rows.select(
        "_payment", "_kind", *(["_user", "_b", "transaction_id", *marked] if marked else []),
        both_parts(F.count, by_velocity, F.lit(1), earlier_v).alias("tx_count_5m"),
        both_parts(F.count_if, by_velocity, F.col("_failed"), earlier_v).alias("failed_count_5m"),
        both_parts(F.sum, by_baseline, F.col("_amount"), earlier_b).alias("_sum"),
        both_parts(F.count, by_baseline, F.col("_amount"), earlier_b).alias("_count"),
    )
    if marked:
        of_payment = Window.partitionBy("_user", "_b", "transaction_id")
        summed = summed.where(F.col("_kind").isin(own, mark)).withColumns({name: F.max(name).over(of_payment) for name in marked})
    average = F.when(F.col("_count") > 0, F.col("_sum") / F.col("_count"))
    return summed.where(F.col("_kind") == own).select(
        "_payment.*", "tx_count_5m", "failed_count_5m", average.alias("avg_amount_30m"), *marked)


def first_uses(payments: DataFrame, column: str) -> DataFrame:
    """Per user and non-null value of ``column``, the event time and id of the first payment with it."""
    order_key = F.struct(F.col("event_time"), F.col("transaction_id"))
    return (
        payments.filter(F.col(column).isNotNull())
        .groupBy("user_id", column)
        .agg(F.min(order_key).alias("_first"))
        .select("user_id", column, "_first.*")
    )


def _first_ids(payments: DataFrame, column: str) -> DataFrame:
    """Ids of each user's first payment with each non-null value of ``column``."""
    return first_uses(payments, column).select("transaction_id", F.lit(True).alias(f"_first_{column}"))


def with_first_seen_flags(payments: DataFrame) -> DataFrame:
    """Payments with ``is_new_country`` and ``is_new_device`` by first use.

    A payment is new for a value when it is the user's first payment with it,
    by event time and then id; values are compared exactly and null is never
    new.  Winners come from a partial aggregation per (user, value) and are
    joined back on the unique payment id, so a heavy user adds no skew.
    """
    return (
        payments.join(_first_ids(payments, "country"), "transaction_id", "left")
        .join(_first_ids(payments, "device_id"), "transaction_id", "left")
        .withColumn("is_new_country", F.coalesce(F.col("_first_country"), F.lit(False)))
        .withColumn("is_new_device", F.coalesce(F.col("_first_device_id"), F.lit(False)))
        .drop("_first_country", "_first_device_id")
    )


def with_failure_streaks(payments: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
                         open_streaks: DataFrame | None = None) -> DataFrame:
    """Payments with ``failure_streak``: the user's current run of consecutive failures.

    Users' payments are ordered by event time, then id.  Within each
    (user, bucket) the run since the last non-failure is counted locally; a
    per-bucket summary (rows, trailing failures, any non-failure) carries a
    run into later buckets, so a run may span any number of buckets.
    ``open_streaks`` (``user_id``, ``streak``) are runs that go on from before the first payment.
    """
    step = bucket_seconds * MICROS_PER_SECOND
    rows = payments.withColumn("_bucket", F.floor(F.unix_micros(F.col("event_time")) / step)).withColumn(
        "_failed", is_failed(F.col("payment_status"))
    )
    order = Window.partitionBy("user_id", "_bucket").orderBy("event_time", "transaction_id")
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumn("_rn", F.row_number().over(order))
    rows = rows.withColumn("_last_break", F.max(F.when(~F.col("_failed"), F.col("_rn"))).over(upto))

    summary = rows.groupBy("user_id", "_bucket").agg(
        (F.count(F.lit(1)) - F.coalesce(F.max(F.when(~F.col("_failed"), F.col("_rn"))), F.lit(0))).alias("_trailing"),
        F.max((~F.col("_failed")).cast("int")).alias("_has_break"),
    )
    by_bucket = Window.partitionBy("user_id").orderBy("_bucket")
    summary = summary.withColumn(
        "_segment", F.sum("_has_break").over(by_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    in_segment = Window.partitionBy("user_id", "_segment").orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    summary = summary.withColumn("_run", F.sum("_trailing").over(in_segment))
    carry = summary.select(
        "user_id", "_bucket", F.coalesce(F.lag("_run", 1).over(by_bucket), F.lit(0)).alias("_carry_in"),
        F.coalesce(F.lag("_segment", 1).over(by_bucket), F.lit(0)).alias("_breaks"),
    )
    if open_streaks is not None:
        goes_on = F.when(F.col("_breaks") == 0, F.col("streak"))
        carry = carry.join(open_streaks.select("user_id", "streak"), "user_id", "left").withColumn(
            "_carry_in", F.col("_carry_in") + F.coalesce(goes_on, F.lit(0)))
    carry = carry.select("user_id", "_bucket", "_carry_in")

    local = F.col("_rn") - F.coalesce(F.col("_last_break"), F.lit(0))
    streak = F.when(
        F.col("_failed"),
        local + F.when(F.col("_last_break").isNull(), F.col("_carry_in")).otherwise(F.lit(0)),
    ).otherwise(F.lit(0))
    return (
        rows.join(carry, ["user_id", "_bucket"], "left")
        .withColumn("failure_streak", streak.cast("long"))
        .drop("_bucket", "_failed", "_rn", "_last_break", "_carry_in")
    )


def with_event_time_features(payments: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Payments with the seven scoring inputs in event-time scope.

    ``bucket_seconds`` makes no difference any more; it stays for callers that pass it.
    """
    flags = {"country": "is_new_country", "device_id": "is_new_device"}
    uses = [first_uses(payments, column).withColumn(flag, F.lit(True)).drop(column) for column, flag in flags.items()]
    marks = uses[0].unionByName(uses[1], allowMissingColumns=True)
    return with_rolling_features(payments, marks=marks).fillna(False, list(flags.values()))
