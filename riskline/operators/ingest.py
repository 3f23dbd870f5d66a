"""From topic records to typed, valid, first-arrival payments.

parse -> normalize -> validate -> deduplicate.  Every step is a projection or a
filter except the deduplication, which shuffles once on ``transaction_id``
(a near-unique key, so it never concentrates on one task).  Records that
cannot become payments are kept apart with a reason instead of vanishing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskline.functions.parsing import body_text, parse_body, typed_payment_columns
from riskline.schemas import PAYMENT_FIELDS, RECORD_POSITION

REQUIRED_FIELDS = ("transaction_id", "user_id", "event_time")

# Rejection reasons, checked in this order.
UNREADABLE = "unreadable"
MISSING_TRANSACTION_ID = "missing_transaction_id"
MISSING_USER_ID = "missing_user_id"
BAD_EVENT_TIME = "bad_event_time"

DEDUP_COLUMNS = PAYMENT_FIELDS + ("arrival_time", "partition", "offset")


def parse_payments(records: DataFrame, keep_value: bool = False) -> DataFrame:
    """Each record's position and broker time with its ten payment fields as text.

    Bad records stay, with null fields.  ``keep_value`` also passes the raw
    body through for steps that need it.
    """
    extra = ["value"] if keep_value else []
    # Decoding through a one-row generator keeps later filters on the parsed
    # fields above it, so each body is parsed exactly once per record.
    return records.select(*RECORD_POSITION, *extra, F.inline(F.array(parse_body(body_text(F.col("value"))))))


def normalize_payments(parsed: DataFrame) -> DataFrame:
    """Give the parsed fields their types; no row is dropped and text is not trimmed."""
    passthrough = [c for c in parsed.columns if c not in PAYMENT_FIELDS]
    # Typed through a one-row generator too, so a validity filter on the typed
    # fields is not pushed below it and evaluated a second time.
    return parsed.select(*passthrough, F.inline(F.array(F.struct(*typed_payment_columns()))))


def valid_payments(typed: DataFrame) -> DataFrame:
    """Keep payments with an id, a user and a usable event time; nothing else is checked."""
    cond = None
    for name in REQUIRED_FIELDS:
        cond = F.col(name).isNotNull() if cond is None else cond & F.col(name).isNotNull()
    return typed.filter(cond)


def typed_valid_payments(records: DataFrame, keep_value: bool = False) -> DataFrame:
    """parse -> normalize -> validate in one projection and filter."""
    return valid_payments(normalize_payments(parse_payments(records, keep_value=keep_value)))


def rejected_messages(records: DataFrame) -> DataFrame:
    """Every record that cannot become a payment, its bytes unchanged, with the first failed check."""
    text = body_text(F.col("value"))
    decoded = records.select(
        *RECORD_POSITION,
        "value",
        F.inline(F.array(F.struct(parse_body(text).alias("_body")))),
    )
    typed = decoded.select(
        *RECORD_POSITION,
        "value",
        F.col("_body").isNotNull().alias("_is_object"),
        F.inline(F.array(F.struct(*typed_payment_columns("_body.")))),
    )
    reason = (
        F.when(~F.col("_is_object"), F.lit(UNREADABLE))
        .when(F.col("transaction_id").isNull(), F.lit(MISSING_TRANSACTION_ID))
        .when(F.col("user_id").isNull(), F.lit(MISSING_USER_ID))
        .when(F.col("event_time").isNull(), F.lit(BAD_EVENT_TIME))
    )
    return typed.select(*RECORD_POSITION, "value", reason.alias("reason")).filter(F.col("reason").isNotNull())


def arrival_order():
    """Arrival order of records: broker time, then partition, then offset."""
    return [F.col("timestamp").asc(), F.col("partition").asc(), F.col("offset").asc()]


def dedup_payments(valid: DataFrame) -> DataFrame:
    """One row per ``transaction_id``: the earliest arrival, fields as it carried them.

    Planned as a shuffle on the id and a per-id rank; Spark's window group
    limit drops later copies before the shuffle where it can.
    """
    first = Window.partitionBy("transaction_id").orderBy(*arrival_order())
    return (
        valid.withColumn("_arrival_rank", F.row_number().over(first))
        .filter(F.col("_arrival_rank") == 1)
        .select(*PAYMENT_FIELDS, F.col("timestamp").alias("arrival_time"), "partition", "offset")
    )


def payments_from_records(records: DataFrame) -> DataFrame:
    """The deduplicated typed payments of a table of topic records."""
    return dedup_payments(typed_valid_payments(records))


def duplicate_deliveries(records: DataFrame) -> DataFrame:
    """Payment ids delivered more than once, with how many distinct bodies they came with."""
    valid = typed_valid_payments(records, keep_value=True)
    return (
        valid.groupBy("transaction_id")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            # Digests tell bodies apart; the bodies themselves need not be shuffled.
            F.count_distinct(F.sha2("value", 256)).alias("distinct_bodies"),
            F.min("timestamp").alias("first_arrival"),
            F.max("timestamp").alias("last_arrival"),
        )
        .filter(F.col("copies") >= 2)
    )
