"""Column names and schemas shared by every job.

A payment travels as a JSON body inside a topic record, is parsed into ten text
fields (the wire schema), typed (the payment schema), given features, scored,
and stored in the scored table.  Daily per-user roll-ups live in the profile
table and old scored rows in a date-partitioned archive.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The ten fields of a payment body, in the order the producer writes them.
PAYMENT_FIELDS = (
    "transaction_id",
    "event_time",
    "user_id",
    "device_id",
    "country",
    "merchant_id",
    "amount",
    "currency",
    "payment_status",
    "is_international",
)

# Every field is read as text first; typing happens afterwards so that a bad
# value nulls only its own column instead of the whole record.
WIRE_SCHEMA = T.StructType([T.StructField(name, T.StringType(), True) for name in PAYMENT_FIELDS])

PAYMENT_TYPES = {
    "transaction_id": T.StringType(),
    "event_time": T.TimestampType(),
    "user_id": T.StringType(),
    "device_id": T.StringType(),
    "country": T.StringType(),
    "merchant_id": T.StringType(),
    "amount": T.DoubleType(),
    "currency": T.StringType(),
    "payment_status": T.StringType(),
    "is_international": T.BooleanType(),
}

PAYMENT_SCHEMA = T.StructType([T.StructField(n, PAYMENT_TYPES[n], True) for n in PAYMENT_FIELDS])

# Topic records as a Kafka-compatible source delivers them.
RECORD_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("timestampType", T.IntegerType(), True),
    ]
)

# Position of a record in the topic: partition and offset identify it,
# the broker timestamp orders arrivals.
RECORD_POSITION = ("partition", "offset", "timestamp")

VERDICT_COLUMNS = ("risk_score", "risk_band", "risk_reasons")

# The 13 stored columns of the scored and alerts tables, in order.
SCORED_COLUMNS = PAYMENT_FIELDS + VERDICT_COLUMNS

SCORED_SCHEMA = T.StructType(
    list(PAYMENT_SCHEMA.fields)
    + [
        T.StructField("risk_score", T.LongType(), True),
        T.StructField("risk_band", T.StringType(), True),
        T.StructField("risk_reasons", T.StringType(), True),
    ]
)

# The seven scoring inputs of one payment.
FEATURE_COLUMNS = (
    "amount",
    "avg_amount_30m",
    "tx_count_5m",
    "failed_count_5m",
    "is_new_country",
    "is_new_device",
    "is_international",
)

# What the monitoring view reads from the scored table.
MONITORING_COLUMNS = (
    "transaction_id",
    "event_time",
    "user_id",
    "country",
    "amount",
    "payment_status",
    "risk_score",
    "risk_band",
)

PROFILE_SCHEMA = T.StructType(
    [
        T.StructField("profile_date", T.DateType(), True),
        T.StructField("user_id", T.StringType(), True),
        T.StructField("total_transactions", T.LongType(), True),
        T.StructField("total_amount", T.DoubleType(), True),
        T.StructField("avg_amount", T.DoubleType(), True),
        T.StructField("max_risk_score", T.LongType(), True),
        T.StructField("fraud_alert_count", T.LongType(), True),
        T.StructField("countries_used", T.StringType(), True),
        T.StructField("created_at", T.TimestampType(), True),
    ]
)
PROFILE_COLUMNS = tuple(f.name for f in PROFILE_SCHEMA.fields)

# Archive directories are zero-padded text; reading them back as text keeps
# "01" from turning into 1.
ARCHIVE_PARTITIONS = ("year", "month", "day")
ARCHIVE_SCHEMA = T.StructType(
    list(SCORED_SCHEMA.fields) + [T.StructField(n, T.StringType(), True) for n in ARCHIVE_PARTITIONS]
)
ARCHIVE_COLUMNS = SCORED_COLUMNS + ARCHIVE_PARTITIONS
