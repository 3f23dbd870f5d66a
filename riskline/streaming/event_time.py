"""The streaming scorer with features by event time, kept across micro-batches.

An admitted payment waits until the watermark passes its event time; nothing
admitted later can then precede it, so its features are final.  A trigger
releases the payments due and computes their features with the batch
functions, which spread a heavy user over many tasks.  From the trigger before it
reads

* ``held``: the admitted payments that still wait, and those of the last half
  hour before the watermark, for the rolling windows;
* ``open_streaks``: users whose last released payments failed, and how many.

Which countries and devices each user has had lies in keyed state, ``first_seen``.

The results equal the batch features over all admitted payments, however the
stream is cut.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskline.functions.timeutil import MICROS_PER_SECOND
from riskline.operators.features import (
    BASELINE_SECONDS,
    MARKED,
    first_uses,
    with_failure_streaks,
    with_rolling_features,
)
from riskline.streaming.admission import ADMITTED_DDL, Admission
from riskline.streaming.batches import read_batch_range, read_batches, write_batch
from riskline.streaming.scorer import start_handler, write_scored_batch
from riskline.streaming.seen import SeenKeys

FEATURE_OUTPUT = ("transaction_id", "user_id", "event_time", "tx_count_5m", "failed_count_5m", "avg_amount_30m",
                  "is_new_country", "is_new_device", "failure_streak")
FEATURES_DDL = (f"{ADMITTED_DDL}, tx_count_5m BIGINT, failed_count_5m BIGINT, avg_amount_30m DOUBLE, "
                "is_new_country BOOLEAN, is_new_device BOOLEAN, failure_streak BIGINT")
FIRST_SEEN_DDL = "user_id STRING, field STRING, value STRING"
FIRST_PAYMENT_DDL = "event_time TIMESTAMP, transaction_id STRING"
OPEN_STREAKS_DDL = "user_id STRING, streak BIGINT"
FIRST_SEEN_FLAGS = {"country": "is_new_country", "device_id": "is_new_device"}


def _instant(micros: int):
    return F.timestamp_micros(F.lit(micros))


def _order():
    return F.struct("event_time", "transaction_id")


def _first_values(payments: DataFrame) -> DataFrame:
    """The countries and devices each user has in these payments, with the first payment of each."""
    uses = [first_uses(payments, field).select("user_id", F.lit(field).alias("field"), F.col(field).alias("value"),
                                               "event_time", "transaction_id") for field in FIRST_SEEN_FLAGS]
    return uses[0].unionByName(uses[1])


class EventTimeScorer:
    """``foreachBatch`` handler: admits a trigger's payments, then scores those the watermark has passed."""

    def __init__(self, admission: Admission):
        self.admission = admission
        self.root = admission.root

    def __call__(self, records: DataFrame, batch_id: int) -> None:
        spark = records.sparkSession
        self.admission.admit(records, batch_id)
        self._release(spark, batch_id, self.admission.watermark(spark, batch_id + 1))

    def finish(self, spark: SparkSession) -> None:
        """Release what still waits once the stream has ended.

        If the stream goes on after all, its next micro-batch replaces these rows.
        """
        batch_id = self.admission.next_batch(spark)
        latest = self._at_hand(spark, batch_id).agg(F.max(F.unix_micros("event_time"))).first()[0]
        self._release(spark, batch_id, latest, ended=True)

    def features(self, spark: SparkSession) -> DataFrame:
        """Released payments with their features."""
        return read_batches(spark, f"{self.root}/features", FEATURES_DDL)

    def _at_hand(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """What a micro-batch admitted, and what the one before it held."""
        held = read_batch_range(spark, f"{self.root}/held", ADMITTED_DDL, batch_id - 1, batch_id - 1)
        return self.admission.admitted_by(spark, batch_id, batch_id).unionByName(held).drop("batch")

    def _release(self, spark: SparkSession, batch_id: int, upto: int | None, ended: bool = False) -> None:
        """Score the admitted payments with event times up to ``upto`` that no earlier micro-batch released."""
        since = self.admission.watermark(spark, batch_id)
        at_hand = self._at_hand(spark, batch_id)
        window = BASELINE_SECONDS * MICROS_PER_SECOND
        # Every payment has a user; as this is said here, both sides of the join that counts streaks share one shuffle.
        at_hand = at_hand.where("user_id IS NOT NULL")
        due = at_hand.where(F.col("event_time") <= _instant(upto)) if upto is not None else at_hand.limit(0)
        released = due
        if since is not None:
            due = due.where(F.col("event_time") >= _instant(since - window))
            released = due.where(F.col("event_time") > _instant(since))
        held = at_hand if upto is None else at_hand.where(F.col("event_time") >= _instant(upto - window))
        write_batch(held, f"{self.root}/held", batch_id)
        streaks = read_batch_range(spark, f"{self.root}/open_streaks", OPEN_STREAKS_DDL, batch_id - 1, batch_id - 1)

        first = _first_values(released)
        seen = SeenKeys(f"{self.root}/first_seen", FIRST_SEEN_DDL, FIRST_PAYMENT_DDL)
        new = seen.unseen(first) if ended else seen.first_time(first, batch_id)
        # Few payments are the first with a value or failed, so only those carry a flag or a streak to the others.
        marks = new.select(*MARKED, *[(F.col("field") == field).alias(flag) for field, flag in FIRST_SEEN_FLAGS.items()])
        run = with_failure_streaks(released.select(*MARKED, "payment_status"), open_streaks=streaks)
        run = run.where("failure_streak > 0").select(*MARKED, "failure_streak")
        rolled = with_rolling_features(due, marks=marks.unionByName(run, allowMissingColumns=True))
        if since is not None:
            rolled = rolled.where(F.col("event_time") > _instant(since))
        none = {"is_new_country": False, "is_new_device": False, "failure_streak": 0}
        write_batch(rolled.fillna(none), f"{self.root}/features", batch_id)

        featured = read_batch_range(spark, f"{self.root}/features", FEATURES_DDL, batch_id, batch_id)
        latest = featured.groupBy("user_id").agg(F.max_by("failure_streak", _order()).alias("latest"))
        still_open = streaks.join(latest, "user_id", "full").select(
            "user_id", F.coalesce("latest", "streak").alias("streak")).where("streak > 0")
        write_batch(still_open, f"{self.root}/open_streaks", batch_id)
        write_scored_batch(featured, self.root, batch_id)


def start_event_time_scoring(records: DataFrame, root: str, checkpoint: str,
                             trigger: Mapping[str, object] | None = None) -> StreamingQuery:
    """Score a stream of topic records by event-time features into the tables under ``root``."""
    return start_handler(records, EventTimeScorer(Admission(root)), checkpoint, trigger)
