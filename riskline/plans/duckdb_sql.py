"""Independent DuckDB formulations of the jobs, used to test them.

Each constant is one SQL query over views named after the input tables
(``payment_messages``, ``scored_transactions``, ``archived_transactions``,
``user_daily_profiles``).  They are written from the definitions of the
results, not from the Spark plans, so agreement between the two is evidence
that both are right.  Times are fixed where a job takes an ``as_of``.
"""

from __future__ import annotations

# The moment the nightly run and the monitoring view are evaluated at in
# these formulations.
NIGHTLY_AS_OF = "2026-12-18 02:00:00+00"
MONITORING_AS_OF = "2026-12-17 22:00:00+00"

# Parse, type and validate topic records; ``is_valid`` marks payments.
TYPED_CTES = r"""
rec AS (
  SELECT "partition", "offset", "timestamp", value, TRY(decode(value)) AS txt
  FROM payment_messages
),
chk AS (
  SELECT *, COALESCE(json_valid(txt), false) AS ok FROM rec
),
obj AS (
  SELECT *, COALESCE(json_type(CASE WHEN ok THEN txt END) = 'OBJECT', false) AS is_obj FROM chk
),
jobj AS (
  SELECT *, CASE WHEN is_obj THEN txt END AS jtxt FROM obj
),
wire AS (
  SELECT "partition", "offset", "timestamp", value, is_obj,
    json_extract_string(jtxt, '$.transaction_id') AS transaction_id,
    json_extract_string(jtxt, '$.event_time') AS event_time_text,
    json_extract_string(jtxt, '$.user_id') AS user_id,
    json_extract_string(jtxt, '$.device_id') AS device_id,
    json_extract_string(jtxt, '$.country') AS country,
    json_extract_string(jtxt, '$.merchant_id') AS merchant_id,
    json_extract_string(jtxt, '$.amount') AS amount_text,
    json_extract_string(jtxt, '$.currency') AS currency,
    json_extract_string(jtxt, '$.payment_status') AS payment_status,
    json_extract_string(jtxt, '$.is_international') AS intl_text
  FROM jobj
),
typed AS (
  SELECT "partition", "offset", "timestamp", value, is_obj,
    transaction_id,
    CASE WHEN regexp_full_match(event_time_text,
           '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?')
         THEN TRY_CAST(CASE WHEN regexp_matches(event_time_text, '(Z|[+-][0-9]{2}:[0-9]{2})$')
                            THEN event_time_text ELSE event_time_text || '+00:00' END AS TIMESTAMPTZ)
    END AS event_time,
    user_id, device_id, country, merchant_id,
    CASE WHEN regexp_full_match(amount_text, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(amount_text AS DOUBLE) END AS amount,
    currency, payment_status,
    intl_text = 'true' AS is_international
  FROM wire
),
valid AS (
  SELECT * FROM typed
  WHERE transaction_id IS NOT NULL AND user_id IS NOT NULL AND event_time IS NOT NULL
),
payments AS (
  SELECT transaction_id, event_time, user_id, device_id, country, merchant_id, amount, currency,
         payment_status, is_international, "timestamp" AS arrival_time, "partition", "offset",
         to_timestamp((epoch_us("timestamp") // 3600000000) * 3600) AS micro_batch
  FROM valid
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY "timestamp", "partition", "offset") = 1
)"""

# The seven rules over a CTE {src} of feature rows (with intl the international
# flag read as false when null): fired flags, capped score, reasons, band;
# the CTE names carry the prefix {p}.
RULE_CTES = """
{p}fired AS (
  SELECT *,
    COALESCE(avg_amount_30m > 0 AND amount > avg_amount_30m * 3, false) AS r1,
    COALESCE(NOT COALESCE(avg_amount_30m > 0 AND amount > avg_amount_30m * 3, false) AND amount >= 2000, false) AS r2,
    COALESCE(tx_count_5m >= 6, false) AS r3,
    COALESCE(failed_count_5m >= 3, false) AS r4,
    COALESCE(is_new_country AND amount >= 300, false) AS r5,
    COALESCE(is_new_device AND amount >= 300, false) AS r6,
    COALESCE(intl AND amount >= 500, false) AS r7
  FROM {src}
),
{p}scored AS (
  SELECT *,
    least(100, (CASE WHEN r1 THEN 30 ELSE 0 END) + (CASE WHEN r2 THEN 20 ELSE 0 END)
             + (CASE WHEN r3 THEN 25 ELSE 0 END) + (CASE WHEN r4 THEN 20 ELSE 0 END)
             + (CASE WHEN r5 THEN 15 ELSE 0 END) + (CASE WHEN r6 THEN 10 ELSE 0 END)
             + (CASE WHEN r7 THEN 10 ELSE 0 END))::BIGINT AS risk_score,
    '[' || array_to_string(list_filter([
        CASE WHEN r1 THEN '"amount_spike_vs_user_baseline"' END,
        CASE WHEN r2 THEN '"high_transaction_amount"' END,
        CASE WHEN r3 THEN '"high_velocity_transactions"' END,
        CASE WHEN r4 THEN '"failed_payment_burst"' END,
        CASE WHEN r5 THEN '"new_country_with_nontrivial_amount"' END,
        CASE WHEN r6 THEN '"new_device_with_nontrivial_amount"' END,
        CASE WHEN r7 THEN '"international_payment_risk"' END], lambda x: x IS NOT NULL), ', ') || ']' AS risk_reasons
  FROM {p}fired
),
{p}banded AS (
  SELECT *, CASE WHEN risk_score >= 85 THEN 'critical' WHEN risk_score >= 70 THEN 'high'
                 WHEN risk_score >= 40 THEN 'medium' ELSE 'low' END AS risk_band
  FROM {p}scored
)"""

# Micro-batch features and the seven rules over them.
_BATCH_SCORED = TYPED_CTES + r""",
stats AS (
  SELECT user_id, micro_batch, avg(amount) AS avg_amount_30m, count(*) AS tx_count_5m,
         count(*) FILTER (WHERE payment_status = 'failed') AS failed_count_5m
  FROM payments GROUP BY user_id, micro_batch
),
feat AS (
  SELECT p.*, s.avg_amount_30m, s.tx_count_5m, s.failed_count_5m,
         country IS DISTINCT FROM 'VN' AS is_new_country,
         COALESCE(device_id, '') LIKE '%99' AS is_new_device,
         COALESCE(is_international, false) AS intl
  FROM payments p JOIN stats s USING (user_id, micro_batch)
),
""" + RULE_CTES.format(src="feat", p="")

_SCORED_COLS = """transaction_id, event_time, user_id, device_id, country, merchant_id, amount, currency,
       payment_status, is_international, risk_score, risk_band, risk_reasons"""

NORMALIZE_PAYMENTS_SQL = "WITH " + TYPED_CTES + """
SELECT "partition", "offset", "timestamp", transaction_id, event_time, user_id, device_id, country, merchant_id,
       amount, currency, payment_status, is_international
FROM typed"""

VALID_PAYMENTS_SQL = "WITH " + TYPED_CTES + """
SELECT "partition", "offset", "timestamp", transaction_id, event_time, user_id, device_id, country, merchant_id,
       amount, currency, payment_status, is_international
FROM valid"""

DEDUP_PAYMENTS_SQL = "WITH " + TYPED_CTES + """
SELECT transaction_id, event_time, user_id, device_id, country, merchant_id, amount, currency, payment_status,
       is_international, arrival_time, "partition", "offset"
FROM payments"""

DUPLICATE_DELIVERIES_SQL = "WITH " + TYPED_CTES + """
SELECT transaction_id, count(*) AS copies, count(DISTINCT value) AS distinct_bodies,
       min("timestamp") AS first_arrival, max("timestamp") AS last_arrival
FROM valid GROUP BY transaction_id HAVING count(*) >= 2"""

QUARANTINE_REJECTED_MESSAGES_SQL = "WITH " + TYPED_CTES + """
SELECT "partition", "offset", "timestamp", value,
       CASE WHEN NOT is_obj THEN 'unreadable'
            WHEN transaction_id IS NULL THEN 'missing_transaction_id'
            WHEN user_id IS NULL THEN 'missing_user_id'
            ELSE 'bad_event_time' END AS reason
FROM typed
WHERE NOT is_obj OR transaction_id IS NULL OR user_id IS NULL OR event_time IS NULL"""

PAYMENT_FLAGS_SQL = "WITH " + TYPED_CTES + """
SELECT transaction_id, country IS DISTINCT FROM 'VN' AS is_new_country,
       COALESCE(device_id, '') LIKE '%99' AS is_new_device, country <> 'VN' AS derived_international
FROM payments"""

USER_BATCH_STATS_SQL = "WITH " + TYPED_CTES + """
SELECT user_id, micro_batch, avg(amount) AS avg_amount_30m, count(*) AS tx_count_5m,
       count(*) FILTER (WHERE payment_status = 'failed') AS failed_count_5m
FROM payments GROUP BY user_id, micro_batch"""

BATCH_FEATURES_SQL = "WITH " + _BATCH_SCORED + """
SELECT transaction_id, amount, avg_amount_30m, tx_count_5m, failed_count_5m, is_new_country, is_new_device,
       intl AS is_international
FROM feat"""

RISK_SCORE_RULES_SQL = "WITH " + _BATCH_SCORED + """
SELECT transaction_id, risk_score, risk_band, risk_reasons FROM banded"""

BATCH_RESCORING_SQL = "WITH " + _BATCH_SCORED + f"""
SELECT {_SCORED_COLS} FROM banded"""

RULE_HIT_COUNTS_SQL = "WITH " + _BATCH_SCORED + """
SELECT * FROM (VALUES
  ('amount_spike_vs_user_baseline', 30::BIGINT, (SELECT count(*) FILTER (WHERE r1) FROM banded)),
  ('high_transaction_amount', 20::BIGINT, (SELECT count(*) FILTER (WHERE r2) FROM banded)),
  ('high_velocity_transactions', 25::BIGINT, (SELECT count(*) FILTER (WHERE r3) FROM banded)),
  ('failed_payment_burst', 20::BIGINT, (SELECT count(*) FILTER (WHERE r4) FROM banded)),
  ('new_country_with_nontrivial_amount', 15::BIGINT, (SELECT count(*) FILTER (WHERE r5) FROM banded)),
  ('new_device_with_nontrivial_amount', 10::BIGINT, (SELECT count(*) FILTER (WHERE r6) FROM banded)),
  ('international_payment_risk', 10::BIGINT, (SELECT count(*) FILTER (WHERE r7) FROM banded))
) AS t(rule_code, points, hits)"""

SCORED_BAND_COUNTS_SQL = "WITH " + _BATCH_SCORED + """
SELECT b.risk_band, count(s.risk_band) AS payments, count(*) FILTER (WHERE s.risk_score >= 75) AS alerts
FROM (VALUES ('low'), ('medium'), ('high'), ('critical')) AS b(risk_band)
LEFT JOIN banded s ON s.risk_band = b.risk_band
GROUP BY b.risk_band"""

# Event-time features, computed directly from their definitions with range
# self-joins (no bucketing).
# Event-time features of the rows of a CTE {src}, computed directly from their
# definitions with range self-joins (no bucketing).
EVENT_FEATURE_CTES = """
pe AS (SELECT *, epoch_us(event_time) AS us FROM {src}),
vel AS (
  SELECT a.transaction_id, count(*) AS tx_count_5m,
         count(*) FILTER (WHERE b.payment_status = 'failed') AS failed_count_5m
  FROM pe a JOIN pe b ON a.user_id = b.user_id AND b.us BETWEEN a.us - 300000000 AND a.us
  GROUP BY a.transaction_id
),
base AS (
  SELECT a.transaction_id, avg(b.amount) AS avg_amount_30m
  FROM pe a JOIN pe b ON a.user_id = b.user_id AND b.us BETWEEN a.us - 1800000000 AND a.us
  GROUP BY a.transaction_id
),
seen AS (
  SELECT transaction_id,
    country IS NOT NULL AND row_number() OVER (PARTITION BY user_id, country ORDER BY event_time, transaction_id) = 1
      AS is_new_country,
    device_id IS NOT NULL AND row_number() OVER (PARTITION BY user_id, device_id ORDER BY event_time, transaction_id) = 1
      AS is_new_device
  FROM {src}
)"""

_EVENT_TIME = TYPED_CTES + ",\n" + EVENT_FEATURE_CTES.format(src="payments")

ROLLING_VELOCITY_SQL = "WITH " + _EVENT_TIME + """
SELECT p.transaction_id, p.user_id, p.event_time, v.tx_count_5m, v.failed_count_5m
FROM payments p JOIN vel v USING (transaction_id)"""

ROLLING_BASELINE_SQL = "WITH " + _EVENT_TIME + """
SELECT p.transaction_id, p.user_id, p.event_time, b.avg_amount_30m
FROM payments p JOIN base b USING (transaction_id)"""

FIRST_SEEN_FLAGS_SQL = "WITH " + _EVENT_TIME + """
SELECT p.transaction_id, p.user_id, s.is_new_country, s.is_new_device
FROM payments p JOIN seen s USING (transaction_id)"""

FAILURE_STREAKS_SQL = "WITH " + TYPED_CTES + """,
o AS (
  SELECT transaction_id, user_id, COALESCE(payment_status = 'failed', false) AS failed,
         row_number() OVER (PARTITION BY user_id ORDER BY event_time, transaction_id) AS rn
  FROM payments
),
b AS (
  SELECT *, max(CASE WHEN NOT failed THEN rn END)
              OVER (PARTITION BY user_id ORDER BY rn ROWS UNBOUNDED PRECEDING) AS last_ok
  FROM o
)
SELECT transaction_id, user_id, CASE WHEN failed THEN rn - COALESCE(last_ok, 0) ELSE 0 END AS failure_streak
FROM b"""

_EVENT_TIME_SCORED = _EVENT_TIME + r""",
efeat AS (
  SELECT p.*, b.avg_amount_30m, v.tx_count_5m, v.failed_count_5m, s.is_new_country, s.is_new_device,
         COALESCE(p.is_international, false) AS intl
  FROM payments p JOIN vel v USING (transaction_id) JOIN base b USING (transaction_id) JOIN seen s USING (transaction_id)
),
""" + RULE_CTES.format(src="efeat", p="")

EVENT_TIME_SCORING_SQL = "WITH " + _EVENT_TIME_SCORED + f"""
SELECT {_SCORED_COLS} FROM banded"""

EVENT_TIME_ALERTS_SQL = "WITH " + _EVENT_TIME_SCORED + f"""
SELECT {_SCORED_COLS} FROM banded WHERE risk_score >= 75"""

# Watermark of each hourly micro-batch and the fate of each record.
ARRIVAL_CTES = TYPED_CTES + r""",
vb AS (SELECT *, to_timestamp((epoch_us("timestamp") // 3600000000) * 3600) AS mb FROM valid),
mbmax AS (SELECT mb, max(epoch_us(event_time) // 1000) AS max_ms FROM vb GROUP BY mb),
marks AS (
  SELECT mb, make_timestamp((max(max_ms) OVER (ORDER BY mb ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                            - 600000) * 1000) AS wm_naive
  FROM mbmax
),
fated AS (
  SELECT vb.*, m.wm_naive AT TIME ZONE 'UTC' AS watermark,
         COALESCE(vb.event_time <= (m.wm_naive AT TIME ZONE 'UTC'), false) AS is_late
  FROM vb JOIN marks m USING (mb)
)"""

LATE_PAYMENTS_SQL = "WITH " + ARRIVAL_CTES + """
SELECT "partition", "offset", transaction_id, user_id, event_time, "timestamp" AS arrival_time, watermark,
       (epoch_us(watermark) - epoch_us(event_time)) / 1e6 AS lateness_s
FROM fated WHERE is_late"""

INGEST_QUALITY_DAILY_SQL = "WITH " + ARRIVAL_CTES + """,
adm AS (
  SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY "timestamp", "partition", "offset") AS rk
  FROM fated WHERE NOT is_late
),
fates AS (
  SELECT "timestamp", 'rejected' AS fate FROM typed
  WHERE transaction_id IS NULL OR user_id IS NULL OR event_time IS NULL
  UNION ALL SELECT "timestamp", 'late' FROM fated WHERE is_late
  UNION ALL SELECT "timestamp", CASE WHEN rk = 1 THEN 'admitted' ELSE 'repeat' END FROM adm
)
SELECT CAST("timestamp" AT TIME ZONE 'UTC' AS DATE) AS broker_date, count(*) AS records,
       count(*) FILTER (WHERE fate = 'rejected') AS rejected, count(*) FILTER (WHERE fate = 'late') AS late,
       count(*) FILTER (WHERE fate = 'repeat') AS repeats, count(*) FILTER (WHERE fate = 'admitted') AS admitted
FROM fates GROUP BY 1"""

# Monitoring over the hot table.
_RECENT = f"""
recent AS (
  SELECT transaction_id, event_time, user_id, country, amount, payment_status, risk_score, risk_band
  FROM scored_transactions
  WHERE event_time >= TIMESTAMPTZ '{MONITORING_AS_OF}' - INTERVAL 6 HOUR
),
latest AS (
  SELECT * FROM recent ORDER BY event_time DESC, transaction_id ASC LIMIT 50000
)"""

RECENT_TRANSACTIONS_SQL = "WITH " + _RECENT + "\nSELECT * FROM recent"

LATEST_TRANSACTIONS_SQL = "WITH " + _RECENT + "\nSELECT * FROM latest"

RISK_KPIS_SQL = "WITH " + _RECENT + """
SELECT count(*) AS transactions, count(*) FILTER (WHERE risk_score >= 75) AS high_risk,
       COALESCE(100.0 * count(*) FILTER (WHERE risk_score >= 75) / NULLIF(count(*), 0), 0) AS high_risk_pct,
       avg(risk_score) AS avg_risk_score
FROM latest"""

RISK_KPIS_UNCAPPED_SQL = "WITH " + _RECENT + """
SELECT count(*) AS transactions, count(*) FILTER (WHERE risk_score >= 75) AS high_risk,
       COALESCE(100.0 * count(*) FILTER (WHERE risk_score >= 75) / NULLIF(count(*), 0), 0) AS high_risk_pct,
       avg(risk_score) AS avg_risk_score
FROM recent"""

BAND_DISTRIBUTION_SQL = "WITH " + _RECENT + """
SELECT risk_band, count(*) AS rows FROM latest GROUP BY risk_band"""

COUNTRY_RISK_SQL = "WITH " + _RECENT + """
SELECT country, avg(risk_score) AS avg_risk_score FROM latest WHERE country IS NOT NULL GROUP BY country"""

TOP_RISK_COUNTRIES_SQL = "WITH " + _RECENT + """
SELECT CAST(row_number() OVER (ORDER BY avg_risk_score DESC, country ASC) AS INTEGER) AS rank, country, avg_risk_score
FROM (SELECT country, avg(risk_score) AS avg_risk_score FROM latest WHERE country IS NOT NULL GROUP BY country)
ORDER BY rank LIMIT 10"""

RECENT_HIGH_RISK_SQL = "WITH " + _RECENT + """
SELECT * FROM latest WHERE risk_score >= 75 ORDER BY event_time DESC, transaction_id ASC LIMIT 100"""

DAILY_RISK_SUMMARY_SQL = """
SELECT CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS event_date, count(*) AS transactions,
       count(*) FILTER (WHERE risk_score >= 75) AS alerts, count(DISTINCT user_id) AS users,
       avg(risk_score) AS avg_risk_score
FROM scored_transactions GROUP BY 1"""

ALERTS_FROM_SCORED_SQL = f"""
SELECT {_SCORED_COLS} FROM scored_transactions WHERE risk_score >= 75"""

# Lifecycle at the nightly run.
CANDIDATES_CTES = f"""
candidates AS (
  SELECT {_SCORED_COLS}
  FROM scored_transactions
  WHERE CAST(event_time AT TIME ZONE 'UTC' AS DATE) < CAST(TIMESTAMPTZ '{NIGHTLY_AS_OF}' AT TIME ZONE 'UTC' AS DATE) - 29
),
rollup AS (
  SELECT CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS profile_date, user_id, count(*) AS total_transactions,
         sum(amount) AS total_amount, avg(amount) AS avg_amount, max(risk_score) AS max_risk_score,
         count(*) FILTER (WHERE risk_score >= 75) AS fraud_alert_count,
         string_agg(DISTINCT country, ',' ORDER BY country) AS countries_used,
         TIMESTAMPTZ '{NIGHTLY_AS_OF}' AS created_at
  FROM candidates GROUP BY 1, 2
)"""

ARCHIVE_CANDIDATES_SQL = "WITH " + CANDIDATES_CTES + "\nSELECT * FROM candidates"

MIRROR_ARCHIVE_SQL = "WITH " + CANDIDATES_CTES + """
SELECT *, strftime(CAST(event_time AT TIME ZONE 'UTC' AS DATE), '%Y') AS year,
       strftime(CAST(event_time AT TIME ZONE 'UTC' AS DATE), '%m') AS month,
       strftime(CAST(event_time AT TIME ZONE 'UTC' AS DATE), '%d') AS day
FROM candidates"""

ARCHIVE_MANIFEST_SQL = "WITH " + CANDIDATES_CTES + """
SELECT strftime(d, '%Y') AS year, strftime(d, '%m') AS month, strftime(d, '%d') AS day, count(*) AS rows
FROM (SELECT CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS d FROM candidates) GROUP BY d"""

DAILY_PROFILES_ROLLUP_SQL = "WITH " + CANDIDATES_CTES + "\nSELECT * FROM rollup"

AFFECTED_DATES_SQL = "WITH " + CANDIDATES_CTES + "\nSELECT DISTINCT profile_date FROM rollup"

REBUILD_PROFILES_FROM_ARCHIVE_SQL = f"""
SELECT CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS profile_date, user_id, count(*) AS total_transactions,
       sum(amount) AS total_amount, avg(amount) AS avg_amount, max(risk_score) AS max_risk_score,
       count(*) FILTER (WHERE risk_score >= 75) AS fraud_alert_count,
       string_agg(DISTINCT country, ',' ORDER BY country) AS countries_used,
       TIMESTAMPTZ '{NIGHTLY_AS_OF}' AS created_at
FROM archived_transactions GROUP BY 1, 2"""

VERIFY_CTES = f"""
hot AS (
  SELECT CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS event_date, transaction_id FROM scored_transactions
  WHERE CAST(event_time AT TIME ZONE 'UTC' AS DATE) < CAST(TIMESTAMPTZ '{NIGHTLY_AS_OF}' AT TIME ZONE 'UTC' AS DATE) - 29
),
arch AS (
  SELECT make_date(CAST(year AS INTEGER), CAST(month AS INTEGER), CAST(day AS INTEGER)) AS event_date, transaction_id
  FROM archived_transactions
),
verified AS (
  SELECT h.event_date, h.hot_rows, COALESCE(a.archived_rows, 0) AS archived_rows, COALESCE(m.missing_ids, 0) AS missing_ids
  FROM (SELECT event_date, count(*) AS hot_rows FROM hot GROUP BY 1) h
  LEFT JOIN (SELECT event_date, count(*) AS archived_rows FROM arch GROUP BY 1) a USING (event_date)
  LEFT JOIN (
    SELECT event_date, count(DISTINCT transaction_id) AS missing_ids FROM hot
    WHERE (event_date, transaction_id) NOT IN (SELECT (event_date, transaction_id) FROM arch)
    GROUP BY 1
  ) m USING (event_date)
)"""

VERIFY_ARCHIVE_SQL = "WITH " + VERIFY_CTES + """
SELECT event_date, hot_rows, archived_rows, missing_ids, missing_ids = 0 AND archived_rows >= hot_rows AS complete
FROM verified"""


MERCHANT_RISK_DAILY_SQL = """
SELECT merchant_id, CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS event_date, count(*) AS payments,
       count(*) FILTER (WHERE risk_score >= 75) AS alerts, avg(risk_score) AS avg_risk_score,
       avg(CASE WHEN payment_status = 'failed' THEN 1.0 ELSE 0.0 END) AS failed_share,
       avg(CASE WHEN is_international THEN 1.0 ELSE 0.0 END) AS international_share
FROM scored_transactions GROUP BY 1, 2"""

SHARED_DEVICES_SQL = """
SELECT device_id, count(DISTINCT user_id) AS users, count(*) AS payments,
       count(*) FILTER (WHERE risk_score >= 75) AS alerts
FROM scored_transactions WHERE device_id IS NOT NULL
GROUP BY device_id HAVING count(DISTINCT user_id) >= 2"""

USER_RISK_TREND_SQL = """
WITH cur AS (
  SELECT * FROM user_daily_profiles
  QUALIFY row_number() OVER (PARTITION BY profile_date, user_id
                             ORDER BY created_at DESC, total_transactions DESC, fraud_alert_count DESC,
                                      max_risk_score DESC) = 1
)
SELECT user_id, profile_date, fraud_alert_count, max_risk_score,
       avg(fraud_alert_count) OVER w AS trailing_avg_alerts,
       fraud_alert_count - avg(fraud_alert_count) OVER w AS alert_change
FROM cur
WINDOW w AS (PARTITION BY user_id ORDER BY profile_date
             RANGE BETWEEN INTERVAL 7 DAYS PRECEDING AND INTERVAL 1 DAYS PRECEDING)"""

SCOPE_COMPARISON_SQL = "WITH " + TYPED_CTES + """,
stats AS (
  SELECT user_id, micro_batch, avg(amount) AS avg_amount_30m, count(*) AS tx_count_5m,
         count(*) FILTER (WHERE payment_status = 'failed') AS failed_count_5m
  FROM payments GROUP BY user_id, micro_batch
),
feat AS (
  SELECT p.*, s.avg_amount_30m, s.tx_count_5m, s.failed_count_5m,
         country IS DISTINCT FROM 'VN' AS is_new_country,
         COALESCE(device_id, '') LIKE '%99' AS is_new_device,
         COALESCE(is_international, false) AS intl
  FROM payments p JOIN stats s USING (user_id, micro_batch)
),""" + RULE_CTES.format(src="feat", p="b_") + ",\n" + EVENT_FEATURE_CTES.format(src="payments") + """,
efeat AS (
  SELECT p.*, b.avg_amount_30m, v.tx_count_5m, v.failed_count_5m, s.is_new_country, s.is_new_device,
         COALESCE(p.is_international, false) AS intl
  FROM payments p JOIN vel v USING (transaction_id) JOIN base b USING (transaction_id) JOIN seen s USING (transaction_id)
),""" + RULE_CTES.format(src="efeat", p="e_") + """
SELECT b.transaction_id, b.user_id, b.risk_score AS batch_score, e.risk_score AS event_time_score,
       b.risk_score - e.risk_score AS score_gap, b.risk_score >= 75 AS batch_alert, e.risk_score >= 75 AS event_time_alert
FROM b_banded b JOIN e_banded e USING (transaction_id)"""

MERCHANT_ATTACK_WINDOWS_SQL = """
WITH hourly AS (
  SELECT merchant_id, to_timestamp((epoch_us(event_time) // 3600000000) * 3600) AS hour, count(*) AS payments,
         count(*) FILTER (WHERE risk_score >= 75) AS alerts
  FROM scored_transactions GROUP BY 1, 2
),
levels AS (
  SELECT h.merchant_id, h.hour, h.payments, h.alerts, COALESCE(avg(o.alerts), 0.0) AS usual_alerts,
         COALESCE(stddev_samp(o.alerts), 0.0) AS alert_spread
  FROM hourly h LEFT JOIN hourly o ON h.merchant_id IS NOT DISTINCT FROM o.merchant_id AND h.hour <> o.hour
  WHERE h.alerts >= 3 GROUP BY ALL
)
SELECT merchant_id, hour, payments, alerts, usual_alerts, alert_spread FROM levels
WHERE alerts >= 3 AND alerts > usual_alerts + 3.0 * alert_spread"""
