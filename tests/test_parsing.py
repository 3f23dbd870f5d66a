"""Parsing and typing of dirty topic records."""

from __future__ import annotations

from pyspark.sql import functions as F

import datetime as dt
import json

from riskline.operators import ingest

# A made-up payment body in the wire format, used as the base of every case.
BASE = {"transaction_id": "t1", "event_time": "2024-01-01T10:00:00.123456+00:00", "user_id": "u_0007",
        "device_id": "d_0199", "country": "JP", "merchant_id": "m_004", "amount": 812.5, "currency": "USD",
        "payment_status": "failed", "is_international": "true"}


def _records(spark, bodies):
    rows = [(None, None if b is None else b.encode("utf-8"), "payments_raw", 0, i,
             dt.datetime(2024, 1, 1, 10, 0, i % 60), 1) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, "
                                       "timestamp TIMESTAMP, timestampType INT")


def _with(**changes):
    body = dict(BASE)
    for k, v in changes.items():
        if v is ...:
            body.pop(k)
        else:
            body[k] = v
    return json.dumps(body)


def test_unreadable_and_missing_fields_are_rejected_with_reasons(spark):
    # Deliberately broken bodies, made up for the test.
    bodies = ["{bad", "[1]", "", None, '{"transaction_id": "x", "event_ti', _with(transaction_id=...),
              _with(user_id=None), _with(event_time="nope"), _with(event_time=""), json.dumps(BASE)]
    rejected = {r["offset"]: r["reason"] for r in ingest.rejected_messages(_records(spark, bodies)).collect()}
    assert rejected == {0: "unreadable", 1: "unreadable", 2: "unreadable", 3: "unreadable", 4: "unreadable",
                        5: "missing_transaction_id", 6: "missing_user_id", 7: "bad_event_time", 8: "bad_event_time"}
    valid = ingest.typed_valid_payments(_records(spark, bodies)).collect()
    assert [r["offset"] for r in valid] == [9]


def test_field_typing(spark):
    bodies = [_with(event_time="2024-01-01T07:00:00.123456+07:00"), _with(user_id="", amount=-5),
              _with(amount="12.50"), _with(amount="abc"), _with(amount="NaN"), _with(amount=...),
              _with(is_international=True), _with(is_international="True"), _with(is_international="1"),
              _with(is_international=...), _with(country=...), _with(device_id=...), _with(channel="app", note="héllo"),
              _with(event_time="2024-01-01 10:00:00"), _with(event_time="2024-01-01"),
              _with(event_time="2024-01-01T10:00:00.1234567Z"), _with(amount="inf"), _with(amount="1e3")]
    rows = {r["offset"]: r for r in ingest.normalize_payments(ingest.parse_payments(_records(spark, bodies))).collect()}
    assert rows[0]["event_time"] == dt.datetime(2024, 1, 1, 0, 0, 0, 123456)
    assert rows[1]["user_id"] == "" and rows[1]["amount"] == -5.0
    assert rows[2]["amount"] == 12.5
    assert rows[3]["amount"] is None and rows[4]["amount"] is None and rows[5]["amount"] is None
    assert rows[6]["is_international"] is True
    assert rows[7]["is_international"] is False and rows[8]["is_international"] is False
    assert rows[9]["is_international"] is None
    assert rows[10]["country"] is None and rows[11]["device_id"] is None
    assert rows[12]["transaction_id"] == "t1"
    assert rows[13]["event_time"] == dt.datetime(2024, 1, 1, 10, 0, 0)
    assert rows[14]["event_time"] is None and rows[15]["event_time"] is None
    assert rows[16]["amount"] is None and rows[17]["amount"] == 1000.0


def test_only_one_whole_object_is_readable(spark):
    from riskline.functions.parsing import parse_body

    # Deliberately broken bodies, made up for this test.
    one = '{"user_id": "u"}'
    broken = [one + " junk", one + one, one + "," + one, one + "]", one + "],[" + one, "[" + one + "]", "[1]", "1", '"x"', "null",
              "", " ", "{bad", '{"user_id": "u"', "{'user_id': 'u'}", ",", "]", None]
    good = [one, f" {one}\n", "{}", '{"user_id": {"a": [1, "]"]}}', '{"note": "}] ,{}"}']
    frame = spark.createDataFrame([(i, b) for i, b in enumerate(good + broken)], "i int, body string")
    rows = frame.orderBy("i").select(parse_body(F.col("body")).isNotNull()).collect()
    assert [r[0] for r in rows] == [True] * len(good) + [False] * len(broken)


def test_text_that_is_not_json_or_has_a_final_newline(spark):
    from riskline.functions.parsing import parse_amount, parse_body, parse_event_time
    from riskline.functions.timeutil import utc_date

    # Deliberately broken bodies, made up for this test.
    bodies = spark.createDataFrame([("{'user_id': 'u'}",), ('{"user_id": "u", "amount": NaN}',), ('{"user_id": "u"}',)], "body string")
    rows = bodies.select(parse_body(F.col("body"))["user_id"]).collect()
    assert [r[0] for r in rows] == [None, None, "u"]
    odd = spark.createDataFrame([("5\n", "2026-12-18T00:00:00Z\n")], "amount string, time string")
    assert tuple(odd.select(parse_amount(F.col("amount")), parse_event_time(F.col("time"))).first()) == (None, None)
    last = spark.sql("select timestamp'9999-12-31 23:59:59.999999' t").select(utc_date(F.col("t")).cast("string")).first()
    assert last[0] == "9999-12-31"
