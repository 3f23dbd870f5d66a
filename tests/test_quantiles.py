"""Approximate lateness quantiles: each one is a real value of its day with a rank close to q * rows."""

from __future__ import annotations

import bisect

from riskline.plans import duckdb_sql as sql
from riskline.plans import jobs
from tests.frames import duck_rows


def test_lateness_quantiles_rank_error(spark, medium_dir):
    got = {r["broker_date"]: r for r in jobs.approx_lateness_quantiles(spark, medium_dir).collect()}
    lateness = duck_rows("WITH " + sql.TYPED_CTES + """
        SELECT CAST("timestamp" AT TIME ZONE 'UTC' AS DATE) AS d,
               (epoch_us("timestamp") - epoch_us(event_time)) / 1e6 AS s
        FROM valid""", medium_dir)
    by_day: dict = {}
    for day, value in lateness:
        by_day.setdefault(day, []).append(value)
    assert set(got) == set(by_day)
    for day, values in by_day.items():
        values.sort()
        n = len(values)
        row = got[day]
        assert row["rows"] == n
        assert abs(row["max_s"] - values[-1]) < 1e-9
        for q, name in ((0.5, "p50_s"), (0.9, "p90_s"), (0.99, "p99_s")):
            v = row[name]
            lo = bisect.bisect_left(values, v - 1e-9)
            hi = bisect.bisect_right(values, v + 1e-9)
            assert hi > lo, (day, name, v)
            assert min(abs(rank - q * n) for rank in range(lo + 1, hi + 1)) <= 0.01 * n + 1, (day, name)
