"""Estimates meet their accuracy bounds against exact values computed by brute force."""

import datetime as dt
from collections import defaultdict

import pytest
from ledgerlens.plans import reports
from tests.compare import duck


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


def test_distinct_call_ids_within_two_percent(spark, sf001, con):
    exact = dict(con.sql("SELECT call_date, count(DISTINCT call_id) FROM calls "
                         "WHERE call_date IS NOT NULL AND call_id IS NOT NULL GROUP BY 1").fetchall())
    got = {r[0]: r[1] for r in reports.approx_distinct_call_ids(spark, sf001).collect()}
    assert set(got) == set(exact)
    for d, n in exact.items():
        assert abs(got[d] - n) <= 0.02 * n, (d, got[d], n)


def test_delay_quantiles_within_five_percent(spark, sf001, con):
    rows = con.sql("SELECT call_date, epoch_us(received_at) - epoch_us(CAST(call_date AS TIMESTAMP)) "
                   "FROM calls WHERE call_date IS NOT NULL").fetchall()
    by_date = defaultdict(list)
    for d, us in rows:
        by_date[d].append(us / 3.6e9)
    got = {r[0]: r for r in reports.approx_arrival_delay_quantiles(spark, sf001).collect()}
    assert set(got) == set(by_date)
    for d, values in by_date.items():
        values.sort()
        for name, pct in (("p50", 50), ("p90", 90), ("p99", 99)):
            rank = (len(values) * pct + 99) // 100
            exact = values[rank - 1]
            assert abs(got[d][name] - exact) <= 0.05 * abs(exact) + 1e-9, (d, name, got[d][name], exact)


def test_heavy_hitters_bounds(spark, sf001, con):
    shares = dict(con.sql("SELECT oper_id, count(*) / sum(count(*)) OVER () FROM calls "
                          "WHERE oper_id IS NOT NULL GROUP BY 1").fetchall())
    got = {r[0]: r[1] for r in reports.heavy_hitter_operators(spark, sf001).collect()}
    for op, share in shares.items():
        if share >= 0.01:
            assert op in got and abs(got[op] - share) <= 0.05 * share
        if share < 0.009:
            assert op not in got


def test_forecast_beats_repeating_last_week(spark, sf001, con):
    cutoff = dt.date(2023, 4, 17)
    daily = dict(((o, d), n) for o, d, n in con.sql(
        "SELECT oper_id, call_date, count(*) FROM calls WHERE oper_id IS NOT NULL AND call_date IS NOT NULL "
        "GROUP BY 1, 2").fetchall())
    fc = reports.daily_volume_forecast(spark, sf001).collect()
    opers = {o for (o, d) in daily if d < cutoff}
    assert {r["oper_id"] for r in fc} == opers
    assert len(fc) == 14 * len(opers)
    ours = naive = 0.0
    for r in fc:
        actual = daily.get((r["oper_id"], r["date"]), 0)
        assert r["forecast"] >= 0
        ours += abs(r["forecast"] - actual)
        naive += abs(daily.get((r["oper_id"], r["date"] - dt.timedelta(days=7)), 0) - actual)
    assert ours <= naive, (ours, naive)


@pytest.mark.parametrize("folder", ["sf0001", "sf001"])
def test_final_counts_halve_the_shortfall_of_fresh_counts(spark, folder, request):
    where, now = request.getfixturevalue(folder), dt.datetime(2023, 4, 15)
    final = {d: (arrived, n) for d, arrived, n in duck(where).sql(
        "SELECT call_date, count(*) FILTER (received_at <= '2023-04-15'), count(*) FROM calls WHERE call_date < '2023-04-15' GROUP BY 1").fetchall() if arrived}
    got = {r.date: r for r in reports.final_count_estimate(spark, where, now).collect()}
    assert {d: r.arrived for d, r in got.items()} == {d: arrived for d, (arrived, _) in final.items()}
    assert all(r.estimate >= r.arrived for r in got.values())
    missing = sum(n - arrived for arrived, n in final.values())
    assert sum(abs(got[d].estimate - n) for d, (_, n) in final.items()) <= missing / 2 + len(got) / 2
