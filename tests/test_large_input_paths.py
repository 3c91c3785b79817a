"""The paths taken for large tables give the same results."""

import datetime as dt
import itertools
import random

from ledgerlens.operators import calls, ordered, sequences
from ledgerlens.operators.pending import PendingDates
from ledgerlens.plans import incremental
from ledgerlens.session import fresh_dir
from tests.test_samples import RUN_AT, sample_calls

DATES = [dt.date(2022, 1, 20), dt.date(2022, 1, 18), dt.date(2022, 1, 18), None, dt.date(2030, 1, 1)]


def test_long_pending_list_joins_instead_of_listing(spark):
    c = sample_calls(spark)
    pending = spark.createDataFrame([(d,) for d in DATES], "call_date date")
    small = PendingDates.snapshot(pending)
    large = PendingDates.snapshot(pending, max_inline=1)
    assert small.dates is not None and large.dates is None
    for fn in (calls.stat_oper, calls.stat_total):
        assert [tuple(r) for r in fn(c, small, RUN_AT).collect()] == [tuple(r) for r in fn(c, large, RUN_AT).collect()]
    a = sorted(map(tuple, calls.pending_date_status(c, small).collect()))
    b = sorted(map(tuple, calls.pending_date_status(c, large).collect()))
    assert a == b
    assert calls.calls_on_pending_dates(c, large).count() == calls.calls_on_pending_dates(c, small).count() == 14


def test_many_late_dates_come_back_as_a_frame(spark, monkeypatch):
    c = sample_calls(spark)
    monkeypatch.setattr(incremental, "MAX_LISTED_DATES", 1)
    late = incremental.dates_received_after(c, dt.datetime(2022, 1, 1))
    assert not isinstance(late, list) and late.count() == 4
    history = fresh_dir(spark, "test-history-frame")
    incremental.refresh_history(c, late, history, RUN_AT)
    assert incremental.read_history(spark, history).count() == 10


def test_no_segment_of_a_series_outgrows_its_bound(spark, monkeypatch):
    """One series holds a third of the rows, others some hundreds each; all of them lie in stretches of their own."""
    draw = random.Random(1)
    owners = [0] * 4000 + [1 + i // 400 for i in range(4000)] + [100 + i // 5 for i in range(4000)]
    rows = [(owner, 7 * pos + draw.randrange(7), draw.choice([-2, -1, 0, None, 1, 5])) for pos, owner in enumerate(owners)]
    points = spark.createDataFrame(rows + rows[:50], "series_id long, pos long, value int").repartition(5).cache()
    queries = (sequences.series_profile, sequences.adjacent_pairs, sequences.sign_change_events, sequences.sign_runs, sequences.overdraft_periods)
    expected = [sorted(map(str, q(points, n_buckets=1).collect())) for q in queries]
    monkeypatch.setattr(ordered, "ROWS_PER_BUCKET", 60)
    sizes = sequences.with_segments(points, "series_id", 12).groupBy("series_id", "_seg").count().collect()
    assert max(r["count"] for r in sizes) <= 2 * 60 and len(sizes) < 800 + 3 * 8000 / 60
    assert [sorted(map(str, q(points, n_buckets=12).collect())) for q in queries] == expected
