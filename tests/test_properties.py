"""Property tests: the distributed operators agree with brute force on random small inputs."""

import bisect
import datetime as dt
import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ledgerlens.operators import batching, sequences

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
BASE = dt.date(2023, 1, 1)

log_rows = st.lists(
    st.tuples(st.one_of(st.none(), st.integers(0, 30)), st.one_of(st.none(), st.integers(0, 12))),
    min_size=0, max_size=60,
)


def to_log(spark, rows):
    data = [(i, BASE + dt.timedelta(days=d) if d is not None else None) for i, d in rows]
    return spark.createDataFrame(data, "entry_id long, entry_date date")


def brute_ids(rows):
    clean = [(i, d) for i, d in rows if i is not None and d is not None]
    return sorted({a for a, da in clean if any(b < a and db > da for b, db in clean)})


def brute_lnds(rows):
    seq = [d for _, d in sorted((i, d) for i, d in rows if i is not None and d is not None)]
    tails = []
    for x in seq:
        k = bisect.bisect_right(tails, x)
        if k == len(tails):
            tails.append(x)
        else:
            tails[k] = x
    return len(seq), len(seq) - len(tails)


def brute_flips(values):
    signs = [1 if v > 0 else -1 for v in values if v is not None and v != 0]
    return sum(1 for a, b in zip(signs, signs[1:]) if a != b)


series_rows = st.lists(
    st.tuples(st.integers(0, 3), st.one_of(st.none(), st.integers(-3, 3))), min_size=1, max_size=80)


@SETTINGS
@given(series_rows, st.integers(1, 9))
def test_sign_changes_match_brute_force(spark, rows, buckets):
    data = [(sid, pos, v) for pos, (sid, v) in enumerate(rows)]
    pts = spark.createDataFrame(data, "series_id long, pos long, value int")
    got = {r[0]: r[1] for r in sequences.sign_changes(pts, n_buckets=buckets).collect()}
    want = {sid: brute_flips([v for s, _, v in data if s == sid]) for sid in {s for s, _, _ in data}}
    assert got == want
    total = sequences.sign_changes_total(pts, n_buckets=buckets).first()[0]
    assert total == brute_flips([v for _, _, v in data])
    runs = sequences.sign_runs(pts, n_buckets=buckets).groupBy("series_id").count().collect()
    for r in runs:
        assert r["count"] == want[r["series_id"]] + 1
    events = sequences.sign_change_events(pts, n_buckets=buckets).count()
    assert events == sum(want.values())
    pairs = sequences.adjacent_pairs(pts, n_buckets=buckets).count()
    assert pairs == len(data) - len(want)


@SETTINGS
@given(st.lists(st.integers(0, 10_000), min_size=0, max_size=50, unique=True), st.integers(1, 5),
       st.integers(1, 6))
def test_batch_numbers_do_not_depend_on_layout(spark, positions, size, buckets):
    random.shuffle(positions)
    q = spark.createDataFrame([(p, 1) for p in positions], "pos long, value int").repartition(3)
    got = sorted((r["pos"], r["batch_no"]) for r in batching.assign_batches(q, size, n_buckets=buckets).collect())
    want = [(p, i // size) for i, p in enumerate(sorted(positions))]
    assert got == want


def test_fine_bucket_map_is_monotone(spark):
    from pyspark.sql import functions as F

    from ledgerlens.operators.ordered import OrderedBuckets

    b = OrderedBuckets([10, 20, 1000], fine=8, low=-5, high=5000, kind="number")
    assert b.count == 32
    got = [r[1] for r in spark.range(-40, 6000, 7).select("id", b.expr(F.col("id")).alias("b")).orderBy("id").collect()]
    assert got == sorted(got) and 0 <= got[0] and got[-1] < 32 and len(set(got)) >= 15
    days = OrderedBuckets([dt.date(2023, 2, 1)], fine=4, low=dt.date(2023, 1, 1), high=dt.date(2023, 3, 1), kind="date")
    dates = spark.range(0, 70).select(F.date_add(F.lit(dt.date(2022, 12, 30)), F.col("id").cast("int")).alias("d"))
    got = [r[1] for r in dates.select("d", days.expr(F.col("d")).alias("b")).orderBy("d").collect()]
    assert got == sorted(got) and set(got) <= set(range(8))
