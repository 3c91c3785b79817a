"""Small sample inputs with results worked out by hand."""

import datetime as dt

from ledgerlens.operators import batching, calls, sequences
from ledgerlens.operators.pending import PendingDates

D = dt.date
RUN_AT = dt.datetime(2024, 2, 1, 9, 5, 7)
STAMP = "01.02.2024 09:05:07"


SEQUENCES = [
    ([1, -2, 3, 3, 4, -2, -2, -3, 1], 4),
    ([0, 0, 1, 0, 0, 1, 0, 1], 0),
    ([1, 0, -1], 1),
    ([1, 0, -1, 0, 0, 0, -1], 1),
]


def test_sign_change_samples(spark):
    points, lists = [], []
    pos = 0
    for sid, (values, _) in enumerate(SEQUENCES):
        for v in values:
            points.append((sid, pos, v))
            pos += 1
        lists.append((sid, values))
    pdf = spark.createDataFrame(points, "series_id long, pos long, value int")
    got = {r[0]: r[1] for r in sequences.sign_changes(pdf).collect()}
    assert got == {sid: want for sid, (_, want) in enumerate(SEQUENCES)}
    ldf = spark.createDataFrame(lists, "list_id long, vals array<int>")
    got_arr = {r[0]: r[1] for r in sequences.sign_changes_array(ldf).collect()}
    assert got_arr == got


def test_batched_map_sample(spark):
    queue = spark.createDataFrame([(i, i) for i in range(1, 13)], "pos long, value int")
    out = batching.batched_map(queue, size=4).collect()
    assert [r["result"] for r in out] == [100 * i for i in range(1, 13)]
    assert [r["batch_no"] for r in out] == [0] * 4 + [1] * 4 + [2] * 4


CALLS = [
    ("2022-01-20", "ERCERCER", "rec_12536123.wav", 134), ("2022-01-20", "34FEWEC3", "rec_89372934.wav", 134),
    ("2022-01-20", "ERC34F3E", "rec_56756775.wav", 134), ("2022-01-20", "ERCJNER8", "rec_32454565.wav", 128),
    ("2022-01-20", "ERLHCRE8", "rec_34545567.wav", 125), ("2022-01-20", "LKECRE9C", "rec_23434564.wav", 125),
    ("2022-01-19", "LJC8ER24", "rec_65778978.wav", 127), ("2022-01-19", "KJNDFC94", "rec_34545766.wav", 128),
    ("2022-01-19", "KJDC9833", "rec_34545656.wav", 125), ("2022-01-19", "JHB38743", "rec_23434545.wav", 125),
    ("2022-01-19", "U7JH76H5", "rec_56767876.wav", 127), ("2022-01-18", "34F345F4", "rec_56567678.wav", 134),
    ("2022-01-18", "WED34F45", "rec_34534534.wav", 134), ("2022-01-18", "W3D34F56", "rec_56756767.wav", 134),
    ("2022-01-18", "WF435F55", "rec_23434534.wav", 116), ("2022-01-17", "NKDBUS83", "rec_13434876.wav", 134),
    ("2022-01-17", "NBE83642", "rec_13434468.wav", 116), ("2022-01-17", "NVID49DF", "rec_13434111.wav", 134),
]


def sample_calls(spark, extra=()):
    rows = [(D.fromisoformat(d) if d else None, c, a, o, dt.datetime(2022, 1, 21))
            for d, c, a, o in list(CALLS) + list(extra)]
    return spark.createDataFrame(rows, "call_date date, call_id string, audio_file string, oper_id int, "
                                       "received_at timestamp_ntz")


def pending(spark, dates):
    df = spark.createDataFrame([(d,) for d in dates], "call_date date")
    return PendingDates.snapshot(df)


def test_statistics_sample(spark):
    c = sample_calls(spark)
    p = pending(spark, [D(2022, 1, 20), D(2022, 1, 18)])
    total = [tuple(r) for r in calls.stat_total(c, p, RUN_AT).collect()]
    assert total == [(D(2022, 1, 20), 6, STAMP), (D(2022, 1, 18), 4, STAMP)]
    oper = [tuple(r) for r in calls.stat_oper(c, p, RUN_AT).collect()]
    assert oper == [
        (D(2022, 1, 20), 134, 3, STAMP), (D(2022, 1, 20), 128, 1, STAMP), (D(2022, 1, 20), 125, 2, STAMP),
        (D(2022, 1, 18), 134, 3, STAMP), (D(2022, 1, 18), 116, 1, STAMP),
    ]
