"""Clusters of vectors, periodic runs and personal data, against plain versions on small made-up rows."""

import hashlib
import random
import re
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from ledgerlens.llm import periodic_runs, personal_data, vector_clusters
from ledgerlens.llm.blocks import split_words
from ledgerlens.llm.samples import least_draws
from tests.llm.conftest import prose

VECTORS = "vec_id long, embedding array<float>, cluster string"


@pytest.mark.parametrize("axes, bits", [(2, 4), (3, 3), (5, 2)])
def test_curve_visits_neighbours_in_turn(axes, bits):
    cells = np.array([*product(range(1 << bits), repeat=axes)])
    place = vector_clusters.hilbert(cells, bits)
    assert sorted(place) == [*range(len(cells))]
    assert (abs(np.diff(cells[np.argsort(place)], axis=0)).sum(axis=1) == 1).all()


def test_box_keeps_every_nearest_centroid():
    draw = np.random.default_rng(1)
    for _ in range(200):
        points, centroids = draw.integers(-20, 20, (30, 3)) + draw.integers(-40, 40, 3), draw.integers(-40, 40, (8, 3))
        near = vector_clusters.candidates(points.min(axis=0), points.max(axis=0), centroids)
        assert set(vector_clusters.nearest(points, centroids)[0]) <= set(near)


def plain_clusters(rows, clusters, rounds, seed):
    kept = [(i, [int(np.floor(1024 * float(x))) for x in v]) for i, v, _ in rows
            if v is not None and len(v) == 64 and all(x is not None and np.isfinite(x) for x in v)]
    kept.sort(key=lambda r: (hashlib.sha256(f"{seed}:{r[0]}".encode()).hexdigest()))
    points = [v for _, v in kept]
    centroids = points[:clusters]
    for turn in range(rounds + 1):
        distances = [[sum((x - y) ** 2 for x, y in zip(p, c)) for c in centroids] for p in points]
        own = [d.index(min(d)) for d in distances]
        if turn < rounds:
            members = [[p for p, o in zip(points, own) if o == k] for k in range(len(centroids))]
            centroids = [[sum(x) // len(m) for x in zip(*m)] if m else c for m, c in zip(members, centroids)]
    return sorted((i, o, min(d)) for (i, _), o, d in zip(kept, own, distances)), centroids


def test_clusters_equal_plain_rounds(spark, monkeypatch):
    monkeypatch.setattr(vector_clusters, "BLOCK", 16)
    draw = np.random.default_rng(2)
    middles = draw.normal(size=(5, 64))
    rows = [(i, (middles[i % 5] + 0.1 * draw.normal(size=64)).tolist(), "x") for i in range(300)]
    rows += [(300 + i, rows[0][1], "x") for i in range(150)] + [rows[7], rows[7]]
    rows += [(900, None, "x"), (901, [], "x"), (902, [1.0] * 63, "x"), (903, [None] + [1.0] * 63, "x"), (904, [float("nan")] * 64, "x"), (905, [float("inf")] * 64, "x")]
    table = spark.createDataFrame(rows, VECTORS).repartition(5)
    found, centroids = vector_clusters.cluster(table, clusters=6, rounds=4, seed=9)
    rows = [(i, None if v is None else [None if x is None else float(np.float32(x)) for x in v], c) for i, v, c in rows]
    expected, middles = plain_clusters(rows, 6, 4, 9)
    assert sorted(map(tuple, found.collect())) == expected and centroids.tolist() == middles


def test_clusters_of_few_and_of_no_vectors(spark):
    few = spark.createDataFrame([(1, [0.5] * 64, ""), (None, [3e30] * 64, "")], VECTORS)
    assert sorted((r["cluster"], r["distance"]) for r in vector_clusters.cluster(few)[0].collect()) == [(0, 0), (1, 0)]
    assert vector_clusters.cluster(few.where("vec_id = 5"))[0].count() == 0


def plain_runs(words):
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(6, 4 * period):
                found.setdefault((start, length), period)
            start = max(end, start + 1)
    return sorted(((s, n, q) for (s, n), q in found.items()), key=lambda run: (run[0], run[2]))


def test_runs_equal_plain_search():
    draw, several = random.Random(3), 0
    for _ in range(400):
        texts = []
        for _ in range(draw.randint(1, 5)):
            words = [draw.choice("abcd"[:draw.randint(1, 4)]) for _ in range(draw.randint(0, 50))]
            for _ in range(draw.randint(0, 3) if words else 0):
                start = draw.randrange(len(words))
                words[start:start] = words[start:start + draw.randint(1, 8)] * draw.randint(2, 7)
            texts.append(words)
        split = split_words(pa.array([" ".join(words) for words in texts]))
        expected = [[start + split.starts[i], length, period] for i, words in enumerate(texts) for start, length, period in plain_runs(words)]
        assert periodic_runs.find_runs(split).tolist() == expected
        several += len(expected) > 1
    assert several > 100


def test_repeats_are_collapsed(spark, docs, no_docs):
    menu = "home news shop"
    rows = [(1, f"{prose(1, 20)} {' '.join([menu] * 9)} home now"), (2, None), (3, " \n "), (4, "no " * 30000), (5, prose(5, 40))]
    found = {r["doc_id"]: r for r in periodic_runs.periodic_runs(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [tuple(r) for r in found[1]["runs"]] == [(20, 28, 3)] and found[1]["collapsed"] == f"{prose(1, 20)} {menu} now"
    assert found[4]["collapsed"] == "no" and found[5]["collapsed"] == prose(5, 40)
    assert found[2]["runs"] == found[3]["runs"] == [] and found[2]["collapsed"] == found[3]["collapsed"] == ""
    report = {r["doc_id"]: r for r in periodic_runs.run_report(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert (report[1]["start"], report[1]["length"], report[1]["period"], report[1]["exponent_milli"]) == (20, 28, 3, 9333)
    assert report[1]["runs_sha256"] == hashlib.sha256(b"20,28,3\n").hexdigest() and report[2]["start"] is None
    assert periodic_runs.run_report(docs).count() == docs.count() and periodic_runs.run_report(no_docs).count() == 0


# All addresses and numbers in these tests are made up.
PLAIN_RULES = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
               "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def is_valid(kind, text):
    digits = [int(c) for c in text if c in "0123456789"]
    if kind == "card":
        doubled = sum(sum(divmod(2 * d, 10)) for d in digits[-2::-2])
        return 14 <= len(digits) <= 19 and (doubled + sum(digits[::-2])) % 10 == 0
    return kind == "email" or kind == "ip" and all(int(p) < 256 for p in text.split(".")) or kind == "phone" and 10 <= len(digits) <= 15


def test_personal_rules_equal_plain_patterns():
    draw = random.Random(4)
    for _ in range(5000):
        text = "".join(draw.choice(["1", "25", "300", "@", ".", ".", "-", " ", "+", "a", "b", "(", ")", "_", "٣", "4111111111111111"]) for _ in range(draw.randint(0, 30)))
        expected = sorted((m.start(), i, m.end()) for i, (kind, pattern) in enumerate(PLAIN_RULES.items())
                          for m in re.finditer(pattern, text) if is_valid(kind, m[0]))
        assert personal_data.rule_spans(text) == expected


def card(draw):
    digits = "4" + "".join(str(draw.randrange(10)) for _ in range(14))
    return next(digits + str(d) for d in range(10) if is_valid("card", digits + str(d)))


def test_model_finds_what_rules_miss(spark, docs, no_docs):
    draw, rows = random.Random(5), []
    for i in range(60):
        entity = [f"{prose(i, 1).strip('.,')}.{draw.randrange(99)}@mail{i % 9}.example.com", ".".join(str(draw.randrange(256)) for _ in range(4)), card(draw),
                  f"+1 ({draw.randrange(900) + 99:03}) 555-{draw.randrange(10000):04}"]
        rows += [(len(rows) + k, f"{prose(i, 9)} {x} {prose(i + 500, 9)} {1900 + i} and {i * 977 + 10000}") for k, x in enumerate(entity)]
    known = spark.createDataFrame(rows, "doc_id long, text string")
    asked = [(1, "anna.berg(at)mail.example.org"), (2, "(040) 555-7788"), (3, "10.0.0[.]12"), (4, "4111.1111.1111.1111"), (5, "in 1998 or 2004"),
             (6, "order 1234567"), (7, None), (8, ""), (9, "mail me@example.com now"), (10, "4111.1111.1111.1112")]
    model = personal_data.learn(known)
    found = {r["doc_id"]: [(s["kind"], s["start"], s["end"], s["by_rule"]) for s in r["spans"]]
             for r in personal_data.personal_data(spark.createDataFrame(asked, "doc_id long, text string"), model).collect()}
    for i, kind in ((1, "email"), (2, "phone"), (3, "ip"), (4, "card")):
        assert found[i] == [(kind, 0, len(asked[i - 1][1]), False)]
    assert found[5] == found[6] == found[7] == found[8] == found[10] == [] and found[9] == [("email", 5, 19, True)]
    scorer = personal_data.Scorer(model)
    alone = [personal_data.decode(m[0], scorer) for _, text in rows for m in personal_data._STRETCH.finditer(text)]
    assert sum(map(len, alone)) > 0.9 * len(rows)
    masked = {r["doc_id"]: r["text"] for r in personal_data.mask_personal_data(spark.createDataFrame(asked, "doc_id long, text string"), model).collect()}
    assert masked[9] == "mail [email] now" and masked[3] == "[ip]" and masked[7] is None
    assert personal_data.personal_data(docs, personal_data.learn(docs)).count() == docs.count()
    assert personal_data.learn(no_docs) == {} and personal_data.personal_data(no_docs, {}).count() == 0


def test_segmentation_is_the_best_of_all():
    """Dynamic programming finds the same total as trying every set of segments that don't overlap."""
    draw = random.Random(6)
    scorer = personal_data.Scorer({})
    for _ in range(100):
        stretch = "".join(draw.choice(["1234", "@", ".", "-", "a"]) for _ in range(8))
        starts, parts = personal_data.segments(stretch)
        scores = {(starts[a], starts[b]): (draw.uniform(-3, 3), draw.randrange(4)) for a, b in parts}
        places = iter([(starts[a], starts[b]) for a, b in parts])
        scorer.best = lambda *_: scores[next(places)]

        def best_from(at):
            return max([0.0, *(s + best_from(b) for (a, b), (s, _) in scores.items() if a >= at)])

        assert sum(scores[s.start, s.end][0] for s in personal_data.decode(stretch, scorer)) == pytest.approx(best_from(0))


def test_sample_has_the_least_draws_of_each_group(spark):
    draw = random.Random(7)
    rows = [(group, draw.getrandbits(63), i) for group, n in (("a", 3000), ("b", 40), (None, 3)) for i in range(n)]
    found = least_draws(spark.createDataFrame(rows, "kind string, draw long, row int"), "kind", 50)
    expected = [r for g in ("a", "b", None) for r in sorted((r for r in rows if r[0] == g), key=lambda r: r[1])[:50]]
    assert sorted(map(tuple, found.collect()), key=str) == sorted(expected, key=str)
