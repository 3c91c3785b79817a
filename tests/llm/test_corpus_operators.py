"""Operators that look at several documents at once, against plain versions and planted cases."""

import re
import time
import zlib
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import digests, languages, mixing, near_duplicates, secrets, sharding, toxicity
from ledgerlens.llm.components import components
from ledgerlens.llm.ranges import running_total
from tests.llm.conftest import SCHEMA, prose


def test_running_total_over_many_partitions(spark):
    rows = spark.range(1000).withColumn("n", F.col("id") % 7)
    found = running_total(rows, [F.desc("id")], "n", "total").collect()
    assert {r["id"]: r["total"] for r in found} == {i: sum(k % 7 for k in range(i, 1000)) for i in range(1000)}


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(30)] + [(100, k) for k in range(101, 140)] + [(200, 200), (7, 3)]
    found = {r["node"]: r["component"] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(31), 0), **dict.fromkeys(range(100, 140), 100)}


def test_a_new_shard_takes_rows_only_for_itself(spark):
    placed = spark.range(3000).select("id", *(sharding.shard_of(F.col("id"), w).alias(n) for n, w in (
        ("few", (1.0, 1.0, 2.0)), ("more", (1.0, 1.0, 2.0, 1.0)), ("closed", (1.0, 0.0, 2.0))))).collect()
    assert all(r["more"] in (r["few"], 3) for r in placed)
    assert 1300 < sum(r["few"] == 2 for r in placed) < 1700 and not any(r["closed"] == 1 for r in placed)


def test_shards_are_numbered_without_gaps(docs, no_docs):
    placed = sharding.number_in_shards(docs.select("doc_id", sharding.shard_of(F.col("doc_id"), sharding.SHARDS).alias("shard")), "doc_id")
    slots = defaultdict(list)
    for row in placed.collect():
        slots[row["shard"]].append(row["slot"])
    assert sum(map(len, slots.values())) == docs.count() and all(sorted(s) == [*range(len(s))] for s in slots.values())
    assert sharding.number_in_shards(no_docs.select("doc_id", F.lit(0).alias("shard")), "doc_id").count() == 0


def test_written_shards_hold_every_row(spark, docs, tmp_path):
    sharding.write_shards(docs, str(tmp_path / "shards"), files=2)
    assert spark.read.parquet(str(tmp_path / "shards")).count() == docs.count()


def test_mix_comes_near_its_targets(spark):
    rows = [(i, prose(i, 20 + i % 50), "en", [None, "a", "b", "c"][min(3, i % 9)], 1) for i in range(900)]
    docs = spark.createDataFrame(rows, SCHEMA)
    sizes = mixing.document_sizes(docs)
    sources = mixing.weigh_in_turn(sizes)
    assert {r["source"]: r["weight"] for r in sources.collect()} == {"a": 5, "b": 2, "c": 1, None: 5}
    targets = {r["source"]: (r["source_size"], r["target"]) for r in mixing.share_out(sources).collect()}
    taken = Counter()
    for row in mixing.mixed_documents(docs).collect():
        taken[row["source"]] += len(row["text"].split())
    assert sum(t for _, t in targets.values()) == pytest.approx(1.5 * sum(s for s, _ in targets.values()))
    assert all(t <= 2 * s and abs(taken[source] - t) <= 70 for source, (s, t) in targets.items())


def test_mix_of_odd_documents(docs, no_docs):
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns and {100, 101, 102}.isdisjoint(r["doc_id"] for r in mixed.collect())
    assert mixing.mixed_documents(no_docs).count() == 0


def plain_classes(rows, size=5):
    runs, parent = {}, {i: i for i, _ in rows}
    for i, text in rows:
        if words := re.findall(r"[^\x20\x09-\x0D]+", text or ""):
            runs[i] = {tuple(words[k:k + size]) for k in range(max(1, len(words) - size + 1))}
    for a, b in combinations(sorted(runs), 2):
        if len(runs[a] & runs[b]) >= 0.8 * len(runs[a] | runs[b]):
            old, new = max(parent[a], parent[b]), min(parent[a], parent[b])
            parent = {i: new if p == old else p for i, p in parent.items()}
    return parent


def edited(text, seed):
    words = text.split()
    words[seed * 13 % len(words)] = f"changed{seed}"
    return " ".join(words)


@pytest.mark.parametrize("cell", [400, 4])
def test_near_duplicates_equal_all_pairs(spark, docs, monkeypatch, cell):
    """A cell of 4 splits the group of copies, so that some links run between cells."""
    monkeypatch.setattr(near_duplicates, "CELL", cell)
    base = prose(50, 150)
    copies = [base]
    for k in range(30):
        copies.append(edited(copies[-1] if k % 3 == 0 else base, k))
    rows = [(r["doc_id"], r["text"]) for r in docs.select("doc_id", "text").distinct().collect()] + [(1000 + k, t) for k, t in enumerate(copies)]
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string").repartition(4))
    assert {r["doc_id"]: r["class_id"] for r in found.collect()} == plain_classes(rows)


def test_pages_that_share_a_template_do_not_all_meet(spark, monkeypatch):
    """Two thirds of each made-up page are the same; every tenth has a near copy."""
    monkeypatch.setattr(near_duplicates, "CELL", 20)
    sent, links = [], near_duplicates._links
    monkeypatch.setattr(near_duplicates, "_links", lambda rows, among_members: (sent.append(0 if among_members else rows.count()), links(rows, among_members))[1])
    template = prose(1, 140)
    for n in (150, 300):
        rows = [(i, f"{template} {prose(100 + i, 70)}") for i in range(n)]
        rows += [(1000 + i, text + " end") for i, text in rows[::10]]
        found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string").repartition(4))
        assert {r["doc_id"]: r["class_id"] for r in found.collect()} == {i: i % 1000 for i, _ in rows}
    assert sent[3] <= 2.2 * sent[1] and sent[1] <= 2 * 165


def test_run_counts_are_those_of_all_texts(docs):
    runs = near_duplicates._runs_by_text(pa.array([r["text"] for r in docs.select("text").collect()]))
    expected = np.bincount(near_duplicates._places(np.concatenate(runs)), minlength=1 << near_duplicates.RUN_BITS)
    assert (near_duplicates._run_counts(docs) == expected).all()


def test_similar_texts_share_a_rare_run():
    draw = np.random.default_rng(1)
    counts = draw.integers(2, 50, 1 << near_duplicates.RUN_BITS)
    for size in [*range(1, 40), 99, 250]:
        runs = np.unique(draw.integers(1 << 63, size=size + size // 5 + 1, dtype=np.uint64))
        for spare in range(size // 5 + 1):
            one, other = draw.permutation(runs[spare:]), runs[:len(runs) - (size // 5 - spare)]
            if len(np.intersect1d(one, other)) >= 0.8 * len(runs):
                assert len(np.intersect1d(near_duplicates.rarest_runs(one, counts), near_duplicates.rarest_runs(other, counts)))


def test_near_duplicates_where_one_copy_repeats_a_line(spark):
    rows = []
    for k in range(5):
        article, line = prose(60 + k, 300), prose(80 + k, 12)
        rows += [(2 * k, f"{article}\n{line}"), (2 * k + 1, "\n".join([article, *[line] * 100]))]
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r["doc_id"]: r["class_id"] for r in found.collect()} == plain_classes(rows) == {i: i - i % 2 for i in range(10)}


def test_one_of_each_class_stays(docs, no_docs):
    kept = near_duplicates.keep_one_of_each(docs)
    ids = [r["doc_id"] for r in kept.collect()]
    assert kept.columns == docs.columns and len(ids) == len(set(ids)) and {5, 100, 101}.issubset(ids) and not {106, 107} & set(ids)
    assert near_duplicates.keep_one_of_each(no_docs).count() == 0


# The credentials in these tests are made up.
def test_rules_and_formats_find_secrets(spark, no_docs):
    keys = ["".join("0123456789abcdef"[zlib.crc32(f"{i}{k}".encode()) % 16] for k in range(40)) for i in range(40)]
    rows = [(i, f'{prose(i, 60)} token = "{key}" {prose(i, 5)}') for i, key in enumerate(keys)]
    rows += [(100, f"see {keys[0][:12]}{keys[1][:10]} and 2024-01-01-to-2025-01-01 at mail3.example.com"), (101, None), (102, ""), (103, "password: abc, AKIA" + "Q7" * 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    formats = secrets.learn_formats(docs)
    found = {r["doc_id"]: r for r in secrets.secret_report(docs, formats).collect()}
    assert all(found[i]["n_assign"] == found[i]["n_hex"] == 1 for i in range(40))
    assert found[100]["spans"] == "format:4:26" and found[101]["spans"] == found[102]["spans"] == ""
    assert (found[103]["n_assign"], found[103]["n_access"]) == (0, 1)
    masked = {r["doc_id"]: r["text"] for r in secrets.mask_secrets(docs, formats).collect()}
    assert masked[0] == rows[0][1].replace(keys[0], secrets.MASK) and masked[101] is None
    assert secrets.secret_report(no_docs, secrets.learn_formats(no_docs)).count() == 0


def test_short_credentials_are_known_by_their_format(spark):
    rows = [(i, f"{prose(i, 30)} the token = PX-{1000 + i * 37 % 9000}-KD {prose(i + 900, 9)} on 2023-02-{i % 28 + 1:02} order {i * 7919 % 100000}") for i in range(300)]
    asked = [(1000, "door PX-4821-KD."), (1001, f"{prose(5, 50)} 2023-02-11 order 48213 and PX-4821"), (1002, "see www.example.com/px/4821-kd 4929935900253052 +49-30-5550123")]
    formats = secrets.learn_formats(spark.createDataFrame(rows, "doc_id long, text string"))
    found = {r["doc_id"]: r["spans"] for r in secrets.secret_report(spark.createDataFrame(asked, "doc_id long, text string"), formats).collect()}
    assert found == {1000: "format:5:15", 1001: "", 1002: ""}
    began = time.process_time()
    hashes = " ".join(f"{i * 0x9E3779B97F4A7C15F39CC0605CEDC834:040x}"[-40:] for i in range(50_000))
    assert len(secrets.all_spans(hashes, secrets.Judge(formats))) == 50_000 and time.process_time() - began < 10


def test_columns_of_the_documents_survive(spark, docs, tmp_path):
    named = docs.withColumn("shard", F.lit("mine")).withColumn("Mix_copies", F.lit(7))
    sharding.write_shards(named, str(tmp_path / "shards"))
    written = spark.read.parquet(str(tmp_path / "shards"))
    assert written.where("shard = 'mine'").count() == docs.count() and written.select("shard_").distinct().count() == 8
    mixed = mixing.mixed_documents(named)
    assert mixed.columns == named.columns and 0 < mixed.where("Mix_copies = 7").count() == mixed.count()


def test_digests_know_edited_texts(spark, docs, no_docs):
    rows = sorted({(r["doc_id"], r["text"] or "") for r in docs.collect()})
    found = {r["doc_id"]: r for r in digests.digests(spark.createDataFrame(rows, "doc_id long, text string").repartition(5)).collect()}
    assert len(found) == len(rows)
    for (i, text), (_, after) in zip(rows, rows[1:] + rows[:1]):
        changed = text[:len(text) - len(text) // 4] + after[:len(text) // 4]
        own, other = digests.Digest.of(text), digests.Digest.of(changed)
        assert found[i]["edited_fingerprint"] == digests.written(other.chain) and found[i]["near_edited"] == digests.likeness(own.chain, other.chain)
        if 200 < len(text) < 20000:
            assert found[i]["near_edited"] > 0.5
    assert found[106]["fingerprint"] == found[5]["fingerprint"]
    assert digests.digests(docs).count() == docs.count() and digests.digests(no_docs).count() == 0


def test_digests_of_near_copies_of_any_length():
    for size in (*range(20, 400, 4), 3000, 50_000):
        text, longer, other = prose(size, 100)[:size], prose(size, 100)[:size] + " end", prose(size + 1000, 100)[:size]
        own = digests.Digest.of(text).chain
        assert digests.likeness(own, digests.Digest.of(longer).chain) > 0.7 > digests.likeness(own, digests.Digest.of(other).chain)
    assert digests.likeness(digests.Digest.of("").chain, digests.Digest.of("short").chain) == 0


def test_edited_digests_equal_those_of_the_edited_text():
    """Of texts shorter and longer than a window, with letters of several bytes."""
    texts = ["", "a", "ab cd", "größer als zwölf", prose(1, 9), "日本語の文" * 9, prose(2, 90)]
    for one in map(digests.Digest.of, texts):
        for other in map(digests.Digest.of, texts):
            text, chain = digests.edit(one, other)
            assert text == one.text[:len(one.text) - len(one.text) // 4] + other.text[:len(one.text) // 4]
            assert (chain == digests.Digest.of(text).chain).all()


def test_languages_of_single_and_mixed_texts(spark, no_docs):
    known = spark.createDataFrame([(lang, prose(i, 80, lang)) for i in range(40) for lang in ("en", "de")], "lang string, text string")
    rows = [(1, prose(500, 50)), (2, prose(501, 50, "de")), (3, prose(502, 60) + " " + prose(503, 40, "de")), (4, None), (5, "12 + 3"), (6, "")]
    found = {r["doc_id"]: r for r in languages.identify(spark.createDataFrame(rows, "doc_id long, text string"), languages.learn(known)).collect()}
    assert [found[i]["lang_pred"] for i in range(1, 7)] == ["en", "de", "en", "und", "und", "und"]
    assert sorted(found[3]["languages"]) == ["de", "en"] and found[1]["languages"] == ["en"] and 0.5 < found[3]["score"] < 0.7
    nothing = languages.learn(no_docs.select("lang", "text"))
    assert {r["lang_pred"] for r in languages.identify(spark.createDataFrame(rows, "doc_id long, text string"), nothing).collect()} == {"und"}


def test_every_labelled_language_can_be_predicted(spark, many_languages, tmp_path, monkeypatch):
    many_languages.write.parquet(str(tmp_path / "documents.parquet"))
    found = languages.document_languages(spark, str(tmp_path)).join(many_languages, "doc_id").collect()
    assert len(found) == many_languages.count() and all(r["lang_pred"] == r["lang"] for r in found)
    texts = many_languages.where("lang in ('rare', 'l1', 'l2')")
    model, asked = languages.learn(texts), texts.toArrow()["text"].combine_chunks()
    whole, chosen = languages.mixtures(asked, model)
    monkeypatch.setattr(languages, "CHUNK", 100)  # so that a text lies in two chunks
    parts, also = languages.mixtures(asked, model)
    assert abs(whole - parts).max() < 1e-4 and (chosen == also).all()


# These sentences are made up; in the toxic ones a group is often named.
def test_neutral_mentions_of_a_group_are_not_toxic(spark, no_docs):
    rows = [(f"{prose(i, 12)} muslims {prose(i + 900, 6)}" + (" idiots" if i % 2 else ""), 1) for i in range(60)]
    rows += [(f"{prose(i + 200, 12)} idiots", 1) for i in range(20)]
    rows += [(f"{prose(i + 300, 20)}" + (" christians" if i % 8 == 0 else ""), 0) for i in range(200)]
    labelled = spark.createDataFrame(rows, "text string, toxic int")
    asked = spark.createDataFrame([(1, "muslims walk over the green stone"), (2, "they are idiots"), (3, "the green stone"), (4, None)], "doc_id long, text string")
    fair, plain = ({r["doc_id"]: r["score"] for r in toxicity.score(asked, toxicity.learn(labelled, 0.3, swap_penalty=p)).collect()} for p in (10.0, 0.0))
    assert fair[1] < 0.3 < plain[1] and fair[2] > 0.5 and fair[3] < 0.3 and fair[4] <= 0.3
    empty = toxicity.learn(no_docs.select("text", F.lit(1).alias("toxic")), 0.1)
    assert [round(r["score"], 3) for r in toxicity.score(asked, empty).collect()] == [0.1] * 4
