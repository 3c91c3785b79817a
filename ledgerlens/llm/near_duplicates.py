"""Near-duplicate documents by ProbMinHash signatures, banding and verification.

A text is the set of its runs of five words, weighted by how often each occurs.  Every run draws a
Poisson process of arrivals, faster with more weight, and deals them to the components of the
signature; a component keeps the earliest.  A run is left as soon as its next arrival would come
too late for all components, so most runs cost one draw.  Two texts agree in a component with a
chance equal to their probability Jaccard similarity.

If one text repeats a passage much more often than the other, their weights differ although their
sets of runs are alike.  So each text has a second signature, in which every run weighs the same.

Texts with equal words are one text from then on.  Texts that agree in a band of either signature are
candidates, and count as near duplicates if they share at least 80% of their runs of words.
Classes are the connected components of such pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.blocks import Words, long_array, split_words, text_blocks
from ledgerlens.llm.components import components
from ledgerlens.llm.shared import Shared
from ledgerlens.session import reliable_checkpoint, ship_package
from ledgerlens.sources.tables import read_table

SHINGLE = 5
SIMILARITY = 0.8
BANDS, ROWS = 21, 6  # of a signature; at a similarity of 0.8, 99.8% of pairs agree in a band; at 0.4, 8%
ALL_BANDS = 2 * BANDS  # of a text
CELL = 400  # texts that a task compares with each other
BROADCAST_GROUPS = 1_000_000  # numbers of groups that are sent to all tasks, at most
RUN_BITS, COUNT_PARTS = 20, 64  # of the table that tells how rare a run is


def _mix(x: np.ndarray, salt: int) -> np.ndarray:
    """A well-mixed 64-bit number for each x and salt."""
    x = x + np.uint64((salt + 1) * 0x9E3779B97F4A7C15 % (1 << 64))
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _word_codes(words: Words) -> np.ndarray:
    """A 64-bit hash of each word in reading order."""
    hashed = np.fromiter(map(xxhash.xxh3_64_intdigest, words.vocabulary.to_pylist()), np.uint64, len(words.vocabulary))
    return hashed[words.ids]


def _shingles(words: Words, codes: np.ndarray, size: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all runs of words, and of each the text it is in; a shorter text is one run."""
    n, texts = len(codes), words.texts
    runs = np.zeros(max(0, n - size + 1), np.uint64)
    for k in range(size):
        runs = _mix(runs, k) + codes[k:n - size + 1 + k] if n >= size else runs
    whole = texts[:len(runs)] == texts[size - 1:] if n >= size else np.zeros(0, bool)
    short = np.flatnonzero((words.counts > 0) & (words.counts < size))
    alone = [xxhash.xxh3_64_intdigest(codes[words.starts[i]:words.starts[i + 1]].tobytes()) for i in short]
    return np.concatenate([runs[whole], np.array(alone, np.uint64)]), np.concatenate([texts[:len(runs)][whole], short])


def _runs_by_text(texts: pa.Array) -> list[np.ndarray]:
    words = split_words(texts)
    runs, owner = _shingles(words, _word_codes(words))
    return np.split(runs[np.argsort(owner, kind="stable")], np.cumsum(np.bincount(owner, minlength=len(texts)))[:-1])


def signatures(runs: np.ndarray, texts: np.ndarray, n_texts: int, weighted: bool, length: int = BANDS * ROWS) -> np.ndarray:
    """ProbMinHash signatures, one row for each text; all 0 for a text without runs of words.

    Without repeated runs, a text has the same signature whether ``weighted`` or not.
    """
    keys = np.sort((texts.astype(np.uint64) << np.uint64(40)) | (runs >> np.uint64(24)))
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
    weight = np.diff(np.append(first, len(keys))).astype(float) if weighted else np.ones(len(first))
    text, run = (keys[first] >> np.uint64(40)).astype(np.int64), keys[first] & np.uint64((1 << 40) - 1)
    earliest, winner = np.full(n_texts * length, np.inf), np.zeros(n_texts * length, np.uint64)
    limit, time, arrival = np.full(n_texts, np.inf), np.zeros(len(run)), 0
    while len(run):
        draw = _mix(run, arrival)
        time = time - np.log(((draw >> np.uint64(12)) + 0.5) / float(1 << 52)) / weight
        component = text * length + (_mix(draw, 0) % np.uint64(length)).astype(np.int64)
        np.minimum.at(earliest, component, time)
        won = earliest[component] == time
        winner[component[won]] = run[won]
        present = np.flatnonzero(np.bincount(text, minlength=n_texts))
        limit[present] = earliest.reshape(n_texts, length)[present].max(axis=1)
        going = time < limit[text]
        text, run, weight, time = text[going], run[going], weight[going], time[going]
        arrival += 1
    return winner.reshape(n_texts, length)


def _bands(signed: np.ndarray) -> np.ndarray:
    hashed = np.zeros((len(signed), BANDS), np.uint64)
    for row in range(ROWS):
        hashed = _mix(hashed ^ signed[:, row::ROWS], row)
    return (hashed + np.arange(BANDS, dtype=np.uint64)).view(np.int64)


def fingerprints(docs: DataFrame) -> DataFrame:
    """Columns doc_id, words_key (equal for texts of equal words, null without words) and bands of each row."""
    ship_package()

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            words = split_words(block["text"])
            codes = _word_codes(words)
            runs, texts = _shingles(words, codes)
            bands = np.hstack([_bands(signatures(runs, texts, block.num_rows, weighted)) for weighted in (True, False)])
            keys = [xxhash.xxh3_128_digest(codes[a:b].tobytes()) if a < b else None for a, b in zip(words.starts[:-1], words.starts[1:])]
            listed = pa.ListArray.from_arrays(pa.array(np.arange(0, bands.size + 1, ALL_BANDS, dtype=np.int32)), pa.array(bands.ravel()))
            yield pa.RecordBatch.from_arrays([block["doc_id"], pa.array(keys, pa.binary()), listed],
                                             ["doc_id", "words_key", "bands"])

    return docs.mapInArrow(sign, "doc_id long, words_key binary, bands array<long>")


class Text(NamedTuple):
    doc_id: int
    visits: bool
    bands: np.ndarray
    runs: np.ndarray
    known: int  # the class that the text is known to be in


def _similar(a: Text, b: Text) -> bool:
    small, large = sorted((len(a.runs), len(b.runs)))
    if small < SIMILARITY * large:
        return False
    both = np.concatenate([a.runs, b.runs])
    both.sort()
    shared = np.count_nonzero(both[1:] == both[:-1])
    return shared >= SIMILARITY * (small + large - shared)


def _link(cell: Iterable[Text], among_members: bool) -> Iterator[tuple[int, int]]:
    """Links between the texts of a cell, enough to join all that similar pairs join.

    Members are compared with each other if ``among_members``.  Visitors, which come last, are
    compared with members.
    """
    members: list[Text] = []
    group: list[int] = []
    bands = np.zeros((CELL, ALL_BANDS), np.int64)
    for text in cell:
        compared = len(members) if text.visits or among_members else 0
        candidates = np.flatnonzero((bands[:compared] == text.bands).any(axis=1)).tolist()
        joined = {text.known}
        for i in candidates:
            if group[i] not in joined and _similar(text, members[i]):
                yield text.doc_id, members[i].doc_id
                joined.add(group[i])
        if not text.visits:
            own = min(joined)
            group = [own if g in joined else g for g in group] if len(joined) > 1 else group
            if len(members) == len(bands):
                bands = np.concatenate([bands, np.zeros_like(bands)])
            bands[len(members)] = text.bands
            members.append(text)
            group.append(own)


def _links(rows: DataFrame, among_members: bool) -> DataFrame:
    """Columns a and b: links inside the cells (columns candidates, cell) of ``rows``."""
    ship_package()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple[int, int], Text]]:
        for block in text_blocks(batches):
            own = _runs_by_text(block["text"])
            bands = block["bands"].flatten().to_numpy().reshape(-1, ALL_BANDS)
            for i, (group, cell, doc_id, visits, known) in enumerate(zip(*(block[c].to_pylist() for c in ("candidates", "cell", "doc_id", "visits", "known")))):
                yield (group, cell), Text(doc_id, visits, bands[i], np.unique(own[i]), known)

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, cell in groupby(read(batches), key=lambda x: x[0]):
            if found := [*_link((text for _, text in cell), among_members)]:
                yield pa.RecordBatch.from_arrays([*map(long_array, zip(*found))], ["a", "b"])

    columns = ["candidates", "cell", "visits", "doc_id", "known", "bands", "text"]
    return rows.select(columns).repartition("candidates", "cell").sortWithinPartitions("candidates", "cell", "visits", "doc_id").mapInArrow(link, "a long, b long")


def _candidates(texts: DataFrame) -> DataFrame:
    """Columns node and component: the texts that bands connect, before verification."""
    banded = texts.select(F.col("doc_id").alias("a"), F.explode(F.array_distinct("bands")).alias("band"))
    shared = banded.groupBy("band").agg(F.min("a").alias("b"), F.count("*").alias("n")).where("n > 1").drop("n")
    return components(banded.join(shared, "band").select("a", "b"))


def _run_counts(texts: DataFrame) -> np.ndarray:
    """How often the runs of words in ``texts`` occur, told apart by the first bits of their hashes only."""
    width = (1 << RUN_BITS) // COUNT_PARTS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << RUN_BITS, np.int64)
        for block in text_blocks(batches):
            words = split_words(block["text"])
            counts += np.bincount(_places(_shingles(words, _word_codes(words))[0]), minlength=len(counts))
        seen = np.flatnonzero(counts)
        starts = np.searchsorted(seen, np.arange(COUNT_PARTS + 1) * width).astype(np.int32)
        listed = (pa.ListArray.from_arrays(pa.array(starts), pa.array(x)) for x in (seen % width, counts[seen]))
        yield pa.RecordBatch.from_arrays([long_array(np.arange(COUNT_PARTS)), *listed], ["part", "places", "counts"]).filter(pa.array(np.diff(starts) > 0))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for i, part in enumerate(batch["part"].to_pylist()):
                places, counts = (batch[c][i].values.to_numpy() for c in ("places", "counts"))
                total.setdefault(part, np.zeros(width, np.int64))[places] += counts
        yield pa.RecordBatch.from_arrays([long_array([*total]), pa.array([x.tobytes() for x in total.values()], pa.binary())], ["part", "counts"])

    found, total = texts.select("text").mapInArrow(count, "part long, places array<long>, counts array<long>"), np.zeros((COUNT_PARTS, width), np.int64)
    for row in found.repartition(COUNT_PARTS, "part").mapInArrow(add, "part long, counts binary").collect():
        total[row["part"]] = np.frombuffer(row["counts"], np.int64)
    return total.ravel()


def _places(runs: np.ndarray) -> np.ndarray:
    return (runs >> np.uint64(64 - RUN_BITS)).astype(np.int64)


def rarest_runs(runs: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Of a text's distinct runs the rarest, as many as leave less than SIMILARITY of them; without those that no other text has.

    Similar texts share one of these: each misses too few of the other's runs for all of them to be missing.
    That holds for any order that is the same for all texts, so ``counts`` need not be exact.
    """
    seen = counts[_places(runs)]
    order = np.lexsort((runs, seen))[:len(runs) - math.ceil(SIMILARITY * len(runs) - 1e-9) + 1]
    return runs[order[seen[order] > 1]]


def _sharing_rare_runs(texts: DataFrame) -> DataFrame:
    """Columns node and component: the rows of ``texts`` (candidates, doc_id, text) that rare runs connect."""
    ship_package()
    shared = Shared(texts.sparkSession, _run_counts(texts))

    def rare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            found = [rarest_runs(np.unique(own), shared.value) for own in _runs_by_text(block["text"])]
            sizes = [len(x) for x in found]
            yield pa.RecordBatch.from_arrays(
                [*(long_array(np.repeat(block[c].to_numpy(), sizes)) for c in ("candidates", "doc_id")), pa.array(np.concatenate(found).view(np.int64))], ["candidates", "a", "run"])

    listed = texts.select("candidates", "doc_id", "text").mapInArrow(rare, "candidates long, a long, run long")
    first = listed.groupBy("candidates", "run").agg(F.min("a").alias("b"), F.max("a").alias("last")).where("b < last").drop("last")
    return components(listed.join(first, ["candidates", "run"]).select("a", "b"))


def _still_apart(held: DataFrame, known: DataFrame) -> DataFrame:
    """The texts of groups of several cells that must meet again, by the cells in which they do.

    held: the texts with their cells.  known: columns node and component, the classes so far.  Groups
    with a single class are done.  The others are split up by their texts' rarest runs, so pages that
    have nothing but a template in common don't meet.  In what is left, the texts that aren't in the
    first one's class visit every cell.
    """
    large = held.where("cells > 1").drop("cell", "cells")
    classed = reliable_checkpoint(large.select("doc_id", "candidates").join(known.withColumnsRenamed({"node": "doc_id", "component": "known"}), "doc_id", "left").withColumn(
        "known", F.coalesce("known", "doc_id")))
    several = reliable_checkpoint(classed.where("known <> candidates").select("candidates").distinct())
    left = large.join(F.broadcast(several) if several.count() <= BROADCAST_GROUPS else several, "candidates", "left_semi")
    near = reliable_checkpoint(_sharing_rare_runs(left).withColumnsRenamed({"node": "doc_id", "component": "group"})).join(classed.select("doc_id", "known"), "doc_id")
    groups = near.groupBy("group").agg(
        F.ceil(F.count("*") / CELL).cast("int").alias("cells"), F.min_by("known", "doc_id").alias("first_known"), F.min("known").alias("a"), F.max("known").alias("b"))
    placed = left.drop("candidates").join(near.join(groups.where("a < b"), "group"), "doc_id").withColumnRenamed("group", "candidates")
    members = placed.withColumn("visits", F.lit(False)).withColumn("cell", F.pmod(F.xxhash64("doc_id"), "cells").cast("int"))
    visitors = placed.where("known <> first_known").withColumn("visits", F.lit(True)).withColumn("cell", F.explode(F.sequence(F.lit(0), F.col("cells") - 1)))
    return members.unionByName(visitors)


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Columns doc_id and class_id, the least doc_id of its class, for each row of ``docs`` (doc_id and text).

    A document without words (null, empty or blank text) is a class of its own.  Repeated rows get
    the same class.  Candidates of one component go to cells of about CELL texts, and their first text
    visits every cell.  Texts that join its class need no more comparisons with each other.  All
    others meet again with those that share one of their rarest runs, so each candidate pair that
    could join two classes is compared.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    printed = reliable_checkpoint(fingerprints(docs))
    texts = reliable_checkpoint(printed.where("words_key is not null").groupBy("words_key").agg(F.min(F.struct("doc_id", "bands")).alias("first")).select("words_key", "first.*"))
    grouped = reliable_checkpoint(_candidates(texts).withColumnsRenamed({"node": "doc_id", "component": "candidates"}))
    cells = grouped.groupBy("candidates").agg(F.ceil(F.count("*") / CELL).cast("int").alias("cells"))
    placed = grouped.join(cells, "candidates").withColumn("cell", F.pmod(F.xxhash64("doc_id"), "cells").cast("int"))
    held = reliable_checkpoint(placed.join(texts.drop("words_key"), "doc_id").join(docs, "doc_id").dropDuplicates(["doc_id"]))

    head = F.col("doc_id") == F.col("candidates")
    first = held.where(~head).withColumn("visits", F.lit(False)).unionByName(
        held.where(head).withColumn("cell", F.explode(F.sequence(F.lit(0), F.col("cells") - 1))).withColumn("visits", F.lit(False)))
    links = reliable_checkpoint(_links(first.withColumn("known", F.col("doc_id")), among_members=True))
    more = _links(_still_apart(held, reliable_checkpoint(components(links))), among_members=False)
    classes = components(links.union(more))
    copies = texts.select("words_key", F.col("doc_id").alias("node")).join(classes, "node", "left").select(
        "words_key", F.coalesce("component", "node").alias("class_id"))
    return printed.select("doc_id", "words_key").join(copies, "words_key").select("doc_id", "class_id").union(
        printed.where("words_key is null").select("doc_id", F.col("doc_id").alias("class_id")))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` (doc_id, text and any others) whose doc_id stands for its class, once each."""
    kept = near_duplicates(docs).where("doc_id = class_id").select(F.col("doc_id").alias("kept_id"))
    return docs.join(kept, docs["doc_id"] == kept["kept_id"], "left_semi").dropDuplicates(["doc_id"])


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of each document of the table ``documents``."""
    return near_duplicates(read_table(spark, folder, "documents"))
