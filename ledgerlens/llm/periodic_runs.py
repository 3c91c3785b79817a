"""Stretches of a text that repeat themselves: the same few words, sentences or menu items over and over.

A run with period q is a stretch in which words q apart are equal and which no neighbouring word
continues.  Its first word and the one q later start with the same words, up to the end of the
run, and the words before them differ: they are a maximal pair.  So the suffixes of a text are sorted,
and the tree of the intervals of suffixes with a common beginning is walked from the bottom up.  Each
interval lists its suffixes by place, each in the class of the word to its left.  Where two intervals
meet, neighbours of different classes are maximal pairs, and those near enough for their common
beginning are the runs.
"""

from __future__ import annotations

from bisect import bisect, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.blocks import BLOCK_BYTES, Words, split_words, text_blocks
from ledgerlens.session import ship_package

LEAST_WORDS = 6  # of a run
LEAST_PERIODS = 4
_COMMON = LEAST_WORDS - 1  # words that the suffixes of a pair have in common, at least


def _prefix_ranks(words: Words) -> list[np.ndarray]:
    """For 1, 2, 4, ... words, a rank of each suffix among those of its text by so many first words.

    Equal ranks mean equal words.  The last ranks tell all suffixes apart.  In each step only
    suffixes that still share their rank are sorted; one more entry stands for the end of all texts.
    """
    n, texts = len(words.ids), words.texts
    rank = np.full(n + 1, -1, np.int64)
    active = np.arange(n)
    key, base = texts * np.int64(len(words.vocabulary) + 1) + words.ids, np.zeros(n, np.int64)
    ranks, length = [], 1
    while True:
        order = np.argsort(key, kind="stable")
        active, key, base = active[order], key[order], base[order]
        place = np.arange(len(active))
        first = np.append(True, key[1:] != key[:-1])[:len(key)]
        block = np.append(True, base[1:] != base[:-1])[:len(key)]
        rank[active] = base + np.maximum.accumulate(np.where(first, place, 0)) - np.maximum.accumulate(np.where(block, place, 0))
        ranks.append(rank.astype(np.int32))
        alone = first & np.append(first[1:], True)[:len(key)]
        active = np.sort(active[~alone])
        if not len(active):
            return ranks
        base, after = rank[active], np.minimum(active + length, n)
        inside = after < words.starts[texts[active] + 1]
        key = base * (n + 1) + np.where(inside, rank[after] + 1, 0)
        length *= 2


def _shared(ranks: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many first words the suffixes at a and b have in common, pair by pair."""
    total = np.zeros(len(a), np.int64)
    for power in range(len(ranks) - 1, -1, -1):
        total += np.where(ranks[power][a + total] == ranks[power][b + total], 1 << power, 0)
    return total


def _join(a: list[int], b: list[int], shared: int, left: dict[int, int], runs: dict[tuple[int, int], int]) -> list[int]:
    """The places of two parts of an interval in one list; pairs between them that are runs go to ``runs``."""
    few, many = sorted((a, b), key=len)
    for place in few:
        at = bisect(many, place)
        for other in many[max(0, at - 1):at + 1]:
            start, period = min(place, other), abs(place - other)
            if left[place] != left[other] and shared >= max((LEAST_PERIODS - 1) * period, LEAST_WORDS - period):
                stretch = start, period + shared
                runs[stretch] = min(period, runs.get(stretch, period))
    for place in few:
        insort(many, place)
    return many


def _pairs(places: list[int], shared: list[int], left: dict[int, int]) -> dict[tuple[int, int], int]:
    """Period by start and length of the runs among sorted suffixes, given what each shares with the next."""
    runs: dict[tuple[int, int], int] = {}
    open_intervals: list[tuple[int, list[int]]] = []
    for place, common in zip(places, shared):
        part = [place]
        while open_intervals and open_intervals[-1][0] >= common:
            length, before = open_intervals.pop()
            part = _join(before, part, length, left, runs)
        open_intervals.append((common, part))
    return runs


def find_runs(words: Words) -> np.ndarray:
    """Start (in all texts' words), length and period of every run, a row each, by start and period."""
    if not len(words.ids):
        return np.zeros((0, 3), np.int64)
    ranks = _prefix_ranks(words)
    order = np.argsort(ranks[-1][:-1], kind="stable") if len(ranks) > 2 else np.zeros(0, np.int64)
    alike = np.zeros(len(order), bool)  # suffixes that share their first words with the next
    alike[:-1] = ranks[min(2, len(ranks) - 1)][order[1:]] == ranks[min(2, len(ranks) - 1)][order[:-1]]
    order = order[alike | np.append(False, alike[:-1])[:len(order)]]
    if not len(order):
        return np.zeros((0, 3), np.int64)
    shared = np.append(_shared(ranks, order[:-1], order[1:]), 0)
    shared[shared < _COMMON] = 0
    left = np.where(np.isin(order, words.starts), -1, words.ids[order - 1])
    # The tree falls apart where nothing is shared.  Only parts with several left words and near places can hold runs.
    part = np.append(0, np.cumsum(shared[:-1] == 0))
    heads = np.flatnonzero(np.append(True, part[1:] != part[:-1]))
    classes = np.maximum.reduceat(left, heads) > np.minimum.reduceat(left, heads)
    by_place = np.lexsort((order, part))
    gaps = np.append(np.diff(order[by_place]), 0)
    gaps[np.append(heads[1:], len(order)) - 1] = len(words.ids)
    chosen = classes & ((LEAST_PERIODS - 1) * np.minimum.reduceat(gaps, heads) <= np.maximum.reduceat(shared, heads))
    found = []
    for start, end in zip(heads[chosen].tolist(), np.append(heads[1:], len(order))[chosen].tolist()):
        places = order[start:end].tolist()
        runs = _pairs(places, shared[start:end].tolist(), dict(zip(places, left[start:end].tolist())))
        found += [(place, length, period) for (place, length), period in runs.items()]
    return np.array(sorted(found, key=lambda run: (run[0], run[2])), np.int64).reshape(-1, 3)


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Columns doc_id, runs and collapsed for each row of ``docs`` (doc_id and text).

    runs: start, length and period of each run of LEAST_WORDS words and LEAST_PERIODS periods or
    more, in words from the start of the text, by start and period.  collapsed: the words of the text
    joined by blanks, without what runs repeat after their first period.  A null, empty or blank text has no runs
    and an empty collapsed text.
    """
    ship_package()

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, limit=2 * BLOCK_BYTES):
            words = split_words(block["text"])
            start, length, period = find_runs(words).T
            text = np.searchsorted(words.starts, start, side="right") - 1
            edges = np.zeros(len(words.ids) + 1, np.int64)
            np.add.at(edges, start + period, 1)
            np.add.at(edges, start + length, -1)
            kept = np.cumsum(edges)[:-1] == 0
            runs = pa.StructArray.from_arrays([pa.array(x) for x in (start - words.starts[text], length, period)], ["start", "length", "period"])
            offsets = np.searchsorted(text, np.arange(block.num_rows + 1)).astype(np.int32)
            left = np.append(0, np.cumsum(kept))[words.starts].astype(np.int32)
            collapsed = pc.binary_join(pa.ListArray.from_arrays(pa.array(left), words.vocabulary.take(pa.array(words.ids[kept]))), " ")
            yield pa.RecordBatch.from_arrays([block["doc_id"], pa.ListArray.from_arrays(pa.array(offsets), runs), collapsed], ["doc_id", "runs", "collapsed"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        report, "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string")


def run_report(docs: DataFrame) -> DataFrame:
    """For each row of ``docs`` (doc_id and text) its number of runs, its longest run and digests of all runs and of the collapsed text."""
    longest = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"]).alias("shorter"), r["start"].alias("start"), r["period"].alias("period"))))
    listed = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    return periodic_runs(docs).withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "longest.start", (-F.col("longest.shorter")).alias("length"), "longest.period",
        F.floor(F.lit(-1000) * F.col("longest.shorter") / F.col("longest.period")).alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
