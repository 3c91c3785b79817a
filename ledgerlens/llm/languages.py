"""Language identification for documents in one or several languages.

Each language has the frequencies of its runs of three bytes inside words.  A document is taken as
a mixture: each word comes from one language, in unknown proportions, which
expectation-maximisation estimates.  Then the languages are taken in the order of their
proportions, and a further one is added only if it raises the likelihood by more than its penalty.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.blocks import Words, plain_words, split_words, text_blocks
from ledgerlens.llm.toxicity import fold
from ledgerlens.llm.shared import Shared
from ledgerlens.session import ship_package
from ledgerlens.sources.tables import read_table

SAMPLE = 500  # documents of each language that its frequencies are learned from
BUCKETS = 1 << 16  # that the runs of bytes are hashed to
UNSEEN = 0.1  # what a bucket counts in a language besides its uses
BLOCK_BYTES, BLOCK_LANGUAGES = 2 << 20, 200  # of text scored at once, and less of it with more languages
CHUNK = 1 << 25  # words times languages that a step of expectation-maximisation takes at once
STEPS, SET_STEPS = 8, 3  # of expectation-maximisation over all languages, and for each set
PENALTY = 3.0  # for each language, times half the logarithm of the number of words
LARGEST_GAP = 8.0  # by which one word can speak against a language
UNKNOWN = "und"


class Model(NamedTuple):
    """Logarithms of the chances of the buckets in each language; only seen buckets are listed."""

    languages: list[str]
    starts: np.ndarray  # of each language, where its buckets start; then the number of all
    buckets: np.ndarray
    chances: np.ndarray
    unseen: np.ndarray  # for each language, the same for each bucket that isn't listed

    def of(self, k: int) -> np.ndarray:
        """For each bucket, the logarithm of its chance in language k."""
        own = slice(self.starts[k], self.starts[k + 1])
        chances = np.full(BUCKETS, self.unseen[k], np.float32)
        chances[self.buckets[own]] = self.chances[own]
        return chances


def _runs(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of all runs of three bytes in the words with a blank around, and the number of runs of each."""
    words = plain_words(vocabulary)
    lengths = pc.binary_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
    text = np.frombuffer(f" {'  '.join(words.to_pylist())} ".encode(), np.uint8).astype(np.uint32)
    runs = (text[:-2] << 16 | text[1:-1] << 8 | text[2:]) * np.uint32(0x9E3779B1) >> np.uint32(16)
    ends = np.cumsum(lengths + 2)
    inside = np.ones(len(runs) + 2, bool)
    inside[ends - 1] = inside[ends - 2] = False
    return runs[inside[:len(runs)]].astype(np.int64), lengths


def learn(labelled: DataFrame) -> Model:
    """Frequencies for the languages in ``labelled`` (lang and text), a bounded sample of each."""
    ship_package()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            for language in pc.unique(block["lang"]).to_pylist():
                words = split_words(block["text"].filter(pc.equal(block["lang"], language)))
                runs, lengths = _runs(words.vocabulary)
                uses = np.repeat(np.bincount(words.ids, minlength=len(lengths)), lengths)
                found = np.bincount(runs, weights=uses, minlength=BUCKETS).astype(np.int64)
                buckets = np.flatnonzero(found)
                yield pa.RecordBatch.from_arrays([pa.array([language] * len(buckets), pa.string()), pa.array(buckets), pa.array(found[buckets])], ["lang", "bucket", "n"])

    found = labelled.mapInArrow(count, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow()
    languages = sorted(pc.unique(found["lang"]).to_pylist())
    place = pc.index_in(found["lang"], pa.array(languages, pa.string())).to_numpy().astype(np.int64)
    order = np.argsort(place, kind="stable")
    place, n = place[order], found["n"].to_numpy()[order]
    totals = np.bincount(place, weights=n, minlength=len(languages)) + UNSEEN * BUCKETS
    return Model(languages, np.searchsorted(place, np.arange(len(languages) + 1)), found["bucket"].to_numpy()[order].astype(np.uint16),
                 np.log((n + UNSEEN) / totals[place]).astype(np.float32), np.log(UNSEEN / totals).astype(np.float32))


def _word_chances(words: Words, model: Model) -> np.ndarray:
    """For each word of the vocabulary its chance in each language, relative to the best."""
    runs, lengths = _runs(words.vocabulary)
    bounds = np.concatenate([[0], np.cumsum(lengths)])
    sums = np.zeros((len(lengths), len(model.languages)), np.float32)
    for k in range(len(model.languages)):
        total = np.concatenate([[0.0], np.cumsum(model.of(k)[runs], dtype=np.float64)])
        sums[:, k] = total[bounds[1:]] - total[bounds[:-1]]
    sums -= sums.max(axis=1, keepdims=True)
    return np.exp(np.maximum(sums, -LARGEST_GAP, out=sums), out=sums)


def mixtures(texts: pa.Array, model: Model) -> tuple[np.ndarray, np.ndarray]:
    """For each text the proportions of the languages, and which of them make up its set."""
    words, n, k = split_words(texts), len(texts), len(model.languages)
    filled = np.flatnonzero(words.counts)
    shares, chosen = np.full((n, k), 1 / max(1, k)), np.zeros((n, k), bool)
    if not len(filled) or not k:
        return shares, chosen
    chances, counts = _word_chances(words, model), words.counts[filled]
    owner = np.repeat(np.arange(len(filled)), counts)
    size = max(1, CHUNK // k)
    chunks = [(words.ids[i:i + size], own := owner[i:i + size], np.flatnonzero(np.diff(own, prepend=-1))) for i in range(0, len(owner), size)]

    def improve(mixed: np.ndarray, steps: int) -> tuple[np.ndarray, np.ndarray]:
        """Proportions after so many steps, and the log likelihood of those before the last."""
        for _ in range(steps):
            sums, likelihood = np.zeros_like(mixed), np.zeros(len(mixed))
            for ids, own, starts in chunks:
                parts = chances[ids]
                parts *= mixed[own]
                total = parts.sum(axis=1)
                parts /= total[:, None]
                sums[own[starts]] += np.add.reduceat(parts, starts)
                likelihood[own[starts]] += np.add.reduceat(np.log(total), starts)
            mixed = (sums / counts[:, None]).astype(np.float32)
        return mixed, likelihood

    mixed, _ = improve(np.full((len(filled), k), 1 / k, np.float32), STEPS)
    rank = np.argsort(np.argsort(-mixed, axis=1, kind="stable"), axis=1, kind="stable")
    penalty = PENALTY * np.log(counts + 1) / 2
    best, size = np.full(len(filled), -np.inf), np.ones(len(filled), np.int64)
    for wanted in range(1, k + 1):
        subset = np.where(rank < wanted, mixed + 1e-6, 0)
        _, likelihood = improve((subset / subset.sum(axis=1, keepdims=True)).astype(np.float32), SET_STEPS if wanted > 1 else 1)
        better = (likelihood - wanted * penalty > best) & (size == max(1, wanted - 1))
        best, size = np.where(better, likelihood - wanted * penalty, best), np.where(better, wanted, size)
        if not better.any():
            break
    shares[filled], chosen[filled] = mixed, rank < size[:, None]
    return shares, chosen


def identify(docs: DataFrame, model: Model) -> DataFrame:
    """Columns doc_id, lang_pred, score and languages (all of the text's set) for each row of ``docs`` (doc_id and text).

    lang_pred has the largest proportion, which is the score.  A text that is null or has no letter
    gets "und", a score of 0 and no languages.
    """
    ship_package()
    shared = Shared(docs.sparkSession, model)

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages = np.array([*shared.value.languages, UNKNOWN], object)
        limit = BLOCK_BYTES * BLOCK_LANGUAGES // max(BLOCK_LANGUAGES, len(languages))
        for block in text_blocks(batches, limit=limit):
            shares, chosen = mixtures(block["text"], shared.value)
            known = pc.fill_null(pc.match_substring_regex(block["text"], r"\pL"), False).to_numpy(zero_copy_only=False) & (len(languages) > 1)
            first = np.where(known, shares.argmax(axis=1) if len(languages) > 1 else 0, len(languages) - 1)
            yield pa.RecordBatch.from_arrays(
                [block["doc_id"], pa.array(languages[first], pa.string()), pa.array(np.where(known, shares.max(axis=1, initial=0), 0.0)),
                 pa.array([languages[:-1][own].tolist() if k else [] for own, k in zip(chosen, known)], pa.list_(pa.string()))],
                ["doc_id", "lang_pred", "score", "languages"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        name, "doc_id long, lang_pred string, score double, languages array<string>")


def draw_by(rows: DataFrame, group: str, size: int) -> DataFrame:
    """At most ``size`` rows (doc_id and others) of each value of ``group``: those with the least hashes.

    Up to a size of 1,000, Spark cuts the groups before it shuffles them.
    """
    place = F.row_number().over(Window.partitionBy(group).orderBy(F.xxhash64("doc_id"), "doc_id"))
    return rows.withColumn("place", place).where(F.col("place") <= size).drop("place")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of each document of the table ``documents``, learned from four of its five parts."""
    docs = read_table(spark, folder, "documents")
    known = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & (fold(F.col("doc_id"), 5) != 0))
    chosen = F.broadcast(draw_by(known.select("doc_id", "lang"), "lang", SAMPLE).select("doc_id"))
    model = learn(known.join(chosen, "doc_id").select("lang", "text"))
    found = identify(docs, model)
    return found.select("doc_id", (fold(F.col("doc_id"), 5) == 0).alias("held_out"), "lang_pred", "score", "languages")
