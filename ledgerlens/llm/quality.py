"""Rule-based quality filter: text statistics and distance from how a language usually looks.

Each language of the corpus gets two reference histograms: of character classes, and of the
words that make up a noticeable share of the language.  A document is kept if it passes the
basic rules (length, repetition) and its own histograms lie near those of at least one
language, by Jensen-Shannon distance.  A short document's histogram is mostly noise, so each
comparison has a minimum length below which it is left out, and its limit is wider near that
length.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.blocks import Words, long_array, plain_words, split_words, text_blocks
from ledgerlens.session import reliable_checkpoint, ship_package
from ledgerlens.sources.tables import read_table

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
WINDOW = 8
SYMBOLS = r"[#*$%&|<>]"
COMMON_SHARE = 0.004  # of a language's words; so a language has at most 250 common words
CLASS_LIMIT, CLASS_NOISE, CLASS_MIN_CHARS = 0.17, 2.0, 100
WORD_LIMIT, WORD_NOISE, WORD_MIN_WORDS = 0.23, 1.0, 50

# Classes of characters, told by the first byte in UTF-8; 0 is for bytes that don't count.
_CLASSES = np.zeros(256, np.uint8)
for _class, _bytes in enumerate((b"aeiou", b"bcdfghjklmnpqrstvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789",
                                 b".,;:'\"?!()-", b"#$%&*+/<=>@[\\]^_`{|}~", bytes(range(0xC2, 0xE0)),
                                 bytes(range(0xE0, 0xF5))), 1):
    _CLASSES[list(_bytes)] = _class
N_CLASSES = int(_CLASSES.max())
_NUMBER = r"^[^\pL]*[0-9][^\pL]*$|[0-9A-Fa-f]{16,}"  # numbers, and codes in hexadecimal; each counts as one digit


class Reference(NamedTuple):
    """How a language looks: shares of the character classes, and of its common words."""

    classes: np.ndarray
    words: dict[str, float]


def _places(plain: pa.Array, common: list[str]) -> np.ndarray:
    """For each word, its place in ``common``, or the length of that."""
    return pc.fill_null(pc.index_in(plain, pa.array(common, pa.string())), len(common)).to_numpy(zero_copy_only=False)


def _class_counts(words: Words) -> np.ndarray:
    """For each word of the vocabulary, its characters of each class.

    One card or phone number mustn't outweigh the words of a short text.
    """
    size, written = len(words.vocabulary), pc.replace_substring_regex(words.vocabulary, _NUMBER, "0")
    lengths = pc.binary_length(written).to_numpy(zero_copy_only=False)
    letters = np.frombuffer(b"".join(written.cast(pa.binary()).to_pylist()), np.uint8)
    owner = np.repeat(np.arange(size), lengths)
    counts = np.bincount(owner * (N_CLASSES + 1) + _CLASSES[letters], minlength=size * (N_CLASSES + 1))
    return counts.reshape(size, N_CLASSES + 1)[:, 1:]


def _repeated_lines(texts: pa.Array) -> np.ndarray:
    """For each text, lines with a word that are equal to an earlier line."""
    lists = pc.split_pattern(pc.fill_null(texts, ""), "\n")
    offsets = lists.offsets.to_numpy()
    owner = np.repeat(np.arange(len(texts)), np.diff(offsets))
    lines = lists.flatten()
    filled = pc.greater(pc.binary_length(pc.ascii_trim_whitespace(lines)), 0)
    owner = owner[filled.to_numpy(zero_copy_only=False)]
    coded = lines.filter(filled).dictionary_encode()
    seen = np.unique(owner * max(1, len(coded.dictionary)) + coded.indices.to_numpy())
    first = np.bincount(seen // max(1, len(coded.dictionary)), minlength=len(texts))
    return np.bincount(owner, minlength=len(texts)) - first


def _repeated_words(words: Words, window: int = WINDOW) -> np.ndarray:
    """For each text, words inside windows of ``window`` words that it holds more than once."""
    n = len(words.ids)
    if n < window:
        return np.zeros(len(words.starts) - 1, np.int64)
    draw = np.random.default_rng(0)
    code = draw.integers(1 << 63, size=len(words.vocabulary), dtype=np.uint64)[words.ids]
    hashed = np.zeros(n - window + 1, np.uint64)
    for k in range(window):
        hashed = hashed * np.uint64(0x9E3779B97F4A7C15) + code[k:n - window + 1 + k]
    texts = words.texts
    whole = np.flatnonzero(texts[: n - window + 1] == texts[window - 1:])
    hashed = hashed[whole] + texts[whole].astype(np.uint64) * np.uint64(0xD1B54A32D192ED03)
    order = np.argsort(hashed)
    same = hashed[order][1:] == hashed[order][:-1]
    twice = np.zeros(len(whole), bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    edges = np.zeros(n + 1, np.int64)
    edges[whole[twice]] += 1
    edges[whole[twice] + window] -= 1
    return words.totals(np.cumsum(edges[:-1]) > 0)


def _distance(counts: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance (0 to 1) of each row of counts from the reference."""
    p = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    middle = (p + reference) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        divergence = np.where(p > 0, p * np.log2(p / middle), 0).sum(axis=1)
        divergence += np.where(reference > 0, reference * np.log2(reference / middle), 0).sum(axis=1)
    return np.sqrt(np.clip(divergence / 2, 0, 1))


def _nearest(words: Words, references: dict[str, Reference]) -> tuple[np.ndarray, np.ndarray]:
    """For each text, its least distance from a language by classes, and by common words."""
    n = len(words.starts) - 1
    by_word = _class_counts(words)
    classes = np.stack([words.totals(by_word[:, c][words.ids]) for c in range(N_CLASSES)], axis=1)
    plain, texts = plain_words(words.vocabulary), words.texts
    near_classes, near_words = np.ones(n), np.ones(n)
    for reference in references.values():
        near_classes = np.minimum(near_classes, _distance(classes, reference.classes))
        place, width = _places(plain, [*reference.words]), len(reference.words) + 1
        counts = np.bincount(texts * width + place[words.ids], minlength=n * width).reshape(n, width)
        shares = np.array([*reference.words.values()])
        near_words = np.minimum(near_words, _distance(counts, np.append(shares, max(0.0, 1 - shares.sum()))))
    return near_classes, near_words


def measure(texts: pa.Array, references: dict[str, Reference]) -> dict[str, np.ndarray]:
    """The statistics and the verdict for each text."""
    words = split_words(texts)
    n_words = words.counts
    out = {
        "n_words": n_words,
        "word_chars": words.totals(pc.utf8_length(words.vocabulary).to_numpy(zero_copy_only=False)[words.ids]),
        "n_symbols": words.totals(pc.count_substring_regex(words.vocabulary, SYMBOLS).to_numpy(zero_copy_only=False)[words.ids]),
        "n_dup_lines": _repeated_lines(texts),
        "n_repeat_words": _repeated_words(words),
    }
    out["base_failed"] = (n_words < MIN_WORDS) | (100 * out["n_repeat_words"] > MAX_REPEATED_PERCENT * n_words)
    by_class, by_word = _nearest(words, references) if references else (np.zeros(len(texts)),) * 2
    chars = out["word_chars"]
    far = (chars >= CLASS_MIN_CHARS) & (by_class > CLASS_LIMIT + CLASS_NOISE / np.sqrt(np.maximum(chars, 1)))
    far |= (n_words >= WORD_MIN_WORDS) & (by_word > WORD_LIMIT + WORD_NOISE / np.sqrt(np.maximum(n_words, 1)))
    return out | {"kept": ~out["base_failed"] & ~far, "class_distance": by_class, "word_distance": by_word}


def _by_language(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[str, Words]]:
    for block in text_blocks(batches):
        for language in pc.unique(block["lang"]).to_pylist():
            yield language, split_words(block["text"].filter(pc.equal(block["lang"], language)))


def language_references(docs: DataFrame) -> dict[str, Reference]:
    """References of all languages in ``docs`` (columns text and lang), from all its rows.

    Counting every word would shuffle as much as the texts hold.  But a word with a share s of a
    language has a share of s / 2 in some partitions, and these hold half of its uses at least.
    So the first pass gathers the words that are common in some partition, which leaves at most
    2 / s words that can be common in all; the second pass counts just those.
    """
    ship_package()
    docs = docs.where("text is not null and lang is not null").select("text", "lang")

    def survey(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counted: dict[str, dict[str, int]] = {}
        for language, words in _by_language(batches):
            own, told = np.bincount(words.ids, minlength=len(words.vocabulary)), counted.setdefault(language, {})
            found = pa.table({"word": plain_words(words.vocabulary), "n": own}).group_by("word").aggregate([("n", "sum")])
            classes = {f" {c}": n for c, n in enumerate((own @ _class_counts(words)).tolist())}
            for word, n in [*zip(found["word"].to_pylist(), found["n_sum"].to_pylist()), *classes.items(), (" words", len(words.ids))]:
                told[word] = told.get(word, 0) + n
        for language, told in counted.items():
            kept = {w: n for w, n in told.items() if w[:1] == " " or w and n >= COMMON_SHARE / 2 * told[" words"]}
            yield pa.RecordBatch.from_arrays([pa.array([language] * len(kept)), pa.array(kept.keys()), long_array([*kept.values()])], ["lang", "word", "n"])

    counts = "lang string, word string, n long"
    surveyed = reliable_checkpoint(docs.mapInArrow(survey, counts).groupBy("lang", "word").agg(F.sum("n").alias("n")))
    written = surveyed.where("word = ' words' and n > 0").select("lang", F.col("n").alias("total"))
    totals = {row["lang"]: row["total"] for row in written.collect()}
    rows = surveyed.join(F.broadcast(written), "lang").where(
        F.col("word").startswith(" ") | (F.col("n") >= COMMON_SHARE / 2 * F.col("total"))).collect()
    classes = {language: np.zeros(N_CLASSES) for language in totals}
    candidates: dict[str, list[str]] = {language: [] for language in totals}
    for row in rows:
        if row["lang"] in totals and row["word"][0] != " ":
            candidates[row["lang"]].append(row["word"])
        elif row["lang"] in totals and row["word"] != " words":
            classes[row["lang"]][int(row["word"])] = row["n"]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, np.ndarray] = {}
        for language, words in _by_language(batches):
            if common := candidates.get(language):
                place = _places(plain_words(words.vocabulary), common)
                found[language] = found.get(language, 0) + np.bincount(place[words.ids], minlength=len(common) + 1)
        for language, own in found.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([language] * (len(own) - 1)), pa.array(candidates[language]), long_array(own[:-1])], ["lang", "word", "n"])

    shares: dict[str, dict[str, float]] = {language: {} for language in totals}
    for row in docs.mapInArrow(count, counts).groupBy("lang", "word").agg(F.sum("n").alias("n")).collect():
        if row["n"] >= COMMON_SHARE * totals[row["lang"]]:
            shares[row["lang"]][row["word"]] = row["n"] / totals[row["lang"]]
    return {language: Reference(classes[language] / max(1, classes[language].sum()), dict(sorted(shares[language].items())))
            for language in totals}


def quality_report(docs: DataFrame, references: dict[str, Reference]) -> DataFrame:
    """For each row of ``docs`` (columns doc_id and text), the statistics of its text and the verdict.

    A null or empty text has no words, so it fails the basic rules.  Repeated rows are judged each
    on its own, and an empty table gives an empty report.
    """
    ship_package()

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            found = measure(block["text"], references)
            yield pa.RecordBatch.from_arrays([block["doc_id"], *map(pa.array, found.values())], ["doc_id", *found])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        report, "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
                "base_failed boolean, kept boolean, class_distance double, word_distance double")


def keep_good(docs: DataFrame, references: dict[str, Reference]) -> DataFrame:
    """The rows of ``docs`` whose text passes, with all their columns."""
    ship_package()

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            yield block.filter(pa.array(measure(block["text"], references)["kept"]))

    return docs.mapInArrow(keep, docs.schema)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics and verdict for each document of the table ``documents``."""
    docs = read_table(spark, folder, "documents")
    return quality_report(docs, language_references(docs))
