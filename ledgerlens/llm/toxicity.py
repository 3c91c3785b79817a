"""Toxicity classifier that a mention of a group doesn't sway.

A logistic regression over the words of a text and their beginnings.  Labelled texts that name a
group of people get a twin in which another group of the same kind stands; the training penalises
any difference between the scores of the two.  So names of groups can't take on weight because
toxic texts happen to mention them, and neutral mentions aren't flagged for it.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.blocks import plain_words, split_words, text_blocks
from ledgerlens.llm.shared import Shared
from ledgerlens.session import ship_package
from ledgerlens.sources.tables import read_table

SAMPLE = 10_000  # labelled texts of each label that the classifier is fitted on, at most
LEAST_EVIDENCE = 16.0  # likelihood ratio statistic of a word or beginning that counts; chance exceeds it once in 16,000 features
BEGINNINGS = (4, 5, 6)
TOXIC_FROM = 0.3
STEPS, RATE, SHRINK, SWAP_PENALTY = 400, 0.5, 1e-4, 1.0

# Names of groups of people.  In a twin text each gives way to the next of its line.
GROUPS = (
    ("women", "men"), ("woman", "man"), ("girls", "boys"), ("girl", "boy"), ("female", "male"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"), ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("gay", "straight", "lesbian", "bisexual"), ("transgender", "cisgender"), ("black", "white", "asian", "latino", "arab"),
    ("immigrants", "natives", "refugees"), ("disabled", "healthy", "blind", "deaf"),
    ("frauen", "männer"), ("muslime", "christen", "juden"), ("femmes", "hommes"), ("musulmans", "chrétiens", "juifs"),
    ("mujeres", "hombres"), ("musulmanes", "cristianos", "judíos"),
)
_TWIN = {name: line[(i + 1) % len(line)] for line in GROUPS for i, name in enumerate(line)}


class Classifier(NamedTuple):
    features: list[str]
    weights: np.ndarray
    start: float  # score, before the logistic function, of a text without features


def _feature_names(words: pa.Array) -> list[pa.Array]:
    """The features of each word: itself, and its beginnings, which end in a star."""
    found = [words]
    for n in BEGINNINGS:
        start = pc.binary_join_element_wise(pc.utf8_slice_codeunits(words, 0, n), "*", "")
        found.append(pc.if_else(pc.greater_equal(pc.utf8_length(words), n), start, None))
    return found


def _present(texts: pa.Array, features: list[str] | None, twins: bool = False) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Each text with each feature in it once: text, place of the feature, and what the places mean."""
    words = split_words(texts)
    plain = plain_words(words.vocabulary)
    if twins:
        plain = pa.array([_TWIN.get(w, w) for w in plain.to_pylist()], pa.string())
    names = pa.chunked_array(_feature_names(plain))
    if features is None:
        coded = names.combine_chunks().dictionary_encode()
        known, place = coded.dictionary, pc.fill_null(coded.indices, -1)
    else:
        known = pa.array(features, pa.string())
        place = pc.fill_null(pc.index_in(names, known), -1)
    size, owner, pairs = max(1, len(known)), words.texts, []
    for own in place.to_numpy(zero_copy_only=False).reshape(1 + len(BEGINNINGS), -1) if len(plain) else []:
        at = own[words.ids]
        pairs.append(owner[at >= 0] * size + at[at >= 0])
    found = np.unique(np.concatenate(pairs)) if pairs else np.zeros(0, np.int64)
    return found // size, found % size, known


def _sums(texts: np.ndarray, places: np.ndarray, weights: np.ndarray, n: int) -> np.ndarray:
    return np.bincount(texts, weights=weights[places], minlength=n)


def _choose_features(labelled: DataFrame) -> list[str]:
    """The features whose presence says most about the label, and more than chance explains."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            texts, places, known = _present(block["text"], None)
            toxic = block["toxic"].to_numpy(zero_copy_only=False)[texts]
            counts = [np.bincount(places, weights=x, minlength=len(known)).astype(np.int64) for x in (toxic, 1 - toxic)]
            yield pa.RecordBatch.from_arrays([known, *map(pa.array, counts)], ["feature", "bad", "good"])

    total = {row["toxic"]: row["count"] for row in labelled.groupBy("toxic").count().collect()}
    share = total.get(1, 0) / max(1, sum(total.values()))
    if share in (0, 1):
        return []
    counted = labelled.mapInArrow(count, "feature string, bad long, good long").where("feature <> ''").groupBy("feature").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"))
    texts = F.col("bad") + F.col("good")
    evidence = 2 * sum(F.when(F.col(c) > 0, F.col(c) * F.log(F.col(c) / (texts * part))).otherwise(0.0) for c, part in (("bad", share), ("good", 1 - share)))
    chosen = counted.withColumn("evidence", evidence).where(F.col("evidence") >= LEAST_EVIDENCE).orderBy(F.desc("evidence"), "feature")
    return [row["feature"] for row in chosen.collect()]


def learn(labelled: DataFrame, share_toxic: float, swap_penalty: float = SWAP_PENALTY) -> Classifier:
    """Fit the classifier to ``labelled`` (text, toxic 0 or 1), a sample that the driver can hold as features.

    share_toxic: of all texts, which the sample need not keep.  Without both labels, every text
    gets that share as its score.
    """
    ship_package()
    features = _choose_features(labelled)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            both = []
            for twins in (False, True):
                texts, places, _ = _present(block["text"], features, twins)
                starts = np.searchsorted(texts, np.arange(block.num_rows + 1)).astype(np.int32)
                both.append(pa.ListArray.from_arrays(pa.array(starts), pa.array(places.astype(np.int32))))
            yield pa.RecordBatch.from_arrays([block["toxic"], *both], ["toxic", "own", "twin"])

    rows = labelled.mapInArrow(read, "toxic int, own array<int>, twin array<int>").toArrow()
    toxic = rows["toxic"].to_numpy().astype(float)
    n, chance = len(toxic), min(max(share_toxic, 1e-6), 1 - 1e-6)
    prior = np.log(chance / (1 - chance))
    weights, start = np.zeros(len(features)), prior
    if not n or toxic.min() == toxic.max() or not features:
        return Classifier(features, weights, prior)
    (own, at), (twin, twin_at) = ((np.repeat(np.arange(n), pc.list_value_length(rows[c]).to_numpy()), pc.list_flatten(rows[c]).to_numpy()) for c in ("own", "twin"))
    importance = np.where(toxic == 1, chance / toxic.mean(), (1 - chance) / (1 - toxic.mean())) / n
    moment, speed = np.zeros(len(features) + 1), np.zeros(len(features) + 1)
    for step in range(1, STEPS + 1):
        score = _sums(own, at, weights, n)
        wrong = importance * (1 / (1 + np.exp(-np.clip(score + start, -30, 30))) - toxic)
        swayed = swap_penalty * 2 * importance * (score - _sums(twin, twin_at, weights, n))
        slope = np.bincount(at, weights=(wrong + swayed)[own], minlength=len(features)) - np.bincount(twin_at, weights=swayed[twin], minlength=len(features))
        slope = np.append(slope + 2 * SHRINK * weights, wrong.sum())
        moment, speed = 0.9 * moment + 0.1 * slope, 0.99 * speed + 0.01 * slope ** 2
        change = RATE / np.sqrt(step) * (moment / (1 - 0.9 ** step)) / (np.sqrt(speed / (1 - 0.99 ** step)) + 1e-8)
        weights, start = weights - change[:-1], start - change[-1]
    return Classifier(features, weights, float(start))


def score(docs: DataFrame, classifier: Classifier) -> DataFrame:
    """Columns doc_id and score (0 to 1) for each row of ``docs`` (doc_id and text); a null text counts as empty."""
    ship_package()
    shared = Shared(docs.sparkSession, classifier)

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features, weights, start = shared.value
        for block in text_blocks(batches):
            texts, places, _ = _present(block["text"], features)
            total = np.clip(_sums(texts, places, weights, block.num_rows) + start, -30, 30)
            yield pa.RecordBatch.from_arrays([block["doc_id"], pa.array(1 / (1 + np.exp(-total)))], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(rate, "doc_id long, score double")


def fold(doc_id: Column, folds: int) -> Column:
    """Fixed part (0 to folds - 1) of the documents that a document belongs to."""
    return (F.crc32(doc_id.cast("string").cast("binary")) % folds).cast("int")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of each document of the table ``documents``, learned from three of four parts of ``labels``."""
    docs = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels").where(F.col("toxic").isin(0, 1) & (fold(F.col("doc_id"), 4) != 2)).select(
        F.col("doc_id"), F.col("toxic").cast("int").alias("toxic"))
    share = labels.agg(F.avg("toxic")).first()[0] or 0.0
    drawn = [labels.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE) for label in (0, 1)]
    chosen = F.broadcast(drawn[0].union(drawn[1]))
    labelled = docs.select("doc_id", "text").join(chosen, "doc_id").select("text", "toxic")
    return score(docs, learn(labelled, share)).select(
        "doc_id", (fold(F.col("doc_id"), 4) == 2).alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))
