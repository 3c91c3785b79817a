"""Similarity digests of documents from their improbable features.

A feature is a window of bytes: each byte of a text with those before it, blanks before the text's
start.  So a text has a window for each byte, and all texts are measured alike, however short.  Text
seldom fills a window with as many different bytes as it could, so the rarity of a window grows with
its entropy.  Blanks, rules and other runs that many documents share have little entropy and rank
last.  A window that is the rarest of its neighbourhood often enough is selected.  The selected
features go to a chain of Bloom filters, a new one after every FEATURES; two digests are as alike as
the bits of their filters overlap, beyond what chance gives.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructType

from ledgerlens.llm.blocks import text_blocks
from ledgerlens.session import ship_package, shuffle_partitions
from ledgerlens.sources.tables import read_table

WINDOW = 16  # bytes of a feature
NEAR = 8  # windows of a neighbourhood
POPULAR = 2  # neighbourhoods in which a selected window is the rarest
BITS, HASHES, FEATURES = 2048, 5, 160
BLOCK = 1024  # filters of each text that are compared at a time

# What a byte adds to the entropy's sum when its count in the window goes from n - 1 to n.
_STEP = np.diff([0, 0, *(round(1000 * n * np.log2(n)) for n in range(2, WINDOW + 1))], prepend=0).astype(np.int32)


def padded(text: bytes) -> np.ndarray:
    return np.frombuffer(b" " * (WINDOW - 1) + text, np.uint8)


def entropies(text: np.ndarray) -> np.ndarray:
    """1000 times the entropy of each window of the padded text, up to a constant."""
    n = len(text)
    if n < WINDOW:
        return np.zeros(0, np.int32)
    order = np.argsort(text, kind="stable")
    keys = text[order].astype(np.int64) * (2 * n + 2 * WINDOW) + order
    ahead, behind = np.empty(n, np.int64), np.empty(n, np.int64)
    places = np.arange(n)
    ahead[order] = np.searchsorted(keys, keys + WINDOW) - places  # equal bytes from here to the end of the window
    behind[order] = places + 1 - np.searchsorted(keys, keys - WINDOW + 1)
    start = np.bincount(text[:WINDOW])
    changes = _STEP[behind[WINDOW:]] - _STEP[ahead[:n - WINDOW]]
    return -np.cumsum(np.append(_STEP.cumsum()[start].sum(), changes)).astype(np.int32)


def select(ranks: np.ndarray) -> np.ndarray:
    """Places of the windows that have the highest rank, or the first of equals, in POPULAR neighbourhoods."""
    if not len(ranks):
        return np.zeros(0, np.int64)
    best = (ranks.astype(np.int64) << 32) - np.arange(len(ranks))
    near, reach = best, 1
    while reach < min(NEAR, len(ranks)):
        step = min(reach, NEAR - reach, len(near) - 1)
        near = np.maximum(near[:-step], near[step:])
        reach += step
    won = np.bincount(-near & 0xFFFFFFFF, minlength=len(ranks))
    return np.flatnonzero(won >= min(POPULAR, won.max()))


def filters(text: bytes, ranks: np.ndarray) -> np.ndarray:
    """The chain of Bloom filters of a text, one in each row, eight bits in a byte."""
    if not text:
        return np.zeros((0, BITS // 8), np.uint8)
    windows = np.lib.stride_tricks.sliding_window_view(padded(text), WINDOW)[select(ranks)]
    hashed = np.zeros(len(windows), np.uint64)
    for part in np.ascontiguousarray(windows).view("<u8").T:
        hashed = (hashed ^ part) * np.uint64(0x9E3779B97F4A7C15)
        hashed ^= hashed >> np.uint64(29)
    hashed = hashed[np.sort(np.unique(hashed, return_index=True)[1])]
    chain = np.zeros((-(-len(hashed) // FEATURES), BITS), bool)
    for k in range(HASHES):
        chain[np.arange(len(hashed)) // FEATURES, (hashed >> np.uint64(11 * k)).astype(np.int64) % BITS] = True
    return np.packbits(chain, axis=1)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """0 to 1: how far the bits of the shorter chain lie in the best filters of the other, beyond chance."""
    if np.array_equal(a, b):
        return 1.0
    if not len(a) or not len(b):
        return 0.0
    if (len(a), a.tobytes()) > (len(b), b.tobytes()):
        a, b = b, a
    total = score = 0.0
    for i in range(0, len(a), BLOCK):
        x = np.unpackbits(a[i:i + BLOCK], axis=1).astype(np.float32)
        n, best = x.sum(1), np.zeros(len(x))
        for j in range(0, len(b), BLOCK):
            y = np.unpackbits(b[j:j + BLOCK], axis=1).astype(np.float32)
            m = y.sum(1)
            chance = np.outer(n, m) / BITS
            best = np.maximum(best, ((x @ y.T - chance) / (np.minimum.outer(n, m) - chance)).max(1))
        total, score = total + float(n.sum()), score + float(n @ best)
    return min(1.0, score / total)


def written(chain: np.ndarray) -> str:
    return base64.b64encode(chain.tobytes()).decode()


class Digest(NamedTuple):
    text: str
    ranks: np.ndarray
    chain: np.ndarray

    @classmethod
    def of(cls, text: str) -> Digest:
        ranks = entropies(padded(text.encode()))
        return cls(text, ranks, filters(text.encode(), ranks))


def edit(one: Digest, other: Digest) -> tuple[str, np.ndarray]:
    """The text with its last quarter replaced by the start of the other, and its filters.

    Windows inside either text have the entropy that they have there; only those across the seam
    are new.
    """
    cut = len(one.text) // 4
    kept, new = one.text[:len(one.text) - cut].encode(), other.text[:cut].encode()
    seam = entropies(padded(kept + new[:WINDOW - 1])[len(kept):])
    return (kept + new).decode(), filters(kept + new, np.concatenate([one.ranks[:len(kept)], seam, other.ranks[WINDOW - 1:len(new)]]))


def with_following(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id and text) in stretches of ascending doc_id, each followed by the next one's first row.

    Adds columns stretch and extra (true for that first row).  After the last stretch comes the first.
    Only the least doc_id of each stretch goes to the driver.
    """
    ship_package()
    n = 4 * shuffle_partitions(docs.sparkSession)
    ranged = docs.select("doc_id").repartitionByRange(n, "doc_id").groupBy(F.spark_partition_id()).agg(F.min("doc_id").alias("first"))
    first = np.unique(np.array([row["first"] for row in ranged.collect()], np.int64))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["doc_id"].to_numpy(zero_copy_only=False)
            stretch = np.searchsorted(first, ids, side="right") - 1
            heads = np.flatnonzero(first[stretch] == ids)
            for rows, to, extra in ((batch, stretch, False), (batch.take(pa.array(heads)), (stretch[heads] - 1) % len(first), True)):
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(to), pa.array([extra] * len(to), pa.bool_())],
                                                 [*rows.schema.names, "stretch", "extra"])

    schema = StructType(docs.schema.fields[:]).add("stretch", LongType()).add("extra", BooleanType())
    return docs.mapInArrow(deal, schema).repartition("stretch").sortWithinPartitions("stretch", "extra", "doc_id")


def digests(docs: DataFrame) -> DataFrame:
    """Digests of each row of ``docs`` (doc_id and text) and of its edited text, and how alike they are.

    The edited text ends with the start of the next document's.  A null text is taken as empty.
    Texts without a byte have an empty digest, which is like no other but itself.
    """
    ship_package()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before, rows = None, []
        for block in text_blocks(batches):
            for doc_id, text, stretch, extra in zip(*(block[c].to_pylist() for c in ("doc_id", "text", "stretch", "extra"))):
                if before and before[2:] == (stretch, True):
                    continue  # another row with the first doc_id of the next stretch
                own = Digest.of(text or "")
                if before:
                    was = before[1]
                    changed, chain = edit(was, own)
                    rows.append((before[0], len(was.text), hashlib.sha256(changed.encode()).hexdigest(), written(was.chain),
                                 written(chain), likeness(was.chain, chain), likeness(was.chain, own.chain)))
                before = None if extra else (doc_id, own, stretch, extra)
            if rows:
                yield pa.RecordBatch.from_arrays([*map(pa.array, zip(*rows))], names)
                rows = []

    schema = (StructType().add("doc_id", "long").add("n_chars", "long").add("edited_sha256", StringType()).add("fingerprint", StringType())
              .add("edited_fingerprint", StringType()).add("near_edited", "double").add("near_next", "double"))
    names = schema.names
    return with_following(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")).mapInArrow(digest, schema)


def document_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of the documents of the table ``documents``, whole and edited."""
    return digests(read_table(spark, folder, "documents"))
