"""Byte-pair encoding and decoding of whole documents by an index of pair occurrences.

Each task gathers the distinct parts of its words, so a word is encoded once however often it
stands in the texts.  An index maps each pair of neighbouring symbols to all its positions.  The
pairs are merged in ascending rank, each at all its positions at once; a merge changes the pairs
to its left and right, whose positions then move to other entries of the index.
"""

from __future__ import annotations

import hashlib
import heapq
import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.blocks import long_array, merged, split_words, text_blocks
from ledgerlens.llm.pretokens import Splitter, byte_characters, default_tokenizer
from ledgerlens.llm.shared import Shared
from ledgerlens.session import ship_package
from ledgerlens.sources.tables import read_table

BLOCK_BYTES = 5 << 20  # the more text shares an index, the fewer steps, but a task needs 50 times as much memory


class PairEncoder:
    """The merges of a tokenizer file, as arrays."""

    def __init__(self, definition: str):
        self.splitter = Splitter(definition)
        model = json.loads(definition)["model"]
        vocabulary, suffix = model["vocab"], model["end_of_word_suffix"] or ""
        self.size = max([*vocabulary.values(), *self.splitter.special.values()]) + 1
        self.tokens = [""] * self.size
        for token, number in {**vocabulary, **self.splitter.special}.items():
            self.tokens[number] = token
        self.inner = np.array([vocabulary[c] for c in byte_characters()])
        self.final = np.array([vocabulary[c + suffix] for c in byte_characters()])
        pairs = np.array([(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in model["merges"]])
        keys = pairs[:, 0] * self.size + pairs[:, 1]
        order = np.argsort(keys)
        self.keys, self.ranks, self.merged = keys[order], order, pairs[:, 2]

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Ranks of pairs of symbols; len(merged) if they don't merge.  Symbol -1 divides parts."""
        keys = left * self.size + right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where((self.keys[at] == keys) & (left >= 0) & (right >= 0), self.ranks[at], len(self.merged))

    def encode(self, parts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all parts one after another, and the number of tokens of each part."""
        lengths = np.array([len(p) for p in parts.to_pylist()], np.int64)
        ends = np.cumsum(lengths + 1)  # each part is followed by a divider
        symbols = np.full(1 + lengths.sum() + len(lengths), -1, np.int64)
        inside = np.ones(len(symbols), bool)
        inside[0] = inside[ends] = False
        letters = np.frombuffer(b"".join(parts.to_pylist()), np.uint8)
        symbols[inside] = self.inner[letters]
        symbols[ends - 1] = np.where(lengths > 0, self.final[letters[np.cumsum(lengths) - 1]] if len(letters) else -1, -1)
        for place, part in enumerate(parts.to_pylist()):
            if part[:1] == b"<" and (number := self.splitter.special.get(part.decode(errors="replace"))) is not None:
                symbols[ends[place] - len(part):ends[place]] = -2  # removed below
                symbols[ends[place] - len(part)] = number
        self._merge(symbols)
        owner = np.repeat(np.arange(len(lengths)), lengths)
        kept = symbols[inside] >= 0
        return symbols[inside][kept], np.bincount(owner[kept], minlength=len(lengths))

    def _merge(self, symbols: np.ndarray) -> None:
        """Merge in place; a merged pair leaves its token at its first position and -2 at the others."""
        none, n = len(self.merged), len(symbols)
        following, previous = np.arange(1, n + 1), np.arange(-1, n - 1)
        rank = np.append(self._rank(symbols[:-1], symbols[1:]), none)
        positions = np.argsort(rank, kind="stable")
        bounds = np.searchsorted(rank[positions], np.arange(none + 1))
        index = {r: [positions[bounds[r]:bounds[r + 1]]] for r in np.flatnonzero(np.diff(bounds)).tolist()}
        active = [*index]
        heapq.heapify(active)
        while active:
            r = heapq.heappop(active)
            at = index.pop(r)
            at = at[0] if len(at) == 1 else np.unique(np.concatenate(at))
            at = at[rank[at] == r]  # others have changed since
            if not len(at):
                continue
            right = following[at]
            if len(at) > 1 and symbols[at[0]] == symbols[right[0]] and (chained := right[:-1] == at[1:]).any():
                # of a run of overlapping pairs, as in aaaa, every other one merges
                run = np.arange(len(at))
                run -= np.maximum.accumulate(np.where(np.append(False, chained), 0, run))
                at, right = at[run % 2 == 0], right[run % 2 == 0]
            after, before = following[right], previous[at]
            symbols[at], symbols[right] = self.merged[r], -2
            following[at], previous[after] = after, at
            rank[right] = none
            changed = np.concatenate([before, at])
            new = self._rank(symbols[changed], symbols[following[changed]])
            rank[changed] = new
            live = new < none
            changed, new = changed[live], new[live]
            if len(new):
                order = np.argsort(new, kind="stable")
                changed, new = changed[order], new[order]
                cuts = np.flatnonzero(np.diff(new)) + 1
                for own, found in zip(new[np.append(0, cuts)].tolist(), np.split(changed, cuts)):
                    if own in index:
                        index[own].append(found)
                    else:
                        index[own] = [found]
                        heapq.heappush(active, own)


def _gathered(starts: np.ndarray, values: pa.Array, chosen: pa.Array, text_starts: np.ndarray) -> pa.Array:
    """For each text the values of its words.

    starts: of each word of the vocabulary, where its values start.  chosen: the words of all texts
    in reading order.  text_starts: of each text, where its words start in chosen.
    """
    lists = pa.LargeListArray.from_arrays(pa.array(starts), values).take(chosen)
    bounds = np.concatenate([[0], np.cumsum(np.diff(starts)[chosen.to_numpy()])])
    return pa.LargeListArray.from_arrays(pa.array(bounds[text_starts]), lists.flatten())


def encode_texts(encoder: PairEncoder, texts: pa.Array) -> pa.Array:
    """The token ids of each text."""
    words = split_words(texts)
    parts = encoder.splitter.cut(words.vocabulary)
    ids, lengths = encoder.encode(parts.distinct)
    lists = pa.LargeListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(lengths)])), pa.array(ids.astype(np.int32)))
    by_part = lists.take(pa.array(parts.ids))
    starts = np.concatenate([[0], np.cumsum(lengths[parts.ids])])[parts.starts]
    return _gathered(starts, by_part.flatten(), pa.array(words.ids), words.starts)


def decode_texts(encoder: PairEncoder, ids: pa.Array) -> pa.Array:
    """The text of each list of ids: as this tokenizer has it, the tokens with a blank between."""
    return _joined(ids, encoder.tokens)


def _joined(ids: pa.Array, names: list[str]) -> pa.Array:
    return pc.binary_join(pa.LargeListArray.from_arrays(ids.offsets, pa.array(names, pa.string()).take(ids.values)), " ")


def encode_documents(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Columns doc_id, n_tokens, token_ids and decoded for each row of ``docs`` (doc_id and text).

    A null text is taken as empty; an empty text has no tokens and decodes to an empty text.
    """
    return _encoded(docs, tokenizer_file, "doc_id long, n_tokens long, token_ids array<int>, decoded string",
                    lambda encoder, ids: [ids.cast(pa.list_(pa.int32())), decode_texts(encoder, ids).cast(pa.string())])


def encoding_digests(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Columns doc_id, n_tokens, ids_sha256 and decoded_sha256: what to compare two encoders by."""
    def digests(encoder: PairEncoder, ids: pa.Array) -> list[pa.Array]:
        told = _joined(ids, [*map(str, range(encoder.size))]), decode_texts(encoder, ids)
        return [pa.array([hashlib.sha256(x.as_buffer()).hexdigest() for x in column], pa.string()) for column in told]

    return _encoded(docs, tokenizer_file, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string", digests)


def _encoded(docs: DataFrame, tokenizer_file: str, schema: str, columns) -> DataFrame:
    ship_package()
    with open(tokenizer_file, encoding="utf-8") as file:
        encoder = Shared(docs.sparkSession, PairEncoder(file.read()))
    names = [field.split()[0] for field in schema.split(", ")]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(merged(batches, limit=BLOCK_BYTES), limit=BLOCK_BYTES):
            ids = encode_texts(encoder.value, block["text"])
            yield pa.RecordBatch.from_arrays([block["doc_id"], long_array(pc.list_value_length(ids)), *columns(encoder.value, ids)], names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, schema)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests for each document of the table ``documents``."""
    return encoding_digests(read_table(spark, folder, "documents"), default_tokenizer())
