"""Token counts by greedy longest match, without building the pieces.

The vocabulary is a trie.  Where a word can't go on from a node, the node's failure link leads to
the node for what is left after the longest pieces are cut off, and a precomputed number says how
many pieces these were.  So a word is read once, whatever the lengths of the pieces.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.blocks import long_array, merged, split_words, text_blocks
from ledgerlens.llm.pretokens import Splitter, byte_characters, default_tokenizer
from ledgerlens.llm.shared import Shared
from ledgerlens.session import ship_package
from ledgerlens.sources.tables import read_table

END = 256  # the symbol after the last byte of a word
SYMBOLS = 257


class PieceAutomaton:
    """Counts the pieces of words.  A piece is a tuple of bytes, with END last if it closes a word."""

    def __init__(self, pieces: Iterable[tuple[int, ...]]):
        children: list[dict[int, int]] = [{}]
        whole = [False]
        for piece in filter(None, pieces):
            node = 0
            for symbol in piece:
                if symbol not in children[node]:
                    children[node][symbol] = len(children)
                    children.append({})
                    whole.append(False)
                node = children[node][symbol]
            whole[node] = True
        link, cut = [-1] * len(children), [0] * len(children)
        level = [(0, symbol, child) for symbol, child in children[0].items()]
        while level:
            for parent, symbol, node in level:
                if whole[node]:
                    link[node], cut[node] = 0, 1
                    continue
                back, n = link[parent], cut[parent]
                while back >= 0 and symbol not in children[back]:
                    n += cut[back]
                    back = link[back]
                if back >= 0:
                    link[node], cut[node] = children[back][symbol], n
            level = [(node, symbol, child) for _, _, node in level for symbol, child in children[node].items()]
        edges = sorted((node * SYMBOLS + symbol, child) for node, own in enumerate(children) for symbol, child in own.items())
        self.edges, self.targets = np.array(edges, np.int64).reshape(-1, 2).T.copy()
        self.link, self.cut = np.array(link), np.array(cut)

    def count(self, words: pa.Array) -> np.ndarray:
        """Pieces of each word (bytes); a word that the pieces can't make up counts as one."""
        listed = words.to_pylist()
        lengths = np.array([len(w) for w in listed], np.int64)
        ends = np.cumsum(lengths + 1)
        symbols = np.full(lengths.sum() + len(lengths), END)
        inside = np.ones(len(symbols), bool)
        inside[ends - 1] = False
        symbols[inside] = np.frombuffer(b"".join(listed), np.uint8)
        counts = np.zeros(len(listed), np.int64)
        word, at, node = np.arange(len(listed)), ends - lengths - 1, np.zeros(len(listed), np.int64)
        while len(word):
            over = at == ends[word]
            key = node * SYMBOLS + symbols[np.minimum(at, len(symbols) - 1)]
            edge = np.minimum(np.searchsorted(self.edges, key), len(self.edges) - 1)
            moved = (self.edges[edge] == key) & ~over
            back = np.where(moved | (over & (node == 0)), node, self.link[node])
            counts[word] += np.where(moved, 0, self.cut[node])
            counts[word[back < 0]] = 1
            node, at = np.where(moved, self.targets[edge], back), at + moved
            going = (back >= 0) & ~(over & (node == 0))
            word, at, node = word[going], at[going], node[going]
        return counts


def pieces_of(definition: str) -> Iterator[tuple[int, ...]]:
    """The vocabulary of a byte-level tokenizer file with marked word ends."""
    model = json.loads(definition)["model"]
    suffix = model["end_of_word_suffix"]
    bytes_of = {c: b for b, c in enumerate(byte_characters())}
    for token in model["vocab"]:
        closes = token.endswith(suffix)
        yield *(bytes_of[c] for c in (token.removesuffix(suffix) if closes else token)), *[END] * closes


def piece_counts(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Columns doc_id, n_parts and n_pieces for each row of ``docs`` (doc_id and text).

    Parts are words, numbers and runs of punctuation as the tokenizer cuts them.  A null or empty
    text has none.
    """
    ship_package()
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    shared = Shared(docs.sparkSession, (Splitter(definition), PieceAutomaton(pieces_of(definition))))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splitter, automaton = shared.value
        for block in text_blocks(merged(batches), limit=32 << 20):
            words = split_words(block["text"])
            parts = splitter.cut(words.vocabulary)
            pieces = np.concatenate([[0], np.cumsum(automaton.count(parts.distinct)[parts.ids])])[parts.starts]
            yield pa.RecordBatch.from_arrays(
                [block["doc_id"], *(long_array(words.totals(np.diff(n)[words.ids])) for n in (parts.starts, pieces))],
                ["doc_id", "n_parts", "n_pieces"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(count, "doc_id long, n_parts long, n_pieces long")


def document_piece_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of each document of the table ``documents``."""
    return piece_counts(read_table(spark, folder, "documents"), default_tokenizer())
