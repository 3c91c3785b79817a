"""Arrow batches of texts: slices of bounded size, and the words in them."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 2 << 20  # of text; the arrays that are made from it take up to 30 times as much


def text_blocks(batches: Iterable[pa.RecordBatch], column: str = "text",
                limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each slice holds at most ``limit`` bytes of text, or one row."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < len(sizes):
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def merged(batches: Iterable[pa.RecordBatch], limit: int = 16 * BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Join consecutive batches up to about ``limit`` bytes, for work that gains from many rows."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if held and sum(b.nbytes for b in held) + batch.nbytes > limit:
            yield held[0] if len(held) == 1 else pa.concat_batches(held)
            held = []
        held.append(batch)
    if held:
        yield held[0] if len(held) == 1 else pa.concat_batches(held)


class Words(NamedTuple):
    """The words of a block of texts: runs of anything but space, tab and line breaks."""

    ids: np.ndarray  # of each word in reading order, its place in the vocabulary
    starts: np.ndarray  # of each text, where its words start in ids; then the number of words
    vocabulary: pa.Array

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.starts)

    @property
    def texts(self) -> np.ndarray:
        """For each word, the text that it is in."""
        return np.repeat(np.arange(len(self.starts) - 1), self.counts)

    def totals(self, values: np.ndarray) -> np.ndarray:
        """For each text, the sum of ``values``, given for each word in reading order."""
        sums = np.concatenate([[0], np.cumsum(values)])
        return sums[self.starts[1:]] - sums[self.starts[:-1]]


def split_words(texts: pa.Array) -> Words:
    """The words of each text; a null text has none."""
    lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    offsets, flat = lists.offsets.to_numpy().astype(np.int64), lists.values
    filled = pc.greater(pc.binary_length(flat), 0)
    before = np.concatenate([[0], np.cumsum(filled.to_numpy(zero_copy_only=False))])
    coded = flat.filter(filled).dictionary_encode()
    return Words(coded.indices.to_numpy(), before[offsets], coded.dictionary)


def plain_words(vocabulary: pa.Array) -> pa.Array:
    """Words in lower case without the punctuation around them."""
    return pc.utf8_trim(pc.utf8_lower(vocabulary), characters=".,;:'\"?!()#$%&*|-")


def long_array(values: np.ndarray) -> pa.Array:
    return pa.array(np.asarray(values, dtype=np.int64))
