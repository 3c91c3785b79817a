"""Finds secrets in documents: by rules, and by the formats of the credentials that rules find.

What the rules find are labelled examples.  From a bounded sample of them comes one automaton for
each kind, and from other strings one for ordinary text.  Every string that could be a
credential and that no rule covers is then scored, and counts as a secret if a credential's format
makes it much likelier than ordinary text does.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.blocks import split_words, text_blocks
from ledgerlens.llm.formats import FormatAutomaton, log_chance
from ledgerlens.llm.samples import least_draws
from ledgerlens.session import reliable_checkpoint, ship_package
from ledgerlens.sources.tables import read_table

SAMPLE = 1000  # labelled examples of each kind from which its format is learned
LEAST_EXAMPLES = 5
MARGIN = 16.0  # logarithm of how much likelier than ordinary text a credential's format must make a string
UNSEEN, UNSEEN_ORDINARY = 1e-6, 1e-2  # chance of a character that the examples lack; ordinary text may hold anything
NUMBERS = 1e-2  # share of numbers, dates and the like among ordinary strings
MASK = "[secret]"

# kind: pattern, group with the credential, its least length, and what a text must hold to be searched
RULES = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 6,
               r"(?i)password|passwd|secret|token|api_?key"),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 20, "AKIA"),
    "hex": (re.compile(r"[0-9a-f]{24,}"), 0, 24, "[0-9a-f]{24}"),
}
KINDS = [*RULES, "format"]
# A string that could be a credential: as long as the shortest that the rules accept, of the same characters.
_STRING = re.compile(r"[A-Za-z0-9+/_=-][A-Za-z0-9+/_.=-]{4,}[A-Za-z0-9+/_=-]")
REMEMBERED = 200_000  # strings


class Span(NamedTuple):
    start: int
    kind: int
    end: int
    secret: int  # where the credential itself starts

    def __str__(self) -> str:
        return f"{KINDS[self.kind]}:{self.start}:{self.end}"


def _hints(texts: pa.Array) -> list[list[bool]]:
    """For each rule, which texts are worth a search."""
    return [pc.match_substring_regex(texts, hint).to_pylist() for *_, hint in RULES.values()]


def rule_spans(text: str, hints: tuple[bool, ...] = (True,) * 3) -> list[Span]:
    found = []
    for kind, ((pattern, group, least, _), hint) in enumerate(zip(RULES.values(), hints)):
        if hint:
            found += [Span(m.start(), kind, m.end(), m.start(group)) for m in pattern.finditer(text) if len(m[group]) >= least]
    return sorted(found)


def _others(text: str, found: list[Span]) -> Iterator[re.Match]:
    """Strings that could be credentials and that don't touch what the rules found, which is in order."""
    place = reach = 0
    for m in _STRING.finditer(text):
        while place < len(found) and found[place].start < m.end():
            reach = max(reach, found[place].end)
            place += 1
        if reach <= m.start():
            yield m


def _number_chance(string: str) -> float:
    """Logarithm of the chance of the string as one of the numbers in ordinary text, too varied to be learned from examples."""
    return math.log(NUMBERS) - len(string) * math.log(10) if not re.search("[A-Za-z]", string) else -math.inf


class Judge:
    """Tells which strings have the format of a credential, and remembers its verdicts."""

    def __init__(self, formats: dict[str, list]):
        self.credentials = [automaton for kind, automaton in formats.items() if kind != "format"]
        self.ordinary = formats.get("format")
        self.known: dict[str, bool] = {}

    def __call__(self, string: str) -> bool:
        if string not in self.known:
            if len(self.known) >= REMEMBERED:
                self.known.clear()
            limit = max(log_chance(self.ordinary, string, UNSEEN_ORDINARY), _number_chance(string)) + MARGIN
            self.known[string] = limit <= 0 and any(log_chance(x, string, UNSEEN, limit) >= limit for x in self.credentials)
        return self.known[string]

    def hints(self, texts: pa.Array) -> list[bool]:
        """Which texts hold a string with the format of a credential; each different word is looked at once."""
        if not self.credentials:
            return [False] * len(texts)
        words = split_words(texts)
        hot = np.fromiter((any(self(m[0]) for m in _STRING.finditer(word)) for word in words.vocabulary.to_pylist()), bool, len(words.vocabulary))
        return (words.totals(hot[words.ids]) > 0).tolist()


def _least(drawn: dict[str, int]) -> dict[str, int]:
    return dict(sorted(drawn.items(), key=lambda x: x[::-1])[:SAMPLE])


def learn_formats(docs: DataFrame) -> dict[str, list]:
    """Automata of the credentials in ``docs`` (column text) by kind, and of ordinary strings as "format".

    The examples are the SAMPLE strings of each kind with the least hashes, and for ordinary strings
    those from the texts with the least hashes, so their choice doesn't depend on how the rows lie.
    """
    ship_package()

    def examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: dict[str, dict[str, int]] = {kind: {} for kind in KINDS}
        limit = 1 << 63
        for block in text_blocks(batches):
            for text, *hints in zip(block["text"].to_pylist(), *_hints(block["text"])):
                found = rule_spans(text, hints) if any(hints) else []
                for span in found:
                    secret = text[span.secret:span.end]
                    kept[KINDS[span.kind]][secret] = xxhash.xxh3_64_intdigest(secret) >> 1
                if (draw := xxhash.xxh3_64_intdigest(text) >> 1) <= limit:
                    ordinary = kept["format"]
                    for m in _others(text, found):
                        ordinary[m[0]] = min(draw, ordinary.get(m[0], draw))
                    if len(ordinary) > 4 * SAMPLE:
                        kept["format"] = _least(ordinary)
                        limit = max(kept["format"].values())
            kept = {kind: _least(own) for kind, own in kept.items()}
        for kind, own in kept.items():
            yield pa.RecordBatch.from_arrays([pa.array([kind] * len(own), pa.string()), pa.array(own.keys(), pa.string()), pa.array(own.values(), pa.int64())], ["kind", "secret", "draw"])

    found = docs.select("text").where("text is not null").mapInArrow(examples, "kind string, secret string, draw long").groupBy("kind", "secret").agg(F.min("draw").alias("draw"))
    chosen = sorted((row["kind"], row["draw"], row["secret"]) for row in least_draws(reliable_checkpoint(found), "kind", SAMPLE).collect())
    by_kind = {kind: [secret for own, _, secret in chosen if own == kind] for kind in KINDS}
    return {kind: FormatAutomaton(own).compiled() for kind, own in by_kind.items() if len(own) >= LEAST_EXAMPLES or kind == "format"}


def all_spans(text: str, judge: Judge, hints: tuple[bool, ...] = (True,) * 4) -> list[Span]:
    """What the rules find in the text, and what has the format of such a credential, by place."""
    found = rule_spans(text, hints)
    like = [Span(m.start(), len(RULES), m.end(), m.start()) for m in _others(text, found) if judge(m[0])] if hints[-1] else []
    return sorted(found + like)


def _read(texts: pa.Array, judge: Judge) -> Iterator[tuple[str | None, list[Span]]]:
    """Each text with its secrets."""
    for text, *hints in zip(texts.to_pylist(), *_hints(texts), judge.hints(texts)):
        yield text, all_spans(text, judge, hints) if text and any(hints) else []


def secret_report(docs: DataFrame, formats: dict[str, list]) -> DataFrame:
    """The secrets in each row of ``docs`` (doc_id and text): counts, a digest of what rules find, and all spans.

    Spans are kind:start:end in characters, joined by commas.  A null or empty text has none.
    """
    ship_package()

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        judge = Judge(formats)
        for block in text_blocks(batches):
            rows = []
            for _, spans in _read(block["text"], judge):
                by_rule = [s for s in spans if s.kind < len(RULES)]
                rows.append((*(sum(s.kind == k for s in by_rule) for k in range(len(RULES))),
                             hashlib.sha256(",".join(map(str, by_rule)).encode()).hexdigest(), ",".join(map(str, spans))))
            yield pa.RecordBatch.from_arrays([block["doc_id"], *map(pa.array, zip(*rows))], ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        report, "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string")


def mask(text: str, spans: list[Span]) -> str:
    """The text with each credential replaced, and all else as it is."""
    parts, at = [], 0
    for start, end in sorted((s.secret, s.end) for s in spans):
        if start >= at:
            parts += [text[at:start], MASK]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def mask_secrets(docs: DataFrame, formats: dict[str, list]) -> DataFrame:
    """``docs`` (text and any other columns) with the credentials in its texts masked."""
    ship_package()

    def masked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        judge = Judge(formats)
        for block in text_blocks(batches):
            texts = [mask(text, spans) if spans else text for text, spans in _read(block["text"], judge)]
            yield block.set_column(block.schema.get_field_index("text"), "text", pa.array(texts, block["text"].type))

    return docs.mapInArrow(masked, docs.schema)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """The secrets in each document of the table ``documents``."""
    docs = read_table(spark, folder, "documents")
    return secret_report(docs, learn_formats(docs))
