"""Personal data in documents: what strict rules find, and what a trained model finds beside it.

The rules know the usual way to write an e-mail address, an IP address, a card number and a phone
number.  Their finds are the examples from which a semi-Markov conditional random field learns.
It scores whole segments of a text, not single characters: how the digits are grouped, what stands
between them, whether the check digit holds.  Dynamic programming over segments of bounded length
then chooses boundaries and kinds together.  Some examples are rewritten as people do to be
understood by readers only, or in the way of another country, so the model knows these too; others
are spoilt, so it knows what a valid number is.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.blocks import text_blocks
from ledgerlens.llm.samples import least_draws
from ledgerlens.session import reliable_checkpoint, ship_package
from ledgerlens.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
SAMPLE = 200  # stretches of text with each kind, and as many without any, that the model is fitted on
LEAST_EXAMPLES = 5
LONGEST_EXAMPLE = 120  # characters
MOST_TOKENS = 24  # of a segment
LEAST_DIGITS, MOST_DIGITS = 4, 20  # of a segment without an at sign
REMEMBERED = 50_000  # segments
MARGIN = 3.0  # score from which a segment counts; its odds against ordinary text are e to this power
STEPS, RATE, SHRINK = 120, 0.3, 1e-3

_AT = r"@|[(\[]at[)\]]"
_WORD = rf"(?:(?!{_AT})[^\s0-9])*+(?:[0-9]|{_AT})\S*+"
_STRETCH = re.compile(rf"(?<!\S){_WORD}(?:\x20{_WORD})*+")  # words with a digit or an at sign, one blank apart
_BETWEEN = re.compile(r"[^0-9]+")
_TOKEN = re.compile(r"[^\W_]+|[\W_]")


class Span(NamedTuple):
    start: int
    kind: int
    end: int


def luhn(number: str) -> bool:
    """Whether the last digit is the check digit of the others; anything but digits is left out."""
    digits = [int(c) for c in reversed(number) if "0" <= c <= "9"]
    return (sum(digits[::2]) + sum(2 * d - 9 * (d > 4) for d in digits[1::2])) % 10 == 0


def _digits(text: str) -> int:
    return sum("0" <= c <= "9" for c in text)


# For each kind: the pattern, which matches without a second look at any character, the test of a match,
# and what a text must hold to be searched.
RULES: dict[str, tuple[re.Pattern, Callable[[re.Match], bool], str]] = {
    "email": (re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?+"), lambda m: m[1] is not None, "@"),
    "ip": (re.compile(r"[0-9]++((?:\.[0-9]++){3})?+"), lambda m: m[1] is not None and all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m[0].split(".")),
           r"[0-9]\.[0-9]+\.[0-9]"),
    "card": (re.compile(r"[0-9](?:[\x20-]?[0-9])+"), lambda m: 14 <= _digits(m[0]) <= 19 and luhn(m[0]), r"[0-9]([\x20-]?[0-9]){13}"),
    "phone": (re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"), lambda m: 10 <= _digits(m[0]) <= 15, r"\+[0-9]"),
}

# Made-up ways to write what a rule found so that it stays valid, and ways to spoil it.
_REWRITTEN = {
    "email": [lambda s: s.replace("@", "(at)"), lambda s: s.replace("@", "[at]")],
    "ip": [lambda s: "[.]".join(s.rsplit(".", 1)), lambda s: s.replace(".", "[.]")],
    "card": [lambda s: ".".join(re.findall(r"[0-9]{1,4}", re.sub("[^0-9]", "", s))), lambda s: "/".join(re.findall(r"[0-9]{1,4}", re.sub("[^0-9]", "", s)))],
    "phone": [lambda s: re.sub(r"^\+[0-9]+[ .-]?(?=\()", "", s), lambda s: s.replace("+", "00", 1)],
}
_SPOILT = {
    "email": [lambda s: s.split("@")[0] + "@"],
    "ip": [lambda s: f"{int(s.split('.')[0]) + 300}." + s.split(".", 1)[1]],
    "card": [lambda s: s[:-1] + str((int(s[-1]) + 1 + len(s) % 7) % 10), lambda s: s[:-3]],
    "phone": [lambda s: s[s.rindex(" ") + 1:] if " " in s else s[-5:]],
}


def rule_spans(text: str, hints: tuple[bool, ...] = (True,) * len(KINDS)) -> list[Span]:
    """What the rules find, by place and kind."""
    found = []
    for kind, ((pattern, valid, _), hint) in enumerate(zip(RULES.values(), hints)):
        if hint:
            found += [Span(m.start(), kind, m.end()) for m in pattern.finditer(text) if valid(m)]
    return sorted(found)


def _hints(texts: pa.Array) -> list[list[bool]]:
    """For each rule, and last for the model, which texts are worth a search."""
    patterns = [*(hint for *_, hint in RULES.values()), rf"{_AT}|[0-9]([^0-9]{{0,3}}[0-9]){{{LEAST_DIGITS - 1}}}"]
    return [pc.fill_null(pc.match_substring_regex(texts, x), False).to_pylist() for x in patterns]


def _facts(text: str) -> tuple[bool, bool]:
    """Whether the check digit holds, and whether all numbers fit a byte; only asked where it can matter."""
    groups = _BETWEEN.split(text)
    return 13 <= _digits(text) <= 19 and luhn(text), len(groups) == 4 and all(0 < len(g) < 9 and int(g) < 256 for g in groups)


def features(text: str, facts: tuple[bool, bool], before: str, after: str) -> list[str]:
    """What a segment looks like as a whole, whatever its digits are, and the characters around it."""
    groups, between = re.findall(r"[^\W_]+", text), re.sub(r"[^\W_]+", "_", text)
    numbers = all(g.isdecimal() and g.isascii() for g in groups)
    count = _digits(text)
    found = ["", f"edge {before}", f"then {after}", f"marks {''.join(sorted({*between} - {'_'}))}", f"first {'a' if text[0].isalnum() else text[0]}",
             f"last {'a' if text[-1].isalnum() else text[-1]}", "numbers" if numbers else "letters"]
    if numbers:
        found += [f"digits {count}", f"groups {','.join(str(len(g)) for g in groups)}", f"form {between}"]
        found += [f"check {count >= 13} {facts[0]}", f"bytes {len(groups) == 4} {facts[1]}"]
    elif at := re.search(_AT, text):
        host = text[at.end():]
        found += [f"at {len(re.findall(_AT, text))}", f"name {at.start() > 0}", f"host {'.' in host and host[-1:].isalpha()} {re.sub('[^.]+', 'a', host)[:7]}"]
    return found


def segments(stretch: str) -> tuple[list[int], list[tuple[int, int]]]:
    """Where the tokens of a stretch start, with its end, and the segments (first token, end) that could be an entity."""
    tokens = [m[0] for m in _TOKEN.finditer(stretch)]
    starts = np.cumsum([0, *map(len, tokens)]).tolist()
    digits = np.cumsum([0, *map(_digits, tokens)]).tolist()
    ats = np.cumsum([0, *(t == "@" or t == "at" and stretch[max(0, s - 1):s] in ("(", "[") for t, s in zip(tokens, starts))]).tolist()
    opens = [t.isalnum() or t in "+(" for t in tokens]
    closes = [t.isalnum() for t in tokens]
    return starts, [(a, b) for a in range(len(tokens)) if opens[a] for b in range(a + 1, min(len(tokens), a + MOST_TOKENS) + 1)
                    if closes[b - 1] and (ats[b] > ats[a] or LEAST_DIGITS <= digits[b] - digits[a] <= MOST_DIGITS)]


def _around(stretch: str, start: int, end: int) -> tuple[str, str]:
    return stretch[start - 1:start] if start else "", stretch[end:end + 1]


def _described(stretch: str) -> tuple[list[int], list[tuple[int, int]], list[list[str]]]:
    starts, parts = segments(stretch)
    texts = [(starts[a], starts[b]) for a, b in parts]
    return starts, parts, [features(stretch[a:b], _facts(stretch[a:b]), *_around(stretch, a, b)) for a, b in texts]


Model = dict[str, tuple[float, ...]]  # the weights of each feature, by kind
_NOTHING = (0.0,) * len(KINDS)
_ZEROS = str.maketrans("123456789", "000000000")


class Scorer:
    """Scores segments, and remembers the scores of those that differ in their digits only."""

    def __init__(self, model: Model):
        self.model = model
        self.known: dict[tuple, tuple[float, int]] = {}

    def best(self, text: str, before: str, after: str) -> tuple[float, int]:
        """The highest score of the segment, and its kind."""
        facts = _facts(text)
        seen = text.translate(_ZEROS), facts, before, after
        if seen not in self.known:
            if len(self.known) >= REMEMBERED:
                self.known.clear()
            weights = [self.model.get(f, _NOTHING) for f in features(text, facts, before, after)]
            scores = [sum(x) - MARGIN for x in zip(*weights)]
            self.known[seen] = max(scores), scores.index(max(scores))
        return self.known[seen]


def decode(stretch: str, scorer: Scorer) -> list[Span]:
    """The segments and kinds of the stretch that together score best."""
    starts, parts = segments(stretch)
    ending: dict[int, list[tuple[float, int, int]]] = {}
    for a, b in parts:
        score, kind = scorer.best(stretch[starts[a]:starts[b]], *_around(stretch, starts[a], starts[b]))
        if score > 0:
            ending.setdefault(b, []).append((score, a, kind))
    total, chosen = [0.0] * len(starts), [None] * len(starts)
    for end in range(1, len(starts)):
        total[end] = total[end - 1]
        for score, a, kind in ending.get(end, ()):
            if total[a] + score > total[end]:
                total[end], chosen[end] = total[a] + score, (a, kind)
    spans, end = [], len(starts) - 1
    while end > 0:
        if chosen[end]:
            a, kind = chosen[end]
            spans.append(Span(starts[a], kind, starts[end]))
            end = a
        else:
            end -= 1
    return spans[::-1]


class Example(NamedTuple):
    text: str
    spans: list[Span]


def _variants(example: Example) -> Iterator[Example]:
    """The example, and what it becomes if its entity is rewritten or spoilt."""
    yield example
    if len(example.spans) == 1:
        start, kind, end = example.spans[0]
        own, draw = example.text[start:end], len(example.text) + ord(example.text[end - 1])
        for ways, valid in ((_REWRITTEN, True), (_SPOILT, False)):
            choices = ways[KINDS[kind]]
            new = choices[draw % len(choices)](own)
            if new != own:
                yield Example(example.text[:start] + new + example.text[end:], [Span(start, kind, start + len(new))] if valid else [])


def fit(examples: list[Example]) -> Model:
    """The weights that make the examples' segmentations likeliest.

    All segmentations of an example are summed up from its start and from its end, which gives the
    chance of each segment.
    """
    known: dict[str, int] = {}
    rows, gold, where = [], [], []
    n = 0
    for example in examples:
        starts, parts, described = _described(example.text)
        wanted = {(s.start, s.end): s.kind for s in example.spans}
        placed = [wanted.pop((starts[a], starts[b]), -1) for a, b in parts]
        if not wanted and parts:
            rows += [[known.setdefault(f, len(known)) for f in found] for found in described]
            gold += placed
            where += [(n, a, b) for a, b in parts]
            n += 1
    if not rows:
        return {}
    size = len(known)
    ids = np.full((len(rows), max(map(len, rows))), size)
    for i, row in enumerate(rows):
        ids[i, :len(row)] = row
    true = np.array(gold)[:, None] == np.arange(len(KINDS))
    example, first, end = np.array(where).T
    length = int(end.max())
    by_end, by_first = ([np.flatnonzero(x == i) for i in range(length + 1)] for x in (end, first))
    weights, moment, speed = (np.zeros((size + 1, len(KINDS))) for _ in range(3))
    for step in range(1, STEPS + 1):
        odds = np.exp(np.clip(weights[ids].sum(axis=1), -30, 30))
        any_kind = odds.sum(axis=1)
        ahead, behind = np.ones((length + 1, n)), np.ones((length + 1, n))
        for i in range(1, length + 1):
            at = by_end[i]
            ahead[i] = ahead[i - 1] + np.bincount(example[at], ahead[first[at], example[at]] * any_kind[at], n)
        for i in range(length - 1, -1, -1):
            at = by_first[i]
            behind[i] = behind[i + 1] + np.bincount(example[at], behind[end[at], example[at]] * any_kind[at], n)
        chance = odds * (ahead[first, example] * behind[end, example] / ahead[length, example])[:, None]
        wrong = np.repeat((chance - true) / n, ids.shape[1], axis=0)
        slope = np.stack([np.bincount(ids.ravel(), x, size + 1) for x in wrong.T], axis=1) + SHRINK * weights / len(KINDS)
        moment, speed = 0.9 * moment + 0.1 * slope, 0.99 * speed + 0.01 * slope ** 2
        weights -= RATE / np.sqrt(step) * (moment / (1 - 0.9 ** step)) / (np.sqrt(speed / (1 - 0.99 ** step)) + 1e-8)
        weights[size] = 0
    return {f: tuple(weights[i].tolist()) for f, i in known.items()}


def learn(docs: DataFrame) -> Model:
    """Fit the model to stretches of ``docs`` (column text), labelled by the rules.

    The sample has the SAMPLE stretches of each kind with the least hashes, and as many without
    personal data.  A kind with fewer than LEAST_EXAMPLES is left to the rules.
    """
    ship_package()

    def examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: dict[str, dict[str, int]] = {kind: {} for kind in (*KINDS, "none")}
        for block in text_blocks(batches):
            for text, *hints in zip(block["text"].to_pylist(), *_hints(block["text"])):
                for m in _STRETCH.finditer(text) if hints[-1] else ():
                    if len(m[0]) <= LONGEST_EXAMPLE:
                        found = {KINDS[s.kind] for s in rule_spans(m[0])} if any(hints[:-1]) else ()
                        for kind in found or (["none"] if _digits(m[0]) >= LEAST_DIGITS else ()):
                            kept[kind][m[0]] = xxhash.xxh3_64_intdigest(m[0]) >> 1
            kept = {kind: dict(sorted(own.items(), key=lambda x: x[::-1])[:SAMPLE]) if len(own) > SAMPLE else own for kind, own in kept.items()}
        for kind, own in kept.items():
            yield pa.RecordBatch.from_arrays([pa.array([kind] * len(own), pa.string()), pa.array(own.keys(), pa.string()), pa.array(own.values(), pa.int64())], ["kind", "text", "draw"])

    found = reliable_checkpoint(docs.select("text").where("text is not null").mapInArrow(examples, "kind string, text string, draw long").distinct())
    chosen = sorted((row["kind"], row["text"]) for row in least_draws(found, "kind", SAMPLE).collect())
    enough = {kind for kind in KINDS if sum(k == kind for k, _ in chosen) >= LEAST_EXAMPLES}
    labelled = [Example(text, rule_spans(text)) for text in dict.fromkeys(text for _, text in chosen)]
    return fit([x for e in labelled if all(KINDS[s.kind] in enough for s in e.spans) for x in _variants(e)]) if enough else {}


def all_spans(text: str, scorer: Scorer, hints: tuple[bool, ...] = (True,) * (len(KINDS) + 1)) -> list[tuple[Span, bool]]:
    """Personal data in the text by place and kind, each with whether a rule found it.

    What the model finds is added where no rule found anything.
    """
    found = rule_spans(text, hints)
    spans, place, reach = [(s, True) for s in found], 0, 0
    for m in _STRETCH.finditer(text) if hints[-1] and scorer.model else ():
        for start, kind, end in decode(m[0], scorer):
            start, end = start + m.start(), end + m.start()
            while place < len(found) and found[place].start < end:
                reach = max(reach, found[place].end)
                place += 1
            if reach <= start:
                spans.append((Span(start, kind, end), False))
    return sorted(spans)


def personal_data(docs: DataFrame, model: Model) -> DataFrame:
    """Columns doc_id and spans (kind, start, end, by_rule) for each row of ``docs`` (doc_id and text).

    Places count characters; the end is exclusive.  A null or empty text has no spans.
    """
    ship_package()

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(model)
        for block in text_blocks(batches):
            found = [[{"kind": KINDS[s.kind], "start": s.start, "end": s.end, "by_rule": by_rule} for s, by_rule in all_spans(text, scorer, hints)] if any(hints) else []
                     for text, *hints in zip(block["text"].to_pylist(), *_hints(block["text"]))]
            yield pa.RecordBatch.from_arrays([block["doc_id"], pa.array(found, spans)], ["doc_id", "spans"])

    spans = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("by_rule", pa.bool_())]))
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        report, "doc_id long, spans array<struct<kind: string, start: long, end: long, by_rule: boolean>>")


def mask_personal_data(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` (text and any other columns) with each piece of personal data replaced by its kind in brackets."""
    ship_package()

    def mask(text: str, scorer: Scorer, hints: tuple[bool, ...]) -> str:
        parts, at = [], 0
        for (start, kind, end), _ in all_spans(text, scorer, hints):
            if start >= at:
                parts += [text[at:start], f"[{KINDS[kind]}]"]
            at = max(at, end)
        return "".join([*parts, text[at:]])

    def masked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(model)
        for block in text_blocks(batches):
            texts = [mask(text, scorer, hints) if any(hints) else text for text, *hints in zip(block["text"].to_pylist(), *_hints(block["text"]))]
            yield block.set_column(block.schema.get_field_index("text"), "text", pa.array(texts, block["text"].type))

    return docs.mapInArrow(masked, docs.schema)


def _number(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """The personal data in each document of the table ``documents``: counts and a digest of what rules find, and all spans."""
    docs = read_table(spark, folder, "documents")
    by_rule = F.filter("spans", lambda s: s["by_rule"])
    counts = [_number(F.col("ruled"), kind).alias(f"n_{kind}") for kind in KINDS]
    return personal_data(docs, learn(docs)).withColumn("ruled", by_rule).select(
        "doc_id", *counts, F.sha2(_listed(F.col("ruled")), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))
