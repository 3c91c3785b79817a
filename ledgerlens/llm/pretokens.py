"""Reads a word-level BPE tokenizer file and cuts words into the parts that it encodes one by one."""

from __future__ import annotations

import json
import os
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer

TOKENIZER_FILE = "word_bpe_49k.json"
# Words of these characters need only lower case: none of them composes or is a blank.
_PLAIN = r"^[!-~\x{a1}-\x{12f}\x{131}-\x{24f}]*$"


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def byte_characters() -> list[str]:
    """The printable character by which byte-level vocabularies write each of the 256 bytes."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class Parts(NamedTuple):
    """How the words of a vocabulary are cut."""

    ids: np.ndarray  # the parts of all words one after another, as places in distinct
    starts: np.ndarray  # of each word, where its parts start in ids; then the number of parts
    distinct: pa.Array  # UTF-8 bytes; a special token stands there as it is written in the text


class Splitter:
    """Normalises and cuts words as a tokenizer file says."""

    def __init__(self, definition: str):
        """definition: the text of the tokenizer's JSON file."""
        self.tokenizer = Tokenizer.from_str(definition)
        read = json.loads(definition)
        self.special = {t["content"]: t["id"] for t in read["added_tokens"]}
        pattern = next(p["pattern"]["Regex"] for p in read["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.pattern = rf"{pattern}|\n"

    def cut(self, words: pa.Array) -> Parts:
        """Cut each word, which holds no ASCII blank."""
        special = "|".join(map(regex.escape, self.special))
        plain = pc.match_substring_regex(words, _PLAIN)
        if special:
            plain = pc.and_(plain, pc.invert(pc.match_substring_regex(words, special)))
        joined = "\n".join([*pc.utf8_lower(words.filter(plain)).to_pylist(), ""])
        found = pa.array(regex.findall(self.pattern, joined), pa.string())
        ends = np.flatnonzero(pc.equal(found, "\n").to_numpy(zero_copy_only=False))
        quick = np.diff(ends - np.arange(len(ends)), prepend=0)
        rest = self._cut_others(words.filter(pc.invert(plain)).to_pylist())
        parts = pa.concat_arrays([found.filter(pc.not_equal(found, "\n")).cast(pa.binary()),
                                  pa.array([p for parts in rest for p in parts], pa.binary())]).dictionary_encode()
        is_plain = plain.to_numpy(zero_copy_only=False)
        lengths = np.zeros(len(words), np.int64)
        lengths[is_plain], lengths[~is_plain] = quick, [len(parts) for parts in rest]
        first = np.zeros(len(words), np.int64)
        first[is_plain] = np.cumsum(quick) - quick
        first[~is_plain] = quick.sum() + np.cumsum(lengths[~is_plain]) - lengths[~is_plain]
        starts = np.concatenate([[0], np.cumsum(lengths)])
        places = np.arange(starts[-1]) + np.repeat(first - starts[:-1], lengths)
        return Parts(parts.indices.to_numpy()[places], starts, parts.dictionary)

    def _cut_others(self, words: list[str]) -> list[list[bytes]]:
        """Words with special tokens, or characters for which Unicode's version matters."""
        bytes_of = {c: b for b, c in enumerate(byte_characters())}
        special = regex.compile("|".join(f"({regex.escape(x)})" for x in self.special) or r"(?!)")
        out = []
        for word in words:
            parts = []
            for piece in filter(None, special.split(word)):
                if piece in self.special:
                    parts.append(piece.encode())
                else:
                    cut = self.tokenizer.pre_tokenizer.pre_tokenize_str(self.tokenizer.normalizer.normalize_str(piece))
                    parts += [bytes(bytes_of[c] for c in part) for part, _ in cut]
            out.append(parts)
        return out
