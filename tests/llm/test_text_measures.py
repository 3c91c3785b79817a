"""Operators that measure each text by itself, against plain versions."""

import os
import random
import re
import tracemalloc
from collections import Counter

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from ledgerlens.llm import bpe, near_duplicates, piece_counts, quality
from ledgerlens.llm.blocks import split_words, text_blocks
from ledgerlens.llm.pretokens import default_tokenizer

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_statistics(text):
    text = text or ""
    words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
    windows = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
    repeated = {i + k for i in range(len(words) - 7) if windows[tuple(words[i:i + 8])] > 1 for k in range(8)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_quality_statistics_equal_plain_counts(docs):
    references = quality.language_references(docs)
    assert {"en", "de"} <= set(references)
    found = sorted(tuple(r)[:6] for r in quality.quality_report(docs, references).collect())
    assert found == sorted((r["doc_id"], *plain_statistics(r["text"])) for r in docs.collect())


def test_quality_rejects_text_unlike_any_language(spark, docs):
    references = quality.language_references(docs)
    good = docs.where("doc_id between 5 and 39").first()["text"]
    table = " ".join(f"{w}|{i}#" for i, w in enumerate(good.split() * 2))
    judged = quality.quality_report(spark.createDataFrame([(1, good), (2, table), (3, good.upper()), (4, None)], "doc_id long, text string"), references)
    assert {r["doc_id"]: r["kept"] for r in judged.collect()} == {1: True, 2: False, 3: False, 4: False}


def test_quality_knows_every_language(many_languages):
    references = quality.language_references(many_languages)
    assert len(references) == 230
    assert quality.keep_good(many_languages, references).where("lang = 'rare'").count() == 6


def test_quality_keeps_all_columns_and_takes_an_empty_table(docs, no_docs):
    kept = quality.keep_good(docs, quality.language_references(docs))
    assert kept.columns == docs.columns and 0 < kept.count() < docs.count()
    assert quality.language_references(no_docs) == {} and quality.quality_report(no_docs, {}).count() == 0


def test_a_large_batch_needs_little_memory():
    """8 MB of made-up words in one batch, signed and measured."""
    draw = random.Random(2)
    batch = pa.record_batch({"text": [" ".join(f"w{draw.randrange(2000)}" for _ in range(300)) for _ in range(5000)]})
    tracemalloc.start()
    for block in text_blocks([batch]):
        words = split_words(block["text"])
        runs, texts = near_duplicates._shingles(words, near_duplicates._word_codes(words))
        near_duplicates.signatures(runs, texts, block.num_rows, weighted=True)
        quality.measure(block["text"], {})
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 60e6


@pytest.fixture(scope="module")
def encoder():
    with open(default_tokenizer(), encoding="utf-8") as file:
        definition = file.read()
    return bpe.PairEncoder(definition), Tokenizer.from_str(definition)


def test_bpe_equals_the_tokenizers_library(encoder):
    own, library = encoder
    draw = random.Random(1)
    letters = "aaaabbcdeé ü\n\t'sSTIßİΣσς中文1２½<>|_ ̈ \x1c\x85ﬁǅ😀"
    texts = ["".join(draw.choice(letters) for _ in range(draw.randint(0, 60))) for _ in range(400)]
    texts += ["", " ", "<|endoftext|>", "a<|startoftext|>B<|endoftext", "aaaaaaaaaaaaaaaaa", "x" * 20000, "They'll we've IT'S 2024"]
    ids = bpe.encode_texts(own, pa.array(texts))
    expected = [library.encode(t, add_special_tokens=False).ids for t in texts]
    assert ids.to_pylist() == expected
    assert bpe.decode_texts(own, ids).to_pylist() == [library.decode(x, skip_special_tokens=False) for x in expected]


def test_bpe_of_odd_documents(docs, no_docs, encoder):
    found = bpe.encode_documents(docs, default_tokenizer()).collect()
    texts = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    assert len(found) == docs.count()
    for row in found:
        assert row["token_ids"] == encoder[1].encode(texts[row["doc_id"]], add_special_tokens=False).ids
        assert row["n_tokens"] == len(row["token_ids"])
    assert bpe.encoding_digests(no_docs, default_tokenizer()).count() == 0


def greedy(word, pieces):
    word, at, n = (*word, piece_counts.END), 0, 0
    while at < len(word):
        at = next((end for end in range(len(word), at, -1) if word[at:end] in pieces), None)
        if at is None:
            return 1
        n += 1
    return n


def test_piece_counts_equal_greedy_longest_match():
    draw = random.Random(2)
    for k in range(300):
        pieces = {(*(draw.choice(b"abc") for _ in range(draw.randint(1, 5))), *[piece_counts.END] * draw.randint(0, 1)) for _ in range(12)}
        pieces |= {(c, *end) for c in b"abc" for end in ((), (piece_counts.END,))} if k % 2 else set()
        words = [bytes(draw.choice(b"abc") for _ in range(draw.randint(1, 12))) for _ in range(8)]
        assert piece_counts.PieceAutomaton(pieces).count(pa.array(words, pa.binary())).tolist() == [greedy(w, pieces) for w in words]


def test_piece_counts_of_odd_documents(docs, no_docs):
    found = {r["doc_id"]: (r["n_parts"], r["n_pieces"]) for r in piece_counts.piece_counts(docs, default_tokenizer()).collect()}
    assert found[100] == found[101] == found[102] == (0, 0)
    assert all(n <= m for n, m in found.values()) and os.path.basename(default_tokenizer())
    assert piece_counts.piece_counts(no_docs, default_tokenizer()).count() == 0


def test_quality_keeps_short_texts_with_long_numbers(spark, docs):
    """The numbers and the key are made up."""
    good = " ".join(docs.where("doc_id = 20").first()["text"].split()[:30])
    numbers = " 4929 9359 0025 3052 +49 (030) 555-0123 10.20.30.40 4929935900253052 " + "0123456789abcdef" * 4
    asked = [(1, good + numbers), (2, numbers * 9)]
    judged = quality.quality_report(spark.createDataFrame(asked, "doc_id long, text string"), quality.language_references(docs))
    assert {r["doc_id"]: r["kept"] for r in judged.collect()} == {1: True, 2: False}
