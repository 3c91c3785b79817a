import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = {"en": "the of and in to house river walks stone green morning light over under paper water",
         "de": "der die und das mit haus fluss geht stein grün morgen licht über unter papier wasser"}


def prose(seed: int, n: int, lang: str = "en") -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS[lang].split()) + draw.choice(["", "", "", "s", ",", "."]) for _ in range(n))


def odd_rows() -> list[tuple]:
    """Documents made up for the tests: ordinary ones, and all that is odd."""
    rows = [(i, prose(i, 40 + 7 * i, "en" if i % 3 else "de"), "en" if i % 3 else "de", f"s{i % 4}", 1) for i in range(40)]
    rows += [(100, None, "en", "s1", None), (101, "", None, None, 0), (102, " \n\t ", "en", "s2", 3), (103, "one", None, "s2", 3)]
    rows += [(104, prose(3, 30000), "en", "s3", 1), (105, "x" * 50000, None, "s3", 50000), (106, rows[5][1], "en", "s0", 1), (107, rows[5][1] + " end", None, None, 1)]
    rows += [(108, "Ünïcode — 中文 😀   \x1c\x85 <|endoftext|>'s", "xx", "s0", 1), rows[7], rows[7]]
    return rows


@pytest.fixture(scope="session")
def docs(spark):
    """The odd documents with two more columns whose names operators might use themselves."""
    return spark.createDataFrame([(*row, "a", 1) for row in odd_rows()], SCHEMA + ", size string, stretch int").repartition(3).cache()


@pytest.fixture(scope="session")
def many_languages(spark):
    """Documents in 230 made-up languages; "rare" has the fewest."""
    rows = []
    for k in range(230):
        draw = random.Random(k)
        words = ["".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=5)) for _ in range(12)]
        rows += [(len(rows) + i, " ".join(draw.choices(words, k=60)), f"l{k}" if k else "rare", "s0", 1) for i in range(8 if k else 6)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
