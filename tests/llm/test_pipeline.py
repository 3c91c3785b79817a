"""The stages of the corpus pipeline on odd documents, alone and one after another."""

import pytest

import corpus_pipeline

NO_WORDS, COPIES = {100, 101, 102}, {5, 106, 107}


@pytest.fixture(scope="module")
def results(spark, docs, no_docs):
    documents = docs.select(no_docs.columns)
    return {name: [row.asDict() for row in stage(spark, documents, "").collect()] for name, stage in corpus_pipeline.STAGES}


def ids(rows):
    return [row["doc_id"] for row in rows]


def test_stages_keep_what_they_should(docs, results):
    every = sorted(ids(docs.collect()))
    good = ids(results["quality rules"])
    assert not NO_WORDS & set(good) and 103 not in good and good.count(7) == 3 and {0, 5, 39, 104, 106, 107} <= set(good)
    single = ids(results["near duplicates"])
    assert len(single) == len(set(single)) and len(COPIES & set(single)) == 1 and set(every) - set(single) == COPIES - set(single)
    assert sorted(ids(results["secret scan"])) == sorted(ids(results["token encoding"])) == every
    assert {row["doc_id"]: row["text"] for row in results["secret scan"]}[100] is None
    assert not NO_WORDS & set(ids(results["source mix"]))


def test_stages_keep_columns_and_take_empty_tables(spark, no_docs):
    for place, (_, stage) in enumerate(corpus_pipeline.STAGES):
        out = stage(spark, no_docs, "")
        assert out.count() == 0 and (out.columns == no_docs.columns or place == len(corpus_pipeline.STAGES) - 1)


def test_the_whole_pipeline(spark, docs, no_docs, tmp_path):
    docs.select(no_docs.columns).write.parquet(str(tmp_path / "documents.parquet"))
    out = corpus_pipeline.run(spark, str(tmp_path)).collect()
    found = {row["doc_id"] for row in out}
    assert len(COPIES & found) <= 1 and len(found) > 20 and not found & (NO_WORDS | {103, 105, 108})
    assert all(row["n_tokens"] == len(row["token_ids"]) > 0 for row in out)
