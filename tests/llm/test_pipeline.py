"""The corpus pipeline, stage by stage, on a folder with odd rows and on one without documents."""

import os

import pytest

import corpus_pipeline as P
from bidlens.session import stored


def _run(spark, docs, folder):
    """The rows before the first stage and after each."""
    tables = [docs]
    for _name, stage in P.STAGES:
        tables.append(stored(stage(spark, tables[-1], folder), "stage"))
    return tables


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "odd")


def test_stages_keep_columns_and_only_remove(spark, folder):
    docs = P.table(spark, folder, "documents")
    tables = _run(spark, docs, folder)
    assert all(t.columns == docs.columns for t in tables[:-1])
    rows = [t.count() for t in tables[:-1]]
    assert rows == sorted(rows, reverse=True) and 0 < rows[-1] < rows[0]
    last, pieces = tables[-2], tables[-1]
    assert pieces.where("piece = 0").count() == last.count()
    assert pieces.groupBy("sequence_id").sum("length").where("`sum(length)` > 2048").isEmpty()


def test_repeated_passages_go_from_51_words(spark, folder):
    long, short = " ".join(f"w{i}" for i in range(51)), " ".join(f"v{i}" for i in range(50))
    texts = [f"first {long} text", f"second {long} one", f"third {short} text", f"fourth {short} one"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    left = {r.doc_id: r.text for r in P.without_repeated_strings(spark, docs, folder).collect()}
    assert left == {0: "first text", 1: "second one", 2: texts[2], 3: texts[3]}


def test_no_documents(spark, folder):
    tables = _run(spark, P.table(spark, folder, "documents").limit(0), folder)
    assert [t.count() for t in tables] == [0] * len(tables)
