"""The corpus pipeline on small tables made up for the tests."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from perilstack.llm.queries import source_mix


@pytest.fixture
def corpus(spark, tmp_path):
    """A function that writes documents and labels, and gives their folder."""

    def write(docs, labels):
        spark.createDataFrame(docs, "doc_id long, text string, source string").write.parquet(f"{tmp_path}/documents.parquet")
        spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
        return str(tmp_path)

    return write


def test_good_documents_are_drawn_first(spark, corpus):
    folder = corpus([(i, f"text number {i}", "abc"[i % 3]) for i in range(600)], [(i, i // 3 % 2, 0) for i in range(600)])
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    copies = Counter(r["doc_id"] for r in corpus_pipeline.mix(spark, docs, folder).collect())
    assert copies == Counter({r["doc_id"]: round(r["taken"] / r["size"]) for r in source_mix(spark, folder).collect()})
    good, poor = (sum(copies[i] for i in range(2, 600, 3) if i // 3 % 2 == q) for q in (1, 0))  # source c is taken in part
    assert good > 1.3 * poor > 0


def test_texts_without_words_get_no_copy(spark, corpus):
    docs = [(0, None, "a"), (1, "", "a"), (2, " \n\t ", "b")] + [(i, f"letter {i} from the market", "ab"[i % 2]) for i in range(3, 40)]
    folder = corpus(docs, [(i, 1, int(i % 4 == 0)) for i in range(3, 40)])
    mixed = corpus_pipeline.mix(spark, spark.read.parquet(f"{folder}/documents.parquet"), folder)
    assert {r["doc_id"] for r in mixed.collect()} == set(range(3, 40))
    assert {r["doc_id"] for r in corpus_pipeline.run(spark, folder).select("doc_id").collect()} == set(range(3, 40))


def test_documents_that_count_as_toxic_are_dropped(spark, corpus, monkeypatch):
    class Fixed:
        def chance(self, text):
            return F.col("doc_id") / 10

    monkeypatch.setattr(corpus_pipeline, "fit_toxicity", lambda docs, labels: Fixed())
    folder = corpus([(i, "text", "a") for i in range(10)], [(0, 1, 0)])
    kept = corpus_pipeline.drop_toxic(spark, spark.read.parquet(f"{folder}/documents.parquet"), folder)
    assert {r["doc_id"] for r in kept.collect()} == {0, 1, 2}


def test_columns_of_any_name_are_kept(spark, corpus):
    folder = corpus([(i, f"text number {i}", "a") for i in range(30)], [(i, 1, 0) for i in range(30)])
    docs = spark.read.parquet(f"{folder}/documents.parquet").selectExpr("*", "1 copies", "2 copy", "3 toxic_score", "4 kept", "5 size", "6 taken")
    for _, step in corpus_pipeline.STAGES[:3]:
        docs = step(spark, docs, folder)
        assert docs.columns[3:] == ["copies", "copy", "toxic_score", "kept", "size", "taken"]
    assert {tuple(r)[3:] for r in docs.collect()} == {(1, 2, 3, 4, 5, 6)}
    none = docs.where("doc_id < 0")
    assert [step(spark, none, folder).count() for _, step in corpus_pipeline.STAGES] == [0, 0, 0, 0]
