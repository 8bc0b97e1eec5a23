"""Each pipeline stage on odd and on empty documents, and all of them in turn."""

import pytest

import corpus_pipeline

from querylake.llm import pipeline_stages as stages

from .rows import GOOD, documents, odd_documents

KEEPING = [stages.pass_quality_rules, stages.pass_quality_classifier, stages.keep_one_of_each_group, stages.drop_benchmark_passages]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    docs = odd_documents(spark)
    docs.write.parquet(f"{path}/documents.parquet")
    docs.selectExpr("doc_id", "int(doc_id > 3) AS quality").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, "one two three four five")], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


@pytest.mark.parametrize("stage", KEEPING)
def test_stages_keep_the_columns(spark, folder, stage):
    docs = odd_documents(spark)
    assert stage(spark, docs, folder).columns == docs.columns
    assert stage(spark, docs.limit(0), folder).count() == 0


def test_decisions_take_effect(spark, folder):
    docs = odd_documents(spark)
    left = {r.doc_id for r in stages.drop_benchmark_passages(spark, docs, folder).collect()}
    assert left == {None, 0, 1, 2, 3, 5, 6, 7, 8}
    copies = documents(spark, [GOOD * 5, GOOD * 5, "another text altogether, which nobody copied"])
    assert sorted(r.doc_id for r in stages.keep_one_of_each_group(spark, copies, folder).collect()) == [0, 2]
    assert stages.pack_sequences(spark, docs.limit(0), folder).count() == 0
    varied = documents(spark, [" ".join(f"word{n}" for n in range(60)), "too short"])
    assert [r.doc_id for r in stages.pass_quality_rules(spark, varied, folder).collect()] == [0]


def test_rows_without_an_id_or_with_a_shared_one_are_judged_by_their_text(spark, tmp_path):
    words = lambda n, word: " ".join(f"{word}{(n * 7 + k) % 23}" for k in range(40))
    texts = [f"{words(n, 'river')}." if n % 2 else f"BUY!! {words(n, 'deal')} $$$" for n in range(200)]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(n, n % 2) for n in range(200)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, texts[1])], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.createDataFrame([(n, text) for n in (None, 5) for text in texts[:4]], "doc_id long, text string")
    for stage, kept in ((stages.pass_quality_classifier, {1, 3}), (stages.drop_benchmark_passages, {0, 2, 3})):
        left = [(r.doc_id, texts.index(r.text)) for r in stage(spark, docs, str(tmp_path)).collect()]
        assert len(left) == 2 * len(kept) and set(left) == {(n, k) for n in (None, 5) for k in kept}


def test_all_stages_in_turn(spark, tmp_path):
    words = lambda n: [f"word{(n * 61 + k * k) % 997}" for k in range(80)]
    texts = [" ".join(words(n)) for n in range(30)]
    texts += [texts[3], "too short", " ".join(words(4) + ["one", "two", "three", "four", "five"])]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(n, 1) for n in range(30)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, " ".join(words(7)))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    packed = {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert packed - {32} == set(range(30)) - {7}
