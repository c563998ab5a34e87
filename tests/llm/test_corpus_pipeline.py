"""Stages of the corpus pipeline on rows with missing and repeated ids; all texts are made up for the test."""

import pytest

import corpus_pipeline

KINDS = "doc_id long, text string, source string"


@pytest.fixture
def data_dir(spark, tmp_path):
    """A benchmark of one item, and labels by which "blarg" is an insult."""
    spark.createDataFrame([(1, " ".join(f"b{i}" for i in range(20)))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    return str(tmp_path)


def _kept(spark, stage, rows, data_dir):
    docs = spark.createDataFrame([(i, text, "a") for i, text in rows], KINDS)
    kept = stage(spark, docs, data_dir)
    assert kept.columns == docs.columns
    return sorted(((r.doc_id, r.text) for r in kept.collect()), key=str)


def test_one_row_of_each_group_of_copies_stays(spark, data_dir):
    a, b, c = (" ".join(f"{k}{i}" for i in range(30)) for k in "abc")
    rows = [(None, a), (7, a), (3, a), (3, a), (5, b), (5, b), (3, c), (None, None), (None, None)]
    assert _kept(spark, corpus_pipeline.drop_near_copies, rows, data_dir) == sorted([(3, a), (5, b), (3, c), (None, None), (None, None)], key=str)


def test_contaminated_rows_go_whatever_their_id(spark, data_dir):
    item = " ".join(f"b{i}" for i in range(20))
    assert _kept(spark, corpus_pipeline.drop_contaminated, [(None, item), (1, item), (1, "clean"), (None, "clean")], data_dir) == [(1, "clean"), (None, "clean")]


def test_toxic_rows_go_whatever_their_id(spark, data_dir):
    rows = [(i, f"some words number {i} about the weather today" + " you blarg" * (i % 4 == 0)) for i in range(400)]
    clean = [r for r in rows if r[0] % 4]
    more = [(None, "some words about the weather today"), (1000, "other words about the weather today")]
    toxic = [(None, "some words about the weather today you blarg"), (1000, "other words about the weather today you blarg")]
    assert _kept(spark, corpus_pipeline.drop_toxic, rows + more + toxic, data_dir) == sorted(clean + more, key=str)
