"""The corpus pipeline from documents to packed pieces. All texts are made up for the test."""

import random

import pytest

import corpus_pipeline

WORDS = "the river runs past old houses and quiet trees while people walk home slowly through rain.".split()


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Ids 0-59 are clean, 60-99 shouted junk, 100-109 copies of clean texts, 110-119
    clean texts with one word in other case, the rest odd rows."""
    pick = random.Random(5)
    clean = [" ".join(pick.choices(WORDS, k=pick.randrange(80, 300))) for _ in range(60)]
    junk = [" ".join(w.upper() + "!!" for w in pick.choices(WORDS, k=100)) for _ in range(40)]
    recased = [t.replace(" river ", " River ", 1) for t in clean[10:20]]
    assert all(a != b for a, b in zip(recased, clean[10:20]))
    texts = [*clean, *junk, *clean[:10], *recased, None, "", " \n", " ".join(clean * 20)]
    path = str(tmp_path_factory.mktemp("corpus"))
    # Extra columns carry names that the stages use themselves, and a dot.
    names = "doc_id long, text string, lang string, _row int, component_id long, digest string, `a.b` int"
    spark.createDataFrame([(i, t, None, i, None, "own", i) for i, t in enumerate(texts)], names).write.parquet(f"{path}/documents.parquet")
    labels = [(i, int(i < 60), 0) for i in range(100)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def test_junk_and_copies_go_and_clean_texts_are_packed_whole(spark, folder):
    rows = corpus_pipeline.run(spark, folder).collect()
    packed = {r.doc_id for r in rows}
    assert not packed & set(range(60, 100))
    # Of equal texts the largest id stays, of near ones the smallest.
    assert packed & set(range(120)) == set(range(10, 60)) | set(range(100, 110))
    assert 123 in packed
    for doc_id in packed:
        pieces = [r for r in rows if r.doc_id == doc_id]
        assert sum(r.length for r in pieces) == pieces[0].doc_tokens


def test_every_stage_takes_an_empty_table(spark, folder):
    none = spark.read.parquet(f"{folder}/documents.parquet").where("false")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, none, folder)
        assert kept.columns == none.columns and kept.isEmpty()
    assert corpus_pipeline.STAGES[-1][1](spark, none, folder).isEmpty()
