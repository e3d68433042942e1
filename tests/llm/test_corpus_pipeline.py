"""Stages of the corpus pipeline on made-up documents, with repeated rows, null ids and clashing columns."""

import random

import pytest

import corpus_pipeline

STAGES = dict(corpus_pipeline.STAGES)


def prose(seed, n=60):
    chosen = random.Random(seed)
    return " ".join("".join(chosen.choices("abcdefgh", k=chosen.randint(2, 9))) for _ in range(n))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(1, prose("item", 20))], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def frame(spark, rows):
    return spark.createDataFrame([(i, t, "en", "web", len(t or ""), 0.5) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long, score double")


def test_one_row_of_every_group_stays(spark, tables):
    near = prose("a") + " end"
    rows = [(1, prose("a")), (1, prose("a")), (None, near), (2, prose("b")), (None, prose("c")), (None, prose("c")), (2, prose("d")), (3, ""), (3, None)]
    docs = frame(spark, rows)
    kept = STAGES["near duplicates"](spark, docs, tables)
    assert kept.columns == docs.columns
    texts = [r["text"] for r in kept.collect()]
    assert len(texts) == 6 and set(texts) - {prose("a"), near} == {prose("b"), prose("c"), prose("d"), "", None}


def test_only_rows_with_an_item_go(spark, tables):
    held = f"{prose('x')} {prose('item', 20)} {prose('y')}"
    kept = STAGES["benchmark decontamination"](spark, frame(spark, [(1, held), (1, prose("clean")), (None, held), (None, prose("e"))]), tables)
    assert sorted(r["text"] for r in kept.collect()) == sorted([prose("clean"), prose("e")])


def test_languages_secrets_and_packing(spark, tables):
    docs = frame(spark, [(i, f"{prose(i)} password = hunter2{i}") for i in range(40)] + [(90, "12345"), (91, None)])  # made-up passwords
    named = STAGES["language ID"](spark, docs, tables)
    assert named.schema == docs.schema
    assert {r["doc_id"] for r in named.collect()} == set(range(40)) and {r["score"] for r in named.collect()} == {0.5}
    masked = STAGES["secrets"](spark, named, tables)
    assert masked.columns == docs.columns and masked.filter("text LIKE '%hunter2%'").isEmpty() and masked.count() == 40
    packed = STAGES["packing"](spark, masked, tables)
    assert {r["doc_id"] for r in packed.collect()} == set(range(40))
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), tables).count() == 0, name
