"""Each stage of the corpus pipeline on small documents made up for the tests."""

from __future__ import annotations

import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def _docs(spark, texts: dict | list):
    rows = texts.items() if isinstance(texts, dict) else texts
    return spark.createDataFrame([(i, text, "en", f"s{n % 4}", len(text or "")) for n, (i, text) in enumerate(rows)], SCHEMA)


def _kept(df) -> list:
    assert df.columns == COLUMNS
    return sorted(df.collect(), key=lambda r: (r.doc_id is None, r.doc_id or 0, r.text or ""))


def _prose(seed: int, words: int = 60) -> str:
    return " ".join(f"w{(seed * 7919 + k * k * (seed + 3)) % 5003}" for k in range(words))


def test_poor_documents_go(spark, tmp_path):
    good = {i: _prose(i) + "." for i in range(200)}
    poor = {i: _prose(i).upper().replace(" ", "!! ") for i in range(200, 300)}
    labels = spark.createDataFrame([(i, int(i < 200), 0) for i in range(0, 300, 2)], "doc_id long, quality int, toxic int")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    kept = _kept(pipeline.keep_good_documents(spark, _docs(spark, good | poor), str(tmp_path)))
    assert {r.doc_id for r in kept} == set(good)


def test_one_document_of_each_group_stays(spark):
    one, near = _prose(1), _prose(1) + " ending"
    texts = [(5, one), (3, near), (8, one), (4, _prose(2)), (None, one), (None, _prose(3)), (None, _prose(3)), (None, None), (6, ""), (7, "")]
    kept = [(r.doc_id, r.text) for r in _kept(pipeline.keep_one_of_each_group(spark, _docs(spark, texts), ""))]
    group = [k for k in kept if k[1] in (one, near)]
    assert len(group) == 1
    assert [k for k in kept if k not in group] == [(4, _prose(2)), (6, ""), (7, ""), (None, None), (None, _prose(3))]


def test_live_secrets_go_and_copied_examples_stay(spark):
    # Made-up credentials.
    texts = [(i, "password = example1") for i in range(4)] + [(9, "password = onlymine7"), (None, "token: nobody77"), (None, "plain"), (10, None)]
    kept = [(r.doc_id, r.text) for r in _kept(pipeline.drop_live_secrets(spark, _docs(spark, texts), ""))]
    assert kept == [*((i, "password = example1") for i in range(4)), (10, None), (None, "plain")]


def test_packing_takes_all_that_is_left(spark):
    packed = pipeline.pack_sequences(spark, _docs(spark, {1: _prose(1), 2: None, 3: _prose(3, 9000)}), "")
    length = {}
    for r in packed.collect():
        length[r.doc_id] = length.get(r.doc_id, 0) + r.length
        assert r.doc_tokens >= length[r.doc_id]
    assert length.keys() == {1, 2, 3} and length[2] == 1


@pytest.mark.parametrize("stage", [s for _, s in pipeline.STAGES[1:]])
def test_no_documents(spark, stage):
    assert stage(spark, spark.createDataFrame([], SCHEMA), "").count() == 0
