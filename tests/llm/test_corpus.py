"""Pipeline stages on rows that share a doc_id or have none."""

import hashlib

import numpy as np
import pytest

import corpus_pipeline
from registerlake.llm.jobs import tokenizer_path
from registerlake.llm.mixing import mix_documents
from registerlake.llm.toxicity import BUCKETS, ToxicityModel, subwords
from registerlake.llm.words import Words


def test_stages_judge_rows_not_ids(spark, monkeypatch, scratch):
    # Texts made up for the test.
    letters = ["the old house stands by the river", "a small boat went out to sea", "seven birds sat on the long wall"]
    rows = [(None, letters[0]), (None, "123"), (7, letters[1]), (7, "456"), (None, letters[0]), (7, letters[1]),
            (7, letters[1]), (9, letters[2]), (None, letters[2])]
    docs = spark.createDataFrame([(i, t, "en", "s") for i, t in rows], "doc_id long, text string, lang string, source string")

    def found(table):
        assert table.columns == docs.columns
        return sorted(((r.doc_id, r.text) for r in table.collect()), key=str)

    worded = [r for r in rows if r[1] in letters]
    assert found(corpus_pipeline.identify_languages(spark, docs, "")) == sorted(worded, key=str)

    weights = np.zeros(BUCKETS)
    weights[subwords(Words([b"boat"]))[1]] = 10
    monkeypatch.setattr(corpus_pipeline, "learn_toxicity", lambda *_: ToxicityModel(weights, -1.0))
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    assert found(corpus_pipeline.remove_toxic(spark, docs, scratch)) == sorted([r for r in rows if r[1] != letters[1]], key=str)

    single = corpus_pipeline.remove_near_duplicates(spark, docs.where("text > 'a'"), "")
    assert found(single) == sorted([(None, letters[0]), (7, letters[1]), (9, letters[2])], key=str)

    same = spark.createDataFrame([(None, "one two three four", "s")] * 10, "doc_id long, text string, source string")
    assert mix_documents(same, weights=(1,), share=1.5, max_epochs=2).count() == 15


def test_the_mix_holds_its_tokens(spark):
    tokenizer = pytest.importorskip("tokenizers").Tokenizer.from_file(tokenizer_path())
    # Texts made up for the test.
    rows = [(1, "The old house, by the river!", "en"), (1, "The old house, by the river!", "en"), (None, "Über Zürich", "de"), (2, None, None)]
    docs = spark.createDataFrame([(*row, -1) for row in rows], "doc_id long, text string, lang string, ids int")
    found = corpus_pipeline.tokenize(spark, docs, "").collect()
    assert sorted(((r.doc_id, r.text, r.lang) for r in found), key=str) == sorted(rows, key=str)
    for r in found:
        ids = tokenizer.encode(r.text or "", add_special_tokens=False).ids
        assert np.frombuffer(r.ids, dtype="<u4").tolist() == ids and r.n_tokens == len(ids)
        assert r.decoded == tokenizer.decode(ids, skip_special_tokens=False)
        assert r.ids_sha256 == hashlib.sha256(r.ids).hexdigest() and r.decoded_sha256 == hashlib.sha256(r.decoded.encode()).hexdigest()
