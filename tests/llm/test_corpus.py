"""The steps of a corpus pipeline: what each keeps and that the columns stay."""

from tapline.llm import corpus


def test_steps_take_effect_and_keep_the_columns(spark, documents, tmp_path):
    text = " ".join(f"word{k}" for k in range(60))
    # Made-up address.
    docs = documents([(1, text, "a"), (1, text, "a"), (2, text + " more", "a"), (3, "short", None), (4, text[::-1] + " me@mail.example.com", "b"), (None, text, None), (5, None, "b")])
    spark.createDataFrame([(1, 1), (4, 1)], "doc_id bigint, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    once = corpus.remove_near_duplicates(spark, docs, str(tmp_path))
    assert sorted((r.doc_id for r in once.collect()), key=str) == [1, 3, 4, 5, None]
    redacted = corpus.remove_personal_data(spark, once, str(tmp_path))
    assert [r.text.endswith(" <email>") for r in redacted.where("doc_id = 4").collect()] == [True]
    mixed = corpus.mix_corpus(spark, redacted, str(tmp_path))
    assert {r.doc_id for r in mixed.collect()} <= {1, 3, 4, 5, None}
    filtered = corpus.reject_low_quality(spark, docs, str(tmp_path))
    assert 3 not in {r.doc_id for r in filtered.collect()}
    assert all(step.columns == docs.columns for step in (once, redacted, mixed, filtered))
    assert corpus.pack_corpus(spark, mixed, str(tmp_path)).count() > 0
    empty = docs.limit(0)
    for step in (corpus.reject_low_quality, corpus.remove_near_duplicates, corpus.remove_personal_data, corpus.mix_corpus, corpus.pack_corpus):
        assert step(spark, empty, str(tmp_path)).count() == 0


def test_different_texts_of_one_id_are_all_kept(spark, documents, tmp_path):
    one, other, third = (" ".join(f"{name}{k}" for k in range(60)) for name in ("word", "term", "item"))
    docs = documents([(1, one, "a"), (1, other, "a"), (1, other, "a"), (2, third, "a"), (3, third + " more", "a")])
    once = corpus.remove_near_duplicates(spark, docs, str(tmp_path)).collect()
    assert sorted((r.doc_id, r.text) for r in once) == sorted([(1, one), (1, other), (2, third)])
