"""The corpus pipeline: what each stage drops, changes and keeps."""

import re

import corpus_pipeline
from ordgap.llm import jobs


def _run(spark, root, tmp_path):
    """Rows of the documents table after each stage."""
    docs, after = jobs.table(spark, root, "documents"), []
    for n, (name, stage) in enumerate(corpus_pipeline.STAGES):
        out = stage(spark, docs, root)
        if n < len(corpus_pipeline.STAGES) - 1:
            assert out.schema.names == docs.schema.names and [f.dataType for f in out.schema] == [f.dataType for f in docs.schema]
        out.write.parquet(f"{tmp_path}/{n}")
        docs = spark.read.parquet(f"{tmp_path}/{n}")
        after.append(docs.collect())
    return after


def test_stages_in_turn(spark, tmp_path_factory, documents):
    from .conftest import write_table

    # A made-up credential for the test.
    secret = "das passwort und der password = abcdefabcdefabcdef99 steht in der Datei ein"
    rows = [*documents, (5000, secret, "de", "src1", len(secret)), (5000, "the other text of the same id and on", "en", "src2", 36)]
    root = str(tmp_path_factory.mktemp("pipeline"))
    write_table(spark, rows, "doc_id long, text string, lang string, source string, n_chars long", root, "documents")
    known, unique, masked, mixed, packed = _run(spark, root, tmp_path_factory.mktemp("stages"))

    texts = [r[1] for r in rows if any(c.isalpha() for c in r[1] or "")]
    assert len(known) >= 0.97 * len(texts) and all(any(c.isalpha() for c in r["text"]) for r in known)

    normal = [" ".join(r["text"].lower().split()) for r in unique]
    assert len(set(normal)) == len(normal)
    assert {" ".join(r["text"].lower().split()) for r in known if "changed" not in r["text"]} == {t for t in normal if "changed" not in t}
    assert sum(r["doc_id"] == 5000 for r in unique) == 2 and any(r["doc_id"] is None for r in unique)

    assert len(masked) == len(unique) and all(r["n_chars"] == len(r["text"]) for r in masked if "[secret]" in r["text"])
    assert [r["text"] for r in masked if "[secret]" in r["text"]] == [re.sub("password = .{20}", "[secret]", secret)]

    assert {r["text"] for r in mixed} <= {r["text"] for r in masked}
    words = sum(len(r["text"].split()) for r in mixed) / sum(len(r["text"].split()) for r in masked)
    assert 1 < words < 2.01
    assert {r["doc_id"] for r in packed} == {r["doc_id"] for r in mixed}


def test_a_copied_text_leaves_the_other_text_of_its_id(spark):
    copied, other, third = (" ".join(f"{w}{i}" for i in range(40)) for w in "abc")
    rows = [(1, copied), (2, copied + " end"), (2, other), (2, third), (3, third + " end"), (4, other + " end"), (4, "a text of its own for the last id")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert sorted(map(tuple, kept)) == sorted([rows[0], rows[2], rows[3], rows[6]])


def test_texts_in_a_language_that_was_not_learned_go(spark, corpus):
    docs = jobs.table(spark, corpus, "documents").select("doc_id", "text", "lang")
    foreign = [(9001, "Это предложение написано на русском языке и не должно остаться", None), (9002, "日本語のテキスト", None)]
    kept = corpus_pipeline.keep_known_languages(spark, docs.unionByName(spark.createDataFrame(foreign, docs.schema)), corpus)
    assert kept.where("doc_id > 9000").count() == 0 and kept.count() > 0.97 * docs.where("text rlike '[a-z]'").count()


def test_span_lists_are_not_forced_through_the_driver(spark):
    # A made-up credential for the test.
    docs = spark.createDataFrame([(1, "token = abcdefabcdefabcdef99", 28)], "doc_id long, text string, n_chars long")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        masked = corpus_pipeline.mask_secrets(spark, docs, "")
        assert "Broadcast" not in masked._jdf.queryExecution().executedPlan().toString()
        assert [r["text"] for r in masked.collect()] == ["[secret]"]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_an_empty_table_passes_all_stages(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).count() == 0
