"""The pipeline from documents to packed sequences, on small made-up tables."""

import random

import corpus_pipeline


def prose(seed, n):
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefghij", k=5)) for _ in range(n))


def test_stages_keep_clean_documents_and_drop_the_others(spark, tmp_path):
    # The insult words are made up for the test.
    texts = [prose(k, 120) + (" blarg snozz" * 3 if k % 4 == 0 else "") for k in range(200)]
    passage = prose(900, 80)
    texts += [prose(901, 100) + " " + passage, prose(902, 100) + " " + passage, None, "", texts[1], texts[2].replace(" ", "  ", 1)]
    rows = [(k, text, "en", f"s{k % 3}", len(text or "")) for k, text in enumerate(texts)]
    rows += [(None, None, None, None, None), rows[5]]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(k, int(k % 4 == 0)) for k in range(200)]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")

    docs, kept = spark.read.parquet(f"{tmp_path}/documents.parquet"), []
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"], name
        kept.append({r.doc_id: r.text for r in docs.collect()})
    clean = {k for k in range(200) if k % 4}
    assert len(clean - kept[0].keys()) <= 2 and len(kept[0].keys() & set(range(0, 200, 4))) <= 2
    assert passage in kept[1][200] and passage not in kept[1][201] and kept[1][201].startswith(prose(902, 100))
    assert 204 not in kept[1] and 205 not in kept[1]
    assert len(clean & kept[0].keys() - kept[2].keys()) == 0

    packed = corpus_pipeline.run(spark, str(tmp_path)).toPandas()
    assert packed.groupby("sequence_id")["length"].sum().max() <= 1024
    assert set(packed["doc_id"].dropna()) <= kept[2].keys()


def test_empty_tables(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_texts_without_repeated_passages_are_cut_once(spark, tmp_path):
    passage = prose(900, 80)
    rows = [(k, f"{prose(k, 100)} {passage}", "en", "s", 1) for k in range(3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    cut = corpus_pipeline.drop_repeated_lines(spark, docs, str(tmp_path))
    assert cut._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1
