"""Stages from raw documents to a training mix, on rows made up here."""

import os
import random

import corpus_pipeline
from vintage_ledger.llm import near_duplicates as module


def test_copies_at_the_threshold_are_found_within_large_nodes(spark, texts, monkeypatch):
    """Every text shares a third with the others, so nodes branch; each pair has a similarity of 0.815."""
    monkeypatch.setattr(module, "NODE_LIMIT", 64)
    monkeypatch.setattr(module, "SHARED_MEMBERS", 16)
    draw = random.Random(9)
    common = [f"c{i}" for i in range(100)]
    rows = []
    for i in range(300):
        words = common + [f"w{draw.randrange(10 ** 6)}" for _ in range(100)]
        copy = [f"x{i}" if k in (110, 130, 150, 170) else w for k, w in enumerate(words)]
        rows += [(2 * i, " ".join(words)), (2 * i + 1, " ".join(copy))]
    kept = [r.doc_id for r in corpus_pipeline.drop_copies(spark, texts(rows), "").collect()]
    assert {i for i in kept if i % 2 == 0} == set(range(0, 600, 2))
    assert not any(i % 2 for i in kept)


def test_no_document_is_toxic_where_labels_teach_nothing(spark, texts, tmp_path):
    docs = texts([(i, f"some words {i}") for i in range(20)])
    cases = {"none": [], "null": [(1, None)], "others": [(99, 1)], "all": [(i, 1) for i in range(20)]}
    for name, labels in cases.items():
        spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{tmp_path}/{name}/labels.parquet")
        assert corpus_pipeline.drop_toxic(spark, docs, f"{tmp_path}/{name}").count() == 20


def store(spark, folder, documents, labels, items):
    spark.createDataFrame(documents, "doc_id long, text string, lang string, source string, n_chars long") \
        .write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")


def test_all_stages_in_order(spark, tmp_path):
    """Insults, a copy, a leaked item and a credential, all made up, among clean and odd documents."""
    draw = random.Random(12)

    def sentence(n):
        return " ".join(f"w{draw.randrange(400)}" for _ in range(n))

    item = sentence(20)
    clean = {i: sentence(80) for i in range(300)}
    toxic = {i: f"{sentence(40)} you stupid idiot {sentence(40)}" for i in range(1000, 1150)}
    special = {2000: clean[0] + " more", 2001: f"{sentence(50)} {item} {sentence(50)}", 2002: None, 2003: "",
               2004: f'{sentence(50)} token = "24be64439e3e49cf46b2d7c90f3602a3d0b907ff"', None: sentence(60)}
    rows = [(i, t, None, None if i is None else f"s{i % 3}", None if t is None else len(t))
            for i, t in {**clean, **toxic, **special}.items()]
    store(spark, tmp_path, rows, [*((i, 1, 0) for i in clean), *((i, 0, 1) for i in toxic)], [(1, item), (2, None)])
    root = os.path.join(corpus_pipeline.shared_dir(spark), "corpus")
    os.makedirs(root, exist_ok=True)
    before = set(os.listdir(root))
    kept = {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert kept == {*clean, 2002, 2003, 2004, None}
    (folder,) = set(os.listdir(root)) - before
    assert os.listdir(os.path.join(root, folder)) == ["4"]


def test_empty_tables_pass_all_stages(spark, tmp_path):
    store(spark, tmp_path, [], [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
