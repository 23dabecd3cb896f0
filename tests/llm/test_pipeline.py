"""The corpus pipeline on a small made-up data folder."""

from corpus_pipeline import STAGES, run
from tests.llm.corpus import documents, sentence


def test_each_stage_takes_effect_and_clean_documents_stay(spark, tmp_path):
    item, passage = sentence("item", 20), sentence("passage", 60)
    texts = [sentence(i, 80) for i in range(60)] + [sentence(-i, 30).upper().replace(" ", "$$ ") for i in range(1, 41)]
    texts += [texts[0], texts[1] + " end", f"{sentence('a', 90)} {passage}", f"{passage} {sentence('b', 90)}"]
    texts += [f"{sentence('c', 50)} {item}", (None, sentence("d", 40)), (60 + 45, sentence("e", 40)), (60 + 45, sentence("e", 40))]
    docs = documents(spark, texts)
    labels = [(i, int(i < 60), 0) for i in range(100)]
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    kept = []
    for i, (_, stage) in enumerate(STAGES[:-1]):
        out = stage(spark, docs, str(tmp_path))
        assert out.columns == docs.columns
        out.write.parquet(f"{tmp_path}/stage{i}")
        docs = spark.read.parquet(f"{tmp_path}/stage{i}")
        kept.append({r.doc_id: r.text for r in docs.collect()})
        assert docs.where("doc_id is null").count() == 1 and {*range(60)} <= {*kept[-1]}
    good, single, cut, clean = kept
    assert not {*range(60, 100)} & {*good}
    assert {*good} - {*single} == {100, 101}
    assert cut[102] == sentence("a", 90) and cut[103] == sentence("b", 90) and cut[5] == texts[5]
    assert {*cut} - {*clean} == {104}
    packed = run(spark, str(tmp_path))
    assert packed.where("piece = 0").count() == docs.count()


def test_verdicts_reach_documents_without_an_id_or_with_a_shared_one(spark, tmp_path):
    item = sentence("item", 20)
    # Made up for the test: shouted texts with symbols stand for toxic ones.
    toxic = [sentence(-i, 30).upper().replace(" ", "$$ ") for i in range(1, 42)]
    texts = [sentence(i, 80) for i in range(60)] + toxic[:40]
    leaked, lone, twice = f"{sentence('c', 60)} {item}", sentence("d", 80), sentence("e", 80)
    unnamed = [toxic[40], toxic[0], leaked, texts[0], f"{texts[1]} end", lone, twice, twice, "", ""]
    shared = [sentence("f", 80), sentence("g", 80), f"{sentence('h', 60)} {item}"]
    docs = documents(spark, texts + [(None, t) for t in unnamed] + [(200, t) for t in shared])
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, 1, int(i >= 60)) for i in range(100)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for i, (_, stage) in enumerate(STAGES[:-1]):
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/stage{i}")
        docs = spark.read.parquet(f"{tmp_path}/stage{i}")
    kept = sorted((-1 if r.doc_id is None else r.doc_id, r.text) for r in docs.collect())
    assert kept == sorted([*enumerate(texts[:60]), *((-1, t) for t in (lone, twice, "", "")), *((200, t) for t in shared[:2])])


def test_extra_columns_come_back_whatever_their_names(spark, tmp_path):
    passage = sentence("passage", 60)
    texts = [sentence(i, 80) for i in range(30)] + [f"{sentence('a', 30)} {passage}", f"{passage} {sentence('b', 30)}"]
    names = ["row_key", "n_words", "n_removed", "kept_text", "others", "component_id", "n_shingles", "copies", "text_key", "id", "node"]
    docs = documents(spark, texts).selectExpr("*", *(f"concat('{name}', doc_id) as {name}" for name in names))
    spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, sentence("item", 20))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for _, stage in STAGES[:-1]:
        out = stage(spark, docs, str(tmp_path))
        assert out.columns == docs.columns
        assert sorted(r[5:] for r in out.collect()) == sorted(tuple(f"{name}{i}" for name in names) for i in range(32))
    assert STAGES[-1][1](spark, docs, str(tmp_path)).count() == 32
