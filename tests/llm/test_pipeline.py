"""The corpus pipeline from documents to batches. All texts are made up for these tests."""

import os

import corpus_pipeline
from fieldprofile.llm.repeats import remove_repeats, whole_characters
from fieldprofile.session import work_dir

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
PASSAGE = "This passage of more than fifty bytes stands in several documents, é included. "
# Near copies differ in one word of several hundred.
LONG = " ".join(f"word{i * 7919 % 1000}" for i in range(600))


def frame(spark, rows):
    return spark.createDataFrame([(i, t, "en", "x", len(t or "")) for i, t in rows], SCHEMA)


def test_what_each_stage_keeps(spark):
    toxic = [(i, f"you vile horrible scum number {i}, get lost") for i in range(100, 140)]
    clean = [(i, f"a calm note on gardens and rivers, page {i}") for i in range(200, 260)]
    rows = [
        (1, LONG), (2, LONG.replace("word0 ", "other ")), (3, "Same  text"), (4, "Same text"), (5, None), (6, ""),
        (7, "First words. " + PASSAGE), (8, "Quite different beginning here. " + PASSAGE + "And an end."),
    ]
    folder = work_dir(spark, "pipeline-test")
    frame(spark, [*toxic, *clean, *rows]).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(i < 200), 1) for i, _ in [*toxic, *clean] if i % 4]
    spark.createDataFrame(labels, "doc_id long, toxic int, quality int").write.parquet(f"{folder}/labels.parquet")

    docs, kept = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        path = os.path.join(folder, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
        kept[name] = {r.doc_id for r in docs.select("doc_id").distinct().collect()}
        if name != "packing":
            assert docs.columns == [c.split()[0] for c in SCHEMA.split(", ")]
        if name == "repeated passages":
            texts = {r.doc_id: r.text for r in docs.collect()}
    ids = {i for i, _ in [*clean, *rows]}
    assert kept["toxicity"] == ids
    assert kept["exact copies"] == ids - {4, 6}
    assert kept["near copies"] >= ids - {4, 6, 2} - {i for i, _ in clean} and 2 not in kept["near copies"]
    assert PASSAGE.strip() in texts[7] and PASSAGE.strip() not in texts[8]
    assert texts[8].startswith("Quite different") and texts[8].endswith("And an end.")
    assert texts[1] == LONG
    assert corpus_pipeline.run(spark, folder).select("doc_id").distinct().count() == len(kept["packing"])


def test_characters_that_a_span_cuts_stay_whole(spark):
    # The texts share the second byte of the first letter and 60 more, so the repeat begins inside a letter.
    shared = "a" * 10 + "bcdefghij" * 6
    docs = frame(spark, [(1, "\u00e9" + shared), (2, "x\u0129" + shared + "!"), (3, None)])
    left = whole_characters(remove_repeats(docs, kept=["lang"]))
    assert {r.doc_id: r.text for r in left.collect()} == {1: "\u00e9" + shared, 2: "x\u0129!", 3: ""}


def test_a_task_that_cuts_passages_has_one_python_worker(spark, tmp_path):
    docs = frame(spark, [(1, PASSAGE), (2, "x" + PASSAGE)])
    plan = corpus_pipeline.cut_repeated_passages(spark, docs, str(tmp_path))._jdf.queryExecution().executedPlan()
    last_stage = plan.toString().split("Join")[0]
    assert last_stage.count("MapInArrow") == 1
