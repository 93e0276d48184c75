import os
import random

import corpus_pipeline


def test_stages_decide_and_pack(spark, scratch):
    # Invented prose with an invented insult.
    rng = random.Random(7)
    words = [f"word{i}" for i in range(500)]
    rows = {i: " ".join(rng.choices(words, k=80)) for i in range(300)}
    for i in range(0, 300, 5):
        rows[i] += " blockhead" * 3
    rows[301] = rows[1] + " more"
    rows[302] = "too short"
    rows |= {i: rows[i] + "\nAll rights reserved by us." for i in range(11, 60) if i % 5}
    docs = [(i, t, "en", f"s{i % 9}", len(t)) for i, t in rows.items()] + [(400, None, None, None, None)]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars int").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(300)], "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    packed = corpus_pipeline.run(spark, scratch)
    assert {r.doc_id for r in packed.collect()} == {i for i in range(300) if i % 5}


def test_rows_are_judged_by_their_own_text(spark, scratch):
    # Invented prose; ids are null or repeated, and a column has the name of a figure that a stage adds.
    rng = random.Random(9)
    good = [" ".join(rng.choices([f"word{i}" for i in range(300)], k=60)) for _ in range(3)]
    rows = [(1, good[0], "en", "s", 7), (1, "too short", "en", "s", 7), (None, good[1], "en", "s", 7), (None, "short too", "en", "s", 7), (2, good[2], None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, removed_lines int")
    kept = corpus_pipeline.clean_lines(spark, corpus_pipeline.drop_low_quality(spark, docs, scratch), scratch)
    assert kept.columns == docs.columns
    assert sorted((r.text, r.removed_lines) for r in kept.collect()) == sorted(zip(good, [7, 7, None]))


def test_stages_keep_the_columns_of_an_empty_table(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    docs = spark.read.parquet(f"{root}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, docs, root)
        assert result.dtypes == docs.dtypes and result.count() == 0


def test_edited_copies_on_many_sites_are_dropped(spark, scratch):
    # Invented prose: one text on eight sites, each with a line of its own, and other texts with a shared footer.
    rng = random.Random(8)
    words = [f"word{i}" for i in range(500)]
    lines = [" ".join(rng.choices(words, k=20)) for _ in range(10)]
    rows = [(i, "\n".join([*lines, f"edited by site {i}"]), f"s{i}") for i in range(8)]
    rows += [(i, " ".join(rng.choices(words, k=80)) + "\nAll rights reserved by us.", f"s{i}") for i in range(10, 18)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    left = corpus_pipeline.drop_near_duplicates(spark, corpus_pipeline.clean_lines(spark, docs, scratch), scratch)
    texts = {r.doc_id: r.text for r in left.collect()}
    assert set(texts) == {0, *range(10, 18)}
    assert [i for i, t in texts.items() if "rights" in t] == [10]
