from collections import defaultdict
import hashlib

from pyspark.sql import functions as F

from voltframe.llm.exact_duplicates import exact_duplicates


def fold(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


ROWS = [(1, "Same text"), (5, "same TEXT"), (3, "same text "), (4, None), (2, ""), (6, "É"), (7, "é"),
        (8, "É x"), (9, "É X"), (10, "long " * 20_000), (11, "LONG " * 20_000), (11, "LONG " * 20_000), (None, "no id"), (None, "No id")]


def expected():
    groups = defaultdict(list)
    for i, t in ROWS:
        groups[fold(t)].append(i)
    return sorted((i or 0, max((x or 0 for x in groups[fold(t)])), len(groups[fold(t)])) for i, t in ROWS)


def stored(spark, scratch, rows, name="docs"):
    spark.createDataFrame(rows, "doc_id long, text string").repartition(3).write.parquet(f"{scratch}/{name}")
    return f"{scratch}/{name}"


def test_groups_equal_plain_grouping(spark, scratch):
    got = exact_duplicates(spark, stored(spark, scratch, ROWS)).collect()
    assert sorted((r.doc_id or 0, r.keep_id or 0, r.group_size) for r in got) == expected()
    assert sum(r.kept for r in got) == len({fold(t) for _, t in ROWS})
    assert all(r.kept <= (r.doc_id == r.keep_id) for r in got)
    assert {bytes(r.digest) for r in got} == {hashlib.sha256(fold(t).encode()).digest() for _, t in ROWS}


def test_texts_are_compared_when_digests_collide(spark, scratch):
    got = exact_duplicates(spark, stored(spark, scratch, ROWS), digest=lambda text: F.length(text) % 3).collect()
    assert sorted((r.doc_id or 0, r.keep_id or 0, r.group_size) for r in got) == expected()


def test_empty_table_and_state_that_continues(spark, scratch):
    assert exact_duplicates(spark, stored(spark, scratch, [], "none")).count() == 0
    path = stored(spark, scratch, [(1, "a"), (2, "b")], "some")
    exact_duplicates(spark, path, state=f"{scratch}/state").count()
    spark.createDataFrame([(3, "A")], "doc_id long, text string").write.mode("append").parquet(path)
    got = exact_duplicates(spark, path, state=f"{scratch}/state").collect()
    assert sorted((r.doc_id, r.keep_id, r.group_size, r.kept) for r in got) == [(1, 3, 2, False), (2, 2, 1, True), (3, 3, 2, True)]
