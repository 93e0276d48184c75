import random
from zlib import crc32

from voltframe.llm.sharding import kd_shards

SCHEMA = "doc_id long, text string, source string, n_chars int"


def test_equal_bytes_similar_metadata_and_gapless_slots(spark):
    rng = random.Random(2)
    rows = [(i, "é" * rng.randint(0, 300), rng.choice(["src0"] * 3 + ["src1", "src2", "zz"]), rng.randint(0, 9)) for i in range(3000)]
    rows += [(3000, None, None, None), (3001, "x" * 3000, "src0", 5), (None, "", "src0", 1), (5, "again", "a", 2)]
    got = kd_shards(spark.createDataFrame(rows, SCHEMA), 7, ["source", "n_chars"]).collect()
    text = sorted((i or -1, len((t or "").encode()) + 16, crc32((t or "").encode())) for i, t, *_ in rows)
    assert sorted((r.doc_id or -1 if r.doc_id != 0 else -1, r.size, r.text_crc32) for r in got) == text
    by_shard = {s: [r for r in got if r.shard == s] for s in range(7)}
    sizes = [sum(r.size for r in rs) for rs in by_shard.values()]
    assert max(sizes) - min(sizes) < 2 * 3016
    assert all(sorted(r.slot for r in rs) == list(range(len(rs))) for rs in by_shard.values())
    assert len(got) == len(rows)


def test_few_rows_and_equal_rows(spark):
    assert kd_shards(spark.createDataFrame([], SCHEMA), 4, ["source"]).count() == 0
    got = kd_shards(spark.createDataFrame([(1, "a", "s", 1)] * 8, SCHEMA), 4, ["source", "n_chars"]).collect()
    assert len(got) == 8 and all(0 <= r.shard < 4 for r in got)
