import random

from voltframe.operators.similar_names import closest_names, plants_by_similar_name


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def changed(rng, name, times):
    for _ in range(times):
        at = rng.randrange(len(name) + 1)
        name = name[:at] + rng.choice(["", "x", "é"]) + name[at + rng.choice([0, 1]):]
    return name


def test_no_name_within_two_edits_is_overlooked(spark):
    # Invented plant names, many with one common word, and very short ones.
    rng = random.Random(2)
    known = {f"kraftwerk {rng.choice('abcdefgh')}{rng.randrange(60)}" for _ in range(150)} | {"a", "bc", "abc", "é1", "🎉", "wxyz", "solar park süd " * 9}
    known |= {"".join(rng.choices("abc", k=rng.randrange(1, 9))) for _ in range(80)}
    names = {changed(rng, rng.choice(sorted(known)), rng.randrange(5)) for _ in range(250)} | {"q", "zz"}
    names.discard("")
    got = {r.name: (r.Distance, r.Matches) for r in closest_names(
        spark.createDataFrame([(n,) for n in names], "name string"), spark.createDataFrame([(k,) for k in known], "known string")).collect()}
    expected = {}
    for name in names:
        distance = {k: edits(name, k) for k in known if abs(len(k) - len(name)) <= 2}
        least = min(distance.values(), default=3)
        if least <= 2:
            expected[name] = (least, sorted((k for k, d in distance.items() if d == least), key=str.encode))
    assert got == expected


def test_case_and_outer_space_do_not_matter(spark):
    plants = spark.createDataFrame([(1, " Alpha\xa0"), (2, "alfa"), (3, None), (4, "  "), (5, "other"), (6, "alfa")], "plant_id long, Name string")
    records = spark.createDataFrame([("ALPHA",), ("alpha ",), (None,), ("",), (" ",)], "Name string")
    got = {r.plant_id: (r.Name, r.Distance, r.Matches) for r in plants_by_similar_name(plants, records).collect()}
    assert got == {1: (" Alpha\xa0", 0, ["alpha"]), 2: ("alfa", 2, ["alpha"]), 5: ("other", None, []), 6: ("alfa", 2, ["alpha"])}
    assert plants_by_similar_name(plants, records.limit(0)).where("Distance is null").count() == 4


def test_no_table_of_names_is_copied_to_every_executor(spark, capsys):
    names = spark.createDataFrame([("alfa",), ("beta",)], "name string")
    closest_names(names, names.withColumnRenamed("name", "known")).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
