import glob

from oracle import assert_same
from voltframe.operators.records import VALID_COLUMNS
from voltframe.plans.exports import keyed
from voltframe.plans.verification import VERIFY_EXPORTS_SQL, differences, fingerprints, verify_exports


def test_late_edited_and_emptied_exports_are_found_and_renewed(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    assert_same(verify_exports(spark, root, scratch), root, VERIFY_EXPORTS_SQL)
    assert verify_exports(spark, root, scratch).count() == 0
    untouched = set(glob.glob(f"{scratch}/generation-*"))
    assert len(untouched) == 2

    # Deliberately damaged exports: one record edited, another file cut to its header.
    renewed = sorted(glob.glob(f"{scratch}/generation-2/full/*/*/part-*.csv"), key=lambda f: -len(open(f).read().split("\n")))
    edited, cut = renewed[0], next(f for f in renewed[1:] if f.split("/")[-2:] != renewed[0].split("/")[-2:])
    for path, change in ((edited, lambda lines: [lines[0], lines[1].replace("https://", "ftp://", 1), *lines[2:]]), (cut, lambda lines: lines[:1])):
        with open(path, newline="") as file:
            lines = file.read().split("\n")
        with open(path, "w", newline="") as file:
            file.write("\n".join(change(lines)))
        checksum = path.rsplit("/", 1)
        open(f"{checksum[0]}/.{checksum[1]}.crc", "w").close()
    found = {r.Difference for r in verify_exports(spark, root, scratch).collect()}
    assert found == {"changed", "missing"}
    assert verify_exports(spark, root, scratch).count() == 0


def test_records_are_compared_without_moving_their_texts(spark):
    plants = spark.sql("""SELECT id AS record_id, 'A' AS area, timestamp_ntz'2025-01-03 19:19:55.371259' AS snapshot_at, 'n' AS Name, 'o' AS Operator,
        'gas' AS Source, CAST(null AS string) AS Method, 'u' AS plant_url, 'w' AS wikidata_url, '3 MW' AS Output_Raw, 3D AS Output_MW FROM range(6)""")
    texts = keyed(plants).selectExpr(*[f"CAST({c} AS string) AS {c}" for c in VALID_COLUMNS], "export_area", "export_snapshot")
    files = texts.where("record_id <> '5'").selectExpr(
        "* EXCEPT (Name, Method, wikidata_url, Output_MW)", "IF(record_id = '1', 'N', Name) AS Name", "IF(record_id = '2', '', Method) AS Method",
        "IF(record_id = '4', 'x', wikidata_url) AS wikidata_url", "IF(record_id = '3', '3.0000000001', Output_MW) AS Output_MW")
    assert {(r.record_id, r.Difference) for r in differences(files, plants).collect()} == {(1, "changed"), (4, "changed"), (5, "missing")}
    moved = fingerprints(files)
    assert moved.columns == ["record_id", "export_area", "export_snapshot", "row"]
    assert moved.schema["row"].dataType.fieldNames() == ["snapshot_at", "Output_MW", "texts"]
