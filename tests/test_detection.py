"""Column detection and cleaning, checked against a plain-Python version of
the listing rules run page by page."""

import math
import re

import pytest

from voltframe.operators import detection
from voltframe.sources.tables import read_table
from test_capacity import plain_reading

HINTS = ("output", "power", "capacity")
NOT_CAPACITY = {"Output_MW", "Source", "Name", "Operator"}
FIELDS = ["Name", "Operator", "Operator_Name", "Source", "Method", "plant_url", "wikidata_url"]


def _loose(v):
    return re.search(r"[0-9][^\n]*w", v.lower()) is not None


def _strict(v):
    return re.search(r"[0-9][^\n]*(mw|kw|gw)", v.lower()) is not None


def _rename(name, fourth):
    table = {"col_0": "Name", "col_1": "Operator", "col_2": "Operator_Name",
             "col_3": "Power_Output" if fourth else "Source", "col_4": "Source" if fourth else "Method"}
    if fourth:
        table["col_5"] = "Method"
    return table.get(name, name)


def _order(recs):
    seen = []
    for rec in recs:
        for name, _ in sorted(rec.items(), key=lambda kv: kv[1][0]):
            if name not in seen:
                seen.append(name)
    return seen


def _first_values(recs, name, k):
    return [rec[name][1] for rec in recs if name in rec and rec[name][1] is not None][:k]


def brute_pages(rows):
    """Each page's rows, its records as bound and as renamed, and the columns found before and after renaming."""
    pages = {}
    for r in rows:
        pages.setdefault(r["page_id"], []).append(r)
    for page_id, prs in pages.items():
        prs.sort(key=lambda r: r["row_idx"])
        bound = []
        for r in prs:
            n = len(r["cells"])
            if len(r["headers"]) == n:
                names = [h if h and h.strip() else f"col_{i}" for i, h in enumerate(r["headers"])]
            else:
                names = [f"col_{i}" for i in range(n)]
            names += ["plant_url", "wikidata_url"]
            values = list(r["cells"]) + [r["plant_url"], r["wikidata_url"]]
            rec = {}
            for i, (name, value) in enumerate(zip(names, values)):
                rec[name] = (rec[name][0], value) if name in rec else (i, value)
            bound.append(rec)
        detected = None
        for name in _order(bound):
            vals = _first_values(bound, name, 10)
            if any(h in name.lower() for h in HINTS) or (vals and 2 * sum(map(_loose, vals)) >= len(vals)):
                detected = name
                break
        fourth = detected == "col_3"
        mapped = []
        for rec in bound:
            new, renamed = {}, []
            for name, (pos, value) in rec.items():
                target = _rename(name, fourth)
                (renamed.append((target, pos, value)) if target != name else new.__setitem__(name, (pos, value)))
            for target, pos, value in renamed:
                new.setdefault(target, (pos, value))
            mapped.append(new)
        cap = None
        if any("Power_Output" in m for m in mapped):
            cap = "Power_Output"
        else:
            for name in _order(mapped):
                vals = _first_values(mapped, name, 20)
                if name not in NOT_CAPACITY and vals and 10 * sum(map(_strict, vals)) >= 3 * len(vals):
                    cap = name
                    break
            if cap is None and any("Output" in m for m in mapped):
                cap = "Output"
        yield page_id, prs, bound, detected, mapped, cap


def brute_clean(rows):
    out = {}
    for page_id, prs, _, _, mapped, cap in brute_pages(rows):
        for r, m in zip(prs, mapped):
            def get(k):
                return m[k][1] if k in m and k != cap else None
            raw = m[cap][1] if cap and cap in m else None
            row = {k: get(k) for k in FIELDS}
            if cap:
                for k in ("Name", "Operator", "Method"):
                    row[k] = row[k].strip() if row[k] is not None else None
                row["Source"] = row["Source"].strip().lower() if row["Source"] is not None else None
            row["Output_Raw"] = raw
            row["Output_MW"] = plain_reading(raw)
            row["extra"] = {k: v for k, (_, v) in m.items() if k not in FIELDS and k != cap}
            out[(page_id, r["row_idx"])] = row
    return out


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_clean_plants_matches_plain_rules(spark, data_dir, scale):
    rows = read_table(spark, f"{data_dir}/{scale}", "table_rows")
    want = brute_clean([r.asDict() for r in rows.collect()])
    got = {(r.page_id, r.row_idx): r.asDict() for r in detection.clean_plants(rows).collect()}
    assert set(got) == set(want)
    for key, w in want.items():
        g = got[key]
        for k in FIELDS + ["Output_Raw"]:
            assert g[k] == w[k], (key, k, g[k], w[k])
        assert dict(g["extra"] or {}) == w["extra"], key
        assert (g["Output_MW"] is None and w["Output_MW"] is None) or math.isclose(g["Output_MW"], w["Output_MW"])


def _rows(spark, pages):
    data = []
    for page_id, (headers, rows) in pages.items():
        for i, cells in enumerate(rows):
            data.append((page_id, i, headers, cells, None, None))
    return spark.createDataFrame(data, "page_id long, row_idx int, headers array<string>, cells array<string>, "
                                       "plant_url string, wikidata_url string")


def test_sample_thresholds(spark):
    def page(hits, total, unit):
        return [["n", "o", "x", f"{i} {unit}" if i < hits else "none", "s", "m"] for i in range(total)]
    pages = {1: ([], page(5, 10, "W")), 2: ([], page(4, 10, "W")),
             3: ([], page(6, 20, "MW")), 4: ([], page(5, 20, "MW"))}
    rows = _rows(spark, pages)
    detected = {r.page_id: r.Detected for r in
                detection.detect_capacity_column(detection.bind_records(rows)).collect()}
    assert detected[1] == "col_3" and detected[2] != "col_3"
    got = {k: v["Output_Raw"] for k, v in brute_clean([r.asDict() for r in rows.collect()]).items()}
    spark_rows = {(r.page_id, r.row_idx): r.Output_Raw for r in detection.clean_plants(rows).collect()}
    assert spark_rows == got
    assert spark_rows[(3, 0)] == "0 MW"


def test_named_and_positional_rows_in_one_page(spark):
    headers = ["Name", "Operator", "Output", "Source", "Method"]
    pages = {7: (headers, [["a", "op", "5 MW", "Hydro ", "m"], ["b", "", "op2", "7 MW", "solar", "m2"]])}
    got = {r.row_idx: r for r in detection.clean_plants(_rows(spark, pages)).collect()}
    assert got[0].Output_Raw == "5 MW" and got[0].Source == "hydro"
    assert got[1].Name == "b"


def test_no_capacity_column_leaves_text(spark):
    pages = {9: (["Name", "Fuel"], [[" a ", " Hydro "]])}
    row = detection.clean_plants(_rows(spark, pages)).collect()[0]
    assert row.Output_MW is None and row.Output_Raw is None
    assert row.Name == " a " and row.extra["Fuel"] == " Hydro "
