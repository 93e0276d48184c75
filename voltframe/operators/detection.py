"""Column detection and binding for extracted table rows.

Input rows have the stored table-rows layout (page_id, row_idx, headers,
cells, plant_url, wikidata_url).  Binding and renaming happen inside each
row with array functions, so they need no shuffle.  The per-page decisions
(which column holds the capacity) come from small per-(page, column)
profiles: only the first 10 or 20 non-null values of a column are kept,
by a window group limit that runs before the shuffle, and the one-row-per-
page result is joined back to the rows on page_id.

Steps, as the listing format defines them:

1. ``bind``: cells are named by the headers when the counts match (a blank
   header at position i is ``col_i``), else ``col_0, col_1, ...``; each row
   also carries ``plant_url`` and ``wikidata_url``.  A repeated name keeps
   its first position and its last value.
2. ``detect_capacity_column``: the first column (by first appearance) whose
   name contains output/power/capacity, or whose first 10 values are at
   least half loose power matches.
3. ``map_positional_columns``: col_0..col_2 become Name, Operator,
   Operator_Name; if step 2 chose col_3, col_3..col_5 become Power_Output,
   Source, Method, else col_3 and col_4 become Source and Method.  A renamed
   value loses to a header-named value of the same name.
4. ``resolve_capacity_column``: Power_Output if present, else the first
   column (other than Output_MW, Source, Name, Operator) whose first 20
   values are at least 30% strict unit matches, else Output, else none.
5. ``clean_plants``: the chosen column becomes Output_Raw / Output_MW and is
   dropped; text is cleaned only when a capacity column was found.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltframe.functions.capacity import megawatts
from voltframe.functions.matching import loose_power_like, strict_power_like
from voltframe.functions.text import strip_space

ROW_KEY = ["page_id", "row_idx"]
NAME_HINTS = ["output", "power", "capacity"]
NOT_CAPACITY = ["Output_MW", "Source", "Name", "Operator"]
RENAME_TARGETS = ["Name", "Operator", "Operator_Name", "Power_Output", "Source", "Method"]
PLANT_FIELDS = ["Name", "Operator", "Operator_Name", "Source", "Method", "plant_url", "wikidata_url"]


def _blank(c: Column) -> Column:
    return c.isNull() | (strip_space(c) == "")


def bind(rows: DataFrame) -> DataFrame:
    """Add ``entries``: array<struct<col_name, col_pos, value>>."""
    n = F.size("cells")
    by_header = F.size("headers") == n
    names = F.when(by_header, F.transform("headers", lambda h, i: F.when(
        _blank(h), F.concat(F.lit("col_"), i.cast("string"))).otherwise(h))).otherwise(
        F.transform("cells", lambda c, i: F.concat(F.lit("col_"), i.cast("string"))))
    staged = rows.withColumns({
        "_names": F.concat(names, F.array(F.lit("plant_url"), F.lit("wikidata_url"))),
        "_values": F.concat("cells", F.array(F.col("plant_url"), F.col("wikidata_url"))),
    })
    m = F.size("_names")
    firsts = F.filter(F.sequence(F.lit(0), m - 1),
                      lambda i: F.array_position("_names", F.get("_names", i)) - 1 == i)
    entries = F.transform(firsts, lambda i: F.struct(
        F.get("_names", i).alias("col_name"), i.alias("col_pos"),
        F.get("_values", m - F.array_position(F.reverse("_names"), F.get("_names", i))).alias("value")))
    return staged.withColumn("entries", entries).drop("_names", "_values")


def explode_entries(rows: DataFrame, column: str = "entries") -> DataFrame:
    """Long form: page_id, row_idx, col_name, col_pos, value.

    Every row has entries (its two link entries at least), so the outer
    explode gives the same rows; it keeps the optimizer from inferring a
    non-empty filter that would re-evaluate the whole binding expression."""
    return rows.select(*ROW_KEY, F.explode_outer(column).alias("e")).select(
        *ROW_KEY, "e.col_name", F.col("e.col_pos").cast("int").alias("col_pos"), "e.value")


def bind_records(rows: DataFrame) -> DataFrame:
    return explode_entries(bind(rows))


def column_profile(records: DataFrame, sample: int, predicate, keys: tuple[str, ...] = ()) -> DataFrame:
    """Per (page_id, *keys, col_name): first appearance (row_idx, col_pos), and
    the number of values and of predicate matches among its first ``sample``
    non-null values by row_idx."""
    group = ["page_id", *keys, "col_name"]
    first = records.groupBy(*group).agg(F.min(F.struct("row_idx", "col_pos")).alias("first"))
    w = Window.partitionBy(*group).orderBy("row_idx")
    head = (records.where(F.col("value").isNotNull())
            .withColumn("_n", F.row_number().over(w)).where(F.col("_n") <= sample)
            .groupBy(*group)
            .agg(F.count(F.lit(1)).alias("n"), F.count_if(predicate(F.col("value"))).alias("hits")))
    return first.join(head, group, "left").fillna(0, ["n", "hits"])


def _first_by_appearance(flag: Column) -> Column:
    return F.min(F.when(flag, F.struct(F.col("first"), F.col("col_name"))))["col_name"]


def _detect_flag() -> Column:
    lower = F.lower("col_name")
    named = F.lit(False)
    for hint in NAME_HINTS:
        named = named | lower.contains(hint)
    return named | ((F.col("n") > 0) & (F.col("hits") * 2 >= F.col("n")))


def detect_capacity_column(records: DataFrame) -> DataFrame:
    """page_id, Detected: first column by name hint or by half loose matches in 10 values."""
    prof = column_profile(records, 10, loose_power_like)
    return prof.groupBy("page_id").agg(_first_by_appearance(_detect_flag()).alias("Detected"))


def _renamed(name: Column, fourth: Column) -> Column:
    return (F.when(name == "col_0", "Name").when(name == "col_1", "Operator")
            .when(name == "col_2", "Operator_Name")
            .when(name == "col_3", F.when(fourth, "Power_Output").otherwise("Source"))
            .when(name == "col_4", F.when(fourth, "Source").otherwise("Method"))
            .when((name == "col_5") & fourth, "Method")
            .otherwise(name))


def mapped_entries(entries: Column, fourth: Column) -> Column:
    """Entries renamed for a page layout (``fourth``: the capacity sits in
    col_3); a renamed entry whose new name a non-renamed entry of the row
    already has is dropped."""
    renamed = F.transform(entries, lambda e: F.struct(
        _renamed(e["col_name"], fourth).alias("col_name"), e["col_pos"].alias("col_pos"),
        e["value"].alias("value"), e["col_name"].alias("old_name")))
    kept_names = F.array_intersect(F.transform(entries, lambda e: e["col_name"]),
                                   F.transform(renamed, lambda e: e["col_name"]))
    return F.transform(
        F.filter(renamed, lambda e: (e["col_name"] == e["old_name"]) | ~F.array_contains(kept_names, e["col_name"])),
        lambda e: F.struct(e["col_name"].alias("col_name"), e["col_pos"].alias("col_pos"), e["value"].alias("value")))


def map_positional(bound: DataFrame, detected: DataFrame) -> DataFrame:
    """Rename the entries of each row by its page's detection (adds ``mapped``)."""
    rows = bound.join(detected, "page_id", "left")
    fourth = F.coalesce(F.col("Detected") == "col_3", F.lit(False))
    return rows.withColumn("_r", F.col("entries")).withColumn("mapped", mapped_entries(F.col("_r"), fourth)).drop("_r")


def _resolve(prof: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    candidate = (~F.col("col_name").isin(NOT_CAPACITY) & (F.col("n") > 0)
                 & (F.col("hits") * 10 >= F.col("n") * 3))
    per_page = prof.groupBy("page_id", *keys).agg(
        F.max(F.col("col_name") == "Power_Output").alias("_power"),
        _first_by_appearance(candidate).alias("_strict"),
        F.max(F.col("col_name") == "Output").alias("_output"))
    capacity = (F.when(F.col("_power"), F.lit("Power_Output")).when(F.col("_strict").isNotNull(), F.col("_strict"))
                .when(F.col("_output"), F.lit("Output")))
    return per_page.select("page_id", *keys, capacity.alias("Capacity"))


def resolve_capacity_column(records: DataFrame) -> DataFrame:
    """page_id, Capacity: Power_Output, else 30% strict matches in 20 values, else Output."""
    return _resolve(column_profile(records, 20, strict_power_like))


def page_decisions(bound: DataFrame) -> DataFrame:
    """page_id, Detected, Capacity in one pass over the bound rows.

    A page's renaming has only two possible layouts (capacity in col_3 or
    not), so each row's entries are exploded under their own names and under
    both renamings at once; the detection is read from the first and the
    capacity choice from the layout the detection selects.  This needs one
    scan for the profiles instead of one per decision.  The renaming runs on
    the flat cells with generated code: rows bound by header share the page's
    header names, so a renamed cell collides exactly when its row is bound by
    header and a header carries the new name."""
    targets = F.when(F.size("headers") == F.size("cells"),
                     F.array_intersect("headers", F.array(*[F.lit(t) for t in RENAME_TARGETS]))
                     ).otherwise(F.array().cast("array<string>"))
    flat = (bound.select(*ROW_KEY, targets.alias("_t"), F.explode_outer("entries").alias("e"))
            .select(*ROW_KEY, "_t", "e.col_name", "e.col_pos", "e.value"))

    def layout(label: str, fourth: bool) -> Column:
        new = _renamed(F.col("col_name"), F.lit(fourth))
        keep = (new == F.col("col_name")) | ~F.array_contains("_t", new)
        return F.struct(F.lit(label).alias("layout"), new.alias("name"), keep.alias("keep"))
    own = F.struct(F.lit("own").alias("layout"), F.col("col_name").alias("name"), F.lit(True).alias("keep"))
    records = (flat.select(*ROW_KEY, F.col("col_pos").cast("int").alias("col_pos"), "value",
                           F.explode_outer(F.array(own, layout("fourth", True), layout("plain", False))).alias("v"))
               .where(F.col("v.keep"))
               .select(*ROW_KEY, "v.layout", F.col("v.name").alias("col_name"), "col_pos", "value"))
    group = ["page_id", "layout", "col_name"]
    first = records.groupBy(*group).agg(F.min(F.struct("row_idx", "col_pos")).alias("first"))
    w = Window.partitionBy(*group).orderBy("row_idx")
    value = F.col("value")
    head = (records.where(value.isNotNull())
            .withColumn("_n", F.row_number().over(w)).where(F.col("_n") <= 20)
            .groupBy(*group).agg(
                F.count_if(F.col("_n") <= 10).alias("n10"),
                F.count_if((F.col("_n") <= 10) & loose_power_like(value)).alias("loose10"),
                F.count(F.lit(1)).alias("n20"), F.count_if(strict_power_like(value)).alias("strict20")))
    prof = first.join(head, group, "left").fillna(0, ["n10", "loose10", "n20", "strict20"])
    own = prof.where(F.col("layout") == "own").withColumnsRenamed({"n10": "n", "loose10": "hits"})
    detected = own.groupBy("page_id").agg(_first_by_appearance(_detect_flag()).alias("Detected"))
    renamed = prof.where(F.col("layout") != "own").withColumnsRenamed({"n20": "n", "strict20": "hits"})
    capacity = _resolve(renamed, ("layout",))
    choice = F.when(F.coalesce(F.col("Detected") == "col_3", F.lit(False)), "fourth").otherwise("plain")
    return (detected.withColumn("layout", choice)
            .join(capacity, ["page_id", "layout"], "left").select("page_id", "Detected", "Capacity"))


def clean_rows(rows: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The plant table from rows with ``mapped`` entries and their page's ``Capacity`` column: one row per
    table row with its capacity and text cleaned, and the columns ``keep``."""
    entries = F.map_from_entries(F.transform("mapped", lambda e: F.struct(e["col_name"], e["value"])))
    staged = rows.withColumn("_m", entries)
    cap = F.col("Capacity")
    found = cap.isNotNull()

    def field(name: str) -> Column:
        return F.when(~found | (cap != name), F.try_element_at("_m", F.lit(name)))

    raw = F.when(found, F.try_element_at("_m", cap))
    cleaned = {
        "Name": F.when(found, strip_space(field("Name"))).otherwise(field("Name")),
        "Operator": F.when(found, strip_space(field("Operator"))).otherwise(field("Operator")),
        "Operator_Name": field("Operator_Name"),
        "Source": F.when(found, F.lower(strip_space(field("Source")))).otherwise(field("Source")),
        "Method": F.when(found, strip_space(field("Method"))).otherwise(field("Method")),
    }
    drop = F.array(*[F.lit(n) for n in PLANT_FIELDS])
    extra = F.map_filter("_m", lambda k, v: ~F.array_contains(drop, k) & (~found | (k != cap)))
    return staged.select(
        *ROW_KEY, *[cleaned[n].alias(n) for n in cleaned], raw.alias("Output_Raw"),
        megawatts(raw).alias("Output_MW"), field("plant_url").alias("plant_url"),
        field("wikidata_url").alias("wikidata_url"), extra.alias("extra"), *keep)


def clean_plants(rows: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Table rows -> plant table (detect, rename, resolve, parse, clean), with the input columns ``keep`` as they are.
    One pass profiles the pages; a second binds, renames and cleans each row
    with its page's decisions (a small per-page table, joined on page_id)."""
    decisions = page_decisions(bind(rows))
    decided = bind(rows).join(decisions, "page_id", "left")
    fourth = F.coalesce(F.col("Detected") == "col_3", F.lit(False))
    mapped = decided.withColumn("mapped", mapped_entries(F.col("entries"), fourth))
    return clean_rows(mapped, keep)


COMPLETED_FIELDS = ["page_id", "row_idx", "Name", "Operator", "Source", "Method", "Output_Raw", "Output_MW"]


def complete_from_archive(current: DataFrame, archived: DataFrame) -> DataFrame:
    """One whole row per plant link from two plant tables: a current row if there is one, else the most
    recently archived (``archived_at``); ties go to the greatest page_id, then row_idx."""
    both = (current.withColumns({"archived_at": F.lit(None).cast("timestamp_ntz"), "Origin": F.lit("current")})
            .unionByName(archived.withColumn("Origin", F.lit("archive"))).where(F.col("plant_url").isNotNull()))
    newest = F.struct(F.col("Origin") == "current", "archived_at", "page_id", "row_idx")
    return (both.groupBy("plant_url")
            .agg(F.max_by(F.struct("Origin", *COMPLETED_FIELDS), newest).alias("row"), F.max("archived_at").alias("Last_Archived"))
            .select("plant_url", "row.*", "Last_Archived"))


def profile_unit_columns(rows: DataFrame) -> DataFrame:
    """Per (page_id, col_name): whether a non-null value among the page's five
    first rows is a loose power match."""
    bound = bind(rows)
    records = explode_entries(bound)
    w = Window.partitionBy("page_id").orderBy("row_idx")
    first5 = explode_entries(bound.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= 5))
    flags = first5.groupBy("page_id", "col_name").agg(
        F.max(F.col("value").isNotNull() & loose_power_like("value")).alias("_like"))
    return (records.select("page_id", "col_name").distinct()
            .join(flags, ["page_id", "col_name"], "left")
            .select("page_id", "col_name", F.coalesce("_like", F.lit(False)).alias("Unit_Like")))


def ragged_row_report(rows: DataFrame) -> DataFrame:
    """Per page: rows, header count, rows whose cell count matches it, the
    others, and the least and greatest cell counts."""
    n = F.size("cells")
    h = F.size("headers")
    return rows.groupBy("page_id").agg(
        F.count(F.lit(1)).alias("Rows"), F.max(h).cast("int").alias("Header_Count"),
        F.count_if(n == h).alias("Matching_Rows"), F.count_if(n != h).alias("Ragged_Rows"),
        F.min(n).cast("int").alias("Min_Cells"), F.max(n).cast("int").alias("Max_Cells"))


RAGGED_ROW_REPORT_SQL = """
SELECT page_id, count(*) AS Rows, CAST(max(len(headers)) AS INT) AS Header_Count,
       count(*) FILTER (WHERE len(cells) = len(headers)) AS Matching_Rows,
       count(*) FILTER (WHERE len(cells) <> len(headers)) AS Ragged_Rows,
       CAST(min(len(cells)) AS INT) AS Min_Cells, CAST(max(len(cells)) AS INT) AS Max_Cells
FROM table_rows GROUP BY page_id"""
