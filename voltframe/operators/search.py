"""Regular-expression search over plant records.

The term is lower-cased and matched, unanchored, against the lower-cased
text of each searched column ('^gas' finds 'gas' and 'gas; oil' but not
'biogas').  Nulls never match.  Matching runs before de-duplication, so only
matching rows are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltframe.functions.matching import any_matches_term, matches_term

SEARCHABLE = ["Name", "Operator", "Output", "Source", "Method", "plant_url", "wikidata_url"]
RESULT_COLUMNS = ["record_id", "Name", "Output", "Source", "Operator"]


def key_columns(df: DataFrame, wanted: list[str]) -> DataFrame:
    """The wanted columns that exist in ``df``, in the order given."""
    present = set(df.columns)
    return df.select(*[c for c in wanted if c in present])


def search_predicate(term: str, column: str | None = None):
    """Match on ``column`` when it is a searchable column, else on all of them."""
    if column in SEARCHABLE:
        return matches_term(column, term)
    return any_matches_term(SEARCHABLE, term)


def search_records(records: DataFrame, term: str, column: str | None = None) -> DataFrame:
    """One row per matching record_id with Name, Output, Source and Operator."""
    return (records.where(search_predicate(term, column)).select(*RESULT_COLUMNS)
            .dropDuplicates(["record_id"]))


def search_match_count(records: DataFrame, term: str, column: str | None = None) -> DataFrame:
    """Rows and matching rows per area, each record counted once."""
    per_record = (records.groupBy("area", "record_id")
                  .agg(F.max(search_predicate(term, column)).alias("_hit")))
    return per_record.groupBy("area").agg(F.count(F.lit(1)).alias("Total"),
                                          F.count_if("_hit").alias("Matches"))


def search_terms_batch(records: DataFrame, terms: list[tuple[str, str | None]]) -> DataFrame:
    """Matches per (term, column) pair and area for many saved searches in
    one scan: each row gets the list of pairs it matches, and only matched
    (pair, record) keys are shuffled and counted."""
    hits = F.filter(F.array(*[F.when(search_predicate(t, c), F.lit(i)) for i, (t, c) in enumerate(terms)]),
                    lambda x: x.isNotNull())
    pairs = (records.select("area", "record_id", hits.alias("_hits"))
             .where(F.size("_hits") > 0)
             .select("area", "record_id", F.explode("_hits").alias("_pair"))
             .distinct()
             .groupBy("_pair", "area").agg(F.count(F.lit(1)).alias("Matches")))
    spark = records.sparkSession
    names = spark.createDataFrame([(i, t, c) for i, (t, c) in enumerate(terms)],
                                  "_pair int, term string, column string")
    return pairs.join(F.broadcast(names), "_pair").select("term", "column", "area", "Matches")


# --- DuckDB statements, for tests --------------------------------------------

def match_sql(term: str, column: str | None) -> str:
    cols = [column] if column in SEARCHABLE else SEARCHABLE
    t = term.lower().replace("'", "''")
    return "(" + " OR ".join(f"coalesce(regexp_matches(lower({c}), '{t}'), false)" for c in cols) + ")"


SEARCH_COLUMN_SQL = f"""SELECT DISTINCT record_id, Name, Output, Source, Operator FROM plant_records
WHERE {match_sql('hydro', 'Source')}"""

SEARCH_ALL_COLUMNS_SQL = f"""SELECT DISTINCT record_id, Name, Output, Source, Operator FROM plant_records
WHERE {match_sql('nuclear', None)}"""

SEARCH_MATCH_COUNT_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM plant_records)
SELECT area, count(*) AS Total, count(*) FILTER (WHERE {match_sql('hydro', None)}) AS Matches
FROM r GROUP BY area"""

BATCH_TERMS = [("nuclear", None), ("hydro", "Source"), ("^gas", "Source"), ("1000", "Output"), ("kw", "Output")]

SEARCH_TERMS_BATCH_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS term, {"'" + c + "'" if c else 'CAST(NULL AS VARCHAR)'} AS "column", area, count(*) AS Matches
FROM (SELECT DISTINCT * FROM plant_records) WHERE {match_sql(t, c)} GROUP BY area"""
    for t, c in BATCH_TERMS)
