"""Merit order: fuel tags, hydro classes, blocks, marginal costs and the
supply curve.

A plant's block is its hydro class when its first fuel item is 'hydro',
else that fuel item.  Blocks are summed with a partial hash aggregate (a
hot fuel is combined map-side); the running capacity is a window over the
aggregated blocks only, partitioned by the optional ``by`` key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltframe.functions.capacity import megawatts_sql, plain_number, plain_number_sql
from voltframe.functions.classify import (
    EXCLUDED_BLOCKS, block_label, block_label_sql, hydro_type, hydro_type_sql, marginal_cost,
    marginal_cost_sql, merit_block, merit_block_sql, primary_tag, primary_tag_sql,
)
from voltframe.functions.text import null_tokens_sql, null_tokens_to_null


def with_tags(df: DataFrame) -> DataFrame:
    """CleanSource and Method_clean: null tokens made null, then the first
    ';' item, stripped and lower-cased."""
    return df.withColumns({
        "CleanSource": primary_tag(null_tokens_to_null("Source")),
        "Method_clean": primary_tag(null_tokens_to_null("Method")),
    })


def with_blocks(df: DataFrame) -> DataFrame:
    """Hydro_Type, Block and MarginalCost from the tags (adds the tags first)."""
    tagged = df.transform(with_tags)
    hydro = hydro_type("CleanSource", "Method_clean")
    return tagged.withColumn("Hydro_Type", hydro).withColumns({
        "Block": merit_block("CleanSource", "Hydro_Type"),
        "MarginalCost": marginal_cost("CleanSource", "Hydro_Type"),
    })


def priced_plants(plant_list: DataFrame, mw_column: str = "Output_MW") -> DataFrame:
    """Plant list rows with blocks, costs and ``MW`` read strictly from text."""
    return plant_list.transform(with_blocks).withColumn("MW", plain_number(mw_column))


def aggregate_blocks(priced: DataFrame, by: Sequence[str] = (), order_col: str = "plant_id") -> DataFrame:
    """Per block (null and '' are blocks too): summed MW (0 when none parsed),
    plant count, and the cost of the block's first row by ``order_col``."""
    return priced.groupBy(*by, "Block").agg(
        F.coalesce(F.sum("MW"), F.lit(0.0)).alias("Output_MW"),
        F.count(F.lit(1)).alias("Plants"),
        F.min_by("MarginalCost", order_col).alias("MarginalCost"))


def exclude_blocks(blocks: DataFrame) -> DataFrame:
    """Blocks that belong on the supply curve: not null, 'nan' or 'battery'."""
    return blocks.where(F.col("Block").isNotNull() & ~F.col("Block").isin(EXCLUDED_BLOCKS))


def merit_curve(blocks: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Supply curve from ``aggregate_blocks``: drop null, 'nan' and 'battery'
    blocks, name the rest, order by cost then name, and add Rank and the
    inclusive running capacity."""
    by = list(by)
    kept = (exclude_blocks(blocks)
            .select(*by, block_label("Block").alias("Source"), "Output_MW", "MarginalCost"))
    w = (Window.partitionBy(*by) if by else Window.partitionBy()).orderBy("MarginalCost", "Source")
    return kept.withColumns({
        "CumCapacity": F.sum("Output_MW").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
        "Rank": F.row_number().over(w).cast("int"),
    })


def merit_order(priced: DataFrame, by: Sequence[str] = (), order_col: str = "plant_id") -> DataFrame:
    """Plants with blocks, costs and MW -> the merit-order supply curve."""
    return merit_curve(aggregate_blocks(priced, by, order_col), by)


def supply_curve_steps(curve: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Each block's own range (Block_From_MW to CumCapacity) and the range a
    post-step chart draws at its cost (CumCapacity to Step_To_MW)."""
    w = (Window.partitionBy(*by) if by else Window.partitionBy()).orderBy("Rank")
    return curve.select(*by, "Source", "MarginalCost",
                        F.coalesce(F.lag("CumCapacity").over(w), F.lit(0.0)).alias("Block_From_MW"),
                        "CumCapacity", F.lead("CumCapacity").over(w).alias("Step_To_MW"), "Rank")


def excluded_capacity(blocks: DataFrame) -> DataFrame:
    """Blocks the curve leaves out (null, 'nan', 'battery') with their share
    of all block capacity (null when the total is 0)."""
    total = F.sum("Output_MW").over(Window.partitionBy())
    return (blocks.withColumn("_total", total)
            .where(F.col("Block").isNull() | F.col("Block").isin(EXCLUDED_BLOCKS))
            .select("Block", "Output_MW", "Plants",
                    F.when(F.col("_total") != 0, F.col("Output_MW") / F.col("_total")).alias("Share_MW")))


def label_blocks(priced: DataFrame) -> DataFrame:
    """Distinct blocks with display label and plant count."""
    return priced.groupBy("Block").agg(F.count(F.lit(1)).alias("Plants")).select(
        "Block", block_label("Block").alias("Label"), "Plants")


# --- DuckDB statements, for tests --------------------------------------------

_SRC = primary_tag_sql(null_tokens_sql("Source"))
_MET = primary_tag_sql(null_tokens_sql("Method"))

PRICED_CTE = f"""
t AS (SELECT *, {_SRC} AS CleanSource, {_MET} AS Method_clean FROM plant_list),
h AS (SELECT *, {hydro_type_sql('CleanSource', 'Method_clean')} AS Hydro_Type FROM t),
p AS (SELECT *, {merit_block_sql('CleanSource', 'Hydro_Type')} AS Block,
             {marginal_cost_sql('CleanSource', 'Hydro_Type')} AS MarginalCost,
             {plain_number_sql('Output_MW')} AS MW FROM h)"""

PRIMARY_TAGS_SQL = f"WITH {PRICED_CTE} SELECT plant_id, CleanSource, Method_clean FROM p"
CLASSIFY_HYDRO_SQL = f"WITH {PRICED_CTE} SELECT plant_id, Hydro_Type FROM p"
ASSIGN_BLOCKS_SQL = f"WITH {PRICED_CTE} SELECT plant_id, Block FROM p"
ASSIGN_MARGINAL_COST_SQL = f"WITH {PRICED_CTE} SELECT plant_id, MarginalCost FROM p"
COERCE_CAPACITY_SQL = f"WITH {PRICED_CTE} SELECT plant_id, MW AS Output_MW FROM p"
LABEL_BLOCKS_SQL = f"""WITH {PRICED_CTE}
SELECT Block, {block_label_sql('Block')} AS Label, count(*) AS Plants FROM p GROUP BY Block"""

_BLOCKS_CTE = f"""{PRICED_CTE},
b AS (SELECT Block, coalesce(sum(MW), 0) AS Output_MW, count(*) AS Plants,
             arg_min(MarginalCost, plant_id) AS MarginalCost FROM p GROUP BY Block)"""

AGGREGATE_BLOCKS_SQL = f"WITH {_BLOCKS_CTE} SELECT * FROM b"

EXCLUDED_CAPACITY_SQL = f"""WITH {_BLOCKS_CTE}
SELECT Block, Output_MW, Plants,
       CASE WHEN (SELECT sum(Output_MW) FROM b) <> 0 THEN Output_MW / (SELECT sum(Output_MW) FROM b) END AS Share_MW
FROM b WHERE Block IS NULL OR Block IN ('nan', 'battery')"""

_CURVE_CTE = f"""{_BLOCKS_CTE},
k AS (SELECT {block_label_sql('Block')} AS Source, Output_MW, MarginalCost FROM b
      WHERE Block IS NOT NULL AND Block NOT IN ('nan', 'battery')),
m AS (SELECT *, sum(Output_MW) OVER (ORDER BY MarginalCost, Source ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS CumCapacity,
             CAST(row_number() OVER (ORDER BY MarginalCost, Source) AS INT) AS Rank FROM k)"""

MERIT_ORDER_SQL = f"WITH {_CURVE_CTE} SELECT Source, Output_MW, MarginalCost, CumCapacity, Rank FROM m"

SUPPLY_CURVE_STEPS_SQL = f"""WITH {_CURVE_CTE}
SELECT Source, MarginalCost, coalesce(lag(CumCapacity) OVER (ORDER BY Rank), 0) AS Block_From_MW,
       CumCapacity, lead(CumCapacity) OVER (ORDER BY Rank) AS Step_To_MW, Rank FROM m"""

MERIT_ORDER_BY_AREA_SQL = f"""WITH {PRICED_CTE},
b AS (SELECT area, Block, coalesce(sum(MW), 0) AS Output_MW,
             arg_min(MarginalCost, plant_id) AS MarginalCost FROM p GROUP BY area, Block),
k AS (SELECT area, {block_label_sql('Block')} AS Source, Output_MW, MarginalCost FROM b
      WHERE Block IS NOT NULL AND Block NOT IN ('nan', 'battery'))
SELECT area, Source, Output_MW, MarginalCost,
       sum(Output_MW) OVER (PARTITION BY area ORDER BY MarginalCost, Source ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS CumCapacity,
       CAST(row_number() OVER (PARTITION BY area ORDER BY MarginalCost, Source) AS INT) AS Rank
FROM k"""

PLANT_LOOKUP_BY_NAME_SQL = f"""WITH {PRICED_CTE}
SELECT plant_id, area, Name, Source, MW AS Output_MW, Block FROM p
WHERE coalesce(regexp_matches(lower(Name), 'wasserkraftwerk'), false)"""

MERIT_ORDER_FROM_RECORDS_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM plant_records),
l AS (SELECT * FROM r WHERE snapshot_at = (SELECT max(snapshot_at) FROM r r2 WHERE r2.area = r.area)),
t AS (SELECT *, {primary_tag_sql(null_tokens_sql('Source'))} AS CleanSource,
             {primary_tag_sql(null_tokens_sql('Method'))} AS Method_clean,
             {megawatts_sql('Output')} AS MW FROM l),
h AS (SELECT *, {hydro_type_sql('CleanSource', 'Method_clean')} AS Hydro_Type FROM t),
p AS (SELECT *, {merit_block_sql('CleanSource', 'Hydro_Type')} AS Block,
             {marginal_cost_sql('CleanSource', 'Hydro_Type')} AS MarginalCost FROM h),
b AS (SELECT area, snapshot_at, Block, coalesce(sum(MW), 0) AS Output_MW,
             arg_min(MarginalCost, record_id) AS MarginalCost FROM p GROUP BY area, snapshot_at, Block),
k AS (SELECT area, snapshot_at, {block_label_sql('Block')} AS Source, Output_MW, MarginalCost FROM b
      WHERE Block IS NOT NULL AND Block NOT IN ('nan', 'battery'))
SELECT area, snapshot_at, Source, Output_MW, MarginalCost,
       sum(Output_MW) OVER (PARTITION BY area ORDER BY MarginalCost, Source ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS CumCapacity,
       CAST(row_number() OVER (PARTITION BY area ORDER BY MarginalCost, Source) AS INT) AS Rank
FROM k"""
