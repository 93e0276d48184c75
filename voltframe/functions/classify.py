"""Fuel classification, merit-order blocks, marginal costs and block labels."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from voltframe.functions.text import strip_space

# Marginal cost in euro per MWh of the four hydro classes.
HYDRO_COSTS = {"run_of_river": 10, "reservoir": 35, "pumped_storage": 45, "unknown_hydro": 25}

# Marginal cost in euro per MWh of the other fuels, matched on the whole
# lower-cased first fuel item.
FUEL_COSTS = {"solar": 0, "wind": 0, "nuclear": 30, "waste": 25, "biomass": 50,
              "biogas": 70, "geothermal": 60, "gas": 90, "combustion": 150}

# Cost of any fuel not listed above (oil, coal, battery, '', missing, ...).
DEFAULT_COST = 50

# Display names of the hydro blocks on the supply curve; other blocks keep their text.
BLOCK_LABELS = {"run_of_river": "run-of-river hydro", "reservoir": "reservoir hydro",
                "pumped_storage": "pumped-storage hydro", "unknown_hydro": "hydro (unspecified)"}

# Blocks left out of the supply curve: missing fuel and storage.
EXCLUDED_BLOCKS = ["nan", "battery"]

# Hydro method tests, in order; the first contained text decides the class.
HYDRO_METHODS = [("run-of-the-river", "run_of_river"), ("water-storage", "reservoir"),
                 ("water-pumped-storage", "pumped_storage")]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _literal_map(mapping: dict) -> Column:
    return F.create_map(*chain.from_iterable((F.lit(k), F.lit(v)) for k, v in mapping.items()))


def primary_tag(c: Column | str) -> Column:
    """First ';' item of a tag list, stripped and lower-cased ('' stays '')."""
    return F.lower(strip_space(F.substring_index(_col(c), ";", 1)))


def hydro_type(clean_source: Column | str, method_clean: Column | str) -> Column:
    """Hydro class of a plant whose primary fuel is exactly 'hydro', else null."""
    m = _col(method_clean)
    expr = F.when(m.contains(HYDRO_METHODS[0][0]), F.lit(HYDRO_METHODS[0][1]))
    for needle, label in HYDRO_METHODS[1:]:
        expr = expr.when(m.contains(needle), F.lit(label))
    return F.when(_col(clean_source) == "hydro", F.coalesce(expr, F.lit("unknown_hydro")))


def merit_block(clean_source: Column | str, hydro: Column | str) -> Column:
    """Merit-order block: the hydro class for hydro plants, else the fuel."""
    return F.when(_col(clean_source) == "hydro", _col(hydro)).otherwise(_col(clean_source))


def marginal_cost(clean_source: Column | str, hydro: Column | str) -> Column:
    """Marginal cost in euro per MWh from the hydro class or the fuel."""
    s = _col(clean_source)
    by_hydro = F.try_element_at(_literal_map(HYDRO_COSTS), _col(hydro))
    by_fuel = F.try_element_at(_literal_map(FUEL_COSTS), s)
    return F.coalesce(F.when(s == "hydro", by_hydro).otherwise(by_fuel),
                      F.lit(DEFAULT_COST)).cast("long")


def block_label(block: Column | str) -> Column:
    """Display name of a block on the supply curve."""
    b = _col(block)
    return F.coalesce(F.try_element_at(_literal_map(BLOCK_LABELS), b), b)


# --- the same rules in DuckDB SQL, for tests -------------------------------

def primary_tag_sql(c: str) -> str:
    from voltframe.functions.text import strip_space_sql
    return f"lower({strip_space_sql(f'split_part({c}, {chr(39)};{chr(39)}, 1)')})"


def hydro_type_sql(src: str, method: str) -> str:
    whens = " ".join(f"WHEN contains({method}, '{n}') THEN '{l}'" for n, l in HYDRO_METHODS)
    return f"(CASE WHEN {src} = 'hydro' THEN (CASE {whens} ELSE 'unknown_hydro' END) END)"


def merit_block_sql(src: str, hydro: str) -> str:
    return f"(CASE WHEN {src} = 'hydro' THEN {hydro} ELSE {src} END)"


def marginal_cost_sql(src: str, hydro: str) -> str:
    h = " ".join(f"WHEN {hydro} = '{k}' THEN {v}" for k, v in HYDRO_COSTS.items())
    f = " ".join(f"WHEN {src} = '{k}' THEN {v}" for k, v in FUEL_COSTS.items())
    return (f"CAST((CASE WHEN {src} = 'hydro' THEN (CASE {h} END) "
            f"ELSE COALESCE((CASE {f} END), {DEFAULT_COST}) END) AS BIGINT)")


def block_label_sql(block: str) -> str:
    w = " ".join(f"WHEN {block} = '{k}' THEN '{v}'" for k, v in BLOCK_LABELS.items())
    return f"(CASE {w} ELSE {block} END)"
