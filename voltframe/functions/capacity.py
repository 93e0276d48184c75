"""Capacity text to megawatts.

``megawatts`` reads the free-text capacities found on listing pages
("1,220 MW", "500 kWp", "3 GWh", "ca. 5 MW", ...).  It keeps the listing
format's own reading rules, including their known misreadings:

* only the first run of ASCII digits, dots and commas counts, so signs,
  exponents, ranges and apostrophe separators are cut short ("1'220 MW" is 1);
* all commas are dropped, so a decimal comma is lost ("1,5 MW" is 15);
* a single dot followed by exactly three characters is read as a thousands
  separator, so "1.220 MW" is 1220 but also "0.125 MW" is 125;
* the unit is looked up anywhere in the text: "kw" divides by 1000, then
  "gw" multiplies by 1000, then a "w" without "mw" divides by 1,000,000;
  energy units such as GWh are treated as power.

Placeholders ('', '.', '-', the dash) and words carry no digit run and
give null.  ``plain_number`` is the strict reading used for columns that
already hold a number in MW.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from voltframe.functions.text import strip_space

_RUN = r"[0-9.,]+"
_DECIMAL = r"^([0-9]+\.?[0-9]*|\.[0-9]+)$"
_THOUSANDS_DOT = r"^[0-9]*\.[0-9]{3}$"
_READ_AS_THOUSANDS = r"^[0-9]+(,[0-9]+|\.[0-9]{3})$"
_PLAIN_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _in_megawatts(value: Column, text: Column) -> Column:
    """``value`` in MW by the unit found in ``text``."""
    lower = F.lower(text)
    return (
        F.when(lower.contains("kw"), value / 1000.0)
        .when(lower.contains("gw"), value * 1000.0)
        .when(lower.contains("w") & ~lower.contains("mw"), value / 1000000.0)
        .otherwise(value)
    )


def megawatts(text: Column | str) -> Column:
    """Capacity in MW read from free text; null when no number can be read."""
    text = _col(text)
    run = F.regexp_replace(F.regexp_extract(text, _RUN, 0), ",", "")
    digits = F.when(run.rlike(_THOUSANDS_DOT), F.regexp_replace(run, r"\.", "")).otherwise(run)
    return _in_megawatts(F.when(digits.rlike(_DECIMAL), digits.try_cast("double")), text)


def low_megawatts(text: Column | str) -> Column:
    """The lower reading, in MW, of a capacity whose only separator ``megawatts`` drops although it could
    be the decimal point ("0.125 MW", "1,5 MW"); null for any other text."""
    text = _col(text)
    run = F.regexp_extract(text, _RUN, 0)
    return _in_megawatts(F.when(run.rlike(_READ_AS_THOUSANDS), F.replace(run, F.lit(","), F.lit(".")).try_cast("double")), text)


def plain_number(text: Column | str) -> Column:
    """Strict number reading: optional sign, digits with optional fraction or a
    bare fraction, optional exponent, surrounding white space allowed.  Anything
    else (units, thousands commas, decimal commas, 'NaN', infinities) is null."""
    t = strip_space(_col(text))
    value = F.when(t.rlike(_PLAIN_NUMBER), t.try_cast("double"))
    return F.when(F.abs(value) < F.lit(float("inf")), value)


def unit_class(text: Column | str, mw: Column | str) -> Column:
    """How a capacity text states its unit: 'unparsed' when no MW value was
    read, else the first of 'kw', 'gw', 'w' (without 'mw'), 'mw', 'none'."""
    lower = F.lower(_col(text))
    return (
        F.when(_col(mw).isNull(), F.lit("unparsed"))
        .when(lower.contains("kw"), F.lit("kw"))
        .when(lower.contains("gw"), F.lit("gw"))
        .when(lower.contains("w") & ~lower.contains("mw"), F.lit("w"))
        .when(lower.contains("mw"), F.lit("mw"))
        .otherwise(F.lit("none"))
    )


def megawatts_sql(c: str) -> str:
    """The same reading as ``megawatts`` in DuckDB SQL, for tests."""
    run = f"replace(regexp_extract({c}, '[0-9.,]+'), ',', '')"
    digits = (f"(CASE WHEN regexp_matches({run}, '^[0-9]*\\.[0-9]{{3}}$') "
              f"THEN replace({run}, '.', '') ELSE {run} END)")
    value = (f"(CASE WHEN regexp_matches({digits}, '^([0-9]+\\.?[0-9]*|\\.[0-9]+)$') "
             f"THEN CAST({digits} AS DOUBLE) END)")
    lo = f"lower({c})"
    return (f"(CASE WHEN contains({lo}, 'kw') THEN {value} / 1000.0 "
            f"WHEN contains({lo}, 'gw') THEN {value} * 1000.0 "
            f"WHEN contains({lo}, 'w') AND NOT contains({lo}, 'mw') THEN {value} / 1000000.0 "
            f"ELSE {value} END)")


def plain_number_sql(c: str) -> str:
    """The same reading as ``plain_number`` in DuckDB SQL, for tests."""
    from voltframe.functions.text import strip_space_sql
    t = strip_space_sql(c)
    v = (f"(CASE WHEN regexp_matches({t}, '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?$') "
         f"THEN CAST({t} AS DOUBLE) END)")
    return f"(CASE WHEN abs({v}) < 'infinity'::DOUBLE THEN {v} END)"


def low_megawatts_sql(c: str) -> str:
    """The same reading as ``low_megawatts`` in DuckDB SQL, for tests."""
    run, lo = f"regexp_extract({c}, '[0-9.,]+')", f"lower({c})"
    factor = (f"(CASE WHEN contains({lo}, 'kw') THEN 1e-3 WHEN contains({lo}, 'gw') THEN 1e3 "
              f"WHEN contains({lo}, 'w') AND NOT contains({lo}, 'mw') THEN 1e-6 ELSE 1 END)")
    return (f"(CASE WHEN regexp_matches({run}, '^[0-9]+,[0-9]+$') OR regexp_matches({run}, '^[0-9]+[.][0-9][0-9][0-9]$') "
            f"THEN CAST(replace({run}, ',', '.') AS DOUBLE) * {factor} END)")
