"""Text cleaning expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.strip() sees it: ASCII controls \t \n \v \f \r,
# the separators \x1c-\x1f, NEL, and every Unicode space separator (no-break
# spaces included).  Written so that Java and RE2 read it the same way.
SPACE_CLASS = r"[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\p{Z}]"
_STRIP = rf"^{SPACE_CLASS}+|{SPACE_CLASS}+$"

# Text that CSV readers in the pandas tradition read as missing.
NULL_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space; inner spaces stay."""
    return F.regexp_replace(_col(c), _STRIP, "")


def null_tokens_to_null(c: Column | str) -> Column:
    """Null when the value equals (exactly, case-sensitively) a null token."""
    c = _col(c)
    return F.when(~c.isin(NULL_TOKENS), c)


def title_words(c: Column | str) -> Column:
    """Title case in the manner of Python's str.title(): in every run of
    letters the first is upper-cased and the rest lower-cased."""
    c = _col(c)
    return F.regexp_replace(
        F.array_join(
            F.transform(
                F.split(F.regexp_replace(c, r"(\p{L}+)", "\u0000$1\u0000"), "\u0000"),
                lambda piece: F.when(piece.rlike(r"^\p{L}+$"),
                                     F.concat(F.upper(F.substring(piece, 1, 1)),
                                              F.lower(F.substr(piece, F.lit(2)))))
                .otherwise(piece),
            ),
            "",
        ),
        "\u0000", "",
    )


def thousands(x: Column | str) -> Column:
    """A number of MW rounded to a whole number, halves to even, written with
    comma thousands separators ('1,234').  The value is first snapped to whole
    micro-megawatts so that summation noise cannot move an exact tie."""
    return F.format_number(F.rint(F.rint(_col(x) * 1e6) / 1e6), 0)


def strip_space_sql(c: str) -> str:
    """``strip_space`` in DuckDB SQL, for tests."""
    return f"regexp_replace({c}, '^[\\t\\n\\x{{0B}}\\f\\r\\x{{1C}}-\\x{{1F}}\\x{{85}}\\p{{Z}}]+|[\\t\\n\\x{{0B}}\\f\\r\\x{{1C}}-\\x{{1F}}\\x{{85}}\\p{{Z}}]+$', '', 'g')"


def null_tokens_sql(c: str) -> str:
    """``null_tokens_to_null`` in DuckDB SQL, for tests."""
    tokens = ", ".join("'" + t.replace("'", "''") + "'" for t in NULL_TOKENS)
    return f"(CASE WHEN {c} NOT IN ({tokens}) THEN {c} END)"
