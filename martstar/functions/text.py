"""Text column expressions: missing-value tokens and white-space normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Export tokens that mean "missing" when a raw text column is loaded. Matching is
# exact: case-sensitive, no trimming. The empty string is one of them.
NA_TOKENS: tuple[str, ...] = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)

# Every character a Python-style strip() removes: ASCII controls \t-\r and
# \x1c-\x1f, the space, NEL, no-break space and the Unicode space separators.
# The \x{...} form is understood by both Java and RE2 regular expressions.
WHITESPACE_CLASS = (
    r"[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)

# The same characters as WHITESPACE_CLASS, listed for Spark's btrim.
WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)


_NA_LIST_SQL = ", ".join("'" + t + "'" for t in NA_TOKENS)


def null_if_na(col: Column) -> Column:
    """NULL when the text is one of NA_TOKENS (or already NULL); otherwise unchanged."""
    return F.when(~col.isin(*NA_TOKENS), col)


def null_if_na_sql(name: str) -> str:
    """:func:`null_if_na` of column ``name`` as one SQL expression, so a wide
    table is projected with a single call instead of one per token."""
    return f"CASE WHEN `{name}` IN ({_NA_LIST_SQL}) THEN NULL ELSE CAST(`{name}` AS STRING) END AS `{name}`"


def present(col: Column) -> Column:
    """True when a text value is neither NULL nor empty. ``' '`` counts as present."""
    return col.isNotNull() & (col != F.lit(""))


def strip_whitespace(col: Column | str) -> Column:
    """Remove leading and trailing white space of any kind; inner spaces stay."""
    c = F.col(col) if isinstance(col, str) else col
    return F.btrim(c, F.lit(WHITESPACE_CHARS))


def normalize_lower(col: Column | str) -> Column:
    """Strip, then lower-case (city names). Accents are kept; NULL stays NULL."""
    return F.lower(strip_whitespace(col))


def normalize_upper(col: Column | str) -> Column:
    """Strip, then upper-case (state codes)."""
    return F.upper(strip_whitespace(col))
