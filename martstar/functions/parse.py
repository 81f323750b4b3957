"""Typed parsing of raw text columns.

Spark's own string casts are lenient (they accept ``1d``, ``0x1p3``, ``inf``,
``5.``, ``2020-2-3`` or a ``T`` separator), so every parser first checks the
text against the exact accepted layout and only then casts with ``try_cast``.
Anything outside the layout becomes NULL instead of failing the job.

Each parser takes a Column or a column name. Given a name it builds one SQL
expression, which keeps plan construction for wide tables to a few calls.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martstar.functions.numeric import round_half_even
from martstar.functions.text import WHITESPACE_CLASS

# A decimal number: [sign]digits[.digits] or [sign].digits, optional exponent,
# outer white space allowed. Group 1 is the number without the white space.
NUMBER_PATTERN = (
    rf"\A{WHITESPACE_CLASS}*"
    r"([+-]?(?:[0-9]+(?:\.[0-9]+)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)"
    rf"{WHITESPACE_CLASS}*\z"
)

# 'YYYY-MM-DD HH:MM:SS' with an optional fraction of a second, or 'YYYY-MM-DD'.
TIMESTAMP_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)?\z"

_PLAIN_INTEGER = r"\A[+-]?[0-9]+\z"

ColumnOrName = Column | str


def _ref(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _number_text_sql(name: str) -> str:
    return f"nullif(regexp_extract({_ref(name)}, r'{NUMBER_PATTERN}', 1), '')"


def number_text(col: ColumnOrName) -> Column:
    """The accepted number text without outer white space, or NULL."""
    if isinstance(col, str):
        return F.expr(_number_text_sql(col))
    core = F.regexp_extract(col, NUMBER_PATTERN, 1)
    return F.when(core != F.lit(""), core)


def parse_double(col: ColumnOrName) -> Column:
    """Text to double under the number rule; invalid text gives NULL."""
    if isinstance(col, str):
        return F.expr(f"try_cast({_number_text_sql(col)} AS DOUBLE)")
    return number_text(col).try_cast("double")


def parse_number(col: ColumnOrName, places: int = 2) -> Column:
    """Text to a double rounded half-to-even to ``places`` decimals."""
    if isinstance(col, str):
        scale = f"{float(10**places)}D"
        return F.expr(f"rint(try_cast({_number_text_sql(col)} AS DOUBLE) * {scale}) / {scale} + 0D")
    return round_half_even(parse_double(col), places)


def _integral(text: Column) -> Column:
    """The whole number that an accepted number text stands for, told from its digits: they may have a
    fraction or an exponent, as long as no digit but 0 is left behind the point."""
    parts = F.split(F.lower(text), "e", 2)
    decimals = F.length(F.regexp_extract(parts[0], r"\.([0-9]+)", 1))
    digits = F.ltrim(F.regexp_replace(parts[0], "[+.-]", ""), F.lit("0"))
    leading = F.rtrim(digits, F.lit("0"))
    exponent = F.when(F.size(parts) == 1, 0).otherwise(F.get(parts, F.lit(1)).try_cast("int")).cast("long")
    zeros = F.length(digits) - F.length(leading) + exponent - decimals
    sign = F.when(text.startswith("-"), "-").otherwise("")
    # Twenty digits are more than a bigint holds.
    shifted = F.concat(sign, leading, F.repeat(F.lit("0"), F.least(zeros, F.lit(20)).cast("int"))).try_cast("long")
    return (F.when(text.rlike(_PLAIN_INTEGER), text.try_cast("long"))
            .when(leading == "", F.lit(0).cast("long")).when(zeros >= 0, shifted))


def parse_integral(col: ColumnOrName) -> Column:
    """Text to bigint: any accepted number that is integral (``'01'``, ``'3.0'``,
    ``'1e3'``); fractional, out-of-range or invalid text gives NULL."""
    return _integral(number_text(col))


TEXT_PREFIX = "_num_"


def with_number_texts(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Add ``_num_<name>``, the accepted number text of each column, so that
    several parsers of one value share a single regular-expression match."""
    return df.select("*", *[F.expr(_number_text_sql(n)).alias(TEXT_PREFIX + n) for n in names])


def integral_of_text(name: str) -> Column:
    """:func:`parse_integral` of a column added by :func:`with_number_texts`."""
    return _integral(F.col(_ref(TEXT_PREFIX + name)))


def number_of_text(name: str, places: int = 2) -> Column:
    """:func:`parse_number` of a column added by :func:`with_number_texts`."""
    scale = f"{float(10**places)}D"
    return F.expr(f"rint(try_cast({_ref(TEXT_PREFIX + name)} AS DOUBLE) * {scale}) / {scale} + 0D")


def parse_timestamp(col: ColumnOrName) -> Column:
    """Text to a naive ``timestamp_ntz``. Only the two ISO layouts naming a real
    calendar date and time are accepted; padded text, other layouts, words and
    impossible dates such as ``2020-02-30`` give NULL."""
    if isinstance(col, str):
        ref = _ref(col)
        return F.expr(f"CASE WHEN {ref} RLIKE r'{TIMESTAMP_PATTERN}' THEN try_cast({ref} AS TIMESTAMP_NTZ) END")
    return F.when(col.rlike(TIMESTAMP_PATTERN), col.try_cast("timestamp_ntz"))


def timestamp_parses(col: ColumnOrName) -> Column:
    """True when the text is a valid timestamp under the accepted layouts."""
    return parse_timestamp(col).isNotNull()
