"""Column expressions. Each returns a native Catalyst expression, so all of them
stay inside whole-stage code generation; none is a Python UDF."""

from martstar.functions.calendar import (
    calendar_columns,
    day_of,
    elapsed_days,
    elapsed_hours,
    elapsed_micros,
    month_start,
)
from martstar.functions.flags import is_canceled, is_delivered, on_time, on_time_strict
from martstar.functions.numeric import (
    MONEY_TYPE,
    as_money,
    money_mean,
    money_sum,
    money_sum0,
    percent,
    percent_or_zero,
    ratio,
    round_half_even,
)
from martstar.functions.parse import (
    parse_double,
    parse_integral,
    parse_number,
    parse_timestamp,
    timestamp_parses,
)
from martstar.functions.text import (
    NA_TOKENS,
    normalize_lower,
    normalize_upper,
    null_if_na,
    present,
    strip_whitespace,
)

__all__ = [
    "MONEY_TYPE",
    "NA_TOKENS",
    "as_money",
    "calendar_columns",
    "day_of",
    "elapsed_days",
    "elapsed_hours",
    "elapsed_micros",
    "is_canceled",
    "is_delivered",
    "money_mean",
    "money_sum",
    "money_sum0",
    "month_start",
    "normalize_lower",
    "normalize_upper",
    "null_if_na",
    "on_time",
    "on_time_strict",
    "parse_double",
    "parse_integral",
    "parse_number",
    "parse_timestamp",
    "percent",
    "percent_or_zero",
    "present",
    "ratio",
    "round_half_even",
    "strip_whitespace",
    "timestamp_parses",
]
