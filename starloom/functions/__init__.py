"""Column expressions: parsing of staging text, flags and measure arithmetic."""

from starloom.functions.measures import (
    growth,
    line_profit,
    month_start,
    percent,
    safe_ratio,
)
from starloom.functions.parsing import (
    NUMBER_PATTERN,
    TRUTHY_TOKENS,
    date_from_key,
    is_number_text,
    lenient_bigint,
    lenient_double,
    lenient_int,
    lenient_integer,
    lenient_iso_date,
    space_trim,
    strict_int,
    strict_integer,
    strict_iso_date,
    truthy_flag,
)

__all__ = [
    "NUMBER_PATTERN", "TRUTHY_TOKENS", "date_from_key", "growth", "is_number_text",
    "lenient_bigint", "lenient_double", "lenient_int", "lenient_integer", "lenient_iso_date",
    "line_profit", "month_start", "percent", "safe_ratio", "space_trim", "strict_int",
    "strict_integer", "strict_iso_date", "truthy_flag",
]
