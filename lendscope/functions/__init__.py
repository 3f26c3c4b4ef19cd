"""Column-expression helpers shared by the operators."""

from lendscope.functions.numeric import r2, sigmoid, unit_hash, uniform_key_hash
from lendscope.functions.text import full_match, strip_outer_whitespace
from lendscope.functions.dates import parse_day_month_year, age_in_years

__all__ = [
    "r2",
    "sigmoid",
    "unit_hash",
    "uniform_key_hash",
    "full_match",
    "strip_outer_whitespace",
    "parse_day_month_year",
    "age_in_years",
]
