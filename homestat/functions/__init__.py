"""Column expressions shared by every stage."""

from homestat.functions.parse import (
    is_residential,
    month_key,
    parse_date,
    parse_number,
    parse_timestamp,
    strip_ws,
)
from homestat.functions.arith import floor_days_between, safe_divide, web_mercator_x, web_mercator_y

__all__ = [
    "floor_days_between",
    "is_residential",
    "month_key",
    "parse_date",
    "parse_number",
    "parse_timestamp",
    "safe_divide",
    "strip_ws",
    "web_mercator_x",
    "web_mercator_y",
]
