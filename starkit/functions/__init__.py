"""Column-level rules: each function takes and returns a ``Column``."""

from starkit.functions.numeric import parse_money, parse_whole_number
from starkit.functions.rules import (
    billing_type,
    channel_group,
    is_one_time,
    periods_per_year,
)
from starkit.functions.temporal import (
    parse_expiry,
    parse_timestamp,
    seconds_between,
    whole_days_between,
)
from starkit.functions.text import NA_TOKENS, null_tokens, snake_case, trimmed

__all__ = [
    "NA_TOKENS",
    "billing_type",
    "channel_group",
    "is_one_time",
    "null_tokens",
    "parse_expiry",
    "parse_money",
    "parse_timestamp",
    "parse_whole_number",
    "periods_per_year",
    "seconds_between",
    "snake_case",
    "trimmed",
    "whole_days_between",
]
