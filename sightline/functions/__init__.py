"""Native column expressions used by the operators."""

from sightline.functions.address import (
    PRIVATE_DIGITS,
    address_digit,
    canonical_address,
    is_private,
)
from sightline.functions.text import (
    integer_text_malformed,
    missing_text,
    parse_display_timestamp,
    parse_integer,
    timestamp_text_malformed,
)
from sightline.functions.timecols import (
    day_start,
    hour_start,
    ntz_literal,
    period_start,
    seconds_between,
)

__all__ = [
    "PRIVATE_DIGITS",
    "address_digit",
    "canonical_address",
    "day_start",
    "hour_start",
    "integer_text_malformed",
    "is_private",
    "missing_text",
    "ntz_literal",
    "parse_display_timestamp",
    "parse_integer",
    "period_start",
    "seconds_between",
    "timestamp_text_malformed",
]
