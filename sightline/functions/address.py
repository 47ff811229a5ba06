"""Address-derived columns.

An IEEE 802 address whose second hex digit is 2, 6, a or e has the
"locally administered" bit set and the multicast bit clear: a private,
often randomised, device address.
"""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Second hex digits of locally administered unicast addresses, lower case.
PRIVATE_DIGITS = ["2", "6", "a", "e"]


def address_digit(transmitter: Column | str) -> Column:
    """Second character of the id exactly as stored; null if shorter or null."""
    c = F.col(transmitter) if isinstance(transmitter, str) else transmitter
    return F.nullif(F.substring(c, 2, 1), F.lit(""))


def is_private(digit: Column | str) -> Column:
    """True when the digit marks a private address (case-sensitive), false when null."""
    c = F.col(digit) if isinstance(digit, str) else digit
    return F.coalesce(c.isin(PRIVATE_DIGITS), F.lit(False))


def canonical_address(transmitter: Column | str) -> Column:
    """Spaces trimmed at both ends and lower-cased; used only to find variants."""
    c = F.col(transmitter) if isinstance(transmitter, str) else transmitter
    return F.lower(F.trim(c))


def plain_id(name: Column | str) -> Column:
    """An id without spaces at either end and with A-Z in lower case."""
    return F.translate(F.trim(name), string.ascii_uppercase, string.ascii_lowercase)
