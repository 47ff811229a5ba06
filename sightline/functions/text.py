"""Strict typing of exported text.

Exports write numbers and times as display text.  These expressions type the
text without guessing: a value either has exactly the accepted form or it is
flagged, never silently rounded or re-read in another format.  All of them
are native column expressions, so they run inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign and digits, surrounding spaces allowed. \z is the very end: $ would let a line feed follow.
INTEGER_TEXT = r"^ *[+-]?[0-9]+ *\z"

# Display form 'Mon D, YYYY @ H:M:S.F': month abbreviation, one- or two-digit
# day, four-digit year, clock time and one to nine fraction digits.
DISPLAY_TIMESTAMP = (
    r"^([A-Za-z]{3}) ([0-9]{1,2}), ([0-9]{4}) @ "
    r"([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})\.([0-9]{1,9})\z"
)

MONTHS = "janfebmaraprmayjunjulaugsepoctnovdec"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def missing_text(c: Column | str) -> Column:
    """True when the text stands for a missing value: null or empty."""
    c = _col(c)
    return c.isNull() | (c == F.lit(""))


def parse_integer(c: Column | str, type_name: str = "int") -> Column:
    """The integer the text spells, or null when it is not an integer of that type."""
    c = _col(c)
    return F.when(c.rlike(INTEGER_TEXT), F.trim(c).try_cast(type_name))


def integer_text_malformed(c: Column | str, type_name: str = "int") -> Column:
    """True for present text that is not an integer in range; empty text is missing, not bad."""
    return ~missing_text(c) & parse_integer(c, type_name).isNull()


def parse_display_timestamp(c: Column | str) -> Column:
    """Parse 'Mon D, YYYY @ H:M:S.F' to timestamp_ntz, cutting the fraction to microseconds.

    The month matches in any case.  Anything else, including ISO text, a
    time without a fraction or an impossible date, gives null.  One pattern
    pass puts the parts in ISO order, where only the month's name is left to
    replace, so no time zone plays a role.
    """
    c = _col(c)

    def with_month_number(iso: Column) -> Column:
        at = F.instr(F.lit(MONTHS), F.lower(F.substring(iso, 6, 3)))
        month = F.when(at % 3 == 1, ((at + 2) / 3).cast("int").cast("string"))
        return F.concat(F.substring(iso, 1, 5), month, F.substring(iso, F.lit(9), F.char_length(iso)))

    # The lambda names the text in ISO order, so that the pattern runs once and not for each of its parts.
    iso = F.array(F.regexp_replace(c, DISPLAY_TIMESTAMP, "$3-$1-$2 $4:$5:$6.$7"))
    return F.when(c.rlike(DISPLAY_TIMESTAMP), F.get(F.transform(iso, with_month_number), F.lit(0)).try_cast("timestamp_ntz"))


def timestamp_text_malformed(c: Column | str) -> Column:
    """True for present text that does not have the display form."""
    return ~missing_text(c) & parse_display_timestamp(c).isNull()
