"""Column expressions that parse and format the text the sources deliver.

All are built-in Spark expressions, so they run inside whole-stage codegen and
never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters treated as white space when trimming text: ASCII white space
# (vertical tab included), every Unicode separator (no-break spaces included)
# and the remaining characters Python's str.strip() removes (NEL and the four
# C0 separators).
SPACE_CLASS = r"[\s\p{Z}\x{0B}\x{85}\x{1C}-\x{1F}]"

# Day/month/four-digit year with one- or two-digit day and month (3/1/2005).
DMY_PATTERN = r"^\d{1,2}/\d{1,2}/\d{4}$"
# ISO calendar date with a two-digit month and day (2005-01-03).
ISO_PATTERN = r"^\d{4}-\d{2}-\d{2}$"
# A decimal numeral: optional sign, digits with an optional fraction, optional exponent.
NUMERAL_PATTERN = r"[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?"
# The whole text: white space, one numeral (captured), white space.
_PADDED_NUMERAL = f"^{SPACE_CLASS}*({NUMERAL_PATTERN}){SPACE_CLASS}*$"

RAW_VALUE_TYPE = "decimal(28,10)"
STORED_VALUE_TYPE = "decimal(18,6)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: Column | str) -> Column:
    """Remove leading and trailing white space (tabs, newlines, no-break spaces); null stays null."""
    return F.regexp_replace(_col(c), f"^{SPACE_CLASS}+|{SPACE_CLASS}+$", "")


def parse_dmy_date(c: Column | str) -> Column:
    """Read day/month/year text as a date; anything else (or an impossible day) is null."""
    c = _col(c)
    return F.when(c.rlike(DMY_PATTERN), F.try_to_date(c, "d/M/yyyy"))


def parse_iso_date(c: Column | str) -> Column:
    """Read strict yyyy-MM-dd text as a date; anything else is null."""
    c = _col(c)
    return F.when(c.rlike(ISO_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))


def to_number(c: Column | str) -> Column:
    """Raw value text to decimal(28,10): drop commas, trim, accept plain numerals only.

    Text such as N/E, n.d., inf, NaN, or a numeral that overflows decimal(28,10)
    becomes null; casting rounds half away from zero at ten places. One
    anchored regex both trims and validates (no match gives '', which the
    cast turns into null), so each value is scanned once.
    """
    no_commas = F.replace(_col(c), F.lit(","), F.lit(""))
    return F.regexp_extract(no_commas, _PADDED_NUMERAL, 1).try_cast(RAW_VALUE_TYPE)


def quantize(c: Column | str, scale: int = 6, target: str = STORED_VALUE_TYPE) -> Column:
    """Round half away from zero to `scale` places and narrow to `target`; overflow gives null."""
    return F.round(_col(c), scale).try_cast(target)


def six_decimals(c: Column | str) -> Column:
    """Text of a value with exactly six decimals (30.000000, -0.500000), as the change log writes it."""
    return _col(c).try_cast(STORED_VALUE_TYPE).cast("string")
