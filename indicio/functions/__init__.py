"""Column expressions shared by the operators (parsing, trimming, formatting)."""

from indicio.functions.parsing import (
    parse_dmy_date,
    parse_iso_date,
    six_decimals,
    strip_space,
    to_number,
)

__all__ = ["parse_dmy_date", "parse_iso_date", "six_decimals", "strip_space", "to_number"]
