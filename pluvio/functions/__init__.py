"""Column expressions: parsing, cleaning and encoding, all built-in Spark SQL."""

from pluvio.functions.encoding import (
    compass_degrees,
    cyclic_cos,
    cyclic_sin,
    iso_date,
    iso_month,
    nan_to_null,
    parse_iso_date_strict,
    round_half_even,
    yes_no,
)

__all__ = [
    "compass_degrees",
    "cyclic_cos",
    "cyclic_sin",
    "iso_date",
    "iso_month",
    "nan_to_null",
    "parse_iso_date_strict",
    "round_half_even",
    "yes_no",
]
