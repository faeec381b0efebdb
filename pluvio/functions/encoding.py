"""Scalar encodings of the rain pipeline as native Column expressions.

Nothing here leaves the JVM: each function builds a Catalyst expression, so
the encodings stay inside whole-stage code generation.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from pluvio import weather

ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes null; medians, coalesce and comparisons then treat it as missing."""
    return F.nanvl(_col(c), F.lit(None).cast("double"))


def iso_date(c: Column | str) -> Column:
    """Parse ISO ``YYYY-MM-DD`` text to a date; anything else (or an impossible day) gives null."""
    c = _col(c)
    return F.when(c.rlike(ISO_DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))


def parse_iso_date_strict(c: Column | str) -> Column:
    """Parse ISO date text; null stays null, any other text stops the job naming the value."""
    c = _col(c)
    parsed = iso_date(c)
    return F.when(c.isNull(), F.lit(None).cast("date")).when(parsed.isNotNull(), parsed).otherwise(
        F.raise_error(F.concat(F.lit("Date is not an ISO YYYY-MM-DD date: "), c)).cast("date")
    )


def iso_month(c: Column | str) -> Column:
    """Calendar month (1-12) of ISO date text, null when the text is not an ISO date."""
    return F.month(iso_date(c))


def compass_degrees(c: Column | str, compass: Mapping[str, float] | None = None) -> Column:
    """Degrees of a compass point, exact text match; any other text or null gives null."""
    compass = weather.COMPASS if compass is None else compass
    lookup = F.create_map(*[x for p, d in compass.items() for x in (F.lit(p), F.lit(float(d)))])
    return F.try_element_at(lookup, _col(c))


def cyclic_sin(value: Column | str, period: float) -> Column:
    """sin(value * 2π / period): a cyclic value's first coordinate."""
    return F.sin(_col(value).cast("double") * F.lit(2.0 * math.pi / period))


def cyclic_cos(value: Column | str, period: float) -> Column:
    """cos(value * 2π / period): a cyclic value's second coordinate."""
    return F.cos(_col(value).cast("double") * F.lit(2.0 * math.pi / period))


def degrees_sin(deg: Column) -> Column:
    """sin of an angle in degrees, as deg · π/180."""
    return F.sin(deg * F.lit(math.pi / 180.0))


def degrees_cos(deg: Column) -> Column:
    """cos of an angle in degrees, as deg · π/180."""
    return F.cos(deg * F.lit(math.pi / 180.0))


def yes_no(c: Column | str) -> Column:
    """1 for exactly ``Yes``, 0 for exactly ``No``, null for anything else."""
    c = _col(c)
    return F.when(c == "Yes", F.lit(1)).when(c == "No", F.lit(0)).otherwise(F.lit(None).cast("int"))


def round_half_even(c: Column | str, digits: int) -> Column:
    """Round by scaling, rounding to the nearest even integer, and unscaling.

    This is binary-float rounding: 1.015 rounds to 1.01 because 1.015 * 100 is
    just below 101.5. Decimal rounding (``bround``) would give 1.02. Adding 0.0
    turns -0.0 into 0.0.
    """
    scale = float(10**digits)
    return F.rint(_col(c) * F.lit(scale)) / F.lit(scale) + F.lit(0.0)
