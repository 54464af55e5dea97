"""Number handling: FLOAT narrowing, shortest FLOAT text, rounding and tag casts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pulsegrid.functions.jsonwire import digit_string_to_int

# Surrounding white space of a tag: ASCII and Unicode spaces.
_EDGE_SPACE = r"^[\s\p{Z}\u0085\u001c-\u001f]+|[\s\p{Z}\u0085\u001c-\u001f]+$"


def is_number(c: Column) -> Column:
    """Neither null nor NaN."""
    return c.isNotNull() & ~F.isnan(c)


def nan_to_null(c: Column) -> Column:
    return F.when(~F.isnan(c), c)


def to_float(c: Column) -> Column:
    """Narrow a measure to FLOAT, the published precision."""
    return c.cast("float")


def float_text(c: Column) -> Column:
    """Shortest decimal text of a FLOAT, always with a decimal point (28.7, 26.0).

    Plain notation is used for every magnitude; NaN and infinities keep their
    names. Between 1e-3 and 1e7 Java's own FLOAT text is already the shortest
    plain form. Outside that range the fewest decimals that give the same
    FLOAT back are chosen by rounding.
    """
    d = c.cast("double")
    magnitude = F.abs(d)
    return (
        F.when(F.isnan(c), F.lit("NaN"))
        .when(magnitude == F.lit(float("inf")), F.when(d > 0, F.lit("Infinity")).otherwise(F.lit("-Infinity")))
        .when(((magnitude >= F.lit(1e-3)) & (magnitude < F.lit(1e7))) | (d == 0), c.cast("string"))
        .otherwise(_fewest_decimals_text(d, c))
    )


def _fewest_decimals_text(d: Column, c: Column) -> Column:
    """Plain text with the fewest decimals (at least one) that round-trips to the FLOAT."""
    choice = None
    for scale in range(1, 39):
        candidate = F.bround(d, scale)
        text = candidate.try_cast(f"decimal(38,{scale})").cast("string")
        test = (candidate.cast("float") == c) & text.isNotNull()
        choice = F.when(test, text) if choice is None else choice.when(test, text)
    return choice.otherwise(c.cast("string"))


def cast_sensor_tag(tag: Column) -> Column:
    """A store tag as INT: trimmed, then digits (leading zeros allowed) within INT range.

    Null, empty and any other text give null.
    """
    plain = tag.rlike(r"^[0-9]{1,9}$")
    return F.when(plain, tag.cast("int")).otherwise(digit_string_to_int(F.regexp_replace(tag, _EDGE_SPACE, "")))


def round_half_even(c: Column, decimals: int) -> Column:
    """Round a FLOAT's exact value to ``decimals`` places, halves to even, as DOUBLE."""
    return F.bround(c.cast("double"), decimals)
