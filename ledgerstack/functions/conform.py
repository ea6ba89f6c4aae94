"""Conversion of text cells into the warehouse's declared column types.

Each converter returns ``(value, ok)``: ``ok`` is false exactly for a non-NULL
cell that cannot become the declared type, so the same expressions serve the
all-or-nothing landing (raise on the first bad cell) and the reject listing
(report every bad cell).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerstack.functions.timeutil import parse_wallclock

_DIGITS = r"\A[0-9]+\z"


def digits_to(text: Column, spark_type: str) -> tuple[Column, Column]:
    """Digits-only text to an integral type; other characters or overflow fail."""
    converted = text.try_cast(spark_type)
    ok = text.isNull() | (text.rlike(_DIGITS) & converted.isNotNull())
    return F.when(ok, converted), ok


def text_to(text: Column, spark_type: str, date_format: str | None = None) -> tuple[Column, Column]:
    """Convert a text cell to ``spark_type`` (bigint, int, string or timestamp_ntz)."""
    if spark_type in ("bigint", "int"):
        return digits_to(text, spark_type)
    if spark_type == "timestamp_ntz":
        if date_format is None:
            raise ValueError("a timestamp column needs a date format")
        return parse_wallclock(text, date_format)
    if spark_type == "string":
        return text, F.lit(True)
    raise ValueError(f"no text conversion to {spark_type}")
