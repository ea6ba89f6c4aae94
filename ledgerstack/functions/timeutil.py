"""Wall-clock timestamp helpers, independent of the session time zone.

The warehouse stores times as ``timestamp_ntz`` in whole seconds. Spark's
``date_trunc`` and ``to_timestamp`` go through the session time zone and can
shift wall-clock times that fall into a daylight-saving gap, so rounding is done
with ``timestamp_diff``/``timestamp_add`` arithmetic on NTZ values instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = "1970-01-01 00:00:00"
_MICROS = 1_000_000


def _epoch() -> Column:
    return F.lit(_EPOCH).cast("timestamp_ntz")


def round_to_second(c: Column) -> Column:
    """Round to the nearest whole second, half a second rounding up (NULL stays NULL).

    A time within half a second of midnight moves into the next day.
    """
    ntz = c.cast("timestamp_ntz")
    micros = F.timestamp_diff("MICROSECOND", _epoch(), ntz)
    seconds = F.floor((micros + F.lit(_MICROS // 2)) / F.lit(_MICROS))
    return F.timestamp_add("SECOND", seconds, _epoch())


def parse_wallclock(text: Column, fmt: str) -> tuple[Column, Column]:
    """Parse text with a datetime pattern into ``timestamp_ntz``.

    Returns ``(value, ok)``: ``ok`` is false for a non-NULL text that is not a real
    time in the format (such as 31 February); ``value`` is NULL for NULL text and
    is only evaluated where the text parses.
    """
    parsed_ok = F.try_to_timestamp(text, F.lit(fmt)).isNotNull()
    ok = text.isNull() | parsed_ok
    value = F.when(text.isNotNull() & parsed_ok, F.to_timestamp_ntz(text, F.lit(fmt)))
    return value, ok


def month_start(ts: Column) -> Column:
    """First day of the calendar month of a timestamp, as a date."""
    return F.trunc(ts.cast("date"), "month")
