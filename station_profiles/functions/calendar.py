"""Strict parsing of observation times into ``timestamp_ntz``.

A time is accepted only when it has exactly the expected shape and names a
real calendar minute: no February 30, no month 13, no 24:00.  The shape is
checked first and the cast then judges the calendar, so the result never
depends on the session time zone and nothing raises under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Supported time layouts.
ISO_MINUTE = "yyyy-MM-dd HH:mm"
DAY_FIRST_MINUTE = "d/M/yyyy H:mm"

_LAYOUTS = {
    # layout: (pattern, its groups in the order year-month-day hour:minute)
    ISO_MINUTE: (r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2})", "$1-$2-$3 $4:$5"),
    DAY_FIRST_MINUTE: (r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{2})", "$3-$2-$1 $4:$5"),
}


def parse_minute_time(text: Column, layout: str = ISO_MINUTE) -> Column:
    """``timestamp_ntz`` of ``text`` in ``layout``, or null when malformed."""
    if layout not in _LAYOUTS:
        raise ValueError(f"unsupported time layout {layout!r}; use one of {sorted(_LAYOUTS)}")
    pattern, groups = _LAYOUTS[layout]
    iso = F.regexp_replace(text, pattern + r"[\s\S]*", groups)
    # The cast knows a year 0, the calendar does not.
    return F.when(text.rlike(pattern + "$"), F.regexp_replace(iso, "^0000.*", "").try_cast("timestamp_ntz"))
