"""Parsing of the zone-less event time text.

Accepted: ``yyyy-MM-dd``, ``T`` or one space, ``HH:mm:ss``, optionally ``.``
and 1 to 6 fraction digits. Anything else, or an impossible calendar date or
clock time, gives null. The text is read in the session time zone, which the
jobs pin to UTC (``wardflow.session.ensure_utc``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EVENT_TS_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?$"


def parse_event_ts(text) -> Column:
    """Timestamp of an event time text, or null when it is not valid."""
    t = F.col(text) if isinstance(text, str) else text
    return F.when(t.rlike(EVENT_TS_PATTERN), t.try_cast("timestamp"))


def event_date_of(text) -> Column:
    """Calendar date of a valid event time text, else null."""
    return F.to_date(parse_event_ts(text))
