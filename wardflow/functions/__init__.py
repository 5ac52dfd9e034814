"""Column-level building blocks. All are built-in Spark expressions (JVM side,
inside whole-stage codegen); none evaluates Python per row."""

from wardflow.functions.rounding import (
    div_round,
    int_div,
    pct_tenths,
    round_half_away,
    sample_std_rounded,
    tenths,
)
from wardflow.functions.timeparse import event_date_of, parse_event_ts
from wardflow.functions.bands import status_band, trend_band

__all__ = [
    "div_round",
    "int_div",
    "pct_tenths",
    "round_half_away",
    "sample_std_rounded",
    "tenths",
    "parse_event_ts",
    "event_date_of",
    "status_band",
    "trend_band",
]
