"""Readers and writers: source tables, landing JSON files, layers, serving
database and broker messages."""

from wardflow.sources.tables import read_table, landing_events, load_wards
from wardflow.sources.files import (
    read_events_json,
    read_events_json_array,
    read_layer,
    write_events,
    write_gold,
    write_quarantine,
)

__all__ = [
    "read_table",
    "landing_events",
    "load_wards",
    "read_events_json",
    "read_events_json_array",
    "read_layer",
    "write_events",
    "write_gold",
    "write_quarantine",
]
