"""Reading extracts and rate series, and writing tables."""
from homeledger.sources.sinks import path_exists, stage_done, write_table
from homeledger.sources.tables import apply_layout, feed_layout, read_extract, read_rates_raw, read_table

__all__ = [
    "apply_layout",
    "feed_layout",
    "path_exists",
    "read_extract",
    "read_rates_raw",
    "read_table",
    "stage_done",
    "write_table",
]
