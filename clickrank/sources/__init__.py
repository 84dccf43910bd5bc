"""Sources: landed text files and raw JSON-lines event lines."""

from clickrank.sources.event_lines import (
    EVENT_COLUMNS, INVALID_FOR_AREA, INVALID_FOR_CATEGORY, check_strict, load_event_lines,
    parse_event_lines, quarantine_lines, valid_for_area, valid_for_category,
)

__all__ = [
    "EVENT_COLUMNS", "INVALID_FOR_AREA", "INVALID_FOR_CATEGORY", "check_strict", "load_event_lines",
    "parse_event_lines", "quarantine_lines", "valid_for_area", "valid_for_category",
    
]
