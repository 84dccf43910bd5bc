"""Raw JSON-lines events: parse, validate, load and quarantine.

Input is a frame of raw lines ``file_name, line_no, line`` (from
:func:`clickrank.sources.lines.read_numbered_lines`, or a landed lines table).
Each line is parsed once with Spark's JSON reader into text fields.

Validity follows what each report needs:

* the category report needs one JSON object with a non-null ``event_type``;
* the area report also needs a non-null ``address_name``.

Invalid lines are never dropped silently: they get a ``reason``
(``not_json``, ``no_event_type`` or ``no_address``) and can be written to a
quarantine table with their file name and line number.  In strict mode a report
fails naming an invalid line before it writes anything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickrank.functions.json_fields import is_json_object, parse_json_object

NOT_JSON = "not_json"
NO_EVENT_TYPE = "no_event_type"
NO_ADDRESS = "no_address"

INVALID_FOR_CATEGORY = (NOT_JSON, NO_EVENT_TYPE)
INVALID_FOR_AREA = (NOT_JSON, NO_EVENT_TYPE, NO_ADDRESS)

# Columns of the typed event table loaded from raw lines.
EVENT_COLUMNS = (
    "file_name", "line_no", "event_type", "product_id", "category_id", "category_code",
    "brand", "user_session", "address_name",
)


class InvalidLineError(ValueError):
    """Raised in strict mode when an input line cannot be used."""


def parse_event_lines(lines: DataFrame, fields=EVENT_COLUMNS[2:]) -> DataFrame:
    """Add the parsed text ``fields`` and ``reason`` (null when valid for both reports).

    The parse runs once per line: the parsed struct is produced by a
    one-element ``explode``, which the optimizer cannot inline into each later
    use of a field (it would otherwise re-parse the line for every reference).
    ``event_type`` is always parsed; ``reason`` can only be ``no_address`` when
    ``address_name`` is among ``fields``.
    """
    fields = tuple(dict.fromkeys(("event_type", *fields)))
    parsed = F.col("_json")
    exploded = lines.select("*", F.explode(F.array(parse_json_object("line", fields))).alias("_json"))
    reason = (F.when(~is_json_object(parsed), F.lit(NOT_JSON))
              .when(parsed.getField("event_type").isNull(), F.lit(NO_EVENT_TYPE)))
    if "address_name" in fields:
        reason = reason.when(parsed.getField("address_name").isNull(), F.lit(NO_ADDRESS))
    return exploded.select(*lines.columns, *[parsed.getField(f).alias(f) for f in fields], reason.alias("reason"))


def valid_for_category(parsed: DataFrame) -> DataFrame:
    """Lines usable by the category report (one JSON object with an event type)."""
    return parsed.where(F.col("reason").isNull() | (F.col("reason") == NO_ADDRESS))


def valid_for_area(parsed: DataFrame) -> DataFrame:
    """Lines usable by the area report (also needs an address)."""
    return parsed.where(F.col("reason").isNull())


def quarantine_lines(parsed: DataFrame, reasons=INVALID_FOR_AREA) -> DataFrame:
    """Invalid lines with where they came from and why: ``file_name, line_no, line, reason``."""
    return (parsed.where(F.col("reason").isin(*reasons))
            .select("file_name", "line_no", "line", "reason"))


def check_strict(parsed: DataFrame, reasons=INVALID_FOR_CATEGORY) -> None:
    """Fail with the first invalid line's position if any line is invalid for ``reasons``.

    Runs as its own small action (``limit(1)``), before any report output is written.
    """
    bad = quarantine_lines(parsed, reasons).limit(1).collect()
    if bad:
        row = bad[0]
        raise InvalidLineError(
            f"invalid event line ({row['reason']}) at {row['file_name']}:{row['line_no']}")


def load_event_lines(lines: DataFrame) -> DataFrame:
    """Typed event table: one row per line valid for the category report.

    Values are the fields as text, unchanged (no trimming, case folding or
    de-duplication); ``file_name`` and ``line_no`` identify the source line.
    """
    return valid_for_category(parse_event_lines(lines)).select(*EVENT_COLUMNS)
