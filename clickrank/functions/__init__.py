"""Column expressions shared by the reports (all JVM-side built-ins)."""

from clickrank.functions.areas import NBSP, clean_area
from clickrank.functions.events import CART, FUNNEL_STEPS, PURCHASE, VIEW, is_type, utc_day
from clickrank.functions.json_fields import EVENT_TEXT_FIELDS, parse_json_object

__all__ = [
    "NBSP", "clean_area",
    "CART", "FUNNEL_STEPS", "PURCHASE", "VIEW", "is_type", "utc_day",
    "EVENT_TEXT_FIELDS", "parse_json_object",
]
