"""Reading JSON-lines event text into named text fields.

A line is parsed with Spark's JSON reader (``from_json``) into a struct whose
fields are all strings.  This gives the rules the reports need:

* single-quoted strings are accepted and blanks around the object ignored;
* keys match with exact case and other keys are ignored;
* a repeated key keeps its last value;
* strings come back unchanged, numbers as written (``1.50`` stays ``1.50``, and an
  id sent as ``2053013555631882655`` equals the string form), booleans as their
  JSON text, and a missing key or JSON null gives null.

A line that is empty, cut short, an array, the literal ``null`` or anything
other than exactly one JSON object yields a null struct.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Text fields of an event line, in the order producers send them.
EVENT_TEXT_FIELDS = (
    "event_time", "event_type", "product_id", "category_id", "category_code",
    "brand", "price", "user_id", "user_session", "address_name",
)

JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "true",
    "allowNonNumericNumbers": "false",
    "allowUnquotedFieldNames": "false",
}


# A second object put behind the line: it is read only if the line before it was one whole object.
_END = "_end_of_line"

# A number that is a value, behind everything since the last one that is no number (strings are passed over whole).
_NUMBER = (r"""\G((?:[^"'0-9\-]++|"(?:[^"\\]++|\\.)*+"|'(?:[^'\\]++|\\.)*+')*+)"""
           r"""(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)(?=[\s,}\]])""")


def parse_json_object(line: Column | str, fields=EVENT_TEXT_FIELDS) -> Column:
    """The line parsed into a struct of the named text fields, or null if it is not exactly one JSON object.

    The line is read as the first element of an array that ends with a marker
    object, so text behind the object, a second object or an unclosed one
    leaves an array of another shape.  The marker holds the line's hash, which no
    line can contain.  The reader would print fractions anew, so where a wanted
    field has one, numbers are first put in quotes.
    """
    c = F.col(line) if isinstance(line, str) else line
    item = T.StructType([T.StructField(f, T.StringType()) for f in (*fields, _END)])
    fraction = c.rlike(rf"""["'](?:{"|".join(fields)})["']\s*:\s*-?[0-9]+[.eE]""")
    text = F.when(fraction, F.regexp_replace(c, F.lit(_NUMBER), F.lit('$1"$2"'))).otherwise(c)
    mark = F.xxhash64(c).cast("string")
    array = F.from_json(F.concat(F.lit("["), text, F.lit(f',{{"{_END}":"'), mark, F.lit('"}]')), T.ArrayType(item), JSON_OPTIONS)
    whole = F.transform(F.array(array), lambda items: F.when(
        (F.size(items) == 2) & (F.get(items, F.lit(1))[_END] == mark), F.get(items, F.lit(0))))
    return whole[0]


def is_json_object(parsed: Column) -> Column:
    """True only when the parsed line was exactly one JSON object."""
    return parsed.isNotNull()
