"""Area-name cleaning.

Area names arrive with stray no-break spaces (U+00A0): at the end, doubled
inside, or followed by a plus sign.  The default rule removes every no-break
space and nothing else.  The literal rule reproduces earlier published rankings,
which removed only the two-character text "no-break space + plus sign"; it is
kept so that older published rankings can be compared.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NBSP = "\u00a0"  # no-break space


def clean_area(col: Column | str, as_written: bool = False) -> Column:
    """Remove no-break spaces from an area name; nulls stay null.

    ``as_written=True`` removes only occurrences of NBSP immediately followed by '+'.
    Plain spaces, case and every other character are kept by both rules.
    """
    c = F.col(col) if isinstance(col, str) else col
    target = NBSP + "+" if as_written else NBSP
    return F.replace(c, F.lit(target), F.lit(""))
