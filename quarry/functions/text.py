"""String column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space at either end of a value; (?U) makes \s follow the
# Unicode White_Space property (tabs, carriage returns, no-break spaces ...).
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def strip_space(col: Column | str) -> Column:
    """Remove leading and trailing Unicode white space."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, _EDGE_SPACE, "")


def unescape_angle_brackets(col: Column | str) -> Column:
    """Turn '&lt;' into '<' and '&gt;' into '>' and leave other entities alone.

    Each entity is replaced in one left-to-right pass, so '&amp;lt;' keeps its
    text: only the exact sequences '&lt;' and '&gt;' change.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.replace(F.replace(c, F.lit("&lt;"), F.lit("<")), F.lit("&gt;"), F.lit(">"))


def count_occurrences(col: Column | str, text: str) -> Column:
    """Non-overlapping occurrences of a literal text; NULL stays NULL."""
    c = F.col(col) if isinstance(col, str) else col
    escaped = "".join("\\" + ch if not ch.isalnum() else ch for ch in text)
    return F.regexp_count(c, F.lit(escaped)).cast("int")


def split_literal(col: Column | str, sep: str) -> Column:
    """Split on a literal separator, keeping empty fields (trailing ones too)."""
    c = F.col(col) if isinstance(col, str) else col
    escaped = "".join("\\" + ch if not ch.isalnum() else ch for ch in sep)
    return F.split(c, escaped, -1)
